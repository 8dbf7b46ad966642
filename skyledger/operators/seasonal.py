"""Monthly series decomposition, trend fits and robust outlier scores, per entity.

Classical multiplicative decomposition: the trend is the centred 2x12 moving average, the seasonal
factor of a calendar month is the median ratio of the series to its trend in that month (so one odd
year doesn't shape it), normalised
so an entity's twelve factors average 1, and the adjusted series divides the seasonal factor out.
Where twelve months around a month aren't complete, as at both ends, the trend is the mean of the
adjusted values nearby; entities too young for factors of their own take those of all others. So
every month of every entity gets a trend and a factor. Everything is a window or a grouped
aggregate keyed by the entity, so entities spread over the cluster and none is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.periods import key_month, key_year, month_index


def _centred(df: DataFrame, keys: Sequence[str], measure: str, date_key: str) -> DataFrame:
    rows = df.where(F.col(measure).isNotNull()).withColumn("__t", month_index(date_key))
    order = Window.partitionBy(*keys).orderBy("__t")
    early, late = order.rangeBetween(-6, 5), order.rangeBetween(-5, 6)
    complete = (F.count(measure).over(early) == 12) & (F.count(measure).over(late) == 12)
    trend = (F.sum(measure).over(early) + F.sum(measure).over(late)) / F.lit(24.0)
    return rows.withColumn("trend", F.when(complete, trend)).withColumn("month_num", key_month(date_key))


def seasonal_factors(df: DataFrame, keys: Sequence[str], measure: str, date_key: str = "date_key",
                     exclude_years: Sequence[int] = ()) -> DataFrame:
    """``seasonal_factor`` of all twelve ``month_num`` of every entity with a non-null ``measure``.

    Entities without factors for all months take the mean factors of the others, or 1 if there are
    none. Years in ``exclude_years`` (such as a collapse year) don't shape the factors.
    """
    rows = _centred(df, keys, measure, date_key)
    shaping = F.col("trend").isNotNull() & (F.col("trend") > 0)
    if exclude_years:
        shaping = shaping & ~key_year(date_key).isin(*exclude_years)
    raw = rows.where(shaping).groupBy(*keys, "month_num").agg(F.median(F.col(measure) / F.col("trend")).alias("__index"))
    per_entity = Window.partitionBy(*keys)
    own = (raw.withColumn("__months", F.count("__index").over(per_entity))
           .withColumn("__mean", F.avg("__index").over(per_entity))
           .where(F.col("__months") == 12)
           .select(*keys, "month_num", (F.col("__index") / F.col("__mean")).alias("__own")))
    common = own.groupBy("month_num").agg(F.avg("__own").alias("__common"))  # twelve rows at most
    every = rows.select(*keys).distinct().withColumn("month_num", F.explode(F.sequence(F.lit(1), F.lit(12))))
    return (every.join(own, [*keys, "month_num"], "left").join(F.broadcast(common), "month_num", "left")
            .select(*keys, "month_num", F.coalesce("__own", "__common", F.lit(1.0)).alias("seasonal_factor")))


def decompose(df: DataFrame, keys: Sequence[str], measure: str, date_key: str = "date_key",
              exclude_years: Sequence[int] = ()) -> DataFrame:
    """Add ``trend``, ``seasonal_factor`` and ``adjusted`` to each row with a non-null ``measure``.

    ``adjusted`` is null where the factor is 0; trend and factor are never null.
    """
    factors = seasonal_factors(df, keys, measure, date_key, exclude_years)
    rows = _centred(df, keys, measure, date_key).join(factors, [*keys, "month_num"])
    rows = rows.withColumn("adjusted", F.try_divide(F.col(measure).cast("double"), F.col("seasonal_factor")))
    near = Window.partitionBy(*keys).orderBy("__t").rangeBetween(-6, 6)
    trend = F.coalesce("trend", F.avg("adjusted").over(near), F.avg(measure).over(near))
    return rows.withColumn("trend", trend).drop("__t", "month_num")


def linear_fit(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * x`` per key: points, slope, intercept.

    Points with a single x have no slope and count as a level line through their mean.
    """
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("points"),
        F.coalesce(F.regr_slope(F.col(y), F.col(x)), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept(F.col(y), F.col(x)), F.avg(y)).alias("intercept"))


def robust_scores(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10_000,
                  least_spread: float = 0.0) -> DataFrame:
    """Add ``robust_z`` = (value - median) / (1.4826 x median absolute deviation) per key.

    Series steadier than ``least_spread`` are scored as if they had that spread.
    """
    med = df.groupBy(*keys).agg(F.percentile_approx(value, 0.5, accuracy).alias("__median"))
    dev = df.join(med, list(keys)).withColumn("__dev", F.abs(F.col(value) - F.col("__median")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("__dev", 0.5, accuracy).alias("__mad"))
    scored = dev.join(mad, list(keys))
    z = F.try_divide(F.col(value) - F.col("__median"), F.greatest(F.col("__mad") * F.lit(1.4826), F.lit(least_spread)))
    return scored.withColumn("robust_z", z).drop("__median", "__dev", "__mad")
