"""Estimates and models over the star schema.

Approximate counts and quantiles use Spark's sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary) so they stay one cheap pass over very large extracts. The trend fit, seasonal
adjustment, forecast, anomaly scores, clustering and raking are grouped aggregations, windows
and joins keyed by airport, so they run distributed however many airports there are.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.periods import key_month, key_year, month_index, month_key, year_key
from skyledger.functions.values import integer_part
from skyledger.operators.checks import union_all
from skyledger.operators.measures import pct
from skyledger.operators.raking import rake
from skyledger.operators.releases import latest_numbered, latest_versions
from skyledger.operators.reshape import attach_dimension, bounded_broadcast, pivot_metrics
from skyledger.operators.seasonal import decompose, linear_fit, robust_scores, seasonal_factors
from skyledger.plans.recovery import recovery_rows, route_mix_rows, same_month_recovery_rows
from skyledger.plans.star import build_star, dim_airport, monthly_counted, monthly_fact_from_per_name, monthly_per_name, store
from skyledger.sources.staging import Extracts, read_extracts, short_scans
from skyledger.specs import (
    ANNUAL_FIRST_YEAR,
    ANNUAL_LAST_YEAR,
    ANNUAL_MEASURES,
    BASELINE_YEAR,
    SECTORS,
    SHOCK_YEAR,
    STATUS_NOT_AVAILABLE,
    STATUS_SUPPRESSED,
)

# Relative standard error asked of the distinct-count sketch: 0.75% gives 2^15 registers
# (about 0.6% error), so a 2% tolerance is over three standard errors.
DISTINCT_RSD = 0.0075
# Accuracy of the quantile summary: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 100_000
TREND_FIRST_KEY, TREND_LAST_KEY = 202405, 202604
TREND_MIN_POINTS = 6
FORECAST_MONTHS = 12
FORECAST_FIT_MONTHS = 24
ANOMALY_Z = 3.5
# Spread of an airport's months around what is expected that counts as ordinary, however steady it was.
ORDINARY_SPREAD = 0.02
CLUSTERS = 3
CLUSTER_YEAR = 2024
# Years whose collapse would distort seasonal factors.
UNSEASONAL_YEARS = (SHOCK_YEAR, SHOCK_YEAR + 1)


# Sketches --------------------------------------------------------------------------------------

def approx_distinct_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct published series per extract, from a HyperLogLog++ sketch; exact row counts."""
    ex = read_extracts(spark, sf_dir)
    frames = {"annual_traffic": ex.annual, "screened_monthly": ex.monthly, "airline_monthly": ex.airline}
    return union_all([df.agg(F.count(F.lit(1)).alias("rows"),
                             F.approx_count_distinct("vector", DISTINCT_RSD).cast("double").alias("approx_series"))
                      .select(F.lit(name).alias("table_name"), "rows", "approx_series")
                      for name, df in frames.items()])


def approx_median_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lower median of airport recovery rates per year, from a quantile summary."""
    ex = read_extracts(spark, sf_dir)
    rec = recovery_rows(build_star(ex).annual, dim_airport(ex.airports))
    return (rec.where(F.col("recovery_pct").isNotNull()).groupBy("year").agg(
        F.count(F.lit(1)).alias("airports"),
        F.percentile_approx("recovery_pct", 0.5, QUANTILE_ACCURACY).cast("double").alias("median_recovery_pct")))


def approx_monthly_pax_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """10th, 50th and 90th percentiles of airport monthly passengers, per month."""
    ex = read_extracts(spark, sf_dir)
    fact = build_star(ex).monthly.where(F.col("total_pax").isNotNull())
    q = F.percentile_approx("total_pax", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (fact.groupBy("date_key").agg(F.count(F.lit(1)).alias("airports"), q.alias("__q"))
            .select("date_key", "airports", *[F.col("__q")[i].cast("double").alias(n)
                                               for i, n in enumerate(("p10", "p50", "p90"))]))


# Trends, seasonality, forecasts and anomalies --------------------------------------------------------

def recovery_trend_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least-squares line through each airport's same-month recovery over two recent years."""
    ex = read_extracts(spark, sf_dir)
    rec = same_month_recovery_rows(build_star(ex).monthly)
    points = (rec.where(F.col("recovery_pct").isNotNull()
                        & F.col("date_key").between(TREND_FIRST_KEY, TREND_LAST_KEY))
              .select("airport_id", (month_index("date_key") - month_index(F.lit(TREND_FIRST_KEY))).alias("x"),
                      F.col("recovery_pct").alias("y")))
    last_x = month_index(F.lit(TREND_LAST_KEY)) - month_index(F.lit(TREND_FIRST_KEY))
    return (linear_fit(points, ["airport_id"], "x", "y").where(F.col("points") >= TREND_MIN_POINTS)
            .select("airport_id", "points", "slope", "intercept",
                    (F.col("intercept") + last_x * F.col("slope")).alias("fitted_latest")))


def latest_published(ex: Extracts) -> Extracts:
    """Screening figures as last published, so that repeats and revisions count once."""
    return Extracts(monthly=latest_versions(ex.monthly), airports=ex.airports)


def latest_monthly(ex: Extracts, measure: str = "total_pax") -> DataFrame:
    """One measure of the monthly airport fact, from screening figures as last published.

    The figures are added up by the numbers of their area names, and the names follow afterwards: the
    shuffle before the sum has a row for nearly every figure, as a month's figures lie in many tasks.
    """
    latest, with_texts = latest_numbered(ex.monthly)
    per_name = monthly_per_name(monthly_counted(with_texts(latest, ["ref_date", "screened_traffic"])))
    fact = monthly_fact_from_per_name(with_texts(per_name, ["geo"]), ex.airports)
    with short_scans(fact.sparkSession):
        return fact.select("airport_id", "date_key", measure).checkpoint()


def seasonal_rows(monthly: DataFrame, measure: str = "total_pax") -> DataFrame:
    return decompose(monthly.select("airport_id", "date_key", measure), ["airport_id"], measure,
                     exclude_years=UNSEASONAL_YEARS)


def seasonal_adjustment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly passengers per airport with trend, seasonal factor and seasonally adjusted value."""
    out = seasonal_rows(latest_monthly(read_extracts(spark, sf_dir)))
    return out.select("airport_id", "date_key", "total_pax", F.col("trend").alias("trend_pax"),
                      "seasonal_factor", F.col("adjusted").alias("adjusted_pax"))


def forecast_rows(monthly: DataFrame) -> DataFrame:
    """Twelve months ahead for every airport with a figure; a falling trend ends at 0."""
    seasonal = seasonal_rows(monthly).withColumn("__t", month_index("date_key"))
    last = seasonal.groupBy("airport_id").agg(F.max("__t").alias("__last"))
    recent = (seasonal.join(last, "airport_id")
              .where(F.col("__t") > F.col("__last") - FORECAST_FIT_MONTHS))
    fit = last.join(linear_fit(recent, ["airport_id"], "__t", "adjusted"), "airport_id", "left")
    factors = seasonal_factors(monthly, ["airport_id"], "total_pax", exclude_years=UNSEASONAL_YEARS)
    baseline = (monthly.where(key_year("date_key") == BASELINE_YEAR)
                .select("airport_id", key_month("date_key").alias("month_num"), F.col("total_pax").alias("baseline_pax")))
    ahead = fit.select("airport_id", "slope", "intercept", "points", "__last",
                       F.explode(F.sequence(F.lit(1), F.lit(FORECAST_MONTHS))).alias("horizon"))
    t = F.col("__last") + F.col("horizon")
    ahead = ahead.select("*", t.alias("__t"),
                         (F.floor(t / 12) * 100 + F.pmod(t, F.lit(12)) + 1).cast("int").alias("date_key"),
                         (F.pmod(t, F.lit(12)) + 1).cast("int").alias("month_num"))
    forecast = (F.col("intercept") + F.col("slope") * F.col("__t")) * F.col("seasonal_factor")
    out = (ahead.join(factors, ["airport_id", "month_num"], "left")
           .join(baseline, ["airport_id", "month_num"], "left")
           .withColumn("forecast_pax", F.when(forecast < 0, 0.0).otherwise(forecast)))
    return out.select("airport_id", "date_key", "horizon", "forecast_pax", "baseline_pax",
                      pct("forecast_pax", "baseline_pax").alias("projected_recovery_pct"),
                      (F.col("forecast_pax") >= F.col("baseline_pax")).alias("reaches_baseline"),
                      F.col("points").alias("fit_points"))


def forecast_monthly_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Twelve months ahead per airport: linear trend of the adjusted series times seasonality,
    against the same month of 2019."""
    return forecast_rows(latest_monthly(read_extracts(spark, sf_dir)))


def suppressed_cells(monthly_extract: DataFrame, airports: DataFrame) -> DataFrame:
    """Suppressed or not-available screening cells per airport and month."""
    flagged = (monthly_extract.where(F.col("status").isin(STATUS_SUPPRESSED, STATUS_NOT_AVAILABLE))
               .select("geo", month_key("ref_date", "fixed").alias("date_key"))
               .where(F.col("date_key").isNotNull())
               .groupBy("geo", "date_key").agg(F.count(F.lit(1)).alias("suppressed_cells")))
    joined = attach_dimension(flagged, bounded_broadcast(airports), "geo", "geo_name_monthly", ["airport_id"])
    return joined.groupBy("airport_id", "date_key").agg(F.sum("suppressed_cells").alias("suppressed_cells"))


def anomaly_rows(monthly: DataFrame, gaps: DataFrame) -> DataFrame:
    """Score every airport-month with a screened total, months without traffic included.

    What is expected is the median of the adjusted values within half a year, which an odd month
    doesn't move, times the seasonal factor. ``residual`` is the departure as a share of that median.
    """
    near = Window.partitionBy("airport_id").orderBy(month_index("date_key")).rangeBetween(-6, 6)
    around = F.array_sort(F.collect_list("adjusted").over(near))  # 13 values at most
    middle = F.get(around, F.floor((F.size(around) - 1) / 2).cast("int"))
    parts = seasonal_rows(monthly, "total_screened").withColumn("__level", F.coalesce(middle, F.col("trend")))
    parts = parts.withColumn("expected_screened", F.col("__level") * F.col("seasonal_factor"))
    # Around a level of 0, any traffic at all departs by the whole of itself.
    gap = F.col("total_screened") - F.col("expected_screened")
    parts = parts.withColumn("residual", F.coalesce(F.try_divide(gap, F.col("__level")), F.signum(gap)))
    scored = robust_scores(parts, ["airport_id"], "residual", least_spread=ORDINARY_SPREAD)
    out = scored.join(gaps, ["airport_id", "date_key"], "left").withColumn(
        "suppressed_cells", F.coalesce("suppressed_cells", F.lit(0)))
    return out.select("airport_id", "date_key", "total_screened", "expected_screened", "residual", "robust_z",
                      "suppressed_cells",
                      ((F.abs("robust_z") > ANOMALY_Z) & (F.col("suppressed_cells") == 0)).alias("is_anomaly"))


def traffic_anomaly_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Airport-months whose screened traffic departs from its usual level x seasonality by a robust
    z-score above the threshold; months with suppressed cells are reported but not flagged."""
    ex = latest_published(read_extracts(spark, sf_dir))
    # Both the traffic and the gaps come from the figures, which are worked out once.
    ex = Extracts(monthly=store(spark, "published_figures", ex.monthly), airports=ex.airports)
    return anomaly_rows(build_star(ex).monthly, suppressed_cells(ex.monthly, ex.airports))


# Clustering ------------------------------------------------------------------------------------

def cluster_airports_by_route_mix(spark: SparkSession, sf_dir: str, k: int = CLUSTERS,
                                  year: int = CLUSTER_YEAR) -> DataFrame:
    """k-means over route shares and recovery of one year; clusters named by their centres."""
    ex = read_extracts(spark, sf_dir)
    annual = build_star(ex).annual
    dim = dim_airport(ex.airports)
    mix = route_mix_rows(annual).where(F.col("year") == year)
    rec = recovery_rows(annual, dim).where(F.col("year") == year).select("airport_id", "iata_code", "recovery_pct")
    features = ["domestic_share", "transborder_share", "intl_share", "recovery_pct"]
    rows = mix.join(rec, "airport_id")
    complete = rows.dropna(subset=features)
    n_complete = complete.count()
    if n_complete < 2:  # nothing to tell apart: every airport keeps a null cluster
        return rows.select("airport_id", "iata_code", *features, F.lit(None).cast("int").alias("cluster"),
                           F.lit(None).cast("string").alias("profile"))
    vec = VectorAssembler(inputCols=features, outputCol="__raw").transform(complete)
    scaled = StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True).fit(vec).transform(vec)
    n_clusters = min(k, n_complete)
    model = KMeans(k=n_clusters, seed=42, featuresCol="__features", predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled).select("airport_id", "cluster")
    # Name clusters by their centres: most domestic, most international, the rest mixed.
    centres = (assigned.join(complete, "airport_id").groupBy("cluster").agg(
        F.avg("domestic_share").alias("__dom"), F.avg(F.col("transborder_share") + F.col("intl_share")).alias("__int")))
    named = centres.select("cluster", F.when(F.rank().over(Window.orderBy(F.col("__dom").desc())) == 1,
                                             F.lit("domestic-dependent"))
                           .when(F.rank().over(Window.orderBy(F.col("__int").desc())) == 1,
                                 F.lit("internationally exposed"))
                           .otherwise(F.lit("mixed")).alias("profile"))  # at most ``k`` rows
    return (rows.join(assigned, "airport_id", "left").join(F.broadcast(named), "cluster", "left")
            .select("airport_id", "iata_code", *features, F.col("cluster").cast("int").alias("cluster"), "profile"))


# Raking suppressed sector cells -------------------------------------------------------------------

def rake_suppressed_sectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suppressed annual sector cells estimated so each airport's sectors add up to its published
    total and each sector adds up to the national sector total, per year.

    Figures count as last published, for the airports of the lookup, which the national totals
    cover. ``sector_gap`` is what the airports' figures still lack of the national total; it stays
    large only where published figures contradict it or an airport's own total is suppressed.
    """
    ex = read_extracts(spark, sf_dir)
    year = year_key("ref_date")
    counted = (latest_versions(ex.annual, ("ref_date", "geo", "air_passenger_traffic"))
               .select("geo", year.alias("year"), "air_passenger_traffic", integer_part("value").alias("__int"))
               .where(F.col("year").between(ANNUAL_FIRST_YEAR, ANNUAL_LAST_YEAR)))
    wide = pivot_metrics(counted, ["geo", "year"], "air_passenger_traffic", ANNUAL_MEASURES,
                         {c: F.col("__int") for c in ANNUAL_MEASURES.values()})
    airports = attach_dimension(wide, bounded_broadcast(ex.airports), "geo", "geo_name_annual", ["airport_id"], "inner")
    cells = airports.unpivot(["airport_id", "geo", "year", "total_pax"], list(SECTORS.values()), "sector", "value").checkpoint()

    row_targets = (cells.groupBy("geo", "year").agg(
        (F.max("total_pax") - F.coalesce(F.sum("value"), F.lit(0))).cast("double").alias("row_target"))
        .where(F.col("row_target").isNotNull()))
    names = F.create_map(*[F.lit(x) for pair in ANNUAL_MEASURES.items() for x in pair])
    national = (spark.read.parquet(f"{sf_dir}/national_sector_totals.parquet")
                .groupBy("year", names[F.col("sector")].alias("sector")).agg(F.sum("passengers").alias("national_total")))
    known = cells.groupBy("year", "sector").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("__known"))
    col_targets = (national.join(known, ["year", "sector"])
                   .select("year", "sector", (F.col("national_total") - F.col("__known")).cast("double").alias("col_target")))
    estimates = rake(cells.where(F.col("value").isNull()), row_targets, col_targets, ["year"], "geo", "sector")

    out = (cells.join(estimates, ["geo", "year", "sector"], "left")
           .withColumn("imputed", F.col("value").isNull())
           .withColumn("estimate", F.coalesce(F.col("value").cast("double"), "estimate")))
    margins = (out.groupBy("year", "sector").agg(F.sum("estimate").alias("__sum")).join(national, ["year", "sector"], "left")
               .withColumn("sector_gap", F.col("national_total") - F.coalesce("__sum", F.lit(0.0))))
    labels = F.create_map(*[x for name, col in SECTORS.items() for x in (F.lit(col), F.lit(name))])
    return (out.join(F.broadcast(margins), ["year", "sector"])  # a row for each year and sector
            .select("airport_id", "geo", "year", labels[F.col("sector")].alias("sector"), "value",
                    "estimate", "imputed", "total_pax", "national_total", "sector_gap"))
