"""Monthly calendar generated from the data.

The calendar runs from a fixed first month to the latest month present in a source, with no
gaps, and always has at least one row. The latest month is a global maximum (partial aggregates
then one tiny exchange); the months are generated with ``sequence``, so the calendar's size is
bounded by its span in months, never by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.periods import date_to_key, key_to_date
from skyledger.specs import BASELINE_YEAR, SHOCK_YEAR


def month_spine(df: DataFrame, key: Column | str, start_key: int) -> DataFrame:
    """One row (``month``, the first day) per month from ``start_key`` to the greatest key."""
    k = F.col(key) if isinstance(key, str) else key
    latest = df.select(k.alias("k")).agg(F.max("k").alias("hi"))
    start = key_to_date(F.lit(start_key))
    end = F.greatest(start, key_to_date(F.col("hi")))  # nulls skipped: empty input gives start
    return latest.select(F.explode(F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).alias("month"))


def calendar_attributes(spine: DataFrame, baseline_year: int = BASELINE_YEAR,
                        shock_year: int = SHOCK_YEAR) -> DataFrame:
    """Key, year, month number and name, quarter and the two year flags of each month."""
    d = F.col("month")
    return spine.select(
        date_to_key(d).alias("date_key"),
        F.year(d).alias("year"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        (F.year(d) == baseline_year).cast("int").alias("is_baseline"),
        (F.year(d) == shock_year).cast("int").alias("is_pandemic"),
    )
