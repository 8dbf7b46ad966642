"""Coverage and unit economics: two views that explain the headline measures.

``screening_point_coverage`` shows, per screening point, the span of months it reports and the
months missing inside that span; points that open late, close early or skip months are why an
airport can lack months in the monthly fact. ``airline_unit_economics`` puts airline revenue and
cost on a per-kilometre basis against 2019, separating higher fares (yield) from more traffic.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.periods import is_mon_yy, key_year, month_index, month_key_of_valid
from skyledger.operators.checks import attach_scalars
from skyledger.operators.measures import pct
from skyledger.plans.star import build_star
from skyledger.sources.staging import read_extracts
from skyledger.specs import BASELINE_YEAR

UNIT_INPUTS = ("total_revenue", "total_expenses", "passenger_km", "available_seat_km")


def point_coverage(monthly: DataFrame) -> DataFrame:
    """Per (area name, screening point): first and last month, months reported, gap months."""
    months = (monthly.where(is_mon_yy("ref_date"))
              .select("geo", "screening_point", month_key_of_valid("ref_date", "fixed").alias("date_key"))
              .groupBy("geo", "screening_point", "date_key").agg(F.count(F.lit(1)).alias("rows")))
    per_point = months.groupBy("geo", "screening_point").agg(
        F.min("date_key").alias("first_month"), F.max("date_key").alias("last_month"),
        F.count(F.lit(1)).alias("months_reported"), F.sum("rows").alias("rows"))
    span = month_index("last_month") - month_index("first_month") + 1
    return per_point.select("geo", "screening_point", "first_month", "last_month", "months_reported",
                            (span - F.col("months_reported")).cast("long").alias("gap_months"), "rows")


def unit_economics(airline: DataFrame) -> DataFrame:
    """Per year, over months with all four inputs: revenue per passenger-km (yield), expense and
    revenue per available seat-km, the implied load factor, and yield and unit cost against 2019."""
    complete = airline.where(reduce(operator.and_, [F.col(c).isNotNull() for c in UNIT_INPUTS]))
    per_year = complete.groupBy(key_year("date_key").alias("year")).agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        *[F.sum(c).alias(c) for c in UNIT_INPUTS])
    rows = per_year.select(
        "year", "months",
        F.try_divide(F.col("total_revenue").cast("double"), F.col("passenger_km")).alias("revenue_per_pkm"),
        F.try_divide(F.col("total_expenses").cast("double"), F.col("available_seat_km")).alias("expense_per_ask"),
        F.try_divide(F.col("total_revenue").cast("double"), F.col("available_seat_km")).alias("revenue_per_ask"),
        pct("passenger_km", "available_seat_km").alias("implied_load_factor"))
    base = rows.where(F.col("year") == BASELINE_YEAR).agg(
        F.max("revenue_per_pkm").alias("__yield"), F.max("expense_per_ask").alias("__cost"))
    return (attach_scalars(rows, base)
            .select("year", "months", "revenue_per_pkm", "expense_per_ask", "revenue_per_ask",
                    "implied_load_factor", pct("revenue_per_pkm", "__yield").alias("yield_vs_baseline_pct"),
                    pct("expense_per_ask", "__cost").alias("unit_cost_vs_baseline_pct")))


def screening_point_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reporting span and gaps of every screening point."""
    return point_coverage(read_extracts(spark, sf_dir).monthly)


def airline_unit_economics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Airline yield and unit cost per year against 2019."""
    return unit_economics(build_star(read_extracts(spark, sf_dir)).airline)
