"""Recovery against 2019: airport, system, sector, province and airline measures, and the
three report pages (executive scorecard, airport deep-dive, airline performance).

All measures are computed from the fact tables of the star schema, built in the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.periods import key_month, key_year
from skyledger.operators.measures import (
    pct,
    ratio_to_fixed_year,
    shares,
    trailing_months,
    with_baseline,
    with_prior,
    with_same_month_baseline,
)
from skyledger.operators.checks import attach_scalars
from skyledger.operators.ranking import with_rank
from skyledger.operators.reshape import bounded_broadcast
from skyledger.plans.star import Star, build_star, dim_airport
from skyledger.sources.staging import Extracts, read_extracts
from skyledger.specs import AIRLINE_ADDITIVE, BASELINE_YEAR, SECTORS

SCORECARD_YEAR = 2024
SHIFT_YEAR = 2024
SLICE_YEARS = (2023, 2024)
SLICE_PROVINCE = "Northmark"
TREND_CITIES = ("Grand Meridian", "Barrèulbar", "Venzelostsel")
TREND_YEARS = (2022, 2024)
RECOVERY_FROM_KEY = 202001


# Annual airport measures -----------------------------------------------------------------------

def fixed_baseline_rows(annual: DataFrame) -> DataFrame:
    """Each annual row with its airport's 2019 total, whatever years are selected later."""
    return with_baseline(annual, ["airport_id"], "total_pax", F.col("year") == BASELINE_YEAR,
                         "baseline_pax").select("airport_id", "year", "total_pax", "baseline_pax")


def recovery_rows(annual: DataFrame, dim: DataFrame) -> DataFrame:
    based = fixed_baseline_rows(annual)
    codes = bounded_broadcast(dim.select("airport_id", "iata_code"))
    return (based.join(codes, "airport_id", "left")
            .select("airport_id", "iata_code", "year", "total_pax", "baseline_pax",
                    pct("total_pax", "baseline_pax").alias("recovery_pct")))


def system_recovery_rows(annual: DataFrame) -> DataFrame:
    r = ratio_to_fixed_year(annual, [], "year", "total_pax", BASELINE_YEAR)
    return r.select("year", F.col("total").alias("total_pax"), F.col("baseline").alias("baseline_pax"),
                    "recovery_pct")


def ranking_rows(recovery: DataFrame) -> DataFrame:
    ranked = with_rank(recovery.where(F.col("recovery_pct").isNotNull()), ["year"], "recovery_pct")
    lowest = ranked.groupBy("year").agg(F.min("recovery_pct").alias("__lowest"))
    return ranked.join(lowest, "year").select(
        "airport_id", "iata_code", "year", "recovery_pct", "rank",
        (F.col("recovery_pct") - 100.0).alias("gap_pct"),
        (F.col("recovery_pct") >= 100.0).alias("recovered"),
        (F.col("rank") == 1).alias("is_leader"),
        (F.col("recovery_pct") == F.col("__lowest")).alias("is_laggard"))


def route_mix_rows(annual: DataFrame) -> DataFrame:
    named = {"domestic_share": "domestic_pax", "transborder_share": "transborder_pax", "intl_share": "intl_pax"}
    return shares(annual, named, "total_pax").select("airport_id", "year", *named)


def sector_recovery_rows(annual: DataFrame) -> DataFrame:
    long = annual.unpivot(["airport_id", "year"], list(SECTORS.values()), "column", "value")
    names = F.create_map(*[x for name, col in SECTORS.items() for x in (F.lit(col), F.lit(name))])
    long = long.withColumn("sector", names[F.col("column")])
    based = with_baseline(long, ["airport_id", "sector"], "value", F.col("year") == BASELINE_YEAR, "baseline")
    return based.select("airport_id", "year", "sector", "value", "baseline",
                        (F.col("value") - F.col("baseline")).alias("change"),
                        pct("value", "baseline").alias("recovery_pct"))


def yoy_rows(annual: DataFrame) -> DataFrame:
    prior = with_prior(annual, ["airport_id"], "year", "total_pax", "prior_total_pax")
    return prior.select("airport_id", "year", "total_pax", "prior_total_pax",
                        pct(F.col("total_pax") - F.col("prior_total_pax"), "prior_total_pax").alias("yoy_pct"))


def _selected_airports(dim: DataFrame, province: str) -> DataFrame:
    cities = dim.where(F.col("province") == province).select("city").distinct()
    return dim.join(cities, "city", "left_semi").select("airport_id", "city")


def sliced_rows(annual: DataFrame, dim: DataFrame, years=SLICE_YEARS, province=SLICE_PROVINCE) -> DataFrame:
    chosen = _selected_airports(dim, province)
    rows = annual.join(chosen, "airport_id")  # city filter applies before the baseline
    r = ratio_to_fixed_year(rows, ["city"], "year", "total_pax", BASELINE_YEAR)
    return (r.where(F.col("year").isin(*years))  # year filter applies after it
            .select("city", "year", F.col("total").alias("total_pax"), F.col("baseline").alias("baseline_pax"),
                    "recovery_pct"))


def province_rows(annual: DataFrame, dim: DataFrame) -> DataFrame:
    rows = annual.join(dim.select("airport_id", "province"), "airport_id")
    r = ratio_to_fixed_year(rows, ["province"], "year", "total_pax", BASELINE_YEAR)
    return r.select("province", "year", F.col("reporting").alias("airports"), F.col("total").alias("total_pax"),
                    F.col("baseline").alias("baseline_pax"), "recovery_pct")


def route_mix_shift_rows(annual: DataFrame, to_year: int = SHIFT_YEAR) -> DataFrame:
    mix = route_mix_rows(annual)
    a = mix.where(F.col("year") == BASELINE_YEAR).alias("a")
    b = mix.where(F.col("year") == to_year).alias("b")
    j = a.join(b, "airport_id")
    return j.select(
        "airport_id",
        F.col("a.domestic_share").alias(f"domestic_share_{BASELINE_YEAR}"),
        F.col("b.domestic_share").alias(f"domestic_share_{to_year}"),
        (F.col("b.domestic_share") - F.col("a.domestic_share")).alias("domestic_change"),
        (F.col("b.transborder_share") - F.col("a.transborder_share")).alias("transborder_change"),
        (F.col("b.intl_share") - F.col("a.intl_share")).alias("intl_change"),
    )


def scorecard_rows(annual: DataFrame, dim: DataFrame, year: int = SCORECARD_YEAR) -> DataFrame:
    rec = recovery_rows(annual, dim)
    ranks = ranking_rows(rec).select("airport_id", "year", "rank")
    yoy = yoy_rows(annual).select("airport_id", "year", "yoy_pct")
    system = (system_recovery_rows(annual).where(F.col("year") == year)
              .select(F.col("recovery_pct").alias("system_recovery_pct")))
    system_one = system.agg(F.max("system_recovery_pct").alias("system_recovery_pct"))  # exactly one row
    cities = bounded_broadcast(dim.select("airport_id", "city"))
    rows = (rec.where(F.col("year") == year)
            .join(yoy, ["airport_id", "year"], "left")
            .join(ranks, ["airport_id", "year"], "left")
            .join(cities, "airport_id", "left"))
    return (attach_scalars(rows, system_one)
            .select("airport_id", "iata_code", "city", "total_pax", "baseline_pax", "recovery_pct",
                    "yoy_pct", "rank", "system_recovery_pct"))


# Monthly airport measures ----------------------------------------------------------------------

def same_month_recovery_rows(monthly: DataFrame) -> DataFrame:
    based = with_same_month_baseline(monthly, ["airport_id"], "total_pax", BASELINE_YEAR, "baseline_pax")
    return (based.where(F.col("date_key") >= RECOVERY_FROM_KEY)
            .select("airport_id", "date_key", "total_pax", "baseline_pax",
                    pct("total_pax", "baseline_pax").alias("recovery_pct")))


def rolling_rows(monthly: DataFrame, months: int = 12) -> DataFrame:
    return (trailing_months(monthly, ["airport_id"], "total_pax", months)
            .select("airport_id", "date_key", F.col("rolling_total").alias("rolling_total_pax"), "months_present"))


def milestone_rows(monthly: DataFrame) -> DataFrame:
    rec = same_month_recovery_rows(monthly)
    recovered = (F.col("total_pax").isNotNull() & F.col("baseline_pax").isNotNull()
                 & (F.col("baseline_pax") > 0) & (F.col("total_pax") >= F.col("baseline_pax")))
    per_airport = rec.groupBy("airport_id").agg(
        F.min(F.when(recovered, F.col("date_key"))).alias("first_recovered_month"),
        F.count_if(recovered).cast("int").alias("months_recovered"))
    # airports with fact rows but none from 2020 on still get a row
    airports = monthly.select("airport_id").distinct()
    return (airports.join(per_airport, "airport_id", "left")
            .select("airport_id", "first_recovered_month",
                    F.coalesce("months_recovered", F.lit(0)).alias("months_recovered")))


def trend_rows(monthly: DataFrame, calendar: DataFrame) -> DataFrame:
    per_month = monthly.groupBy("date_key").agg(
        F.count("total_pax").alias("airports_reporting"),
        F.sum("total_pax").alias("total_pax"), F.sum("total_screened").alias("total_screened"))
    return (calendar.join(per_month, "date_key", "left")
            .select("date_key", "year", "month_name",
                    F.coalesce("airports_reporting", F.lit(0)).alias("airports_reporting"),
                    "total_pax", "total_screened")
            .orderBy("date_key"))


def airport_detail_rows(monthly: DataFrame, dim: DataFrame, calendar: DataFrame,
                        years=SLICE_YEARS, province=SLICE_PROVINCE) -> DataFrame:
    chosen = _selected_airports(dim, province)
    based = with_same_month_baseline(monthly, ["airport_id"], "total_pax", BASELINE_YEAR, "baseline_pax")
    months = calendar.where(F.col("year").isin(*years)).select("date_key")
    rows = based.join(chosen, "airport_id").join(months, "date_key", "left_semi")
    named = {"domestic_pct": "domestic_pax", "transborder_pct": "transborder_pax", "intl_pct": "intl_pax"}
    return (shares(rows, named, "total_pax")
            .select("airport_id", "city", "date_key", "total_pax", *named, "baseline_pax",
                    pct("total_pax", "baseline_pax").alias("recovery_pct")))


def city_trend_rows(monthly: DataFrame, dim: DataFrame, cities: Sequence[str], years: Sequence[int]) -> DataFrame:
    """Monthly passengers, route mix and recovery of all airports of the named cities together.

    A city is chosen by its exact name; naming it twice, or one that no airport has, changes nothing.
    The 2019 figures stay whatever years are chosen.
    """
    chosen = dim.where(F.col("city").isin(*cities)).select("airport_id").distinct()
    parts = {"domestic_pct": "domestic_pax", "transborder_pct": "transborder_pax", "intl_pct": "intl_pax"}
    totals = (monthly.where(key_year("date_key").isin(BASELINE_YEAR, *years)).join(chosen, "airport_id", "left_semi")
              .groupBy("date_key").agg(*(F.sum(c).alias(c) for c in ("total_pax", *parts.values()))))
    based = with_same_month_baseline(totals, [], "total_pax", BASELINE_YEAR, "baseline_pax")
    return (shares(based.where(key_year("date_key").isin(*years)), parts, "total_pax")
            .select("date_key", "total_pax", *parts, "baseline_pax", pct("total_pax", "baseline_pax").alias("recovery_pct")))


# Airline measures -------------------------------------------------------------------------------

def airline_recovery_rows(airline: DataFrame) -> DataFrame:
    long = (airline.unpivot(["date_key"], AIRLINE_ADDITIVE, "measure", "value")
            .select(key_year("date_key").alias("year"), key_month("date_key").alias("month"), "measure", "value"))
    base = long.where(F.col("year") == BASELINE_YEAR).select("month", "measure", F.col("value").alias("base"))
    both = F.col("value").isNotNull() & F.col("base").isNotNull()
    return (long.join(base, ["month", "measure"], "left")
            .groupBy("year", "measure").agg(
                F.count_if(both).cast("int").alias("months_compared"),
                F.sum(F.when(both, F.col("value"))).alias("value_sum"),
                F.sum(F.when(both, F.col("base"))).alias("baseline_sum"))
            .select("year", "measure", "months_compared", "value_sum", "baseline_sum",
                    pct("value_sum", "baseline_sum").alias("recovery_pct")))


def load_factor_rows(airline: DataFrame) -> DataFrame:
    per_year = (airline.select(key_year("date_key").alias("year"), "load_factor")
                .groupBy("year").agg(
                    F.count("load_factor").cast("int").alias("months"),
                    # exact decimal sum, then one division: independent of summation order
                    (F.sum(F.col("load_factor").cast("decimal(38,6)")).cast("double")
                     / F.count("load_factor")).alias("avg_load_factor"),
                    F.min("load_factor").alias("min_load_factor"),
                    F.max("load_factor").alias("max_load_factor")))
    base = per_year.where(F.col("year") == BASELINE_YEAR).agg(F.max("avg_load_factor").alias("baseline_avg"))
    return (attach_scalars(per_year, base)
            .select("*", (F.col("avg_load_factor") - F.col("baseline_avg")).alias("change_points")))


def airline_performance_rows(airline: DataFrame) -> DataFrame:
    based = with_same_month_baseline(airline, [], "total_revenue", BASELINE_YEAR, "__rev_base")
    based = with_same_month_baseline(based, [], "passengers", BASELINE_YEAR, "__pax_base")
    return (based.where(F.col("date_key") >= RECOVERY_FROM_KEY)
            .select("date_key", "load_factor", "passengers", "total_revenue",
                    pct("total_revenue", "__rev_base").alias("revenue_recovery_pct"),
                    pct("passengers", "__pax_base").alias("passenger_recovery_pct")))


# Queries over a folder of source tables ------------------------------------------------------

def _annual(spark: SparkSession, sf_dir: str) -> tuple[Extracts, DataFrame]:
    ex = read_extracts(spark, sf_dir)
    return ex, build_star(ex).annual


def _monthly(spark: SparkSession, sf_dir: str) -> tuple[Extracts, DataFrame]:
    ex = read_extracts(spark, sf_dir)
    return ex, build_star(ex).monthly


def fixed_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    return fixed_baseline_rows(_annual(spark, sf_dir)[1])


def recovery_by_airport(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each airport's annual passengers as a percentage of its own 2019 passengers."""
    ex, annual = _annual(spark, sf_dir)
    return recovery_rows(annual, dim_airport(ex.airports))


def recovery_system(spark: SparkSession, sf_dir: str) -> DataFrame:
    return system_recovery_rows(_annual(spark, sf_dir)[1])


def recovery_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    ex, annual = _annual(spark, sf_dir)
    return ranking_rows(recovery_rows(annual, dim_airport(ex.airports)))


def route_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    return route_mix_rows(_annual(spark, sf_dir)[1])


def sector_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sector_recovery_rows(_annual(spark, sf_dir)[1])


def yoy_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    return yoy_rows(_annual(spark, sf_dir)[1])


def sliced_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    ex, annual = _annual(spark, sf_dir)
    return sliced_rows(annual, dim_airport(ex.airports))


def province_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    ex, annual = _annual(spark, sf_dir)
    return province_rows(annual, dim_airport(ex.airports))


def route_mix_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    return route_mix_shift_rows(_annual(spark, sf_dir)[1])


def report_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    ex, annual = _annual(spark, sf_dir)
    return scorecard_rows(annual, dim_airport(ex.airports))


def monthly_recovery_same_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return same_month_recovery_rows(_monthly(spark, sf_dir)[1])


def rolling_12_month_traffic(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rolling_rows(_monthly(spark, sf_dir)[1])


def recovery_milestone_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return milestone_rows(_monthly(spark, sf_dir)[1])


def monthly_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    star = build_star(read_extracts(spark, sf_dir))
    return trend_rows(star.monthly, star.dim_date)


def star_join_monthly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly fact rows with airport and calendar attributes, keeping the fact's grain."""
    star: Star = build_star(read_extracts(spark, sf_dir))
    airports = bounded_broadcast(star.dim_airport.select("airport_id", "iata_code", "city", "province"))
    calendar = F.broadcast(star.dim_date)  # one row per month of a bounded span
    return (star.monthly.join(airports, "airport_id", "left").join(calendar, "date_key", "left")
            .select("airport_id", "iata_code", "city", "province", "date_key", "year", "month_num",
                    "month_name", "quarter", "is_baseline", "is_pandemic", "total_screened", "total_pax",
                    "domestic_pax", "transborder_pax", "intl_pax", "non_pax"))


def report_airport_detail(spark: SparkSession, sf_dir: str) -> DataFrame:
    star = build_star(read_extracts(spark, sf_dir))
    return airport_detail_rows(star.monthly, star.dim_airport, star.dim_date)


def city_selection_trend(spark: SparkSession, sf_dir: str, cities: Sequence[str] = TREND_CITIES, years: Sequence[int] = TREND_YEARS) -> DataFrame:
    """Monthly trend of the cities and years that a report's reader picks by name."""
    ex = read_extracts(spark, sf_dir)
    return city_trend_rows(build_star(ex).monthly, dim_airport(ex.airports), cities, years)


def airline_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    return airline_recovery_rows(build_star(read_extracts(spark, sf_dir)).airline)


def load_factor_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_factor_rows(build_star(read_extracts(spark, sf_dir)).airline)


def report_airline_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return airline_performance_rows(build_star(read_extracts(spark, sf_dir)).airline)
