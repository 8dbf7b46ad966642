"""Data-quality audits of the star schema and its staging extracts.

The first group reproduces the warehouse's standing checks (row reconciliation, orphans,
completeness, status flags, component sums, non-positive totals); the second extends them
(constraint checks, the screening identity, completeness of every measure, period and value
profiles, unmapped names, shared aliases, repeated cells). Checks report; none has a threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.names import loose_name
from skyledger.functions.periods import century_dependent, is_mon_yy, month_key, year_key
from skyledger.functions.values import has_fraction, is_blank, is_junk, is_number
from skyledger.operators.checks import (
    attach_scalars,
    duplicate_keys,
    grain_summary,
    null_counts,
    orphan_count,
    union_all,
)
from skyledger.operators.reshape import attach_dimension, bounded_broadcast
from skyledger.plans.star import Star, build_star
from skyledger.sources.staging import Extracts, read_extracts
from skyledger.specs import (
    EXTRACTS,
    FACT_AIRLINE_MONTHLY,
    FACT_AIRPORT_ANNUAL,
    FACT_AIRPORT_MONTHLY,
    NATIONAL_GEO,
    STAR_TABLES,
    STATUS_NOT_AVAILABLE,
    STATUS_SUPPRESSED,
)

ANNUAL_YEARS_EXPECTED = 6


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def _star(spark: SparkSession, sf_dir: str) -> tuple[Extracts, Star]:
    ex = read_extracts(spark, sf_dir)
    return ex, build_star(ex)


# The standing checks, as functions of the star ------------------------------------------------

def missing_airport_months(star: Star) -> DataFrame:
    """Airports x calendar months - monthly fact rows: a net figure that can be negative."""
    a = _count(star.dim_airport, "a")
    d = _count(star.dim_date, "d")
    f = _count(star.monthly, "f")
    return attach_scalars(a, d, f).select(
        (F.col("a") * F.col("d") - F.col("f")).alias("missing_airport_month_rows"))


def missing_airport_years(star: Star) -> DataFrame:
    """Airports x six years - annual fact rows, net."""
    a = _count(star.dim_airport, "a")
    f = _count(star.annual, "f")
    return attach_scalars(a, f).select(
        (F.col("a") * ANNUAL_YEARS_EXPECTED - F.col("f")).alias("missing_airport_year_rows"))


def orphan_monthly_airports(star: Star) -> DataFrame:
    return orphan_count(star.monthly, "airport_id", star.dim_airport, "airport_id") \
        .withColumnRenamed("orphan_rows", "orphan_airport_monthly_rows")


def orphan_monthly_dates(star: Star) -> DataFrame:
    return orphan_count(star.monthly, "date_key", star.dim_date, "date_key") \
        .withColumnRenamed("orphan_rows", "orphan_airport_monthly_dates")


def orphan_airline_dates(star: Star) -> DataFrame:
    return orphan_count(star.airline, "date_key", star.dim_date, "date_key") \
        .withColumnRenamed("orphan_rows", "orphan_airline_monthly_dates")


def null_pct(df: DataFrame, col: str, name: str) -> DataFrame:
    """100 x rows with ``col`` null / all rows, to one decimal (halves away from zero); null when empty."""
    pct = F.try_divide(F.count_if(F.col(col).isNull()) * F.lit(100.0), F.count(F.lit(1)))
    return df.agg(F.round(pct, 1).alias(name))


def status_audit(annual: DataFrame) -> DataFrame:
    """(status, row_count) per non-null status over every annual staging row."""
    return (annual.where(F.col("status").isNotNull())
            .groupBy("status").agg(F.count(F.lit(1)).alias("row_count")))


def component_variance(fact: DataFrame, parts: list[str], total: str, keys: list[str]) -> DataFrame:
    """Rows whose parts do not add up to the total; a null anywhere exempts the row."""
    parts_sum = sum((F.col(p) for p in parts[1:]), F.col(parts[0]))
    variance = parts_sum - F.col(total)
    return (fact.where(variance != 0)  # null parts give null: unknown rows drop out
            .select(*keys, *parts, total, variance.alias("variance")))


def annual_component_variance(star: Star) -> DataFrame:
    return component_variance(star.annual, ["domestic_pax", "transborder_pax", "intl_pax"],
                              "total_pax", ["airport_id", "year"])


def non_positive_totals(star: Star) -> DataFrame:
    return (star.annual.where(F.col("total_pax").isNotNull() & (F.col("total_pax") <= 0))
            .select("airport_id", "year", "total_pax"))


def screened_identity(star: Star) -> DataFrame:
    """Airport-months where total screened differs from passengers plus non-passengers."""
    f = star.monthly
    variance = F.col("total_pax") + F.col("non_pax") - F.col("total_screened")
    return (f.where(variance != 0)
            .select("airport_id", "date_key", "total_screened", "total_pax", "non_pax",
                    variance.alias("variance")))


def quality_report(star: Star, annual: DataFrame) -> DataFrame:
    """One (check_name, value) row per standing check; eleven rows."""
    def scalar(df: DataFrame, col: str) -> DataFrame:
        return df.select(F.lit(col).alias("check_name"), F.col(col).cast("double").alias("value"))

    statuses = status_audit(annual).agg(
        F.coalesce(F.sum(F.when(F.col("status") == STATUS_SUPPRESSED, F.col("row_count"))), F.lit(0)).alias("status_x_rows"),
        F.coalesce(F.sum(F.when(F.col("status") == STATUS_NOT_AVAILABLE, F.col("row_count"))), F.lit(0)).alias("status_na_rows"),
    )
    return union_all([
        scalar(missing_airport_months(star), "missing_airport_month_rows"),
        scalar(missing_airport_years(star), "missing_airport_year_rows"),
        scalar(orphan_monthly_airports(star), "orphan_airport_monthly_rows"),
        scalar(orphan_monthly_dates(star), "orphan_airport_monthly_dates"),
        scalar(orphan_airline_dates(star), "orphan_airline_monthly_dates"),
        scalar(null_pct(star.monthly, "total_pax", "pct_null_total_pax"), "pct_null_total_pax"),
        scalar(null_pct(star.airline, "total_revenue", "pct_null_revenue"), "pct_null_revenue"),
        scalar(statuses, "status_x_rows"),
        scalar(statuses, "status_na_rows"),
        scalar(_count(annual_component_variance(star), "component_variance_rows"), "component_variance_rows"),
        scalar(_count(non_positive_totals(star), "non_positive_total_rows"), "non_positive_total_rows"),
    ])


# Constraint checks over the five tables --------------------------------------------------------

def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([duplicate_keys(tables[name], STAR_TABLES[name].grain, name) for name in STAR_TABLES])


def not_null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([null_counts(tables[name], [c for c in spec.required if c != "fact_id"], name)
                      for name, spec in STAR_TABLES.items()])


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    rows = []
    for spec in (FACT_AIRPORT_ANNUAL, FACT_AIRPORT_MONTHLY, FACT_AIRLINE_MONTHLY):
        for col, dim_name, dim_col in spec.references:
            rows.append(orphan_count(tables[spec.name], col, tables[dim_name], dim_col).select(
                F.lit(spec.name).alias("table_name"), F.lit(col).alias("column_name"), "orphan_rows"))
    return union_all(rows)


def grain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([grain_summary(tables[spec.name], spec.grain, spec.name)
                      for spec in (FACT_AIRPORT_ANNUAL, FACT_AIRPORT_MONTHLY, FACT_AIRLINE_MONTHLY)])


def completeness(tables: dict[str, DataFrame]) -> DataFrame:
    """Null share of every measure column of the three facts."""
    parts = []
    for spec in (FACT_AIRPORT_ANNUAL, FACT_AIRPORT_MONTHLY, FACT_AIRLINE_MONTHLY):
        df = tables[spec.name]
        cols = spec.measures
        wide = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = wide.unpivot(["__rows"], cols, "column_name", "null_rows")
        parts.append(long.select(
            F.lit(spec.name).alias("table_name"), "column_name", F.col("__rows").alias("rows"),
            F.col("null_rows").cast("long").alias("null_rows"),
            F.try_divide(F.col("null_rows") * F.lit(100.0), F.col("__rows")).alias("pct_null")))
    return union_all(parts)


# Staging profiles ------------------------------------------------------------------------------

def _extracts(ex: Extracts) -> dict[str, DataFrame]:
    return {"annual_traffic": ex.annual, "screened_monthly": ex.monthly, "airline_monthly": ex.airline}


def period_profile(ex: Extracts) -> DataFrame:
    parts = []
    for name, df in _extracts(ex).items():
        if name == "annual_traffic":
            malformed = year_key("ref_date").isNull()
            dependent = F.lit(False)
        else:
            malformed = ~is_mon_yy("ref_date")
            dependent = century_dependent("ref_date")
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(malformed).alias("malformed_rows"),
                            F.count_if(dependent).alias("century_dependent_rows"))
                     .select(F.lit(name).alias("table_name"), "*"))
    return union_all(parts)


def value_profile(ex: Extracts) -> DataFrame:
    parts = []
    for name, df in _extracts(ex).items():
        parts.append(df.groupBy("status").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_number("value")).alias("numeric_rows"),
            F.count_if(is_blank("value")).alias("blank_rows"),
            F.count_if(is_junk("value")).alias("junk_rows"),
            F.count_if(has_fraction("value")).alias("fractional_rows"),
        ).select(F.lit(name).alias("table_name"), "status", "rows", "numeric_rows", "blank_rows",
                 "junk_rows", "fractional_rows"))
    return union_all(parts)


def status_profile(ex: Extracts) -> DataFrame:
    parts = []
    for name, df in _extracts(ex).items():
        label = EXTRACTS[name][1]
        parts.append(df.where(F.col("status").isNotNull()).groupBy(F.col(label).alias("label"), "status").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(is_blank("value")).alias("blank_value_rows"),
        ).select(F.lit(name).alias("table_name"), "label", "status", "rows", "blank_value_rows"))
    return union_all(parts)


def unmapped_names(ex: Extracts) -> DataFrame:
    """Area names of the airport extracts that match no alias, with a loose-match hint.

    Names are reduced to distinct values with counts before anything else, so the name
    comparison (and its Python normalisation) touches a few thousand rows, not the extract.
    """
    parts = []
    for name, df, alias_col in (("annual_traffic", ex.annual, "geo_name_annual"),
                                ("screened_monthly", ex.monthly, "geo_name_monthly")):
        names = df.groupBy("geo").agg(F.count(F.lit(1)).alias("rows"))
        aliases = ex.airports.select(F.col(alias_col).alias("alias")).distinct()
        unmatched = names.join(aliases, names["geo"] == aliases["alias"], "left_anti")
        loose_aliases = aliases.select(loose_name("alias").alias("loose")).distinct()
        flagged = (unmatched.withColumn("loose", loose_name("geo"))
                   .join(loose_aliases.withColumn("near_match", F.lit(True)), "loose", "left"))
        parts.append(flagged.select(F.lit(name).alias("table_name"), "geo", "rows",
                                    F.coalesce("near_match", F.lit(False)).alias("near_match")))
    return union_all(parts)


def shared_aliases(airports: DataFrame) -> DataFrame:
    parts = []
    for alias_col in ("geo_name_annual", "geo_name_monthly"):
        parts.append(airports.groupBy(F.col(alias_col).alias("alias"))
                     .agg(F.array_sort(F.collect_set("airport_id")).alias("airport_ids"))
                     .where(F.size("airport_ids") > 1)
                     .select(F.lit(alias_col).alias("alias_column"), "alias",
                             F.size("airport_ids").cast("long").alias("airports"), "airport_ids"))
    return union_all(parts)


# Queries over a folder of source tables ------------------------------------------------------

def data_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eleven standing checks as (check_name, value) rows."""
    ex, star = _star(spark, sf_dir)
    return quality_report(star, ex.annual)


def dq_missing_airport_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    return missing_airport_months(_star(spark, sf_dir)[1])


def dq_missing_airport_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    return missing_airport_years(_star(spark, sf_dir)[1])


def dq_orphan_airport_monthly_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return orphan_monthly_airports(_star(spark, sf_dir)[1])


def dq_orphan_airport_monthly_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return orphan_monthly_dates(_star(spark, sf_dir)[1])


def dq_orphan_airline_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return orphan_airline_dates(_star(spark, sf_dir)[1])


def dq_null_pct_total_pax(spark: SparkSession, sf_dir: str) -> DataFrame:
    return null_pct(_star(spark, sf_dir)[1].monthly, "total_pax", "pct_null_total_pax")


def dq_null_pct_revenue(spark: SparkSession, sf_dir: str) -> DataFrame:
    return null_pct(_star(spark, sf_dir)[1].airline, "total_revenue", "pct_null_revenue")


def dq_status_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return status_audit(read_extracts(spark, sf_dir).annual)


def dq_component_variance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return annual_component_variance(_star(spark, sf_dir)[1])


def dq_non_positive_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    return non_positive_totals(_star(spark, sf_dir)[1])


def dq_screened_identity(spark: SparkSession, sf_dir: str) -> DataFrame:
    return screened_identity(_star(spark, sf_dir)[1])


def check_primary_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return primary_key_violations(_star(spark, sf_dir)[1].tables())


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    return not_null_violations(_star(spark, sf_dir)[1].tables())


def check_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    return foreign_key_violations(_star(spark, sf_dir)[1].tables())


def check_grain(spark: SparkSession, sf_dir: str) -> DataFrame:
    return grain_violations(_star(spark, sf_dir)[1].tables())


def completeness_by_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    return completeness(_star(spark, sf_dir)[1].tables())


def period_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return period_profile(read_extracts(spark, sf_dir))


def value_parse_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return value_profile(read_extracts(spark, sf_dir))


def status_audit_all_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    return status_profile(read_extracts(spark, sf_dir))


def unmapped_geo_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    return unmapped_names(read_extracts(spark, sf_dir))


def shared_alias_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    return shared_aliases(read_extracts(spark, sf_dir).airports)


def _period_keys(df: DataFrame, century: str) -> DataFrame:
    return (df.where(F.col("ref_date").isNotNull()).groupBy("ref_date")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("ref_date", "rows", month_key("ref_date", century).alias("date_key")))


def period_keys_fixed_century(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct screening period label with its key under the always-2000s rule."""
    return _period_keys(read_extracts(spark, sf_dir).monthly, "fixed")


def period_keys_century_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every distinct airline period label with its key under the pivot-at-50 rule."""
    return _period_keys(read_extracts(spark, sf_dir).airline, "pivot")


def suppression_by_airport_sector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suppressed and not-available annual cells per airport, year and metric."""
    ex = read_extracts(spark, sf_dir)
    flagged = (ex.annual.where(F.col("status").isin(STATUS_SUPPRESSED, STATUS_NOT_AVAILABLE))
               .select("geo", year_key("ref_date").alias("year"), "air_passenger_traffic", "status")
               .where(F.col("year").isNotNull()))
    per_name = flagged.groupBy("geo", "year", "air_passenger_traffic").agg(
        F.count_if(F.col("status") == STATUS_SUPPRESSED).alias("suppressed_rows"),
        F.count_if(F.col("status") == STATUS_NOT_AVAILABLE).alias("unavailable_rows"))
    joined = attach_dimension(per_name, bounded_broadcast(ex.airports), "geo", "geo_name_annual", ["airport_id"])
    return joined.select("airport_id", "year", "air_passenger_traffic", "suppressed_rows", "unavailable_rows")


def airline_staging_grain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """National airline (month, metric) cells published more than once."""
    ex = read_extracts(spark, sf_dir)
    keyed = (ex.airline.where(F.col("geo") == NATIONAL_GEO)
             .select(month_key("ref_date", "pivot").alias("date_key"),
                     "operational_and_financial_statistics", "value")
             .where(F.col("date_key").isNotNull()))
    return (keyed.groupBy("date_key", "operational_and_financial_statistics")
            .agg(F.count(F.lit(1)).alias("rows"),
                 # distinct texts, with null counted as one more value
                 (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("distinct_values"))
            .where(F.col("rows") > 1))

