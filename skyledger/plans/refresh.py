"""Staging and the full star-schema refresh.

``stage`` lands the four source tables unchanged as staging tables. ``refresh`` rebuilds the
whole star schema from the extracts: it builds the five tables and validates them before it
writes anything (repeated keys and nulls in required columns stop the refresh), writes them into
a new version folder (dimensions first), runs the data-quality report on the written tables, and
commits the version last. Readers resolve the latest committed version, so they never see half a refresh; a run
stopped part way leaves an uncommitted folder that no reader picks up, and simply runs again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.checks import union_all
from skyledger.plans.audits import not_null_violations, primary_key_violations, quality_report
from skyledger.plans.star import Star, build_star, conform_to_spec, with_fact_id
from skyledger.sources.staging import Extracts, read_extracts
from skyledger.sources.tables import (
    commit_version,
    new_run_id,
    publish_tables,
    read_committed,
    version_path,
    work_path,
)
from skyledger.specs import DIM_AIRPORT, DIM_DATE, FACT_AIRLINE_MONTHLY, FACT_AIRPORT_ANNUAL, FACT_AIRPORT_MONTHLY

STAR_ORDER = (DIM_AIRPORT, DIM_DATE, FACT_AIRPORT_ANNUAL, FACT_AIRPORT_MONTHLY, FACT_AIRLINE_MONTHLY)


class StarValidationError(RuntimeError):
    """The built tables break a key or required-column rule; nothing was written."""


def _row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()])


def stage(spark: SparkSession, ex: Extracts, root: str) -> DataFrame:
    """Write every source table unchanged into a committed staging version; report its shape."""
    tables = ex.by_name()
    version = publish_tables(spark, root, tables)
    written = {name: read_committed(spark, root, name, version) for name in tables}
    counts = _row_counts(spark, written)
    widths = spark.createDataFrame([(name, len(df.columns)) for name, df in written.items()],
                                   "table_name string, column_count int")
    return counts.join(F.broadcast(widths), "table_name").select("table_name", "row_count", "column_count")


def reset_star_schema(spark: SparkSession, root: str) -> str:
    """Commit an empty, typed version of the five tables under ``root``: the schema with no rows,
    which readers see until the next refresh commits. Returns the version."""
    empty = {spec.name: spark.createDataFrame([], spec.schema) for spec in STAR_ORDER}
    return publish_tables(spark, root, empty)


def star_tables(star: Star) -> dict[str, DataFrame]:
    return {
        "dim_airport": conform_to_spec(star.dim_airport, DIM_AIRPORT),
        "dim_date": conform_to_spec(star.dim_date, DIM_DATE),
        "fact_airport_annual": with_fact_id(star.annual, FACT_AIRPORT_ANNUAL),
        "fact_airport_monthly": with_fact_id(star.monthly, FACT_AIRPORT_MONTHLY),
        "fact_airline_monthly": with_fact_id(star.airline, FACT_AIRLINE_MONTHLY),
    }


def require_valid(tables: dict[str, DataFrame]) -> None:
    """Raise ``StarValidationError`` if a star-schema table repeats a key or lacks a required value."""
    # Only per-table counts come back: at most one row per table, and one per required column.
    repeated = {r.table_name: r.keys for r in primary_key_violations(tables)
                .groupBy("table_name").agg(F.count(F.lit(1)).alias("keys")).collect()}
    nulls = {(r.table_name, r.column_name): r.null_rows
             for r in not_null_violations(tables).where(F.col("null_rows") > 0).collect()}
    if repeated or nulls:
        raise StarValidationError(f"nothing was written: repeated key values per table {repeated}, null required values {nulls}")


def refresh(spark: SparkSession, ex: Extracts, root: str) -> DataFrame:
    """Rebuild, validate, write, report and commit the star schema under ``root``; row counts per table."""
    star = build_star(ex)
    require_valid(star.tables())  # its facts are checkpointed, so they are not built again for writing
    version = new_run_id()
    base = version_path(root, version)
    for name, df in star_tables(star).items():  # dimensions before facts
        df.write.parquet(f"{base}/{name}")
    written = {spec.name: spark.read.parquet(f"{base}/{spec.name}") for spec in STAR_ORDER}
    quality_report(star_of(written), ex.annual).write.parquet(f"{base}/data_quality_report")
    commit_version(spark, root, version, [spec.name for spec in STAR_ORDER] + ["data_quality_report"])
    return _row_counts(spark, {spec.name: read_committed(spark, root, spec.name, version) for spec in STAR_ORDER})


def star_of(tables: dict[str, DataFrame]) -> Star:
    """The star over written tables."""
    return Star(dim_airport=tables["dim_airport"], dim_date=tables["dim_date"], annual=tables["fact_airport_annual"],
                monthly=tables["fact_airport_monthly"], airline=tables["fact_airline_monthly"])


# Queries over a folder of source tables ------------------------------------------------------

def stage_raw_extracts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the three extracts and the airport lookup unchanged as staging tables."""
    return stage(spark, read_extracts(spark, sf_dir), work_path(spark, "staging"))


def refresh_star_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the whole star schema from the raw extracts and report each table's row count."""
    return refresh(spark, read_extracts(spark, sf_dir), work_path(spark, "star"))
