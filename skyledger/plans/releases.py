"""Release-aware views of the monthly screening extract.

The screening extract is republished over time: cells repeat exactly, and revisions replace a
cell's value with a later release. These jobs find repeats and revisions, reduce the extract to
its latest published figures, list what changed since a watermark, quarantine rows that cannot
load, and keep the monthly fact current by merging releases into a month-partitioned store.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from skyledger.functions.periods import is_mon_yy, key_year, month_key, month_key_of_valid
from skyledger.functions.values import integer_part, is_junk
from skyledger.operators.releases import (
    SCREENING_CELL,
    changes_since,
    latest_versions,
    merge_versions,
    repeated_cells,
    revisions,
    version_order,
)
from skyledger.operators.reshape import bounded_broadcast
from skyledger.plans.star import conform_to_spec, monthly_counted, monthly_fact_from_counted, store
from skyledger.sources.staging import read_extracts, source_path
from skyledger.sources.tables import (
    commit_version,
    committed_parts,
    new_run_id,
    read_committed,
    shared_dir,
    source_store,
    version_path,
    work_path,
)
from skyledger.specs import FACT_AIRPORT_MONTHLY, MONTHLY_MEASURES

CHANGE_WATERMARK = datetime(2025, 1, 1, tzinfo=timezone.utc)
TOP_POINTS_YEAR = 2025
TOP_POINTS = 20
TOTAL_PASSENGERS = "Total passengers"
CLEAN = "clean"
OUTCOMES = 5  # clean, and the four reasons of ``classify_rows``
QUARANTINE_COLUMNS = ("ref_date", "geo", "screening_point", "screened_traffic", "value", "released_at")


def staging_repeated_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repeated_cells(read_extracts(spark, sf_dir).monthly)


def latest_release_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Latest published row per screening cell, written as ``screening_snapshot``."""
    snapshot = latest_versions(read_extracts(spark, sf_dir).monthly)
    return store(spark, "screening_snapshot", snapshot)


def revision_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return revisions(read_extracts(spark, sf_dir).monthly)


def changed_cells_since(spark: SparkSession, sf_dir: str) -> DataFrame:
    return changes_since(read_extracts(spark, sf_dir).monthly, CHANGE_WATERMARK)


def classify_rows(monthly: DataFrame, airports: DataFrame) -> DataFrame:
    """Each screening row with the first check it fails, or a null reason when it can load."""
    aliases = bounded_broadcast(airports.select(F.col("geo_name_monthly").alias("__alias")).distinct()
                                .withColumn("__mapped", F.lit(True)))
    tagged = monthly.join(aliases, monthly["geo"] == aliases["__alias"], "left")
    reason = (F.when(month_key("ref_date", "fixed").isNull(), F.lit("bad_period"))
              .when(F.col("__mapped").isNull(), F.lit("unmapped_geo"))
              .when(~F.coalesce(F.col("screened_traffic").isin(*MONTHLY_MEASURES), F.lit(False)),
                    F.lit("unknown_label"))
              .when(is_junk("value"), F.lit("bad_value")))
    return tagged.select(*monthly.columns, reason.alias("reason"))


@contextmanager
def files_side_by_side(spark: SparkSession, most: int) -> Iterator[None]:
    """Let a task write to ``most`` partitions at once, so that it needn't sort its rows by partition first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def quarantine_bad_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows that cannot load, with their first failing check.

    One pass writes every screening row once, partitioned by outcome: ``outcome=clean`` holds
    the rows to load and every other partition is the quarantine, named by its reason.
    """
    ex = read_extracts(spark, sf_dir)
    root = work_path(spark, "quarantine")
    version = new_run_id()
    outcome = F.coalesce(F.col("reason"), F.lit(CLEAN))
    with files_side_by_side(spark, OUTCOMES):
        (classify_rows(ex.monthly, ex.airports).withColumn("outcome", outcome)
         .write.partitionBy("outcome").parquet(f"{version_path(root, version)}/screening_rows"))
    commit_version(spark, root, version, ["screening_rows"])
    rows = read_committed(spark, root, "screening_rows", version)
    return rows.where(F.col("outcome") != CLEAN).select(*QUARANTINE_COLUMNS, "reason")


def clean_screening_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows that passed every check in the latest committed quarantine run under ``root``."""
    return read_committed(spark, root, "screening_rows").where(F.col("outcome") == CLEAN).drop("reason", "outcome")


def top_screening_points(spark: SparkSession, sf_dir: str, year: int = TOP_POINTS_YEAR,
                         top: int = TOP_POINTS) -> DataFrame:
    """The busiest screening points of a year by passengers, from the latest published figures."""
    snapshot = latest_versions(read_extracts(spark, sf_dir).monthly)
    rows = (snapshot.where(F.col("screened_traffic") == TOTAL_PASSENGERS)
            .where(key_year(month_key("ref_date", "fixed")) == year)
            .groupBy("geo", "screening_point").agg(F.sum(integer_part("value")).alias("total_pax"))
            .where(F.col("total_pax").isNotNull()))
    # A top-k report: the sort-and-limit keeps ``top`` rows per task before one small merge.
    best = rows.orderBy(F.col("total_pax").desc(), "geo", "screening_point").limit(top)
    order = Window.orderBy(F.col("total_pax").desc(), "geo", "screening_point")  # over ``top`` rows
    ranked = best.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.select("rank", "geo", "screening_point", "total_pax")


# Merging releases into the stored monthly fact ---------------------------------------------------

# Schema of the stored cells: the latest version of every cell, partitioned by merge and month.
CELLS_SCHEMA = StructType([*[StructField(c, StringType(), True) for c in SCREENING_CELL],
                           StructField("released_at", TimestampType(), True),
                           StructField("value", StringType(), True),
                           StructField("status", StringType(), True)])
PARTITIONS = [StructField("v", StringType(), True), StructField("date_key", IntegerType(), True)]


def read_months(spark: SparkSession, root: str, name: str, schema: StructType, months: dict[int, str]) -> DataFrame:
    """Stored rows of ``months``, each month from the merge that last wrote it."""
    fields = [f for f in schema.fields if f.name != "date_key"] + PARTITIONS
    if not months:
        return spark.createDataFrame([], StructType(fields)).drop("v")
    paths = sorted({version_path(f"{root}/{name}", v) for v in months.values()})
    stored = spark.read.schema(StructType(fields)).option("basePath", f"{root}/{name}").parquet(*paths)
    # Only partition columns are compared, so files of other months are never opened.
    return stored.where(F.concat_ws("/", "v", "date_key").isin([f"{v}/{k}" for k, v in months.items()])).drop("v")


def merge_release(spark: SparkSession, root: str, release: DataFrame, airports: DataFrame) -> str:
    """Merge ``release`` rows into the monthly fact stored under ``root``; returns the merge's version.

    The store keeps the latest version of every cell and the fact, both partitioned by month. A
    merge reads the stored cells of the months that the release touches, writes those months anew
    under a version of its own and commits the version last. So its cost follows the release and
    its months, not earlier releases; readers see all of a merge or nothing; and nothing written
    before is changed. Merging is order-free and idempotent: the latest version of a cell wins
    however often and in whatever order releases arrive. One merge at a time may run on a store.
    """
    shared_dir(spark)
    keyed = release.where(is_mon_yy("ref_date")).withColumn("date_key", month_key_of_valid("ref_date", "fixed"))
    cell = (*SCREENING_CELL, "date_key")
    version = new_run_id()
    # The months are a bounded set: their keys span at most a century.
    touched = [r.date_key for r in keyed.select("date_key").distinct().collect()]
    if not touched:
        return version
    held = committed_parts(spark, root)
    before = read_months(spark, root, "cells", CELLS_SCHEMA, {k: held[str(k)] for k in touched if str(k) in held})
    # Adaptive execution splits a month that holds most of a release over several tasks.
    (merge_versions(before, keyed, cell, together="date_key")
     .write.partitionBy("date_key").parquet(version_path(f"{root}/cells", version)))
    cells = read_months(spark, root, "cells", CELLS_SCHEMA, dict.fromkeys(touched, version))
    fact = monthly_fact_from_counted(monthly_counted(cells.drop("date_key")), airports)
    (fact.hint("rebalance", "date_key").write.partitionBy("date_key")
     .parquet(version_path(f"{root}/fact", version)))
    commit_version(spark, root, version, [str(k) for k in touched])
    return version


def read_merged_fact(spark: SparkSession, root: str) -> DataFrame:
    """The monthly fact kept by ``merge_release`` under ``root``, in table column order; empty
    before the first release with a keyed row."""
    months = {int(k): v for k, v in committed_parts(spark, root).items()}
    schema = StructType([f for f in FACT_AIRPORT_MONTHLY.schema.fields if f.name != "fact_id"])
    return conform_to_spec(read_months(spark, root, "fact", schema, months), FACT_AIRPORT_MONTHLY).drop("fact_id")


def upsert_release_into_monthly_fact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly fact where each cell counts once, at its latest published value.

    Each source has one store, into which every run merges what the extract then holds. When a file of
    the extract or the lookup is replaced or removed, a new store begins.
    """
    ex = read_extracts(spark, sf_dir)
    root = source_store(spark, "monthly_upsert", source_path(sf_dir, "screened_monthly"), source_path(sf_dir, "airports"))
    merge_release(spark, root, ex.monthly, ex.airports)
    return read_merged_fact(spark, root)
