"""Intermediate tables of the text jobs, written once to the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.tables import new_run_id, work_path


@contextmanager
def shuffles_cleared(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop the shuffle files of each query when it ends, as its stored result replaces them."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder of the shared storage and return it as read from there.

    This cuts the lineage and survives lost executors, as Spark commits finished tasks only.
    """
    spark = df.sparkSession
    path = work_path(spark, "llm", f"{name}-{new_run_id()}")
    with shuffles_cleared(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, name: str, key: str) -> DataFrame:
    """Like ``stored``, but dealt into buckets by ``key``, so that a later join or grouping by it needs no shuffle.

    Spark knows the buckets of tables in its catalog only. The table leaves it again at once; its files stay.
    """
    spark = df.sparkSession
    table = f"{name}_{new_run_id()}".replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.write.format("parquet").option("compression", "zstd").option("path", work_path(spark, "llm", table))
     .bucketBy(buckets, key).saveAsTable(table))
    found = spark.table(table)
    found.schema  # resolves the table while the catalog has it
    spark.sql(f"DROP TABLE {table}")
    return found
