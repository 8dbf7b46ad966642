"""Surrogate keys numbered 1..n without a single-partition pass.

Rows are spread over hash buckets of their grain key, numbered within each bucket by a window,
and shifted by the sizes of the buckets before them. Only the bucket sizes (one row per bucket)
meet in one place, so the numbering scales with the cluster and a hot grain value cannot
concentrate work: the grain key is unique per row, so buckets are even.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.tables import shared_dir


def assign_surrogate_ids(df: DataFrame, grain: Sequence[str], id_col: str = "fact_id",
                         buckets: int | None = None, materialize: bool = True) -> DataFrame:
    """Add ``id_col`` holding 1..n, each value once, as the first column.

    Numbering reads its input twice (bucket sizes, then numbers), so by default the input is
    first checkpointed into the shared checkpoint folder: an aggregated fact is small, and
    neither pass recomputes it from the extract it came from.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if materialize:
        shared_dir(spark)  # makes sure a checkpoint folder is set
        df = df.checkpoint(eager=True)
    numbered = (df.withColumn("__bucket", F.pmod(F.xxhash64(*grain), F.lit(buckets)))
                .withColumn("__rn", F.row_number().over(
                    Window.partitionBy("__bucket").orderBy(*[F.col(c).asc_nulls_first() for c in grain]))))
    sizes = numbered.groupBy("__bucket").agg(F.max("__rn").alias("__n"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # ``offsets`` holds at most ``buckets`` rows, a bound fixed by configuration.
    out = numbered.join(F.broadcast(offsets), "__bucket")
    ident = (F.col("__offset") + F.col("__rn")).cast("long").alias(id_col)
    return out.select(ident, *[c for c in df.columns if c != id_col])
