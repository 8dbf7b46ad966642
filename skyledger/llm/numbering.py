"""Gapless numbering of rows in a given order without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, name: str, groups: list[str], share: Column, order: list[str],
             buckets: int = 4096) -> DataFrame:
    """Add ``name``, the rank of each row from 0 within its group, and ``name_rows``, the group's size.

    ``share`` is a double in [0, 1) that rises with the wanted order and spreads rows evenly; rows
    with the same share are ordered by ``order``. Each group is cut into ``buckets`` ranges of the
    share: rows are ranked within a range, then moved up by the rows of the ranges before it. So a
    task sorts one range, and only the ranges' sizes of a group, at most ``buckets``, meet.
    """
    bucket, before = f"{name}_bucket", f"{name}_before"
    cut = df.withColumn(f"{name}_share", share).withColumn(bucket, F.floor(F.col(f"{name}_share") * buckets).cast("int"))
    sizes = cut.groupBy(*groups, bucket).agg(F.count(F.lit(1)).alias("_size"))
    whole = Window.partitionBy(*groups)
    sizes = sizes.select(
        *(F.col(g).alias(f"_{g}") for g in groups), F.col(bucket).alias("_bucket"),
        (F.sum("_size").over(whole.orderBy(bucket)) - F.col("_size")).alias(before),
        F.sum("_size").over(whole).alias(f"{name}_rows"))
    same = F.col(bucket) == F.col("_bucket")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_{g}"))
    within = Window.partitionBy(*groups, bucket).orderBy(f"{name}_share", *order)
    return (cut.join(sizes, same)
            .withColumn(name, F.col(before) + F.row_number().over(within) - 1)
            .drop("_bucket", bucket, before, f"{name}_share", *(f"_{g}" for g in groups)))


def even_share(*columns: str | Column, seed: int = 0) -> Column:
    """A pseudo-random double in [0, 1) that depends on the columns and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) / F.lit(float(1 << 52))
