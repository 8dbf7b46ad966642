"""Ranks within groups of any size.

A window over a group ranks all of its rows in one task. Here rows are cut into ranges by group and value
first; each range is ranked by itself, and moved down by the rows of its group in the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.sources.tables import shared_dir


def with_rank(df: DataFrame, group: Sequence[str], value: str, out: str = "rank") -> DataFrame:
    """Add ``out``, the rank of each row in its group from 1 for the greatest ``value``; equal values share a rank.

    The group's columns must not be null.
    """
    shared_dir(df.sparkSession)
    # Rows with the same group and value always fall into one range. Stored, the ranges stay as they are.
    ranged = df.repartitionByRange(*group, F.desc(value)).withColumn("__range", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy(*group, "__range").agg(F.count(F.lit(1)).alias("__rows"))
    ranges = Window.partitionBy(*group).orderBy("__range")  # one row for each range of a group
    before = sizes.select(*group, "__range", (F.sum("__rows").over(ranges) - F.col("__rows")).alias("__before"))
    within = Window.partitionBy(*group, "__range").orderBy(F.desc(value))
    return (ranged.join(before, [*group, "__range"])
            .withColumn(out, (F.col("__before") + F.rank().over(within)).cast("int")).select(*df.columns, out))
