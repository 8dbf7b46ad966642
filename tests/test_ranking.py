"""Ranks across ranges equal those of one window over each group."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators.ranking import with_rank


def test_ranks_with_ties_and_a_large_group(spark):
    # Made-up values: one group holds most rows, many values repeat, and one value makes up a third.
    rows = spark.range(20_000).select(
        "id", F.when(F.col("id") % 50 == 0, F.col("id") % 7).otherwise(2024).alias("year"),
        F.when(F.col("id") % 3 == 0, 50.0).otherwise(F.pmod(F.xxhash64("id"), F.lit(900)) / 8.0).alias("value"))
    found = with_rank(rows, ["year"], "value").withColumn("want", F.rank().over(Window.partitionBy("year").orderBy(F.desc("value"))))
    assert found.count() == 20_000 and found.where("rank <> want").count() == 0
    assert with_rank(rows.limit(0), ["year"], "value").count() == 0
