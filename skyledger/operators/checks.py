"""Table constraints as validation jobs.

Parquet tables enforce no primary key, NOT NULL or foreign key, so each declared constraint
is a job that returns its violations. All are aggregations or anti-joins that run distributed;
only counts come back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(cols: Sequence[str]) -> Column:
    """A key as decimal text joined by '|'."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def duplicate_keys(df: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """(table_name, key_value, rows) for every key value held by two or more rows."""
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table_name).alias("table_name"), key_text(key).alias("key_value"), "rows"))


def null_counts(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """(table_name, column_name, null_rows) for each column, zero counts included: one pass."""
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = wide.unpivot([], list(cols), "column_name", "null_rows")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("null_rows").cast("long").alias("null_rows"))


def orphans(fact: DataFrame, col: str, dim: DataFrame, dim_col: str) -> DataFrame:
    """Fact rows whose ``col`` matches no ``dim_col``; a null never matches."""
    keys = dim.select(F.col(dim_col).alias("__ref")).distinct()
    return fact.join(keys, fact[col] == keys["__ref"], "left_anti")


def orphan_count(fact: DataFrame, col: str, dim: DataFrame, dim_col: str) -> DataFrame:
    """One row holding the number of orphan fact rows (0 when none)."""
    return orphans(fact, col, dim, dim_col).agg(F.count(F.lit(1)).alias("orphan_rows"))


def grain_summary(df: DataFrame, grain: Sequence[str], table_name: str) -> DataFrame:
    """(table_name, rows, grain_values, surplus_rows); nulls in the grain form one value."""
    per_key = df.groupBy(*grain).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("grain_values"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "grain_values",
             (F.col("rows") - F.col("grain_values")).alias("surplus_rows"))


def attach_scalars(df: DataFrame, *scalars: DataFrame) -> DataFrame:
    """Add the columns of one-row frames to every row of ``df`` (an equi-join on a constant key)."""
    out = df.withColumn("__one", F.lit(1))
    for s in scalars:
        out = out.join(F.broadcast(s.withColumn("__one", F.lit(1))), "__one", "left")  # one row
    return out.drop("__one")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
