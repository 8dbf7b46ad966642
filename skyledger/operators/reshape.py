"""Long-to-wide pivots and dimension conformance.

A long extract carries one metric per row. ``pivot_metrics`` turns it into one row per key with
one column per metric label, as a single conditional-sum aggregation: one shuffle, with partial
aggregation before it, so a key holding a large share of the rows is pre-combined on the map side.

``attach_dimension`` joins source rows to a dimension on a name alias, byte for byte. Callers
aggregate first and join afterwards, so the join sees one row per (name, period) however many
screening points or repeats stand behind it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task instead of shuffled.
MAX_BROADCAST_ROWS = 200_000


def pivot_metrics(df: DataFrame, keys: Sequence[str], label: str, mapping: Mapping[str, str],
                  values: Mapping[str, Column]) -> DataFrame:
    """One row per key group; column ``mapping[l]`` sums ``values[column]`` over rows labelled ``l``.

    A group whose rows carry only unlisted labels still gives a row, with null measures; a
    measure without any value is null, never 0.
    """
    aggs = [F.sum(F.when(F.col(label) == F.lit(lbl), values[col])).alias(col)
            for lbl, col in mapping.items()]
    return df.groupBy(*keys).agg(*aggs)


def bounded_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a dimension for broadcast only when its row count is within ``max_rows``.

    Above the bound the join stays a shuffle join, which adaptive execution may still convert
    once it has measured the real size.
    """
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def attach_dimension(df: DataFrame, dim: DataFrame, df_col: str, dim_col: str,
                     dim_cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``df`` to ``dim`` on ``df[df_col] == dim[dim_col]``, adding ``dim_cols``.

    An alias shared by several dimension rows gives the source row to each of them.
    """
    right = dim.select(F.col(dim_col).alias("__alias"), *dim_cols)
    return (df.join(right, df[df_col] == right["__alias"], how).drop("__alias"))
