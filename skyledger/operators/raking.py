"""Iterative proportional fitting (raking) of suppressed cells in a table with known margins.

The table is entity x category per group (for example airport x route sector per year). Some
cells are published; the suppressed ones are unknown. Each entity's unknown cells must add up to
its row remainder (published total minus published cells) and each category's unknown cells to
its column remainder (published category total minus published cells). Raking starts from the
column shares and alternately rescales columns and rows; with consistent margins both hold at
the end, and the row margins always do.

Each sweep is a partial aggregation of column sums joined back by broadcast (one row per group
and category) and a window over each entity's few cells, so groups are raked in parallel and no
task holds a whole category. Spark's driver only loops over sweeps. Each sweep reads the previous
estimate twice (column sums and the cells), so the lineage is cut after every sweep with
``checkpoint()`` into the session's shared checkpoint folder; otherwise the plan would double
with each sweep.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rake(unknown: DataFrame, row_targets: DataFrame, col_targets: DataFrame, group: Sequence[str],
         entity: str, category: str, sweeps: int = 100, tolerance: float = 0.5) -> DataFrame:
    """Estimate ``estimate`` for each unknown (group, entity, category) cell.

    ``unknown``: one row per unknown cell. ``row_targets``: (group, entity, row_target).
    ``col_targets``: (group, category, col_target). Targets below 0 are treated as 0; a margin
    without a target leaves its cells as they are. Stops once every category is within
    ``tolerance`` of its target, once a sweep no longer brings them closer (margins that
    contradict each other never meet), or after ``sweeps``.
    """
    g = list(group)
    rows = row_targets.select(*g, entity, F.greatest(F.col("row_target"), F.lit(0.0)).alias("row_target"))
    cols = col_targets.select(*g, category, F.greatest(F.col("col_target"), F.lit(0.0)).alias("col_target"))
    col_total = cols.groupBy(*g).agg(F.sum("col_target").alias("__all"))
    x = (unknown.select(*g, entity, category)
         .join(rows, [*g, entity]).join(cols, [*g, category], "left").join(col_total, g, "left")
         .select(*g, entity, category, "row_target", "col_target",
                 F.coalesce(F.col("row_target") * F.try_divide(F.col("col_target"), F.col("__all")),
                            F.lit(0.0)).alias("estimate")))
    by_row = Window.partitionBy(*g, entity)  # one entity's few categories
    last_gap = float("inf")
    for _ in range(sweeps):
        # Column sums are partial aggregates joined back by broadcast (one row per group and
        # category), so no task ever holds every entity of a category.
        col_sum = x.groupBy(*g, category).agg(F.sum("estimate").alias("__col"))
        x = (x.join(F.broadcast(col_sum), [*g, category])
             .withColumn("estimate", F.coalesce(F.col("estimate") * F.try_divide(F.col("col_target"), F.col("__col")),
                                                F.col("estimate")))
             .drop("__col"))
        # The row step comes last: an entity's cells always add up to its published remainder,
        # spread evenly where the column margins leave nothing to scale.
        row_sum = F.sum("estimate").over(by_row)
        even = F.col("row_target") / F.count(F.lit(1)).over(by_row)
        x = x.withColumn("estimate", F.when(row_sum > 0, F.col("estimate") * F.col("row_target") / row_sum)
                         .otherwise(even))
        x = x.checkpoint(eager=True)
        gaps = x.groupBy(*g, category).agg(F.abs(F.sum("estimate") - F.first("col_target")).alias("__gap"))
        gap = gaps.agg(F.max("__gap")).first()[0] or 0.0
        if gap <= tolerance or gap > last_gap - tolerance / 100:
            break
        last_gap = gap
    return x.select(*g, entity, category, "estimate")
