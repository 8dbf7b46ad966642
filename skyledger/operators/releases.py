"""Published cells and their releases.

A cell is one published figure: its period, area, screening point and metric label. The same
cell can be published several times: exact repeats, and revisions with a later release time.
The latest version of a cell is the row with the greatest release time; among rows released at
the same instant, the greatest value text in binary order wins, a null value lowest.

Every operator here groups by the cell, so work spreads over as many tasks as there are cells;
a busy airport has many cells, not one large one. Aggregations combine on the map side before
they shuffle, so a cell with very many copies is reduced to a few rows per task first. While they
are grouped, long texts that repeat in very many rows are replaced by numbers (see ``numbered_texts``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import integer_part
from skyledger.operators.reshape import MAX_BROADCAST_ROWS
from skyledger.sources.tables import shared_dir

SCREENING_CELL = ("ref_date", "geo", "screening_point", "screened_traffic")


def version_order() -> Column:
    """Sort key of a row among the versions of its cell (null sorts lowest inside a struct)."""
    return F.struct("released_at", "value", "status")


def numbered_texts(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``df`` with the texts of ``columns`` replaced by numbers, and a function that puts the texts back.

    Equal texts have equal numbers and nulls stay null, so grouping by the numbers is grouping by the
    texts, but sorts and shuffles much shorter rows. The different texts are found in a pass of their
    own. A column with more of them than may be broadcast keeps its texts, as do columns of other types.
    The function takes a result and those of its columns that shall be texts again (by default all).
    """
    shared_dir(df.sparkSession)  # makes sure a checkpoint folder is set
    texts = [c for c, kind in df.select(*columns).dtypes if kind == "string"]
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in texts)))
    # Numbers must not change from one use to the next, so they are kept.
    known = (df.select(pairs.alias("pair")).select("pair.*").where("text is not null").distinct()
             .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    sizes = {r["column"]: r["count"] for r in known.groupBy("column").count().collect()}
    short = [c for c in texts if sizes.get(c, 0) <= MAX_BROADCAST_ROWS]

    def swap(rows: DataFrame, swapped: Sequence[str], old: str, new: str) -> DataFrame:
        order = rows.columns
        for c in swapped:
            pair = known.where(F.col("column") == c).select(F.col(old).alias("__old"), F.col(new).alias("__new"))
            rows = rows.join(F.broadcast(pair), F.col(c) == F.col("__old"), "left").drop(c, "__old").withColumnRenamed("__new", c)
        return rows.select(*order)

    def with_texts(rows: DataFrame, wanted: Sequence[str] | None = None) -> DataFrame:
        return swap(rows, [c for c in short if c in (rows.columns if wanted is None else wanted)], "number", "text")

    return swap(df, short, "text", "number"), with_texts


def latest_numbered(df: DataFrame, cell: Sequence[str] = SCREENING_CELL) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """``latest_versions`` with numbers for the cell's texts, and the function that puts the texts back."""
    rows, with_texts = numbered_texts(df, cell)
    latest = rows.groupBy(*cell).agg(F.max(version_order()).alias("__v"), F.count(F.lit(1)).alias("versions"))
    return latest.select(*cell, "__v.value", "__v.status", "__v.released_at", "versions"), with_texts


def latest_versions(df: DataFrame, cell: Sequence[str] = SCREENING_CELL) -> DataFrame:
    """One row per cell: its latest value, status and release time, and its number of rows."""
    latest, with_texts = latest_numbered(df, cell)
    return with_texts(latest, cell)


def repeated_cells(df: DataFrame, cell: Sequence[str] = SCREENING_CELL) -> DataFrame:
    """Cells published more than once, separating exact repeats from differing versions.

    Exact copies are collapsed first by an aggregation over whole rows, combined on the map side
    before its shuffle, so even a cell republished millions of times reaches the next step as its
    few distinct rows. Those are clustered by cell once; the value and cell levels then group by
    supersets of the cell and need no further shuffle.
    """
    rows, with_texts = numbered_texts(df, [c for c in df.columns if c != "value"])
    per_row = (rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__n"))
               .repartition(*cell))
    per_value = per_row.groupBy(*cell, "value").agg(
        F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__rows"),
        F.min("released_at").alias("__first"), F.max("released_at").alias("__last"))
    return with_texts(per_value.groupBy(*cell).agg(
        F.sum("__n").alias("rows"),
        F.sum("__rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_values"),  # a null value is its own group
        F.min("__first").alias("first_released_at"),
        F.max("__last").alias("last_released_at"),
    ).where(F.col("rows") >= 2))


def revisions(df: DataFrame, cell: Sequence[str] = SCREENING_CELL,
              group: Sequence[str] = ("geo", "ref_date")) -> DataFrame:
    """Per ``group``: cells with two or more distinct counted values, and the net change from
    each cell's first counted value to its latest chosen value.

    The first level groups by (cell, counted value) with map-side combining, so repeated copies
    shrink before any shuffle; the cell level then sees one row per distinct value.
    """
    rows, with_texts = numbered_texts(df, cell)
    per_value = (rows.withColumn("__n", integer_part("value"))
                 .groupBy(*cell, "__n").agg(F.min("released_at").alias("__t"),
                                            F.max(version_order()).alias("__v")))
    per_cell = per_value.groupBy(*cell).agg(
        F.count("__n").alias("__values"),  # distinct counted values: one group each
        F.min(F.when(F.col("__n").isNotNull(), F.struct("__t", "__n"))).alias("__first"),
        F.max("__v").alias("__latest"),
    )
    revised = per_cell.where(F.col("__values") >= 2).select(
        *group, F.col("__first.__n").alias("first"),
        integer_part(F.col("__latest.value")).alias("latest"))
    return with_texts(revised.groupBy(*group).agg(
        F.count(F.lit(1)).alias("revised_cells"),
        F.sum(F.col("latest") - F.col("first")).alias("net_change")))


def changes_since(df: DataFrame, watermark: datetime, cell: Sequence[str] = SCREENING_CELL) -> DataFrame:
    """Cells touched by a release at or after ``watermark``, with their value before and after."""
    t = F.lit(watermark).cast("timestamp")
    rows, with_texts = numbered_texts(df, cell)
    per_cell = rows.groupBy(*cell).agg(
        F.max(F.when(F.col("released_at") < t, version_order())).alias("__before"),
        F.max(version_order()).alias("__after"),
        F.max("released_at").alias("__last"),
    ).where(F.col("__last") >= t)
    before, after = F.col("__before.value"), F.col("__after.value")
    kind = (F.when(F.col("__before").isNull(), F.lit("new"))
            .when(~before.eqNullSafe(after), F.lit("revised"))
            .otherwise(F.lit("unchanged")))
    return with_texts(per_cell.select(*cell, before.alias("previous_value"), after.alias("new_value"),
                                      kind.alias("change_kind")), cell)


def merge_versions(current: DataFrame | None, release: DataFrame,
                   cell: Sequence[str] = SCREENING_CELL, together: str | None = None) -> DataFrame:
    """The latest version of every cell after adding ``release`` to ``current``.

    Order-free and idempotent: merging a release twice, or releases in any order, gives the same
    cells, and an older row never replaces a newer one. Rows are dealt by the column ``together``,
    if given, to be written in few files for each of its values.
    """
    cols = [*cell, "released_at", "value", "status"]
    rows = release.select(*cols)
    if current is not None:
        rows = current.select(*cols).unionByName(rows)
    rows, with_texts = numbered_texts(rows, cell)
    latest = rows.groupBy(*cell).agg(F.max(version_order()).alias("__v"))
    latest = latest.select(*cell, "__v.released_at", "__v.value", "__v.status")
    return with_texts(latest.hint("rebalance", together) if together else latest, cell)
