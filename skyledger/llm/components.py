"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id in the component of each id of ``edges`` (a, b: long), as id and component.

    Alternates two steps until nothing changes: link each node's larger neighbours to its smallest
    neighbour, then its smaller ones. Every component ends as a star around its smallest id after
    a few rounds, and nothing but two sums per round reaches the driver. Edges with a null are left
    out; an id without edges to others isn't returned.
    """
    def linked(edges: DataFrame, larger: bool) -> DataFrame:
        around = edges.union(edges.select("b", "a")) if larger else edges
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = around.join(least, "a")
        kept = moved.where("b > a") if larger else moved.where("b <> m")
        new = kept.select(F.col("b").alias("a"), F.col("m").alias("b"))
        if not larger:
            new = new.union(least.select("a", F.col("m").alias("b")))
        return new.where("a <> b").distinct()

    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a is not null and a <> b").distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = stored(linked(linked(edges, True), False), "edges")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
