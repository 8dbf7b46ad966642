"""Nearest neighbours by inner product, with a random-projection tree that rules out far vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.storage import stored

#: Vectors the tree is shaped by at most (all are indexed), sample vectors in a leaf at most, and
#: sample vectors a query is compared with first.
SAMPLE_VECTORS, LEAF_VECTORS, FIRST_VECTORS = 50_000, 2_048, 8_192

#: Vectors of a leaf, and queries, that are compared in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 32_000, 32_000

#: Share of the product of two lengths by which a computed inner product may be off.
ROUNDING = 1e-12


class Tree:
    """Halves the sample by random projections. ``nodes``: (direction, threshold, left, right) or a leaf's number.

    ``centres`` holds the mean of each leaf's sample.
    """

    def __init__(self, sample: np.ndarray, seed: int = 5):
        self.nodes: list[tuple | int] = []
        self.random, centres = np.random.default_rng(seed), []
        self.grow(sample, centres)
        self.centres = np.array(centres)

    def grow(self, rows: np.ndarray, centres: list[np.ndarray]) -> int:
        node = len(self.nodes)
        self.nodes.append(len(centres))
        if len(rows) > LEAF_VECTORS:
            direction = self.random.standard_normal(rows.shape[1])
            direction /= np.linalg.norm(direction)
            along = rows @ direction
            threshold = float(np.median(along))
            right = along > threshold
            if right.any():  # else half of the vectors are equal along this line, and most likely copies
                self.nodes[node] = (direction, threshold, self.grow(rows[~right], centres), self.grow(rows[right], centres))
                return node
        centres.append(rows.mean(0))
        return node

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row."""
        out = np.zeros(len(rows), np.int32)
        stack = [(0, np.arange(len(rows)))]
        while stack:
            node, own = stack.pop()
            if isinstance(split := self.nodes[node], int):
                out[own] = split
            elif len(own):
                right = rows[own] @ split[0] > split[1]
                stack += [(split[2], own[~right]), (split[3], own[right])]
        return out


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` (vec_id, embedding) with the largest inner product for each query row.

    ``queries`` is the condition that makes a row a query. The result is exact: a query is first
    compared with some vectors, whose k-th best score the true neighbours reach too, and then with
    every leaf of the tree that can hold such a score by its centre and radius. Clustered vectors
    leave few leaves to open; evenly spread ones of many dimensions leave nearly all, so that the
    work grows with queries times vectors. Large leaves and many queries are compared in blocks by
    several tasks.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and all
    candidates are returned if there are fewer than ``k``. Rows with the query's own vec_id are no
    candidates. Rows with a null vec_id, and vectors that are null, zero, of an unusual length or
    hold a null or non-finite number, take no part. Other columns are left out.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), queries.alias("query")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    usual = valid.groupBy(F.size("embedding").alias("n")).agg(
        F.count(F.lit(1)).alias("count"), F.count_if("query").alias("queries")).orderBy(F.desc("count"), "n").first()
    if usual is None:
        return spark.createDataFrame([], schema)
    valid = valid.where(F.size("embedding") == usual["n"])
    query_blocks = max(-(-usual["queries"] // BLOCK_QUERIES), 1)

    sample = valid.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toArrow()
    shape = matrix(sample.column("embedding").combine_chunks())
    first_ids, at = np.unique(sample.column("vec_id").to_numpy()[:FIRST_VECTORS], return_index=True)
    shared = spark.sparkContext.broadcast((Tree(shape), first_ids, shape[at]))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = shared.value[0]
        for batch in batches:
            rows = matrix(batch.column("embedding"))
            leaf = tree.place(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf), pa.array(np.linalg.norm(rows - tree.centres[leaf], axis=1)), batch.column("vec_id"), batch.column("embedding")],
                names=["leaf", "away", "vec_id", "embedding"])

    indexed = stored(valid.select("vec_id", "embedding").mapInArrow(
        index, "leaf int, away double, vec_id long, embedding array<double>"), "index")
    leaves = len(shared.value[0].centres)
    blocks, radius = np.zeros(leaves, np.int64), np.zeros(leaves)
    for row in indexed.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).collect():
        blocks[row["leaf"]], radius[row["leaf"]] = -(-row["n"] // BLOCK_VECTORS), row["radius"]

    def open_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, ids, first = shared.value
        reach = np.linalg.norm(tree.centres, axis=1) + radius
        for whole in batches:
            for a in range(0, whole.num_rows, 256):
                batch = whole.slice(a, 256)
                rows = matrix(batch.column("embedding"))
                length = np.linalg.norm(rows, axis=1)
                scores = rows @ first.T
                scores[batch.column("vec_id").to_numpy()[:, None] == ids] = -np.inf
                least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(rows), -np.inf)
                least -= ROUNDING * length * reach.max()
                most = rows @ tree.centres.T + length[:, None] * (radius + ROUNDING * reach)
                row, leaf = np.nonzero(~(most < least[:, None]) & (blocks > 0))
                n = blocks[leaf]
                part = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                row, leaf = np.repeat(row, n), np.repeat(leaf, n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf, pa.int32()), pa.array(part, pa.int32()), batch.column("share").take(pa.array(row)), pa.array(least[row]),
                     batch.column("vec_id").take(pa.array(row)), batch.column("embedding").take(pa.array(row))],
                    names=["leaf", "part", "share", "least", "vec_id", "embedding"])

    share = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("share")
    asked = valid.where("query").select("vec_id", "embedding", share).mapInArrow(
        open_leaves, "leaf int, part int, share int, least double, vec_id long, embedding array<double>")
    parts = spark.createDataFrame([(leaf, n) for leaf, n in enumerate(blocks.tolist()) if n], "leaf int, parts int")
    held = indexed.drop("away").join(F.broadcast(parts), "leaf").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int")).withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def compare(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if queries.num_rows and rows.num_rows:
            ids, other = rows.column("vec_id").to_numpy(), matrix(rows.column("embedding").combine_chunks())
            own, least = queries.column("vec_id").to_numpy(), queries.column("least").to_numpy()
            for a in range(0, len(own), 64):
                scores = matrix(queries.column("embedding").slice(a, 64).combine_chunks()) @ other.T
                row, at = np.nonzero((scores >= least[a:a + 64, None]) & (own[a:a + 64, None] != ids))
                score = scores[row, at]
                order = np.lexsort([ids[at], -score, row])
                row, at, score = row[order], at[order], score[order]
                # A vec_id that stands on several rows takes one place.
                pair = np.unique(np.stack([row, ids[at]]), axis=1, return_index=True)[1]
                pair.sort()
                row, at, score = row[pair], at[pair], score[pair]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                found.append((own[a:a + 64][row[best]], ids[at[best]], score[best]))
        query, vec, score = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"query_id": query, "vec_id": vec, "score": score})

    keys = ["leaf", "part", "share"]
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compare, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
