"""Find documents that hold the items of a benchmark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.llm.words import Words, hash_words, mix, pieces, split_words, window_hashes, windows_inside

SHINGLE_WORDS = 5

#: Benchmark items held by a task at a time; more items take further passes over the documents.
BLOCK_ITEMS = 20_000

#: Bits by which the 64-bit fingerprints of an item and of a window that is 0.8 alike may differ:
#: such a pair differs in 10 on average, and in more than 20 about once in five thousand.
RADIUS = 20

_SHIFTS = np.arange(0, 64, 8, dtype=np.uint64)


def run_sums(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values)])
    return total[starts + counts] - total[starts]


def fingerprints(shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """SimHash of runs of shingles: each bit is the sign of the weights of shingles with and without it.

    A shingle of weight 0 is unknown and weighs as much as the known ones of its run on average.
    """
    unknown = (weights == 0).astype(float)
    mean = run_sums(weights, starts, counts) / np.maximum(run_sums(1 - unknown, starts, counts), 1)
    out = np.zeros(len(starts), np.uint64)
    for bit in range(64):
        sign = np.where(shingles >> np.uint64(bit) & np.uint64(1), 1.0, -1.0)
        total = run_sums(sign * weights, starts, counts)
        if unknown.any():
            total += mean * run_sums(sign * unknown, starts, counts)
        out |= (total > 0).astype(np.uint64) << np.uint64(bit)
    return out


def item_shingles(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of some texts, the hashes of their shingles, and the word at which each starts."""
    words = split_words(texts, lower=True)
    starts = windows_inside(words, SHINGLE_WORDS)
    return words, mix(window_hashes(hash_words(words.vocabulary)[words.codes], SHINGLE_WORDS))[starts], starts


class BenchmarkIndex:
    """Items of a benchmark, to be looked up by shingle and by the blocks of their fingerprints.

    ``shared`` and ``holders``: the shingles that several items of the whole benchmark hold, and how many do.
    """

    def __init__(self, ids: list[int | None], texts: list[str | None], shared: np.ndarray, holders: np.ndarray):
        words, shingles, starts = item_shingles(pa.array(texts, pa.string()))
        item = words.text_of_word()[starts]
        self.ids, self.sizes = np.array(ids, object), words.counts
        self.counts = np.bincount(item, minlength=len(ids))
        self.sets = np.split(shingles, np.cumsum(self.counts)[:-1])
        self.known = np.unique(shingles)
        self.weights = np.ones(len(self.known))
        self.weights[np.searchsorted(self.known, shared)] = 1 / holders
        order = np.argsort(shingles, kind="stable")
        self.shingle, self.item = shingles[order], item[order]
        self.place = (starts - words.first[item])[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.known & np.uint64((1 << 22) - 1)] = True
        first = np.cumsum(self.counts) - self.counts
        self.prints = fingerprints(shingles, self.weight(shingles), first, self.counts)
        # For each of the eight blocks of bits, the items whose block is within RADIUS // 8 bits of each value.
        apart = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)[None]) <= RADIUS // 8
        self.near = []
        for shift in _SHIFTS:
            by_value = [np.flatnonzero((self.prints >> shift & np.uint64(255)) == v) for v in range(256)]
            self.near.append([np.concatenate([by_value[u] for u in np.flatnonzero(row)]) for row in apart])

    def weight(self, shingles: np.ndarray) -> np.ndarray:
        """One over the number of items that hold a shingle, as shared phrasing proves little; 0 if it is unknown."""
        if not len(self.known):
            return np.zeros(len(shingles))
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        return np.where(self.known[at] == shingles, self.weights[at], 0.0)

    def windows(self, shingles: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and sizes in shingles of the item-sized windows to look at in one text.

        Two texts that are alike share a shingle, so only shingles of the benchmark matter. A window
        is as long as an item with that shingle and starts where the shingle would stand as in the item.
        """
        low, high = np.searchsorted(self.shingle, shingles), np.searchsorted(self.shingle, shingles, "right")
        hit = np.repeat(np.arange(len(shingles)), high - low)
        entry = np.arange(len(hit)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[hit]
        count = np.minimum(self.counts[self.item[entry]], last - first)
        start = np.clip(first + hit - self.place[entry], first, last - count)
        return tuple(np.unique(np.stack([start, count]), axis=1))

    def alike(self, shingles: np.ndarray, least: float) -> list[tuple[int, int, int, float]]:
        """(item, start, size, similarity) of the most similar window for each item found in one text."""
        starts, counts = self.windows(shingles, 0, len(shingles))
        prints = fingerprints(shingles, self.weight(shingles), starts, counts)
        best: dict[int, tuple[int, int, int, float]] = {}
        for start, count, value in zip(starts.tolist(), counts.tolist(), prints, strict=True):
            blocks = (value >> _SHIFTS & np.uint64(255)).tolist()
            near = np.unique(np.concatenate([self.near[k][v] for k, v in enumerate(blocks)]))
            near = near[np.bitwise_count(self.prints[near] ^ value) <= RADIUS]
            window = np.unique(shingles[start:start + count])
            for item in near.tolist():
                own = np.unique(self.sets[item])
                common = np.intersect1d(own, window, assume_unique=True)
                total = self.weight(own).sum()
                # What the item doesn't hold weighs as much as its own shingles on average.
                score = self.weight(common).sum() / (total + (len(window) - len(common)) * total / len(own))
                if score >= least and score > best.get(item, (0, 0, 0, 0.0))[3]:
                    best[item] = (item, start, count + SHINGLE_WORDS - 1, float(score))
        return list(best.values())


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that are alike to items of ``benchmark`` (item_id, text).

    Item-sized windows of whole texts are compared with the items by 64-bit SimHash fingerprints of
    their five-word shingles. Two fingerprints within the radius agree in one of eight blocks but
    for two bits, so looking up the blocks finds all of them. The candidates are then compared
    exactly, by the Jaccard similarity of their shingles. A shingle weighs one over the number of
    items of the whole benchmark that hold it, and one that isn't in the compared item as much as
    the item's own on average. Case (A-Z) doesn't matter.

    Returns one row for each document and item alike by ``least`` or more: doc_id, item_id,
    first_word, n_words and similarity of the most similar window. Texts and items of under five
    words, null and empty ones included, match nothing. Repeated rows and items are reported each;
    an empty table gives an empty result. Other columns are left out.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    blocks = -(-items.count() // BLOCK_ITEMS)
    schema = "doc_id long, item_id long, first_word int, n_words int, similarity double"
    found = docs.sparkSession.createDataFrame([], schema)
    if not blocks:
        return found
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces([batch], "text"):
                words, shingles, starts = item_shingles(piece.column("text"))
                item = words.text_of_word()[starts]
                pairs = np.unique(np.stack([shingles, item.astype(np.uint64)]), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("block").take(pa.array(pairs[1].astype(np.int64))), pa.array(pairs[0].view(np.int64))], names=["block", "shingle"])

    listed = stored(items.select("block", "text").mapInArrow(list_shingles, "block long, shingle long"), "shingles")
    shared = stored(listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1"), "shared")
    for k in range(blocks):
        block = items.where(F.col("block") == k).toArrow()
        own = shared.join(listed.where(F.col("block") == k), "shingle", "left_semi").toArrow()
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(
            block.column("item_id").to_pylist(), block.column("text").to_pylist(),
            own.column("shingle").to_numpy().view(np.uint64), own.column("holders").to_numpy()))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for piece in pieces(batches, "text"):
                words = split_words(piece.column("text"), lower=True)
                shingles = mix(window_hashes(hash_words(words.vocabulary)[words.codes], SHINGLE_WORDS))
                maybe = index.value.maybe[shingles & np.uint64((1 << 22) - 1)]
                hits = np.flatnonzero(maybe)
                hits = hits[np.isin(shingles[hits], index.value.known)]
                rows = []
                for text in np.unique(np.searchsorted(words.first, hits, "right") - 1).tolist():
                    first, last = words.first[text], words.first[text + 1] - SHINGLE_WORDS + 1
                    doc_id = piece.column("doc_id")[text].as_py()
                    for item, start, size, score in index.value.alike(shingles[first:max(last, first)], least):
                        rows.append((doc_id, index.value.ids[item], start, size, score))
                columns = list(zip(*rows, strict=True)) or [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                    names=["doc_id", "item_id", "first_word", "n_words", "similarity"])

        found = found.union(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema))
    return found
