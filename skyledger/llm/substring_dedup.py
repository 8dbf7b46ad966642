"""Remove passages that already stand in an earlier document."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.key_filter import split_by_keys
from skyledger.llm.storage import stored
from skyledger.llm.words import Words, hash_words, mix, pieces, split_words, window_hashes, windows_inside

#: Words of the run whose smallest hash stands for a window in the sketch.
ANCHOR_WORDS = 5

#: The sketch: rows with hash functions of their own, counters in each row (a power of two), and
#: counters merged in one group. The merged sketch has a bit for each counter: 32 MB in all.
SKETCH_ROWS, SKETCH_CELLS, BLOCK_CELLS = 2, 1 << 27, 1 << 20

#: Text bytes for each bucket in which windows are compared.
BUCKET_BYTES = 8 << 20

#: Packed columns of stretches of windows: their documents, places and lengths, and the hashes to compare.
PACKED = ["doc_ids", "text_keys", "starts", "numbers", "anchors", "hashes"]


def windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of ``length`` words: their starts, their word hashes' array, their anchors.

    A window's anchor is the smallest hash among the runs of five words in it. Equal windows have
    equal anchors, and neighbouring windows mostly share one, so counting anchors instead of
    windows takes about a fifth of the counters and misses no repeated window.
    """
    hashes = hash_words(words.vocabulary)[words.codes]
    starts = windows_inside(words, length)
    run = min(ANCHOR_WORDS, length)
    runs = window_hashes(hashes, run)
    smallest = runs[:max(len(hashes) - length + 1, 0)].copy()
    for k in range(1, length - run + 1):
        np.minimum(smallest, runs[k:k + len(smallest)], out=smallest)
    return starts, hashes, smallest[starts]


def cells(anchors: np.ndarray, row: int) -> np.ndarray:
    """The counter of each anchor in a row of the sketch."""
    return (mix(anchors + np.uint64(row)) & np.uint64(SKETCH_CELLS - 1)).astype(np.uint32)


def count_min_sketch(docs: DataFrame, length: int) -> list[np.ndarray]:
    """For each row of the sketch, a bitmap of the counters that reached two.

    Each task counts the anchors of its texts and sends the counters it touched, twice if it saw
    two or more. Partition sketches are merged by adding them up block by block, so that no task
    holds more than a block. The result's size is fixed, whatever the number of documents.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = split_words(piece.column("text"))
            starts, _, anchors = windows(words, length)
            first = np.ones(len(anchors), bool)
            text = np.searchsorted(words.first, starts, "right")
            first[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
            for row in range(SKETCH_ROWS):
                touched = np.sort(cells(anchors[first], row))
                third = np.zeros(len(touched), bool)
                third[2:] = touched[2:] == touched[:-2]
                touched = touched[~third]
                cuts = np.searchsorted(touched, np.arange(0, SKETCH_CELLS + 1, BLOCK_CELLS, dtype=np.int64))
                full = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays([
                    pa.array(full + row * (SKETCH_CELLS // BLOCK_CELLS), pa.int32()),
                    pa.array([touched[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary())],
                    names=["block", "cells"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, block = np.zeros(BLOCK_CELLS, np.uint8), None
        for batch in batches:
            for block, touched in zip(batch.column("block").to_pylist(), batch.column("cells").to_pylist(), strict=True):
                cell, times = np.unique(np.frombuffer(touched, np.uint32) & np.uint32(BLOCK_CELLS - 1), return_counts=True)
                counts[cell] = np.minimum(counts[cell] + times, 2)
        yield pa.RecordBatch.from_arrays(
            [pa.array([block], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()], pa.binary())],
            names=["block", "repeated"])

    parts = docs.select("text").mapInArrow(partial, "block int, cells binary")
    merged = np.zeros((SKETCH_ROWS * SKETCH_CELLS // BLOCK_CELLS, BLOCK_CELLS // 8), np.uint8)
    for row in parts.groupBy("block").applyInArrow(merge, "block int, repeated binary").collect():
        merged[row["block"]] = np.frombuffer(row["repeated"], np.uint8)
    return list(merged.reshape(SKETCH_ROWS, -1))


def smallest_ids(ids: np.ndarray, anchors: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each window, the smallest doc_id among the windows with the same anchor and hash."""
    order = np.lexsort([ids, anchors, hashes])
    anchors, hashes = anchors[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (anchors[1:] != anchors[:-1])
    smallest = np.empty(len(order), np.int64)
    smallest[order] = ids[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    return smallest


def stretches(places: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of neighbouring places with equal values begin, and their lengths."""
    new = np.ones(len(places), bool)
    new[1:] = places[1:] != places[:-1] + 1
    for value in values:
        new[1:] |= value[1:] != value[:-1]
    first = np.flatnonzero(new)
    return first, np.diff(first, append=len(places))


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """The windows that also stand in a document with a smaller doc_id, by document.

    Takes doc_id, text_key and text; returns doc_id, text_key and ranges, a list with the start of
    the first of some neighbouring windows and their number. The second pass looks only at windows
    whose anchor the sketch has at least twice. The sketch never counts too low, so this keeps every
    repeated window; exact grouping by 64-bit anchor and 64-bit window hash then drops the rest.

    Neighbours with the same anchor travel as one stretch, packed with the others from the same
    texts to the same bucket of anchors. Within a piece of texts only the smallest doc_id asks for
    an earlier owner of a window, so one that very many documents hold is sent once for each piece.
    """
    docs = docs.where("doc_id IS NOT NULL")
    buckets = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
    sketch = docs.sparkSession.sparkContext.broadcast(count_min_sketch(docs, length))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = split_words(piece.column("text"))
            starts, hashes, anchors = windows(words, length)
            keep = np.ones(len(anchors), bool)
            for row, bitmap in enumerate(sketch.value):
                cell = cells(anchors, row)
                keep &= (bitmap[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).view(bool)
            starts, anchors = starts[keep], anchors[keep]
            hashes = window_hashes(hashes, length)[starts]
            text = np.searchsorted(words.first, starts, "right") - 1
            ids, keys = (piece.column(c).to_numpy() for c in ("doc_id", "text_key"))
            settled = ids[text] > smallest_ids(ids[text], anchors, hashes)
            for asks, part in ((False, settled), (True, ~settled)):
                place, own, anchor = starts[part], text[part], anchors[part]
                first, size = stretches(place, own, *([anchor] if asks else []))
                # Settled windows only pass through, so any bucket will do.
                bucket = (mix(anchor[first]) if asks else mix(keys[own[first]].view(np.uint64))) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                found, begin = np.unique(bucket[order], return_index=True)
                dealt = np.argsort(np.repeat(bucket, size), kind="stable")
                moved = np.concatenate([[0], np.cumsum(size[order])])
                cuts = np.append(begin, len(order))
                first, size = first[order], size[order].astype(np.int32)
                columns = [ids[own[first]], keys[own[first]], (place[first] - words.first[own[first]]).astype(np.int32), size]
                packed = [[c[i:j].tobytes() for i, j in pairwise(cuts)] for c in columns]
                if asks:
                    sent = hashes[part][dealt]
                    packed += [[anchor[first[i:j]].tobytes() for i, j in pairwise(cuts)],
                               [sent[i:j].tobytes() for i, j in pairwise(moved[cuts])]]
                else:
                    packed += [[None] * len(found)] * 2
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), *(pa.array(c, pa.binary()) for c in packed)],
                                                 names=["bucket", *PACKED])

    def judge(table: pa.Table) -> pa.Table:
        asks = table.column("anchors").is_valid()
        parts = []
        for rows in (table.filter(pc.invert(asks)), table.filter(asks)):
            joined = [b"".join(c.to_pylist()) for c in rows.select(PACKED[:4]).columns]
            parts.append([np.frombuffer(c, t) for c, t in zip(joined, (np.int64, np.int64, np.int32, np.int32), strict=True)])
        ids, keys, starts, sizes = parts[1]
        anchors, hashes = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint64) for c in PACKED[4:])
        stretch = np.repeat(np.arange(len(sizes)), sizes)
        later = np.flatnonzero(ids[stretch] > smallest_ids(ids[stretch], anchors[stretch], hashes))
        first, size = stretches(later, stretch[later])
        own = stretch[later[first]]
        inside = later[first] - (np.cumsum(sizes) - sizes)[own]
        parts[1] = [ids[own], keys[own], starts[own] + inside, size]
        return pa.table({name: pa.array(np.concatenate(both).astype(kind)) for name, kind, both in zip(
            ("doc_id", "text_key", "start", "number"), (np.int64, np.int64, np.int32, np.int32), zip(*parts, strict=True), strict=True)})

    packed = docs.mapInArrow(likely, "bucket long, " + ", ".join(f"{c} binary" for c in PACKED))
    found = stored(packed.groupBy("bucket").applyInArrow(judge, "doc_id long, text_key long, start int, number int")
                   .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "number")).alias("ranges")), "repeats")
    sketch.unpersist()
    return found


def without_repeated_passages(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove the words of ``docs`` (doc_id, text) that earlier documents already hold.

    A word goes if it lies in a window of ``length`` consecutive words that also stands in a
    document with a smaller doc_id. Windows are judged on the texts as given.

    Returns doc_id, text_key (a hash of the given text), kept_text (the kept words joined by one
    space), n_words and n_removed. A null or empty text, or one shorter than a window, keeps all
    its words. Rows with the same doc_id don't count as repeats of each other; rows with a null
    doc_id stay whole and make no other row a repeat. Other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    repeats = repeated_windows(docs, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = split_words(piece.column("text"))
            listed = piece.column("ranges")
            starts, numbers = (c.to_numpy(zero_copy_only=False).astype(np.int64) for c in pc.list_flatten(listed).flatten())
            starts += words.first[pc.list_parent_indices(listed).to_numpy(zero_copy_only=False)]
            change = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + numbers + length - 1, -1)
            keep = np.cumsum(change[:-1]) == 0
            kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
            texts = pa.LargeListArray.from_arrays(pa.array(kept, pa.int64()), words.vocabulary.take(pa.array(words.codes[keep])))
            yield pa.RecordBatch.from_arrays([
                piece.column("doc_id"), piece.column("text_key"),
                pc.binary_join(texts, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string()),
                pa.array(words.counts, pa.int64()), pa.array(words.counts - np.diff(kept), pa.int64())],
                names=["doc_id", "text_key", "kept_text", "n_words", "n_removed"])

    touched, whole = split_by_keys(docs, repeats, "doc_id")
    listed = touched.join(repeats, ["doc_id", "text_key"], "left").select(*docs.columns, "ranges")
    return listed.union(whole.withColumn("ranges", F.lit(None))).mapInArrow(
        cut, "doc_id long, text_key long, kept_text string, n_words long, n_removed long")
