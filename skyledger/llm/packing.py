"""Pack documents into as few training sequences of a fixed length as can be found."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.numbering import even_share, numbered
from skyledger.llm.storage import stored
from skyledger.llm.tokens import WordTokenizer, tokenizer_path
from skyledger.llm.words import pieces

#: Fillings tried for one largest piece, and steps back over the whole search, before the best so far is kept.
FILLING_STEPS, SEARCH_STEPS = 2_000, 2_000

#: Bytes of text tokenized at a time. Small, as a task's workers keep their memory while the pieces are sorted.
TEXT_BYTES = 4 << 20

Filling = tuple[int, ...]


def best_fit(counts: np.ndarray, room: int) -> Filling:
    """Fill ``room`` with the longest piece that fits, again and again."""
    left, taken = counts.copy(), []
    while room > 0 and len(fits := np.flatnonzero(left[1:room + 1])):
        taken.append(int(fits[-1]) + 1)
        left[taken[-1]] -= 1
        room -= taken[-1]
    return tuple(taken)


def fillings(counts: np.ndarray, room: int) -> list[Filling]:
    """Undominated ways to fill ``room``, least waste first.

    The best-fit filling is the first incumbent. The search takes pieces longest first and leaves
    a branch when its waste can't fall below the incumbent's. Of fillings with the same waste, the
    one found first has the longer pieces and dominates those that cut the same room finer. A
    filling without waste dominates all others and ends the search.
    """
    best = [best_fit(counts, room)]
    waste = room - sum(best[0])
    stack, steps = [((), room, room)], 0
    while stack and waste and steps < FILLING_STEPS:
        taken, rest, longest = stack.pop()
        steps += 1
        used = taken.count(rest)
        if rest <= longest and counts[rest] > used:
            best, waste = [(*taken, rest), *best], 0
            break
        if rest < waste:
            best, waste = [taken, *best], rest
        lengths = np.flatnonzero(counts[1:min(rest, longest) + 1]) + 1
        for length in lengths[-64:]:  # the longest is searched first, as it is put on the stack last
            if counts[length] > taken.count(length):
                stack.append(((*taken, int(length)), rest - int(length), int(length)))
    return best


def complete_bins(counts: np.ndarray, size: int) -> list[tuple[Filling, int]]:
    """Bins of ``size`` for ``counts[n]`` pieces of each length n, as (lengths in a bin, such bins).

    Bin completion: the longest piece left gets the best filling of the room beside it, and as many
    bins as the counts allow are filled alike. Descent by descent the search steps back to the
    next filling, and drops a plan once its waste shows that it can't save a bin against the best
    plan so far; it ends when that plan meets the lower bound, total length over size. It works on
    the count of each length, so its cost doesn't grow with the number of pieces.
    """
    total = int((counts * np.arange(len(counts))).sum())
    bound, fewest, best = -(-total // size), None, []
    counts, plan, open_nodes, waste, steps = counts.copy(), [], [], 0, 0
    while True:
        longest = np.flatnonzero(counts)
        hopeless = fewest is not None and -(-(total + waste) // size) >= fewest
        if len(longest) and not hopeless:
            first = int(longest[-1])
            counts[first] -= 1
            ways = fillings(counts, size - first)
            counts[first] += 1
            open_nodes.append([(first, *way) for way in reversed(ways)])
        else:
            if not hopeless:
                fewest, best = sum(n for _, n in plan), list(plan)
            steps += 1
            while open_nodes and not open_nodes[-1]:
                open_nodes.pop()
                filling, n = plan.pop()
                np.add.at(counts, list(filling), n)
                waste -= n * (size - sum(filling))
            if not open_nodes or fewest <= bound or steps > SEARCH_STEPS:
                return best
        if len(plan) == len(open_nodes):  # this node's earlier filling makes room for the next one
            filling, n = plan.pop()
            np.add.at(counts, list(filling), n)
            waste -= n * (size - sum(filling))
        filling = open_nodes[-1].pop()
        lengths, each = np.unique(filling, return_counts=True)
        n = int((counts[lengths] // each).min())
        counts[lengths] -= n * each
        waste += n * (size - sum(filling))
        plan.append((filling, n))


def token_pieces(docs: DataFrame, size: int, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut only those longer than ``size``.

    Returns doc_id, piece, start, length and ids_crc32. A null text is empty and gives one piece,
    the end id.
    """
    path = tokenizer_path(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", TEXT_BYTES):
            ids, bounds = WordTokenizer.load(path).encode(batch.column("text"), end_id)
            ids, lengths = ids.astype("<u4"), np.diff(bounds)
            number = -(-lengths // size)
            row = np.repeat(np.arange(len(lengths)), number)
            piece = np.arange(len(row)) - (np.cumsum(number) - number)[row]
            start = piece * size
            length = np.minimum(lengths[row] - start, size)
            at = bounds[row] + start
            checks = [zlib.crc32(ids[a:a + n]) for a, n in zip(at, length, strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(length, pa.int64()), pa.array(checks, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packed_sequences(docs: DataFrame, size: int = 4096, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Pack whole ``docs`` (doc_id, text) into sequences of at most ``size`` ids.

    Only the number of pieces of each length, at most ``size`` numbers, goes to the driver, which
    plans the sequences with ``complete_bins``. The pieces of each length are numbered in parallel
    and take the planned places of their length in that order.

    Returns the columns of ``token_pieces`` with sequence_id and offset, the ids before the piece
    in its sequence. Rows that repeat a doc_id are packed each; no rows give an empty result.
    Other columns are left out.
    """
    cut = stored(token_pieces(docs, size, tokenizer, end_id), "pieces")
    counts = np.zeros(size + 1, np.int64)
    for row in cut.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]

    # A place: pieces number first, first + 1, ... of a length, `each` of them in every sequence from `sequence` on.
    places, used, sequence = [], np.zeros(size + 1, np.int64), 0
    for filling, n in complete_bins(counts, size):
        offset = 0
        for length, each in zip(*np.unique(filling, return_counts=True), strict=True):
            places.append((length, used[length], each, sequence, offset))
            used[length] += n * each
            offset += length * each
        sequence += n
    table = np.array(sorted(places), np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = table[np.searchsorted(key, length << 48 | number, "right") - 1]
            copy, turn = np.divmod(number - at[:, 1], at[:, 2])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(at[:, 3] + copy), pa.array(at[:, 4] + turn * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    rows = numbered(cut, "number", ["length"], even_share("doc_id", "piece"), ["doc_id", "piece", "ids_crc32"])
    return rows.select(*cut.columns, "number").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
