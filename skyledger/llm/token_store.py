"""A store of token ids that gives any token without decoding its neighbours.

Ids are kept as directly addressable codes. Each id is split into chunks of eight bits, lowest
first. Level 0 holds the first chunk of every id, level 1 the second chunk of the ids that need
one, and so on. A bitmap beside each level says which ids go on, and a directory of its ones
before every 64th byte says where an id's next chunk stands.

A segment holds whole documents and is one row of a Parquet table: ``part`` and ``part_start`` (ids
before it in its part), the documents' ``doc_ids`` and ``lengths``, and ``codes``, the bytes of the
levels. Little-endian layout of ``codes``: the number of levels (uint32), the number of chunks of
each level (uint64), then for each level its chunks (uint8), its bitmap (first id in the highest
bit) and its directory (uint64).
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.llm.tokens import WordTokenizer, tokenizer_path
from skyledger.llm.words import pieces

BLOCK = 64  # bytes of a bitmap between entries of its directory
_ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)

SEGMENT = "part int, part_start long, n_ids long, doc_ids array<long>, lengths array<long>, codes binary"


def encode_ids(ids: np.ndarray) -> bytes:
    """The levels of unsigned ids, as laid out above."""
    levels, rest = [], np.asarray(ids, np.uint32)
    while True:
        more = rest > 255
        bitmap = np.packbits(more)
        ones = np.concatenate([[0], np.cumsum(_ONES[bitmap], dtype=np.uint64)])
        levels.append((len(rest), rest.astype(np.uint8), bitmap, ones[:-1:BLOCK].astype("<u8")))
        if not more.any():
            break
        rest = rest[more] >> 8
    head = struct.pack(f"<I{len(levels)}Q", len(levels), *(n for n, *_ in levels))
    return head + b"".join(part.tobytes() for _, *parts in levels for part in parts)


class EncodedIds:
    """Reads encoded ids in place."""

    def __init__(self, codes: bytes):
        n = struct.unpack_from("<I", codes)[0]
        at, self.levels = 4 + 8 * n, []
        for size in struct.unpack_from(f"<{n}Q", codes, 4):
            width = -(-size // 8)
            arrays = []
            for kind, count in ((np.uint8, size), (np.uint8, width), ("<u8", -(-width // BLOCK))):
                arrays.append(np.frombuffer(codes, kind, count, at))
                at += arrays[-1].nbytes
            self.levels.append(arrays)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """One id; reads at most one block of each bitmap."""
        value = 0
        for k, (chunks, bitmap, directory) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * k
            byte, bit = divmod(i, 8)
            if not bitmap[byte] >> (7 - bit) & 1:
                break
            block = byte // BLOCK
            ones = int(_ONES[bitmap[block * BLOCK:byte]].sum()) + int(_ONES[bitmap[byte] >> (8 - bit)])
            i = int(directory[block]) + ones
        return value

    def all(self) -> np.ndarray:
        ids = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            longer = np.unpackbits(bitmap, count=len(chunks)).view(bool)
            level = chunks.astype(np.uint32)
            level[longer] |= ids << 8
            ids = level
        return ids


def write_token_store(docs: DataFrame, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Encode whole ``docs`` (doc_id, text) in ascending doc_id order; returns the written segments.

    Ranges of doc_id are encoded in parallel; parts are numbered in their order. Each document ends
    with ``end_id``, so a null or empty text is that id alone. Null ids come first; rows with the
    same doc_id stand next to each other. Other columns are left out.
    """
    path = tokenizer_path(tokenizer)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for piece in pieces(batches, "text"):
            ids, bounds = WordTokenizer.load(path).encode(piece.column("text"), end_id)
            yield pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([len(ids)], pa.int64()),
                pa.array([piece.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([np.diff(bounds)], pa.list_(pa.int64())), pa.array([encode_ids(ids)], pa.binary()),
            ], names=["part", "part_start", "n_ids", "doc_ids", "lengths", "codes"])
            start += len(ids)

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(segments, SEGMENT), "tokens")


def read_token_store(segments: DataFrame) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = EncodedIds(row["codes"]).all().astype("<u4")
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                    pa.array(row["lengths"], pa.int64()), pa.array(checks, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per written part, so the running sum is over the number of tasks, not of documents.
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    placed = segments.join(F.broadcast(before), "part").select(
        (F.col("before") + F.col("part_start")).alias("start"), "doc_ids", "lengths", "codes")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
