"""Byte-level BPE: whole texts to token ids and back, encoding each distinct word once.

A text is split into words by a pattern, and a word's ids depend on nothing else. So texts are kept
as the numbers of their words, and only the distinct words of a block of texts travel: to the one
task that encodes a word for all blocks, and back with its ids, which then take the words' places.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored_in_buckets
from skyledger.llm.words import hash_words, pieces

#: How the vocabularies' own training split texts into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text after which a block of texts ends.
BLOCK_BYTES = 32 << 20
#: Distinct words after which a block of texts ends.
BLOCK_WORDS = 500_000

_tokens: dict[str, list[bytes]] = {}


def ranks_path(path: str | None = None) -> str:
    """The given file of ranks, or the multilingual one in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_bytes(path: str) -> list[bytes]:
    """The bytes of each token by its id, read once by each Python worker."""
    if path not in _tokens:
        with open(path, "rb") as lines:
            ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
        _tokens[path] = [ranks.get(i, b"") for i in range(max(ranks) + 1)]
    return _tokens[path]


def packed(**columns: pa.Array) -> bytes:
    """Columns of one length, compressed."""
    batch, sink = pa.record_batch(columns), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def _number_words(batches: Iterator[pa.RecordBatch], buckets: int, block_words: int) -> Iterator[pa.RecordBatch]:
    """Rows with texts as numbers of words, and for each block rows with its words, dealt into buckets."""
    import regex  # Python's own patterns lack Unicode categories

    split = regex.compile(WORD_PATTERN).findall
    block, seen, size = TaskContext.get().partitionId() << 32, {}, 0

    def word_rows() -> pa.RecordBatch:
        words = pa.array(list(seen), pa.string())
        bucket = (hash_words(words.cast(pa.binary())) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        return _row_batch(block, [bucket[p[0]] for p in parts],
                          [packed(step=np.diff(p, prepend=0).astype(np.uint32), word=words.take(pa.array(p))) for p in parts])

    for piece in pieces(batches, "text"):
        texts = piece.column("text").to_pylist()
        found, counts = [], []
        for text in texts:
            words = split(text or "")
            found += words
            counts.append(len(words))
        coded = pa.array(found, pa.string()).dictionary_encode()
        numbers = np.fromiter((seen.setdefault(w, len(seen)) for w in coded.dictionary.to_pylist()), np.uint32, len(coded.dictionary))
        numbers = numbers[coded.indices.to_numpy()]
        # Bytes of one rank together compress better than whole numbers.
        yield _row_batch(block, [None], [packed(**{f"byte{k}": (numbers >> 8 * k).astype(np.uint8) for k in range(4)})],
                         piece.column("doc_id").to_pylist(), counts)
        size += piece.column("text").nbytes
        if size >= BLOCK_BYTES or len(seen) >= block_words:
            if seen:
                yield word_rows()
            block, seen, size = block + 1, {}, 0
    if seen:
        yield word_rows()


_NUMBERED = "block long, bucket int, content binary, doc_ids array<long>, counts array<long>"


def _row_batch(block: int, buckets: list, contents: list[bytes], doc_ids: list | None = None, counts: list | None = None) -> pa.RecordBatch:
    n, longs = len(contents), pa.list_(pa.int64())
    return pa.RecordBatch.from_arrays([
        pa.array([block] * n, pa.int64()), pa.array(buckets, pa.int32()), pa.array(contents, pa.binary()),
        pa.array([doc_ids] * n, longs), pa.array([counts] * n, longs)], names=["block", "bucket", "content", "doc_ids", "counts"])


def _encode_words(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Each block's words with their ids; a word that several blocks hold is encoded once."""
    ranks = {token: i for i, token in enumerate(token_bytes(path)) if token}
    # Words are split already, so each is one match.
    encode = tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    known: dict[str, list[int]] = {}
    for batch in batches:
        contents = []
        for content in batch.column("content").to_pylist():
            words = unpacked(content)
            texts = words.column("word").to_pylist()
            for word in texts:
                if word not in known:
                    known[word] = np.array(encode(word), np.uint32).tobytes()
            contents.append(packed(step=words.column("step"), ids=pa.array([known[w] for w in texts], pa.binary())))
        yield pa.RecordBatch.from_arrays([batch.column("block"), pa.array(contents, pa.binary())], names=["block", "content"])


def _put_ids(texts: pa.Table, words: pa.Table) -> pa.Table:
    """The texts of one block with the ids in place of the words' numbers."""
    number, ids = [np.zeros(0, np.int64)], [pa.array([], pa.binary())]
    for content in words.column("content"):
        part = unpacked(content.as_buffer())
        number.append(np.cumsum(part.column("step").to_numpy(), dtype=np.int64))
        ids.append(part.column("ids"))
    number, ids = np.concatenate(number), pa.concat_arrays(ids)
    _, bounds, flat = ids.buffers()
    bounds, flat = np.frombuffer(bounds, np.int32)[:len(ids) + 1] >> 2, np.frombuffer(flat or b"", np.uint32)
    start, length = np.zeros(len(number), np.int32), np.zeros(len(number), np.int32)
    start[number], length[number] = bounds[:-1], np.diff(bounds)
    out = []
    for content, doc_ids, counts in zip(*(texts.column(c) for c in ("content", "doc_ids", "counts")), strict=True):
        parts = unpacked(content.as_buffer())
        numbers = sum(parts.column(k).to_numpy().astype(np.uint32) << 8 * k for k in range(4))
        lengths = length[numbers]
        ends = np.zeros(len(numbers) + 1, np.int32)
        np.cumsum(lengths, out=ends[1:])
        at = np.repeat(start[numbers] - ends[:-1], lengths)
        at += np.arange(len(at), dtype=np.int32)
        bounds = ends[np.concatenate([[0], np.cumsum(counts.values.to_numpy())])] * 4
        encoded = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(flat[at].astype("<u4"))])
        out.append(pa.table({"doc_id": doc_ids.values, "ids": encoded}))
    return pa.concat_tables(out) if out else pa.table({"doc_id": pa.array([], pa.int64()), "ids": pa.array([], pa.binary())})


def encode_texts(docs: DataFrame, ranks: str | None = None, block_words: int = BLOCK_WORDS) -> DataFrame:
    """doc_id and ids of every whole text, the ids as little-endian unsigned 32-bit integers in a row.

    Ids are those of tiktoken without special tokens, whose strings are ordinary text. A null or empty
    text has none. Each row is encoded by itself: doc_ids may repeat or be null. Other columns are left
    out. A task holds a block of texts, which ends at the latest with the piece of text that brings it to
    ``block_words`` distinct words, or one longer text, and its share of all distinct words.
    """
    path = ranks_path(ranks)
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    numbered = stored_in_buckets(texts.mapInArrow(lambda b: _number_words(b, buckets, block_words), _NUMBERED), "word_numbers", "block")
    words = (numbered.where("bucket is not null").select("block", "bucket", "content").repartition("bucket")
             .mapInArrow(lambda b: _encode_words(b, path), "block long, content binary"))
    texts = numbered.where("bucket is null").select("block", "content", "doc_ids", "counts")
    return texts.groupBy("block").cogroup(words.groupBy("block")).applyInArrow(_put_ids, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the bytes that the ids stand for.

    The table of tokens has as many rows as the vocabulary, so each task joins its ids to a copy of it.
    """
    path = ranks_path(ranks)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(token_bytes(path), pa.binary())
        for piece in pieces(batches, "ids"):
            ids = piece.column("ids")
            bounds = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset:ids.offset + len(ids) + 1] >> 2
            found = tokens.take(pa.array(np.frombuffer(ids.buffers()[2] or b"", "<u4")[bounds[0]:bounds[-1]]))
            _, starts, data = found.buffers()
            bounds = np.frombuffer(starts, np.int32)[bounds - bounds[0]]
            texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(bounds), data])
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), ids, texts], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(joined, "doc_id long, ids binary, decoded binary")
