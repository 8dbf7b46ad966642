"""Words of whole texts as numpy arrays, for use inside Spark tasks.

A word is a maximal run of bytes other than the space and the control characters 9 to 13, so it
never spans texts and is cut the same way in every language. Words are numbered once per batch,
which lets callers hash, count or encode each distinct word once instead of each occurrence.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Text bytes handled at a time inside a task; one longer text is handled alone.
PIECE_BYTES = 4 << 20


@dataclass
class Words:
    """The words of some texts, in order.

    codes: number of each word in the vocabulary; first: index of each text's first word, and the
    number of all words at the end; vocabulary: the distinct words as UTF-8.
    """

    codes: np.ndarray
    first: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words; a null text has none. ``lower`` maps A-Z to a-z."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    # A line end after each text keeps its last word from running on into the next text.
    ended = pc.binary_join_element_wise(texts, *(pa.scalar(x, pa.large_binary()) for x in (b"", b"\n")))
    if not len(ended):
        return Words(np.zeros(0, np.int32), np.zeros(1, np.int64), pa.array([], pa.large_binary()))
    offsets = np.frombuffer(ended.buffers()[1], np.int64)[ended.offset:ended.offset + len(ended) + 1]
    data = np.frombuffer(ended.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inside = ~IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    bounds = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=bounds[1:])
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])])
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy(), np.searchsorted(starts, offsets - offsets[0]), coded.dictionary)


def hash_words(vocabulary: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each distinct word."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(w, seed) for w in vocabulary.to_pylist()), np.uint64, len(vocabulary))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive word hashes, texts not regarded."""
    n = max(len(hashes) - length + 1, 0)
    total = np.zeros(n, np.uint64)
    for k in range(length if n else 0):
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += hashes[k:k + n]
    return mix(total)


def windows_inside(words: Words, length: int) -> np.ndarray:
    """Starts of the windows of ``length`` words that lie within one text."""
    n = max(len(words.codes) - length + 1, 0)
    whole = np.ones(n, bool)
    for end in words.first[1:-1]:
        whole[max(end - length + 1, 0):end] = False
    return np.flatnonzero(whole)


def return_memory() -> None:
    """Give the memory that this process has freed back to the system, where the C library can.

    Python workers live on from one stage to the next, and would keep the most that any stage took.
    """
    pa.default_memory_pool().release_unused()
    getattr(ctypes.CDLL(None), "malloc_trim", int)(0)


def pieces(batches: Iterator[pa.RecordBatch], column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each stay near ``most`` bytes; rows stay whole."""
    return_memory()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            before = total[start - 1] if start else 0
            end = max(int(np.searchsorted(total, before + most, "right")), start + 1)
            yield batch.slice(start, end - start)
            start = end
    return_memory()
