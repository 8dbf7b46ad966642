"""Token ids of whole texts from a tokenizer file, encoding each distinct word once.

For tokenizers that drop white space and lower the case, such as the 49k word tokenizer: the ids of
a text are then the ids of its words in a row. Distinct words are far fewer than words, and the
ids of those that a worker met first, which holds the frequent ones, are kept between batches.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa

from skyledger.llm.words import split_words

#: Words whose ids a Python worker keeps between batches.
KEPT_WORDS = 500_000

#: Words that the tokenizer neither changes, but for case, nor cuts, but for a last mark.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")

#: Byte-level vocabularies write a byte that is no visible Latin-1 character as one from 256 on.
HIDDEN_BYTES = [b for b in range(256) if b < 33 or 126 < b < 161 or b == 173]
BYTE_AS_CHARACTER = {b: 256 + k for k, b in enumerate(HIDDEN_BYTES)}

_loaded: dict[str, "WordTokenizer"] = {}


def tokenizer_path(path: str | None = None) -> str:
    """The given tokenizer file, or the 49k word tokenizer in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kept: dict[bytes, bytes] = {}
        self.marks = {"": b"", ".": self._plain("."), ",": self._plain(",")}

    @staticmethod
    def load(path: str) -> "WordTokenizer":
        """The tokenizer of this Python worker, read once."""
        if path not in _loaded:
            _loaded[path] = WordTokenizer(path)
        return _loaded[path]

    def _plain(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(BYTE_AS_CHARACTER)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(piece)]).tobytes()

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as native unsigned 32-bit integers."""
        kept, plain = self.kept, PLAIN_WORD.fullmatch
        found = [kept.get(w) for w in words]
        new = [i for i, ids in enumerate(found) if ids is None]
        other = []
        for i in new:
            if m := plain(words[i].decode()):
                found[i] = self._plain(m[1].lower()) + self.marks[m[2]]
            else:
                other.append(i)
        for start in range(0, len(other), 20_000):
            part = other[start:start + 20_000]
            coded = self.tokenizer.encode_batch_fast([words[i].decode() for i in part], add_special_tokens=False)
            for i, encoding in zip(part, coded, strict=True):
                found[i] = array("I", encoding.ids).tobytes()
        for i in new[:max(KEPT_WORDS - len(kept), 0)]:
            kept[words[i]] = found[i]
        return found

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text ended by ``end_id``, and where each starts.

        A null text is empty. The second array has one entry more, the number of all ids.
        """
        words = split_words(texts)
        coded = self.encode_words(words.vocabulary.to_pylist())
        sizes = np.fromiter(map(len, coded), np.int32, len(coded)) >> 2
        flat = np.frombuffer(b"".join(coded), np.uint32)
        length = sizes[words.codes]
        ends = np.zeros(len(length) + 1, np.int64)
        np.cumsum(length, out=ends[1:])
        shift = (np.cumsum(sizes, dtype=np.int64) - sizes)[words.codes] - ends[:-1]
        at = np.repeat(shift, length)
        at += np.arange(len(at))
        stops = ends[words.first[1:]]
        ids = np.insert(flat[at], stops, np.uint32(end_id))
        return ids, np.concatenate([[0], stops + np.arange(1, len(stops) + 1)])
