"""Byte-level token ids against the tokenizer's own library, and back to the same bytes."""

from __future__ import annotations

import numpy as np
import pytest
import tiktoken

from skyledger.llm.byte_bpe import WORD_PATTERN, decode_ids, encode_texts, ranks_path, token_bytes

# Made-up texts with odd white space, marks, scripts, special tokens as plain text and very long words.
TEXTS = [
    None, "", " ", "\n\n  two  spaces   \n", "don't DON'T we'll I'd've ''s", "<|endoftext|> <|startoftext|>", "x" * 30_000 + " " * 5000, "été ÉTÉ 12345 ½ ²",
    "漢字かな交じり文。한국어", "\u0000\u001c\u001f\u0085 ​ 　end", "🙂🙃 👩‍👩‍👧", "a\tb\r\nc\x0b\x0cd", "same words same words", "same words same words",
]


@pytest.fixture(scope="module")
def library():
    ranks = {token: i for i, token in enumerate(token_bytes(ranks_path())) if token}
    return tiktoken.Encoding("whole", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("block_words", [500_000, 3])
def test_ids_are_those_of_the_library_and_decode_to_the_text(spark, library, block_words):
    rows = [(i if i != 3 else None, text, "x", "y") for i, text in enumerate(TEXTS)] + [(5, TEXTS[5], "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, block string").repartition(3)
    found = decode_ids(encode_texts(docs, block_words=block_words)).collect()
    assert len(found) == len(rows)
    got = sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in found)
    assert got == sorted((-1 if i is None else i, library.encode_ordinary(text or ""), (text or "").encode()) for i, text, *_ in rows)


def test_no_texts_give_no_ids(spark):
    assert decode_ids(encode_texts(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
