"""Score documents for toxicity with a chain of linear models."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.words import Words, pieces, return_memory, split_words

#: Labelled documents the models learn from at most, chosen by a hash of doc_id. All documents are scored.
TRAINING_DOCUMENTS = 16_000

#: Words each model looks at, the fewest training documents such a word stands in, and parts for held-out predictions.
MODEL_WORDS, LEAST_DOCUMENTS, FOLDS = 512, 8, 4

#: Standard deviations by which a word's share of marked documents must differ from that of all, which
#: keeps out words that differ by chance; strength of the ridge penalty.
LEAST_DIFFERENCE, RIDGE = 4.0, 0.1

#: Training documents whose inputs are written out as numbers at a time; until then a word takes one byte.
FITTED_TOGETHER = 1_000


#: The ASCII characters that are neither letters nor digits.
SIGNS = bytes(c for c in range(128) if not chr(c).isalnum())


def bare_word(word: bytes) -> bytes:
    """A word from its first to its last letter or digit, without case (A-Z); one that has none stays whole.

    Accents and vowel signs that follow the last letter belong to it.
    """
    bare = word.strip(SIGNS)
    if bare and (bare[0] > 127 or bare[-1] > 127):
        text = bare.decode(errors="surrogateescape")
        solid = [k for k, c in enumerate(text) if c.isalnum()]
        end = solid[-1] + 1 if solid else 0
        while 0 < end < len(text) and unicodedata.category(text[end])[0] == "M":
            end += 1
        bare = text[solid[0] if solid else 0:end].encode(errors="surrogateescape")
    return (bare or word).lower()


def word_features(words: Words) -> np.ndarray:
    """A hash of each distinct word without case (A-Z) and outer signs."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, map(bare_word, words.vocabulary.to_pylist())), np.uint64, len(words.vocabulary))


@dataclass
class LinearModel:
    """Log-odds: bias, a weight for each word present, a weight for each earlier category's log-odds."""

    bias: float
    features: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray

    def log_odds(self, texts: np.ndarray, features: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """``texts`` and ``features`` pair each text with a word of it; a pair counts once."""
        at = np.minimum(np.searchsorted(self.features, features), max(len(self.features) - 1, 0))
        known = self.features[at] == features if len(self.features) else np.zeros(len(features), bool)
        pairs = np.unique(texts[known] * len(self.features) + at[known])
        text, word = np.divmod(pairs, max(len(self.features), 1))
        total = np.bincount(text, self.weights[word], len(earlier))
        return self.bias + total + earlier @ self.earlier


def fit(texts: np.ndarray, codes: np.ndarray, known: np.ndarray, earlier: np.ndarray, truth: np.ndarray) -> LinearModel:
    """Ridge-penalised logistic regression on the words that tell the classes apart best.

    ``texts`` and ``codes`` pair each text with the places of its words in ``known``.
    """
    share = truth.mean() if len(truth) else 0.0
    if share in (0.0, 1.0):  # one class only: nothing to tell apart
        return LinearModel(-20.0 if share == 0 else 20.0, np.zeros(0, np.uint64), np.zeros(0), np.zeros(earlier.shape[1]))
    present = np.bincount(codes, minlength=len(known))
    marked = np.bincount(codes[truth.astype(bool)[texts]], minlength=len(known))
    score = np.abs(marked - present * share) / np.sqrt(np.maximum(present, 1) * share * (1 - share))
    score[present < LEAST_DOCUMENTS] = 0
    best = np.argsort(-score, kind="stable")[:MODEL_WORDS]
    chosen = np.sort(best[score[best] >= LEAST_DIFFERENCE])
    column = np.full(len(known), -1, np.int32)
    column[chosen] = np.arange(len(chosen))
    used = column[codes] >= 0
    words = np.zeros((len(truth), len(chosen)), bool)
    words[texts[used], column[codes[used]]] = True
    width = len(chosen) + earlier.shape[1] + 1
    penalty = np.full(width, RIDGE)
    penalty[-1] = 1e-6
    weights = np.zeros(width)
    for _ in range(12):  # Newton steps; the penalty keeps them stable
        slope, curve = penalty * weights, np.diag(penalty)
        for start in range(0, len(truth), FITTED_TOGETHER):
            rows = slice(start, start + FITTED_TOGETHER)
            inputs = np.column_stack([words[rows], earlier[rows], np.ones(len(truth[rows]))])
            chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            slope = slope + inputs.T @ (chance - truth[rows])
            curve = curve + (inputs * (chance * (1 - chance))[:, None]).T @ inputs
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return LinearModel(weights[-1], known[chosen], weights[:len(chosen)], weights[len(chosen):-1])


def fit_chain(texts: np.ndarray, codes: np.ndarray, known: np.ndarray, truths: np.ndarray) -> list[LinearModel]:
    """One model for each column of ``truths``, in order; the words are given as in ``fit``.

    A later model sees the log-odds of the earlier categories as predicted for documents that the
    predicting model hadn't learned from, which is how good they will be on new documents.
    """
    fold, earlier, chain = np.arange(len(truths)) % FOLDS, np.zeros((len(truths), 0)), []
    for truth in truths.T.astype(float):
        chain.append(fit(texts, codes, known, earlier, truth))
        held_out = np.zeros(len(truth))
        for k in range(FOLDS if len(truth) else 0):
            learn = fold != k
            own, place = learn[texts], np.cumsum(learn) - 1
            model = fit(place[texts[own]], codes[own], known, earlier[learn], truth[learn])
            held_out[~learn] = model.log_odds(texts[~own], known[codes[~own]], earlier)[~learn]
        earlier = np.column_stack([earlier, np.clip(held_out, -10, 10)])
    return chain


def train_toxicity_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, str]) -> list[LinearModel]:
    """Learn the chain for ``categories`` (name: SQL condition on ``labels``) from a bounded sample.

    Only labelled documents with a text and no null condition count. Texts with the same words count
    once, and as marked if one of them is.
    """
    sample = (labels.select("doc_id", *(F.expr(c).cast("int").alias(f"_{k}") for k, c in enumerate(categories.values())))
              .dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS))
    truths = [f"_{k}" for k in range(len(categories))]

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = split_words(piece.column("text"))
            codes = word_features(words)[words.codes]
            sets = [np.unique(codes[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
            ends = np.cumsum([0, *map(len, sets)])
            values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values)), *(piece.column(t) for t in truths)],
                                             names=["words", *truths])

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where(F.col("text").isNotNull())
    rows = chosen.mapInArrow(bags, ", ".join(["words array<long>", *(f"{t} int" for t in truths)]))
    rows = rows.groupBy("words").agg(*(F.max(t).alias(t) for t in truths)).withColumn("key", F.xxhash64("words")).toArrow()
    truth = np.array([rows.column(t).to_numpy() for t in truths]).T.reshape(rows.num_rows, len(truths))
    order = np.argsort(rows.column("key").to_numpy())  # the same on every run, and alike texts fall in different folds
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    sets = rows.column("words").combine_chunks()
    del rows
    texts = np.repeat(place, sets.value_lengths().to_numpy())
    features = sets.flatten().to_numpy().view(np.uint64)
    known, present = np.unique(features, return_counts=True)
    codes = np.searchsorted(known, features).astype(np.int32)
    del sets, features
    return_memory()
    # Words in too few documents can't be chosen by any model.
    common = present >= LEAST_DOCUMENTS
    kept = common[codes]
    codes = (np.cumsum(common, dtype=np.int32) - 1)[codes[kept]]
    chain = fit_chain(texts[kept], codes, known[common], truth[order])
    return_memory()
    return chain


def toxicity_scores(docs: DataFrame, labels: DataFrame, categories: dict[str, str], threshold: float = 0.5) -> DataFrame:
    """Score whole ``docs`` (doc_id, text) with a chain learned from ``labels`` (doc_id and labels).

    ``categories`` are predicted in order and each prediction feeds the next; the last one is the
    toxicity proper. Returns doc_id, text_key (a hash of the text), p_<category> for each category
    and toxic, whether the last probability reaches ``threshold``. A null or empty text is scored
    as one without words and never toxic. A category that the labels never or always show gets a
    probability near 0 or 1. Repeated rows are scored each. Other columns are left out.
    """
    chain = docs.sparkSession.sparkContext.broadcast(train_toxicity_chain(docs, labels, categories))
    names = [f"p_{name}" for name in categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = split_words(piece.column("text"))
            features, texts = word_features(words), words.text_of_word()
            wanted = np.isin(features, np.concatenate([m.features for m in chain.value]))[words.codes]
            texts, features = texts[wanted], features[words.codes[wanted]]
            earlier = np.zeros((piece.num_rows, 0))
            for model in chain.value:
                odds = np.clip(model.log_odds(texts, features, earlier), -10, 10)
                earlier = np.column_stack([earlier, odds])
            chances = 1 / (1 + np.exp(-earlier))
            toxic = (chances[:, -1] >= threshold) & (words.counts > 0)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("text_key"), *(pa.array(c) for c in chances.T), pa.array(toxic)],
                names=["doc_id", "text_key", *names, "toxic"])

    schema = ", ".join(["doc_id long, text_key long", *(f"{n} double" for n in names), "toxic boolean"])
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(score, schema)
