"""Score texts with a probabilistic suffix tree learned from the corpus."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.storage import stored, stored_in_buckets
from skyledger.llm.words import hash_words, mix, pieces, return_memory, split_words

#: Tokens in the longest context; times that a context occurs before it can be a state, however large
#: the corpus is; part of a count left to other tokens.
DEPTH, LEAST_TIMES, DISCOUNT = 3, 2, 0.5

#: The token that ends a text, and also stands before its first word. No word has a line end in it.
END = pa.array([b"\n"], pa.large_binary())

#: Bytes of text whose words are numbered together; chunks whose runs are added up in one group.
CHUNK_BYTES, GROUP_CHUNKS = 6 << 20, 4

#: Sums over contexts are added up in whole numbers of this part, so that their order doesn't matter.
PART = 1 / (1 << 10)

_CHUNKS = "chunk long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, codes binary, keys binary, trained long"
_ASKED = "kind int, bucket int, chunk long, keys binary, numbers binary"
_TOLD = "kind int, bucket int, chunk long, totals binary, different long"


def numbered_words(docs: DataFrame, held_out_part: tuple[int, int]) -> DataFrame:
    """The documents in chunks, with the number of each word in its chunk and hashes of the distinct words."""
    parts, held = held_out_part

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, piece in enumerate(pieces(batches, "text", CHUNK_BYTES)):
            words = split_words(piece.column("text"), lower=True)
            ids = piece.column("doc_id").to_pylist()
            out = np.array([zlib.crc32(str(i).encode()) % parts == held for i in ids], bool)
            keys = np.concatenate([hash_words(words.vocabulary), hash_words(END)])
            codes = zstandard.compress(words.codes.astype(np.int32).tobytes(), 1)
            yield pa.RecordBatch.from_arrays([
                pa.array([TaskContext.get().partitionId() << 32 | k], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                pa.array([out], pa.list_(pa.bool_())), pa.array([words.counts], pa.list_(pa.int64())),
                pa.array([codes], pa.binary()), pa.array([keys.tobytes()], pa.binary()),
                pa.array([(words.counts[~out] + 1).sum()], pa.int64())],
                names=["chunk", "doc_ids", "held_out", "sizes", "codes", "keys", "trained"])

    return stored_in_buckets(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(number, _CHUNKS), "chunks", "chunk")


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each value among the distinct ones, and these in the order of their first places."""
    coded = pa.array(values).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_numpy()


class Chunk:
    """The tokens of some texts in a row, each text between two ends, and the sums known of their runs.

    The sums are over the training texts of all chunks. Kind 2n: how often each run of n + 1 tokens
    occurs. Kind 2n + 1: for each context of n tokens that is a state, the number of different tokens
    after it, and 0 for others. ``level`` is how many levels of them are known; each level needs the
    one before it.
    """

    def __init__(self, batch: pa.RecordBatch, row: int, level: int, buckets: int):
        self.level, self.buckets = level, buckets
        self.sizes = batch.column("sizes")[row].values.to_numpy()
        self.keys = np.frombuffer(batch.column("keys")[row].as_buffer(), np.uint64)
        tokens = self.sizes + 2
        last = np.cumsum(tokens) - 1
        self.place = np.arange(tokens.sum()) - np.repeat(last - tokens + 1, tokens)
        self.told = self.place > 0
        inner = self.told.copy()
        inner[last] = False
        self.word = np.full(len(self.place), len(self.keys) - 1, np.int32)
        self.word[inner] = np.frombuffer(zstandard.decompress(batch.column("codes")[row].as_buffer()), np.int32)
        self.train = self.told & np.repeat(~batch.column("held_out")[row].values.to_numpy(zero_copy_only=False), tokens)
        self.answers: dict[int, list] = {}
        for answer in sorted(batch.column("answers")[row].as_py(), key=lambda a: a["bucket"]):
            self.answers.setdefault(answer["kind"], []).append(answer["totals"])

    def totals(self, kind: int, keys: np.ndarray) -> np.ndarray:
        """The sums of a kind for the keys that this chunk has asked for."""
        known = np.zeros(len(keys), np.int64)
        if len(keys):
            known[dealt(keys, self.buckets)[0]] = np.frombuffer(b"".join(map(zstandard.decompress, self.answers[kind])), np.int64)
        return known

    def follow(self, places: int) -> tuple[np.ndarray, np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
        """Each place's count and its chance in the longest context known to be a state, and by kind the
        keys and this chunk's own numbers for the sums of the next level."""
        run, keys = self.word, self.keys  # the number of the run that ends at each place, -1 if its context is rare
        if not self.level:
            return run, run, {0: (keys, np.bincount(run[self.train], minlength=len(keys))[:, None])}
        times = self.totals(0, keys)
        seen, chance = times[run], (times[run] + 1) / places
        shorter = live = self.told  # whether the contexts of n - 2 and of n - 1 tokens are states
        asked = {}
        for n in range(1, DEPTH + 1):
            # The longest runs are no contexts, so they matter only after states.
            at = np.flatnonzero((self.place >= n) & shorter if n == DEPTH else self.place >= n)
            at = at[run[at - 1] >= 0]
            at = at[times[run[at - 1]] >= LEAST_TIMES]
            of, runs = numbered(mix(keys[run[at - 1]] * np.uint64(0x9E3779B97F4A7C15) + self.keys[self.word[at]]))
            if self.level == n:
                asked[2 * n] = runs, np.bincount(of[self.train[at]], minlength=len(runs))[:, None]
                break
            count = self.totals(2 * n, runs)
            on = live[at]
            here, found = at[on], count[of[on]]
            context = run[here - 1]
            total = times[context]
            used = np.zeros(len(keys), bool)
            used[context] = True
            if self.level == n + 1:
                own = self.train[here]
                # By how much the tokens after a context diverge from what the shorter one predicts, less the cost of its
                # parameters, half a logarithm of its count for each different token. One seen once may be chance: no gain.
                times_seen = found[own]
                once, again = 1 / times_seen, np.maximum(times_seen - DISCOUNT, 1)
                gain = np.where(times_seen > 1, np.log(again / total[own] / chance[here[own]]), 0) - once * np.log(total[own]) / 2
                sums = np.stack([np.bincount(context[own], x, len(keys))[used] for x in (once, gain)], 1)
                asked[2 * n + 1] = keys[used], np.rint(sums / PART).astype(np.int64)
                shorter, live = live, np.zeros(len(live), bool)
            else:
                different = np.zeros(len(keys), np.int64)
                different[used] = self.totals(2 * n + 1, keys[used])
                different = different[context]
                state = different > 0
                here, found, total = here[state], found[state], total[state]
                chance[here] = (np.maximum(found - DISCOUNT, 0) + DISCOUNT * different[state] * chance[here]) / total
                shorter, live = live, np.zeros(len(live), bool)
                live[here] = True  # a state's shorter contexts are states too
            run = np.full(len(run), -1, np.int32)
            run[at] = of
            keys, times = runs, count
        return seen, chance, asked


def dealt(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that deals keys into buckets, the buckets that get some, and where each but the first starts."""
    bucket = (keys >> np.uint64(48)).astype(np.uint16) % np.uint16(buckets)
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    starts = np.flatnonzero(np.diff(bucket)) + 1
    return order, bucket[np.concatenate([[0], starts])] if len(bucket) else bucket, starts


def add_up(asked: pa.Table) -> pa.Table:
    """The totals of one bucket's numbers by key, for each chunk in the order of its own keys."""
    return_memory()
    raw = [np.frombuffer(k.as_buffer(), np.uint8).reshape(-1, 6) for k in asked.column("keys")]
    keys = np.zeros((sum(map(len, raw)), 8), np.uint8)
    np.concatenate(raw, out=keys[:, :6])
    of, different = numbered(keys.view(np.uint64)[:, 0])
    numbers = np.concatenate([np.frombuffer(zstandard.decompress(n.as_buffer()), np.int64).reshape(len(k), -1)
                              for k, n in zip(raw, asked.column("numbers"), strict=True)])
    totals, *gain = (np.bincount(of, column, len(different)) for column in numbers.T)
    if gain:  # these are contexts
        totals = np.where(gain[0] > 0, np.maximum(np.rint(totals * PART), 1), 0)
    totals = totals.astype(np.int64)
    parts = np.split(totals[of], np.cumsum([len(k) for k in raw])[:-1])
    return pa.table({
        "kind": asked.column("kind"), "bucket": asked.column("bucket"), "chunk": asked.column("chunk"),
        "totals": pa.array([zstandard.compress(p.tobytes(), 1) for p in parts], pa.binary()),
        "different": pa.array([int((totals > 0).sum()), *[0] * (len(parts) - 1)], pa.int64())})


def suffix_tree_scores(docs: DataFrame, held_out_part: tuple[int, int] = (7, 2)) -> DataFrame:
    """Score whole ``docs`` (doc_id, text) with a tree learned from all but the held-out part.

    Documents whose crc32 of the doc_id as text leaves ``held_out_part[1]`` when divided by
    ``held_out_part[0]`` are held out. Tokens are the words without case (A-Z) and the text's end.
    A text's probability is the product of its tokens' probabilities, each in the longest context
    that is a state of the tree. A state gives the tokens seen after it their discounted share, and
    shares the rest among all tokens as the next shorter state does. The empty context has add-one
    counts with a place for unseen words.

    The tree grows with the corpus: every context of up to ``DEPTH`` tokens that occurs at least
    ``LEAST_TIMES`` times can be a state, and all tokens after it count. No task or broadcast holds
    the tree. Chunks of documents ask for the totals of their own words, runs and contexts, which
    are added up in groups by their hashes, a level of the tree at a time.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (log10 probability under the empty context alone) and score. A null or empty text is its end
    alone. Repeated rows count and are scored each. Other columns are left out.
    """
    chunks = numbered_words(docs, held_out_part)
    size = chunks.agg(F.count(F.lit(1)).alias("chunks"), F.sum("trained").alias("tokens")).first()
    tokens, places = size["tokens"] or 0, 1
    buckets = min(max(size["chunks"] // GROUP_CHUNKS, 1), 1 << 15)

    def ask(level: int, places: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            for row in range(batch.num_rows):
                for kind, (keys, numbers) in Chunk(batch, row, level, buckets).follow(places)[2].items():
                    order, filled, starts = dealt(keys, buckets)
                    short = keys[order].view(np.uint8).reshape(-1, 8)[:, :6]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(filled), kind), pa.int32()), pa.array(filled, pa.int32()),
                        pa.array([batch.column("chunk")[row].as_py()] * len(filled), pa.int64()),
                        pa.array([k.tobytes() for k in np.split(short, starts)][:len(filled)], pa.binary()),
                        pa.array([zstandard.compress(n.tobytes(), 1) for n in np.split(numbers[order], starts)][:len(filled)], pa.binary())],
                        names=["kind", "bucket", "chunk", "keys", "numbers"])
        return_memory()

    asking, answers = chunks.withColumn("answers", F.expr("cast(array() as array<struct<kind:int,bucket:int,totals:binary>>)")), []
    for level in range(DEPTH + 2):
        asked = asking.mapInArrow(partial(ask, level, places), _ASKED)
        answers.append(stored(asked.groupBy("kind", "bucket").applyInArrow(add_up, _TOLD), "totals"))
        if not level:
            places = tokens + (answers[0].agg(F.sum("different")).first()[0] or 0) + 1
        told = reduce(DataFrame.unionAll, answers).groupBy("chunk").agg(
            F.collect_list(F.struct("kind", "bucket", "totals")).alias("answers"))
        asking = chunks.join(told, "chunk")

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = Chunk(batch, row, DEPTH + 2, buckets)
                seen, chance, _ = chunk.follow(places)
                seen, chance, sizes = seen[chunk.told], chance[chunk.told], chunk.sizes
                text = np.repeat(np.arange(len(sizes)), sizes + 1)
                n_known, base, score = (np.bincount(text, v, len(sizes)) for v in (seen > 0, np.log10((seen + 1) / places), np.log10(chance)))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_ids")[row].values, batch.column("held_out")[row].values, pa.array(sizes + 1),
                    pa.array(n_known.astype(np.int64)), pa.array(np.full(len(sizes), tokens, np.int64)),
                    pa.array(base), pa.array(score)],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
        return_memory()

    return asking.mapInArrow(
        score_texts, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                     "base_score double, score double")
