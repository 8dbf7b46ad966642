"""Find documents that share most of their five-word shingles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.key_filter import split_by_keys
from skyledger.llm.storage import stored
from skyledger.llm.words import Words, hash_words, mix, pieces, split_words, window_hashes, windows_inside

SHINGLE_WORDS = 5

#: Sets compared all with all without further splitting, splits on one path at most, and sets in one block of a large leaf.
LEAF_SETS, DEPTH, BLOCK_SETS = 200, 2, 1_000


def shingle_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and where each text's begin; a text of one to four words is one shingle."""
    hashes = hash_words(words.vocabulary)[words.codes]
    counts = words.counts
    starts = windows_inside(words, SHINGLE_WORDS)
    shingles = window_hashes(hashes, SHINGLE_WORDS)[starts]
    text = np.searchsorted(words.first, starts, "right") - 1
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == n)
        if len(short):
            shingles = np.concatenate([shingles, mix(window_hashes(hashes, n)[words.first[short]] + np.uint64(n))])
            text = np.concatenate([text, short])
    order = np.argsort(text, kind="stable")
    return shingles[order], np.searchsorted(text[order], np.arange(len(counts) + 1))


def sampled_tokens(texts: DataFrame, runs: int) -> DataFrame:
    """For each text with words, the shared tokens it is split on: ``DEPTH`` for each run.

    A token is the shingle that comes first under a hash function of its run and level. Two sets
    have the same one with a probability equal to their Jaccard similarity.
    """
    factors = np.random.default_rng(11).integers(1 << 62, size=runs * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            shingles, first = shingle_hashes(split_words(piece.column("text")))
            filled = np.flatnonzero(np.diff(first))
            tokens = np.zeros((len(filled), len(factors)), np.uint64)
            for k, factor in enumerate(factors if len(filled) else ()):
                tokens[:, k] = np.minimum.reduceat(shingles * factor, first[filled])
            rows = pa.array(filled)
            values = pa.FixedSizeListArray.from_arrays(pa.array(tokens.ravel().view(np.int64)), len(factors))
            yield pa.RecordBatch.from_arrays(
                [*(piece.column(c).take(rows) for c in ("doc_id", "key1", "key2")), values.cast(pa.list_(pa.int64()))],
                names=["doc_id", "key1", "key2", "tokens"])

    return texts.mapInArrow(sample, "doc_id long, key1 long, key2 long, tokens array<long>")


def chosen_paths(sets: DataFrame, runs: int) -> DataFrame:
    """Split ``sets`` (id, tokens) again and again; returns the leaves as run, path, id and size.

    In each run all sets with the same sampled token go down the same path. A path with few sets
    ends there, one with more is split on the next level's token, and one with a single set is
    dropped. Of leaves that hold the same sets, the first run's is kept.
    """
    nodes = sets.select("id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    nodes = nodes.withColumn("path", F.xxhash64("run", F.expr(f"tokens[run * {DEPTH}]")))
    leaves = None
    for level in range(1, DEPTH + 1):
        held = nodes.groupBy("path").agg(
            F.count(F.lit(1)).alias("size"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"))
        nodes = nodes.join(held.where("size > 1"), "path")
        done = nodes if level == DEPTH else nodes.where(F.col("size") <= LEAF_SETS)
        done = done.select("run", "path", "id", "size", "members")
        leaves = done if leaves is None else leaves.union(done)
        if level < DEPTH:
            nodes = (nodes.where(F.col("size") > LEAF_SETS)
                     .withColumn("path", F.xxhash64("path", F.expr(f"tokens[run * {DEPTH} + {level}]")))
                     .select("id", "tokens", "run", "path"))
    leaves = stored(leaves, "leaves")
    first = leaves.groupBy("members", "size").agg(F.min(F.struct("run", "path")).alias("first")).select("first.*")
    return leaves.join(first, ["run", "path"]).select("run", "path", "id", "size")


def similar_sets(sets: list[np.ndarray], least: float) -> np.ndarray:
    """Which pairs of sets have a Jaccard similarity of ``least`` or more, as a square of booleans."""
    sizes = np.array([len(s) for s in sets], np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    owner, code = owner[shared[code]], (np.cumsum(shared) - 1)[code[shared[code]]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(code, [low, low + 2048])
        block = np.zeros((len(sets), 2048), np.float32)
        block[owner[a:b], code[a:b] - low] = 1
        both += block @ block.T
    alike = both >= least * (sizes[:, None] + sizes[None] - both) - 1e-3
    np.fill_diagonal(alike, False)
    return alike


def verified_links(members: DataFrame, least: float) -> DataFrame:
    """Compare the sets in each block of each leaf exactly; returns id, links and root.

    ``links`` counts the partners of a set that no earlier run has put beside it, so the sum over
    all leaves counts each partner once. ``root`` is the smallest id it is connected with there. So
    the result has a row for each set in a leaf, not for each pair.
    """
    def compare(key: tuple, table: pa.Table) -> pa.Table:
        run, _, low, high = (k.as_py() for k in key)
        ids, part = table.column("id").to_numpy(), table.column("part").to_numpy()
        alike = similar_sets([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()], least)
        if low != high:
            alike &= part[:, None] != part[None]
        new = alike.copy()
        paths = table.column("paths").to_pylist()
        for earlier in range(run):
            path = np.array([p[earlier] or 0 for p in paths], np.int64)
            new &= (path[:, None] != path[None]) | (path == 0)[:, None]
        root = ids.copy()
        while True:  # the smallest id spreads along the links
            least_id = np.minimum(root, np.where(alike, root[None], np.iinfo(np.int64).max).min(1))
            if (least_id == root).all():
                break
            root = least_id
        linked = alike.any(1)
        return pa.table({"id": ids[linked], "links": new.sum(1)[linked], "root": root[linked]})

    return members.groupBy("run", "path", "low", "high").applyInArrow(compare, "id long, links long, root long")


def near_duplicates(docs: DataFrame, least: float = 0.8, recall: float = 0.9995) -> DataFrame:
    """Group ``docs`` (doc_id, text) by near-duplicate texts with a chosen-path similarity join.

    Two texts are linked if the Jaccard similarity of their sets of five-word shingles is ``least``
    or more. Copies of a text are taken together first. The texts are split along paths of sampled
    tokens in as many runs as find a pair at the threshold with the probability ``recall`` even on
    the longest path; then all texts in a leaf are compared exactly.

    Returns one row per document: doc_id, text_key (a hash of its text), class_id (the smallest
    doc_id connected with it by copies and links, its own if there is none) and n_links (the other
    texts linked to its text). Texts without words are linked to copies of themselves only; a null
    text is in a class of its own. Rows with a null doc_id are returned with a null class. Other
    columns are left out.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - least ** DEPTH))
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("key1"),
                        F.xxhash64(F.lit(1), "text").alias("key2"), "text")
    given = texts.where("doc_id is not null and text is not null")
    sets = stored(sampled_tokens(given, runs).groupBy("key1", "key2").agg(
        F.min("doc_id").alias("id"), F.first("tokens").alias("tokens")), "sets").select("id", "tokens")
    leaves = stored(chosen_paths(sets, runs), "leaves")
    paths = leaves.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("run", "path"))).alias("by_run"))
    paths = paths.select("id", F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.col("by_run")[r]).alias("paths"))

    def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            shingles, first = shingle_hashes(split_words(piece.column("text")))
            values = [np.unique(shingles[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(values, pa.binary())], names=["id", "shingles"])

    # A large leaf is dealt into blocks, and each pair of blocks is compared in a task of its own.
    parts = F.ceil(F.col("size") / BLOCK_SETS).cast("int")
    blocks = leaves.withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int")).select(
        "run", "path", "id", "part", F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
    blocks = blocks.select("run", "path", "id", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    needed, _ = split_by_keys(given.select(F.col("doc_id").alias("id"), "text"), leaves.select("id"), "id")
    members = blocks.join(paths, "id").join(needed.mapInArrow(shingle_sets, "id long, shingles binary"), "id")
    links = stored(verified_links(members, least), "links")

    classes = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    owners = given.groupBy("key1", "key2").agg(F.min("doc_id").alias("id"))
    known = owners.join(classes, "id", "left").join(counted, "id", "left")
    return texts.select("doc_id", "key1", F.when(F.col("text").isNotNull(), F.col("key2")).alias("key2")).join(
        known, ["key1", "key2"], "left").select(
        "doc_id", F.col("key1").alias("text_key"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"))
