"""How far the word use of each source departs from that of the other sources of its language.

Two sources are compared over all terms, but a term's part in the result depends on its two counts
alone. So each source keeps, for every count, the set of terms that it uses that often, as a bitmap.
The common bits of two bitmaps say how many terms have this pair of counts, which then costs one
evaluation instead of one for each term. Terms that a source doesn't use are the complement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.storage import stored
from skyledger.llm.words import pieces, split_words

#: Documents of a language that must hold a term.
LEAST_DOCUMENTS = 3
#: Frequencies are whole numbers of this many parts, which keeps all arithmetic exact.
SCALE = 1_000_000_000
#: Counts of terms that a task gets at a time.
BLOCK_COUNTS = 50_000

IS_LETTER = np.arange(256) > 127
IS_LETTER[[*range(65, 91), *range(97, 123)]] = True


def only_letters(texts: pa.Array) -> pa.Array:
    """Texts whose ASCII characters other than letters are spaces; a null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    if data is None:
        return texts
    data = np.frombuffer(data, np.uint8)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, offsets, pa.py_buffer(np.where(IS_LETTER[data], data, 32).astype(np.uint8))], offset=texts.offset)


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts by the keys, the first one leading, and where runs of equal keys start in it."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    return order, np.flatnonzero(new)


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, source, term, count and documents of some texts at a time."""
    for piece in pieces(batches, "text"):
        words = split_words(only_letters(piece.column("text")), lower=True)
        lang, source = (piece.column(c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        pair = words.text_of_word() * len(words.vocabulary) + words.codes
        pair, times = np.unique(pair, return_counts=True)
        text, term = np.divmod(pair, max(len(words.vocabulary), 1))
        order, starts = _runs(group[text], term)
        if len(starts):
            at = order[starts]
            yield pa.RecordBatch.from_arrays([
                lang.dictionary.take(pa.array(group[text[at]] // len(source.dictionary))),
                source.dictionary.take(pa.array(group[text[at]] % len(source.dictionary))),
                words.vocabulary.take(pa.array(term[at])).cast(pa.binary()).cast(pa.string()),
                pa.array(np.add.reduceat(times[order], starts)),
                pa.array(np.diff(np.append(starts, len(order)))),
            ], names=["lang", "source", "term", "count", "documents"])


def part_of_all(count: int, total: int, terms: int) -> int:
    """The smoothed frequency of a term, in parts of SCALE."""
    return 1 + SCALE * (count + 1) // (total + terms)


def _part_of_all(count: str, total: str) -> Column:
    return F.expr(f"1L + cast({SCALE} as decimal(10)) * ({count} + 1) div ({total} + terms)")


def _departure(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def joint_departures(term: np.ndarray, member: np.ndarray, count: np.ndarray, totals: list[int], terms: int) -> np.ndarray:
    """For all pairs of sources, the sum of (p - q)^2 / q, rounded down for each term, over a block's terms.

    ``term`` numbers the block's terms from 0; each entry says how often source ``member`` uses it.
    ``totals`` holds the counts of all terms by source, ``terms`` the number of all terms. Row and
    column of the result are the sources of p and q.
    """
    n = len(totals)
    result = np.zeros((n, n), np.int64)
    # Bitmaps of 64 terms: one for each count of each source, by source within each set of 64.
    order, starts = _runs(term >> 6, member, count)
    bits = np.bitwise_or.reduceat(np.uint64(1) << (term[order] & 63).astype(np.uint64), starts)
    at = order[starts]
    word, owner, count = term[at] >> 6, member[at], count[at]
    kinds, which = np.unique(np.stack([owner, count]), axis=1, return_inverse=True)
    p = np.array([part_of_all(int(c), totals[m], terms) for m, c in kinds.T], np.int64)[which.ravel()]
    unused_p = np.array([part_of_all(0, t, terms) for t in totals], np.int64)
    ends = np.searchsorted(word, np.arange(int(term.max()) // 64 + 2))
    for k, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
        used = np.zeros(n, np.uint64)
        np.bitwise_or.at(used, owner[a:b], bits[a:b])
        width = min(int(term.max()) + 1 - 64 * k, 64)
        sources = np.concatenate([owner[a:b], np.arange(n)])
        by_source = np.argsort(sources, kind="stable")
        first = np.searchsorted(sources[by_source], np.arange(n))
        sets = np.concatenate([bits[a:b], ~used & np.uint64((1 << width) - 1)])[by_source]
        parts = np.concatenate([p[a:b], unused_p])[by_source]
        rows = max((1 << 22) // len(sets), 1)  # bounds the memory where there are very many sources
        for r in range(0, len(sets), rows):
            common = np.bitwise_count(sets[r:r + rows, None] & sets)
            away = parts[r:r + rows, None] - parts
            away *= away
            away //= parts
            away *= common
            np.add.at(result, sources[by_source[r:r + rows]], np.add.reduceat(away, first, axis=1))
    return result


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for k in range(len(batch)):
            row = {c: batch.column(c)[k] for c in batch.schema.names}
            counts = row["counts"].values
            term = counts.field("term").dictionary_encode().indices.to_numpy()
            found = joint_departures(term, counts.field("member").to_numpy(), counts.field("count").to_numpy(),
                                     row["totals"].as_py(), row["terms"].as_py())
            lang = row["lang"].as_py()
            sums[lang] = sums[lang] + found if lang in sums else found
    for lang, found in sums.items():
        p, q = np.indices(found.shape, np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(p), pa.string()), pa.array(p), pa.array(q), pa.array(found.ravel())],
                                         names=["lang", "member", "other", "value"])


def source_divergence(docs: DataFrame, top_terms: int = 200) -> DataFrame:
    """Departure of each source from the others of its language, and the terms that it overuses most.

    Reads text, lang and source; a null is ''. Terms are runs of letters, A-Z in lower case; a language
    keeps those in at least 3 of its documents. With p = 1 + 10^9 (count + 1) / (all + terms), rounded
    down, a term departs by (p - q)^2 / q, rounded down.

    Result: lang, source, part, item, value, rank. Part ``pair`` has every other source as item; value
    is the sum over all terms, with p from the source and q from the item. Part ``term`` has the
    ``top_terms`` terms that the source uses more than the language does, q being the language's. Ranks
    start at 1 for the largest value; ties go by item. A source without terms is compared all the same;
    a language without terms gives values of 0. No documents, no rows.
    """
    texts = docs.select("text", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")))
    counts = (texts.mapInArrow(count_terms, "lang string, source string, term string, count long, documents long")
              .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))
    same_term = Window.partitionBy("lang", "term")
    kept = stored(counts.withColumns({"in_lang": F.sum("count").over(same_term), "documents": F.sum("documents").over(same_term),
                                      "is_first": F.row_number().over(same_term.orderBy("source")) == 1})
                  .where(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"), "term_counts")

    # One row for each source of a language. As stored tables, Spark knows that they are small when they are.
    used = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count_if("is_first").alias("terms"), F.count(F.lit(1)).alias("rows"))
    in_lang = Window.partitionBy("lang")
    groups = texts.select("lang", "source").distinct().join(used, ["lang", "source"], "left").fillna(0)
    groups = stored(groups.select(
        "lang", "source", "total", (F.row_number().over(in_lang.orderBy("source")) - 1).alias("member"),
        F.sum("total").over(in_lang).alias("lang_total"), F.sum("terms").over(in_lang).alias("terms"),
        F.expr(f"1 + sum(rows) over (partition by lang) div {BLOCK_COUNTS}").alias("blocks")), "sources")

    placed = kept.join(groups, ["lang", "source"])
    terms = (placed.select("lang", "source", F.col("term").alias("item"), _part_of_all("count", "total").alias("p"), _part_of_all("in_lang", "lang_total").alias("q"))
             .where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", _departure("p", "q").alias("value")))

    members = groups.groupBy("lang", "terms").agg(F.transform(F.array_sort(F.collect_list(F.struct("member", "total"))), lambda g: g["total"]).alias("totals"))
    blocks = (placed.groupBy("lang", F.expr("pmod(xxhash64(term), blocks)").alias("block"))
              .agg(F.collect_list(F.struct("term", "member", "count")).alias("counts"))
              .join(members, "lang").select("lang", "terms", "totals", "counts"))
    sums = (blocks.mapInArrow(_compare_blocks, "lang string, member int, other int, value long")
            .groupBy("lang", "member", "other").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"), F.col("member").alias("other"))
    pairs = (groups.join(others, "lang").where("member <> other").join(sums, ["lang", "member", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(terms.select("*", rank).where(F.col("rank") <= top_terms))
