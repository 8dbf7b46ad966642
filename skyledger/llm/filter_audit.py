"""What each filter of a chain removes, for every order in which the chain could run.

Which documents go in the end doesn't depend on the order, but which filter gets the blame does.
Documents are counted by the set of filters that they fail. From these counts follows what each
coalition of filters removes, and from the coalitions follows every step of every order.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from skyledger.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Each filter's fair share of what all filters remove together.

    ``removed`` has an entry for each coalition of filters, whose members are the set bits of its
    index. The shares are the additive model that fits all coalitions best by least squares with
    Shapley's kernel as weights, held to add up to what all filters remove. That solution is the
    Shapley value, and fractions keep it exact.
    """
    n = len(removed).bit_length() - 1
    # The normal equations; the last row and unknown are the constraint and its multiplier.
    system = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]
    for coalition in range(1, len(removed) - 1):
        size = coalition.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        members = [i for i in range(n) if coalition >> i & 1]
        for i in members:
            for j in members:
                system[i][j] += weight
            system[i][-1] += weight * removed[coalition]
    for i in range(n):
        system[i][n] = system[n][i] = Fraction(1)
    system[n][-1] = Fraction(removed[-1])
    return _solved(system)[:n]


def _solved(system: list[list[Fraction]]) -> list[Fraction]:
    """The solution of linear equations whose last column is the right side (Gauss and Jordan)."""
    for k in range(len(system)):
        pivot = next(i for i in range(k, len(system)) if system[i][k])
        system[k], system[pivot] = system[pivot], system[k]
        system[k] = [x / system[k][k] for x in system[k]]
        for i, row in enumerate(system):
            if i != k and row[k]:
                system[i] = [x - row[k] * y for x, y in zip(row, system[k], strict=True)]
    return [row[-1] for row in system]


def filter_interactions(docs: DataFrame, part: str, fails: dict[str, Column], lost: dict[str, Column]) -> DataFrame:
    """One row for each value of ``part``, order of the filters and step of that order.

    ``fails`` says for each filter, named by one letter, whether a document fails it; ``lost`` names
    kinds of documents whose removal is counted apart. A null counts as false, and as '' in ``part``.

    Result: ``part``, filter_order (the filters' letters), step from 1, then counts of documents: kept
    after the step, removed by its filter, redundant (they fail it, but went before), unique_fails
    (they fail no other filter), one column for each of ``lost``, and shapley: what the filter removes
    over all orders together. All filters appear, also those that remove nothing. No documents, no rows.

    Only one row for each part and set of failed filters is gathered, so a part of any size is cheap.
    """
    letters, kinds = "".join(fails), list(lost)
    failed = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(fails.values())), F.lit(0))
    marked = docs.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), failed.alias("failed"),
                         *(F.coalesce(c, F.lit(False)).cast("long").alias(f"lost_{k}") for k, c in enumerate(lost.values())))
    sums = [F.sum(f"lost_{k}").alias(f"lost_{k}") for k in range(len(kinds))]
    counts = marked.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("rows"), *sums)
    per_part = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "rows", *(f"lost_{k}" for k in range(len(kinds))))).alias("counts"))
    numbers = ["kept", "removed", "redundant", "unique_fails", *kinds, "shapley"]
    schema = StructType([StructField("part", StringType()), StructField("filter_order", StringType()),
                         StructField("step", IntegerType()), *(StructField(c, LongType()) for c in numbers)])

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                groups = [tuple(g.values()) for g in row["counts"]]
                found = [(row["part"], *step) for step in _steps(letters, groups)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=schema.fieldNames()).cast(
                    pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()), *((c, pa.int64()) for c in numbers)]))

    return per_part.mapInArrow(steps, schema)


def _steps(letters: str, groups: list[tuple[int, ...]]) -> Iterator[tuple]:
    """All steps of all orders, from (failed filters, documents, documents of each kind) of one part."""
    n, columns = len(letters), range(1, len(groups[0]))
    # What each coalition removes: of all documents first, then of each kind.
    removed = [[sum(g[c] for g in groups if g[0] & coalition) for coalition in range(1 << n)] for c in columns]
    total, gone, everyone = sum(g[1] for g in groups), removed[0], (1 << n) - 1
    shares = [int(x * factorial(n)) for x in shapley_values(gone)]
    for order in permutations(range(n)):
        name, before = "".join(letters[i] for i in order), 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here, *kinds = (r[after] - r[before] for r in removed)
            yield (name, step, total - gone[after], here, gone[1 << i] - here,
                   gone[everyone] - gone[everyone ^ 1 << i], *kinds, shares[i])
            before = after


def with_text_checks(docs: DataFrame) -> DataFrame:
    """doc_id and source of each document, with a column for each of five common quality checks that it fails.

    few_words: under 50 words; repetitive: under 65% of the words are distinct; shouting: over 5% of
    the characters are A-Z; has_signs: any of ``#$%&*|``; repeated: the same text has a smaller
    doc_id. Words are separated by white space and keep their case. A null text is empty. A row
    without a doc_id is never a repetition, nor does it make one.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", "source", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    checked = stored(split.select(
        "doc_id", "source", F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.size("words") < 50).alias("few_words"),
        (F.size(F.array_distinct("words")).cast("long") * 100 < F.size("words").cast("long") * 65).alias("repetitive"),
        (capitals.cast("long") * 100 > F.length("text").cast("long") * 5).alias("shouting"),
        F.col("text").rlike("[#$%&*|]").alias("has_signs")), "checked_texts")
    # Joined on the text and the doc_id together, so copies of one text don't meet in one task.
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    repeated = F.col("is_first").isNull() & F.col("doc_id").isNotNull()
    return checked.join(first, ["digest", "doc_id"], "left").withColumn("repeated", repeated).drop("digest", "is_first")
