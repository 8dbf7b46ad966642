"""Match the names that two sources give to the same places, without a lookup.

Names are compared by their words, rare words weighing most: a city's name says nearly everything,
'International' next to nothing. Each name then gets one partner at most, the best pairs first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.names import loose_name
from skyledger.sources.tables import shared_dir

#: Shared weight that makes two names candidates, as a share of the lighter name's weight.
LEAST_SHARE = 0.6


def _spellings(names: DataFrame) -> DataFrame:
    """``name``, ``rows`` and ``key``, which spellings that differ in case, white space or accent form share."""
    loose = names.select("name", "rows", loose_name("name").alias("loose"))
    return loose.withColumn("key", F.regexp_replace("loose", r"(?U)\s+", ""))


def _weighted_words(left: DataFrame, right: DataFrame) -> DataFrame:
    """side, key, word, weight and the key's total weight, for the spellings of both sources.

    A name that others carry after their last comma is the region of these places, not a place like them.
    """
    sides = [s.groupBy("key").agg(F.min("loose").alias("loose")).select(F.lit(n).alias("side"), "*") for n, s in enumerate((left, right))]
    texts = sides[0].union(sides[1]).where("key <> ''")
    regions = texts.select(F.regexp_extract("key", ",([^,]+)$", 1).alias("key")).distinct()
    texts = texts.join(regions, "key", "left_anti").checkpoint()
    words = texts.select("side", "key", F.explode(F.array_distinct(F.split("loose", r"(?U)[^\p{L}\p{N}]+"))).alias("word")).where("word <> ''")
    frequency = words.groupBy("word").agg((F.log1p(F.lit(texts.count()) / F.count(F.lit(1))) ** 2).alias("weight"))
    return words.join(frequency, "word").withColumn("total", F.sum("weight").over(Window.partitionBy("side", "key"))).checkpoint()


def similar_names(words: DataFrame, least: float = LEAST_SHARE) -> DataFrame:
    """left, right, score: all pairs that share at least ``least`` of the lighter name's weight.

    Such a pair shares one of the words that come first by weight in the lighter name, before the rest
    weighs less than ``least``. So only these words look for partners, and common ones seldom do.
    """
    by_weight = Window.partitionBy("side", "key").orderBy(F.desc("weight"), "word")
    leading = words.withColumn("before", F.sum("weight").over(by_weight) - F.col("weight")).where(F.col("before") <= (1 - least) * F.col("total") + 1e-9)

    def of(df: DataFrame, side: int, name: str) -> DataFrame:
        return df.where(F.col("side") == side).select("word", F.col("key").alias(name), F.col("weight").alias(f"{name}_weight"), F.col("total").alias(f"{name}_total"))

    candidates = (of(leading, 0, "left").join(of(words, 1, "right"), "word").select("left", "right")
                  .union(of(words, 0, "left").join(of(leading, 1, "right"), "word").select("left", "right")).distinct())
    shared = candidates.join(of(words, 0, "left"), "left").join(of(words, 1, "right"), ["right", "word"])
    return (shared.groupBy("left", "right").agg((F.sum("left_weight") / F.least(F.first("left_total"), F.first("right_total"))).alias("score"))
            .where(F.col("score") >= least))


def one_to_one(pairs: DataFrame) -> DataFrame:
    """Of scored pairs (left, right, score), those in which each side is the other's best; then the same for what is left.

    Ties go to the least names. Each turn pairs at least the best of the remaining pairs, and few turns
    are needed, as most names have one good partner only.
    """
    chosen, rest = None, pairs.checkpoint()
    while not rest.isEmpty():
        best = [F.row_number().over(Window.partitionBy(side).orderBy(F.desc("score"), "left", "right")) == 1 for side in ("left", "right")]
        found = rest.select("left", "right", best[0].alias("a"), best[1].alias("b")).where("a and b").select("left", "right").checkpoint()
        chosen = found if chosen is None else chosen.union(found)
        rest = rest.join(found.select("left"), "left", "left_anti").join(found.select("right"), "right", "left_anti").checkpoint()
    return pairs.select("left", "right").limit(0) if chosen is None else chosen


def match_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """``name`` and ``match`` for each name of ``names``: the name in ``others`` for the same place, or null.

    Both have the distinct names (``name``) and their number of ``rows``. Spellings of one name that differ
    in case, white space or accent form count as one: they get the same match, and the match is the spelling
    with most rows (ties: the least). Names that both sources have match before any others.
    """
    shared_dir(names.sparkSession)
    left, right = (_spellings(df).checkpoint() for df in (names, others))
    usual = right.groupBy("key").agg(F.min_by("name", F.struct(-F.col("rows"), "name")).alias("match"))
    same = left.select("key").distinct().join(usual.select("key"), "key", "left_semi")
    words = _weighted_words(left, right)
    pairs = (similar_names(words).join(same.withColumnRenamed("key", "left"), "left", "left_anti")
             .join(same.withColumnRenamed("key", "right"), "right", "left_anti"))
    found = one_to_one(pairs).union(same.select(F.col("key"), F.col("key")))
    matches = found.join(usual.withColumnRenamed("key", "right"), "right").select(F.col("left").alias("key"), "match")
    return left.join(matches, "key", "left").select("name", "match")
