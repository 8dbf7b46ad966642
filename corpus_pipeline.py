"""Turn a raw document table into packed training sequences.

Each stage takes (spark, docs, source_dir) and works on all documents that the stage before it
kept. All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import contaminated_documents
from skyledger.llm.jaccard_join import near_duplicates
from skyledger.llm.jobs import TOXICITY_CHAIN, table
from skyledger.llm.key_filter import split_by_keys
from skyledger.llm.packing import packed_sequences
from skyledger.llm.storage import stored
from skyledger.llm.substring_dedup import without_repeated_passages
from skyledger.llm.toxicity import toxicity_scores


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose text has the key ``_text_key`` (and whose id is ``_doc_id``, if given) in ``rejected``."""
    rejected = stored(rejected.distinct(), "rejected")
    keyed = docs.withColumns({"_doc_id": F.col("doc_id"), "_text_key": F.xxhash64("text")})
    touched, rest = split_by_keys(keyed, rejected, rejected.columns[0])
    kept = touched.join(rejected, rejected.columns, "left_anti")
    return kept.select(docs.columns).union(rest.select(docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out the documents that the toxicity chain rejects."""
    scores = toxicity_scores(docs, table(spark, source_dir, "labels"), TOXICITY_CHAIN)
    return without(docs, scores.where("toxic").select(F.col("text_key").alias("_text_key")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    others = near_duplicates(docs).where("doc_id <> class_id")
    return without(docs, others.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key")))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of 13 words and more that an earlier document holds; other texts stay as they are."""
    kept = without_repeated_passages(docs, length=13).where("n_removed > 0")
    kept = stored(kept.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"),
                              F.col("kept_text").alias("_kept_text")).distinct(), "shortened")
    keyed = docs.withColumns({"_doc_id": F.col("doc_id"), "_text_key": F.xxhash64("text")})
    touched, rest = split_by_keys(keyed, kept, "_doc_id")
    changed = F.col("_kept_text").isNotNull()
    touched = touched.join(kept, ["_doc_id", "_text_key"], "left").withColumn("text", F.coalesce("_kept_text", "text"))
    if "n_chars" in docs.columns:
        touched = touched.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return touched.select(docs.columns).union(rest.select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out the documents that hold an item of the benchmark."""
    found = contaminated_documents(docs, table(spark, source_dir, "benchmark"))
    return without(docs, found.select(F.col("doc_id").alias("_doc_id")))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 4096."""
    return packed_sequences(docs, size=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``; each result is written before the next stage reads it."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
