"""The text jobs with production settings, each applied to its whole table.

Each function takes (spark, source_dir), where source_dir holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.byte_bpe import decode_ids, encode_texts
from skyledger.llm.decontamination import contaminated_documents
from skyledger.llm.divergence_audit import source_divergence
from skyledger.llm.filter_audit import filter_interactions, with_text_checks
from skyledger.llm.html_text import main_text
from skyledger.llm.jaccard_join import near_duplicates
from skyledger.llm.packing import packed_sequences
from skyledger.llm.sharding import interleaved_shards
from skyledger.llm.substring_dedup import without_repeated_passages
from skyledger.llm.suffix_tree_lm import suffix_tree_scores
from skyledger.llm.token_store import read_token_store, write_token_store
from skyledger.llm.toxicity import toxicity_scores
from skyledger.llm.vector_search import nearest_vectors

#: What the labels say of a document, in the order in which the toxicity chain predicts it.
TOXICITY_CHAIN = {"low_quality": "quality = 0", "toxic": "toxic = 1"}

#: The text checks as a chain of filters, by the letter that stands for each in an order.
FILTERS = {"A": "few_words", "B": "repetitive", "C": "shouting", "D": "has_signs", "E": "repeated"}


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document in one of 16 shards with the corpus's mixture of sources."""
    return interleaved_shards(table(spark, source_dir, "documents"), shards=16).drop("source")


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack every document's tokens into sequences of 4096."""
    return packed_sequences(table(spark, source_dir, "documents"), size=4096)


def store_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's token ids to the token store and read them back."""
    return read_token_store(write_token_store(table(spark, source_dir, "documents")))


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document once passages of 13 words from earlier documents are gone."""
    kept = without_repeated_passages(table(spark, source_dir, "documents"), length=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def find_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the place."""
    return contaminated_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability that each document is toxic, and whether it counts as such."""
    documents, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    return toxicity_scores(documents, labels, TOXICITY_CHAIN).drop("text_key")


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate class of each document and the number of texts linked to its text."""
    return near_duplicates(table(spark, source_dir, "documents")).drop("text_key")


def score_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log10 probability of each document under a suffix tree learned from six sevenths of them."""
    return suffix_tree_scores(table(spark, source_dir, "documents"), held_out_part=(7, 2))


def search_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def extract_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text(table(spark, source_dir, "pages"))


def audit_filters(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each of five quality filters removes from each source, in every order of the filters."""
    checked = with_text_checks(table(spark, source_dir, "documents"))
    labels = table(spark, source_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_interactions(checked.join(labels, "doc_id", "left"), "source", {k: F.col(c) for k, c in FILTERS.items()},
                               {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def audit_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each source's use of words departs from that of the other sources of its language."""
    return source_divergence(table(spark, source_dir, "documents"))


def encode_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document's byte-level token ids and of the text decoded from them."""
    decoded = decode_ids(encode_texts(table(spark, source_dir, "documents")))
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
