"""Deal documents into shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.numbering import even_share, numbered


def interleaved_shards(docs: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """Proportional stratified interleaving of ``docs`` (doc_id, text, source).

    Rows are shuffled by a seeded hash within their source. Row k of a source of n rows stands at
    the fraction (k + 1/2) / n, and all rows in the order of their fractions are cut into shards
    whose row counts differ by one at most. Any stretch of that order holds each source in its
    share of all rows, within one row, and so does each shard.

    Returns doc_id, source, size (UTF-8 bytes and 1), text_crc32, law ``rows``, shard, slot (from 0
    in each shard, without gaps) and grown_shard (null; only laws keyed by id define it). A null
    text counts as empty and null sources form a source of their own. Rows that repeat a doc_id are
    kept and dealt apart. No rows give an empty result. Other columns are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    ties = ["doc_id", "text_crc32", "size"]
    rows = numbered(rows, "place", ["source"], even_share("doc_id", "text_crc32", seed=seed), ties)
    fraction = (F.col("place") + 0.5) / F.col("place_rows")
    rows = numbered(rows, "position", [], fraction, ["source", *ties])
    # Whole numbers throughout: shard s starts at the smallest position p with p * shards >= s * rows.
    shard = F.expr(f"position * {shards} div position_rows")
    start = F.expr(f"(shard * position_rows + {shards - 1}) div {shards}")
    return (rows.withColumn("shard", shard).withColumn("slot", F.col("position") - start)
            .select("doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"),
                    F.col("shard").cast("int"), "slot", F.lit(None).cast("int").alias("grown_shard")))
