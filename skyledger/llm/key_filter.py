"""A filter of fixed size that tells which rows can't have a partner in a join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 8 MB, however many keys there are.
BITS = 1 << 26


def split_by_keys(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may occur in ``keys`` and rows whose key certainly doesn't.

    Only the first part needs to be shuffled to meet ``keys``, which spares long texts the way. A
    few rows without a partner land in the first part, and more of them as the filter fills up, so
    a join must still follow. Null keys have no partner.
    """
    cell = F.pmod(F.xxhash64(key), F.lit(BITS))
    filled = (keys.select(cell.alias("_cell"))
              .groupBy(F.bitmap_bucket_number("_cell").alias("_bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_cell")).alias("_bitmap")))
    marked = (df.withColumn("_cell", cell).withColumn("_bucket", F.bitmap_bucket_number("_cell"))
              .join(F.broadcast(filled), "_bucket", "left"))
    place = F.bitmap_bit_position("_cell")
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.coalesce(F.expr("shiftright(_byte, cast(bitmap_bit_position(_cell) % 8 as int)) & 1"), F.lit(0))
    marked = marked.withColumn("_byte", byte).withColumn("_maybe", (bit == 1) & F.col(key).isNotNull())
    return tuple(marked.where(c).select(*df.columns) for c in (F.col("_maybe"), ~F.col("_maybe")))
