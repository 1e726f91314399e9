"""Keeping the rows whose key is in a large set, without moving the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 2,048 bitmaps of 4 KB, whatever the number of keys.
FILTER_BITS = 1 << 26


def rows_with_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """All ``rows`` whose ``column`` is in ``keys``, and by chance some others.

    Hashes of the keys set bits of a filter of fixed size, which every task gets; so wide rows
    are sifted where they are read. The share of others is at most the number of keys over
    ``FILTER_BITS``. Null keys match nothing.
    """
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1
    bits = (keys.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")))
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bitmap", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("element_at(array(1, 2, 4, 8, 16, 32, 64, 128), CAST(bit AS INT) + 1)").bitwiseAND(F.col("byte")) > 0
    return (rows.withColumn("bucket", F.bitmap_bucket_number(place)).where(F.col(column).isNotNull())
            .join(F.broadcast(bits), "bucket").withColumns({"byte": byte, "bit": position % 8}).where(is_set)
            .select(rows.columns))
