"""A fixed-size filter on keys, so that a join need not shuffle rows that cannot match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the broadcast filter: 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26


def may_be_among(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """``rows`` with the column among: false where their ``on`` values are surely not in ``keys``.

    Every key sets one bit of a table of fixed size, which is broadcast. Rows in
    ``keys`` are always marked true. Others may share a bit with a key, the more so
    the more keys there are, so an exact step has to follow. Nulls equal nulls.
    """
    slot = F.pmod(F.xxhash64(*on), F.lit(FILTER_BITS)) + 1
    bits = keys.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    place = F.bitmap_bit_position(slot).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) != 0
    marked = rows.join(F.broadcast(bits), F.bitmap_bucket_number(slot) == F.col("bucket"), "left")
    return marked.select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias("among"))
