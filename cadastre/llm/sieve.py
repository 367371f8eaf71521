"""Fetches few rows out of many by key without shuffling the many."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 1 << 20


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_BITS))


def fetch(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """`rows` joined with `wanted` on the key.

    The wanted keys mark a bitmap of fixed size, 128 KB, that is sent to every task and tested
    where the rows are read; only rows that pass take part in the join. With very many wanted
    keys most rows pass, and this becomes a plain join. Rows with a null key are not found.
    """
    slot = _slot(F.col(key)) + 1  # bitmap functions count from 1
    part, bit = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marked = wanted.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.ascii(F.decode(F.substr("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1)), "ISO-8859-1"))
    passed = F.pmod(F.floor(byte / F.pow(F.lit(2), bit % 8)), F.lit(2)) == 1
    return rows.join(F.broadcast(marked), (part == F.col("_part")) & passed, "left_semi").join(wanted, key)
