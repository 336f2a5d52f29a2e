"""A set of keys as a table of bits, small enough to broadcast whatever the set's size.

A row whose bit is not set certainly has none of the keys, so it needs no shuffle to
find that out. The rows left over may have one and are then compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The table has at most 2**20 rows of 64 bits.
_ROW_BITS = 20


def _place(key_hash: Column) -> Column:
    return F.shiftrightunsigned(key_hash, 64 - _ROW_BITS)


def split_by_keys(rows: DataFrame, row_hash: Column, keys: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` that may have one of ``keys``, and those that certainly have none.
    Equal keys must have equal 64-bit hashes."""
    hashes = keys.select(key_hash.alias("_hash"))
    bits = hashes.groupBy(_place(F.col("_hash")).alias("_place")).agg(F.expr("bit_or(shiftleft(1L, int(_hash & 63)))").alias("_bits"))
    marked = rows.withColumn("_hash", row_hash).withColumn("_place", _place(F.col("_hash"))).join(F.broadcast(bits), "_place", "left")
    found = F.coalesce(F.expr("getbit(_bits, int(_hash & 63)) = 1"), F.lit(False))
    return marked.where(found).select(*rows.columns), marked.where(~found).select(*rows.columns)
