"""Picking out the rows whose key is in a long list, without a shuffle of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of the bitmap that tells which keys are listed.
CELLS = 1 << 26


def probably_listed(rows: DataFrame, key: Column, listed: DataFrame) -> DataFrame:
    """The ``rows`` whose ``key`` is among the values of ``listed``'s only column, and a few others.

    Keys are 64-bit hashes. A bitmap of them, 8 MB at any number of keys, goes to all tasks. Other rows pass it if their key
    falls on the cell of a listed one.
    """
    cell = lambda c: F.pmod(c, F.lit(CELLS))
    maps = listed.select(cell(F.col(listed.columns[0])).alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("_bits"))
    at = F.bitmap_bit_position(cell(key)).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return rows.withColumn("_part", F.bitmap_bucket_number(cell(key))).join(F.broadcast(maps), "_part").where(F.getbit(byte, at % 8) == 1).select(*rows.columns)
