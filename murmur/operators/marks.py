"""Marks of fixed size that keep rows without a partner out of a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the map that tells which rows a join can need: 8 MB, whatever the number of rows.
MAP_BITS = 2**26


def mapped(rows: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    """``rows`` that a map of the hashes ``chosen.row`` marks (``left_semi``) or not (``left_anti``).

    All chosen rows are marked, and few others as long as the map is not full.
    Its size is fixed, so it is sent to every task, and only the marked rows
    need a shuffle in the join that follows.
    """
    place = F.pmod("row", F.lit(MAP_BITS))
    marks = chosen.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("bucket"))
    marks = marks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) > 0
    return rows.join(F.broadcast(marks), (F.bitmap_bucket_number(place) == F.col("bucket")) & marked, how)
