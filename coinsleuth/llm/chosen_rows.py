"""Choosing documents by a list of ids without moving the texts of all others.

Each id of the list sets one bit of a table of at most 16 MB, which all tasks get. Documents whose bit is
not set are surely not in the list. With very many ids, more documents than those listed have theirs set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITMAP = 8 * 4096  # bits in each row of bitmap_construct_agg
MOST_BITMAPS = 4096


def marked(df: DataFrame, ids: DataFrame) -> DataFrame:
    """``df`` with ``_listed``: true where doc_id is in ``ids``, and in a few other rows."""
    bits = BITMAP * min(1 + 16 * ids.count() // BITMAP, MOST_BITMAPS)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    maps = (ids.select(F.floor(place / BITMAP).alias("_map"), (place % BITMAP).alias("_bit"))
            .groupBy("_map").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    bit = place % BITMAP
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    listed = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return (df.withColumn("_map", F.floor(place / BITMAP)).join(F.broadcast(maps), "_map", "left")
            .select(*df.columns, listed.alias("_listed")))


def among(df: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose doc_id is in ``ids``, and a few others, for a join to sort out."""
    return marked(df, ids).where("_listed").drop("_listed")


def without(df: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose doc_id is not in ``ids``."""
    found = marked(df, ids)
    kept = found.where("_listed").join(ids, "doc_id", "left_anti").select(found.columns)
    return found.where("NOT _listed").unionByName(kept).drop("_listed")
