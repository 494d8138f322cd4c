"""Cutting a table into contiguous shards of nearly equal size.

Rows get one global order. Range partitions of it are summed first; the running sum of
those few totals gives each partition's offset, and a running sum inside each partition
gives each row's. A row belongs to the shard in which its first byte falls. Rows of one group
follow their first row, unless the group is larger than any single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinsleuth.session import cut_lineage


def balanced_shards(df: DataFrame, size: str, order: list[str], shards: int,
                    group: str | None = None) -> DataFrame:
    """``df`` plus ``shard`` (0 to shards - 1) and ``slot`` (from 0 in each shard, gapless).

    ``order`` must tell all rows apart, else repeated rows may take each other's slots.
    ``size`` is a positive whole-number column; shard sizes differ by less than two rows'
    sizes. Null order values come first. Only the columns of ``df`` move, so pass keys and
    sizes, not texts. With ``group``, the first column of ``order``, a cut moves to the edge of the
    group that it meets. A group larger than the largest row may still be cut, since moving the cut
    could make the shards less equal than single rows do. Columns named shard or slot are replaced; an empty table stays empty.
    """
    df = df.drop("shard", "slot")
    part, place, offset = "__part", "__place", "__offset"
    # Written once: both passes below must see the same partitions.
    dealt = cut_lineage(df.repartitionByRange(*order).withColumn(part, F.spark_partition_id()))
    totals = dealt.groupBy(part).agg(F.sum(size).alias("bytes"), F.max(size).alias("largest"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the table.
    starts = totals.select(part, F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"),
                           F.sum("bytes").over(Window.partitionBy()).alias("total"),
                           F.max("largest").over(Window.partitionBy()).alias("largest"))
    inside = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = (dealt.withColumn(offset, F.coalesce(F.sum(size).over(inside), F.lit(0)))
              .join(F.broadcast(starts), part)
              .withColumn("shard", F.floor((F.col("start") + F.col(offset)) * shards
                                           / F.col("total")).cast("int")))
    if group is not None:
        placed = keep_groups_whole(placed, size, group, F.col("start") + F.col(offset))
    # Slots repeat the scheme with counts: rows of a shard in earlier partitions, then in this one.
    counts = placed.groupBy("shard", part).agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("shard", part,
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(place))
    within = Window.partitionBy(part, "shard").orderBy(*order)
    return (placed.withColumn("slot", F.row_number().over(within) - 1)
            .join(F.broadcast(counts), ["shard", part])
            .select(*df.columns, "shard", (F.col("slot") + F.col(place)).alias("slot")))


def keep_groups_whole(placed: DataFrame, size: str, group: str, position: Column) -> DataFrame:
    """Move the rows of groups that a cut parts to the shard of their first row, where they fit."""
    # At most one group for each shard: that of its first row.
    met = placed.groupBy("shard").agg(F.min_by(group, position).alias(group)).select(group).distinct()
    moved = (placed.join(F.broadcast(met), group).groupBy(group)
             .agg(F.sum(size).alias("bytes"), F.max("largest").alias("most"), F.min("shard").alias("first"))
             .where("bytes <= most").select(group, "first"))
    return (placed.join(F.broadcast(moved), group, "left")
            .withColumn("shard", F.coalesce("first", "shard")).drop("first"))
