"""Exact order statistics per group without collecting a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def kth_smallest(df: DataFrame, keys: Sequence[str], value: str, k: Column,
                 bucket: Column) -> DataFrame:
    """Per group, the ``k``-th smallest ``value`` (1-based; ``k`` may use column ``n``,
    the group size).

    ``bucket`` must be monotone in ``value`` (for example ``value // 3600``). Counts per
    (group, bucket) are combined map-side; a small window over bucket counts finds the
    bucket holding rank k, and only that bucket's rows are sorted.
    """
    keys = list(keys)
    d = df.withColumn("_b", bucket)
    counts = d.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = (counts.withColumn("_cum", F.sum("_c").over(w))
           .withColumn("n", F.sum("_c").over(Window.partitionBy(*keys)))
           .withColumn("_k", k))
    target = (cum.where((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k")))
              .select(*keys, "_b", "n", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_r")))
    rows = d.join(target, [*keys, "_b"])
    rw = Window.partitionBy(*keys, "_b").orderBy(F.col(value))
    return (rows.withColumn("_pos", F.row_number().over(rw))
            .where(F.col("_pos") == F.col("_r"))
            .select(*keys, "n", F.col(value).alias("kth")))
