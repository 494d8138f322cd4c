"""Ordered per-key scans that stay balanced when one key holds a large share of rows.

A window partitioned by address alone sends every line of a hot wallet to one task.
``with_previous`` splits each key into buckets that follow the ordering (for example
the day of the event), runs the window per (key, bucket), and patches the first row
of each bucket with the last row of the key's previous non-empty bucket. That last
row comes from an aggregate (reduced map-side), and the per-key window over bucket
summaries holds at most one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HAS_PREV = "has_prev"


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  cols: Sequence[str], bucket: Column, prefix: str = "prev_",
                  descending: bool = False) -> DataFrame:
    """Add ``<prefix><c>`` for each ``c`` in ``cols``: its value on the previous row of
    the same key in ``order`` (or the next row, with ``descending``), plus a boolean
    ``has_prev``.

    ``bucket`` must never decrease along ``order``; rows with equal order values must
    be distinct in ``order`` for the result to be deterministic.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    d = df.withColumn("_bucket", bucket).withColumn("_one", F.lit(True))
    carried = cols + ["_one"]
    w = Window.partitionBy(*keys, "_bucket").orderBy(*sort)
    d = d.withColumn("_pos", F.row_number().over(w))
    for c in carried:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(w))
    pick = F.min_by if descending else F.max_by
    last = (d.groupBy(*keys, "_bucket")
            .agg(pick(F.struct(*carried), F.struct(*order)).alias("_last")))
    bucket_sort = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    carry = last.select(*keys, "_bucket",
                        F.lag("_last").over(Window.partitionBy(*keys).orderBy(bucket_sort))
                        .alias("_carry"))
    out = d.join(carry, [*keys, "_bucket"], "left")
    first = F.col("_pos") == 1
    for c in carried:
        out = out.withColumn(f"_lag_{c}", F.when(first, F.col(f"_carry.{c}"))
                             .otherwise(F.col(f"_lag_{c}")))
    for c in cols:
        out = out.withColumnRenamed(f"_lag_{c}", f"{prefix}{c}")
    out = out.withColumn(HAS_PREV, F.coalesce(F.col("_lag__one"), F.lit(False)))
    return out.drop("_bucket", "_one", "_pos", "_carry", "_lag__one")


def day_bucket(ts: str) -> Column:
    """Day of a timestamp column, the default bucket for ledger and snapshot scans."""
    return F.to_date(F.col(ts))
