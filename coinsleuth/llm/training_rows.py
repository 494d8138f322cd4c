"""Choosing the rows that models may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that is kept for testing models."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def bounded_sample(df: DataFrame, rows: int, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of ``df``, or all if there are fewer, picked by a hash of ``key``."""
    there = df.count()
    if there <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(rows / there * (1 << 30)))


def sample_of_each(df: DataFrame, rows: int, group: str, key: str = "doc_id") -> DataFrame:
    """About ``rows`` rows of each ``group``, or all it has if fewer, picked by a hash of ``key``.

    Rows without a group are left out. The number of groups must fit in memory.
    """
    there = df.groupBy(group).agg(F.count("*").alias("rows_there"))
    place = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30))
    return (df.join(F.broadcast(there), group)
            .where(place < F.lit(float(rows << 30)) / F.col("rows_there")).select(df.columns))
