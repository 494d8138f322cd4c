"""Partitioned lake tables and insert-only merges.

A ``Lake`` owns a root folder and a pair of catalog namespaces (raw and cleaned).
Every table is an external Parquet table partitioned by the load date
``data_carga``. Merges never update or delete: a merge is a left anti join of the
incoming rows against the key columns of the target followed by an append, so it
needs no transaction log. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD_DATE = "data_carga"
BRONZE = "bronze"
SILVER = "silver"


def stamp_load_date(df: DataFrame, day: dt.date | str) -> DataFrame:
    """Add the load date ``data_carga`` as a literal; the day is a parameter, not the clock."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return df.withColumn(LOAD_DATE, F.lit(day))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Refuse rows whose key is NULL in any key column."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def merge_new_keys(src: DataFrame, dst: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``src`` with non-NULL keys absent from ``dst``; repeats within ``src`` all stay."""
    return drop_null_keys(src, keys).join(dst.select(*keys), list(keys), "left_anti")


def merge_new_parents(src: DataFrame, dst: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All rows of parents (reports, transactions) unseen in ``dst``; no NULL guard.

    A NULL parent id never equals anything, so such rows enter on every run.
    """
    return src.join(dst.select(*keys), list(keys), "left_anti")


def merge_new_dates(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Rows whose load date is absent from ``dst``.

    The target's load dates are one per day, a set bounded by the calendar. As constants
    they filter the source's partitions, so a refresh does not read days already loaded.
    Rows without a load date always enter.
    """
    dates = [r[0] for r in dst.select(LOAD_DATE).distinct().collect() if r[0] is not None]
    if not dates:
        return src
    return src.where(F.col(LOAD_DATE).isNull() | ~F.col(LOAD_DATE).isin(dates))


Merge = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedMerge:
    """An insert-only merge on key columns; the table it feeds is bucketed on them."""

    def __init__(self, keys: Sequence[str], guard: bool):
        self.keys = list(keys)
        self.guard = guard

    def __call__(self, src: DataFrame, dst: DataFrame) -> DataFrame:
        if self.guard:
            return merge_new_keys(src, dst, self.keys)
        return merge_new_parents(src, dst, self.keys)


def keyed(keys: Sequence[str], guard: bool = True) -> KeyedMerge:
    """A merge on ``keys``: with ``guard`` NULL keys are refused, else they always enter."""
    return KeyedMerge(keys, guard)


def by_load_date() -> Merge:
    return merge_new_dates


BUCKETS_CONF = "spark.coinsleuth.lake.buckets"
DEFAULT_BUCKETS = 0


class Lake:
    """Raw and cleaned tables under one root folder.

    ``prefix`` is prepended to the namespace names so several lakes can share a
    catalog (one per run, or per environment). ``spark.coinsleuth.lake.buckets``, if set,
    buckets keyed tables on their merge key: a merge then scans the target's key column bucket by bucket and shuffles only the increment,
    however large the table has grown. Size the bucket count so one bucket of one
    load-date partition stays within a few hundred MB.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "",
                 buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.buckets = int(spark.conf.get(BUCKETS_CONF, str(DEFAULT_BUCKETS))) \
            if buckets is None else buckets

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"`{self.database(layer)}`.`{table}`"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def ensure_database(self, layer: str) -> None:
        """Create the layer namespace if absent."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` "
            f"LOCATION '{self.root}/{layer}'")

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database(layer)}.{table}")

    def scan(self, layer: str, table: str) -> DataFrame:
        """Read a whole table by catalog name."""
        return self.spark.table(self.name(layer, table))

    def append(self, df: DataFrame, layer: str, table: str,
               bucket_keys: Sequence[str] | None = None) -> None:
        """Append to an external table partitioned by load date; creates it when absent.

        With ``bucket_keys`` the rows are partitioned on the keys first, so that few tasks
        write to a bucket; rows with a NULL key are spread by their other columns.
        """
        self.ensure_database(layer)
        if self.exists(layer, table):
            df = self._fitted(df, layer, table)
        if self.buckets <= 0:
            bucket_keys = None
        if bucket_keys:
            no_key = F.greatest(*[F.col(k).isNull().cast("int") for k in bucket_keys], F.lit(0)) == 1
            df = df.repartition(*bucket_keys, F.when(no_key, F.xxhash64(*df.columns)))
        w = df.write.format("parquet").mode("append").partitionBy(LOAD_DATE)
        if bucket_keys:
            w = w.bucketBy(self.buckets, *bucket_keys).sortBy(*bucket_keys)
        w.option("path", self.path(layer, table)).saveAsTable(self.name(layer, table))

    def _fitted(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        """``df`` with the columns of the table, which first takes on those that only ``df`` has.

        Older rows hold NULL there, as new rows do in columns that did not land.
        """
        there = self.scan(layer, table).schema
        known = {f.name.lower() for f in there.fields}
        new = [f for f in df.schema.fields if f.name.lower() not in known]
        if new:
            added = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {self.name(layer, table)} ADD COLUMNS ({added})")
            there = self.scan(layer, table).schema
        landed = {c.lower() for c in df.columns}
        return df.select(*[F.col(f"`{f.name}`") if f.name.lower() in landed
                           else F.lit(None).cast(f.dataType).alias(f.name) for f in there.fields])

    def create_or_merge(self, df: DataFrame, layer: str, table: str,
                        merge: Merge | None) -> None:
        """Write everything when the table is new; otherwise append what ``merge`` lets in."""
        keys = getattr(merge, "keys", None)
        if merge is None or not self.exists(layer, table):
            self.append(df, layer, table, keys)
            return
        self.append(merge(df, self.scan(layer, table)), layer, table, keys)

    def replace(self, df: DataFrame, layer: str, table: str) -> None:
        """Let ``df`` be the table from now on.

        It is written in full before the name moves to it, so a failed write changes nothing. The files
        of the old version stay where they are.
        """
        path = f"{self.path(layer, table)}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(LOAD_DATE).parquet(path)
        name = self.name(layer, table)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({LOAD_DATE}) LOCATION '{path}'")
        self.spark.sql(f"MSCK REPAIR TABLE {name}")

    def count(self, layer: str, table: str) -> int:
        return self.scan(layer, table).count() if self.exists(layer, table) else 0
