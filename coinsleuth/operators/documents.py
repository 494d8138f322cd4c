"""Views over transaction documents: one copy per hash, and flattened inputs and outputs.

Columns are pruned before any shuffle, so a job that needs only header fields never
moves the nested input and output arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_per_hash(tx: DataFrame, cols: Sequence[str] | None = None,
                 latest: bool = False) -> DataFrame:
    """One document per non-NULL hash: the earliest capture (or the latest with ``latest``).

    Error replies (NULL hash) are dropped. Copies of one hash are few, so the window
    partitions are small whatever the data volume.
    """
    keep = list(dict.fromkeys(["hash", "landed_at", "tx_index", *(cols or tx.columns)]))
    order = [F.col("landed_at").desc(), F.col("tx_index").desc()] if latest else \
        [F.col("landed_at").asc(), F.col("tx_index").asc()]
    w = Window.partitionBy("hash").orderBy(*order)
    return (tx.where(F.col("hash").isNotNull()).select(*keep)
            .withColumn("_copy", F.row_number().over(w))
            .where(F.col("_copy") == 1).drop("_copy"))


def first_spender(outpoints: Column) -> Column:
    return F.get(outpoints.getField("tx_index"), 0)


def outputs(docs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per output: hash, tx_index, position, addr, value, spent, spender, has_spender."""
    return (docs.select("hash", "tx_index", *extra, F.posexplode("out").alias("position", "o"))
            .select("hash", "tx_index", *extra, "position",
                    F.col("o.addr").alias("addr"), F.col("o.value").alias("value"),
                    F.col("o.spent").alias("spent"), F.col("o.tx_index").alias("out_tx_index"),
                    first_spender(F.col("o.spending_outpoints")).alias("spender"),
                    (F.coalesce(F.size("o.spending_outpoints"), F.lit(0)) > 0)
                    .alias("has_spender")))


def inputs(docs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per input: hash, tx_index, position, addr, value and the funding ``prev_tx_index``."""
    return (docs.select("hash", "tx_index", *extra, F.posexplode("inputs").alias("position", "i"))
            .select("hash", "tx_index", *extra, "position",
                    F.col("i.prev_out").isNull().alias("minted"),
                    F.col("i.prev_out.addr").alias("addr"),
                    F.col("i.prev_out.value").alias("value"),
                    F.col("i.prev_out.tx_index").alias("prev_tx_index")))


def input_addresses(inputs_col: str = "inputs") -> Column:
    """Sorted distinct non-NULL input addresses of a document, without exploding it."""
    addrs = F.transform(F.col(inputs_col), lambda x: x.getField("prev_out").getField("addr"))
    return F.array_sort(F.array_distinct(F.filter(addrs, lambda a: a.isNotNull())))


def total_out(out_col: str = "out") -> Column:
    """Summed output value in satoshi (NULL values count 0)."""
    return F.coalesce(F.aggregate(F.col(out_col), F.lit(0).cast("bigint"),
                                  lambda acc, o: acc + F.coalesce(o.getField("value"), F.lit(0))),
                      F.lit(0).cast("bigint"))


def total_in(inputs_col: str = "inputs") -> Column:
    """Summed input value in satoshi (NULL values count 0)."""
    return F.coalesce(
        F.aggregate(F.col(inputs_col), F.lit(0).cast("bigint"),
                    lambda acc, i: acc + F.coalesce(i.getField("prev_out").getField("value"),
                                                    F.lit(0))),
        F.lit(0).cast("bigint"))


def side_totals(ins: DataFrame, outs: DataFrame):
    """Per (transaction, address) input and output sums, and per-transaction totals.

    Returns (in_by_addr[hash, addr, in_value], out_by_addr[hash, addr, out_value],
    totals[hash, total_in]). Pre-aggregating per address keeps later joins small.
    """
    in_by = (ins.groupBy("hash", "addr").agg(F.sum(F.coalesce("value", F.lit(0))).alias("in_value")))
    out_by = (outs.groupBy("hash", "addr")
              .agg(F.sum(F.coalesce("value", F.lit(0))).alias("out_value")))
    totals = in_by.groupBy("hash").agg(F.sum("in_value").alias("total_in"))
    return in_by, out_by, totals
