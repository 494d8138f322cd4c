"""Analyses of transaction documents: fees, blocks, unspent outputs, payments and flows.

Unless stated otherwise a job uses one document per hash, the earliest capture.
Per-document sums use array functions (no explode); per-address work explodes only
the needed fields and pre-aggregates per (transaction, address) before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinsleuth.functions.addresses import reported_addresses
from coinsleuth.functions.amounts import satoshi_to_btc_double
from coinsleuth.functions.common import utc_day, utc_month
from coinsleuth.operators.documents import (
    input_addresses, inputs, one_per_hash, outputs, side_totals, total_in, total_out)
from coinsleuth.operators.lake import Lake
from coinsleuth.operators.quantiles import kth_smallest
from coinsleuth.session import run_dir, run_tag
from coinsleuth.sources.files import read_table

HEADER = ["hash", "tx_index", "fee", "size", "time", "block_height"]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tx_documents")


def docs(spark: SparkSession, data_dir: str, cols=None, latest: bool = False) -> DataFrame:
    return one_per_hash(documents(spark, data_dir), cols, latest)


def reported(spark: SparkSession, data_dir: str) -> DataFrame:
    return reported_addresses(read_table(spark, data_dir, "abuse_reports"))


def fee_rates(d: DataFrame) -> DataFrame:
    return (d.where(F.col("fee").isNotNull() & F.col("size").isNotNull() & F.col("time").isNotNull())
            .withColumn("fee_rate", F.try_divide(F.col("fee").cast("double"), F.col("size"))))


def fee_statistics_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transactions, total fee and fee-rate (satoshi per byte) average, minimum and maximum."""
    d = fee_rates(docs(spark, data_dir, HEADER))
    return (d.groupBy(utc_day("time").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        satoshi_to_btc_double(F.sum("fee")).alias("total_fee_btc"),
        F.avg("fee_rate").alias("avg_fee_rate"),
        F.min("fee_rate").alias("min_fee_rate"),
        F.max("fee_rate").alias("max_fee_rate")))


def fee_rate_quantiles_approx(spark: SparkSession, data_dir: str,
                              qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate monthly fee-rate quantiles from mergeable quantile sketches."""
    d = fee_rates(docs(spark, data_dir, HEADER)).where(F.col("fee_rate").isNotNull())
    agg = d.groupBy(utc_month("time").alias("month")).agg(
        F.percentile_approx("fee_rate", list(qs), 10000).alias("v"))
    return (agg.select("month", F.posexplode("v").alias("i", "fee_rate"))
            .select("month", F.element_at(F.array(*[F.lit(float(q)) for q in qs]),
                                          F.col("i") + 1).alias("q"), "fee_rate"))


def fee_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose stated fee differs from inputs minus outputs.

    Sums are computed per captured copy before the one-copy-per-hash shuffle, so only
    scalars move, never the nested arrays.
    """
    bad_input = F.exists("inputs", lambda i: i.getField("prev_out").isNull()
                         | i.getField("prev_out").getField("value").isNull())
    bad_output = F.exists("out", lambda o: o.getField("value").isNull())
    per_copy = documents(spark, data_dir).select(
        "hash", "tx_index", "landed_at", "fee",
        (total_in() - total_out()).alias("implied_fee"),
        (F.col("inputs").isNull() | F.col("out").isNull() | bad_input | bad_output).alias("bad"))
    d = one_per_hash(per_copy, ["fee", "implied_fee", "bad"])
    return (d.where(F.col("fee").isNotNull() & ~F.col("bad"))
            .select("hash", "fee", "implied_fee")
            .where(F.col("fee") != F.col("implied_fee")))


def double_spend_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions flagged as double spends in any copy, with their input addresses."""
    all_docs = documents(spark, data_dir)
    flagged = (all_docs.where(F.col("double_spend") == F.lit(True))
               .select("hash").distinct())
    per_copy = all_docs.join(flagged, "hash", "left_semi").select(
        "hash", "tx_index", "landed_at", "time", input_addresses().alias("input_addresses"),
        total_out().alias("out_value"))
    first = one_per_hash(per_copy, ["time", "input_addresses", "out_value"])
    return first.select("hash", "tx_index", "time", "input_addresses",
                        satoshi_to_btc_double("out_value").alias("total_out_btc"))


def block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per block: transactions, total fee and output value, first and last time."""
    per_copy = documents(spark, data_dir).select(
        "hash", "tx_index", "landed_at", "block_height", "fee", "time",
        total_out().alias("out_value"))
    d = one_per_hash(per_copy, ["block_height", "fee", "time", "out_value"]).where(
        F.col("block_height").isNotNull())
    return d.groupBy("block_height").agg(
        F.count(F.lit(1)).alias("transactions"),
        satoshi_to_btc_double(F.sum("fee")).alias("total_fee_btc"),
        satoshi_to_btc_double(F.sum("out_value")).alias("total_out_btc"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"))


def spend_references(all_docs: DataFrame) -> DataFrame:
    """(prev_tx_index, addr, value) of every input of every document, with the spender's tx_index."""
    return (inputs(all_docs.where(F.col("inputs").isNotNull()))
            .where(F.col("prev_tx_index").isNotNull())
            .select("prev_tx_index", "addr", "value", F.col("tx_index").alias("spender_tx_index")))


def unspent_outputs(all_docs: DataFrame) -> DataFrame:
    """Outputs no document spends; address and value come from the earliest copy that has the output."""
    first = F.min_by(F.struct("addr", "value"), F.struct("landed_at", "hash"))
    outs = (outputs(all_docs.where(F.col("tx_index").isNotNull()), extra=["landed_at"])
            .groupBy("tx_index", "position")
            .agg(first.alias("first"), F.max("has_spender").alias("has_spender"))
            .select("tx_index", "position", "first.addr", "first.value", "has_spender"))
    refs = spend_references(all_docs).select(
        F.col("prev_tx_index").alias("tx_index"), "addr", "value").distinct()
    return (outs.where(~F.col("has_spender"))
            .join(refs, ["tx_index", "addr", "value"], "left_anti"))


def utxo_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outputs that no loaded transaction spends and no captured copy shows as spent."""
    u = unspent_outputs(documents(spark, data_dir))
    return u.select("tx_index", "position", F.col("addr").alias("address"),
                    satoshi_to_btc_double("value").alias("value_btc"))


def address_utxo_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: number and BTC value of its unspent outputs."""
    u = unspent_outputs(documents(spark, data_dir)).where(F.col("addr").isNotNull())
    return (u.groupBy(F.col("addr").alias("address")).agg(
        F.count(F.lit(1)).alias("utxo_count"),
        satoshi_to_btc_double(F.sum("value")).alias("balance_btc")))


def stale_spent_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored outputs marked unspent although a loaded transaction spends them."""
    all_docs = documents(spark, data_dir)
    outs = (outputs(all_docs.where(F.col("hash").isNotNull()), extra=["landed_at"])
            .where(F.col("spent").eqNullSafe(F.lit(False)) | ~F.col("has_spender")))
    spenders = (spend_references(all_docs).where(F.col("spender_tx_index").isNotNull())
                .groupBy("prev_tx_index", "addr", "value")
                .agg(F.min("spender_tx_index").alias("spender_tx_index")))
    return (outs.join(spenders, (outs.out_tx_index == spenders.prev_tx_index)
                      & (outs.addr == spenders.addr) & (outs.value == spenders.value))
            .groupBy("hash", "position", "landed_at")
            .agg(F.min("spender_tx_index").alias("spender_tx_index")))


def refresh_spent_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned outputs so spent flags and next-transaction links are current.

    Parquet has no in-place update, so the merge writes the table's next version
    (unchanged rows, updated rows and new rows) and repoints the catalog table to it.
    Rerunning the merge yields the same table.
    """
    all_docs = documents(spark, data_dir)
    lake = Lake(spark, run_dir(spark, "refresh_spent_flags"), run_tag("refresh_spent_flags"))
    lake.ensure_database("silver")
    first = outputs(one_per_hash(all_docs, ["out"]))
    target = first.select(F.col("hash").alias("id_transacao"), "position",
                          F.col("spent"), F.col("spender").alias("tx_index_transacao_posterior"))
    name, path = lake.name("silver", "outputs_current"), lake.path("silver", "outputs_current")
    target.write.mode("overwrite").format("parquet").option("path", f"{path}/v0").saveAsTable(name)
    for version in (1, 2):
        merged = merge_spent(lake.spark.table(name), all_docs)
        merged.write.mode("overwrite").format("parquet").save(f"{path}/v{version}")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}/v{version}'")
        spark.catalog.refreshTable(name)
    return spark.table(name)


def merge_spent(target: DataFrame, all_docs: DataFrame) -> DataFrame:
    """Target outputs merged with the spending evidence in all captured copies."""
    later = outputs(all_docs.where(F.col("hash").isNotNull()))
    by_copy = (later.groupBy(F.col("hash").alias("id_transacao"), "position")
               .agg(F.min(F.when(F.col("has_spender"), F.col("spender"))).alias("copy_spender"),
                    F.max(F.col("spent") | F.col("has_spender")).alias("copy_spent"),
                    F.first("out_tx_index", ignorenulls=True).alias("out_tx_index"),
                    F.first("addr", ignorenulls=True).alias("addr"),
                    F.first("value", ignorenulls=True).alias("value")))
    spenders = (spend_references(all_docs).groupBy("prev_tx_index", "addr", "value")
                .agg(F.min("spender_tx_index").alias("input_spender")))
    evidence = (by_copy.join(spenders, (by_copy.out_tx_index == spenders.prev_tx_index)
                             & (by_copy.addr == spenders.addr)
                             & (by_copy.value == spenders.value), "left")
                .select("id_transacao", "position", "copy_spent",
                        F.least("copy_spender", "input_spender").alias("new_spender")))
    m = target.join(evidence, ["id_transacao", "position"], "full")
    now_spent = F.col("new_spender").isNotNull() | F.coalesce("copy_spent", F.lit(False))
    spent = F.when(F.col("spent") == F.lit(True), F.lit(True)).when(now_spent, F.lit(True)) \
        .otherwise(F.col("spent"))
    posterior = F.least("tx_index_transacao_posterior", "new_spender")
    return m.select("id_transacao", "position", spent.alias("spent"),
                    posterior.alias("tx_index_transacao_posterior"))


ROUND_SATOSHI = 1_000_000


def round_amount_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outputs paying a positive multiple of 0.01 BTC."""
    o = outputs(docs(spark, data_dir, ["out"]))
    return (o.where((F.col("value") > 0) & (F.col("value") % ROUND_SATOSHI == 0))
            .select("hash", "position", F.col("addr").alias("address"),
                    satoshi_to_btc_double("value").alias("value_btc")))


FAN = 20


def fan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidations (20+ inputs) and payout fans (20+ outputs)."""
    addrs = F.array_distinct(F.filter(F.col("out.addr"), lambda a: a.isNotNull()))
    per_copy = documents(spark, data_dir).select(
        "hash", "tx_index", "landed_at", F.size("inputs").cast("int").alias("n_in"),
        F.size("out").cast("int").alias("n_out"),
        F.size(addrs).cast("bigint").alias("distinct_output_addresses"))
    d = one_per_hash(per_copy, ["n_in", "n_out", "distinct_output_addresses"])
    n_in, n_out = F.col("n_in"), F.col("n_out")
    kind = (F.when((n_in >= FAN) & (n_out >= FAN), "both").when(n_in >= FAN, "fan_in")
            .otherwise("fan_out"))
    return (d.where((n_in >= FAN) | (n_out >= FAN))
            .select("hash", kind.alias("kind"), "n_in", "n_out", "distinct_output_addresses"))


def top_receiving_addresses(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` addresses receiving the most value (ties by address)."""
    o = outputs(docs(spark, data_dir, ["out"])).where(F.col("addr").isNotNull())
    per = o.groupBy(F.col("addr").alias("address")).agg(
        F.sum(F.coalesce("value", F.lit(0))).alias("received"),
        F.count(F.lit(1)).alias("outputs"))
    top = per.orderBy(F.col("received").desc(), F.col("address").asc()).limit(n)
    w = Window.orderBy(F.col("received").desc(), F.col("address").asc())
    return top.select(F.row_number().over(w).alias("rank"), "address",
                      satoshi_to_btc_double("received").alias("received_btc"), "outputs")


def unloaded_funding_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funding transactions referenced by inputs but never loaded: the next collection round."""
    all_docs = documents(spark, data_dir)
    refs = (inputs(all_docs.where(F.col("hash").isNotNull()))
            .where(F.col("prev_tx_index").isNotNull())
            .select("hash", "position", "prev_tx_index", "value").distinct())
    loaded = all_docs.where(F.col("tx_index").isNotNull()).select(
        F.col("tx_index").alias("prev_tx_index")).distinct()
    return (refs.join(loaded, "prev_tx_index", "left_anti")
            .groupBy(F.col("prev_tx_index").alias("tx_index")).agg(
                F.count_distinct("hash").alias("referencing_transactions"),
                satoshi_to_btc_double(F.sum("value")).alias("total_btc")))


def address_first_funding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's first funding transaction, the amount and the paying addresses."""
    d = docs(spark, data_dir, ["time", "inputs", "out"]).where(F.col("time").isNotNull())
    per = (outputs(d, extra=["time"]).where(F.col("addr").isNotNull())
           .groupBy("addr", "hash", "tx_index", "time")
           .agg(F.sum(F.coalesce("value", F.lit(0))).alias("amount")))
    first = (per.groupBy("addr")
             .agg(F.min_by(F.struct("hash", "tx_index", "time", "amount"),
                           F.struct("time", "tx_index")).alias("f"))
             .select(F.col("addr").alias("address"), "f.*"))
    funders = d.select("hash", input_addresses().alias("funders"))
    return (first.join(funders, "hash")
            .select("address", F.col("tx_index").alias("funding_tx_index"),
                    F.col("time").alias("funding_time"),
                    satoshi_to_btc_double("amount").alias("amount_btc"), "funders"))


def payments_to_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment into a reported address with its payers: the victim list."""
    d = docs(spark, data_dir, ["time", "inputs", "out"])
    rep = reported(spark, data_dir).withColumn("is_reported", F.lit(True))
    paid = (outputs(d, extra=["time"])
            .join(rep.withColumnRenamed("address", "addr"), "addr")
            .groupBy("hash", "addr", "time").agg(F.sum("value").alias("value")))
    ins = (inputs(d.join(paid.select("hash").distinct(), "hash", "left_semi"))
           .where(F.col("addr").isNotNull()).select("hash", "addr").distinct()
           .join(rep.withColumnRenamed("address", "addr"), "addr", "left")
           .groupBy("hash").agg(
               F.array_sort(F.collect_set(F.when(F.col("is_reported").isNull(), F.col("addr"))))
               .alias("payers"),
               F.bool_and(F.col("is_reported").isNotNull()).alias("self_transfer")))
    return (paid.join(ins, "hash", "left")
            .select("hash", F.col("addr").alias("address"),
                    satoshi_to_btc_double("value").alias("amount_btc"), "time",
                    F.coalesce("payers", F.array().cast("array<string>")).alias("payers"),
                    F.coalesce("self_transfer", F.lit(False)).alias("self_transfer")))


def exposure_to_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each non-reported address sent directly to reported addresses."""
    d = docs(spark, data_dir, ["inputs", "out"])
    rep = reported(spark, data_dir).withColumnRenamed("address", "addr")
    in_by, out_by, totals = side_totals(inputs(d), outputs(d))
    to_rep = out_by.join(rep, "addr")
    paid = to_rep.groupBy("hash").agg(F.sum("out_value").alias("paid_reported"))
    exposed = (in_by.where(F.col("addr").isNotNull()).join(rep, "addr", "left_anti")
               .join(paid, "hash").join(totals, "hash").where(F.col("total_in") > 0)
               .withColumn("amount", F.col("in_value") / F.col("total_in")
                           * F.col("paid_reported")))
    counterparties = (exposed.select("addr", "hash").join(to_rep.select("hash", F.col("addr")
                                                                        .alias("rep")), "hash")
                      .groupBy("addr").agg(F.count_distinct("rep").alias("n_reported_counterparties")))
    return (exposed.groupBy("addr").agg(
        satoshi_to_btc_double(F.sum("amount")).alias("exposure_btc"),
        F.count_distinct("hash").alias("n_transactions"))
        .join(counterparties, "addr")
        .select(F.col("addr").alias("address"), "exposure_btc", "n_transactions",
                "n_reported_counterparties"))


def flows(d: DataFrame) -> DataFrame:
    """Per (from, to, transaction) the share in_a * out_b / T of value moved from a to b."""
    in_by, out_by, totals = side_totals(inputs(d), outputs(d))
    a = in_by.where(F.col("addr").isNotNull()).join(totals.where(F.col("total_in") > 0), "hash")
    b = out_by.where(F.col("addr").isNotNull()).withColumnRenamed("addr", "to_address")
    return (a.join(b, "hash").where(F.col("addr") != F.col("to_address"))
            .select("hash", F.col("addr").alias("from_address"), "to_address",
                    (F.col("in_value").cast("double") * F.col("out_value") / F.col("total_in"))
                    .alias("share")))


def counterparty_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total value moved between each ordered pair of addresses, split pro rata by input share."""
    f = flows(docs(spark, data_dir, ["inputs", "out"]))
    return f.groupBy("from_address", "to_address").agg(
        satoshi_to_btc_double(F.sum("share")).alias("amount_btc"),
        F.count(F.lit(1)).alias("tx_count"))


def held_outputs(all_docs: DataFrame) -> DataFrame:
    """(addr, hold): seconds from each output to the first transaction that spends it.

    A transaction spends an output that one of its inputs names, or that any copy of the output links
    to it. Captured links are often missing or stale, so an output without one can still be spent.
    """
    d = one_per_hash(all_docs, ["time", "inputs", "out"]).where(F.col("time").isNotNull())
    outs = outputs(d, extra=["time"]).where(F.col("addr").isNotNull()).select(
        "hash", "position", "tx_index", "addr", "value", "time")
    named = (inputs(d, extra=["time"]).where(F.col("prev_tx_index").isNotNull())
             .groupBy(F.col("prev_tx_index").alias("tx_index"), "addr", "value")
             .agg(F.min("time").alias("named_at")))
    times = (d.where(F.col("tx_index").isNotNull())
             .groupBy(F.col("tx_index").alias("spender")).agg(F.min("time").alias("spent_at")))
    linked = (outputs(all_docs.where(F.col("hash").isNotNull())).where(F.col("spender").isNotNull())
              .select("hash", "position", "spender").distinct().join(times, "spender")
              .groupBy("hash", "position").agg(F.min("spent_at").alias("linked_at")))
    spent_at = F.least("named_at", "linked_at")
    return (outs.join(named, ["tx_index", "addr", "value"], "left").join(linked, ["hash", "position"], "left")
            .where(spent_at.isNotNull()).select("addr", (spent_at - F.col("time")).alias("hold")))


def output_holding_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: how long received outputs were held before the spending transaction."""
    held = held_outputs(documents(spark, data_dir))
    stats = held.groupBy("addr").agg(F.count(F.lit(1)).alias("spent_outputs"),
                                     F.min("hold").alias("min_hold_s"),
                                     F.max("hold").alias("max_hold_s"))
    median = kth_smallest(held, ["addr"], "hold", F.floor((F.col("n") + 1) / 2),
                          F.floor(F.col("hold") / 3600))
    return (stats.join(median.select("addr", F.col("kth").alias("median_hold_s")), "addr")
            .select(F.col("addr").alias("address"), "spent_outputs", "median_hold_s",
                    "min_hold_s", "max_hold_s"))


def distinct_counterparties_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counterparties per address, without building address pairs.

    Each transaction gets an HLL sketch of its input and of its output addresses; an
    address unions the opposite-side sketches of its transactions. An address seen on
    both sides of one of its transactions would count itself, so one is taken off.
    """
    d = docs(spark, data_dir, ["inputs", "out"])
    part = (inputs(d).select("hash", "addr", F.lit("in").alias("side"))
            .unionByName(outputs(d).select("hash", "addr", F.lit("out").alias("side")))
            .where(F.col("addr").isNotNull()).distinct())
    sketches = part.groupBy("hash", "side").agg(F.hll_sketch_agg("addr", 14).alias("sk"))
    opposite = sketches.select("hash", F.when(F.col("side") == "in", "out").otherwise("in")
                               .alias("side"), "sk")
    est = (part.join(opposite, ["hash", "side"])
           .groupBy("addr").agg(F.hll_sketch_estimate(F.hll_union_agg("sk")).alias("est")))
    both = (part.groupBy("addr", "hash").agg(F.count_distinct("side").alias("sides"))
            .where(F.col("sides") == 2).select("addr").distinct()
            .withColumn("self", F.lit(1)))
    return (part.select("addr").distinct().join(est, "addr", "left").join(both, "addr", "left")
            .select(F.col("addr").alias("address"),
                    (F.coalesce("est", F.lit(0)) - F.coalesce("self", F.lit(0)))
                    .cast("bigint").alias("approx_counterparties")))




# DuckDB statements of what the transaction jobs return, over the captured tables by name.
ONE_PER_HASH_SQL = r"""
d AS (SELECT * FROM tx_documents WHERE hash IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY hash ORDER BY landed_at, tx_index) = 1)
"""

FEE_STATISTICS_SQL = "WITH " + ONE_PER_HASH_SQL + r"""
SELECT CAST(to_timestamp(time) AS DATE) AS day, count(*) AS transactions,
       sum(fee) / 1e8 AS total_fee_btc, avg(fee / size) AS avg_fee_rate,
       min(fee / size) AS min_fee_rate, max(fee / size) AS max_fee_rate
FROM d WHERE fee IS NOT NULL AND size IS NOT NULL AND time IS NOT NULL
GROUP BY CAST(to_timestamp(time) AS DATE)
"""

FEE_CONSISTENCY_SQL = "WITH " + ONE_PER_HASH_SQL + r"""
SELECT hash, fee,
       coalesce(list_sum(list_transform(inputs, lambda i: i.prev_out.value)), 0)
       - coalesce(list_sum(list_transform(out, lambda o: o.value)), 0) AS implied_fee
FROM d
WHERE fee IS NOT NULL AND inputs IS NOT NULL AND out IS NOT NULL
  AND NOT coalesce(list_bool_or(list_transform(inputs, lambda i: i.prev_out IS NULL
                                                              OR i.prev_out.value IS NULL)), false)
  AND NOT coalesce(list_bool_or(list_transform(out, lambda o: o.value IS NULL)), false)
  AND fee <> coalesce(list_sum(list_transform(inputs, lambda i: i.prev_out.value)), 0)
             - coalesce(list_sum(list_transform(out, lambda o: o.value)), 0)
"""

BLOCK_SUMMARY_SQL = "WITH " + ONE_PER_HASH_SQL + r"""
SELECT block_height, count(*) AS transactions, sum(fee) / 1e8 AS total_fee_btc,
       sum(coalesce(list_sum(list_transform(out, lambda o: coalesce(o.value, 0))), 0)) / 1e8
         AS total_out_btc,
       min(time) AS first_time, max(time) AS last_time
FROM d WHERE block_height IS NOT NULL GROUP BY block_height
"""

UTXO_SET_SQL = r"""
WITH outs AS (
  SELECT tx_index, pos - 1 AS position, out[pos].addr AS addr, out[pos].value AS value,
         coalesce(len(out[pos].spending_outpoints), 0) > 0 AS has_spender
  FROM (SELECT tx_index, out, generate_subscripts(out, 1) AS pos FROM tx_documents
        WHERE tx_index IS NOT NULL)),
refs AS (
  SELECT DISTINCT i.prev_out.tx_index AS tx_index, i.prev_out.addr AS addr, i.prev_out.value AS value
  FROM (SELECT unnest(inputs) AS i FROM tx_documents) WHERE i.prev_out.tx_index IS NOT NULL),
grouped AS (
  SELECT tx_index, position, first(addr) FILTER (WHERE addr IS NOT NULL) AS addr,
         first(value) FILTER (WHERE value IS NOT NULL) AS value
  FROM outs GROUP BY tx_index, position HAVING NOT bool_or(has_spender))
SELECT g.tx_index, g.position, g.addr AS address, g.value / 1e8 AS value_btc
FROM grouped g ANTI JOIN refs r
  ON g.tx_index = r.tx_index AND g.addr = r.addr AND g.value = r.value
"""

ROUND_AMOUNT_SQL = "WITH " + ONE_PER_HASH_SQL + r"""
SELECT hash, position, address, value / 1e8 AS value_btc FROM (
  SELECT hash, pos - 1 AS position, out[pos].addr AS address, out[pos].value AS value
  FROM (SELECT hash, out, generate_subscripts(out, 1) AS pos FROM d))
WHERE value > 0 AND value % 1000000 = 0
"""

FAN_SQL = "WITH " + ONE_PER_HASH_SQL + r"""
SELECT hash,
       CASE WHEN len(inputs) >= 20 AND len(out) >= 20 THEN 'both'
            WHEN len(inputs) >= 20 THEN 'fan_in' ELSE 'fan_out' END AS kind,
       CAST(len(inputs) AS INTEGER) AS n_in, CAST(len(out) AS INTEGER) AS n_out,
       len(list_distinct(list_filter(list_transform(out, lambda o: o.addr), lambda a: a IS NOT NULL)))
         AS distinct_output_addresses
FROM d WHERE len(inputs) >= 20 OR len(out) >= 20
"""

TOP_RECEIVING_SQL = "WITH " + ONE_PER_HASH_SQL + r""",
o AS (SELECT unnest(out) AS e FROM d),
per AS (SELECT e.addr AS address, sum(coalesce(e.value, 0)) AS received, count(*) AS outputs
        FROM o WHERE e.addr IS NOT NULL GROUP BY e.addr)
SELECT CAST(row_number() OVER (ORDER BY received DESC, address) AS INTEGER) AS rank, address,
       received / 1e8 AS received_btc, outputs
FROM per ORDER BY received DESC, address LIMIT 100
"""

UNLOADED_FUNDING_SQL = r"""
WITH refs AS (
  SELECT DISTINCT hash, pos, inputs[pos].prev_out.tx_index AS tx_index,
         inputs[pos].prev_out.value AS value
  FROM (SELECT hash, inputs, generate_subscripts(inputs, 1) AS pos FROM tx_documents
        WHERE hash IS NOT NULL)
  WHERE inputs[pos].prev_out.tx_index IS NOT NULL)
SELECT tx_index, count(DISTINCT hash) AS referencing_transactions, sum(value) / 1e8 AS total_btc
FROM refs WHERE tx_index NOT IN (SELECT tx_index FROM tx_documents WHERE tx_index IS NOT NULL)
GROUP BY tx_index
"""

COUNTERPARTY_FLOWS_SQL = "WITH " + ONE_PER_HASH_SQL + r""",
i AS (SELECT hash, e.prev_out.addr AS addr, sum(coalesce(e.prev_out.value, 0)) AS in_value
      FROM (SELECT hash, unnest(inputs) AS e FROM d) GROUP BY hash, e.prev_out.addr),
o AS (SELECT hash, e.addr AS addr, sum(coalesce(e.value, 0)) AS out_value
      FROM (SELECT hash, unnest(out) AS e FROM d) GROUP BY hash, e.addr),
t AS (SELECT hash, sum(in_value) AS total_in FROM i GROUP BY hash)
SELECT i.addr AS from_address, o.addr AS to_address,
       sum(CAST(i.in_value AS DOUBLE) * o.out_value / t.total_in) / 1e8 AS amount_btc,
       count(*) AS tx_count
FROM i JOIN t USING (hash) JOIN o USING (hash)
WHERE t.total_in > 0 AND i.addr IS NOT NULL AND o.addr IS NOT NULL AND i.addr <> o.addr
GROUP BY i.addr, o.addr
"""

REPORTED_SQL = r"""
rep AS (
  SELECT DISTINCT trim(e.address) AS address
  FROM (SELECT unnest(addresses) AS e FROM abuse_reports)
  WHERE upper(e.chain) = 'BTC' AND e.address IS NOT NULL)
"""

DOUBLE_SPEND_SQL = "WITH " + ONE_PER_HASH_SQL + r"""
SELECT hash, tx_index, time,
       list_sort(list_distinct(list_filter(list_transform(inputs, lambda i: i.prev_out.addr),
                                           lambda a: a IS NOT NULL))) AS input_addresses,
       coalesce(list_sum(list_transform(out, lambda o: coalesce(o.value, 0))), 0) / 1e8
         AS total_out_btc
FROM d WHERE hash IN (SELECT hash FROM tx_documents WHERE double_spend)
"""

ADDRESS_UTXO_SQL = r"""
WITH outs AS (
  SELECT tx_index, pos - 1 AS position, out[pos].addr AS addr, out[pos].value AS value,
         coalesce(len(out[pos].spending_outpoints), 0) > 0 AS has_spender
  FROM (SELECT tx_index, out, generate_subscripts(out, 1) AS pos FROM tx_documents
        WHERE tx_index IS NOT NULL)),
refs AS (
  SELECT DISTINCT i.prev_out.tx_index AS tx_index, i.prev_out.addr AS addr, i.prev_out.value AS value
  FROM (SELECT unnest(inputs) AS i FROM tx_documents) WHERE i.prev_out.tx_index IS NOT NULL),
grouped AS (
  SELECT tx_index, position, first(addr) FILTER (WHERE addr IS NOT NULL) AS addr,
         first(value) FILTER (WHERE value IS NOT NULL) AS value
  FROM outs GROUP BY tx_index, position HAVING NOT bool_or(has_spender)),
u AS (SELECT g.* FROM grouped g ANTI JOIN refs r
      ON g.tx_index = r.tx_index AND g.addr = r.addr AND g.value = r.value)
SELECT addr AS address, count(*) AS utxo_count, sum(value) / 1e8 AS balance_btc
FROM u WHERE addr IS NOT NULL GROUP BY addr
"""

STALE_SPENT_SQL = r"""
WITH outs AS (
  SELECT hash, landed_at, pos - 1 AS position, out[pos].tx_index AS out_tx_index,
         out[pos].addr AS addr, out[pos].value AS value
  FROM (SELECT hash, landed_at, out, generate_subscripts(out, 1) AS pos FROM tx_documents
        WHERE hash IS NOT NULL)
  WHERE out[pos].spent IS NOT DISTINCT FROM false
     OR coalesce(len(out[pos].spending_outpoints), 0) = 0),
spenders AS (
  SELECT i.prev_out.tx_index AS prev_tx_index, i.prev_out.addr AS addr,
         i.prev_out.value AS value, min(tx_index) AS spender_tx_index
  FROM (SELECT tx_index, unnest(inputs) AS i FROM tx_documents WHERE tx_index IS NOT NULL)
  WHERE i.prev_out.tx_index IS NOT NULL
  GROUP BY i.prev_out.tx_index, i.prev_out.addr, i.prev_out.value)
SELECT o.hash, o.position, o.landed_at, min(s.spender_tx_index) AS spender_tx_index
FROM outs o JOIN spenders s
  ON o.out_tx_index = s.prev_tx_index AND o.addr = s.addr AND o.value = s.value
GROUP BY o.hash, o.position, o.landed_at
"""

FIRST_FUNDING_SQL = "WITH " + ONE_PER_HASH_SQL + r""",
per AS (
  SELECT e.addr AS addr, hash, tx_index, time, sum(coalesce(e.value, 0)) AS amount
  FROM (SELECT hash, tx_index, time, unnest(out) AS e FROM d WHERE time IS NOT NULL)
  WHERE e.addr IS NOT NULL GROUP BY e.addr, hash, tx_index, time),
first AS (SELECT * FROM per QUALIFY row_number() OVER (PARTITION BY addr ORDER BY time, tx_index) = 1)
SELECT f.addr AS address, f.tx_index AS funding_tx_index, f.time AS funding_time,
       f.amount / 1e8 AS amount_btc,
       list_sort(list_distinct(list_filter(list_transform(d.inputs, lambda i: i.prev_out.addr),
                                           lambda a: a IS NOT NULL))) AS funders
FROM first f JOIN d USING (hash)
"""

PAYMENTS_TO_REPORTED_SQL = "WITH " + ONE_PER_HASH_SQL + "," + REPORTED_SQL + r""",
paid AS (
  SELECT hash, e.addr AS address, time, sum(e.value) AS value
  FROM (SELECT hash, time, unnest(out) AS e FROM d)
  WHERE e.addr IN (SELECT address FROM rep) GROUP BY hash, e.addr, time),
ins AS (
  SELECT DISTINCT hash, i.prev_out.addr AS addr
  FROM (SELECT hash, unnest(inputs) AS i FROM d) WHERE i.prev_out.addr IS NOT NULL),
payer AS (
  SELECT hash,
         list_sort(list(addr) FILTER (WHERE addr NOT IN (SELECT address FROM rep))) AS payers,
         bool_and(addr IN (SELECT address FROM rep)) AS self_transfer
  FROM ins GROUP BY hash)
SELECT p.hash, p.address, p.value / 1e8 AS amount_btc, p.time,
       coalesce(y.payers, []) AS payers, coalesce(y.self_transfer, false) AS self_transfer
FROM paid p LEFT JOIN payer y USING (hash)
"""

EXPOSURE_SQL = "WITH " + ONE_PER_HASH_SQL + "," + REPORTED_SQL + r""",
i AS (SELECT hash, e.prev_out.addr AS addr, sum(coalesce(e.prev_out.value, 0)) AS in_value
      FROM (SELECT hash, unnest(inputs) AS e FROM d) GROUP BY hash, e.prev_out.addr),
o AS (SELECT hash, e.addr AS addr, sum(coalesce(e.value, 0)) AS out_value
      FROM (SELECT hash, unnest(out) AS e FROM d) GROUP BY hash, e.addr),
t AS (SELECT hash, sum(in_value) AS total_in FROM i GROUP BY hash),
to_rep AS (SELECT * FROM o WHERE addr IN (SELECT address FROM rep)),
paid AS (SELECT hash, sum(out_value) AS paid FROM to_rep GROUP BY hash),
exposed AS (
  SELECT i.addr, i.hash, i.in_value / t.total_in * paid.paid AS amount
  FROM i JOIN t USING (hash) JOIN paid USING (hash)
  WHERE t.total_in > 0 AND i.addr IS NOT NULL AND i.addr NOT IN (SELECT address FROM rep))
SELECT e.addr AS address, sum(e.amount) / 1e8 AS exposure_btc,
       count(DISTINCT e.hash) AS n_transactions,
       (SELECT count(DISTINCT r.addr) FROM exposed x JOIN to_rep r USING (hash)
        WHERE x.addr = e.addr) AS n_reported_counterparties
FROM exposed e GROUP BY e.addr
"""


def scam_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly inflow of each reported address: BTC received, payments and distinct payers.

    One document per hash; a payment is a transaction with an output to the address,
    and its payers are the transaction's input addresses that are not reported
    themselves. Payer pairs are built only against reported outputs, a handful per
    transaction.
    """
    d = docs(spark, data_dir, ["time", "inputs", "out"]).where(F.col("time").isNotNull())
    rep = reported(spark, data_dir).withColumnRenamed("address", "addr")
    paid = (outputs(d, extra=["time"]).join(rep, "addr")
            .groupBy("hash", "addr", utc_month("time").alias("month"))
            .agg(F.sum(F.coalesce("value", F.lit(0))).alias("value")))
    payers = (inputs(d.join(paid.select("hash").distinct(), "hash", "left_semi"))
              .where(F.col("addr").isNotNull()).join(rep, "addr", "left_anti")
              .select("hash", F.col("addr").alias("payer")).distinct())
    per_month = paid.groupBy("addr", "month").agg(
        satoshi_to_btc_double(F.sum("value")).alias("received_btc"),
        F.count(F.lit(1)).alias("payments"))
    distinct_payers = (paid.select("hash", "addr", "month").join(payers, "hash")
                       .groupBy("addr", "month")
                       .agg(F.count_distinct("payer").alias("payers")))
    return (per_month.join(distinct_payers, ["addr", "month"], "left")
            .select(F.col("addr").alias("address"), "month", "received_btc", "payments",
                    F.coalesce("payers", F.lit(0)).cast("bigint").alias("payers")))


SCAM_REVENUE_SQL = "WITH " + ONE_PER_HASH_SQL + "," + REPORTED_SQL + r""",
paid AS (
  SELECT hash, e.addr AS addr, strftime(to_timestamp(time), '%Y-%m') AS month,
         sum(coalesce(e.value, 0)) AS value
  FROM (SELECT hash, time, unnest(out) AS e FROM d WHERE time IS NOT NULL)
  WHERE e.addr IN (SELECT address FROM rep) GROUP BY hash, e.addr, month),
payers AS (
  SELECT DISTINCT hash, i.prev_out.addr AS payer
  FROM (SELECT hash, unnest(inputs) AS i FROM d)
  WHERE i.prev_out.addr IS NOT NULL AND i.prev_out.addr NOT IN (SELECT address FROM rep))
SELECT p.addr AS address, p.month, sum(p.value) / 1e8 AS received_btc, count(*) AS payments,
       (SELECT count(DISTINCT y.payer) FROM paid q JOIN payers y USING (hash)
        WHERE q.addr = p.addr AND q.month = p.month) AS payers
FROM paid p GROUP BY p.addr, p.month
"""

HOLDING_TIMES_SQL = "WITH " + ONE_PER_HASH_SQL + r""",
outs AS (
  SELECT hash, tx_index, time, pos, out[pos].addr AS addr, out[pos].value AS value
  FROM (SELECT hash, tx_index, time, out, unnest(range(1, len(out) + 1)) AS pos FROM d WHERE time IS NOT NULL)
  WHERE out[pos].addr IS NOT NULL),
named AS (
  SELECT i.prev_out.tx_index AS tx_index, i.prev_out.addr AS addr, i.prev_out.value AS value,
         min(time) AS at
  FROM (SELECT time, unnest(inputs) AS i FROM d WHERE time IS NOT NULL) GROUP BY ALL),
linked AS (
  SELECT l.hash, l.pos, min(u.time) AS at
  FROM (SELECT hash, pos, out[pos].spending_outpoints[1].tx_index AS spender
        FROM (SELECT hash, out, unnest(range(1, len(out) + 1)) AS pos FROM tx_documents
              WHERE hash IS NOT NULL)) l
  JOIN d u ON u.tx_index = l.spender AND u.time IS NOT NULL GROUP BY ALL),
held AS (
  SELECT o.addr, least(n.at, l.at) - o.time AS hold
  FROM outs o LEFT JOIN named n USING (tx_index, addr, value) LEFT JOIN linked l USING (hash, pos)
  WHERE n.at IS NOT NULL OR l.at IS NOT NULL)
SELECT addr AS address, count(*) AS spent_outputs, quantile_disc(hold, 0.5) AS median_hold_s,
       min(hold) AS min_hold_s, max(hold) AS max_hold_s
FROM held GROUP BY addr
"""

REFRESH_SPENT_SQL = "WITH " + ONE_PER_HASH_SQL + r""",
target AS (
  SELECT hash AS id_transacao, pos - 1 AS position, out[pos].spent AS spent,
         out[pos].spending_outpoints[1].tx_index AS post
  FROM (SELECT hash, out, generate_subscripts(out, 1) AS pos FROM d)),
copies AS (
  SELECT hash, pos - 1 AS position,
         min(out[pos].spending_outpoints[1].tx_index)
           FILTER (WHERE coalesce(len(out[pos].spending_outpoints), 0) > 0) AS copy_spender,
         bool_or(out[pos].spent OR coalesce(len(out[pos].spending_outpoints), 0) > 0) AS copy_spent,
         first(out[pos].tx_index) FILTER (WHERE out[pos].tx_index IS NOT NULL) AS out_tx_index,
         first(out[pos].addr) FILTER (WHERE out[pos].addr IS NOT NULL) AS addr,
         first(out[pos].value) FILTER (WHERE out[pos].value IS NOT NULL) AS value
  FROM (SELECT hash, out, generate_subscripts(out, 1) AS pos FROM tx_documents
        WHERE hash IS NOT NULL)
  GROUP BY hash, pos),
spenders AS (
  SELECT i.prev_out.tx_index AS prev_tx_index, i.prev_out.addr AS addr,
         i.prev_out.value AS value, min(tx_index) AS input_spender
  FROM (SELECT tx_index, unnest(inputs) AS i FROM tx_documents)
  WHERE i.prev_out.tx_index IS NOT NULL
  GROUP BY i.prev_out.tx_index, i.prev_out.addr, i.prev_out.value),
evidence AS (
  SELECT c.hash, c.position, c.copy_spent, least(c.copy_spender, s.input_spender) AS new_spender
  FROM copies c LEFT JOIN spenders s
    ON c.out_tx_index = s.prev_tx_index AND c.addr = s.addr AND c.value = s.value)
SELECT coalesce(t.id_transacao, e.hash) AS id_transacao,
       CAST(coalesce(t.position, e.position) AS INTEGER) AS position,
       CASE WHEN t.spent THEN true
            WHEN e.new_spender IS NOT NULL OR coalesce(e.copy_spent, false) THEN true
            ELSE t.spent END AS spent,
       least(t.post, e.new_spender) AS tx_index_transacao_posterior
FROM target t FULL JOIN evidence e ON t.id_transacao = e.hash AND t.position = e.position
"""
