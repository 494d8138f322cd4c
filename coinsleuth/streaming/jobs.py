"""Streaming ingestion and running analyses.

Every job reads a landing folder as a file stream (one micro-batch per file or
group of files), keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into Parquet tables. Writes are idempotent per batch: keyed inserts
anti-join against what is already stored, and running aggregates are stored as
versions tagged with the batch id, read back as the latest version per key. A batch
replayed after a crash therefore changes nothing, so a stop and restart neither
loses nor repeats data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinsleuth import schemas
from coinsleuth.functions.amounts import satoshi_to_btc_double
from coinsleuth.functions.common import sum_decimal
from coinsleuth.functions.amounts import parse_btc
from coinsleuth.functions.ledger import parse_timestamp
from coinsleuth.operators.documents import inputs, outputs
from coinsleuth.operators.lake import LOAD_DATE

BATCH = "batch"
ALERTS = f"hash string, address string, role string, amount_btc double, {BATCH} long"


def _table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written to ``path``; other read errors rise."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def _append(df: DataFrame, path: str, partition: str | None = None) -> None:
    w = df.write.mode("append").format("parquet")
    if partition:
        w = w.partitionBy(partition)
    w.save(path)


def write_batch(df: DataFrame, path: str, epoch: int, *partition: str) -> None:
    """Write a batch's rows to a folder of its own; a repeated batch overwrites what it left."""
    df.write.mode("overwrite").partitionBy(*partition).parquet(f"{path}/{BATCH}={epoch}")


def stored_batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of all batches under ``path``, or of those before one; none if nothing was written."""
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], schema)
    return rows if before is None else rows.where(F.col(BATCH) < before)


def run_batches(stream: DataFrame, fn, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _latest(spark: SparkSession, path: str, keys: list[str], cols: list[str]) -> DataFrame:
    """Latest stored version per key of a versioned table."""
    t = spark.read.parquet(path)
    return (t.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("v"))
            .select(*keys, *[F.col(f"v.{c}").alias(c) for c in cols]))


def read_stream(spark: SparkSession, source: str, schema, files_per_batch: int = 100) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def ingest_transactions(spark: SparkSession, source: str, table: str, checkpoint: str,
                        day: dt.date) -> DataFrame:
    """Ingest streamed documents into a raw table and return the earliest copy of each hash.

    Each batch appends, partitioned by load date, its earliest copy of every non-NULL hash that the
    table lacks or only has from later on. Files may arrive in any order, so a hash can have several
    versions there; readers take the earliest. A replayed batch adds nothing.
    """
    earliest = F.min_by(F.struct("tx_index", "landed_at"), F.struct("landed_at", "tx_index")).alias("c")

    def batch(df: DataFrame, epoch: int) -> None:
        first = (df.where(F.col("hash").isNotNull()).groupBy("hash").agg(earliest)
                 .select("hash", "c.tx_index", "c.landed_at").withColumn(LOAD_DATE, F.lit(day)))
        if _table_exists(df.sparkSession, table):
            there = df.sparkSession.read.parquet(table).select(
                F.col("hash").alias("known"), F.col("landed_at").alias("since"))
            first = first.join(there, (F.col("hash") == F.col("known"))
                               & (F.col("since") <= F.col("landed_at")), "left_anti")
        _append(first, table, LOAD_DATE)

    run_batches(read_stream(spark, source, schemas.TRANSACTION), batch, checkpoint)
    return (spark.read.parquet(table).groupBy("hash", LOAD_DATE).agg(earliest)
            .select("hash", "c.tx_index", "c.landed_at", LOAD_DATE))


def valid_stream_lines(df: DataFrame) -> DataFrame:
    return (df.withColumn("ts", parse_timestamp("date"))
            .withColumn("amount", parse_btc("received_sent", spaces=True))
            .where(F.col("ts").isNotNull() & F.col("amount").isNotNull()
                   & F.col("transaction").isNotNull()))


def _versioned_sink(path: str):
    def batch(df: DataFrame, epoch: int) -> None:
        _append(df.withColumn(BATCH, F.lit(epoch)), path)
    return batch


def ledger_totals(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Running per-address movements and BTC received and sent; repeated lines count once.

    Deduplication and totals are Spark state kept in the checkpoint folder; each batch
    writes the addresses it changed as a new version.
    """
    lines = valid_stream_lines(read_stream(spark, source, schemas.LEDGER))
    totals = (lines.dropDuplicates(["address", "transaction", "date", "received_sent"])
              .groupBy("address").agg(
                  F.count(F.lit(1)).alias("movements"),
                  sum_decimal(F.when(F.col("amount") > 0, F.col("amount"))).alias("received_btc"),
                  sum_decimal(F.when(F.col("amount") < 0, -F.col("amount"))).alias("sent_btc")))
    q = (totals.writeStream.outputMode("update").foreachBatch(_versioned_sink(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return _latest(spark, out, ["address"], ["movements", "received_btc", "sent_btc"])


def daily_volume(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Daily movement windows by event time; a late line updates its day's window.

    Two streaming queries share the landing folder: one deduplicates lines and keeps
    per-day totals, the other deduplicates (day, address) pairs and counts them, so no
    state row ever holds a day's whole address set. No watermark is set, because no
    line may be dropped for lateness.
    """
    def lines():
        return valid_stream_lines(read_stream(spark, source, schemas.LEDGER))

    day = F.window("ts", "1 day").alias("w")
    totals = (lines().dropDuplicates(["address", "transaction", "date", "received_sent"])
              .groupBy(day).agg(
                  F.count(F.lit(1)).alias("movements"),
                  sum_decimal(F.when(F.col("amount") > 0, F.col("amount"))).alias("received_btc"),
                  sum_decimal(F.when(F.col("amount") < 0, -F.col("amount"))).alias("sent_btc"))
              .select(F.to_date(F.col("w.start")).alias("day"), "movements", "received_btc",
                      "sent_btc"))
    addresses = (lines().withColumn("day", F.to_date("ts"))
                 .dropDuplicates(["day", "address"])
                 .groupBy("day").agg(F.count(F.lit(1)).alias("addresses")))
    for df, name in ((totals, "totals"), (addresses, "addresses")):
        q = (df.writeStream.outputMode("update").foreachBatch(_versioned_sink(f"{out}/{name}"))
             .option("checkpointLocation", f"{checkpoint}/{name}")
             .trigger(availableNow=True).start())
        q.awaitTermination()
    t = _latest(spark, f"{out}/totals", ["day"], ["movements", "received_btc", "sent_btc"])
    a = _latest(spark, f"{out}/addresses", ["day"], ["addresses"])
    return t.join(a, "day", "left").select("day", "movements", "addresses", "received_btc",
                                           "sent_btc")


def dedupe_transactions(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Latest capture per hash with the number of copies seen and its spent outputs."""
    docs = read_stream(spark, source, schemas.TRANSACTION).where(F.col("hash").isNotNull())
    spent = F.size(F.filter("out", lambda o: o.getField("spent") == F.lit(True)))
    latest = (docs.withColumn("spent_outputs", F.coalesce(spent, F.lit(0)).cast("int"))
              .groupBy("hash").agg(
                  F.max_by(F.struct("landed_at", "spent_outputs"),
                           F.struct("landed_at", "spent_outputs")).alias("c"),
                  F.count(F.lit(1)).alias("copies"))
              .select("hash", "c.landed_at", "copies", "c.spent_outputs"))
    q = (latest.writeStream.outputMode("update").foreachBatch(_versioned_sink(out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return _latest(spark, out, ["hash"], ["landed_at", "copies", "spent_outputs"])


def report_alerts(spark: SparkSession, source: str, reported: DataFrame, out: str,
                  checkpoint: str) -> DataFrame:
    """One alert per (hash, reported address, role) as documents stream in.

    The reported set is a static table joined to every batch; a document's copies
    alert once, with amounts from the earliest copy.
    """
    rep = reported.select("address").distinct()

    def batch(df: DataFrame, epoch: int) -> None:
        first = (df.where(F.col("hash").isNotNull())
                 .withColumn("_r", F.row_number().over(
                     Window.partitionBy("hash").orderBy("landed_at", "tx_index")))
                 .where(F.col("_r") == 1).drop("_r"))
        sides = (inputs(first).select("hash", "addr", "value", F.lit("input").alias("role"))
                 .unionByName(outputs(first).select("hash", "addr", "value",
                                                     F.lit("output").alias("role")))
                 .where(F.col("addr").isNotNull()))
        alerts = (sides.join(rep.withColumnRenamed("address", "addr"), "addr")
                  .groupBy("hash", F.col("addr").alias("address"), "role")
                  .agg(satoshi_to_btc_double(F.sum("value")).alias("amount_btc")))
        alerted = stored_batches(df.sparkSession, out, ALERTS, before=epoch).select("hash")
        write_batch(alerts.join(alerted, "hash", "left_anti"), out, epoch)

    run_batches(read_stream(spark, source, schemas.TRANSACTION), batch, checkpoint)
    return stored_batches(spark, out, ALERTS).drop(BATCH)
