"""Alerts on money that an address passes on within a day, over streamed transaction documents.

Documents land long after their own time and in any order, so an alert may have to be corrected
by whatever lands later. Two tables hold the state, each with one folder per batch:

* ``movements``: what every document gives to and takes from each address. A document is
  replaced by appending its old rows with negative counts, then the new ones.
* ``alerts``: for each address and day that a batch touched, all alerts of that day anew.

A batch reads only older folders and overwrites its own, so one that is repeated after a crash
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinsleuth import schemas
from coinsleuth.functions.amounts import satoshi_to_btc_double
from coinsleuth.streaming.jobs import BATCH, read_stream, run_batches, stored_batches, write_batch

DAY = 86_400  # seconds: how soon money must be passed on, and the span for which alerts are remade
PERIOD = 30 * DAY  # span of a partition of the stored movements
SUMS = ("inputs", "outputs", "sent", "received")
DOCUMENT = ""  # the address of a row that stands for the document itself

MOVEMENTS = (f"hash string, landed_at timestamp_ntz, tx_index long, time long, address string, inputs long, "
             f"outputs long, sent long, received long, period long, {BATCH} long")
ALERTS = (f"address string, day long, hash string, received long, sent long, fastest_s long, {BATCH} long")


def version() -> Column:
    """Orders the copies of a document: the smallest counts."""
    return F.struct("landed_at", "tx_index")


def movements(docs: DataFrame) -> DataFrame:
    """Inputs, outputs and satoshi sent and received per document and address, and a row per document."""
    def side(address: Column, value: Column, paid: bool) -> Column:
        one, none, value = F.lit(1).cast("long"), F.lit(0).cast("long"), F.coalesce(value, F.lit(0).cast("long"))
        parts = (one, none, value, none) if paid else (none, one, none, value)
        return F.struct(address.alias("address"), *[c.alias(name) for c, name in zip(parts, SUMS)])

    spent = F.transform("inputs", lambda i: side(i["prev_out"]["addr"], i["prev_out"]["value"], True))
    gained = F.transform("out", lambda o: side(o["addr"], o["value"], False))
    itself = F.array(side(F.lit(DOCUMENT), F.lit(None).cast("long"), False))
    key = ["hash", "landed_at", "tx_index", "time"]
    return (docs.select(*key, F.inline(F.concat(F.coalesce(spent, F.array()), F.coalesce(gained, F.array()), itself)))
            .where(F.col("address").isNotNull()).groupBy(*key, "address")
            .agg(*[F.sum(c).alias(c) for c in SUMS])
            .withColumn("period", F.floor(F.col("time") / PERIOD)))


def changes(docs: DataFrame, seen: DataFrame) -> DataFrame:
    """Movements of documents that ``seen`` lacks or has from a later copy, less those they replace."""
    first = (docs.where(F.col("hash").isNotNull() & F.col("time").isNotNull()).groupBy("hash")
             .agg(F.min_by(F.struct("landed_at", "tx_index", "time", "inputs", "out"), version()).alias("c"))
             .select("hash", "c.*"))
    known = (seen.where(F.col("address") == DOCUMENT).join(first.select("hash"), "hash", "left_semi")
             .groupBy("hash").agg(F.min(version()).alias("known")))
    fresh = first.join(known, "hash", "left").where(F.col("known").isNull() | (version() < F.col("known")))
    replaced = fresh.where(F.col("known").isNotNull()).select("hash", "known")
    undone = (seen.where(F.col("outputs") + F.col("inputs") > 0).join(replaced, "hash")
              .where(version() == F.col("known")).drop("known", BATCH))
    return movements(fresh.drop("known")).unionByName(undone.withColumns({c: -F.col(c) for c in SUMS}))


def alerts_of_days(moves: DataFrame, days: DataFrame) -> DataFrame:
    """All alerts on the (address, day) pairs of ``days``.

    What an address received in the day before a payment is the difference of two running sums, at
    the payment's time and a day earlier. So a busy wallet costs a sort, not a join of its rows.
    """
    day = F.floor(F.col("time") / DAY)
    net = (moves.where(F.col("address") != DOCUMENT)
           .withColumn("day", F.explode(F.array(day, day + 1))).join(days, ["address", "day"], "left_semi")
           .groupBy("address", "day", "hash", "time").agg(*[F.sum(c).alias(c) for c in SUMS]))

    def event(sign: int, at: Column) -> Column:
        return F.struct(F.lit(sign).alias("sign"), at.alias("at"))

    paying = (F.col("inputs") > 0) & (F.col("day") == day)
    receiving = (F.col("inputs") == 0) & (F.col("outputs") > 0)
    events = net.select("*", F.inline(
        F.when(paying, F.array(event(1, F.col("time")), event(-1, F.col("time") - DAY - 1)))
        .when(receiving, F.array(event(0, F.col("time"))))))
    so_far = Window.partitionBy("address", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    receipt = F.col("sign") == 0
    running = events.select(
        "address", "day", "hash", "time", "sent", "sign",
        F.count(F.when(receipt, 1)).over(so_far).alias("receipts"),
        F.coalesce(F.sum(F.when(receipt, F.col("received"))).over(so_far), F.lit(0)).alias("received"),
        F.max(F.when(receipt, F.col("at"))).over(so_far).alias("latest"))
    return (running.where("sign != 0").groupBy("address", "day", "hash", "time").agg(
                F.sum(F.col("sign") * F.col("receipts")).alias("receipts"),
                F.sum(F.col("sign") * F.col("received")).alias("received"),
                F.max("sent").alias("sent"), F.max("latest").alias("latest"))
            .where("receipts > 0")
            .select("address", "day", "hash", "received", "sent", (F.col("time") - F.col("latest")).alias("fastest_s")))


def quick_forwarding(spark: SparkSession, source: str, out: str, checkpoint: str,
                     files_per_batch: int = 100) -> DataFrame:
    """One alert per document and address that pays within a day of receiving.

    A receipt is a document that pays the address and takes nothing from it, so change is none.
    Of a document's copies the earliest counts; those without hash or time don't. Each alert has
    all that the address received in the 86,400 seconds up to the payment, both ends included.
    """
    def batch(df: DataFrame, epoch: int) -> None:
        session = df.sparkSession
        stored = f"{out}/movements"
        write_batch(changes(df, stored_batches(session, stored, MOVEMENTS, before=epoch)), stored, epoch, "period")
        log = stored_batches(session, stored, MOVEMENTS, before=epoch + 1)
        day = F.floor(F.col("time") / DAY)
        days = (log.where((F.col(BATCH) == epoch) & (F.col("address") != DOCUMENT))
                .select("address", F.explode(F.array(day, day + 1)).alias("day")).distinct())
        # Periods are calendar months or so: a short list, whatever the volume.
        periods = {r.period + near for r in log.where(F.col(BATCH) == epoch).select("period").distinct().collect()
                   for near in (-1, 0, 1)}
        found = alerts_of_days(log.where(F.col("period").isin(*periods)) if periods else log.limit(0), days)
        # A row without hash says that the day was made anew, even if no alert is left on it.
        write_batch(found.unionByName(days, allowMissingColumns=True), f"{out}/alerts", epoch)

    run_batches(read_stream(spark, source, schemas.TRANSACTION, files_per_batch), batch, checkpoint)
    newest = F.max(BATCH).over(Window.partitionBy("address", "day"))
    return (stored_batches(spark, f"{out}/alerts", ALERTS).withColumn("newest", newest)
            .where((F.col(BATCH) == F.col("newest")) & F.col("hash").isNotNull())
            .select("hash", "address", satoshi_to_btc_double(F.col("received")).alias("received_btc"),
                    satoshi_to_btc_double(F.col("sent")).alias("sent_btc"), "fastest_s"))
