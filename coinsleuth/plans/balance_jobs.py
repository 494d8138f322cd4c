"""Analyses of the repeated balance snapshots of each address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinsleuth.functions.addresses import report_entries
from coinsleuth.functions.common import whole_days
from coinsleuth.operators.sequence import HAS_PREV, day_bucket, with_previous
from coinsleuth.plans.ledger_jobs import latest_snapshots
from coinsleuth.sources.files import read_table


def balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "balance_files")


def latest_balance_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent snapshot of each address and how many snapshots it has."""
    return latest_snapshots(balances(spark, data_dir))


def one_snapshot_per_time(df: DataFrame) -> DataFrame:
    """One snapshot per (address, landed_at); differing same-time rows go to the larger balance."""
    lowest = F.lit(-(2 ** 63)).cast("bigint")
    rank = F.struct(*[F.coalesce(c, lowest) for c in ("final_balance", "total_received",
                                                      "total_sent")])
    return (df.groupBy("address", "landed_at")
            .agg(F.max_by(F.struct("final_balance", "total_received", "total_sent"), rank)
                 .alias("s"))
            .select("address", "landed_at", "s.final_balance", "s.total_received", "s.total_sent"))


def balance_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in balance and total received between consecutive snapshots of an address."""
    snaps = one_snapshot_per_time(balances(spark, data_dir))
    p = with_previous(snaps, ["address"], ["landed_at"], ["final_balance", "total_received",
                                                          "landed_at"], day_bucket("landed_at"))
    return (p.where(F.col(HAS_PREV))
            .select("address", "landed_at",
                    (F.col("final_balance") - F.col("prev_final_balance")).alias("delta_balance"),
                    (F.col("total_received") - F.col("prev_total_received"))
                    .alias("delta_received"),
                    whole_days(F.col("landed_at"), F.col("prev_landed_at")).alias("days_since")))


def balance_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of equal balance per address as validity intervals (gaps and islands)."""
    snaps = one_snapshot_per_time(balances(spark, data_dir)).select(
        "address", "landed_at", "final_balance")
    p = with_previous(snaps, ["address"], ["landed_at"], ["final_balance"],
                      day_bucket("landed_at"))
    starts = (p.where(~F.col(HAS_PREV) | ~F.col("final_balance")
                      .eqNullSafe(F.col("prev_final_balance")))
              .select("address", "landed_at", "final_balance"))
    nxt = with_previous(starts, ["address"], ["landed_at"], ["landed_at"],
                        day_bucket("landed_at"), prefix="next_", descending=True)
    return nxt.select("address", "final_balance", F.col("landed_at").alias("valid_from"),
                      F.col("next_landed_at").alias("valid_to"),
                      F.col("next_landed_at").isNull().alias("is_current"))


def reported_address_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known balance of every reported address, for freezing or recovery requests."""
    rep = (report_entries(read_table(spark, data_dir, "abuse_reports"))
           .groupBy("address").agg(F.count_distinct("id").alias("n_reports")))
    snap = latest_snapshots(balances(spark, data_dir))
    btc = (F.col("final_balance").cast("decimal(19,0)")
           / F.lit(100000000).cast("decimal(9,0)")).cast("decimal(20,8)")
    return (rep.join(snap, "address", "left")
            .select("address", F.col("as_of").isNotNull().alias("has_snapshot"),
                    btc.alias("balance_btc"), "as_of", "n_reports"))


# DuckDB statement of the latest snapshot per address, over the captured tables by name.
LATEST_BALANCE_SQL = r"""
SELECT address, s.final_balance, s.total_received, s.total_sent, s.landed_at AS as_of, snapshots
FROM (SELECT address,
             arg_max({'final_balance': final_balance, 'total_received': total_received,
                      'total_sent': total_sent, 'landed_at': landed_at},
                     (landed_at, coalesce(final_balance, -9223372036854775808),
                      coalesce(total_received, -9223372036854775808),
                      coalesce(total_sent, -9223372036854775808))) AS s,
             count(*) AS snapshots
      FROM balance_files GROUP BY address)
"""

BALANCE_INTERVALS_SQL = r"""
WITH snaps AS (
  SELECT address, landed_at, final_balance FROM balance_files
  QUALIFY row_number() OVER (PARTITION BY address, landed_at
                             ORDER BY coalesce(final_balance, -9223372036854775808) DESC,
                                      coalesce(total_received, -9223372036854775808) DESC,
                                      coalesce(total_sent, -9223372036854775808) DESC) = 1),
marked AS (
  SELECT *, lag(final_balance) OVER (PARTITION BY address ORDER BY landed_at) AS prev,
         row_number() OVER (PARTITION BY address ORDER BY landed_at) AS pos
  FROM snaps),
starts AS (SELECT address, landed_at, final_balance FROM marked
           WHERE pos = 1 OR prev IS DISTINCT FROM final_balance)
SELECT address, final_balance, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY address ORDER BY landed_at) AS valid_to,
       lead(landed_at) OVER (PARTITION BY address ORDER BY landed_at) IS NULL AS is_current
FROM starts
"""

REPORTED_BALANCES_SQL = r"""
WITH entries AS (
  SELECT id, trim(e.address) AS address
  FROM (SELECT id, unnest(addresses) AS e FROM abuse_reports)
  WHERE upper(e.chain) = 'BTC' AND e.address IS NOT NULL),
rep AS (SELECT address, count(DISTINCT id) AS n_reports FROM entries GROUP BY address),
snap AS (
  SELECT address, s.final_balance AS final_balance, s.landed_at AS as_of
  FROM (SELECT address,
               arg_max({'final_balance': final_balance, 'landed_at': landed_at},
                       (landed_at, coalesce(final_balance, -9223372036854775808),
                        coalesce(total_received, -9223372036854775808),
                        coalesce(total_sent, -9223372036854775808))) AS s
        FROM balance_files GROUP BY address))
SELECT r.address, s.as_of IS NOT NULL AS has_snapshot,
       CAST(s.final_balance * 0.00000001 AS DECIMAL(20,8)) AS balance_btc, s.as_of, r.n_reports
FROM rep r LEFT JOIN snap s USING (address)
"""
