"""The investigator's case sheet: all that is known of an address in one row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinsleuth.functions.amounts import satoshi_to_btc
from coinsleuth.plans.balance_jobs import latest_balance_per_address
from coinsleuth.plans.graph_jobs import common_input_clusters, hops_to_reported
from coinsleuth.plans.ledger_jobs import address_activity_summary, ledger
from coinsleuth.plans.report_jobs import reported_addresses
from coinsleuth.plans.transaction_jobs import exposure_to_reported
from coinsleuth.session import cut_lineage


def address_exposure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address's activity, balance, ownership cluster and ties to reported addresses.

    Every source holds one row per address at most. They are stacked and grouped once, which
    takes one shuffle where joining them would take one for each.
    """
    reported = reported_addresses(spark, data_dir).select("address", "n_reports")
    clusters = cut_lineage(common_input_clusters(spark, data_dir))
    reported_in = (clusters.join(reported, "address").groupBy("cluster_id")
                   .agg(F.count("*").alias("cluster_reported")))
    facts = [
        ledger(spark, data_dir).select("address").distinct(),
        address_activity_summary(spark, data_dir).drop("distinct_days"),
        latest_balance_per_address(spark, data_dir).select(
            "address", satoshi_to_btc("final_balance", exact=True).alias("balance_btc")),
        reported.withColumn("is_reported", F.lit(True)),
        clusters.join(reported_in, "cluster_id", "left")
        .withColumn("cluster_reported", F.coalesce("cluster_reported", F.lit(0))),
        hops_to_reported(spark, data_dir, max_hops=None),
        exposure_to_reported(spark, data_dir).select("address", "exposure_btc"),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    found = stacked.where("address != ''").groupBy("address").agg(
        *[F.max(c).alias(c) for c in stacked.columns if c != "address"])
    is_reported = F.coalesce("is_reported", F.lit(False))
    return found.select(
        "address", is_reported.alias("is_reported"), F.coalesce("n_reports", F.lit(0)).alias("n_reports"),
        F.coalesce("movements", F.lit(0)).alias("movements"), "received_btc", "sent_btc", "first_seen",
        "last_seen", "balance_btc", F.coalesce("cluster_id", "address").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).cast("long").alias("cluster_size"),
        F.coalesce("cluster_reported", is_reported.cast("long")).alias("cluster_reported"), "hops",
        F.coalesce("exposure_btc", F.lit(0.0)).alias("exposure_btc"))
