"""A whole case in one run: from the investigator's address list to the raw and cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinsleuth import schemas
from coinsleuth.functions.common import cast_lenient, strip_ws
from coinsleuth.operators import bronze as B
from coinsleuth.operators.lake import BRONZE, SILVER, Lake
from coinsleuth.plans.collection_jobs import collect
from coinsleuth.plans.lake_jobs import DAY2, new_lake, refresh
from coinsleuth.session import run_dir
from coinsleuth.sources.files import read_ledger_csv, read_whole_json

# The JSON feeds that are loaded, their raw tables and the fields that cleaning relies on.
JSON_FEEDS = {
    B.BALANCES: ("balance", schemas.BALANCE),
    B.REPORTS: ("reports", schemas.REPORT),
    B.TRANSACTIONS: ("tx", schemas.TRANSACTION),
}


def without_landing_time(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != "landed_at"])


def load_case(spark: SparkSession, seeds: DataFrame, responses: DataFrame, feeds: DataFrame,
              lake: Lake, day) -> None:
    """Collect all that was captured about the addresses of ``seeds`` and load it into ``lake``.

    Failed requests land nothing, and the run goes on. Raw tables keep every field that landed,
    also those that no schema names.
    """
    landing = run_dir(spark, "case")
    collect(seeds.select(F.col("address").alias("key")), responses, feeds, landing)
    landed = {table: read_whole_json(spark, f"{landing}/{feed}", without_landing_time(schema))
              for table, (feed, schema) in JSON_FEEDS.items()}
    landed[B.LEDGER] = read_ledger_csv(spark, f"{landing}/ledger")
    errors = refresh(lake, landed, day)
    if errors:
        raise RuntimeError(f"loading failed for {sorted(errors)}: {errors}")


def case_overview(seeds: DataFrame, lake: Lake) -> DataFrame:
    """What the tables of ``lake`` hold about each address of ``seeds``."""
    balances = (lake.scan(SILVER, B.BALANCES).groupBy(F.col("endereco").alias("address"))
                .agg(F.max("saldo_atual").alias("saldo_atual")))
    raw = lake.scan(BRONZE, B.BALANCES)
    n_tx = cast_lenient("n_tx", "long") if "n_tx" in raw.columns else F.lit(None).cast("long")
    counted = raw.groupBy("address").agg(F.max(n_tx).alias("n_tx"))
    ledger = lake.scan(SILVER, B.LEDGER).select(F.col("endereco_transacao").alias("address"), "id_transacao")
    movements = ledger.groupBy("address").agg(F.count("*").alias("movements"))
    transactions = (ledger.distinct().join(lake.scan(SILVER, B.TRANSACTIONS).select("id_transacao"),
                                           "id_transacao", "left_semi")
                    .groupBy("address").agg(F.count("*").alias("transactions")))
    reports = (lake.scan(SILVER, B.REPORTS).groupBy(strip_ws("endereco_fraude").alias("address"))
               .agg(F.count_distinct("id_fraud_report").alias("reports")))
    found = seeds
    for table in (balances, counted, movements, transactions, reports):
        found = found.join(table, "address", "left")
    return found.select("address", "saldo_atual", "n_tx",
                        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                          for c in ("movements", "transactions", "reports")])


def run_case(spark: SparkSession, seeds: DataFrame, responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Collect and load a new case into empty tables, and tell what came of each address."""
    seeds = seeds.where(F.col("address") != "").select("address").distinct()
    lake = new_lake(spark, "full_collection_run")
    load_case(spark, seeds, responses, feeds, lake, DAY2)
    return case_overview(seeds, lake)
