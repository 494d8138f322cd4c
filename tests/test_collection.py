"""Collection lands files the raw loads can read back."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from coinsleuth import schemas
from coinsleuth.operators import bronze as B
from coinsleuth.operators.lake import BRONZE, SILVER, Lake
from coinsleuth.plans import collection_jobs
from coinsleuth.sources.files import read_json_feed, read_ledger_csv, read_table
from tests.conftest import data_root

DAY = dt.date(2025, 1, 22)


def captured_seed_folder(spark, source: str) -> str:
    """A data folder whose seed list is the addresses of the captured ledger pages."""
    folder = tempfile.mkdtemp(prefix="captured-")
    resp = read_table(spark, source, "web_responses")
    seeds = (resp.where(F.col("url").startswith("https://ledger-explorer.invalid/address/"))
             .select(F.regexp_extract("url", r"address/([^?]*)", 1).alias("address")).distinct())
    seeds.write.parquet(os.path.join(folder, "seed_list.parquet"))
    resp.write.parquet(os.path.join(folder, "web_responses.parquet"))
    read_table(spark, source, "feed_catalog").write.parquet(
        os.path.join(folder, "feed_catalog.parquet"))
    return folder


def test_landing_round_trip_feeds_the_lake(spark):
    folder = captured_seed_folder(spark, os.path.join(data_root(), "sf0.1"))
    landing = tempfile.mkdtemp(prefix="landing-")
    summary = collection_jobs.collect_addresses(spark, folder, landing).cache()
    ledger = read_ledger_csv(spark, os.path.join(landing, "ledger"), "*.csv")
    ledger_records = summary.where(F.col("feed") == "ledger").agg(F.sum("records")).first()[0]
    assert ledger_records > 0 and ledger.count() == ledger_records
    assert ledger.where(F.col("received/sent").startswith("+")).count() > 0
    tx = read_json_feed(spark, os.path.join(landing, "tx"), schema=schemas.TRANSACTION)
    tx_records = summary.where(F.col("feed") == "tx").agg(F.sum("records")).first()[0]
    assert tx.count() == tx_records
    lake = Lake(spark, tempfile.mkdtemp(prefix="lake-"), "t_roundtrip_")
    B.bronze_ledger(lake, ledger, DAY)
    B.bronze_transactions(lake, tx, DAY)
    for spec in B.cleaned_for(B.LEDGER) + B.cleaned_for(B.TRANSACTIONS):
        B.load_cleaned(lake, spec)
    assert lake.count(SILVER, B.OUTPUTS) == tx.select(F.explode("out")).count()
    assert lake.count(BRONZE, B.LEDGER) == ledger.count()
    summary.unpersist()


def test_every_request_is_a_row_even_when_missing(spark, sf001):
    summary = collection_jobs.collect_addresses(spark, sf001, tempfile.mkdtemp(prefix="land-"))
    missing = summary.where(F.col("status").isNull())
    assert missing.count() > 0
    assert missing.where((F.col("pages") != 0) | (F.col("records") != 0)).count() == 0


def test_addresses_of_long_urls_are_whole(spark):
    """A made-up URL of more than a million characters."""
    long = "a" * (1 << 20) + "b"
    pages = spark.createDataFrame([("http://x.example/" + long + "?page=2", 200)], "url string, status int")
    catalog = spark.createDataFrame([("ledger", "http://x.example/")], "feed string, url_prefix string")
    assert collection_jobs.ledger_pages(pages, catalog).first().address == long
