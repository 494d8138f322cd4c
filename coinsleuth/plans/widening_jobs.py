"""Widening a case: whom its addresses paid, whom those paid, until no new address turns up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinsleuth.operators import collect as C
from coinsleuth.operators.graph import bipartite_hops
from coinsleuth.plans.collection_jobs import (
    LEDGER_COLUMNS, json_documents, landed_ledger, ledger_pages, ledger_replies)
from coinsleuth.session import cut_lineage, run_dir
from coinsleuth.sources.files import read_table, write_json_texts, write_quoted_csv

FIRST_PAGE = "NOT contains(url, '?')"  # later pages of a ledger have their number in the url


def landed_replies(keys: DataFrame, resp: DataFrame, feeds: DataFrame, kind: str) -> DataFrame:
    """Successful replies to one request per key and feed: feed, key, body."""
    requests = C.build_requests(keys, feeds, kind)
    return C.resolve_responses(requests, resp).where("ok").select("feed", "key", "body")


def widen(known: DataFrame, resp: DataFrame, feeds: DataFrame, landing: str) -> DataFrame:
    """Collect from ``known`` (address) onwards; one row per address met, with its round.

    Each captured page and document is read once, into who moved money in which transaction and
    whom that paid. The rounds then follow these short rows alone. What they asked for lands in one
    set per feed under ``landing``, in a folder for each round; an address or transaction belongs to
    the first round that asks for it. Requests that failed or were never captured land nothing.
    """
    first = ledger_replies(resp, feeds).where(FIRST_PAGE).select("address", F.col("url").alias("start_url"), "status")
    pages = C.follow_pagination(first.select("start_url"), resp).where(F.col("status") == 200)
    ledger = cut_lineage(C.extract_html_table(
        pages.join(first.drop("status"), "start_url"), LEDGER_COLUMNS, keep=["address"]))
    listed = (ledger.where(F.col("transaction") != "")
              .select("address", F.col("transaction").alias("hash")).distinct())
    documents = cut_lineage(landed_replies(listed.select(F.col("hash").alias("key")).distinct(), resp,
                                           feeds.where("feed = 'tx'"), "hash").withColumnRenamed("key", "hash"))
    outputs = F.from_json("body", "out array<struct<addr string>>")["out"]["addr"]
    paid = (documents.select("hash", F.explode(outputs).alias("address"))
            .where(F.col("address") != "").distinct())
    reached = cut_lineage(bipartite_hops(known, listed, paid, None).withColumnRenamed("hops", "round"))

    replies = cut_lineage(landed_replies(reached.select(F.col("address").alias("key")), resp,
                                         feeds.where("feed IN ('balance', 'reports')"), "address")
                          .withColumnRenamed("key", "address"))
    asked = reached.join(listed, "address").groupBy("hash").agg(F.min("round").alias("round"))
    rows = landed_ledger(ledger.withColumnRenamed("address", "key"))
    write_quoted_csv(rows.join(reached, "address").select(*rows.columns, "round"), f"{landing}/ledger", by=["round"])
    for feed, rows in (("balance", replies.join(reached, "address")), ("reports", replies.join(reached, "address")),
                       ("tx", documents.join(asked, "hash"))):
        write_json_texts(rows.where(F.col("feed") == feed).select(F.explode(json_documents(F.col("body"))), "round"),
                         f"{landing}/{feed}", by=["round"])

    counts = listed.groupBy("address").agg(F.count("*").alias("transactions"))
    balances = (replies.where("feed = 'balance'")
                .select("address", F.from_json("body", "final_balance long")["final_balance"].alias("final_balance")))
    return (reached.join(first.select("address", "status"), "address", "left").join(counts, "address", "left")
            .join(balances, "address", "left")
            .select("address", "round", "status", F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
                    "final_balance"))


def widening_collection(spark: SparkSession, data_dir: str, landing: str | None = None) -> DataFrame:
    """Widen the earlier collection run, from the addresses whose ledger it captured, with new replies."""
    feeds = read_table(spark, data_dir, "feed_catalog")
    known = ledger_pages(read_table(spark, data_dir, "web_responses"), feeds).where(FIRST_PAGE)
    return widen(known.where(F.col("address") != "").select("address"), read_table(spark, data_dir, "case_responses"),
                 feeds, landing or run_dir(spark, "widening_collection"))
