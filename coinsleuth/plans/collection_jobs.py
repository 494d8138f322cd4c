"""Collection jobs over captured web responses: requests, pagination, page parsing and landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinsleuth import schemas
from coinsleuth.functions.ledger import MARKER
from coinsleuth.operators import collect as C
from coinsleuth.operators.json_fields import field_inventory
from coinsleuth.session import cut_lineage, run_dir
from coinsleuth.sources.files import read_table, write_json_feed, write_json_texts, write_quoted_csv

LEDGER_COLUMNS = ["date", "amount", "balance", "transaction"]
TX_PAGE_COLUMNS = ["address", "amount"]
ROUND1_FEEDS = ("ledger", "balance", "reports")
ROUND2_FEEDS = ("tx", "tx_page")

TX_BODY = T.StructType([f for f in schemas.TRANSACTION.fields if f.name != "landed_at"])


def feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_catalog")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_responses")


def seed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-empty seed addresses exactly as given."""
    return (read_table(spark, data_dir, "seed_list")
            .where(F.col("address").isNotNull() & (F.col("address") != ""))
            .select(F.col("address").alias("key")).distinct())


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request per (feed, seed address) for every address feed."""
    r = C.build_requests(seed_keys(spark, data_dir), feeds(spark, data_dir), "address")
    return r.select("feed", "key", "url", "landing_name")


def resolve_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each address request with its captured response, misses kept with NULL status."""
    req = C.build_requests(seed_keys(spark, data_dir), feeds(spark, data_dir), "address")
    return (C.resolve_responses(req, responses(spark, data_dir))
            .select("feed", "key", "url", "status", "body", "next_url", "ok"))


def follow_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 captured pages of each listing, in order, by following next-page links."""
    r = responses(spark, data_dir)
    return C.follow_pagination(C.listing_starts(r), r, max_pages=100).select(
        "start_url", "page_no", "url", "status", "body")


def ledger_prefix(feed_catalog: DataFrame) -> DataFrame:
    return feed_catalog.where(F.col("feed") == "ledger").select("url_prefix")


def ledger_replies(resp: DataFrame, feed_catalog: DataFrame) -> DataFrame:
    """Replies to requests for ledger pages, failed ones too, with the address parsed from their url."""
    prefix = F.broadcast(ledger_prefix(feed_catalog))
    pages = resp.join(prefix, F.col("url").startswith(F.col("url_prefix")))
    rest = F.substring(F.col("url"), F.length("url_prefix") + 1, F.length("url"))
    return pages.withColumn("address", F.regexp_extract(rest, r"^([^?]*)", 1)).drop("url_prefix")


def ledger_pages(resp: DataFrame, feed_catalog: DataFrame) -> DataFrame:
    """Captured ledger pages (status 200) with the address parsed from their url."""
    return ledger_replies(resp.where(F.col("status") == 200), feed_catalog)


def extract_html_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the movement table (the first table) of every captured ledger page."""
    pages = ledger_pages(responses(spark, data_dir), feeds(spark, data_dir))
    return C.extract_html_table(pages, LEDGER_COLUMNS, 0, keep=["url", "address"])


def expand_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction requests (document and page) for every hash named in the ledger."""
    hashes = (read_table(spark, data_dir, "ledger_lines")
              .where(~F.col("date").eqNullSafe(F.lit(MARKER)))
              .where(F.col("transaction").isNotNull() & (F.col("transaction") != ""))
              .select(F.col("transaction").alias("key")).distinct())
    r = C.build_requests(hashes, feeds(spark, data_dir), "hash")
    return r.select("feed", F.col("key").alias("hash"), "url", "landing_name")


def parse_transaction(body: F.Column) -> F.Column:
    return F.from_json(body, TX_BODY, {"mode": "PERMISSIVE"})


def lookup_transaction(spark: SparkSession, data_dir: str, tx_hash: str | None = None) -> DataFrame:
    """One-off lookup of a transaction document by hash, landed as one JSON record.

    Without ``tx_hash`` the job looks up the hash of the smallest captured document url.
    """
    # The catalogue is a fixed handful of rows; its document prefix is one string.
    feed = feeds(spark, data_dir).where(F.col("feed") == "tx").first()
    prefix, suffix = feed["url_prefix"], feed["url_suffix"] or ""
    resp = responses(spark, data_dir)
    if tx_hash is None:
        target = resp.where(F.col("url").startswith(prefix)).agg(F.min("url").alias("url"))
    else:
        target = spark.createDataFrame([(prefix + tx_hash + suffix,)], "url string")
    hit = resp.join(target, "url").withColumn("doc", parse_transaction(F.col("body")))
    record = hit.select("doc.*", "status")
    write_json_feed(record.where(F.col("status") == 200).drop("status"),
                    f"{run_dir(spark, 'lookup_transaction')}/tx")
    return record.select("hash", "tx_index", "fee", "time",
                         _length("inputs").alias("n_inputs"), _length("out").alias("n_outputs"),
                         "status")


def _length(c: str) -> F.Column:
    return F.when(F.col(c).isNotNull(), F.size(c)).cast("int")


def response_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured responses counted by feed and status, with body bytes."""
    r = C.feed_of_url(responses(spark, data_dir), feeds(spark, data_dir))
    return r.groupBy("feed", "status").agg(
        F.count(F.lit(1)).alias("responses"),
        F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).cast("bigint").alias("body_bytes"))


def reply_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields the captured JSON replies carry, so that new, vanished or retyped ones are seen."""
    cat = feeds(spark, data_dir)
    both = responses(spark, data_dir).unionByName(read_table(spark, data_dir, "case_responses"))
    replies = (C.feed_of_url(both.where(F.col("status") == 200), cat)
               .join(F.broadcast(cat.where(F.col("format") == "json").select("feed")), "feed"))
    return field_inventory(replies, "body", "feed", "fetched_at").select(
        "feed", "path", "type", "occurrences", "records", F.col("first_seen").alias("first_fetched"),
        F.col("last_seen").alias("last_fetched"))


def record_count(fmt: F.Column, body: F.Column) -> F.Column:
    """Landed records in one page: table rows for HTML, elements for a JSON array, 1 for an
    object, none for a missing or malformed body."""
    is_array = F.ltrim(body).startswith("[")
    return (F.when(body.isNull(), F.lit(0))
            .when(fmt == "html", F.size(C.html_table_rows(body, 0)))
            .when(is_array, F.coalesce(F.json_array_length(body), F.lit(0)))
            .otherwise(F.json_object_keys(body).isNotNull().cast("int")))


def collect_round(req: DataFrame, resp: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve a round of requests: (per-request summary, pages of the listings)."""
    first = C.resolve_responses(req, resp)
    pages = C.follow_pagination(req.select(F.col("url").alias("start_url")).distinct(), resp)
    per = (pages.where(F.col("status") == 200)
           .join(req.select(F.col("url").alias("start_url"), "format").distinct(), "start_url")
           .withColumn("records", record_count(F.col("format"), F.col("body"))))
    stats = pages.groupBy("start_url").agg(F.count(F.lit(1)).cast("int").alias("pages"))
    recs = per.groupBy("start_url").agg(F.sum("records").alias("records"))
    summary = (first.join(stats.withColumnRenamed("start_url", "url"), "url", "left")
               .join(recs.withColumnRenamed("start_url", "url"), "url", "left")
               .select("feed", "key", "url", "landing_name", "status",
                       F.coalesce("pages", F.lit(0)).cast("int").alias("pages"),
                       F.when(F.col("status") == 200, F.coalesce("records", F.lit(0)))
                       .otherwise(F.lit(0)).cast("bigint").alias("records")))
    return summary, pages.join(req.select(F.col("url").alias("start_url"), "feed", "key",
                                          "landing_name"), "start_url")


def collect(keys: DataFrame, resp: DataFrame, cat: DataFrame, landing: str) -> DataFrame:
    """Two collection rounds from addresses (``key``) to landing files, with a summary per request.

    Round 1 fetches each address's ledger, balance and reports; round 2 fetches the
    document and page of every transaction found on the round-1 ledger pages.
    Ledger and transaction-page rows land as quoted CSV, JSON bodies as JSON records,
    one landing set per feed.
    """
    req1 = C.build_requests(keys, cat.where(F.col("feed").isin(*ROUND1_FEEDS)), "address")
    sum1, pages1 = collect_round(req1, resp)
    pages1 = cut_lineage(pages1.where(F.col("status") == 200))
    ledger_rows = C.extract_html_table(pages1.where(F.col("feed") == "ledger"), LEDGER_COLUMNS, 0,
                                       keep=["key", "landing_name"])
    hashes = (ledger_rows.where(F.col("transaction").isNotNull())
              .select(F.col("transaction").alias("key")).distinct())
    req2 = C.build_requests(hashes, cat.where(F.col("feed").isin(*ROUND2_FEEDS)), "hash")
    sum2, pages2 = collect_round(req2, resp)
    land(landing, pages1, pages2.where(F.col("status") == 200), ledger_rows)
    return sum1.unionByName(sum2)


def collect_addresses(spark: SparkSession, data_dir: str, landing: str | None = None) -> DataFrame:
    """Collect everything captured about the seed addresses; one summary row per request."""
    landing = landing or run_dir(spark, "collect_addresses")
    return collect(seed_keys(spark, data_dir), responses(spark, data_dir), feeds(spark, data_dir), landing)


def json_documents(body: F.Column) -> F.Column:
    """The texts of a body's documents: the elements of an array, or the object itself.

    White space between fields goes, so that each text is one line; all fields stay.
    """
    body = F.when(F.ltrim(body).startswith("["), body).otherwise(F.concat(F.lit("["), body, F.lit("]")))
    return F.from_json(body, "array<string>")


def landed_ledger(rows: DataFrame) -> DataFrame:
    """Ledger rows of the address ``key`` under the names in which they land."""
    return rows.select("date", F.col("amount").alias("received/sent"), "balance", "transaction",
                       F.col("key").alias("address"))


def land(landing: str, pages1: DataFrame, pages2: DataFrame, ledger_rows: DataFrame) -> None:
    """Write the landing sets: CSV for tables, JSON records for documents."""
    write_quoted_csv(landed_ledger(ledger_rows), f"{landing}/ledger")
    for feed, pages in (("balance", pages1), ("reports", pages1), ("tx", pages2)):
        write_json_texts(pages.where(F.col("feed") == feed)
                         .select(F.explode(json_documents(F.col("body")))), f"{landing}/{feed}")
    tx_rows = C.extract_html_table(pages2.where(F.col("feed") == "tx_page"), TX_PAGE_COLUMNS, 0,
                                   keep=["key", "landing_name"])
    write_quoted_csv(tx_rows.select(F.col("key").alias("txid"), "address", "amount",
                                    "landing_name"), f"{landing}/tx_page")


# DuckDB statements of the request jobs, over the captured tables by name.
BUILD_REQUESTS_SQL = r"""
SELECT f.feed, s.key, f.url_prefix || s.key || coalesce(f.url_suffix, '') AS url,
       CASE WHEN f.landing_suffix IS NOT NULL THEN s.key || f.landing_suffix END AS landing_name
FROM (SELECT DISTINCT address AS key FROM seed_list WHERE address IS NOT NULL AND address <> '') s
JOIN feed_catalog f ON f.key_kind = 'address'
"""

EXPAND_TRANSACTIONS_SQL = r"""
SELECT f.feed, h.hash, f.url_prefix || h.hash || coalesce(f.url_suffix, '') AS url,
       CASE WHEN f.landing_suffix IS NOT NULL THEN h.hash || f.landing_suffix END AS landing_name
FROM (SELECT DISTINCT "transaction" AS hash FROM ledger_lines
      WHERE "transaction" IS NOT NULL AND "transaction" <> ''
        AND (date IS NULL OR date <> 'Element')) h
JOIN feed_catalog f ON f.key_kind = 'hash'
"""

RESOLVE_RESPONSES_SQL = r"""
WITH req AS (
  SELECT f.feed, s.key, f.url_prefix || s.key || coalesce(f.url_suffix, '') AS url
  FROM (SELECT DISTINCT address AS key FROM seed_list
        WHERE address IS NOT NULL AND address <> '') s
  JOIN feed_catalog f ON f.key_kind = 'address')
SELECT req.feed, req.key, req.url, r.status, r.body, r.next_url, r.status = 200 AS ok
FROM req LEFT JOIN web_responses r ON r.url = req.url
"""

FOLLOW_PAGINATION_SQL = r"""
WITH RECURSIVE starts AS (
  SELECT url FROM web_responses
  WHERE url NOT IN (SELECT next_url FROM web_responses WHERE next_url IS NOT NULL)),
walk(start_url, page_no, url, next_url, seen) AS (
  SELECT r.url, 1, r.url, r.next_url, [r.url] FROM web_responses r JOIN starts s USING (url)
  UNION ALL
  SELECT w.start_url, w.page_no + 1, r.url, r.next_url, list_append(w.seen, r.url)
  FROM walk w JOIN web_responses r ON r.url = w.next_url
  WHERE w.page_no < 100 AND NOT list_contains(w.seen, r.url))
SELECT w.start_url, CAST(w.page_no AS INTEGER) AS page_no, w.url, r.status, r.body
FROM walk w JOIN web_responses r USING (url)
"""

RESPONSE_STATUS_SQL = r"""
WITH m AS (
  SELECT r.url, arg_max(f.feed, length(f.url_prefix)) AS feed
  FROM web_responses r JOIN feed_catalog f ON starts_with(r.url, f.url_prefix)
  GROUP BY r.url)
SELECT m.feed, r.status, count(*) AS responses,
       CAST(coalesce(sum(octet_length(encode(r.body))), 0) AS BIGINT) AS body_bytes
FROM web_responses r LEFT JOIN m USING (url)
GROUP BY m.feed, r.status
"""

LOOKUP_TRANSACTION_SQL = r"""
WITH t AS (
  SELECT min(url) AS url FROM web_responses
  WHERE starts_with(url, (SELECT url_prefix FROM feed_catalog WHERE feed = 'tx'))),
r AS (SELECT w.*, json_valid(w.body) AND starts_with(ltrim(w.body), '{') AS ok
      FROM web_responses w JOIN t USING (url))
SELECT CASE WHEN ok THEN json_extract_string(body, '$.hash') END AS hash,
       CASE WHEN ok THEN TRY_CAST(json_extract(body, '$.tx_index') AS BIGINT) END AS tx_index,
       CASE WHEN ok THEN TRY_CAST(json_extract(body, '$.fee') AS BIGINT) END AS fee,
       CASE WHEN ok THEN TRY_CAST(json_extract(body, '$.time') AS BIGINT) END AS time,
       CASE WHEN ok THEN CAST(json_array_length(body, '$.inputs') AS INTEGER) END AS n_inputs,
       CASE WHEN ok THEN CAST(json_array_length(body, '$.out') AS INTEGER) END AS n_outputs,
       status
FROM r
"""

EXTRACT_HTML_TABLE_SQL = r"""
WITH pages AS (
  SELECT url, regexp_extract(substr(url, length(f.url_prefix) + 1), '^([^?]*)', 1) AS address,
         body
  FROM web_responses, (SELECT url_prefix FROM feed_catalog WHERE feed = 'ledger') f
  WHERE status = 200 AND starts_with(url, f.url_prefix)),
tables AS (
  SELECT url, address,
         regexp_extract_all(body, '(?is)<table\b[^>]*>(.*?)</table\s*>', 1)[1] AS t FROM pages),
rows AS (
  SELECT url, address,
         list_filter(regexp_extract_all(t, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1),
                     lambda r: regexp_matches(r, '(?is)<td\b')) AS rs
  FROM tables WHERE t IS NOT NULL),
cells AS (
  SELECT url, address, CAST(generate_subscripts(rs, 1) AS INTEGER) AS row_no, unnest(rs) AS r
  FROM rows),
texts AS (
  SELECT url, address, row_no,
         list_transform(regexp_extract_all(r, '(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>', 1),
           lambda c: trim(replace(replace(replace(replace(replace(replace(replace(
             regexp_replace(c, '<[^>]*>', '', 'g'),
             '&nbsp;', ' '), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''),
             '&apos;', ''''), '&amp;', '&'))) AS cs
  FROM cells)
SELECT url, address, row_no, cs[1] AS date, cs[2] AS amount, cs[3] AS balance,
       cs[4] AS "transaction"
FROM texts
"""
