"""Explicit schemas of the landing tables.

Jobs never infer types: ledger text stays text (a numeric inference would strip the
leading ``+`` of receipts) and nested documents keep their declared structure even
when an array is always empty in one batch.
"""

from pyspark.sql import types as T

OUTPOINTS = T.ArrayType(T.StructType([T.StructField("tx_index", T.LongType())]))

PREV_OUT = T.StructType([
    T.StructField("addr", T.StringType()),
    T.StructField("value", T.LongType()),
    T.StructField("spent", T.BooleanType()),
    T.StructField("tx_index", T.LongType()),
    T.StructField("spending_outpoints", OUTPOINTS),
])

INPUT = T.StructType([T.StructField("prev_out", PREV_OUT)])
OUTPUT = PREV_OUT

LEDGER = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("received_sent", T.StringType()),
    T.StructField("balance", T.StringType()),
    T.StructField("transaction", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

TRANSACTION = T.StructType([
    T.StructField("hash", T.StringType()),
    T.StructField("tx_index", T.LongType()),
    T.StructField("ver", T.LongType()),
    T.StructField("vin_sz", T.LongType()),
    T.StructField("vout_sz", T.LongType()),
    T.StructField("size", T.LongType()),
    T.StructField("weight", T.LongType()),
    T.StructField("fee", T.LongType()),
    T.StructField("relayed_by", T.StringType()),
    T.StructField("lock_time", T.LongType()),
    T.StructField("double_spend", T.BooleanType()),
    T.StructField("time", T.LongType()),
    T.StructField("block_index", T.LongType()),
    T.StructField("block_height", T.LongType()),
    T.StructField("inputs", T.ArrayType(INPUT)),
    T.StructField("out", T.ArrayType(OUTPUT)),
    T.StructField("landed_at", T.TimestampNTZType()),
])

BALANCE = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("final_balance", T.LongType()),
    T.StructField("total_received", T.LongType()),
    T.StructField("total_sent", T.LongType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

REPORT_ENTRY = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("chain", T.StringType()),
    T.StructField("domain", T.StringType()),
])

REPORT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("checked", T.BooleanType()),
    T.StructField("trusted", T.BooleanType()),
    T.StructField("createdAt", T.StringType()),
    T.StructField("scamCategory", T.StringType()),
    T.StructField("addresses", T.ArrayType(REPORT_ENTRY)),
    T.StructField("landed_at", T.TimestampNTZType()),
])

SEED = T.StructType([T.StructField("address", T.StringType())])

TAG_REPLY = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

RESPONSE = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("next_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

FEED = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("url_prefix", T.StringType()),
    T.StructField("url_suffix", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("landing_suffix", T.StringType()),
    T.StructField("key_kind", T.StringType()),
])

# The captured tables by name, as they lie in a data folder.
TABLES = {
    "ledger_lines": LEDGER,
    "tx_documents": TRANSACTION,
    "balance_files": BALANCE,
    "abuse_reports": REPORT,
    "seed_list": SEED,
    "tag_replies": TAG_REPLY,
    "web_responses": RESPONSE,
    "feed_catalog": FEED,
    "case_seeds": SEED,
    "case_responses": RESPONSE,
}

# Landing-file forms (without the capture time), as collection jobs write them.
LEDGER_CSV = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("received/sent", T.StringType()),
    T.StructField("balance", T.StringType()),
    T.StructField("transaction", T.StringType()),
    T.StructField("address", T.StringType()),
])

LEDGER_PARQUET = T.StructType([
    T.StructField("date", T.TimestampType()),
    T.StructField("received/sent", T.DoubleType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("transaction", T.StringType()),
    T.StructField("address", T.StringType()),
])
