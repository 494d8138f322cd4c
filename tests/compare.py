"""Compare a Spark result with a DuckDB statement of the same result, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["ledger_lines", "tx_documents", "balance_files", "abuse_reports", "seed_list",
          "tag_replies", "web_responses", "feed_catalog"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 8)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(spark_rows, sql_rows, limit: int = 5) -> None:
    if spark_rows == sql_rows:
        return
    only_spark = [r for r in spark_rows if r not in set(sql_rows)]
    only_sql = [r for r in sql_rows if r not in set(spark_rows)]
    raise AssertionError(
        f"{len(spark_rows)} spark rows vs {len(sql_rows)} sql rows; "
        f"only in spark {only_spark[:limit]}; only in sql {only_sql[:limit]}")
