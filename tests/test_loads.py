"""Repeated loads: insert-only merges keyed by id, parent, load date or nothing.

Keys and rows are made up for these tests.
"""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from coinsleuth.operators import bronze as B
from coinsleuth.operators.lake import BRONZE, SILVER, Lake, keyed, by_load_date, stamp_load_date

D1, D2 = dt.date(2024, 2, 1), dt.date(2024, 2, 2)


def lake(spark, name):
    return Lake(spark, tempfile.mkdtemp(prefix=f"{name}-"), f"t_{name}_")


def keys_df(spark, keys, extra="v"):
    return spark.createDataFrame([(k, i) for i, k in enumerate(keys)], f"hash string, {extra} int")


def hashes(lk, layer, table, col="hash"):
    return sorted((r[col] for r in lk.scan(layer, table).collect()), key=lambda x: (x is None, x))


def test_first_load_keeps_every_row(spark):
    lk = lake(spark, "first")
    lk.create_or_merge(stamp_load_date(keys_df(spark, ["a", "a", None]), D1), BRONZE, "t",
                       keyed(["hash"]))
    assert hashes(lk, BRONZE, "t") == ["a", "a", None]


def test_guarded_merge_inserts_new_non_null_keys_with_repeats(spark):
    lk = lake(spark, "guarded")
    lk.create_or_merge(stamp_load_date(keys_df(spark, ["a"]), D1), BRONZE, "t", keyed(["hash"]))
    lk.create_or_merge(stamp_load_date(keys_df(spark, ["a", "b", "b", None]), D2), BRONZE, "t",
                       keyed(["hash"]))
    assert hashes(lk, BRONZE, "t") == ["a", "b", "b"]


def test_unguarded_merge_lets_null_parents_in_every_time(spark):
    lk = lake(spark, "unguarded")
    merge = keyed(["hash"], guard=False)
    lk.create_or_merge(stamp_load_date(keys_df(spark, ["a", None]), D1), SILVER, "t", merge)
    lk.create_or_merge(stamp_load_date(keys_df(spark, ["a", None]), D2), SILVER, "t", merge)
    assert hashes(lk, SILVER, "t") == ["a", None, None]


def test_same_day_rerun_merges_by_load_date(spark):
    lk = lake(spark, "dates")
    first = spark.createDataFrame([("a", D1)], "k string, data_carga date")
    lk.create_or_merge(first, SILVER, "t", by_load_date())
    again = spark.createDataFrame([("a", D1), ("b", D1), ("c", D2)], "k string, data_carga date")
    lk.create_or_merge(again, SILVER, "t", by_load_date())
    got = sorted((r.k, r.data_carga) for r in lk.scan(SILVER, "t").collect())
    assert got == [("a", D1), ("c", D2)]


def test_shared_transaction_is_blocked_by_hash_key_and_kept_by_pair_key(spark):
    rows = [("t1", "a1")]
    later = [("t1", "a2")]
    schema = "transaction string, address string"
    for keys, expected in ((("transaction",), 1), (("transaction", "address"), 2)):
        lk = lake(spark, "shared" + str(len(keys)))
        B.bronze_ledger(lk, spark.createDataFrame(rows, schema), D1, keys=keys)
        B.bronze_ledger(lk, spark.createDataFrame(later, schema), D2, keys=keys)
        assert lk.count(BRONZE, B.LEDGER) == expected


def test_balance_replay_appends_again(spark):
    lk = lake(spark, "balances")
    df = spark.createDataFrame([("a", 1)], "address string, final_balance long")
    B.bronze_balances(lk, df, D1)
    B.bronze_balances(lk, df, D1)
    assert lk.count(BRONZE, B.BALANCES) == 2


def test_child_rows_follow_their_parent(spark):
    lk = lake(spark, "children")
    merge = keyed(["hash"], guard=False)
    first = spark.createDataFrame([("a", 0)], "hash string, pos int")
    lk.create_or_merge(stamp_load_date(first, D1), SILVER, "out", merge)
    nxt = spark.createDataFrame([("a", 0), ("a", 1), ("b", 0), ("b", 1)], "hash string, pos int")
    lk.create_or_merge(stamp_load_date(nxt, D2), SILVER, "out", merge)
    got = sorted((r.hash, r.pos) for r in lk.scan(SILVER, "out").collect())
    assert got == [("a", 0), ("b", 0), ("b", 1)]


def test_replayed_keyed_load_adds_nothing(spark):
    lk = lake(spark, "replay")
    df = keys_df(spark, ["a", "b", None])
    for _ in range(2):
        B.load_raw(lk, B.TRANSACTIONS, df, D1)
    assert hashes(lk, BRONZE, B.TRANSACTIONS) == ["a", "b", None]


def test_tables_are_partitioned_by_load_date(spark):
    lk = lake(spark, "parts")
    B.bronze_balances(lk, spark.createDataFrame([("a", 1)], "address string, final_balance long"),
                      D1)
    parts = spark.sql(f"SHOW PARTITIONS {lk.name(BRONZE, B.BALANCES)}").collect()
    assert [p[0] for p in parts] == ["data_carga=2024-02-01"]
    assert lk.scan(BRONZE, B.BALANCES).where(F.col("data_carga") == D1).count() == 1
