"""Physical plans: built-in expressions only, bounded broadcasts, pruned scans, no
shuffle of a bucketed merge target."""

import datetime as dt
import tempfile


from coinsleuth.operators import bronze as B
from coinsleuth.operators.lake import BRONZE, Lake, merge_new_dates, keyed, stamp_load_date
from coinsleuth.sources.files import read_table

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_refresh_skips_days_already_loaded(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="plan-"), "t_days_")
    days = [("a", dt.date(2024, 2, 1)), ("b", dt.date(2024, 2, 2)), ("c", None)]
    lake.append(spark.createDataFrame(days, "k string, data_carga date"), BRONZE, "days")
    loaded = spark.createDataFrame(days[:1], "k string, data_carga date")
    fresh = merge_new_dates(lake.scan(BRONZE, "days"), loaded)
    filters = plan(fresh).split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "2024-02-01" in filters
    assert sorted(r.k for r in fresh.collect()) == ["b", "c"]


def test_keyed_merge_does_not_shuffle_the_bucketed_target(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lake = Lake(spark, tempfile.mkdtemp(prefix="plan-"), "t_plan_", buckets=4)
        docs = read_table(spark, sf001, "tx_documents").select("hash", "tx_index", "landed_at")
        B.load_raw(lake, B.TRANSACTIONS, docs, dt.date(2024, 2, 1))
        merged = keyed(["hash"])(stamp_load_date(docs, dt.date(2024, 2, 2)),
                                 lake.scan(BRONZE, B.TRANSACTIONS))
        text = plan(merged)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    target_scan = [line for line in text.splitlines() if "FileScan" in line and "t_plan_" in line]
    assert target_scan and "SelectedBucketsCount" in target_scan[0]
    # Only the incoming rows are shuffled to meet the target's buckets.
    assert text.count("Exchange hashpartitioning") == 1
