"""Jobs without a SQL statement, checked against small in-memory computations."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coinsleuth import schemas
from coinsleuth.functions.addresses import reported_addresses
from coinsleuth.operators.quantiles import kth_smallest
from coinsleuth.operators.sequence import with_previous
from coinsleuth.plans import balance_jobs, transaction_jobs
from coinsleuth.session import run_dir
from coinsleuth.sources.files import read_table
from coinsleuth.streaming.jobs import ingest_transactions


@pytest.fixture(scope="module")
def docs(spark, sf001):
    """Earliest copy per hash, collected (small at this scale)."""
    return transaction_jobs.docs(spark, sf001, ["inputs", "out"]).collect()


@pytest.fixture(scope="module")
def reported(spark, sf001):
    return {r.address for r in reported_addresses(read_table(spark, sf001, "abuse_reports"))
            .collect()}


def test_pagerank_rounds_hold_payers_only(spark, monkeypatch):
    from coinsleuth.operators import graph as G
    rows, cut = [], G.cut_lineage

    def counted(df):
        stored = cut(df)
        rows.append(stored.count())
        return stored

    monkeypatch.setattr(G, "cut_lineage", counted)
    ins = spark.createDataFrame([("t", "a", 100), ("u", "b", 60)], "hash string, addr string, in_value long")
    outs = spark.createDataFrame([("t", "b", 50), ("u", "a", 20)] + [(h, f"{h}{i}", 1) for h in "tu" for i in range(40)],
                                 "hash string, addr string, out_value long")
    totals = spark.createDataFrame([("t", 100), ("u", 60)], "hash string, total_in long")
    got = {r.address: r.rank for r in G.pagerank(ins, outs, totals).collect()}
    a = b = 1 / 82
    for _ in range(200):
        base = (1 - 0.85 * (a + b)) / 82
        a, b = base + 0.85 * b * 20 / 60, base + 0.85 * a * 50 / 90
    assert len(got) == 82 and sum(got.values()) == pytest.approx(1, rel=1e-3)
    assert got["a"] == pytest.approx(a, rel=0.01) and got["b"] == pytest.approx(b, rel=0.01)
    assert got["t0"] == pytest.approx((1 - 0.85 * (a + b)) / 82 + 0.85 * a / 90, rel=0.01)
    assert sum(n >= 80 for n in rows) <= 5 < len(rows)


def within(approx, exact):
    return approx == exact if exact < 100 else abs(approx - exact) <= 0.05 * exact


def test_distinct_counterparties_approx(spark, sf001, docs):
    sides = defaultdict(lambda: (set(), set()))
    for d in docs:
        ins = {i.prev_out.addr for i in (d.inputs or []) if i.prev_out and i.prev_out.addr}
        outs = {o.addr for o in (d.out or []) if o.addr}
        for a in ins:
            sides[a][0].update(outs)
        for b in outs:
            sides[b][1].update(ins)
    exact = {a: len((s[0] | s[1]) - {a}) for a, s in sides.items()}
    got = {r.address: r.approx_counterparties
           for r in transaction_jobs.distinct_counterparties_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(within(got[a], exact[a]) for a in exact)


def test_fee_rate_quantiles_rank_within_one_percent(spark, sf001):
    d = transaction_jobs.fee_rates(transaction_jobs.docs(spark, sf001, transaction_jobs.HEADER))
    months = defaultdict(list)
    for r in d.select(F.date_format(F.timestamp_seconds("time"), "yyyy-MM").alias("m"),
                      "fee_rate").where(F.col("fee_rate").isNotNull()).collect():
        months[r.m].append(r.fee_rate)
    for r in transaction_jobs.fee_rate_quantiles_approx(spark, sf001).collect():
        vals = sorted(months[r.month])
        n = len(vals)
        lo = sum(v < r.fee_rate for v in vals)
        hi = sum(v <= r.fee_rate for v in vals)
        target = r.q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_with_previous_matches_a_plain_window_on_a_hot_key(spark):
    rows = [("hot" if i % 3 else f"k{i % 7}", i * 37 % 1000, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t long, v long")
    got = with_previous(df, ["k"], ["t", "v"], ["v"], F.floor(F.col("t") / 50))
    w = Window.partitionBy("k").orderBy("t", "v")
    want = df.withColumn("prev_v", F.lag("v").over(w))
    a = sorted((r.k, r.t, r.v, r.prev_v) for r in got.select("k", "t", "v", "prev_v").collect())
    b = sorted((r.k, r.t, r.v, r.prev_v) for r in want.collect())
    assert a == b


def test_kth_smallest_is_the_lower_median(spark):
    rows = [("hot" if i % 4 else f"k{i % 5}", (i * 7919) % 10007) for i in range(4001)]
    df = spark.createDataFrame(rows, "k string, x long")
    got = {r.k: r.kth for r in kth_smallest(df, ["k"], "x", F.floor((F.col("n") + 1) / 2),
                                               F.floor(F.col("x") / 100)).collect()}
    groups = defaultdict(list)
    for k, x in rows:
        groups[k].append(x)
    assert got == {k: sorted(v)[(len(v) + 1) // 2 - 1] for k, v in groups.items()}


def test_balance_changes_match_pandas(spark, sf001):
    pdf = read_table(spark, sf001, "balance_files").toPandas()
    pdf["tb"] = pdf["total_sent"].fillna(-1)
    pdf = (pdf.sort_values(["address", "landed_at", "final_balance", "total_received", "tb"])
           .groupby(["address", "landed_at"]).tail(1).sort_values(["address", "landed_at"]))
    pdf["db"] = pdf.groupby("address")["final_balance"].diff()
    pdf["first"] = pdf.groupby("address").cumcount() == 0
    expected = {(r.address, r.landed_at): int(r.db) for r in pdf[~pdf["first"]].itertuples()}
    got = {(r.address, r.landed_at): r.delta_balance
           for r in balance_jobs.balance_changes(spark, sf001).collect()}
    assert got == expected


def made_up_document(index, takes, pays, time=0, landed=1, links=()):
    """``takes``: (funding tx_index, addr, value) per input; ``pays``: (addr, value) per output."""
    spenders = [*links, *[None] * (len(pays) - len(links))]
    return {"hash": f"h{index}", "tx_index": index, "time": time, "landed_at": dt.datetime(2024, 1, landed),
            "inputs": [{"prev_out": {"addr": a, "value": v, "tx_index": t}} for t, a, v in takes],
            "out": [{"addr": a, "value": v, "tx_index": index,
                     "spending_outpoints": [{"tx_index": s}] if s else []}
                    for (a, v), s in zip(pays, spenders)]}


def test_outputs_are_held_until_their_first_spender(spark):
    rows = [made_up_document(1, [], [("a", 5), ("a", 6), ("b", 7), ("c", 8)], time=100),
            # A later copy knows which transaction spends the output to c, whose input lacks its address.
            made_up_document(1, [], [("a", 5), ("a", 6), ("b", 7), ("c", 8)], time=100, landed=9,
                             links=[None, None, None, 4]),
            made_up_document(2, [(1, "a", 5)], [], time=130), made_up_document(3, [(1, "a", 5)], [], time=120),
            made_up_document(4, [(1, None, 8)], [], time=150), made_up_document(5, [(1, "b", 7)], [], time=None)]
    held = transaction_jobs.held_outputs(spark.createDataFrame(rows, schemas.TRANSACTION))
    assert sorted(tuple(r) for r in held.collect()) == [("a", 20), ("c", 50)]


def test_ingest_keeps_the_earliest_copy_whatever_the_order_of_files(spark):
    base = run_dir(spark, "test-ingest")
    found = None
    for landed in (5, 9, 2, 7):
        rows = [made_up_document(i, [], [], landed=landed + i % 2) for i in range(3)]
        spark.createDataFrame(rows, schemas.TRANSACTION).coalesce(1).write.mode("append").parquet(f"{base}/in")
        found = ingest_transactions(spark, f"{base}/in", f"{base}/table", f"{base}/progress", dt.date(2025, 1, 1))
    assert sorted((r.hash, r.landed_at.day) for r in found.collect()) == [("h0", 2), ("h1", 3), ("h2", 2)]


def test_taint_through_long_chains_matches_recursion(spark):
    from coinsleuth.operators import graph as G
    # A made-up funding DAG: a long single-parent chain feeding a junction.
    edges = [(i + 1, i, 0.9) for i in range(1, 40)] + [(100, 40, 0.5), (100, 7, 0.25),
                                                       (101, 100, 1.0), (102, 101, 0.6)]
    base = [(1, 1.0), (7, 0.1), (100, 0.05)]
    e = spark.createDataFrame(edges, "tx_index long, prev_tx_index long, w double")
    b = spark.createDataFrame(base, "tx_index long, b double")
    got = {r.tx_index: r.taint for r in G.propagate_taint(e, b).collect()}

    def taint(t):
        return dict(base).get(t, 0.0) + sum(w * taint(p) for c, p, w in edges if c == t)

    assert got == {t: pytest.approx(taint(t), rel=1e-12) for t in {1} | {c for c, _, _ in edges}}


def test_taint_is_the_same_in_spans_of_time(spark):
    from coinsleuth.operators import graph as G
    # A made-up funding DAG of junctions. One transaction's time is not known, another's is before its funder's.
    edges = [(t, p, 0.5) for t in range(3, 13) for p in (t - 1, t - 2)]
    times = [(t, {6: None, 9: 2}.get(t, 10 * t)) for t in range(1, 13)]
    e = spark.createDataFrame(edges, "tx_index long, prev_tx_index long, w double")
    b = spark.createDataFrame([(1, 1.0), (7, 0.1)], "tx_index long, b double")
    got = G.propagate_taint(e, b, times=spark.createDataFrame(times, "tx_index long, time long"), spans=3)

    def taint(t):
        return {1: 1.0, 7: 0.1}.get(t, 0.0) + sum(w * taint(p) for c, p, w in edges if c == t)

    assert {r.tx_index: r.taint for r in got.collect()} == {
        t: pytest.approx(taint(t), rel=1e-12) for t in range(1, 13) if t != 2}


def test_taint_leaves_out_untainted_cycles(spark):
    from coinsleuth.operators import graph as G
    # Made-up links: 5 and 6 fund each other, which only damaged captures show.
    e = spark.createDataFrame([(2, 1, 0.5), (5, 6, 1.0), (6, 5, 1.0), (7, 6, 1.0), (3, 2, 1.0)],
                              "tx_index long, prev_tx_index long, w double")
    b = spark.createDataFrame([(1, 1.0)], "tx_index long, b double")
    assert {r.tx_index: r.taint for r in G.propagate_taint(e, b).collect()} == {1: 1.0, 2: 0.5, 3: 0.5}
