"""The case sheet of each address, on captures made up for the test."""

from decimal import Decimal

from coinsleuth import schemas
from coinsleuth.plans.profile_jobs import address_exposure_profile


def side(**values):
    return [{"addr": a, "value": v} for a, v in values.items()]


def transaction(number, ins, outs):
    return {"hash": f"h{number}", "tx_index": number, "inputs": [{"prev_out": i} for i in side(**ins)],
            "out": side(**outs)}


def test_profile(spark, tmp_path):
    line = {"date": "2024-01-01 00:00:00", "balance": "1", "transaction": "h1"}
    tables = {
        "ledger_lines": [line | {"address": "a", "received_sent": "-0.5\u00a0"},
                         line | {"address": "e", "received_sent": "x"}, line | {"address": ""}],
        "balance_files": [{"address": "a", "final_balance": 500_000_000}],
        "tx_documents": [transaction(1, {"a": 60, "b": 40}, {"bad": 90, "c": 10}),
                         transaction(2, {"bad": 50}, {"d": 50}), transaction(3, {"d": 50}, {"f": 50})],
        "abuse_reports": [{"id": "r", "addresses": [{"address": " bad ", "chain": "btc"}]}],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = address_exposure_profile(spark, str(tmp_path)).collect()
    assert len(rows) == 7
    got = {r.address: (r.is_reported, r.n_reports, r.movements, r.sent_btc, r.balance_btc, r.cluster_id,
                       r.cluster_size, r.cluster_reported, r.hops, round(r.exposure_btc * 1e8)) for r in rows}
    assert got == {
        "a": (False, 0, 1, Decimal("0.5"), Decimal(5), "a", 2, 0, None, 54),
        "b": (False, 0, 0, None, None, "a", 2, 0, None, 36),
        "c": (False, 0, 0, None, None, "c", 1, 0, None, 0),
        "d": (False, 0, 0, None, None, "d", 1, 0, 1, 0),
        "e": (False, 0, 0, None, None, "e", 1, 0, None, 0),
        "f": (False, 0, 0, None, None, "f", 1, 0, 2, 0),
        "bad": (True, 1, 0, None, None, "bad", 1, 1, 0, 0),
    }
