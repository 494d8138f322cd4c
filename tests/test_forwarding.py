"""Alerts on money passed on within a day, where documents land late, twice or in the wrong order."""

import datetime as dt

from coinsleuth import schemas
from coinsleuth.streaming.forwarding import DAY, quick_forwarding

NOON = 1_700_000_000


def document(name, time, paid_by=(), paid_to=(), landed=1):
    """A made-up document; sides are (address, satoshi)."""
    def point(a, v):
        return {"addr": a, "value": v}
    return {"hash": name, "tx_index": 1, "time": time, "landed_at": dt.datetime(2024, 1, landed),
            "inputs": [{"prev_out": point(*s)} for s in paid_by], "out": [point(*s) for s in paid_to]}


def land(spark, folder, *documents):
    spark.createDataFrame(list(documents), schemas.TRANSACTION).coalesce(1).write.mode("append").parquet(folder)


def test_late_documents_correct_alerts(spark, tmp_path):
    source, out, progress = (str(tmp_path / name) for name in ("landing", "out", "progress"))

    def run():
        return {(r.hash, r.address): (r.received_btc, r.sent_btc, r.fastest_s)
                for r in quick_forwarding(spark, source, out, progress).collect()}

    # The payment lands first; change of its own and a receipt a second too old don't count.
    land(spark, source,
         document("pays", NOON, [("mule", 300_000_000)], [("shop", 200_000_000), ("mule", 99_000_000)]),
         document("old", NOON - DAY - 1, [("x", 5)], [("mule", 500_000_000)]),
         document(None, NOON - 5, [("x", 5)], [("mule", 500_000_000)]),
         document("no time", None, [("x", 5)], [("mule", 500_000_000)]))
    assert run() == {}
    land(spark, source, document("first", NOON - DAY, [("x", 5)], [("mule", 100_000_000)], landed=3))
    assert run() == {("pays", "mule"): (1.0, 3.0, DAY)}
    # A later copy changes nothing, a further receipt adds to the alert.
    land(spark, source, document("first", NOON - 7, [("x", 5)], [("mule", 900_000_000)], landed=4),
         document("second", NOON, [], [("mule", 50_000_000), ("mule", 50_000_000)]))
    assert run() == {("pays", "mule"): (2.0, 3.0, 0)}
    # Earlier copies replace what counted so far, even if no alert is left.
    land(spark, source, document("first", NOON - 60, [("x", 5)], [("mule", 400_000_000)], landed=2))
    assert run() == {("pays", "mule"): (5.0, 3.0, 0)}
    first_day = dt.datetime(2023, 12, 31)
    land(spark, source, document("pays", NOON, [("other", 1)], [("shop", 1)]) | {"landed_at": first_day})
    assert run() == {}
    assert run() == {}
