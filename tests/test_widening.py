"""Widening a case equals a plain walk over the captured replies, and lands what it asked for."""

import json
import re

from pyspark.sql import functions as F

from coinsleuth.plans.widening_jobs import widen, widening_collection
from coinsleuth.sources.files import read_ledger_csv, read_table

LEDGER = "https://ledger-explorer.invalid/address/"
API = "https://chain-api.invalid/"


def plain_walk(known: set, replies: dict) -> list[tuple]:
    """``replies``: (status, body, next_url) by url."""
    found, asked, round_ = {}, set(), 0
    while known:
        further = set()
        for address in known:
            status, url, hashes, seen = replies.get(LEDGER + address, (None,))[0], LEDGER + address, set(), set()
            while url in replies and url not in seen:
                seen.add(url)
                code, body, url = replies[url]
                if code == 200:
                    table = re.search(r"(?is)<table.*?</table", body)[0]
                    hashes |= {re.sub("<.*?>", "", cells[3]).strip() for row in re.findall(r"(?is)<tr.*?</tr", table)
                               if len(cells := re.findall(r"(?is)<td[^>]*>(.*?)</td", row)) > 3}
            code, body, _ = replies.get(f"{API}rawaddr/{address}", (None, None, None))
            balance = json.loads(body)["final_balance"] if code == 200 else None
            found[address] = (address, round_, status, len(hashes), balance)
            for name in hashes - asked:
                code, body, _ = replies.get(f"{API}rawtx/{name}", (None, None, None))
                if code == 200:
                    further |= {o["addr"] for o in json.loads(body)["out"] if o.get("addr")}
            asked |= hashes
        known, round_ = further - set(found), round_ + 1
    return sorted(found.values())


def test_widening_equals_a_plain_walk(spark, sf001, tmp_path):
    replies = {r.url: (r.status, r.body, r.next_url) for r in read_table(spark, sf001, "case_responses").collect()}
    known = {r.url.removeprefix(LEDGER) for r in read_table(spark, sf001, "web_responses").where("status = 200").collect()
             if r.url.startswith(LEDGER) and "?" not in r.url}
    found = widening_collection(spark, sf001, str(tmp_path))
    want = plain_walk(known, replies)
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[0]) == want
    assert max(r[1] for r in want) > 0
    landed = read_ledger_csv(spark, f"{tmp_path}/ledger")
    assert landed.select("address", "transaction").where("transaction != ''").distinct().count() == sum(r[3] for r in want)
    documents = spark.read.text(f"{tmp_path}/tx")
    assert documents.count() == documents.select(F.get_json_object("value", "$.hash")).distinct().count() > 0


def test_rounds_go_on_past_failures_and_loops(spark, sf0001, tmp_path):
    """Made-up replies: a pays b and c, b pays a and d; c's ledger failed, d was never captured."""
    def page(*hashes):
        rows = "".join(f"<tr><td>2024-01-01</td><td>-1</td><td>0</td><td>{h}</td></tr>" for h in hashes)
        return f"<table>{rows}</table>"

    def paying(name, *to):
        return json.dumps({"hash": name, "out": [{"addr": a} for a in (*to, "", None)]})

    replies = [(LEDGER + "a", 200, page("t1"), LEDGER + "a?page=2"), (LEDGER + "a?page=2", 200, page("t1", "t2"), None),
               (LEDGER + "b", 200, page("t1", "t3", "t4"), None), (LEDGER + "c", 503, "busy", None),
               (API + "rawtx/t1", 200, paying("t1", "b"), None), (API + "rawtx/t2", 200, paying("t2", "c"), None),
               (API + "rawtx/t3", 200, paying("t3", "a", "d"), None), (API + "rawtx/t4", 500, "", None),
               (API + "rawaddr/b", 200, '{"final_balance": 7}', None)]
    table = spark.createDataFrame(replies, "url string, status int, body string, next_url string")
    feeds = read_table(spark, sf0001, "feed_catalog")
    known = spark.createDataFrame([("a",)], "address string")
    found = widen(known, table, feeds, str(tmp_path / "found"))
    assert sorted((tuple(r) for r in found.collect())) == [
        ("a", 0, 200, 2, None), ("b", 1, 200, 3, 7), ("c", 1, 503, 0, None), ("d", 2, None, 0, None)]
    assert widen(known.limit(0), table, feeds, str(tmp_path / "none")).count() == 0
