"""Trails, funds at rest, campaigns and reply fields, against plain Python over the same rows."""

import json
import random
import re
from collections import defaultdict

import pytest

from coinsleuth import schemas
from coinsleuth.functions.addresses import reported_addresses
from coinsleuth.operators.json_fields import field_inventory
from coinsleuth.plans import case_jobs, collection_jobs
from coinsleuth.session import run_dir
from coinsleuth.sources.files import read_address_seeds, read_table, write_address_seeds


def documents(spark, folder):
    """The earliest document of each tx_index, ties to the smallest hash."""
    first = {}
    rows = [d for d in read_table(spark, folder, "tx_documents").collect() if d.tx_index is not None]
    for d in sorted(rows, key=lambda d: (d.landed_at, d.hash is None, d.hash or "")):
        first.setdefault(d.tx_index, d)
    return first


def spent(d):
    return [i.prev_out for i in d.inputs or [] if i.prev_out]


def tags(spark, folder):
    found = defaultdict(set)
    for r in read_table(spark, folder, "tag_replies").where("status = 'success'").collect():
        for tag in r.tags or []:
            if tag is not None:
                found[r.term].add(tag.strip(" ").lower())
    return {term: sorted(t) for term, t in found.items()}


@pytest.fixture(scope="module", params=["sf0.01", "sf0.001"])
def folder(request, sf001):
    return sf001.replace("sf0.01", request.param)


@pytest.fixture(scope="module")
def reported(spark, folder):
    return {r.address for r in reported_addresses(read_table(spark, folder, "abuse_reports")).collect()}


def plain_trails(docs, reported, tagged):
    """The best trail to each transaction, by steps and then from its end backwards."""
    best = {t: (t,) for t, d in docs.items() if any(p.addr in reported for p in spent(d))}
    layer = dict(best)
    while layer:
        reached = {}
        for t, d in docs.items():
            before = [layer[p.tx_index] for p in spent(d) if p.tx_index in layer and p.tx_index != t]
            if t not in best and before:
                reached[t] = min(before, key=lambda trail: trail[::-1]) + (t,)
        best |= reached
        layer = reached
    found = {}
    for address in set(tagged) - reported:
        ends = [best[t] for t, d in docs.items() if t in best and any(o.addr == address for o in d.out or [])]
        if ends:
            trail = min(ends, key=lambda trail: (len(trail), trail[::-1]))
            start = min(p.addr for p in spent(docs[trail[0]]) if p.addr in reported)
            amount = sum(o.value or 0 for o in docs[trail[-1]].out if o.addr == address)
            found[address] = (tagged[address], len(trail), list(trail), start, pytest.approx(amount / 1e8))
    return found


def plain_merges(docs, reported):
    """``docs``: (time, parents, input addresses) by tx_index."""
    after = defaultdict(set)
    for t, (_, parents, _) in docs.items():
        for p in parents - {t}:
            after[p].add(t)
    want = {}
    for split, (_, _, addresses) in docs.items():
        if addresses & reported and len(after[split]) >= 3:
            reach = defaultdict(dict)
            for branch in after[split]:
                layer, steps = {branch}, 1
                while layer:
                    for t in layer:
                        reach[t][branch] = steps
                    layer, steps = {n for t in layer for n in after[t] if branch not in reach[n]}, steps + 1
            met = [(docs[t][0], t) for t, by in reach.items() if len(by) >= 3]
            if met:
                time, merge = min(met)
                want[split] = (merge, time, sorted(reach[merge]), min(reach[merge].values()))
    return want


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_corrections(entries, known):
    want = {}
    for entry in entries - known:
        near = [(edit_distance(entry.lower(), k.lower()), k) for k in known if abs(len(k) - len(entry)) <= 3]
        best = min(near, default=(9, ""))
        want[entry] = (best[1], best[0], sum(d == best[0] for d, _ in near)) if best[0] <= 3 else (None, None, 0)
    return want


def kind(value):
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    return names.get(type(value), "number")


def fields(value, path=""):
    inside = value.items() if isinstance(value, dict) else [("[]", x) for x in value]
    for name, child in inside:
        here = path + name if name == "[]" or not path else f"{path}.{name}"
        yield here, kind(child)
        if isinstance(child, (dict, list)):
            yield from fields(child, here)


def plain_inventory(replies):
    """``replies``: (group, body, seen)."""
    found = {}
    for group, body, seen in replies:
        try:
            value = json.loads(body)
        except (TypeError, ValueError):
            continue
        for record in value if isinstance(value, list) else [value]:
            here = list(fields(record)) if isinstance(record, dict) else []
            for key in set(here):
                times, records, first, last = found.get((group, *key), (0, 0, seen, seen))
                found[(group, *key)] = (times + here.count(key), records + 1, min(first, seen), max(last, seen))
    return found


def test_reply_fields_match_a_plain_walk(spark, folder):
    feeds = [f for f in read_table(spark, folder, "feed_catalog").collect() if f.format == "json"]
    replies = [(f.feed, r.body, r.fetched_at) for t in ("web_responses", "case_responses")
               for r in read_table(spark, folder, t).where("status = 200").collect()
               for f in feeds if r.url.startswith(f.url_prefix)]
    got = {tuple(r[:3]): tuple(r[3:]) for r in collection_jobs.reply_field_inventory(spark, folder).collect()}
    assert got == plain_inventory(replies)


def test_fields_of_any_shape_are_found(spark):
    """Made-up bodies: deep nesting, mixed types, odd names, broken and empty texts."""
    bodies = ['{"a": {"b": [[{"c": null}], 1, "1"]}, "A": true, "x.y": 1.5e3}', '[{"a": []}, 3, {"a": {}}, [{"a": 1}]]',
              "{broken", "", None, "7", "[]", "{}", '{"é": -12345678901234567890}']
    rows = [("g", b, i) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "feed string, body string, seen int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in field_inventory(df, "body", "feed", "seen").collect()}
    assert got == plain_inventory(rows) and ("g", "a.b[][].c", "null") in got
    assert field_inventory(df.limit(0), "body", "feed", "seen").count() == 0


def test_address_file_keeps_every_character(spark):
    """Made-up entries as people paste them."""
    odd = [" lead", "trail ", '"quoted"', "semi;colon;", "back\\", "\\", '\\"', '"', ";", "a,b", "é"]
    df = spark.createDataFrame([(a,) for a in odd], "address string")
    path = f"{run_dir(spark, 'test-seeds')}/seeds"
    write_address_seeds(df, path)
    assert sorted(r.address for r in read_address_seeds(spark, path).collect()) == sorted(odd)


def test_case_run_matches_plain_collection(spark, folder):
    pages = {r.url: r for r in read_table(spark, folder, "case_responses").collect()}
    feeds = {f.feed: f for f in read_table(spark, folder, "feed_catalog").collect()}

    def landed(feed, key):
        url, seen = feeds[feed].url_prefix + key + feeds[feed].url_suffix, set()
        while url in pages and url not in seen:
            seen.add(url)
            if pages[url].status == 200:
                yield pages[url].body
            url = pages[url].next_url

    seeds = {r.address for r in read_table(spark, folder, "case_seeds").collect() if r.address}
    moves, balances, reports = {}, {}, {}
    for seed in seeds:
        tables = [re.search(r"(?is)<table\b[^>]*>(.*?)</table\s*>", body) for body in landed("ledger", seed)]
        rows = [re.findall(r"(?is)<td\b[^>]*>(.*?)</td\s*>", row) for t in tables if t
                for row in re.findall(r"(?is)<tr\b[^>]*>(.*?)</tr\s*>", t[1])]
        moves[seed] = [re.sub(r"<[^>]*>", "", r[3]).strip() for r in rows if r and r[0] != "Element"]
        for body in landed("balance", seed):
            balances[json.loads(body)["address"]] = json.loads(body)
        for body in landed("reports", seed):
            for report in json.loads(body):
                for entry in report.get("addresses") or []:
                    reports.setdefault((entry.get("address") or "").strip(), set()).add(report["id"])
    known = {json.loads(body)["hash"] for h in set().union(*moves.values()) if h for body in landed("tx", h)}
    want = {s: (pytest.approx(balances[s]["final_balance"] / 1e8) if s in balances else None,
                balances.get(s, {}).get("n_tx"), len(moves[s]), len(set(moves[s]) & known),
                len(reports.get(s, set()) - {None})) for s in seeds}
    got = case_jobs.run_case(spark, read_table(spark, folder, "case_seeds"),
                             read_table(spark, folder, "case_responses"), read_table(spark, folder, "feed_catalog"))
    assert {r.address: tuple(r[1:]) for r in got.collect()} == want
    assert any(w[1] for w in want.values())


def test_declared_fields_keep_their_types():
    from coinsleuth.sources.files import with_found_fields
    from pyspark.sql import types as T
    found = T.StructType.fromDDL("hash string, inputs array<struct<prev_out:struct<addr:string,script:string,"
                                 "spending_outpoints:array<string>>,witness:string>>, rbf boolean, fee double")
    merged = with_found_fields(schemas.TRANSACTION, found)
    assert merged["fee"].dataType == T.LongType() and "rbf" in merged.names
    put = merged["inputs"].dataType.elementType
    assert put.names == ["prev_out", "witness"] and put["prev_out"].dataType.names[-1] == "script"
    assert put["prev_out"].dataType["spending_outpoints"].dataType == schemas.OUTPOINTS
