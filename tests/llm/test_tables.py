"""Operators that compare or order rows, against plain versions over small made-up tables."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinsleuth.llm import ngram_join
from coinsleuth.llm import top_k as top_k_module
from coinsleuth.llm.chosen_rows import among, without
from coinsleuth.llm.decontaminate import benchmark_leaks
from coinsleuth.llm.ngram_join import similar_groups
from coinsleuth.llm.sharding import balanced_shards
from coinsleuth.llm.top_k import top_k
from coinsleuth.llm.warc import capture_histories, merge_runs, read_archives, write_archives
from coinsleuth.session import run_dir


def sentence(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def plain_groups(texts):
    sets = {}
    for key, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


@pytest.mark.parametrize("block_chars", [1 << 22, 20_000])
def test_near_copies_equal_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(ngram_join, "BLOCK_CHARS", block_chars)
    rng = random.Random(3)
    common, short = sentence(rng, 300), sentence(rng, 60)
    texts = [common] * 30 + [edited(rng, common, rng.randrange(1, 12)) for _ in range(150)]
    texts += [edited(rng, short, rng.randrange(3)) for _ in range(60)]
    # One long passage in documents that are otherwise different.
    texts += [sentence(rng, 100) + " " + short for _ in range(50)]
    texts += [None, "", " \n", "one two", "One TWO", "a b c d e", "é É", "x " * 500, "x " * 700]
    rng.shuffle(texts)
    rows = [(i * 7, t, "clash", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, set_id string, group_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(df).collect()}
    assert got == plain_groups({r[0]: r[1] for r in rows})
    assert similar_groups(df.limit(0)).count() == 0


def test_only_texts_of_candidates_travel(spark):
    """All wanted documents pass, few others do, and each comes once with its columns."""
    docs = spark.range(-5000, 5000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    wanted = docs.where("doc_id % 50 = 0").select("doc_id")
    passed = among(docs, wanted)
    assert passed.columns == docs.columns
    assert passed.join(wanted, "doc_id", "left_semi").count() == 200
    assert 200 <= passed.count() < 1500
    assert among(docs, wanted.limit(0)).count() == 0
    rest = without(docs, wanted)
    assert rest.columns == docs.columns
    assert sorted(r.doc_id for r in rest.collect()) == [k for k in range(-5000, 5000) if k % 50]


def test_any_similar_sets_of_a_block_are_connected():
    """Chains of sets that grow apart, so that the largest group changes while they are compared."""
    rng = random.Random(7)
    for _ in range(200):
        sets = []
        for _ in range(rng.randrange(1, 5)):
            words = [rng.randrange(10**6) for _ in range(20)]
            for _ in range(rng.randrange(1, 12)):
                words = words[rng.randrange(3):] + [rng.randrange(10**6)]
                sets.append(np.unique(np.array(words, np.uint64)))
        rng.shuffle(sets)

        def groups(links):
            group = list(range(len(sets)))
            for i, j in links:
                group = [group[i] if g == group[j] else g for g in group]
            return [group.index(g) for g in group]
        plain = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
                 if 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))]
        assert groups(ngram_join.similar_pairs(sets)) == groups(plain)


def test_benchmark_passages_are_found(spark):
    rng = random.Random(4)
    items = [sentence(rng, n) for n in (15, 30, 45, 60)] + ["too short", None, ""]
    around = [sentence(rng, 200) for _ in range(12)]
    texts = [f"{a} {items[i % 4]} {a[:50]}" for i, a in enumerate(around[:4])]
    texts += [f"{around[4]} {edited(rng, items[3], 1)}", items[2], "  Too  SHORT ", items[1][:40], None, "",
              *around[5:]]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, place int")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in benchmark_leaks(docs, bench).collect()}
    assert set(got) == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 3), (5, 2), (6, 4)}
    assert got[1, 1].similarity == 1 and got[1, 1].first_word == 200 and got[4, 3].similarity < 1
    assert benchmark_leaks(docs, bench.limit(0)).count() == benchmark_leaks(docs.limit(0), bench).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.Generator(np.random.PCG64(2))
    vectors = rng.integers(-50, 50, (400, 6)).astype(float)
    vectors[100:250] = vectors[7]  # one very common vector
    vectors[5] *= 2.0**48  # beyond what doubles add exactly
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, [1.0, 2.0]), (901, [3.0, 1.0])]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    got = top_k(df.where("id % 20 = 0 OR id > 800"), df, k=7, pivots=9, block_rows=40).collect()
    whole = vectors.astype(np.int64)
    want = {(900, 1, 901, 5), (901, 1, 900, 5)}
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:7]
        want |= {(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in got} == want
    assert top_k(df, df.limit(0)).count() == 0


def test_queries_meet_data_in_parts_of_bounded_size(spark, monkeypatch):
    """All queries go to the only cell; a task that got more than its part would stop."""
    def few(queries, data, whole=top_k_module.exact_products):
        assert len(queries) * len(data) <= 600
        return whole(queries, data)

    rng = np.random.Generator(np.random.PCG64(3))
    vectors = rng.integers(-50, 50, (300, 4))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors.astype(float))],
                               "id long, vector array<double>")
    monkeypatch.setattr(top_k_module, "exact_products", few)
    monkeypatch.setattr(top_k_module, "SCORES_AT_ONCE", 600)
    got = {tuple(r) for r in top_k(df, df, k=3, pivots=1, block_rows=100, query_rows=70).collect()}
    scores = vectors @ vectors.T
    assert got == {(q, k + 1, int(i), int(scores[q, i])) for q in range(300) for k, i in enumerate(
        [i for i in np.lexsort((np.arange(300), -scores[q])) if i != q][:3])}


def test_shards_are_balanced_and_gapless(spark):
    df = spark.range(1000).select(F.col("id"), (F.col("id") % 97 + 1).alias("size"), F.lit("x").alias("slot"))
    rows = balanced_shards(df, "size", ["id"], 8).orderBy("id").collect()
    shards = [[r for r in rows if r.shard == s] for s in range(8)]
    sizes = [sum(r.size for r in s) for s in shards]
    assert max(sizes) - min(sizes) <= 2 * 97
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    assert all([r.slot for r in s] == list(range(len(s))) for s in shards)
    assert balanced_shards(df.limit(0), "size", ["id"], 8).count() == 0


def plain_shards(rows, shards):
    """``rows``: (group, id, size), in any order. Each group that is small enough stays whole."""
    total, largest = sum(r[2] for r in rows), max(r[2] for r in rows)
    sizes, found, first, position = Counter(), {}, {}, 0
    for group, _, size in rows:
        sizes[group] += size
    for group, key, size in sorted(rows):
        shard = position * shards // total
        first.setdefault(group, shard)
        found[key] = first[group] if sizes[group] <= largest else shard
        position += size
    return found


def test_shards_keep_groups_whole_where_they_fit(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(60), i, rng.randrange(1, 30)) for i in range(900)]
    rows += [(70, 1000 + i, 40) for i in range(200)] + [(5, 2000, 600)]  # a group larger than a shard; a long row
    df = spark.createDataFrame(rows, "family long, id long, size long")
    got = balanced_shards(df, "size", ["family", "id"], 8, group="family").collect()
    assert {r.id: r.shard for r in got} == plain_shards(rows, 8)
    assert len({r.shard for r in got if r.family == 70}) > 1
    for shard in range(8):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))


def test_archives_round_trip(spark):
    page = "<p>é\r\n\r\nWARC/1.1</p>" * 10
    rows = [(3, "http://b.example/x", page), (1, "http://b.example/x", page), (2, "http://a.b.example/ y\n", page),
            (4, None, None), (5, "http://[bad", "short"), (6, "http://b.example/", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn(
        "captured", F.timestamp_seconds(F.lit(10**9) - F.col("page_id")))
    folder = run_dir(spark, "test-archives")
    write_archives(pages, folder, records_per_file=2)
    got = capture_histories(read_archives(spark, folder)).collect()
    for r in got:
        data = (dict((i, h) for i, _, h in rows)[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 1) if r.page_id in (2, 3) else ("response", None))
    order = [(r.url_key, r.captured, r.page_id) for r in got]
    assert len(order) == 6 and order == sorted(order)


def test_loser_tree_merges_any_runs():
    rng = random.Random(6)
    for _ in range(300):
        runs = [sorted((rng.randrange(9),) for _ in range(rng.randrange(6))) for _ in range(rng.randrange(9))]
        assert merge_runs(runs) == sorted(x for r in runs for x in r)
