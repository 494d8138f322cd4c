"""Prefix trees, hard negatives and repeated text, against plain versions over small made-up tables."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from coinsleuth.llm import repeated_text
from coinsleuth.llm.box_tree import BoxTree
from coinsleuth.llm.hard_negatives import hard_negatives
from coinsleuth.llm.prefix_trie import prefix_trie
from coinsleuth.llm.repeated_text import remove_repeats
from coinsleuth.llm.suffix_order import equal_to_previous, suffix_order


def plain_trie(talks):
    nodes = defaultdict(list)
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in nodes:
        if node:
            children[node[:-1]] += 1
    for node, members in nodes.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += children[node] == 0
            saved[node[:depth]] += (len(members) - 1) * len(node[-1][1].encode()) if node else 0
    found = set()
    for node, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if len(talks[c]) == len(node))
        found.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
                   children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("row_cells", [1 << 27, 50])
def test_prefix_trie_equals_plain_version(spark, row_cells):
    """All turns are made up. One opening is in most conversations, one conversation is long.

    In a sketch of 50 cells hardly any prefix proves unique.
    """
    rng = random.Random(8)
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(["hi", "no", "é", "", None]))
            for c in range(300) for t in range(rng.randrange(1, 7))]
    rows += [(c, t, "user", f"same {t}") for c in range(1000, 1400) for t in range(3 + c % 2)]
    rows += [(2000, t, "user", "again") for t in range(150)] + [(2001, None, "user", "x"), (2001, 1, "us", "erx")]
    rows += [(2002, 1, "user", "twice"), (2002, 1, "user", "twice")]
    rng.shuffle(rows)
    talks = defaultdict(list)
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks[conv_id].append((role or "", text or ""))
    talks[5000] = []
    df = spark.createDataFrame([(*r, "clash") for r in rows],
                               "conv_id long, turn int, role string, text string, digest string")
    named = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    assert {tuple(r) for r in prefix_trie(df, named, row_cells).collect()} == plain_trie(talks)
    assert prefix_trie(df.limit(0)).count() == 0


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.Generator(np.random.PCG64(4))
    vectors = rng.integers(-40, 60, (700, 5))
    vectors[100:300] = vectors[7]  # one very common vector
    labels = rng.integers(0, 4, 700)
    rows = [(i, int(labels[i]), v.tolist(), "clash") for i, v in enumerate(vectors.astype(float))]
    rows += [(800, None, [1.0] * 5, ""), (820, 1, None, ""), (840, 1, [1.0, None, 1.0, 1.0, 1.0], ""),
             (860, 1, [float("nan")] * 5, ""), (880, 1, [], ""), (900, 1, [2.0], ""), (901, 1, [2.0], ""),
             (902, 2, [2.0], "")]
    df = spark.createDataFrame(rows, "id long, label int, vector array<double>, tile string")
    want = {(900, 901, 1, 902, 4, 4)}
    for a in range(0, 700, 20):
        scores = vectors @ vectors[a]
        order = np.lexsort((np.arange(700), -scores))
        for p in [i for i in order if i != a and labels[i] == labels[a]][:3]:
            near = [i for i in order if labels[i] != labels[a]
                    and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:4]
            want |= {(a, int(p), r + 1, int(i), int(scores[p]), int(scores[i])) for r, i in enumerate(near)}
    got = hard_negatives(df.where("id % 20 = 0"), df, positives=3, negatives=4, block_rows=50)
    assert {tuple(r) for r in got.collect()} == want
    assert hard_negatives(df, df.limit(0)).count() == hard_negatives(df.limit(0), df).count() == 0


def test_tree_leaves_out_hopeless_boxes(monkeypatch):
    """Two clusters far apart: a search must not open the leaves of the one that cannot win."""
    rng = np.random.Generator(np.random.PCG64(5))
    vectors = np.concatenate([rng.integers(90, 100, (2000, 3)), rng.integers(-100, -90, (2000, 3))]).astype(float)
    tree = BoxTree(np.arange(4000), np.zeros(4000, int), vectors, leaf=20)
    opened = []

    def product(query, rows):
        opened.append(len(rows))
        return (query @ rows.T).astype(np.int64)

    monkeypatch.setattr("coinsleuth.llm.box_tree.exact_products", product)
    query = np.array([[50.0, 60.0, 70.0]])
    whole = np.array([-np.inf]), np.array([np.inf])
    [(ids, scores)] = tree.search(query, np.array([-1]), np.array([0]), *whole, True, 5)
    assert scores.tolist() == sorted(vectors @ query[0])[::-1][:5] and sum(opened) < 2000


def test_suffixes_are_in_order():
    rng = random.Random(1)
    for _ in range(500):
        length, letters = rng.choice([8, 9, 17]), rng.choice([1, 2, 3, 200])
        body = bytes(rng.randrange(letters) for _ in range(rng.randrange(90)))
        text = np.frombuffer(body + b"\xff" * length, np.uint8)
        wanted = np.array([rng.random() < 0.7 for _ in body] + [False] * length)
        order = suffix_order(text, wanted, length)
        order = order[wanted[order]]
        assert sorted(order) == np.flatnonzero(wanted).tolist()
        starts = [text[i:i + length].tobytes() for i in order]
        assert starts == sorted(starts)
        same = [a == b for a, b in zip(starts, starts[1:])]
        assert equal_to_previous(text, order, length).tolist() == [False][:len(order)] + same


def plain_cuts(texts, length):
    first, found = {}, {}
    for key in sorted(texts):
        for i in range(len(texts[key]) - length + 1):
            first.setdefault(texts[key][i:i + length], key)
    for key, text in texts.items():
        gone = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < key:
                gone[i + 1:i + 1 + length] = True
        turns = np.flatnonzero(np.diff(gone)).tolist()
        found[key] = (bytes(b for b, g in zip(text, gone[1:]) if not g), list(zip(turns[::2], turns[1::2])))
    return found


@pytest.mark.parametrize("block_bytes", [1 << 22, 3000])
def test_repeats_equal_plain_version(spark, monkeypatch, block_bytes):
    """In small blocks the passages count as frequent, so both ways to compare windows are used."""
    monkeypatch.setattr(repeated_text, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeated_text, "FREQUENT_BLOCKS", 3)
    rng = random.Random(5)
    words = [f"w{i}é" if i % 9 == 0 else f"word{i}" for i in range(40)]
    passage = " ".join(rng.choice(words) for _ in range(60))
    texts = [None, "", "short", passage, passage, "a" * 3000, "a" * 49, "b" + "a" * 50, "\0" * 120, "\0" * 60]
    for _ in range(250):
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(60)))
        at = rng.randrange(200)
        texts.append(text + rng.choice(["", passage[at:at + rng.randrange(30, 200)] + text[:40]]))
    rng.shuffle(texts)
    df = spark.createDataFrame([(i * 7 % 1009, t, 1) for i, t in enumerate(texts)],
                               "doc_id long, text string, block int")
    got = {r.doc_id: (bytes(r.kept), [tuple(x) for x in r.removed]) for r in remove_repeats(df).collect()}
    assert got == plain_cuts({i * 7 % 1009: (t or "").encode() for i, t in enumerate(texts)}, 50)
    assert remove_repeats(df.limit(0)).count() == 0
