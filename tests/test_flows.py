"""Rings, as-of joins and lake repairs, against plain Python."""

import random
from collections import defaultdict

import pytest

from coinsleuth.operators.bronze import CLEANED
from coinsleuth.session import cut_lineage


def plain_rings(links):
    """Sets of two or more nodes that reach each other, by a search from every node."""
    after = defaultdict(set)
    for u, v in links:
        after[u].add(v)

    def reached(start):
        seen, todo = set(), [start]
        while todo:
            for v in after.get(todo.pop(), ()):
                if v not in seen:
                    seen.add(v)
                    todo.append(v)
        return seen
    far = {u: reached(u) for u in list(after)}
    rings = {}
    for u in far:
        ring = {v for v in far[u] if u in far.get(v, ())} | {u}
        if len(ring) > 1:
            rings[u] = min(ring)
    return rings


def test_steps_of_a_loop_have_their_real_size(spark, capsys):
    """Five rows left of many are small enough to be sent to every task of a join."""
    few = cut_lineage(spark.range(10 ** 7).where("id < 5"))
    few.join(spark.range(10 ** 7), "id").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
