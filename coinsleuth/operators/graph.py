"""Iterative graph operators on DataFrames.

Every loop cuts its lineage with a reliable ``checkpoint()`` into the shared folder,
so a lost executor costs one iteration, never the whole computation, and plans stay
short. No operator builds all pairs within a transaction: address-to-address
relations go through the transaction as an intermediate node.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinsleuth.session import cut_lineage, run_dir

log = logging.getLogger(__name__)

# Taint is followed in one span of time for so many links, as every span takes a few jobs of its own.
LINKS_PER_SPAN, MOST_SPANS = 50_000, 32


def spend_edges(all_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct forward (t -> spender of an output) and backward (t -> funder of an input) edges."""
    d = all_docs.where(F.col("tx_index").isNotNull())
    fwd = (d.select(F.col("tx_index").alias("src"), F.explode("out").alias("o"))
           .select("src", F.get(F.col("o.spending_outpoints.tx_index"), 0).alias("dst"))
           .where(F.col("dst").isNotNull()).distinct())
    back = (d.select(F.col("tx_index").alias("src"), F.explode("inputs").alias("i"))
            .select("src", F.col("i.prev_out.tx_index").alias("dst"))
            .where(F.col("dst").isNotNull()).distinct())
    return fwd, back


def levels(edges: DataFrame, seeds: DataFrame, max_depth: int) -> DataFrame:
    """Breadth-first hop distance from each seed: rows (seed_tx_index, tx_index, level).

    Seeds are level 0; each (seed, node) pair appears once, at its smallest level.
    A node with no outgoing edge is a leaf.
    """
    frontier = seeds.select(F.col("tx_index").alias("seed_tx_index"), "tx_index").distinct()
    visited = cut_lineage(frontier.withColumn("level", F.lit(0)))
    frontier = visited.select("seed_tx_index", "tx_index")
    for level in range(1, max_depth + 1):
        nxt = (frontier.join(edges, frontier.tx_index == edges.src)
               .select("seed_tx_index", F.col("dst").alias("tx_index")).distinct()
               .join(visited, ["seed_tx_index", "tx_index"], "left_anti"))
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        visited = cut_lineage(visited.unionByName(nxt.withColumn("level", F.lit(level))))
        frontier = nxt
    return visited


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connected components by alternating large-star and small-star steps.

    ``edges`` (u, v) are undirected links, ``nodes`` (node) every vertex. Returns
    (node, component) where component is the smallest node of its component. The
    number of rounds grows with the log of the component size, not its diameter.
    """
    e = (edges.where(F.col("u") != F.col("v"))
         .select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct())
    e = cut_lineage(e)
    while True:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Large star: link every larger neighbour of u to the smallest of u's neighbourhood.
        m = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = (both.join(m, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")))
        large = cut_lineage(large.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
                     .where(F.col("u") != F.col("v")).distinct())
        # Small star: link u and its smaller neighbours to the smallest of them.
        m2 = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (large.join(m2, "v")
                 .select(F.col("u"), F.col("m"))
                 .unionByName(m2.select(F.col("v").alias("u"), F.col("m")))
                 .select(F.least("u", "m").alias("u"), F.greatest("u", "m").alias("v"))
                 .where(F.col("u") != F.col("v")).distinct())
        small = cut_lineage(small)
        changed = small.exceptAll(e).union(e.exceptAll(small)).limit(1).count()
        e = small
        if changed == 0:
            break
    label = e.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("component"))
    return (nodes.join(label, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def bipartite_hops(sources: DataFrame, member_in: DataFrame, member_out: DataFrame,
                   max_hops: int | None) -> DataFrame:
    """Fewest hops from ``sources`` (address) where a hop goes from an input address of a
    transaction to an output address of it.

    ``member_in``/``member_out`` are (hash, address) memberships. The hop passes through
    the transaction, so no address pairs are ever built. Without ``max_hops`` every address
    that can be reached is.
    """
    reached = cut_lineage(sources.select("address").distinct().withColumn("hops", F.lit(0)))
    frontier = reached.select("address")
    for hop in count(1) if max_hops is None else range(1, max_hops + 1):
        txs = frontier.join(member_in, "address").select("hash").distinct()
        nxt = (txs.join(member_out, "hash").select("address").distinct()
               .join(reached, "address", "left_anti"))
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        reached = cut_lineage(reached.unionByName(nxt.withColumn("hops", F.lit(hop))))
        frontier = nxt
    return reached


def _numbered_payments(in_by: DataFrame, out_by: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Addresses and their parts in transactions under short numbers, as every round moves them.

    Returns nodes (id, addr, W), W being the out-weight of an address, and parts (tx, id, share,
    out_value), ``share`` being the part of its rank that an address sends per satoshi paid out.
    """
    none = F.lit(0).cast("long")
    sides = cut_lineage(in_by.select("hash", "addr", "in_value", none.alias("out_value"))
                        .unionByName(out_by.select("hash", "addr", none.alias("in_value"), "out_value"))
                        .groupBy("hash", "addr").agg(F.sum("in_value").alias("in_value"),
                                                     F.sum("out_value").alias("out_value")))
    txs = cut_lineage(sides.groupBy("hash").agg(F.sum("out_value").alias("O")).join(totals, "hash", "left")
                      .withColumn("tx", F.monotonically_increasing_id()))
    frac = F.when(F.col("total_in") > 0, F.col("in_value") / F.col("total_in"))
    parts = cut_lineage(sides.join(txs, "hash").select("tx", "addr", "out_value", "O", frac.alias("frac")))
    # Out-weight of each address: sum over its transactions of in_a/T * (O - out_a).
    weight = F.sum(F.col("frac") * (F.col("O") - F.col("out_value")))
    nodes = cut_lineage(parts.groupBy("addr").agg(F.coalesce(weight, F.lit(0.0)).alias("W"))
                        .select(F.monotonically_increasing_id().alias("id"), "addr", "W"))
    share = F.when(F.col("W") > 0, F.col("frac") / F.col("W")).otherwise(0.0)
    return nodes, cut_lineage(parts.where(F.col("frac").isNotNull()).join(nodes, "addr")
                              .select("tx", "id", share.alias("share"), "out_value", (F.col("W") > 0).alias("pays")))


def _received(payers: DataFrame, receivers: DataFrame, rank: DataFrame, columns: list[str]) -> DataFrame:
    """(id, *columns): what addresses get in one round from the ranks in ``columns``, in partial sums.

    What an address would pay itself, the share ``own`` of its rank, is taken off again.
    """
    per_tx = (payers.join(rank.select("id", *columns), "id").groupBy("tx")
              .agg(*[F.sum(F.col("share") * F.col(c)).alias(c) for c in columns]))
    return (receivers.join(per_tx, "tx").select("id", *[(F.col("out_value") * F.col(c)).alias(c) for c in columns])
            .unionByName(rank.where(F.col("own") > 0)
                         .select("id", *[(-F.col("own") * F.col(c)).alias(c) for c in columns])))


def pagerank(in_by: DataFrame, out_by: DataFrame, totals: DataFrame, damping: float = 0.85,
             max_iter: int = 100, tol: float = 1e-6) -> DataFrame:
    """PageRank over the value-weighted payment graph, computed through transactions.

    The weight of a -> b is sum over transactions of in_a * out_b / T (a != b). Since it
    factors through each transaction, rank flows address -> transaction -> address and
    the self share (a paying itself back) is removed exactly, without building pairs.
    ``in_by``/``out_by`` are (hash, addr, in_value / out_value) with non-NULL addresses;
    ``totals`` (hash, total_in) also counts inputs without an address.

    Addresses that pay nobody pass nothing on but an even share of their joint rank, which is
    what the payers' ranks leave of 1. So the rounds follow payers only; every address is
    ranked once those have settled.
    """
    nodes, parts = _numbered_payments(in_by, out_by, totals)
    n = max(nodes.count(), 1)
    # The receiving side is partitioned once by transaction, which is never hot. The paying side
    # is not partitioned by address beforehand: a hot wallet would then sit in one partition on
    # every round, while a shuffled join lets adaptive execution split it.
    by_tx = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    payers = cut_lineage(parts.where(F.col("share") > 0).select("tx", "id", "share"))
    receivers = parts.where(F.col("out_value") > 0).select("tx", "id", "out_value", "pays")
    paid_payers = cut_lineage(receivers.where("pays").drop("pays").repartition(by_tx, "tx"))
    own = parts.groupBy("id").agg(F.sum(F.col("share") * F.col("out_value")).alias("own"))
    rank = cut_lineage(nodes.where(F.col("W") > 0).join(own, "id").select("id", "own", F.lit(1.0 / n).alias("r")))
    held = rank.count() / n
    change = F.abs(F.col("r") - F.col("old"))
    relative = F.max(F.when(F.col("r") >= 1.0 / n, change / F.col("r"))).alias("relative")

    def ranked(got: str, held: float):
        """Rank from what was received, if payers held ``held`` of all rank before."""
        return F.lit((1.0 - damping * held) / n) + F.lit(damping) * F.coalesce(got, F.lit(0.0))

    for i in range(max_iter):
        before = rank.select("id", F.lit(0.0).alias("r"), "own", F.col("r").alias("old"))
        rank = cut_lineage(_received(payers, paid_payers, rank, ["r"]).unionByName(before, allowMissingColumns=True)
                           .groupBy("id").agg(F.max("own").alias("own"), F.max("old").alias("old"), F.sum("r").alias("r"))
                           .withColumn("r", ranked("r", held)))
        stats = rank.agg(F.sum(change).alias("delta"), relative, F.sum("r").alias("held")).first()
        log.info("pagerank iteration %d: L1 change %s", i, stats["delta"])
        held_before, held = held, stats["held"] or 0.0
        if (stats["delta"] or 0.0) < tol and (stats["relative"] or 0.0) < 1e-3:
            got = (_received(payers, receivers.drop("pays"), rank, ["old", "r"])
                   .groupBy("id").agg(F.sum("old").alias("old"), F.sum("r").alias("r")))
            every = cut_lineage(nodes.join(got, "id", "left").select(
                "addr", ranked("old", held_before).alias("old"), ranked("r", held).alias("r")))
            if (every.agg(relative).first()["relative"] or 0.0) < 1e-3:
                return every.select(F.col("addr").alias("address"), F.col("r").alias("rank"))
    raise RuntimeError(f"ranks still change after {max_iter} rounds")


def _frontier_taint(links: DataFrame, base: DataFrame, max_iter: int) -> DataFrame:
    """Sum of all path contributions on a DAG, pushing only the last round's increments."""
    first = cut_lineage(base.where(F.col("b") != 0).select("tx_index", F.col("b").alias("d")))
    steps = [first]
    delta = first
    for _ in range(max_iter):
        step = (delta.select(F.col("tx_index").alias("parent"), "d").join(links, "parent")
                .groupBy(F.col("child").alias("tx_index"))
                .agg(F.sum(F.col("w") * F.col("d")).alias("d"))
                .where(F.col("d") != 0))
        step = cut_lineage(step)
        if step.isEmpty():
            break
        steps.append(step)
        delta = step
    else:
        raise RuntimeError(f"taint still spreads after {max_iter} rounds; do the links form a cycle?")
    log.info("taint frontier finished after %d rounds", len(steps))
    union = steps[0]
    for s in steps[1:]:
        union = union.unionByName(s)
    return union.groupBy("tx_index").agg(F.sum("d").alias("taint"))


def _taint_by_time(links: DataFrame, base: DataFrame, times: DataFrame, spans: int | None, max_iter: int) -> DataFrame:
    """The sum of ``_frontier_taint``, found in one span of time after another.

    Within a span every increment is pushed on by itself; into later spans a transaction passes its
    whole sum, once. So the rows moved follow the links, not the links times the longest path. Links
    that lead back in time are followed in another pass, so the order of times decides only the cost.
    """
    spark = links.sparkSession
    if spans is None:
        spans = min(MOST_SPANS, 1 + links.count() // LINKS_PER_SPAN)
    if spans == 1:
        return _frontier_taint(links, base, max_iter)
    cuts = times.approxQuantile("time", [i / spans for i in range(1, spans)], 0.005)
    span = F.coalesce(sum((F.col("time") >= c).cast("int") for c in sorted(set(cuts))), F.lit(0))
    spanned = cut_lineage(times.select("tx_index", span.alias("span")))

    def dated(df: DataFrame, node: str, name: str) -> DataFrame:
        at = spanned.select(F.col("tx_index").alias(node), F.col("span").alias(name))
        return df.join(at, node, "left").withColumn(name, F.coalesce(name, F.lit(0)))

    links = cut_lineage(dated(dated(links, "parent", "from"), "child", "span"))
    folder = run_dir(spark, "taint")

    def keep(df: DataFrame, name: str, *by: str) -> None:
        df.write.mode("append").partitionBy(*by).parquet(f"{folder}/{name}")

    def waiting(turn: int) -> DataFrame:
        return (spark.read.schema("tx_index long, b double, turn int, span int").parquet(f"{folder}/waiting")
                .where(F.col("turn") == turn))

    keep(dated(base.where("b != 0"), "tx_index", "span").select("tx_index", "b", F.lit(0).alias("turn"), "span"),
         "waiting", "turn", "span")
    for turn in range(max_iter):
        due = sorted(r["span"] for r in waiting(turn).select("span").distinct().collect())
        if not due:
            break
        for now in range(due[0], spans):
            start = waiting(turn).where(F.col("span") == now).groupBy("tx_index").agg(F.sum("b").alias("b"))
            out = links.where(F.col("from") == now)
            found = cut_lineage(_frontier_taint(cut_lineage(out.where(F.col("span") == now)), start, max_iter))
            keep(found.withColumn("span", F.lit(now)), "found", "span")
            keep(found.withColumnRenamed("tx_index", "parent").join(out.where(F.col("span") != now), "parent")
                 .groupBy(F.col("child").alias("tx_index"), "span").agg(F.sum(F.col("w") * F.col("taint")).alias("b"))
                 .select("tx_index", "b", F.when(F.col("span") > now, turn).otherwise(turn + 1).alias("turn"), "span"),
                 "waiting", "turn", "span")
    else:
        raise RuntimeError(f"taint still spreads after {max_iter} turns; do the links form a cycle?")
    return (spark.read.schema("tx_index long, taint double, span int").parquet(f"{folder}/found")
            .groupBy("tx_index").agg(F.sum("taint").alias("taint")))


def propagate_taint(edges: DataFrame, base: DataFrame, max_iter: int = 100000, times: DataFrame | None = None,
                    spans: int | None = None) -> DataFrame:
    """Solve taint = base + W * taint over the funding DAG.

    ``edges`` (tx_index, prev_tx_index, w): transaction ``tx_index`` takes share ``w`` of
    its taint from ``prev_tx_index``. ``base`` (tx_index, b): taint coming straight from
    reported inputs. Returns (tx_index, taint) for every transaction with non-zero taint.

    Chains of transactions with a single funding parent (peel chains, one-input spends)
    are first collapsed by pointer doubling: each such transaction becomes an affine
    function B + W * taint(anc) of its nearest ancestor with zero or several parents,
    in a number of rounds logarithmic in the chain length. Only those junction
    transactions then go through frontier propagation, whose rounds follow the longest
    path counted in junctions; the collapsed chains are filled in with one join.

    With ``times`` (tx_index, time), one row per transaction, junctions are worked off in up to
    ``spans`` spans of time, which moves far fewer rows where paths are long.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    e = cut_lineage(edges.select(F.col("tx_index").alias("child"),
                          F.col("prev_tx_index").alias("parent"), "w"))
    b = base.select(F.col("tx_index").alias("node"), "b")
    single = cut_lineage(e.groupBy("child")
                  .agg(F.count(F.lit(1)).alias("n"), F.first("parent").alias("anc"),
                       F.first("w").alias("W"))
                  .where(F.col("n") == 1)
                  .select(F.col("child").alias("node"), "anc", "W"))
    chain = cut_lineage(single.join(b, "node", "left")
                 .select("node", "anc", F.coalesce("b", F.lit(0.0)).alias("B"), "W"))
    # After log2(nodes) rounds only nodes on or behind a cycle still move.
    for _ in range(chain.count().bit_length() + 1):
        hop = chain.select(F.col("node").alias("a_node"), F.col("anc").alias("a_anc"),
                           F.col("B").alias("a_B"), F.col("W").alias("a_W"))
        joined = chain.join(hop, F.col("anc") == F.col("a_node"), "left")
        if joined.where(F.col("a_node").isNotNull()).isEmpty():
            break
        chain = cut_lineage(joined.select(
            "node", F.coalesce("a_anc", "anc").alias("anc"),
            (F.col("B") + F.col("W") * F.coalesce("a_B", F.lit(0.0))).alias("B"),
            (F.col("W") * F.coalesce("a_W", F.lit(1.0))).alias("W")))
    chain = cut_lineage(chain.join(chain.select(F.col("node").alias("anc")), "anc", "left_anti"))
    # Junction equations: a parent inside a collapsed chain is replaced by its anchor.
    into_junctions = (e.join(chain.select(F.col("node").alias("child")), "child", "left_anti")
                      .join(chain.select(F.col("node").alias("parent"), F.col("anc").alias("p_anc"),
                                         F.col("B").alias("p_B"), F.col("W").alias("p_W")),
                            "parent", "left"))
    links = cut_lineage(into_junctions.groupBy(
        "child", F.coalesce("p_anc", "parent").alias("parent"))
        .agg(F.sum(F.col("w") * F.coalesce("p_W", F.lit(1.0))).alias("w"))
        .repartition(parts, "parent"))
    carried = (into_junctions.groupBy(F.col("child").alias("node"))
               .agg(F.sum(F.col("w") * F.coalesce("p_B", F.lit(0.0))).alias("b")))
    junction_base = (b.join(chain.select("node"), "node", "left_anti").unionByName(carried)
                     .groupBy(F.col("node").alias("tx_index")).agg(F.sum("b").alias("b")))
    junctions = cut_lineage(_frontier_taint(links, junction_base, max_iter) if times is None else
                            _taint_by_time(links, junction_base, times, spans, max_iter))
    filled = (chain.join(junctions.select(F.col("tx_index").alias("anc"),
                                          F.col("taint").alias("t_anc")), "anc", "left")
              .select(F.col("node").alias("tx_index"),
                      (F.col("B") + F.col("W") * F.coalesce("t_anc", F.lit(0.0)))
                      .alias("taint")))
    return junctions.unionByName(filled).where(F.col("taint") != 0)


def chain_walk(nodes: DataFrame) -> DataFrame:
    """Follow singly linked chains to their end by pointer doubling.

    ``nodes`` (node, next, weight): at most one successor and one predecessor per node.
    Returns (node, last, length, total) for every node: the chain from it to its end,
    the number of nodes on it and the sum of their weights. Rounds grow with the log
    of the longest chain. Nodes on a cycle have no end and are left out.
    """
    s = cut_lineage(nodes.select("node", F.col("node").alias("last"), F.col("next"),
                          F.lit(1).alias("length"), F.col("weight").alias("total")))
    # Each round doubles the steps taken; after log2(nodes) rounds only cycles still move.
    for _ in range(s.count().bit_length() + 1):
        if s.where(F.col("next").isNotNull()).isEmpty():
            break
        other = s.select(F.col("node").alias("j"), F.col("last").alias("j_last"),
                         F.col("next").alias("j_next"), F.col("length").alias("j_length"),
                         F.col("total").alias("j_total"))
        s = cut_lineage(s.join(other, s.next == other.j, "left").select(
            "node",
            F.coalesce("j_last", "last").alias("last"),
            F.when(F.col("j").isNotNull(), F.col("j_next")).otherwise(F.lit(None))
            .cast("bigint").alias("next"),
            (F.col("length") + F.coalesce("j_length", F.lit(0))).alias("length"),
            (F.col("total") + F.coalesce("j_total", F.lit(0))).alias("total")))
    return s.where(F.col("next").isNull()).drop("next")
