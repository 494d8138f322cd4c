"""Exact grouping of documents whose five-word shingle sets overlap by 80 % or more.

Similar sets must share shingles among the first of each in one global order, so only
those first shingles, the prefix, are indexed. Shingles that many documents have come last
in the order. The other, rare ones are indexed singly; long documents extend the prefix and must
share several. Only a document made of frequent shingles reaches them in its prefix. It indexes
combinations of them: a combination holds all its shingles that fall in one part of the hash
range, and similar sets agree in at least one.

Documents that meet in the index form candidate groups. Their texts are compared there,
in blocks of bounded size, by counting shared shingles; pairs are never written out.

Texts and index entries are by far the largest things here. Entries are made from the texts again where
they are needed instead of being stored, and of the texts only those of candidates travel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinsleuth.llm.chosen_rows import among
from coinsleuth.llm.shingles import mixed, shingle_set
from coinsleuth.operators.graph import connected_components
from coinsleuth.session import cut_lineage

# Which shingles count as frequent decides the speed alone, never the result.
FREQUENT_SHINGLES = 1_000_000
FREQUENT_FROM = 4
SHINGLES_AT_ONCE = 1 << 21
PAIRED_SETS = 32
ENOUGH = 1 << 40  # stands for any number of shared shingles
BLOCK_CHARS = 4 << 20


def least_shared(n: int) -> int:
    """Shingles that a set of ``n`` shares with any similar one: 80 % of it, rounded up."""
    return -(-4 * n // 5)


def extension(n: int) -> int:
    """How many rare shingles two sets must share in their extended prefixes."""
    return 1 + n // 20


def frequent_shingles(df: DataFrame, text: str) -> np.ndarray:
    """Sorted shingles that occur in many documents, ``FREQUENT_SHINGLES`` of them at most.

    Most shingles occur once. To keep them out of the shuffle, only those that repeat among
    ``SHINGLES_AT_ONCE`` neighbours are counted. Where too many are frequent, the count that
    makes one so is doubled until they fit.
    """
    def count(batches):
        waiting, size = [], 0

        def counted():
            found, times = np.unique(np.concatenate(waiting), return_counts=True)
            often = times > 1
            return pa.RecordBatch.from_pydict({"shingle": found[often].view(np.int64),
                                               "times": times[often]})
        for batch in batches:
            for value in batch.column(0):
                waiting.append(shingle_set(value.as_py()))
                size += len(waiting[-1])
                if size >= SHINGLES_AT_ONCE:
                    yield counted()
                    waiting, size = [], 0
        if waiting:
            yield counted()

    often = cut_lineage(df.select(text).mapInArrow(count, "shingle long, times long")
                        .groupBy("shingle").agg(F.sum("times").alias("times"))
                        .where(F.col("times") >= FREQUENT_FROM)
                        .select("shingle", F.floor(F.log2("times")).cast("int").alias("power")))
    least, room = 64, FREQUENT_SHINGLES
    for power, there in sorted(often.groupBy("power").count().collect(), reverse=True):
        room -= there
        if room < 0:
            break
        least = power
    found = often.where(F.col("power") >= least).select("shingle").toArrow()
    return np.sort(found["shingle"].to_numpy().view(np.uint64))


def combinations(shingles: np.ndarray, n: int, wanted: int) -> np.ndarray:
    """Index entries of a set's frequent shingles: the first ``wanted`` combinations.

    The parts of the hash range follow from the size class of the set, and of the next
    class too where a similar set may belong to it. Small sets use single shingles.
    """
    found = []
    for size_class in {n.bit_length(), (5 * n // 4).bit_length()}:
        if size_class > 7:
            # Enough parts that a quarter of the set plus one of them are never all empty.
            part = shingles // np.uint64(2**64 // (1 << size_class - 1) + 1)
            first = np.flatnonzero(np.diff(part, prepend=~part[:1]))[:wanted + 1]
            total = np.add.reduceat(mixed(shingles), first)[:wanted]
        else:
            total = shingles[:wanted]
        found.append(mixed(total + np.uint64(size_class)))
    return np.concatenate(found)


def index_entries(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, bool, np.ndarray]:
    """The rare shingles in a set's prefix, whether they fill it, and its combinations."""
    n = len(shingles)
    place = np.searchsorted(frequent, shingles)
    often = np.zeros(n, bool)
    if len(frequent):
        often = frequent[np.minimum(place, len(frequent) - 1)] == shingles
    rare = shingles[~often]
    prefix = n - least_shared(n) + extension(n)
    combined = np.empty(0, np.uint64)
    if n - len(rare) >= least_shared(n):
        # Similar sets that share no rare shingle differ in at most a quarter of this one.
        combined = combinations(shingles[often], n, n // 4 + 1)
    return rare[:prefix], len(rare) >= prefix, combined


def profiles(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Per document: n_shingles, set_id (a hash of the set), its combinations."""
    def profile(batches):
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                shingles = shingle_set(value.as_py())
                _, _, combined = index_entries(shingles, frequent)
                with np.errstate(over="ignore"):
                    set_id = mixed(mixed(shingles).sum(keepdims=True) + np.uint64(len(shingles)))
                rows.append((len(shingles), set_id.view(np.int64)[0], combined.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, kind) for c, kind in zip(
                    zip(*rows), (pa.int64(), pa.int64(), pa.list_(pa.int64())))]],
                names=["doc_id", "n_shingles", "set_id", "combined"])

    return texts.mapInArrow(profile, "doc_id long, n_shingles long, set_id long, combined array<long>")


def rare_entries(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(shingle, set_id, size) of each rare shingle in a document's prefix.

    ``size`` is twice the number of all its shingles, plus one if rare ones fill the prefix.
    """
    def entries(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found, sizes = [], []
                for value in part.column("text"):
                    shingles = shingle_set(value.as_py())
                    rare, full, _ = index_entries(shingles, frequent)
                    found.append(rare)
                    sizes.append(2 * len(shingles) + full)
                times = [len(rare) for rare in found]
                yield pa.RecordBatch.from_pydict({
                    "shingle": np.concatenate(found).view(np.int64),
                    "set_id": np.repeat(part.column("doc_id").to_numpy(), times),
                    "size": np.repeat(np.array(sizes, np.int32), times)})

    return texts.mapInArrow(entries, "shingle long, set_id long, size int")


def rare_links(entries: DataFrame) -> DataFrame:
    """Pairs of sets that share enough rare shingles in their prefixes to be similar.

    Pairs are counted while they are made, within the partition that holds the shingle. A
    shingle with more than ``PAIRED_SETS`` sets links each to the next larger one instead: that
    connects all sets near in size, in as many links as there are sets.
    """
    def pair(batches):
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        shingle, node, size = [np.concatenate([b.column(k).to_numpy() for b in held]) for k in range(3)]
        order = np.argsort(shingle)
        equal = np.diff(shingle[order]) == 0
        order = order[np.append(equal, False) | np.append(False, equal)]
        order = order[np.lexsort((node[order], size[order], shingle[order]))]
        shingle, node, size = shingle[order], node[order], size[order]
        _, place, sets = np.unique(shingle, return_inverse=True, return_counts=True)
        many = sets[place] > PAIRED_SETS
        pairs = []
        for away in range(1, PAIRED_SETS):
            a = np.flatnonzero(shingle[away:] == shingle[:-away])
            if not len(a):
                break
            if away > 1:
                a = a[~many[a]]
            b = a + away
            fits = (5 * (size[a] // 2) >= 4 * (size[b] // 2)) & (node[a] != node[b])
            a, b = a[fits], b[fits]
            enough = np.where(many[a], ENOUGH, 1)
            pairs.append(np.stack([np.minimum(node[a], node[b]), np.maximum(node[a], node[b]),
                                   np.where(node[a] < node[b], size[a], size[b]),
                                   np.where(node[a] < node[b], size[b], size[a]), enough], axis=1))
        if pairs:
            found, times = np.unique(np.concatenate(pairs), axis=0, return_counts=True)
            times *= found[:, 4]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (*found.T[:4], times)], names=["u", "v", "u_size", "v_size", "times"])

    def needed(size):
        """The prefix extension of a set whose rare shingles fill its prefix, else no bound."""
        n = F.floor(F.col(size) / 2)
        return F.when(F.col(size) % 2 == 1, 1 + F.floor(n / 20))

    least = F.coalesce(F.least(needed("u_size"), needed("v_size")), F.lit(1))
    return (entries.repartition("shingle").mapInArrow(pair, "u long, v long, u_size long, v_size long, times long")
            .groupBy("u", "v", "u_size", "v_size").agg(F.sum("times").alias("times"))
            .where(F.col("times") >= least).select("u", "v"))


def combined_links(sets: DataFrame) -> DataFrame:
    """Each set linked to the smallest that shares a combination with it."""
    entries = sets.select("set_id", F.explode("combined").alias("entry"))
    first = entries.groupBy("entry").agg(F.min("set_id").alias("u"), F.count("*").alias("sets"))
    return (entries.join(first.where("sets > 1"), "entry").where(F.col("u") != F.col("set_id"))
            .select("u", F.col("set_id").alias("v")).distinct())


def similar_pairs(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a block, found by counting shared shingles.

    Two sets that are not connected yet cannot both lie in the largest group. So it is enough to
    compare every set outside it with all others: few, where most are copies of one text.
    """
    sizes = np.array([len(s) for s in sets])
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    order = np.argsort(shingles, kind="stable")
    owner = owner[order]
    shingles = shingles[order]
    first = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])[:len(shingles)])
    times = np.diff(np.append(first, len(shingles)))
    rank = np.empty(len(order), np.int32)
    rank[order] = np.repeat(np.arange(len(first), dtype=np.int32), times)
    ends = np.cumsum(sizes)
    group, members = np.arange(len(sets)), np.ones(len(sets), np.int64)
    links, compared = [], np.zeros(len(sets), bool)
    while True:
        outside = ~compared & (group != members.argmax())
        i = int(outside.argmax())
        if not outside[i]:
            return links
        compared[i] = True
        mine = rank[ends[i] - sizes[i]:ends[i]]
        mine = mine[times[mine] > 1]
        if not len(mine):
            continue
        # The owners of all shingles of this set, one after another.
        length = times[mine]
        steps = np.ones(length.sum(), np.int64)
        steps[0] = first[mine[0]]
        steps[np.cumsum(length)[:-1]] = first[mine[1:]] - first[mine[:-1]] - length[:-1] + 1
        shared = np.bincount(owner[np.cumsum(steps)], minlength=len(sets))
        near = np.flatnonzero(100 * shared >= 80 * (sizes + sizes[i] - shared))
        _, chosen = np.unique(group[near], return_index=True)
        for j in near[chosen]:
            if group[j] != group[i]:
                links.append((i, int(j)))
                joined = group == group[j]
                members[group[i]] += joined.sum()
                members[group[j]] = 0
                group[joined] = group[i]


def compare_blocks(texts: DataFrame, block: list[str]) -> DataFrame:
    """Links (u, v) that connect the similar documents of each block; ``texts`` holds doc_id and text."""
    def compare(key, rows):
        ids = rows["doc_id"].to_pylist()
        links = similar_pairs([shingle_set(t.as_py()) for t in rows["text"]])
        return pa.table({"u": pa.array([ids[i] for i, _ in links], pa.int64()),
                         "v": pa.array([ids[j] for _, j in links], pa.int64())})

    # Else an earlier dealing by group_id is kept, and one task compares a whole group.
    return texts.repartition(*block).groupBy(*block).applyInArrow(compare, "u long, v long")


def verified_links(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (u, v) between similar documents of each candidate group.

    ``texts`` holds doc_id and text, ``groups`` doc_id and group_id, the smallest doc_id of the group.
    A group of more than ``BLOCK_CHARS`` is dealt into chunks, each with the group's first document.
    Only documents that this does not connect with the first one go on, and meet all chunks.
    Who meets whom is settled by numbers alone; texts travel once for each of the two turns.
    """
    texts = among(texts, groups)
    sizes = texts.select("doc_id", F.length("text").alias("chars")).join(groups, "doc_id")
    chunks = sizes.groupBy("group_id").agg(
        F.ceil((F.sum("chars") + 1) / BLOCK_CHARS).cast("int").alias("chunks"))
    placed = cut_lineage(groups.join(chunks, "group_id").select(
        "doc_id", "group_id", "chunks", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int").alias("chunk")))
    split = placed.where("chunks > 1")

    def elsewhere(rows):
        """``rows`` once for each chunk of their group but their own, as ``other``."""
        return (rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
                .where("other != chunk"))

    first = elsewhere(split.where("doc_id = group_id"))
    seats = placed.select("doc_id", "group_id", "chunk").unionByName(
        first.select("doc_id", "group_id", F.col("other").alias("chunk")))
    links = cut_lineage(compare_blocks(texts.join(seats, "doc_id"), ["group_id", "chunk"]))
    if split.isEmpty():
        return links
    nodes = links.select(F.col("u").alias("node")).union(links.select("v")).distinct()
    joined = connected_components(links, nodes).withColumnRenamed("node", "doc_id")
    left = cut_lineage(split.join(joined, "doc_id", "left")
                       .where(F.coalesce("component", "doc_id") != F.col("group_id")).drop("component"))
    hosts = left.select("group_id", F.col("chunk").alias("home")).distinct()
    seats = (elsewhere(left).select("doc_id", "group_id", F.col("chunk").alias("home"), F.col("other").alias("chunk"))
             .unionByName(split.join(hosts, "group_id").where("chunk != home")
                          .select("doc_id", "group_id", "home", "chunk")))
    return links.unionByName(compare_blocks(texts.join(seats, "doc_id"), ["group_id", "home", "chunk"]))


def similar_groups(df: DataFrame, text: str = "text") -> DataFrame:
    """The group of every document of ``df`` (doc_id, unique and not null; text).

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links reach.
    Texts are compared by the distinct runs of five words, A-Z taken as a-z; a shorter text
    is one run. Null and empty texts, and texts of white space, have none and stand alone.
    Other columns are ignored.
    """
    texts = df.select("doc_id", F.col(text).alias("text"))
    frequent = frequent_shingles(df, text)
    known = cut_lineage(profiles(texts, frequent))
    # Equal sets are one node from here on, named by their smallest document.
    full = known.where("n_shingles > 0")
    first = cut_lineage(full.groupBy("set_id").agg(F.min("doc_id").alias("first")))
    named = first.select(F.col("first").alias("doc_id"))
    combined = full.where(F.size("combined") > 0).join(named, "doc_id", "left_semi").select(
        F.col("doc_id").alias("set_id"), "combined")
    # A few other copies may come along; they only add links between equal sets.
    rare = rare_entries(among(texts, named), frequent)
    maybe = cut_lineage(rare_links(rare).unionByName(combined_links(combined)).distinct())
    nodes = maybe.select(F.col("u").alias("node")).union(maybe.select("v")).distinct()
    groups = cut_lineage(connected_components(maybe, nodes).select(
        F.col("node").alias("doc_id"), F.col("component").alias("group_id")))
    links = cut_lineage(verified_links(texts, groups))
    linked = links.select(F.col("u").alias("node")).union(links.select("v")).distinct()
    merged = connected_components(links, linked)
    members = (first.join(merged.withColumnRenamed("node", "first"), "first", "left")
               .select("set_id", F.coalesce("component", "first").alias("component_id")))
    alone = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (known.select("doc_id", "n_shingles", "set_id").join(members, "set_id", "left")
            .select("doc_id", "n_shingles", alone.alias("component_id")))
