"""The trie of conversation prefixes: who shares an opening, and what storing it once saves.

Each prefix gets a digest. A count-min sketch of all digests proves most of them unique. From
its first unique prefix on, a conversation is a path of its own, and those nodes are written down
on the spot. Only prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinsleuth.session import cut_lineage

ROOT = b"\0" * 16
SKETCH_ROWS = 2
CELLS_A_PART = 1 << 20
DIGESTS_AT_ONCE = 1 << 20
FREQUENT_SHARE = 1000


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn of a conversation: the prefix that it ends.

    Returns conv_id, depth (from 1), digest, parent (the digest before), size (UTF-8 bytes of
    the turn's text) and ends (is it the last turn?), sorted by conversation and depth.
    """
    talk = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    ordered = (turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text"))
               .select("conv_id", F.row_number().over(talk).alias("depth"),
                       F.lead(F.lit(False), 1, True).over(talk).alias("ends"),
                       F.octet_length("text").cast("long").alias("size"),
                       # The length keeps (role, text) apart from any other split of the same letters.
                       F.unhex(F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"),
                                      256)).alias("said")))

    def chain(batches):
        last = ROOT
        for batch in batches:
            digests, parents = [], []
            for depth, said in zip(batch.column("depth").to_pylist(), batch.column("said").to_pylist()):
                parents.append(ROOT if depth == 1 else last)
                last = hashlib.blake2b(parents[-1] + said, digest_size=16).digest()
                digests.append(last)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("conv_id", "depth", "size", "ends")]
                + [pa.array(digests, pa.binary()), pa.array(parents, pa.binary())],
                names=["conv_id", "depth", "size", "ends", "digest", "parent"])

    return ordered.mapInArrow(
        chain, "conv_id long, depth int, size long, ends boolean, digest binary, parent binary")


def sketch_cells(digests: np.ndarray, row_cells: int) -> np.ndarray:
    """The cell of each digest (two 64-bit halves) in each row of the sketch, rows end to end."""
    cells = digests.reshape(-1, 2)[:, :SKETCH_ROWS] % np.uint64(row_cells)
    return cells.astype(np.int64) + np.arange(SKETCH_ROWS) * row_cells


def halves(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)


def repeated_cells(paths: DataFrame, row_cells: int) -> np.ndarray:
    """The count-min sketch of all digests, reduced to one bit a cell: was it hit more than once?

    Tasks count cells in parts of the sketch and send only the cells they hit.
    """
    def count(batches):
        waiting, size = [], 0

        def counted():
            cells, times = np.unique(np.concatenate(waiting), return_counts=True)
            part = cells // CELLS_A_PART
            start = np.flatnonzero(np.diff(part, prepend=-1))
            end = [*start[1:], len(cells)]
            inside = (cells % CELLS_A_PART).astype(np.uint32)
            return pa.RecordBatch.from_pydict({
                "part": pa.array(part[start], pa.int32()),
                "hit": [inside[i:j].tobytes() for i, j in zip(start, end)],
                "again": [inside[i:j][times[i:j] > 1].tobytes() for i, j in zip(start, end)]})
        for batch in batches:
            waiting.append(sketch_cells(halves(batch.column("digest")), row_cells).ravel())
            size += len(waiting[-1])
            if size >= DIGESTS_AT_ONCE:
                yield counted()
                waiting, size = [], 0
        if size:
            yield counted()

    def merge(rows: pa.Table) -> pa.Table:
        times = np.zeros(CELLS_A_PART, np.uint8)
        for column in ("hit", "again"):
            for cells in rows[column].to_pylist():
                cells = np.frombuffer(cells, np.uint32)
                times[cells] = np.minimum(times[cells] + 1, 2)
        bits = np.packbits(times > 1).tobytes() if times.max() > 1 else None
        return pa.table({"part": rows["part"][:1], "bits": pa.array([bits], pa.binary())})

    parts = (paths.select("digest").mapInArrow(count, "part int, hit binary, again binary")
             .groupBy("part").applyInArrow(merge, "part int, bits binary").where("bits IS NOT NULL"))
    sketch = np.zeros((-(-SKETCH_ROWS * row_cells // CELLS_A_PART), CELLS_A_PART // 8), np.uint8)
    for row in parts.toLocalIterator():
        sketch[row.part] = np.frombuffer(row.bits, np.uint8)
    return sketch.ravel()


def mark_tails(paths: DataFrame, sketch: np.ndarray, row_cells: int) -> DataFrame:
    """``paths`` plus ``tail``: how many nodes the conversation has had to itself, this one included.

    0 marks a prefix that others may share. ``paths`` must be sorted and checkpointed: a checkpoint
    keeps each partition whole, and a conversation lies in one.
    """
    shared = paths.sparkSession.sparkContext.broadcast(sketch)

    def mark(batches):
        talk, tail = None, 0
        for batch in batches:
            cells = sketch_cells(halves(batch.column("digest")), row_cells)
            hit = shared.value[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1
            tails = []
            for conv_id, unique in zip(batch.column("conv_id").to_pylist(), (hit.min(axis=1) == 0).tolist()):
                if conv_id != talk:
                    talk, tail = conv_id, 0
                tail += bool(tail or unique)
                tails.append(tail)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tails, pa.int32())],
                                             names=[*batch.schema.names, "tail"])

    return paths.mapInArrow(mark, "conv_id long, depth int, size long, ends boolean, digest binary, "
                                  "parent binary, tail int")


def listed_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conv_ids of each digest, in rising order, read as a stream.

    However many conversations end at a node, none of them are held at once.
    """
    def read(batches):
        node, state = None, None
        for batch in batches:
            done = []
            digests = batch.column("digest").to_pylist()
            ids = batch.column("conv_id").to_pylist()
            start = 0
            while start < len(ids):
                end = start + 1
                while end < len(ids) and digests[end] == digests[start]:
                    end += 1
                if digests[start] != node:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = digests[start], hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ids[start:end])).encode())
                start = end
            yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in done], pa.binary()),
                                              pa.array([h for _, h in done], pa.string())],
                                             names=["digest", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_pydict({"digest": pa.array([node], pa.binary()),
                                              "ends_sha256": [state.hexdigest()]})

    return (ends.select("digest", "conv_id").repartition("digest").sortWithinPartitions("digest", "conv_id")
            .mapInArrow(read, "digest binary, ends_sha256 string"))


def with_parents(nodes: DataFrame, shared: DataFrame, members: int) -> DataFrame:
    """``nodes`` plus ``parent_conv_id``, the name of the shared node that ``parent`` points to.

    Nodes of many conversations may have many children. There are few such nodes, so they are
    broadcast: at most ``FREQUENT_SHARE`` for each turn of a mean conversation.
    """
    names = shared.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_convs")
    frequent = F.col("n_convs") * FREQUENT_SHARE >= members
    few = F.broadcast(names.where(frequent).drop("n_convs"))
    rest = names.where(~frequent).drop("n_convs")
    return (nodes.join(few, "parent")
            .unionByName(nodes.join(few, "parent", "left_anti").join(rest, "parent", "left")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                row_cells: int = 1 << 27) -> DataFrame:
    """Every distinct sequence of first turns in ``turns`` (conv_id, turn, role, text), as a tree.

    ``conversations`` (conv_id) may name further conversations, which have no turns. Returns a
    row per node: conv_id, its smallest member, which with depth names it; parent_conv_id;
    n_convs, its members; n_children; n_leaves, the childless nodes under it or it itself;
    saved_tokens, the bytes that the nodes from here on save by being stored once; and ends_sha256
    over the conv_ids that end here. The root has depth 0 and no parent; without
    conversations there is no root either.

    Turns are sorted by turn, then role and text; null turns come first, repeated rows stay, null
    roles and texts are empty. conv_id must not be null. Other columns are ignored.

    The sketch takes a bit for each of its ``row_cells`` cells a row, 16 MB a row unless set. More
    prefixes than that blur it, so that more of them are shuffled; the result stays the same.
    """
    paths = cut_lineage(prefixes(turns))
    marked = cut_lineage(mark_tails(paths, repeated_cells(paths, row_cells), row_cells))
    silent = turns.sparkSession.createDataFrame([], "conv_id long")
    if conversations is not None:
        silent = (conversations.select(F.col("conv_id").cast("long")).distinct()
                  .join(paths.where("depth = 1").select("conv_id"), "conv_id", "left_anti"))
    starts = (marked.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
              .unionByName(silent.withColumn("ends", F.lit(True)))
              .select("conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("size"), "ends",
                      F.lit(ROOT).alias("digest"), F.lit(None).cast("binary").alias("parent")))
    maybe = cut_lineage(marked.where("tail = 0").drop("tail").unionByName(starts))

    grouped = maybe.groupBy("digest").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.max("size").alias("size"))
    tops = marked.where("tail = 1")
    children = (grouped.select("parent").unionByName(tops.select("parent")).where("parent IS NOT NULL")
                .groupBy(F.col("parent").alias("digest")).agg(F.count("*").alias("n_children")))
    shared = cut_lineage(grouped.join(children, "digest", "left").fillna(0, ["n_children"]))

    # What a node adds to all nodes above it is put on the path of its smallest member, summed
    # along that path, and then over the paths through each node.
    own = shared.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    own = own.unionByName(tops.select("conv_id", (F.col("depth") - 1).alias("depth"),
                                      F.lit(1).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")))
    below = (Window.partitionBy("conv_id").orderBy(F.desc("depth"))
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    sums = (maybe.select("conv_id", "depth", "digest").unionByName(own, allowMissingColumns=True)
            .select("digest", *[F.sum(c).over(below).alias(c) for c in ("leaves", "saved")])
            .where("digest IS NOT NULL").groupBy("digest")
            .agg(F.coalesce(F.sum("leaves"), F.lit(0)).alias("n_leaves"),
                 F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens")))
    nobody = F.sha2(F.lit(""), 256)
    full = (shared.join(sums, "digest").join(listed_digests(maybe.where("ends")), "digest", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)))

    # Nodes of one conversation need no grouping.
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               "ends_sha256"]
    one = F.lit(1).cast("long")
    single = marked.where("tail > 0").select(
        "conv_id", "depth", "parent", "tail", one.alias("n_convs"),
        F.when(F.col("ends"), 0).otherwise(1).cast("long").alias("n_children"), one.alias("n_leaves"),
        F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nobody).alias("ends_sha256"))
    members = starts.count()
    linked = with_parents(
        full.drop("digest", "size").unionByName(single.where("tail = 1").drop("tail")), shared, members)
    deeper = single.where("tail > 1").withColumn("parent_conv_id", F.col("conv_id"))
    return (linked.select(columns).unionByName(deeper.select(columns))
            .withColumn("depth", F.col("depth").cast("long")))
