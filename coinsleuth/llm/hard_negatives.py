"""Hard negatives: vectors of another label that score nearly as high as an anchor's positives.

Vectors are packed into tiles by sorting on their widest coordinates. The bounding box of a
tile limits the inner products that a query can have there. A query first visits its most
promising tile, and then only those that can still beat what it found and meet its score window.
Inside a tile, each block of rows is an R-tree searched best first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinsleuth.llm.box_tree import BoxTree, product_bounds, widest
from coinsleuth.llm.top_k import matrix
from coinsleuth.llm.training_rows import bounded_sample
from coinsleuth.session import cut_lineage

SLABS = 8
SAMPLE_ROWS = 16_384
QUERIES_AT_ONCE = 1024
QUERY = "id long, label long, vector array<double>, positive long, least double, most double"


def complete(vector: str) -> Column:
    """Is the vector there, not empty, and made of finite numbers only?"""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(finite(x), F.lit(False))) & (F.size(vector) > 0),
                      F.lit(False))


class TiledVectors:
    """All vectors of one width, by tile and block, and the bounding box of each tile.

    A bounded sample decides where tiles end; boxes and blocks cover every row.
    """

    def __init__(self, data: DataFrame, width: int, block_rows: int):
        self.width = width
        rows = bounded_sample(data, SAMPLE_ROWS, "id").select("vector").collect()
        sample = np.array([r.vector for r in rows]).reshape(-1, width)
        across, along = widest(sample) if len(sample) else (0, 0)
        share = np.arange(1, SLABS) / SLABS
        slabs = np.quantile(sample[:, across], share) if len(sample) else np.zeros(SLABS - 1)
        place = np.searchsorted(slabs, sample[:, across])
        edges = [np.quantile(sample[place == s, along], share) if (place == s).any() else share
                 for s in range(SLABS)]

        def pack(batches):
            for batch in batches:
                x = matrix(batch.column("vector"), width)
                slab = np.searchsorted(slabs, x[:, across])
                tile = np.zeros(len(x), np.int32)
                for s in np.unique(slab):
                    mine = slab == s
                    tile[mine] = s * SLABS + np.searchsorted(edges[s], x[mine, along])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tile)],
                                                 names=[*batch.schema.names, "tile"])

        def bound(batches):
            for batch in batches:
                x, tile = matrix(batch.column("vector"), width), batch.column("tile").to_numpy()
                there = np.unique(tile)
                yield pa.RecordBatch.from_pydict({
                    "tile": there, "rows": [int((tile == t).sum()) for t in there],
                    "low": [x[tile == t].min(axis=0).tolist() for t in there],
                    "high": [x[tile == t].max(axis=0).tolist() for t in there]})

        def merge(boxes: pa.Table) -> pa.Table:
            low, high = (matrix(boxes[c].combine_chunks(), width) for c in ("low", "high"))
            return pa.table({"tile": boxes["tile"][:1], "rows": [sum(boxes["rows"].to_pylist())],
                             "low": [low.min(axis=0).tolist()], "high": [high.max(axis=0).tolist()]})

        tiled = cut_lineage(data.mapInArrow(pack, "id long, label long, vector array<double>, tile int"))
        shape = "tile int, rows long, low array<double>, high array<double>"
        tiles = tiled.mapInArrow(bound, shape).groupBy("tile").applyInArrow(merge, shape).collect()
        self.tile = np.array([t.tile for t in tiles], np.int32)
        self.low = np.array([t.low for t in tiles]).reshape(-1, width)
        self.high = np.array([t.high for t in tiles]).reshape(-1, width)
        self.blocks = np.array([-(-t.rows // block_rows) for t in tiles], np.int64)
        sizes = F.create_map(*[F.lit(int(x)) for t, b in zip(self.tile, self.blocks) for x in (t, b)]) \
            if len(tiles) else F.create_map(F.lit(0), F.lit(1))
        self.members = tiled.withColumn("block", F.pmod(F.xxhash64("id"), sizes[F.col("tile")]).cast("int"))

    def route(self, queries: DataFrame, first: bool) -> DataFrame:
        """``queries`` once for each block that they must visit, with its tile and block.

        With ``first`` that is the tile of the highest possible score, else all others that can
        hold a score from ``least`` to ``most``.
        """
        tile, low, high, blocks, width = self.tile, self.low, self.high, self.blocks, self.width

        def send(batches):
            for batch in batches:
                if not len(tile) or not batch.num_rows:
                    continue
                bottom, top = product_bounds(matrix(batch.column("vector"), width), low, high)
                best = np.arange(len(tile)) == top.argmax(axis=1)[:, None]
                open_ = ((top >= batch.column("least").to_numpy()[:, None])
                         & (bottom <= batch.column("most").to_numpy()[:, None]))
                row, place = np.nonzero(open_ & (best if first else ~best))
                row, place = np.repeat(row, blocks[place]), np.repeat(place, blocks[place])
                new = np.flatnonzero(np.diff(row * len(tile) + place, prepend=-1))
                block = np.arange(len(row)) - np.repeat(new, np.diff([*new, len(row)]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(row)).columns, pa.array(tile[place]), pa.array(block, pa.int32())],
                    names=[*batch.schema.names, "tile", "block"])

        return queries.mapInArrow(send, QUERY + ", tile int, block int")

    def visit(self, routed: DataFrame, same: bool, k: int) -> DataFrame:
        """The best ``k`` rows of each block for each query sent there.

        A task reads a block's rows first and then its queries as a stream, so that neither
        is copied for the other's sake, and only one block is held.
        """
        width = self.width
        rows = (self.members.unionByName(routed, allowMissingColumns=True)
                .withColumn("asks", F.col("least").isNotNull())
                .repartition("tile", "block").sortWithinPartitions("tile", "block", "asks"))

        def answer(batches):
            at, held, tree = None, [], None
            for batch in batches:
                tile, block, asks = (batch.column(c).to_numpy(zero_copy_only=False)
                                     for c in ("tile", "block", "asks"))
                new = (np.diff(tile) != 0) | (np.diff(block) != 0) | (np.diff(asks.astype(int)) != 0)
                edges = [0, *(np.flatnonzero(new) + 1).tolist(), batch.num_rows]
                for start, end in zip(edges[:-1], edges[1:]):
                    if start == end:
                        continue
                    if (tile[start], block[start]) != at:
                        at, held, tree = (tile[start], block[start]), [], None
                    part = batch.slice(start, end - start)
                    if not asks[start]:
                        held.append(part)
                        continue
                    if held:
                        tree = BoxTree(*[np.concatenate([h.column(c).to_numpy() for h in held])
                                         for c in ("id", "label")],
                                       np.concatenate([matrix(h.column("vector"), width) for h in held]))
                        held = []
                    if tree is None:
                        continue
                    for i in range(0, part.num_rows, QUERIES_AT_ONCE):
                        yield reply(tree, part.slice(i, QUERIES_AT_ONCE))

        def reply(tree, asked):
            ids, labels, least, most = (asked.column(c).to_numpy() for c in ("id", "label", "least", "most"))
            found = tree.search(matrix(asked.column("vector"), width), ids, labels, least, most, same, k)
            sizes = [len(i) for i, _ in found]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, sizes)),
                 asked.column("positive").take(pa.array(np.repeat(np.arange(len(ids)), sizes))),
                 *[pa.array(np.concatenate(c)) for c in zip(*found)]],
                names=["id", "positive", "found", "score"])

        return rows.mapInArrow(answer, "id long, positive long, found long, score long")

    def search(self, queries: DataFrame, same: bool, k: int) -> DataFrame:
        """(id, positive, rank, found, score) of the ``k`` best rows for each query."""
        first = cut_lineage(self.visit(self.route(queries, first=True), same, k))
        scores = F.sort_array(F.collect_list("score"), asc=False)
        worst = (first.groupBy(F.col("id").alias("i"), F.col("positive").alias("p"))
                 .agg(F.get(scores, k - 1).alias("worst")))
        left = (queries.join(worst, (F.col("id") == F.col("i")) & F.col("positive").eqNullSafe(F.col("p")), "left")
                .withColumn("least", F.greatest("least", F.col("worst").cast("double")))
                .select(queries.columns))
        every = first.unionByName(self.visit(self.route(left, first=False), same, k))
        best = F.row_number().over(Window.partitionBy("id", "positive").orderBy(F.desc("score"), "found"))
        return every.withColumn("rank", best).where(F.col("rank") <= k)


def hard_negatives(anchors: DataFrame, data: DataFrame, positives: int = 5, negatives: int = 5,
                   least: int = 80, most: int = 100, block_rows: int = 16_384) -> DataFrame:
    """The best rows of other labels for each anchor and positive, within a window of scores.

    Both tables hold id (unique, long), label (whole number) and vector (array of whole numbers
    as doubles; inner products must stay below 2^63). An anchor's positives are its ``positives``
    best other rows of the same label. Negatives score from ``least`` to ``most`` percent of the
    positive. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; ties go to smaller ids, fewer rows come back where there are fewer. Rows with a
    null label or vector, an empty one, or one with null or non-finite elements take no part,
    vectors of different lengths never meet, and other columns are ignored.
    """
    anchors, data = (t.where(complete("vector") & F.col("label").isNotNull())
                     .select(F.col("id").cast("long"), F.col("label").cast("long"),
                             F.col("vector").cast("array<double>")) for t in (anchors, data))
    result = anchors.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
            "negative_score long")
    for (width,) in data.select(F.size("vector")).distinct().collect():
        asked = anchors.where(F.size("vector") == width)
        tiles = TiledVectors(data.where(F.size("vector") == width), width, block_rows)
        window = [F.lit(x).alias(c) for x, c in ((float("-inf"), "least"), (float("inf"), "most"))]
        near = cut_lineage(tiles.search(
            asked.select("*", F.lit(None).cast("long").alias("positive"), *window), True, positives)
            .select("id", F.col("found").alias("positive"), F.col("score").alias("positive_score")))
        score = F.col("positive_score")
        far = tiles.search(asked.join(near, "id").select(
            "id", "label", "vector", "positive", F.ceil(score * least / 100).cast("double").alias("least"),
            F.floor(score * most / 100).cast("double").alias("most")), False, negatives)
        result = result.unionByName(far.join(near, ["id", "positive"]).select(
            F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
            F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return result
