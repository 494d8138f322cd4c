"""Exact top-k search by inner product over Voronoi cells.

Data vectors are grouped by their nearest pivot. A summary of each cell (its radius and
the distances of the members nearest to the pivot) bounds every query's scores there: from
below for its k best so far, from above for any member. A query goes only to cells whose
upper bound reaches its k-th lower bound, and meets their members in blocks of bounded size.
Queries are dealt into parts of bounded size too, and each part meets all members by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinsleuth.llm.training_rows import bounded_sample
from coinsleuth.session import cut_lineage

SCORES_AT_ONCE = 1 << 21


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.array(column.flatten(), dtype=np.float64).reshape(len(column), width)


def exact_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors as 64-bit integers.

    Doubles are exact, and fast, while no sum can reach 2^53.
    """
    if len(queries) and len(data) and \
            np.abs(queries).sum(axis=1).max() * np.abs(data).max() >= 2.0**53:
        return queries.astype(np.int64) @ data.astype(np.int64).T
    return (queries @ data.T).astype(np.int64)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids."""
    found = np.arange(len(scores))
    if len(scores) > k:
        found = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return found[np.lexsort((ids[found], -scores[found]))][:k]


def top_k(queries: DataFrame, data: DataFrame, k: int = 10, pivots: int = 64,
          block_rows: int = 8192, query_rows: int = 32_768) -> DataFrame:
    """The ``k`` rows of ``data`` with the highest inner product for each row of ``queries``.

    Both tables hold id (unique, long) and vector (array of whole numbers as doubles); rows
    with null vectors or elements must be gone. A query never finds its own id, and finds
    only vectors of its own length. Returns query_id, rank (from 1), id and score; ties go
    to smaller ids, and fewer than ``k`` rows come back where there are fewer. Other columns
    are ignored. A task holds about ``block_rows`` rows of ``data`` and ``query_rows`` queries.
    """
    widths = [r.width for r in data.select(F.size("vector").alias("width")).distinct().collect()]
    found = [_top_k_of_width(*[t.where(F.size("vector") == w).select("id", "vector")
                               for t in (queries, data)], w, k, pivots, block_rows, query_rows)
             for w in widths if w]
    if not found:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    merged = found[0]
    for other in found[1:]:
        merged = merged.unionByName(other)
    return merged


def _top_k_of_width(queries: DataFrame, data: DataFrame, width: int, k: int, pivots: int,
                    block_rows: int, query_rows: int) -> DataFrame:
    chosen = bounded_sample(data, pivots, "id").select("vector").collect()
    centres = np.unique(np.array([r.vector for r in chosen]).reshape(-1, width), axis=0)
    if not len(centres):
        centres = np.zeros((1, width))
    square = (centres**2).sum(axis=1)

    def assign(batches):
        for batch in batches:
            x = matrix(batch.column("vector"), width)
            far = np.maximum(square - 2 * x @ centres.T + (x**2).sum(axis=1)[:, None], 0)
            cell = far.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell, pa.int32()), pa.array(np.sqrt(far.min(axis=1)))],
                names=["id", "vector", "cell", "distance"])

    placed = cut_lineage(data.mapInArrow(
        assign, "id long, vector array<double>, cell int, distance double"))

    # Summaries: per cell its size, radius and the k + 1 smallest distances (one may be the query).
    nearest = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    counted = placed.groupBy("cell").agg(F.count("*").alias("rows"),
                                         F.max("distance").alias("radius"))
    close = (placed.select("cell", "distance", nearest.alias("place")).where(F.col("place") <= k + 1)
             .groupBy("cell").agg(F.collect_list("distance").alias("close")))
    cells = counted.join(close, "cell").collect()
    number = np.array([c.cell for c in cells], int)
    radius = np.array([c.radius for c in cells])
    blocks = np.array([-(-c.rows // block_rows) for c in cells], int)
    owner = np.repeat(np.arange(len(cells)), [len(c.close) for c in cells])
    close_by = np.array([d for c in cells for d in c.close])

    def route(batches):
        for batch in batches:
            q = matrix(batch.column("vector"), width)
            length = np.linalg.norm(q, axis=1)[:, None]
            centre = q @ centres[number].T
            slack = 1e-6 * (1 + length * (radius.max() + np.sqrt(square.max())))  # for rounding
            low = centre[:, owner] - length * close_by
            least = np.sort(low, axis=1)[:, -(k + 1)][:, None] if low.shape[1] > k else -np.inf
            row, cell = np.nonzero(centre + length * radius + slack >= least - slack)
            row, cell = np.repeat(row, blocks[cell]), np.repeat(cell, blocks[cell])
            first = np.flatnonzero(np.diff(row * len(cells) + cell, prepend=-1))
            block = np.arange(len(row)) - np.repeat(first, np.diff([*first, len(row)]))
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(number[cell], pa.int32()), pa.array(block, pa.int32())],
                names=["id", "vector", "cell", "block"])

    def solve(key, asked: pa.Table, held: pa.Table) -> pa.Table:
        q_ids, ids = asked["id"].to_numpy(), held["id"].to_numpy()
        out = []
        if len(q_ids) and len(ids):
            q = matrix(asked["vector"].combine_chunks(), width)
            data = matrix(held["vector"].combine_chunks(), width)
            step = max(1, SCORES_AT_ONCE // len(ids))
            for at in range(0, len(q), step):
                for q_id, row in zip(q_ids[at:at + step], exact_products(q[at:at + step], data)):
                    other = ids != q_id
                    best = best_of(row[other], ids[other], k)
                    out.append((np.full(len(best), q_id), ids[other][best], row[other][best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    # Members of a cell are dealt over its blocks, so that no cell is too large for a task.
    sizes = F.create_map(*[F.lit(int(x)) for c, b in zip(number, blocks) for x in (c, b)]) \
        if len(cells) else F.create_map(F.lit(0), F.lit(1))
    members = placed.select("id", "vector", "cell",
                            F.pmod(F.xxhash64("id"), sizes[F.col("cell")]).cast("int").alias("block"))
    parts = max(1, -(-queries.count() // query_rows))
    members = members.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    asked = (queries.mapInArrow(route, "id long, vector array<double>, cell int, block int")
             .withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")))
    together = ["cell", "block", "part"]
    found = (asked.groupBy(*together).cogroup(members.groupBy(*together))
             .applyInArrow(solve, "query_id long, id long, score long"))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")
