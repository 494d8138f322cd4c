"""An R-tree of whole-number vectors, packed by sorting, for searches by inner product."""

from __future__ import annotations

import heapq

import numpy as np

from coinsleuth.llm.top_k import best_of, exact_products

FANOUT = 16


def widest(vectors: np.ndarray) -> list[int]:
    """The two coordinates that spread the vectors most (one coordinate counts twice)."""
    return np.argsort(-vectors.std(axis=0), kind="stable")[[0, min(1, vectors.shape[1] - 1)]].tolist()


def tile_order(vectors: np.ndarray, leaf: int) -> np.ndarray:
    """Sort-tile-recursive order: slabs by one coordinate, each sorted by another."""
    across, along = widest(vectors)
    slab = leaf * max(1, round((len(vectors) / leaf)**0.5))
    order = np.argsort(vectors[:, across], kind="stable")
    number = np.arange(len(order)) // slab
    return order[np.lexsort((vectors[order, along], number))]


def product_bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest inner product that each query may have with a vector of each box.

    Each coordinate adds an interval of its own. The bounds leave room for rounding.
    """
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    room = 1e-12 * (np.abs(queries) @ np.maximum(np.abs(low), np.abs(high)).T)
    return up @ low.T + down @ high.T - room, up @ high.T + down @ low.T + room


class BoxTree:
    """Vectors in leaves of ``leaf`` rows, and the bounding boxes of leaves, of their parents, and so on."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = 256):
        order = tile_order(vectors, leaf)
        self.ids, self.labels, self.vectors, self.leaf = ids[order], labels[order], vectors[order], leaf
        starts = np.arange(0, len(order), leaf)
        low, high = np.minimum.reduceat(self.vectors, starts), np.maximum.reduceat(self.vectors, starts)
        lows, highs, self.levels = [low], [high], [0]
        while len(low) > FANOUT:
            starts = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append(self.levels[-1] + len(lows[-1]))
            lows.append(low)
            highs.append(high)
        self.sizes = [len(x) for x in lows]
        self.low, self.high = np.concatenate(lows), np.concatenate(highs)

    def search(self, queries: np.ndarray, ids: np.ndarray, labels: np.ndarray, least: np.ndarray,
               most: np.ndarray, same: bool, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of each query's ``k`` best vectors with a score from ``least`` to ``most``.

        With ``same`` only vectors of the query's label count, else only those of other labels.
        """
        bottom, top = product_bounds(queries, self.low, self.high)
        return [self._best_first(*one, same, k)
                for one in zip(queries, ids, labels, least, most, bottom, top)]

    def _best_first(self, query, own_id, label, least, most, bottom, top, same, k):
        ids, scores, worst = np.empty(0, np.int64), np.empty(0, np.int64), least
        level = len(self.levels) - 1
        queue = [(-top[self.levels[level] + i], level, i) for i in range(self.sizes[level])]
        heapq.heapify(queue)
        while queue:
            reach, level, i = heapq.heappop(queue)
            if -reach < worst:
                break
            if bottom[self.levels[level] + i] > most:
                continue
            if level:
                first = self.levels[level - 1]
                for child in range(i * FANOUT, min((i + 1) * FANOUT, self.sizes[level - 1])):
                    if top[first + child] >= worst and bottom[first + child] <= most:
                        heapq.heappush(queue, (-top[first + child], level - 1, child))
                continue
            rows = slice(i * self.leaf, (i + 1) * self.leaf)
            found = exact_products(query[None], self.vectors[rows])[0]
            fits = ((found >= worst) & (found <= most) & ((self.labels[rows] == label) == same)
                    & (self.ids[rows] != own_id))
            if fits.any():
                ids, scores = np.append(ids, self.ids[rows][fits]), np.append(scores, found[fits])
                best = best_of(scores, ids, k)
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    worst = max(least, scores[-1])
        return ids, scores
