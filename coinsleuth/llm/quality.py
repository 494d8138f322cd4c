"""A quality classifier on word vectors made by random indexing.

Every word has a fixed random index vector. Its context vector is the sum of the index
vectors of its neighbours over the whole corpus. A document is pooled into the mean and
the spread of its words' context vectors, which a two-layer network scores. A
temperature fitted on rows kept from training makes the scores probabilities.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinsleuth.llm.columns import with_python_columns
from coinsleuth.llm.shingles import word_hashes
from coinsleuth.llm.training_rows import bounded_sample

SLOTS, WIDTH, REACH, BLOCK = 1 << 13, 32, 2, 1 << 9
WORDS_AT_ONCE = 1 << 19


def word_slots(text: str | None) -> np.ndarray:
    """The table row of each word as written; words share ``SLOTS`` rows by their hash."""
    return (word_hashes((text or "").encode()) % np.uint64(SLOTS)).astype(np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Per row, the two places of its index vector that are not zero, and their signs."""
    random = np.random.Generator(np.random.PCG64(7))
    return random.integers(0, WIDTH, (SLOTS + 1, 2)), random.choice([-1.0, 1.0], (SLOTS + 1, 2))


def add_contexts(table: np.ndarray, texts: list[np.ndarray]) -> None:
    """Add each word's neighbours, up to ``REACH`` away in the same text, to its context vector."""
    places, signs = index_vectors()
    signs[SLOTS] = 0  # the gap between texts
    gap = np.full(REACH, SLOTS)
    words = np.concatenate([part for t in texts for part in (t, gap)])
    for away in range(1, REACH + 1):
        for word, near in ((words[away:], words[:-away]), (words[:-away], words[away:])):
            for k in range(2):
                table += np.bincount(word * WIDTH + places[near, k], signs[near, k],
                                     (SLOTS + 1) * WIDTH)


def context_vectors(df: DataFrame, text: str = "text") -> np.ndarray:
    """Context vectors from all rows of ``df``, scaled to length one; a table of fixed size."""
    def count(batches):
        table, waiting, size = np.zeros((SLOTS + 1) * WIDTH), [], 0
        for batch in batches:
            for value in batch.column(0):
                waiting.append(word_slots(value.as_py()))
                size += len(waiting[-1]) + REACH
                if size >= WORDS_AT_ONCE:
                    add_contexts(table, waiting)
                    waiting, size = [], 0
        if waiting:
            add_contexts(table, waiting)
        blocks = table[:SLOTS * WIDTH].reshape(-1, BLOCK * WIDTH)
        yield pa.RecordBatch.from_pydict({"block": list(range(len(blocks))),
                                          "sums": [b.tobytes() for b in blocks]})

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(part)
        yield pa.RecordBatch.from_pydict({"block": pa.array(sums, pa.int64()), "sums": pa.array(
            [s.tobytes() for s in sums.values()], pa.binary())})

    kind = "block long, sums binary"
    table = np.zeros((SLOTS // BLOCK, BLOCK * WIDTH))
    for row in df.select(text).mapInArrow(count, kind).repartition("block").mapInArrow(add, kind).collect():
        table[row.block] = np.frombuffer(row.sums)
    table = table.reshape(SLOTS, WIDTH)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(np.float32)


def pooled(vectors: np.ndarray, text: str | None) -> np.ndarray:
    """Mean and spread of a whole text's word vectors, and of the steps between neighbours."""
    slots = word_slots(text)
    if not len(slots):
        return np.zeros(3 * WIDTH, np.float32)
    rows = vectors[slots]
    steps = np.abs(np.diff(rows, axis=0)).mean(axis=0) if len(rows) > 1 else np.zeros(WIDTH)
    return np.concatenate([rows.mean(axis=0), rows.std(axis=0), steps]).astype(np.float32)


class QualityModel:
    """Word vectors and a network with one hidden layer."""

    def __init__(self, vectors: np.ndarray, x: np.ndarray, y: np.ndarray, hidden: int = 32,
                 epochs: int = 40):
        """Fit on pooled texts ``x`` with labels ``y``; a fifth of them sets the temperature."""
        self.vectors, self.temperature = vectors, 1.0
        random = np.random.Generator(np.random.PCG64(1))
        self.mean, self.scale = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (0, 1)
        shapes = [(3 * WIDTH, hidden), (hidden,), (hidden,), ()]
        self.weights = [random.normal(0, s[0] ** -0.5, s) if s and i != 1 else np.zeros(s)
                        for i, s in enumerate(shapes)]
        order = random.permutation(len(x))
        kept, used = order[:len(x) // 5], order[len(x) // 5:]
        first = [np.zeros(s) for s in shapes]
        second = [np.zeros(s) for s in shapes]
        step = 0
        for _ in range(epochs):
            random.shuffle(used)
            for i in range(0, len(used), 128):
                step += 1
                slopes = self.slopes(x[used[i:i + 128]], y[used[i:i + 128]])
                for k, slope in enumerate(slopes):
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope**2
                    self.weights[k] = self.weights[k] - 0.003 * (first[k] / (1 - 0.9**step)) / (
                        np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
        if len(kept):
            logits = self.logits(x[kept])[1]
            self.temperature = min(np.geomspace(0.25, 8, 60), key=lambda t: np.logaddexp(
                0, np.where(y[kept] == 1, -1, 1) * logits / t).mean())

    def logits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inner = np.maximum((x - self.mean) / self.scale @ self.weights[0] + self.weights[1], 0)
        return inner, inner @ self.weights[2] + self.weights[3]

    def slopes(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, with a small pull of the weights to zero."""
        inner, logit = self.logits(x)
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) / len(y)
        back = np.outer(error, self.weights[2]) * (inner > 0)
        return [((x - self.mean) / self.scale).T @ back + 1e-4 * self.weights[0], back.sum(axis=0),
                inner.T @ error + 1e-4 * self.weights[2], error.sum()]

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """The probability of label 1 for each text."""
        if not texts:
            return np.empty(0)
        logit = self.logits(np.stack([pooled(self.vectors, t) for t in texts]))[1]
        return 1 / (1 + np.exp(-np.clip(logit / self.temperature, -30, 30)))


def train_quality_model(df: DataFrame, labels: DataFrame, text: str = "text",
                        sample_rows: int = 20_000) -> QualityModel:
    """Word vectors from all of ``df``; a network from about ``sample_rows`` of ``labels``.

    ``labels`` holds doc_id and label (0 or 1); rows without a label are left out.
    """
    vectors = context_vectors(df, text)
    chosen = bounded_sample(labels.select("doc_id", "label").where("label IN (0, 1)"), sample_rows)
    rows = df.select("doc_id", text).join(F.broadcast(chosen), "doc_id")

    def pool(batches):
        for batch in batches:
            found = [pooled(vectors, t).tobytes() for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_pydict({"x": found, "y": batch.column("label").cast("double")})

    got = rows.mapInArrow(pool, "x binary, y double").collect()
    x = np.array([np.frombuffer(r.x, np.float32) for r in got]).reshape(len(got), 3 * WIDTH)
    return QualityModel(vectors, x, np.array([r.y for r in got]))


def score_quality(df: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``df`` plus ``quality_score``: the probability of good quality for each whole text.

    Null and empty texts get the score of a text without words. A column of this name is
    replaced.
    """
    def make():
        return lambda texts: [pa.array(model.predict(texts), pa.float64())]

    return with_python_columns(df, text, [T.StructField("quality_score", T.DoubleType())], make)
