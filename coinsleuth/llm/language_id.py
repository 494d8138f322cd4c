"""Language identification by words first, then by ever shorter pieces of words.

The model holds how often each language uses a word and each n-gram of letters. A known
word counts by its own frequencies. An unseen word backs off to its longest n-grams of
which any is known. A language learned from few words gains nothing by that: what it has
not seen is as unlikely as in any other language, and what it has seen counts for less.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinsleuth.llm.columns import with_python_columns
from coinsleuth.llm.training_rows import sample_of_each

LETTERS = r"\p{L}"
WORD = regex.compile(LETTERS + "+")
LONGEST_GRAM = 4
FEW_USES = 1_000  # a language with so many uses in all has its frequencies halved
UNKNOWN = "und"


def grams(word: str, n: int) -> list[str]:
    """The n-grams of a word with its edges marked, each written n:letters."""
    marked = f"<{word}>"
    return [f"{n}:{marked[i:i + n]}" for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Log frequencies per language of words and n-grams."""

    def __init__(self, counts: dict[str, dict[str, int]], cached_words: int = 50_000):
        """``counts``: uses by language of each word and, written n:letters, each n-gram."""
        self.languages = sorted({lang for by in counts.values() for lang in by})
        uses = np.array([[by.get(lang, 0) for lang in self.languages] for by in counts.values()],
                        float).reshape(len(counts), len(self.languages))
        level = np.array([int(key[0]) if key[1:2] == ":" else 0 for key in counts], int)
        self.scores = np.zeros_like(uses)
        for n in range(LONGEST_GRAM + 1):
            rows = level == n
            total = uses[rows].sum(axis=0)
            unseen = 0.5 / (total.max(initial=0) + 1)
            self.scores[rows] = np.log(uses[rows] / (total + FEW_USES) + unseen)
        self.rows = {key: i for i, key in enumerate(counts)}
        self.unseen: dict[str, list[int]] = {}
        self.cached_words = cached_words

    def back_off(self, word: str) -> list[int]:
        """Score rows of the longest n-grams of an unseen word of which any is known."""
        if (known := self.unseen.get(word)) is not None:
            return known
        found: list[int] = []
        for n in range(LONGEST_GRAM, 0, -1):
            if found := [i for g in grams(word, n) if (i := self.rows.get(g)) is not None]:
                break
        if len(self.unseen) >= self.cached_words:
            self.unseen.clear()
        self.unseen[word] = found
        return found

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a whole text and its probability."""
        words = Counter(WORD.findall((text or "").lower()))
        if not words or not self.languages:
            return UNKNOWN, 0.0
        rows: list[int] = []
        weights: list[float] = []
        for word, times in words.items():
            if (i := self.rows.get(word)) is not None:
                rows.append(i)
                weights.append(times)
            elif found := self.back_off(word):
                rows += found
                weights += [times / len(found)] * len(found)
        total = np.array(weights) @ self.scores[np.array(rows, int)]
        # Words of a text depend on each other: their evidence counts by its square root.
        odds = np.exp((total - total.max()) / np.sqrt(words.total()))
        best = int(np.argmax(odds))
        return self.languages[best], float(odds[best] / odds.sum())


def train_language_model(df: DataFrame, text: str = "text", lang: str = "lang",
                         rows_per_language: int = 1_250, vocabulary: int = 30_000) -> LanguageModel:
    """Learn from about ``rows_per_language`` rows of each language, or all it has if fewer.

    The model keeps the ``vocabulary`` most used words and n-grams of each language, so a small
    language loses none to a large one; others back off.
    """
    rows = sample_of_each(df.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
                          .select("doc_id", text, lang), rows_per_language, lang)

    def count(batches):
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for said, spoken in zip(batch.column(text).to_pylist(), batch.column(lang).to_pylist()):
                counts[spoken].update(WORD.findall(said.lower()))
        for spoken, words in counts.items():
            pieces = Counter(words)
            for word, times in words.items():
                for n in range(1, LONGEST_GRAM + 1):
                    for gram in grams(word, n):
                        pieces[gram] += times
            yield pa.RecordBatch.from_pydict({
                "lang": [spoken] * len(pieces), "gram": list(pieces), "uses": list(pieces.values())})

    most_used = Window.partitionBy("lang").orderBy(F.desc("uses"), "gram")
    counted = (rows.mapInArrow(count, "lang string, gram string, uses long")
               .groupBy("gram", "lang").agg(F.sum("uses").alias("uses"))
               .withColumn("place", F.row_number().over(most_used)).groupBy("gram").agg(
                   F.map_from_entries(F.collect_list(F.struct("lang", "uses"))).alias("by"),
                   F.min("place").alias("place"))
               .where(F.col("place") <= vocabulary))
    return LanguageModel({r.gram: r.by for r in counted.collect()})


def identify_languages(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` plus ``lang_pred`` and ``lang_score`` (0 to 1) for each whole text.

    Null texts and texts without letters are ``und`` with score 0; so is everything if the
    model has learned no language. Columns of these names are replaced.
    """
    def make():
        def compute(texts):
            found = [model.predict(t) for t in texts]
            return [pa.array([f[0] for f in found], pa.string()),
                    pa.array([f[1] for f in found], pa.float64())]
        return compute

    return with_python_columns(df, text, [T.StructField("lang_pred", T.StringType()),
                                          T.StructField("lang_score", T.DoubleType())], make)
