"""Finding texts that differ by a few characters, without comparing all pairs.

A text cut into one more piece than there may be edits keeps at least one piece whole, moved by no
more characters than there are edits. So only texts that share a piece at nearly the same place are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def piece_start(number: Column, length: Column, pieces: int) -> Column:
    return F.floor(number * length / pieces).cast("int")


def close_spellings(entries: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """(entry, word, distance): all pairs at most ``edits`` insertions, deletions or replacements apart.

    ``entries`` (entry) and ``known`` (word) hold distinct texts; case doesn't matter.
    """
    pieces, numbers = edits + 1, F.sequence(F.lit(0), F.lit(edits))
    length, number = F.col("length"), F.col("number")
    start = piece_start(number, length, pieces)
    size = piece_start(number + 1, length, pieces) - start
    cut = (known.withColumn("length", F.char_length(F.lower("word")))
           .withColumn("number", F.explode(numbers))
           .select("word", "length", "number", F.substring(F.lower("word"), start + 1, size).alias("piece")))
    own = F.char_length(F.lower("entry"))
    around = F.sequence(F.lit(-edits), F.lit(edits))
    sought = (entries.withColumn("length", F.explode(F.transform(around, lambda d: own + d)))
              .where("length >= 0").withColumn("number", F.explode(numbers))
              .withColumn("place", F.explode(F.transform(around, lambda d: start + d)))
              .where((F.col("place") >= 0) & (F.col("place") + size <= own))
              .select("entry", "length", "number",
                      F.substring(F.lower("entry"), F.col("place") + 1, size).alias("piece")).distinct())
    pairs = cut.join(sought, ["length", "number", "piece"]).select("entry", "word").distinct()
    return (pairs.withColumn("distance", F.levenshtein(F.lower("entry"), F.lower("word"), edits))
            .where("distance >= 0"))
