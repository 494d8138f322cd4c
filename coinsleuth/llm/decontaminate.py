"""Finding benchmark passages in documents, with Spark expressions only.

Windows as long as a benchmark item are laid where a document and the item share a run of
five words; a window that shares none cannot be similar. Each window gets a 64-bit SimHash
of its words. Fingerprints within ``RADIUS`` bits of each other agree in at least one of
``RADIUS + 1`` blocks of bits, so an index of items by block finds every one. The
similarity of the shingles themselves, counted as often as they occur, then decides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
RADIUS = 19
# Items go to all executors in slices of about so many shingles, however large the benchmark.
SHINGLES_AT_ONCE = 1_000_000


def words(text: str) -> Column:
    """Lower-case words between ASCII white space; null texts have none."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"),
                    lambda w: w != "")


def shingle_at(of: Column, place: Column) -> Column:
    return F.xxhash64(F.slice(of, place + 1, SHINGLE))


def shingle_count(of: Column) -> Column:
    """Runs of five words; fewer words make one run, none make none."""
    return F.when(F.size(of) > 0, F.greatest(F.size(of) - SHINGLE + 1, F.lit(1))).otherwise(0)


def places(count: Column, step: int = 1) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        F.array().cast("array<int>"))


def shingles(of: Column) -> Column:
    return F.transform(places(shingle_count(of)), lambda i: shingle_at(of, i))


def fingerprint(of: Column) -> Column:
    """SimHash: bit by bit, the majority among the hashes of the words."""
    hashes = F.transform(of, lambda w: F.xxhash64(w))

    def bit(place: int) -> Column:
        ones = F.size(F.filter(hashes, lambda h: F.getbit(h, F.lit(place)) == 1))
        return F.when(2 * ones > F.size(of), F.lit(1 << place if place < 63 else -(1 << 63))).otherwise(
            F.lit(0)).cast("long")

    return reduce(lambda a, b: a.bitwiseOR(b), [bit(i) for i in range(64)])


def blocks(print_: Column) -> Column:
    """The fingerprint's blocks, each with its number."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(print_, low).bitwiseAND(
        F.lit((1 << high - low) - 1).cast("long")).alias("bits"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))])


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared over all shingles of two lists, each counted as often as it occurs."""
    def times(of: Column, s: Column) -> Column:
        return F.size(F.filter(of, lambda x: x == s))

    shared = F.aggregate(F.array_distinct(a), F.lit(0),
                         lambda total, s: total + F.least(times(a, s), times(b, s)))
    return shared / (F.size(a) + F.size(b) - shared)


def widest_step(counts: list[int], least: float) -> int:
    """How many places of a document may be skipped without missing a similar window.

    A window of m shingles that is similar to an item of n has at most m - least * n
    places that the item lacks; any step that visits more places than that meets one.
    """
    return next((step for step in (4, 3, 2) if all(
        m // step > m - least * n for n in counts for m in range(-int(-least * n // 1), n + 1))), 1)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """Items of ``benchmark`` (item_id, text) found in ``documents`` (doc_id, text).

    Returns one row per document and item with its best window: doc_id, item_id,
    ``similarity`` (``least`` or more), ``first_word`` (from 0) and ``n_words``. Null and empty
    texts match nothing; other columns are ignored. Whole texts are searched.
    """
    items = (benchmark.select("item_id", words("text").alias("item_words"))
             .withColumn("item_shingles", shingles(F.col("item_words")))
             .where(F.size("item_shingles") > 0))
    sizes = items.groupBy(F.size("item_shingles").alias("n")).count().collect()
    slices = max(1, -(-sum(r.n * r["count"] for r in sizes) // SHINGLES_AT_ONCE))
    step = widest_step([r.n for r in sizes], least)
    docs = (documents.select("doc_id", words("text").alias("words"))
            .select("doc_id", "words", F.explode(places(shingle_count(F.col("words")), step)).alias("place"))
            .withColumn("shingle", shingle_at(F.col("words"), F.col("place"))))
    found = [_leaks_of(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == i), least)
             for i in range(slices)]
    best = F.struct("similarity", (-F.col("first_word")).alias("earlier"), "n_words")
    return (reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id")
            .agg(F.max(best).alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.earlier")).alias("first_word"),
                    "best.n_words"))


def _leaks_of(docs: DataFrame, items: DataFrame, least: float) -> DataFrame:
    anchors = items.select(F.size("item_words").alias("length"),
                           F.posexplode("item_shingles").alias("item_place", "shingle")).distinct()
    start = F.col("place") - F.col("item_place")
    windows = (docs.join(F.broadcast(anchors), "shingle")
               .select("doc_id", "length", F.greatest(start, F.lit(0)).alias("first_word"),
                       F.slice("words", F.greatest(start, F.lit(0)) + 1,
                               F.col("length") + F.least(start, F.lit(0))).alias("window"))
               .groupBy("doc_id", "length", "first_word").agg(F.max("window").alias("window"))
               .withColumn("print", fingerprint(F.col("window"))))
    indexed = (items.withColumn("item_print", fingerprint(F.col("item_words")))
               .select("item_id", "item_shingles", "item_print", F.size("item_words").alias("length"),
                       F.explode(blocks(F.col("item_print"))).alias("key")))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    return (windows.withColumn("key", F.explode(blocks(F.col("print"))))
            .join(F.broadcast(indexed), ["length", "key"]).where(near)
            .dropDuplicates(["doc_id", "length", "first_word", "item_id"])
            .select("doc_id", "item_id", "first_word", F.size("window").alias("n_words"),
                    weighted_similarity(shingles(F.col("window")), F.col("item_shingles")).alias("similarity"))
            .where(F.col("similarity") >= least))
