"""Corpus jobs: each takes a session and a data folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinsleuth.llm.bpe import encode_texts
from coinsleuth.llm.decontaminate import benchmark_leaks
from coinsleuth.llm.language_id import identify_languages, train_language_model
from coinsleuth.llm.ngram_join import similar_groups
from coinsleuth.llm.quality import score_quality, train_quality_model
from coinsleuth.llm.repeated_text import remove_repeats
from coinsleuth.llm.secret_scan import ACCESS_KEY, ASSIGNMENT, HEX_KEY, find_secrets
from coinsleuth.llm.sharding import balanced_shards
from coinsleuth.llm.top_k import top_k
from coinsleuth.llm.training_rows import held_out
from coinsleuth.llm.warc import capture_histories, read_archives, write_archives
from coinsleuth.session import run_dir
from coinsleuth.sources.files import read_table

WORD_VOCABULARY = "word_bpe_49k.json"


def tokenizer_path(name: str = WORD_VOCABULARY) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and the decoded text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, tokenizer_path(), decoded=True).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents into eight contiguous shards of nearly equal bytes.

    The order is by text digest, then doc_id: sources mix, and copies of a text lie side by side
    and share a shard, unless together they are larger than the largest document.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("digest"))
    return balanced_shards(docs, "size", ["digest", "doc_id"], 8, group="digest").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts per basic kind, and all spans."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    basic = [r.name for r in (ASSIGNMENT, ACCESS_KEY, HEX_KEY)]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    found = F.filter("secrets", lambda s: s.kind.isin(basic))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")

    return find_secrets(docs).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in basic],
        F.sha2(listed(found), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fifth."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, by a model that saw no label of the held-out fifth."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train_quality_model(docs, labels.where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth embedding, against all others.

    Components are scaled by 1024 and rounded down, so scores are whole numbers.
    """
    def sound(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    vectors = (read_table(spark, sf_dir, "embeddings")
               .where(F.forall("embedding", lambda x: F.coalesce(sound(x), F.lit(False))))
               .select(F.col("vec_id").alias("id"), F.transform(
                   "embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double")).alias("vector")))
    return top_k(vectors.where("id % 100 = 0"), vectors).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then list what the archives hold, by URL history.

    Pages carry no capture time; they count as captured one a second, by page_id.
    """
    pages = read_table(spark, sf_dir, "pages").withColumn(
        "captured", F.timestamp_seconds(F.lit(1_700_000_000) + F.coalesce("page_id", F.lit(0))))
    folder = run_dir(spark, "archives")
    write_archives(pages, folder)
    return capture_histories(read_archives(spark, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item that a document repeats, nearly or in full."""
    return benchmark_leaks(read_table(spark, sf_dir, "documents"),
                           read_table(spark, sf_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_groups(read_table(spark, sf_dir, "documents"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once strings of 50 bytes that an earlier one has are cut."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r.end - r.start)
    return remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text")).select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
