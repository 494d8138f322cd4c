"""Operators that read texts one by one. All texts and credentials are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from coinsleuth.llm.bpe import encode_texts, load_tokenizer
from coinsleuth.llm.chat_format import conversation_digests, format_conversations, read_conversations
from coinsleuth.llm.language_id import identify_languages, train_language_model
from coinsleuth.llm.quality import score_quality, train_quality_model
from coinsleuth.llm.secret_scan import REDACTED, Scanner, find_secrets
from coinsleuth.llm.training_rows import held_out

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", "  \n", "ΑΣ ΣΑΣ it's I'LL a\x1cb c\x85d", "é É <|endoftext|>x<|startoftext|> y <|END",
       "日本語 123 ４５", "İstanbul ǅ ß ﬁ 😀😀", "x" * 3000, "\x00a", "ab " * 2000]


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Odd texts, a null, a repeated row, and columns named like those the operators add."""
    rows = [(i, t, 1, "mine") for i, t in enumerate([*ODD, None, ODD[2]])]
    return spark.createDataFrame(rows, "doc_id long, text string, Token_Ids int, secrets string")


def test_encoding_equals_public_tokenizer(odd_rows):
    public = Tokenizer.from_file(VOCABULARY)
    for row in encode_texts(odd_rows, VOCABULARY, decoded=True).collect():
        ids = public.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded_text == public.decode(ids, skip_special_tokens=False)


def test_every_character_encodes_as_the_public_tokenizer_does():
    public, own = Tokenizer.from_file(VOCABULARY), load_tokenizer(VOCABULARY)
    known = regex.findall(r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(0x110000))))
    for start in range(0, len(known), 64):
        text = " ".join(f"a{c}p {c}" for c in known[start:start + 64])
        found = public.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == found, ascii(text)


def test_encoding_does_not_depend_on_the_cache():
    small, large = load_tokenizer(VOCABULARY), load_tokenizer(VOCABULARY)
    small.cached_words = 2
    text = "one two three two one four five! " * 3
    assert small.encode(text) == large.encode(text)


PATTERNS = [
    re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               re.I | re.A),
    re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")]


def plain_scan(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in pattern.finditer(text):
            length = len(m[2]) if kind == 0 else m.end() - m.start()
            if length >= (6, 20, 24)[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_scan_equals_one_regex_after_another():
    scanner, rng = Scanner(), random.Random(5)
    parts = ["password", "passwd", "secret", "TOKEN", "api_key", "apikey", "'", '"', " ", ":", "=", "abc",
             "abcdef", "é", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "ſecret", "\n", "-", "日", "_"]
    for _ in range(10_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        assert [f for f in scanner.scan(text) if f[1] < 3] == plain_scan(text), text


def test_secrets_of_a_table_and_redaction(spark, odd_rows):
    assert all(r.secrets == [] for r in find_secrets(odd_rows).collect())
    made = spark.createDataFrame([(1, "é token = abcdef1 and ghp_" + "z1" * 18)], "doc_id long, text string")
    row = find_secrets(made, redact=True).first()
    assert [(s.kind, s.start, s.end) for s in row.secrets] == [("assign", 2, 17), ("github", 22, 62)]
    assert row.text == f"é {REDACTED} and {REDACTED}"
    assert find_secrets(made.limit(0)).count() == 0


def test_private_keys_go_with_their_bodies(spark):
    # Not real keys: random letters between the lines that mark a key.
    rng = random.Random(8)
    lines = ["".join(rng.choices("ABCxyz019+/", k=n)) for n in (64, 64, 64, 21)]
    lines[-1] += "=="
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    locked = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123", ""]
    whole = [gap.join([begin, *more, *lines, end]) for gap in ("\n", "\r\n", r"\n", " ", '",\n  "')
             for more in ([], locked)]
    texts = [f"é {key}\nwords after" for key in whole] + [f"é {whole[0]}\n{whole[1]}\nwords after"]
    cut_off = ["\n".join([begin, *more, *lines[:n]]) for more in ([], locked) for n in (1, 3, 4)]
    texts += [f"é {key}\nwords after" for key in cut_off] + [f"é {cut_off[0]}\nAB9"]
    texts += [f"é {begin}\nwords after"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in find_secrets(df, redact=True).orderBy("doc_id").collect()]
    want = [f"é {REDACTED}\nwords after"] * len(texts)
    want[len(whole)] = f"é {REDACTED}\n{REDACTED}\nwords after"
    want[-2] = f"é {REDACTED}"
    assert got == want


def test_conversations_round_trip(spark):
    rows = [(1, 0, "user", "a <|end|> b"), (1, 1, "user", r"<\|more|> <\\|"), (1, 2, "assistant", None),
            (1, 3, "assistant", "ends with <"), (1, 3, "assistant", "ends with <"), (1, None, None, "|x"),
            (None, 0, "assistant", "é"), (2, 0, "system", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in read_conversations(format_conversations(df)).collect()}
    assert [tuple(t) for t in got[1].turns] == [
        ("", "|x"), ("user", "a <|end|> b"), ("user", r"<\|more|> <\\|"), ("assistant", ""),
        ("assistant", "ends with <"), ("assistant", "ends with <")]
    assert got[1].loss_text == "ends with <" * 2
    assert got[1].formatted.count("<|turn|>") == 3  # adjacent turns of a role share a block
    assert (got[None].loss_text, got[2].loss_text) == ("é", "")
    assert conversation_digests(df.limit(0)).count() == 0


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def test_held_out_languages(spark, documents, odd_rows):
    model = train_language_model(documents.where(~held_out()))
    held = identify_languages(documents.where(held_out()), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97
    odd = {r.text: r for r in identify_languages(odd_rows, model).collect()}
    assert all((odd[t].lang_pred, odd[t].lang_score) == ("und", 0.0) for t in (None, "", "  \n"))
    numbers = odd_rows.withColumn("text", F.lit("½ ② Ⅷ 12"))
    assert {r.lang_pred for r in identify_languages(numbers, model).collect()} == {"und"}
    untaught = train_language_model(documents.limit(0))
    assert identify_languages(odd_rows, untaught).select("lang_pred").distinct().count() == 1


def test_a_rare_language_is_learned_and_takes_no_other(spark, documents):
    taught, held = documents.where(~held_out()), documents.where(held_out())
    for rows in (1, 3):
        spanish = taught.where("lang = 'es'").orderBy("doc_id").limit(rows)
        model = train_language_model(taught.where("lang != 'es'").unionByName(spanish), rows_per_language=50)
        found = identify_languages(held, model).collect()
        assert np.mean([r.lang == r.lang_pred for r in found if r.lang != "es"]) > 0.97
        assert np.mean([r.lang == r.lang_pred for r in found if r.lang == "es"]) > 0.9


def test_small_languages_keep_their_words(spark):
    """A made-up large language with many words beside a small one with few."""
    rows = [(i, " ".join(f"{chr(97 + i % 26)}{chr(97 + j)}" * 3 for j in range(26)), "large") for i in range(200)]
    rows += [(1000, "mu ki", "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs, vocabulary=20)
    assert {"mu", "ki"} <= model.rows.keys()


def test_held_out_quality(spark, documents, sf001, odd_rows):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").selectExpr("doc_id", "quality AS label")
    model = train_quality_model(documents, labels.where(~held_out()))
    got = score_quality(documents.join(labels.where(held_out()), "doc_id"), model).collect()
    good, bad = ([r.quality_score for r in got if r.label == k] for k in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert all(0 <= r.quality_score <= 1 for r in score_quality(odd_rows, model).collect())
    untaught = train_quality_model(odd_rows, labels.limit(0))
    assert score_quality(odd_rows, untaught).count() == odd_rows.count()
