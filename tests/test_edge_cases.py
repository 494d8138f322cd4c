"""Hand-written rows for inputs that are easy to get wrong. All values are made up."""

from pyspark.sql import functions as F

from coinsleuth.functions.amounts import text_to_float
from coinsleuth.functions.ledger import valid_lines
from coinsleuth.operators.graph import chain_walk
from coinsleuth.plans.collection_jobs import json_documents, record_count
from coinsleuth.sources.files import read_address_seeds


def test_only_numbers_become_floats(spark):
    texts = ["1.5", " +2\u00a0", "-3e2", ".5", "1.5d", "2f", "NaN", "Infinity", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(text_to_float("t")).collect()] == [1.5, 2.0, -300.0, 0.5] + [None] * 6


def test_amounts_without_a_sign_are_valid(spark):
    rows = [("a", "t", "2024-01-01 00:00:00", amount) for amount in ("0.5", "-0.5", "+0.5", " +0.25\u00a0", "x", "0 5", None)]
    df = spark.createDataFrame(rows, "address string, transaction string, date string, received_sent string")
    assert sorted(float(r.amount) for r in valid_lines(df).collect()) == [-0.5, 0.25, 0.5, 0.5]


def test_a_cycle_has_no_end(spark):
    links = [(1, 2, 5), (2, 3, 5), (3, None, 5), (8, 9, 1), (9, 8, 1)]
    df = spark.createDataFrame(links, "node long, next long, weight long")
    got = {r.node: (r.last, r.length, r.total) for r in chain_walk(df).collect()}
    assert got == {1: (3, 3, 15), 2: (3, 2, 10), 3: (3, 1, 5)}


def test_records_of_a_page(spark):
    bodies = [("json", "[1, 2]", 2), ("json", '{"a": 1}', 1), ("json", "{broken", 0), ("json", None, 0),
              ("html", None, 0)]
    df = spark.createDataFrame(bodies, "format string, body string, records int")
    assert df.where(record_count(df.format, df.body) != df.records).count() == 0


def test_landed_documents_keep_fields_unknown_to_any_schema(spark):
    bodies = [('{"address": "a",\n "n_tx": 3, "new": {"x": [1]}}',), ('[{"id": "1", "votes": 2}, {"id": "2"}]',),
              ("{broken",), (None,)]
    df = spark.createDataFrame(bodies, "body string")
    assert [r[0] for r in df.select(F.explode(json_documents(df.body))).collect()] == [
        '{"address":"a","n_tx":3,"new":{"x":[1]}}', '{"id":"1","votes":2}', '{"id":"2"}']


def test_seed_files_keep_quotes_and_separators(spark, tmp_path):
    (tmp_path / "seeds.csv").write_text('address\n1abc\n"a;b"\n"say \\"x\\""\n')
    assert [r.address for r in read_address_seeds(spark, str(tmp_path)).collect()] == ["1abc", "a;b", 'say "x"']
