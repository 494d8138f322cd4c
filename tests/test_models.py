"""Behavioural models: score ranges, coverage and the laws their results must obey."""

from pyspark.sql import functions as F

from coinsleuth.plans import model_jobs, transaction_jobs
from coinsleuth.sources.files import read_table


def test_anomaly_scores_rank_fans_higher(spark, sf001):
    scores = model_jobs.transaction_anomaly_scores(spark, sf001)
    shape = transaction_jobs.docs(spark, sf001, ["inputs", "out"]).select(
        "hash", ((F.size("inputs") >= 20) | (F.size("out") >= 20)).alias("fan"))
    means = {r.fan: r.m for r in scores.join(shape, "hash").groupBy("fan")
             .agg(F.avg("score").alias("m")).collect()}
    assert means[True] > means[False]
    lo, hi = scores.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= lo and hi <= 1.0
    assert scores.count() == shape.count()


def test_risk_scores_cover_every_ledger_address(spark, sf001):
    scores = model_jobs.address_risk_classifier(spark, sf001)
    ledger = read_table(spark, sf001, "ledger_lines").select("address").distinct()
    assert scores.count() == ledger.count()
    assert scores.join(ledger, "address", "left_anti").count() == 0
    lo, hi = scores.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= lo and hi <= 1.0
    share = scores.agg(F.avg(F.col("in_holdout").cast("double"))).first()[0]
    assert 0.2 < share < 0.4


def test_category_predictions_are_known_categories(spark, sf001):
    pred = model_jobs.scam_category_classifier(spark, sf001)
    known = {r.category for r in pred.select("category").distinct().collect()}
    assert {r.predicted_category for r in pred.collect()} <= known
    assert not pred.inputFiles()  # features are built once, not in each pass of the training


def test_addresses_outside_the_ledger_have_features(spark, sf001, monkeypatch):
    """One paid address is taken out of the ledger."""
    paid = (transaction_jobs.docs(spark, sf001, ["out"])
            .select(F.explode("out.addr").alias("address")).agg(F.min("address")).first()[0])

    def read(session, folder, name):
        table = read_table(session, folder, name)
        return table.where(F.col("address") != paid) if name == "ledger_lines" else table

    monkeypatch.setattr(model_jobs, "read_table", read)
    asked = spark.createDataFrame([(paid,), ("seen nowhere",)], "address string")
    got = {r.address: r for r in model_jobs.address_features(spark, sf001, asked).collect()}
    assert got[paid].t_in_txs > 0 and got[paid].l_moves == 0
    assert all(got["seen nowhere"][c] == 0 for c in model_jobs.FEATURES)


def test_every_report_with_an_address_gets_a_category(spark, sf001, monkeypatch):
    """One report is added whose address no other table has."""
    def read(session, folder, name):
        table = read_table(session, folder, name)
        if name != "abuse_reports":
            return table
        made_up = F.transform("addresses", lambda a: a.withField("address", F.lit("seen nowhere"))
                              .withField("chain", F.lit("BTC")))
        one = table.where("id IS NOT NULL AND scamCategory IS NOT NULL AND size(addresses) > 0").limit(1)
        return table.unionByName(one.withColumn("id", F.lit("made up")).withColumn("addresses", made_up))

    monkeypatch.setattr(model_jobs, "read_table", read)
    got = model_jobs.scam_category_classifier(spark, sf001).where("id = 'made up'").collect()
    assert len(got) == 1 and got[0].predicted_category
