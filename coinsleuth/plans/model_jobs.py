"""Behavioural models: address risk, transaction anomalies and report categories.

Features are built with DataFrame aggregates (one row per address or transaction)
and the models are Spark ML estimators, so training and scoring are distributed.
Reports provide labels only; features never come from them.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinsleuth.functions.addresses import report_entries, reported_addresses
from coinsleuth.functions.common import epoch_seconds
from coinsleuth.functions.ledger import valid_lines
from coinsleuth.operators.documents import inputs, one_per_hash, outputs
from coinsleuth.session import cut_lineage
from coinsleuth.sources.files import read_table

log = logging.getLogger(__name__)

HOLDOUT_PERCENT = 30
SEED = 7


def in_holdout(key: str) -> F.Column:
    """A fixed pseudo-random 30% of keys, stable across runs and partitionings."""
    return F.abs(F.xxhash64(F.col(key), F.lit(SEED))) % 100 < HOLDOUT_PERCENT


def ledger_features(lines: DataFrame) -> DataFrame:
    v = valid_lines(lines)
    amt = F.col("amount").cast("double")
    return v.groupBy("address").agg(
        F.count(F.lit(1)).cast("double").alias("l_moves"),
        F.count(F.when(amt > 0, 1)).cast("double").alias("l_receipts"),
        F.count(F.when(amt < 0, 1)).cast("double").alias("l_sends"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0.0)).alias("l_received"),
        F.coalesce(F.sum(F.when(amt < 0, -amt)), F.lit(0.0)).alias("l_sent"),
        F.count_distinct(F.to_date("ts")).cast("double").alias("l_days"),
        ((epoch_seconds(F.max("ts")) - epoch_seconds(F.min("ts"))) / 86400.0).alias("l_span"),
        F.avg(F.abs(amt)).alias("l_mean_amount"),
        F.count_distinct(F.hour("ts")).cast("double").alias("l_hours"))


def document_features(docs: DataFrame) -> DataFrame:
    """Per address: transactions and value on each side, payer and fan statistics."""
    d = docs.withColumn("n_in", F.size("inputs")).withColumn("n_out", F.size("out"))
    o = outputs(d, extra=["n_in", "n_out"]).where(F.col("addr").isNotNull())
    i = inputs(d, extra=["n_in", "n_out"]).where(F.col("addr").isNotNull())
    recv = o.groupBy("addr").agg(
        F.count_distinct("hash").cast("double").alias("t_in_txs"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("t_received"),
        F.avg("n_in").alias("t_avg_payer_inputs"),
        F.avg("n_out").alias("t_avg_fan_out_received"),
        F.count(F.when(F.col("value") % 100000 == 0, 1)).cast("double").alias("t_round_in"))
    spend = i.groupBy("addr").agg(
        F.count_distinct("hash").cast("double").alias("t_out_txs"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("double").alias("t_spent"),
        F.avg("n_out").alias("t_avg_spend_outputs"))
    # Distinct payers per address from per-transaction sketches of input addresses,
    # so no (payer, payee) pairs are materialised.
    sketches = i.groupBy("hash").agg(F.hll_sketch_agg("addr", 12).alias("sk"))
    payers = (o.select("hash", "addr").distinct().join(sketches, "hash")
              .groupBy("addr").agg(F.hll_sketch_estimate(F.hll_union_agg("sk"))
                                   .cast("double").alias("t_payers")))
    return (recv.join(spend, "addr", "full").join(payers, "addr", "left")
            .withColumnRenamed("addr", "address"))


FEATURES = ["l_moves", "l_receipts", "l_sends", "l_received", "l_sent", "l_days", "l_span",
            "l_mean_amount", "l_hours", "t_in_txs", "t_received", "t_avg_payer_inputs",
            "t_avg_fan_out_received", "t_round_in", "t_out_txs", "t_spent",
            "t_avg_spend_outputs", "t_payers"]


def address_features(spark: SparkSession, data_dir: str, everyone: DataFrame | None = None) -> DataFrame:
    """Features of each address of ``everyone``, else of the ledger; zeros where nothing is known."""
    lines = read_table(spark, data_dir, "ledger_lines")
    docs = one_per_hash(read_table(spark, data_dir, "tx_documents"), ["inputs", "out"])
    everyone = lines.select("address").distinct() if everyone is None else everyone
    f = (everyone.join(ledger_features(lines), "address", "left")
         .join(document_features(docs), "address", "left"))
    return f.fillna(0.0, subset=FEATURES)


def train_risk_model(labelled: DataFrame):
    """Fit a gradient-boosted tree on the training part, weighting the rare positives."""
    train = labelled.where(~F.col("in_holdout"))
    pos = train.where(F.col("label") == 1).count()
    neg = max(train.count() - pos, 1)
    weight = F.when(F.col("label") == 1, F.lit(neg / max(pos, 1))).otherwise(F.lit(1.0))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", weightCol="w", maxDepth=4,
                      maxIter=25, seed=SEED)])
    return pipe.fit(train.withColumn("w", weight))


def address_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scam likelihood of every ledger address, trained on reported addresses.

    30% of addresses are held out; the hold-out area under the ROC curve is logged.
    """
    rep = reported_addresses(read_table(spark, data_dir, "abuse_reports")).withColumn(
        "label", F.lit(1.0))
    data = (address_features(spark, data_dir).join(rep, "address", "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0)))
            .withColumn("in_holdout", in_holdout("address")))
    data = data.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else data
    model = train_risk_model(data)
    scored = model.transform(data).withColumn(
        "score", vector_to_array("probability")[1])
    held = scored.where(F.col("in_holdout"))
    if held.where(F.col("label") == 1).limit(1).count() and \
            held.where(F.col("label") == 0).limit(1).count():
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score",
                                            metricName="areaUnderROC").evaluate(held)
        log.warning("address_risk_classifier hold-out AUC = %.4f", auc)
    return scored.select("address", F.col("score").cast("double").alias("score"), "in_holdout")


ANOMALY_FEATURES = ["log_in", "log_out", "log_value", "log_fee_rate", "log_size",
                    "hour_rarity"]


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsupervised anomaly score in [0, 1) per transaction from z-scores of its shape.

    Each feature is scaled by its standard deviation, which stays above zero as long as
    any transaction differs; the score maps the summed absolute z-scores through x / (1 + x).
    Timing counts by how few transactions fall in the same hour of the day.
    """
    d = one_per_hash(read_table(spark, data_dir, "tx_documents"), ["inputs", "out", "fee", "size", "time"])
    d = d.withColumn("hour", F.coalesce(F.floor(F.pmod("time", F.lit(86400)) / 3600), F.lit(-1)))
    hours = d.groupBy("hour").agg((-F.log(F.count("*"))).alias("hour_rarity"))
    value = F.aggregate("out", F.lit(0.0), lambda a, o: a + F.coalesce(o.getField("value"),
                                                                       F.lit(0)).cast("double"))
    f = d.join(F.broadcast(hours), "hour").select(  # 25 hours at most
        "hash", "hour_rarity",
        F.log1p(F.coalesce(F.size("inputs"), F.lit(0))).alias("log_in"),
        F.log1p(F.coalesce(F.size("out"), F.lit(0))).alias("log_out"),
        F.log1p(value).alias("log_value"),
        F.log1p(F.coalesce(F.try_divide(F.col("fee").cast("double"), F.col("size")),
                           F.lit(0.0))).alias("log_fee_rate"),
        F.log1p(F.coalesce(F.col("size"), F.lit(0)).cast("double")).alias("log_size"))
    stats = f.agg(*[F.struct(F.avg(c), F.stddev(c)).alias(c) for c in ANOMALY_FEATURES]).first()
    z = None
    for c in ANOMALY_FEATURES:
        mean, spread = stats[c]
        term = F.abs(F.col(c) - F.lit(mean or 0.0)) / F.lit(spread or 1.0)
        z = term if z is None else z + term
    return f.select("hash", (z / (F.lit(1.0) + z)).alias("score"))


def scam_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a report's normalised scam category from its addresses' behaviour.

    Features of a report are the means of its reported addresses' features, which are zeros
    for an address in neither the ledger nor the transaction documents. A random
    forest is trained on 70% of reports; returns each report's predicted category,
    the known category and whether it was held out.
    """
    entries = report_entries(read_table(spark, data_dir, "abuse_reports")).where(
        F.col("id").isNotNull() & F.col("scamCategory").isNotNull())
    cat = (entries.groupBy("id").agg(F.min(F.upper(F.trim("scamCategory"))).alias("category")))
    feats = address_features(spark, data_dir, entries.select("address").distinct())
    per_report = (entries.select("id", "address").distinct().join(feats, "address")
                  .groupBy("id").agg(*[F.avg(c).alias(c) for c in FEATURES]))
    # Training passes over its rows many times; without this, each pass would build all features again.
    data = cut_lineage(per_report.join(cat, "id").withColumn("in_holdout", in_holdout("id")))
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep")
    pipe = Pipeline(stages=[indexer, VectorAssembler(inputCols=FEATURES, outputCol="features"),
                            RandomForestClassifier(labelCol="label", featuresCol="features",
                                                   numTrees=50, maxDepth=5, seed=SEED)])
    model = pipe.fit(data.where(~F.col("in_holdout")))
    labels = model.stages[0].labels
    pred = model.transform(data)
    names = F.array(*[F.lit(x) for x in labels])
    return pred.select("id", F.element_at(names, F.col("prediction").cast("int") + 1)
                       .alias("predicted_category"), "category", "in_holdout",
                       F.array_max(vector_to_array("probability")).alias("confidence"))
