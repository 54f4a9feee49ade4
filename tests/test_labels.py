"""Consensus labels and the sentiment classifier's held-out quality."""

from pyspark.sql import functions as F

from tagscope.operators import labels as L
from tagscope.plans import labels as plans


def test_consensus_ties_and_nulls(spark):
    rows = [(1, "positive", "a"), (1, "positive", "b"), (1, "negative", "c"),
            (2, "positive", "a"), (2, "negative", "b"),
            (3, None, "a"), (4, None, "a"), (4, "neutral", "b")]
    df = spark.createDataFrame(rows, "post_id long, label string, annotator string")
    got = {r.post_id: (r.n_labels, r.label, round(r.agreement, 6)) for r in L.consensus_labels(df).collect()}
    assert got == {1: (3, "positive", round(2 / 3, 6)), 2: (2, None, 0.5), 4: (1, "neutral", 1.0)}


def test_classifier_held_out_accuracy(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    pred = plans.sentiment_classifier(spark, root)
    cons = plans.consensus_labels(spark, root).where(F.col("label").isNotNull() & L.held_out())
    j = cons.join(pred.withColumnRenamed("label", "pred"), "post_id")
    hit = (F.col("label") == F.col("pred")).cast("double")
    assert j.agg(F.avg(hit)).first()[0] >= 0.8
    for r in j.groupBy("label").agg(F.avg(hit).alias("recall")).collect():
        assert r.recall >= 0.5, r.label
    assert pred.count() == spark.read.parquet(f"{root}/posts.parquet").select("post_id").distinct().count()
    assert pred.where((F.col("confidence") < 0) | (F.col("confidence") > 1)).count() == 0
