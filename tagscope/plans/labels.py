"""Queries over the human sentiment labels."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ..operators import labels as L
from ..sources.storage import is_complete, staged
from .context import Tables


def consensus_labels(spark: SparkSession, root: str) -> DataFrame:
    """One consensus label and agreement share per labelled post."""
    return L.consensus_labels(Tables(spark, root).sentiment_labels)


def sentiment_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train on labelled posts outside the held-out fifth, save the model, predict every post."""
    t = Tables(spark, root)
    folder = t.folder("sentiment_classifier", ["posts", "sentiment_labels"])
    model_path = f"{folder}/model"
    if is_complete(spark, f"{folder}/model_saved"):
        model = PipelineModel.load(model_path)
    else:
        model = L.train_sentiment(t.posts, t.sentiment_labels)
        model.write().overwrite().save(model_path)
        spark.createDataFrame([], "done boolean").write.mode("overwrite").parquet(f"{folder}/model_saved")
    return staged(spark, f"{folder}/predictions", lambda: L.predict_sentiment(model, t.posts))
