"""Human sentiment labels: consensus per post and a text classifier trained on them."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, SQLTransformer, StringIndexer, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import TOKEN_PATTERN
from ..session import checkpoint_root

LABELS = ["negative", "neutral", "positive"]


def consensus_labels(labels: DataFrame) -> DataFrame:
    """Per post: non-null label count, the most frequent label (null on a tie) and its share."""
    counts = (labels.where(F.col("label").isNotNull())
              .groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy("post_id")
    ranked = (counts.withColumn("n_labels", F.sum("c").over(w))
              .withColumn("top", F.max("c").over(w))
              .withColumn("n_top", F.count_if(F.col("c") == F.col("top")).over(w)))
    return (ranked.where(F.col("c") == F.col("top"))
            .groupBy("post_id").agg(F.first("n_labels").alias("n_labels"), F.first("top").alias("top"),
                                    F.first("n_top").alias("n_top"), F.min("label").alias("label"))
            .select("post_id", F.col("n_labels").cast("long").alias("n_labels"),
                    F.when(F.col("n_top") == 1, F.col("label")).alias("label"),
                    (F.col("top") / F.col("n_labels")).alias("agreement")))


def post_texts(posts: DataFrame) -> DataFrame:
    """One text per distinct post id (any of its rows stands for it; null as empty)."""
    return posts.groupBy("post_id").agg(F.min(F.coalesce("message", F.lit(""))).alias("text"))


def held_out(post_id: str = "post_id"):
    """Posts kept out of training: post_id divisible by 5."""
    return F.pmod(F.col(post_id), F.lit(5)) == 0


def _features(selection: tuple[str, float]) -> Pipeline:
    lower = SQLTransformer(statement="SELECT *, lower(text) AS text_lc FROM __THIS__")
    tok = RegexTokenizer(inputCol="text_lc", outputCol="words", pattern=TOKEN_PATTERN, gaps=False, toLowercase=False)
    counts = CountVectorizer(inputCol="words", outputCol="counts", minDF=2.0, binary=True)
    idx = StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc", handleInvalid="keep")
    mode, threshold = selection
    select = (UnivariateFeatureSelector(featuresCol="counts", outputCol="features", labelCol="y", selectionMode=mode)
              .setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(threshold))
    return Pipeline(stages=[lower, tok, counts, idx, select])


def train_sentiment(posts: DataFrame, labels: DataFrame, p_value: float = 0.001,
                    fallback_words: int = 20) -> PipelineModel:
    """Fit the classifier on consensus labels of posts outside the held-out set.

    Features are word presence, restricted to the words tied to the label by a
    chi-square test at ``p_value``: messages mix a few sentiment-bearing words
    with a large random vocabulary, and keeping only significant words stops the
    model from fitting that noise; how many are kept adapts to how many posts are
    labelled. With too few labels for any word to be significant, the
    ``fallback_words`` highest-scoring words are used. Each class is weighted
    inversely to its frequency in a multinomial logistic regression.
    """
    checkpoint_root(posts.sparkSession)
    target = consensus_labels(labels).where(F.col("label").isNotNull() & ~held_out()).select("post_id", "label").checkpoint()
    # Only labelled posts are grouped, once for all steps of the fit.
    train = target.join(post_texts(posts.join(target, "post_id", "left_semi")), "post_id").checkpoint()
    freq = train.groupBy("label").agg(F.count(F.lit(1)).alias("c"))
    total = train.count()
    n_classes = freq.count()
    train = train.join(F.broadcast(freq), "label").withColumn("w", F.lit(total) / (F.lit(n_classes) * F.col("c")))
    features = _features(("fpr", p_value)).fit(train)
    if len(features.stages[-1].selectedFeatures) == 0:
        features = _features(("numTopFeatures", fallback_words)).fit(train)
    lr = LogisticRegression(featuresCol="features", labelCol="y", weightCol="w", family="multinomial",
                            regParam=0.01, maxIter=100)
    model = lr.fit(features.transform(train))
    return PipelineModel(stages=[*features.stages, model])


def predict_sentiment(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Label and confidence (top class probability) for every distinct post id."""
    indexer = [s for s in model.stages if hasattr(s, "labels")][0]
    names = F.array(*[F.lit(x) for x in indexer.labels])
    scored = model.transform(post_texts(posts).withColumn("label", F.lit(None).cast("string")))
    prob = vector_to_array("probability")
    return scored.select("post_id", F.element_at(names, F.col("prediction").cast("int") + 1).alias("label"),
                         F.array_max(prob).alias("confidence"))
