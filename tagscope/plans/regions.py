"""Regional trends, distinctive tags and inferred places, and how far lexicon sentiment agrees with people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import materialize
from ..functions.ranking import top_k_per_group
from ..functions.stats import log_likelihood_ratio
from ..functions.times import post_time
from ..operators.geo import NOT_ENOUGH, resolve_location
from ..operators.labels import consensus_labels
from ..operators.scoring import sentiment_by
from ..sources.storage import staged
from . import core
from .context import Tables
from .tag_stats import tag_counts_by_location


def location_trend_report(spark: SparkSession, root: str) -> DataFrame:
    """Mentions and sentiment of the top tags per location and UTC day, written as a table for dashboards."""
    t = Tables(spark, root)

    def build() -> DataFrame:
        dated = core.mention_rows(t, extra=("timestamp",)).withColumn("day", F.to_date(post_time("timestamp")))
        scored = sentiment_by(dated.where("day is not null"), ["location", "day", "hashtag"], "message", t.lexicon)
        return scored.withColumnRenamed("n_rows", "n_mentions")

    return staged(spark, f"{t.folder('location_trend_report', core.SCORED, k=core.TOP_K)}/report", build)


def distinctive_tags_per_location(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k tags that set each location apart, by the log-likelihood ratio of their counts; ties kept."""
    return distinctive_tags(materialize(tag_counts_by_location(spark, root)), k)


def distinctive_tags(counts: DataFrame, k: int = 10) -> DataFrame:
    """``distinctive_tags_per_location`` from the counts ``location, hashtag, n``."""
    number = lambda total: F.sum("n").cast("double").alias(total)  # products of counts pass 64 bits
    rows = (counts.join(counts.groupBy("hashtag").agg(number("t")), "hashtag")
            .join(counts.groupBy("location").agg(number("l")), "location")
            .withColumn("all", counts.agg(number("all")).scalar()).withColumn("expected", F.col("t") * F.col("l") / F.col("all"))
            .where("n > expected"))
    score = log_likelihood_ratio(F.col("n"), F.col("t"), F.col("l"), F.col("all"))
    return top_k_per_group(rows.withColumn("score", score), ["location"], "score", k).select("location", "hashtag", "n", "expected", "score", "rank")


def inferred_post_locations(spark: SparkSession, root: str) -> DataFrame:
    """Every post with its location; without a usable place, the one that most of its author's posts carry."""
    t = Tables(spark, root)
    rows = resolve_location(t.posts.select("post_id", "name", "full_name"), t.state_codes)
    places = rows.where(F.col("location") != NOT_ENOUGH).groupBy("name", "location").agg(F.count(F.lit(1)).alias("n"))
    homes = (places.groupBy("name").agg(F.sum("n").alias("known"), F.max(F.struct("n", "location")).alias("top"))
             .where("2 * top.n > known").select("name", F.col("top.location").alias("home")))
    inferred = (F.col("location") == NOT_ENOUGH) & F.col("home").isNotNull()
    return rows.join(homes, "name", "left").select(
        "post_id", "name", F.when(inferred, F.col("home")).otherwise(F.col("location")).alias("location"), inferred.alias("inferred"))


def lexicon_sentiment_check(spark: SparkSession, root: str) -> DataFrame:
    """Posts by their human and their lexicon label, with the share within each human label."""
    t = Tables(spark, root)
    human = consensus_labels(t.sentiment_labels).where("label is not null").select("post_id", F.col("label").alias("human_label"))
    messages = t.posts.select("post_id", "message").join(human, "post_id")
    scored = sentiment_by(messages, ["post_id", "human_label"], "message", t.lexicon)
    pairs = scored.groupBy("human_label", F.col("label").alias("lexicon_label")).agg(F.count(F.lit(1)).alias("n_posts"))
    return pairs.withColumn("share", F.col("n_posts") / F.sum("n_posts").over(Window.partitionBy("human_label")))
