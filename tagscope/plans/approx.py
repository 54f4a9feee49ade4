"""Approximate queries: sketches that keep memory bounded at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import materialize
from ..functions.ranking import top_k_with_ties
from ..functions.text import code_points
from ..operators import posts as P
from ..operators import temporal as TM
from ..operators.geo import resolve_location
from ..functions.sets import broadcast_if_small
from .context import Tables

# Sketch sizes: frequent-items map entries, and relative error of distinct counts.
TRACKED_ITEMS = 50_000
DISTINCT_RSD = 0.01
# Distinct counts whose estimate is at most this are recounted exactly.
EXACT_BELOW = 150
QUANTILE_ACCURACY = 10_000


def approx_top_hashtags(spark: SparkSession, root: str, k: int = 40) -> DataFrame:
    """The k most mentioned tags estimated with a frequent-items sketch.

    The sketch (bounded at TRACKED_ITEMS entries per task, merged across tasks)
    proposes 4k candidates; only those are then counted exactly, in one pass with
    an inlined set filter, and the top k with ties are returned.
    """
    t = Tables(spark, root)
    occ = P.tag_occurrences(P.kept_posts(t.posts, t.blocked_tags))
    cand = occ.agg(F.expr(f"approx_top_k(hashtag, {4 * k}, {TRACKED_ITEMS})").alias("top")).first()["top"] or []
    names = sorted({r["item"] for r in cand})
    if not names:
        return spark.createDataFrame([], "hashtag string, n_est bigint")
    counts = materialize(occ.where(F.col("hashtag").isin(names))
                         .groupBy("hashtag").agg(F.count(F.lit(1)).alias("n")))
    return top_k_with_ties(counts, "n", k).select("hashtag", F.col("n").alias("n_est"))


def approx_tag_author_reach(spark: SparkSession, root: str) -> DataFrame:
    """Exact occurrences and estimated distinct authors per tag.

    Mentions are counted first. Only tags with more than EXACT_BELOW of them get a
    HyperLogLog++ sketch, so the many rare tags never carry one; all others, and those
    with a small estimate, have their authors counted exactly.
    """
    t = Tables(spark, root)
    occ = P.tag_occurrences(P.kept_posts(t.posts, t.blocked_tags), "name")
    counts = materialize(occ.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n")))
    frequent = counts.where(F.col("n") > EXACT_BELOW).select("hashtag")
    sketched = (occ.join(broadcast_if_small(frequent), "hashtag", "left_semi")
                .groupBy("hashtag").agg(F.approx_count_distinct("name", DISTINCT_RSD).alias("est")))
    many = materialize(sketched.where(F.col("est") > EXACT_BELOW))
    exact = (occ.where(F.col("name").isNotNull()).join(broadcast_if_small(many), "hashtag", "left_anti")
             .select("hashtag", "name").distinct()
             .groupBy("hashtag").agg(F.count(F.lit(1)).alias("exact")))
    return (counts.join(many, "hashtag", "left").join(exact, "hashtag", "left")
            .select("hashtag", "n", F.greatest(F.coalesce("exact", "est"), F.lit(1)).cast("long").alias("n_authors_est")))


def approx_message_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median, 90th and 99th percentile of message length per location (GK sketch)."""
    t = Tables(spark, root)
    rows = resolve_location(t.posts.select("full_name", "message"), t.state_codes)
    q = F.percentile_approx(code_points("message"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.where(F.col("message").isNotNull()).groupBy("location").agg(
        F.count(F.lit(1)).alias("n_messages"), q.alias("q"))
    return agg.select("location", "n_messages", F.col("q")[0].cast("long").alias("p50"),
                      F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"))


def approx_distinct_tags_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Exact mentions and estimated distinct tags per UTC day."""
    t = Tables(spark, root)
    occ = (TM.with_post_time(P.kept_posts(t.posts, t.blocked_tags)).where(F.col("post_time").isNotNull())
           .select(F.to_date("post_time").alias("day"), F.explode("tags").alias("hashtag")))
    return occ.groupBy("day").agg(F.count(F.lit(1)).alias("n_mentions"),
                                  F.approx_count_distinct("hashtag", DISTINCT_RSD).alias("n_tags_est"))
