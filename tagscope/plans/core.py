"""Queries of the main chain: tag ranking, post selection, documents and the scored report.

Each function takes a session and the folder holding the input tables and
returns a DataFrame. Jobs that persist stages write them under the shared
checkpoint root, in a folder named after their inputs and parameters. The report is
one lasting table for each data folder, which every run upserts into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import materialize
from ..operators import posts as P
from ..operators.documents import document_parts, mentions, whole_documents
from ..operators.geo import post_locations as resolve_post_locations
from ..operators.geo import resolve_location
from ..operators.scoring import prepare_lexicon, ratio, scores_from_sums, sentiment_label, token_sums
from . import pipelines
from .context import Tables

TOP_K = 40
CORPUS = ["posts", "blocked_tags"]
REGIONAL = ["posts", "blocked_tags", "state_codes"]
SCORED = ["posts", "blocked_tags", "state_codes", "lexicon"]


def corpus_stages(t: Tables, k: int = TOP_K) -> tuple[DataFrame, DataFrame]:
    """(top tags, selected posts), written once per input version and k."""
    return pipelines.trending_corpus(t.spark, t.posts, t.blocked_tags, t.folder("trending_corpus", CORPUS, k=k), k)


def document_stage(t: Tables, k: int = TOP_K) -> DataFrame:
    """The stored documents of each (top tag, location), in parts."""
    top, selected = corpus_stages(t, k)
    return pipelines.regional_documents(t.spark, top, selected, t.state_codes,
                                        t.folder("regional_documents", REGIONAL, k=k))


def mention_rows(t: Tables, k: int = TOP_K, extra: tuple[str, ...] = ()) -> DataFrame:
    top, selected = corpus_stages(t, k)
    return pipelines.top_tag_mentions(selected, top, t.state_codes, extra)


def trending_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Top 40 tags with ties, written together with the selected posts."""
    top, _ = corpus_stages(Tables(spark, root))
    return top.select("hashtag", "n")


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every tag of kept posts with its count and rank."""
    t = Tables(spark, root)
    return P.hashtag_counts(t.posts, t.blocked_tags)


def top_hashtags(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """The k most mentioned tags, every tag tied with the k-th included."""
    t = Tables(spark, root)
    return P.top_tags(materialize(P.count_tags(P.kept_posts(t.posts, t.blocked_tags))), k)


def selected_posts(spark: SparkSession, root: str) -> DataFrame:
    """Kept posts carrying a top tag, each posts row once and unchanged."""
    _, selected = corpus_stages(Tables(spark, root))
    return selected


def tag_mentions(spark: SparkSession, root: str) -> DataFrame:
    """One row per top-tag occurrence in a selected post, with location and one-line message."""
    return mention_rows(Tables(spark, root)).select("post_id", "hashtag", "location", "message")


def post_locations(spark: SparkSession, root: str) -> DataFrame:
    """Every posts row with its resolved location."""
    t = Tables(spark, root)
    return resolve_post_locations(t.posts, t.state_codes)


def blocked_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts removed by the blocklist with the blocked tags they carry."""
    t = Tables(spark, root)
    return P.blocked_posts(t.posts, t.blocked_tags)


def blocklist_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts and occurrences matched by each blocklist entry."""
    t = Tables(spark, root)
    return P.blocklist_hit_counts(t.posts, t.blocked_tags)


def regional_documents(spark: SparkSession, root: str) -> DataFrame:
    """One document per (top tag, location), written as a stage."""
    return whole_documents(document_stage(Tables(spark, root)))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents for every (tag, location) of kept posts, not only top tags."""
    t = Tables(spark, root)
    located = resolve_location(P.kept_posts(t.posts, t.blocked_tags), t.state_codes)
    return whole_documents(document_parts(mentions(located)))


def _report_rows(t: Tables, groups: DataFrame) -> DataFrame:
    return pipelines.score_report(groups, t.lexicon)


def regional_report(spark: SparkSession, root: str) -> DataFrame:
    """Score the stored documents and upsert the scores into the report."""
    t = Tables(spark, root)
    docs = document_stage(t)
    rows = _report_rows(t, pipelines.document_messages(docs))
    run_dir = t.folder("regional_report", SCORED, k=TOP_K)
    return pipelines.publish_report(spark, rows, run_dir, t.state("report"))


def tag_location_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole chain: rank, select, document, score from mentions, publish."""
    t = Tables(spark, root)
    document_stage(t)
    rows = _report_rows(t, mention_rows(t))
    run_dir = t.folder("tag_location_report", SCORED, k=TOP_K)
    return pipelines.publish_report(spark, rows, run_dir, t.state("report"))


def _group_sums(t: Tables):
    lex = prepare_lexicon(t.lexicon)
    return token_sums(mention_rows(t), ["hashtag", "location"], "message", lex), lex


def sentiment_scores(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon sentiment score and label per (top tag, location)."""
    sums, _ = _group_sums(Tables(spark, root))
    score = ratio("s_sum", "s_n")
    return sums.select("hashtag", "location", score.alias("score"), sentiment_label(score).alias("label"))


def obscenity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Overall and pure obscenity per (top tag, location)."""
    sums, _ = _group_sums(Tables(spark, root))
    return sums.select("hashtag", "location", "n_tokens", F.col("o_n").alias("n_matched"),
                       ratio("o_sum", "n_tokens").alias("obscenity_overall"),
                       ratio("o_sum", "o_n").alias("obscenity_pure"))


def emotion_scores(spark: SparkSession, root: str) -> DataFrame:
    """Share of each emotion label per (top tag, location)."""
    sums, lex = _group_sums(Tables(spark, root))
    return scores_from_sums(sums, ["hashtag", "location"], lex).select("hashtag", "location", "emotion")
