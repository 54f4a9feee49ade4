"""Shaping, sanitizing and upserting the keyed report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import sanitize
from ..sources.storage import latest_snapshot, write_snapshot


def serving_text(report: DataFrame) -> DataFrame:
    """The serving table's six text columns from typed report rows.

    Numbers become text that reads back as the same double; emotion and sentiment
    become JSON object text.
    """
    return report.select(
        "hashtag", "location",
        F.col("obscenity_overall").cast("string").alias("obscenityoverall"),
        F.col("obscenity_pure").cast("string").alias("obscenitypure"),
        F.to_json("emotion").alias("emotion"),
        F.to_json(F.struct(F.col("sentiment.label").alias("label"),
                           F.col("sentiment.score").alias("score"))).alias("sentiment"),
    )


def serving_text_from_scores(scores: DataFrame) -> DataFrame:
    """The six text columns from imported score rows (flat columns)."""
    return scores.select(
        "hashtag", "location",
        F.col("obscenity_overall").cast("string").alias("obscenityoverall"),
        F.col("obscenity_pure").cast("string").alias("obscenitypure"),
        F.to_json(F.coalesce("emotion", F.create_map().cast("map<string,double>"))).alias("emotion"),
        F.to_json(F.struct(F.col("sentiment_label").alias("label"),
                           F.col("sentiment_score").alias("score"))).alias("sentiment"),
    )


def sanitize_keys(scores: DataFrame) -> DataFrame:
    """Strip hashtag and location to ASCII letters, digits, spaces and dots."""
    return (scores.withColumn("raw_hashtag", F.col("hashtag"))
            .withColumn("raw_location", F.col("location"))
            .withColumn("hashtag", sanitize("hashtag"))
            .withColumn("location", sanitize("location")))


def latest_per_key(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (compared left to right).

    Uses one aggregation with map-side partial merging, so a key repeated across
    many runs never gathers its rows in one place.
    """
    payload = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(*keys).agg(best.alias("__best")).select(*keys, *[F.col(f"__best.{c}").alias(c) for c in payload])


def _key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def replace_by_key(existing: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``existing`` whose key has no update, plus all ``updates``."""
    upd_keys = updates.select(*keys).distinct()
    kept = existing.join(upd_keys, _key_match(existing, upd_keys, keys), "left_anti")
    return kept.unionByName(updates.select(*existing.columns))


def upsert_snapshot(spark: SparkSession, table: str, updates: DataFrame, keys: list[str],
                    base: DataFrame | None = None) -> str:
    """Write the next version of ``table``: the latest version upserted with ``updates``.

    ``base`` seeds the table when it has no version yet. Applying the same updates
    again yields the same rows. The new version never overwrites the one read.
    """
    current = latest_snapshot(spark, table)
    existing = spark.read.parquet(current) if current else base
    merged = updates if existing is None else replace_by_key(existing, updates, keys)
    return write_snapshot(merged, table)


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    current = latest_snapshot(spark, table)
    return spark.read.parquet(current) if current else None
