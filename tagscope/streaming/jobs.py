"""Streaming versions of the ingest, trending, location and report jobs.

Sources are folders of Parquet files read as they land. Running aggregates live
in Structured Streaming's checkpointed state; every micro-batch is written by
``foreachBatch`` into a folder named after its batch id, so a batch replayed
after a restart rewrites the same folder and nothing is lost or doubled. The
final tables depend only on the rows, never on batch sizes or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.ranking import top_k_with_ties
from ..operators.geo import resolve_location
from ..operators.posts import count_tags, kept_posts
from ..operators.report import latest_per_key
from ..sources import dumps as D
from ..sources import scores as S
from .common import (appended_batches, file_stream, previous_snapshot, read_latest_or_empty, run_to_end,
                     upsert_batch, version_for_batch, write_batch_snapshot)

_POSTS_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in
                          [schemas.POST_LINES.fields[0], schemas.POST_LINES.fields[1], *schemas.POST_FIELDS.fields])
_REJECTS_SCHEMA = "dump_file string, line_no bigint, line string, reason string"


def ingest_stream(spark: SparkSession, source: str, pattern: str, out: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Ingest dump-line files as they land into typed posts and rejects; return all posts."""
    lines = file_stream(spark, source, schemas.POST_LINES, pattern, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        posts, rejects = D.split_dump(batch)
        write_batch_snapshot(posts, f"{out}/posts", batch_id)
        write_batch_snapshot(rejects, f"{out}/rejects", batch_id)

    run_to_end(lines.writeStream.foreachBatch(write), f"{out}/_checkpoint")
    return appended_batches(spark, f"{out}/posts", _POSTS_SCHEMA)


def ingested_rejects(spark: SparkSession, out: str) -> DataFrame:
    return appended_batches(spark, f"{out}/rejects", _REJECTS_SCHEMA)


def trending_stream(spark: SparkSession, source: str, pattern: str, blocked: DataFrame, out: str,
                    k: int = 40, files_per_batch: int | None = None) -> DataFrame:
    """Running tag counts over a stream of posts; the top k with ties published per batch.

    Each batch is matched with the blocklist as the batch jobs do it, whatever the list's
    size, and its counts are added to those of the batches before.
    """
    posts = file_stream(spark, source, schemas.POSTS, pattern, files_per_batch)

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = count_tags(kept_posts(batch.select("hashTags"), blocked))
        base = previous_snapshot(spark, f"{out}/counts", batch_id)
        if base is not None:
            counts = counts.unionByName(base).groupBy("hashtag").agg(F.sum("n").alias("n"))
        write_batch_snapshot(counts, f"{out}/counts", batch_id)
        counts = spark.read.parquet(f"{out}/counts/v={version_for_batch(batch_id):08d}")
        write_batch_snapshot(top_k_with_ties(counts, "n", k).select("hashtag", "n", "rank"), f"{out}/top", batch_id)

    run_to_end(posts.writeStream.foreachBatch(publish), f"{out}/_checkpoint")
    return read_latest_or_empty(spark, f"{out}/top", "hashtag string, n bigint, rank bigint")


def location_stream(spark: SparkSession, source: str, pattern: str, states: DataFrame, out: str,
                    files_per_batch: int | None = None) -> DataFrame:
    """Running counts of valid dump lines per resolved location."""
    lines = file_stream(spark, source, schemas.POST_LINES, pattern, files_per_batch)
    valid = D.classify_lines(lines).where(F.col("status") == "valid")
    places = valid.select(F.try_variant_get(F.col("__v"), "$.full_name", "string").alias("full_name"))
    running = resolve_location(places, states).groupBy("location").agg(F.count(F.lit(1)).alias("n_posts"))

    def publish(updated: DataFrame, batch_id: int) -> None:
        upsert_batch(spark, f"{out}/counts", updated, ["location"], batch_id)

    run_to_end(running.writeStream.outputMode("update").foreachBatch(publish), f"{out}/_checkpoint")
    return read_latest_or_empty(spark, f"{out}/counts", "location string, n_posts bigint")


_REPORT_COLS = ["hashtag", "location", "run_id", "score_file", "line_no", "sentiment_label", "sentiment_score",
                "obscenity_overall", "obscenity_pure", "emotion"]


def report_stream(spark: SparkSession, source: str, pattern: str, out: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Upsert scorer output into the report batch by batch; the newest run wins by key.

    The winner is picked by (run_id, score_file, line_no) over the stored row and
    the batch's rows together, so an older run arriving late never replaces a
    newer one, and a replayed batch changes nothing.
    """
    lines = file_stream(spark, source, schemas.SCORE_LINES, pattern, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = S.parse_score_lines(batch)
        write_batch_snapshot(parsed.where("not fits").select("run_id", "score_file", "line_no", "line"),
                             f"{out}/rejects", batch_id)
        rows = parsed.where("fits").select(*_REPORT_COLS)
        base = previous_snapshot(spark, f"{out}/report", batch_id)
        if base is not None:
            rows = base.select(*_REPORT_COLS).unionByName(rows)
        write_batch_snapshot(latest_per_key(rows, ["hashtag", "location"], ["run_id", "score_file", "line_no"]),
                             f"{out}/report", batch_id)

    run_to_end(lines.writeStream.foreachBatch(apply), f"{out}/_checkpoint")
    report = read_latest_or_empty(spark, f"{out}/report", ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.SCORE_ROWS.fields))
    return report.select("hashtag", "location", "run_id", "sentiment_label", "sentiment_score",
                         "obscenity_overall", "obscenity_pure", "emotion")
