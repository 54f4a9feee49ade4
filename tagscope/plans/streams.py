"""Streaming queries over the table folders, each run until all landed files are processed.

Progress, running state and results stay in one folder for each query and data folder, so
a later run reads only files that have landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..streaming import jobs
from .context import Tables


def streaming_post_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed posts ingested from the dump-line files as a stream."""
    t = Tables(spark, root)
    return jobs.ingest_stream(spark, root, "post_lines.parquet", t.state("streaming_post_ingest"))


def streaming_trending_tags(spark: SparkSession, root: str) -> DataFrame:
    """Current top 40 tags with ties from running counts over the posts stream."""
    t = Tables(spark, root)
    return jobs.trending_stream(spark, root, "posts.parquet", t.blocked_tags,
                                t.state("streaming_trending_tags"))


def streaming_location_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running counts of ingested posts per location over the dump-line stream."""
    t = Tables(spark, root)
    return jobs.location_stream(spark, root, "post_lines.parquet", t.state_codes,
                                t.state("streaming_location_counts"))


def streaming_report_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Report upserted from the scorer-output stream, newest run winning."""
    t = Tables(spark, root)
    return jobs.report_stream(spark, root, "score_lines.parquet", t.state("streaming_report_upsert"))
