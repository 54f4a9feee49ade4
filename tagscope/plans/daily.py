"""Dated report runs: each day's folder of raw dumps is scored by itself, and one report keeps the newest scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import materialize
from ..functions.ranking import top_k_per_group
from ..functions.sets import broadcast_if_small
from ..functions.text import one_line
from ..operators.geo import resolve_location
from ..operators.posts import kept_posts, tag_occurrences
from ..operators.report import latest_per_key
from ..operators.scoring import score_groups
from ..sources import dumps as D
from ..sources.lookups import load_blocklist, load_states
from ..sources.storage import write_partitions
from ..sources.tables import scan_lines
from .context import Tables
from .core import TOP_K
from .pipelines import REPORT_KEYS

RUN_KEYS = ["run_date", *REPORT_KEYS]


def score_days(posts: DataFrame, blocked: DataFrame, states: DataFrame, lexicon: DataFrame, k: int = TOP_K) -> DataFrame:
    """Report rows of each ``run_date``, from that day's posts alone: its own top tags, groups and scores.

    All days are scored in one pass. A day's top tags are few, so mentions meet them in the
    task that reads the post.
    """
    kept = kept_posts(posts, blocked)
    counts = materialize(tag_occurrences(kept, "run_date").groupBy("run_date", "hashtag").agg(F.count(F.lit(1)).alias("n")))
    top = materialize(top_k_per_group(counts, ["run_date"], "n", k).select("run_date", "hashtag"))
    mentions = tag_occurrences(resolve_location(kept, states), "run_date", "location", one_line("message").alias("message"))
    return score_groups(mentions.join(broadcast_if_small(top), ["run_date", "hashtag"]), RUN_KEYS, "message", lexicon)


def apply_daily_runs(spark: SparkSession, lines: DataFrame, blocked: DataFrame, states: DataFrame, lexicon: DataFrame,
                     folder: str, k: int = TOP_K) -> DataFrame:
    """Score the dump ``lines`` of one or more days, keep the runs in ``folder``, and return the report over all runs there.

    A line's day is the date in its file's path, ``dumps/DATE/HOUR/``; other files are parsed
    but belong to no run. A day is given with all of its lines and replaces what an
    earlier run stored for it, so the order of days, or a day applied again, changes nothing.
    ``folder/lines`` holds the posts and the rejected lines by day and status.
    """
    parsed = D.parsed_lines(lines).withColumn("run_date", F.to_date(D.dump_hour("dump_file")))
    write_partitions(parsed, f"{folder}/lines", ["run_date", "status"])
    days = [r["day"] for r in lines.select(F.to_date(D.dump_hour("dump_file")).alias("day")).distinct().where("day is not null").collect()]
    stored = spark.read.schema(parsed.schema).parquet(f"{folder}/lines").where(F.col("status") == "valid")
    rows = score_days(stored.where(F.col("run_date").isin(days)), blocked, states, lexicon, k)
    write_partitions(rows, f"{folder}/runs", ["run_date"])
    return daily_report(spark, folder)


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report: each (hashtag, location) with the scores of the latest day that produced it."""
    runs = spark.read.parquet(f"{folder}/runs")
    return latest_per_key(runs, REPORT_KEYS, ["run_date"]).select(
        *REPORT_KEYS, "run_date", "sentiment", "obscenity_overall", "obscenity_pure", "emotion")


def rejected_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the stored days that are no posts, with their file, number and reason."""
    lines = spark.read.parquet(f"{folder}/lines").where(F.col("status") != "valid")
    return lines.select("dump_file", "line_no", "line", F.col("status").alias("reason"))


def daily_dump_reports(spark: SparkSession, root: str) -> DataFrame:
    """Report over the daily runs of all dump lines; it lasts in one folder for each data folder."""
    t = Tables(spark, root)
    return apply_daily_runs(spark, t.post_lines, t.blocked_tags, t.state_codes, t.lexicon, t.state("daily_reports"))


def daily_reports_from_files(spark: SparkSession, dumps: str | list[str], blocklist: str, states: str, lexicon: DataFrame,
                             folder: str, k: int = TOP_K) -> DataFrame:
    """``apply_daily_runs`` on raw text dumps, with the blocklist and the states in CSV files."""
    return apply_daily_runs(spark, scan_lines(spark, dumps), load_blocklist(spark, blocklist), load_states(spark, states),
                            lexicon, folder, k)
