"""Time-based tag statistics over UTC post time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import hour_start, post_time


def with_post_time(posts: DataFrame, out: str = "post_time") -> DataFrame:
    return posts.withColumn(out, post_time("timestamp"))


def daily_tag_counts(kept: DataFrame) -> DataFrame:
    """Occurrences per (UTC day, tag); rows without a post time are left out."""
    occ = (with_post_time(kept).where(F.col("post_time").isNotNull())
           .select(F.to_date("post_time").alias("day"), F.explode("tags").alias("hashtag")))
    return occ.groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("n"))


def hourly_tag_windows(kept: DataFrame) -> DataFrame:
    """Occurrences per (UTC hour window, tag)."""
    occ = (with_post_time(kept).where(F.col("post_time").isNotNull())
           .select(hour_start("post_time").alias("window_start"), F.explode("tags").alias("hashtag")))
    return occ.groupBy("window_start", "hashtag").agg(F.count(F.lit(1)).alias("n"))


def rising_tags(daily: DataFrame, min_n: int = 10, factor: int = 2) -> DataFrame:
    """Days where a tag had at least ``min_n`` mentions and at least ``factor`` times the day before.

    The previous day's count comes from an equi-join on (tag, day - 1), which
    partitions by tag like the daily counts themselves.
    """
    prev = daily.select("hashtag", F.date_add("day", 1).alias("day"), F.col("n").alias("prev_n"))
    j = daily.join(prev, ["hashtag", "day"], "left").withColumn("prev_n", F.coalesce("prev_n", F.lit(0)).cast("long"))
    return (j.where((F.col("n") >= min_n) & (F.col("n") >= factor * F.col("prev_n")))
            .select("day", "hashtag", "n", "prev_n"))


def tag_first_seen(kept: DataFrame) -> DataFrame:
    """Occurrences and first and last post time of every tag."""
    occ = with_post_time(kept).select("post_time", F.explode("tags").alias("hashtag"))
    return occ.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"),
                                      F.min("post_time").alias("first_seen"),
                                      F.max("post_time").alias("last_seen"))
