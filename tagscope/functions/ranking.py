"""Ranking with ties: rank is 1 plus the number of rows with a larger value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, value: str, out: str = "rank") -> DataFrame:
    """Global competition rank by ``value`` descending, without a one-task sort of ``df``.

    The ranks are computed on the histogram of distinct values, which is small
    (a count table has at most about sqrt(2 * total) distinct counts), and joined
    back on the value.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("__cnt"))
    before = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(value, (F.coalesce(F.sum("__cnt").over(before), F.lit(0)) + 1).cast("long").alias(out))
    return df.join(ranks, value)


def kth_largest(df: DataFrame, value: str, k: int):
    """Scalar subquery column: the ``k``-th largest ``value`` (the smallest one when fewer rows)."""
    return df.select(value).orderBy(F.desc(value)).limit(k).agg(F.min(value)).scalar()


def top_k_with_ties(df: DataFrame, value: str, k: int, out: str = "rank") -> DataFrame:
    """Rows whose ``value`` is at least the ``k``-th largest, with their rank.

    The cutoff comes from a per-partition top-k merged on one task (bounded by k
    rows per partition), then every row at or above it is kept, ties included.
    The survivors, k rows plus ties at the cutoff, are ranked by one window, so
    the input is computed once.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    kept = df.where(F.col(value) >= kth_largest(df, value, k))
    return kept.withColumn(out, F.rank().over(Window.orderBy(F.desc(value))).cast("long"))


def top_k_per_group(df: DataFrame, group: list[str], value: str, k: int, out: str = "rank") -> DataFrame:
    """Per-group competition rank by ``value`` descending, keeping rank <= k (ties kept)."""
    w = Window.partitionBy(*group).orderBy(F.desc(value))
    return df.withColumn(out, F.rank().over(w).cast("long")).where(F.col(out) <= k)
