"""Small lookup sets, used only behind a check of their size.

A lookup such as the blocklist or the top-tag list is tiny next to the posts.
When it is at most ``limit`` values, its values are shipped to the tasks as a
hashed IN-set and matching happens inside the scan, with no join or shuffle.
Beyond the limit, callers take the join-based path instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in distinct values, that is inlined into the tasks.
INLINE_LIMIT = 20_000

# Largest dimension table, in rows, that is broadcast to every executor.
BROADCAST_ROWS = 1_000_000


def bounded_values(df: DataFrame, col: str, limit: int = INLINE_LIMIT) -> list | None:
    """Distinct non-null values of ``col`` if there are at most ``limit``, else None."""
    rows = df.select(col).where(F.col(col).isNotNull()).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted(r[0] for r in rows)


def frequent_values(df: DataFrame, col: str, above: int, limit: int = INLINE_LIMIT) -> list:
    """Values of ``col`` in more than ``above`` rows, for spreading their rows over more tasks.

    Of more than ``limit`` such values, the most frequent ones are returned; any other then has less than
    one in ``limit`` of the rows.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > above)
    return [r[0] for r in counts.orderBy(F.desc("n")).limit(limit).collect()]


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only when the table is proven to hold at most ``limit`` rows.

    Larger tables get no hint; adaptive execution still switches a join to a
    broadcast at run time when the shuffled side turns out small.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def flag_rows_with_any(df: DataFrame, array_col: str, lookup: DataFrame, lookup_col: str,
                       out: str, limit: int = INLINE_LIMIT) -> DataFrame:
    """Add boolean ``out``: does some element of ``array_col`` occur in ``lookup``?

    Small lookups are inlined as a hashed set. For a large lookup, each distinct list is
    judged once by an equi-join on its elements, and rows find their verdict by their list.
    Only lists are shuffled and stored for that; the rows move once at most.
    """
    values = bounded_values(lookup, lookup_col, limit)
    if values is not None:
        if not values:
            return df.withColumn(out, F.lit(False))
        return df.withColumn(out, F.coalesce(F.exists(array_col, lambda x: x.isin(values)), F.lit(False)))
    keys = lookup.select(F.col(lookup_col).alias("__element")).where(F.col("__element").isNotNull()).distinct()
    lists = df.select(F.col(array_col).alias("__list")).where(F.size("__list") > 0).distinct()
    hits = (lists.select("__list", F.explode(F.array_distinct("__list")).alias("__element"))
            .join(keys, "__element", "left_semi").select("__list").distinct().withColumn(out, F.lit(True)))
    # Lists are null-free here (see tag_list), so equality finds every one of them.
    return (df.join(hits, F.col(array_col) == F.col("__list"), "left").drop("__list")
            .withColumn(out, F.coalesce(out, F.lit(False))))
