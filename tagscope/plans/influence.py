"""Who gets attention: replies and reposts between authors, and the influence that follows from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import materialize
from .context import Tables

#: Share of an author's influence that passes on along replies and reposts.
DAMPING = 0.85

#: The fixed point is reached when the total grows by less than this share of itself.
TOLERANCE = 1e-12

#: Steps computed between two checkpoints.
STEPS = 4

#: The handle that a repost names at its start.
REPOSTED = r"^\s*RT @([A-Za-z0-9_]+)"


def attention(posts: DataFrame) -> DataFrame:
    """Number of distinct posts by which one author replies to or reposts another: ``src, dst, n``.

    Handles are lowercased. Attention that authors give to themselves doesn't count.
    """
    replied = F.regexp_replace("replied_to", r"^\s+|\s+$", "")
    named = F.array(F.when(replied != "N/A", replied), F.regexp_extract("message", REPOSTED, 1))
    given = (posts.select("post_id", F.lower("name").alias("src"), F.explode(named).alias("dst"))
             .select("post_id", "src", F.lower("dst").alias("dst")).where("dst <> '' and src <> dst").distinct())
    return given.groupBy("src", "dst").agg(F.count("post_id").alias("n"))


def next_values(start: DataFrame, shares: DataFrame, x: DataFrame) -> DataFrame:
    """``start(author, x)`` plus what each author receives from ``x(author, x)`` along ``shares(src, dst, share)``.

    Values are never broadcast: that would bring all of them to the driver in every step.
    """
    passed = shares.join(x.hint("shuffle_hash"), shares.src == x.author).select(F.col("dst").alias("author"), (F.col("x") * F.col("share")).alias("x"))
    return start.union(passed).groupBy("author").agg(F.sum("x").alias("x"))


def influence(authors: DataFrame, links: DataFrame) -> DataFrame:
    """Damped share of attention of each of the distinct ``authors(author)``, given ``links(src, dst, n)``.

    Authors who give no attention spread theirs evenly over all. That only scales everyone's
    value, so it is left to the last step, where values are made to sum to 1. What remains is
    ``x = 1 + DAMPING * (shares of x received)``. Only authors who give attention matter to
    others, so the loop runs over them alone; all others get their value once, at the end.
    Starting from 1, values only grow, and the growth of their total tells when to stop.
    Returns ``author, influence, n_posts, n_authors``.
    """
    given = links.groupBy("src").agg(F.sum("n").alias("given"))
    shares = materialize(links.join(given, "src").select("src", "dst", "n", (DAMPING * F.col("n") / F.col("given")).alias("share")))
    givers = materialize(shares.select(F.col("src").alias("author")).distinct())
    among = materialize(shares.join(givers, shares.dst == givers.author, "left_semi").select("src", "dst", "share"))

    start = givers.withColumn("x", F.lit(1.0))
    x, total = start, None
    while True:
        for _ in range(STEPS):
            x = next_values(start, among, x)
        x = materialize(x)
        before, total = total, x.agg(F.sum("x")).first()[0]
        if total is None or before is not None and total - before <= TOLERANCE * total:
            break

    received = shares.join(x, shares.src == x.author).select(F.col("dst").alias("author"), (F.col("x") * F.col("share")).alias("x"), "n")
    values = materialize(authors.select("author", F.lit(1.0).alias("x"), F.lit(None).cast("long").alias("n")).union(received)
                         .groupBy("author").agg(F.sum("x").alias("x"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_posts"),
                                                F.count("n").alias("n_authors")))
    whole = values.agg(F.sum("x")).first()[0]
    return values.select("author", (F.col("x") / F.lit(whole)).alias("influence"), "n_posts", "n_authors")


def influential_authors(spark: SparkSession, root: str) -> DataFrame:
    """Influence of every author by the replies and reposts of others, those of influential authors counting more."""
    posts = Tables(spark, root).posts
    links = materialize(attention(posts))
    authors = posts.select(F.lower("name").alias("author")).where("author is not null").union(links.select("dst")).distinct()
    return influence(authors, links)
