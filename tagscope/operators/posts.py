"""Tag operators: tagged and unblocked posts, tag counts, top tags and post selection.

A post's tags are its hashTags lowercased with null elements dropped, in order and
with repeats. A post is *kept* when it has a tag and none of its tags is on the
blocklist; a blocked post's other tags are never counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import materialize
from ..functions.ranking import rank_desc, top_k_with_ties
from ..functions.sets import flag_rows_with_any
from ..functions.tags import tag_list
from ..sources.lookups import blocklist_tags


def with_tags(posts: DataFrame, out: str = "tags") -> DataFrame:
    """Add the normalized tag list of each post."""
    return posts.withColumn(out, tag_list("hashTags"))


def tagged_posts(posts: DataFrame) -> DataFrame:
    """Posts with at least one tag (adds ``tags``)."""
    return with_tags(posts).where(F.size("tags") > 0)


def flag_blocked(posts_with_tags: DataFrame, blocked: DataFrame, out: str = "blocked") -> DataFrame:
    """Add ``out``: does any of the post's tags equal a blocklist entry exactly."""
    return flag_rows_with_any(posts_with_tags, "tags", blocklist_tags(blocked), "hashtag", out)


def kept_posts(posts: DataFrame, blocked: DataFrame) -> DataFrame:
    """Tagged posts none of whose tags is blocked; adds ``tags``. Repeated rows stay."""
    return (flag_blocked(tagged_posts(posts), blocked, "__blocked")
            .where(~F.col("__blocked")).drop("__blocked"))


def tag_occurrences(posts_with_tags: DataFrame, *cols: str) -> DataFrame:
    """One row per tag occurrence, as ``hashtag`` plus the requested post columns."""
    return posts_with_tags.select(*cols, F.explode("tags").alias("hashtag"))


def count_tags(kept: DataFrame) -> DataFrame:
    """Occurrences per tag (partial aggregation before the shuffle)."""
    return tag_occurrences(kept).groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))


def hashtag_counts(posts: DataFrame, blocked: DataFrame) -> DataFrame:
    """Every tag of kept posts with its count and competition rank."""
    counts = materialize(count_tags(kept_posts(posts, blocked)))
    return rank_desc(counts, "n").select("hashtag", "n", "rank")


def top_tags(counts: DataFrame, k: int = 40) -> DataFrame:
    """Tags whose count is at least the k-th largest, ties kept, with rank."""
    return top_k_with_ties(counts, "n", k).select("hashtag", "n", "rank")


def select_posts(kept: DataFrame, top: DataFrame) -> DataFrame:
    """Kept posts carrying at least one top tag, each row once and unchanged (keeps ``tags``)."""
    return (flag_rows_with_any(kept, "tags", top, "hashtag", "__top")
            .where(F.col("__top")).drop("__top"))


def blocked_posts(posts: DataFrame, blocked: DataFrame) -> DataFrame:
    """Posts removed by the blocklist, one row per post id, with the blocked tags they carry."""
    entries = blocklist_tags(blocked)
    flagged = flag_blocked(with_tags(posts), blocked, "__blocked").where(F.col("__blocked"))
    occ = (flagged.select("post_id", "name", F.posexplode("tags").alias("pos", "hashtag"))
           .join(F.broadcast(entries) if _small(entries) else entries, "hashtag", "left_semi"))
    firsts = occ.groupBy("post_id", "hashtag").agg(F.min("pos").alias("pos"))
    matched = (firsts.groupBy("post_id")
               .agg(F.sort_array(F.collect_list(F.struct("pos", "hashtag"))).alias("m"))
               .select("post_id", F.col("m.hashtag").alias("matched")))
    # Copies of a post can differ: all of them count, but only the blocked ones name the author.
    n_rows = posts.groupBy("post_id").agg(F.count(F.lit(1)).alias("n_rows"))
    names = flagged.groupBy("post_id").agg(F.min("name").alias("name"))
    return matched.join(names, "post_id").join(n_rows, "post_id").select("post_id", "name", "n_rows", "matched")


def _small(df: DataFrame, limit: int = 1_000_000) -> bool:
    return df.limit(limit + 1).count() <= limit


def blocklist_hit_counts(posts: DataFrame, blocked: DataFrame) -> DataFrame:
    """Posts and tag occurrences each blocklist entry matches, zero for unused entries.

    Each row's distinct tags are exploded together with that tag's number of
    occurrences in the row, matched to the blocklist by an equi-join, and summed
    per entry; no row identity is needed.
    """
    entries = blocklist_tags(blocked)
    per_row = (with_tags(posts)
               .select("tags", F.explode(F.array_distinct("tags")).alias("hashtag"))
               .select("hashtag", F.size(F.filter("tags", lambda x: x == F.col("hashtag"))).alias("k"))
               .join(F.broadcast(entries) if _small(entries) else entries, "hashtag", "left_semi"))
    hits = per_row.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n_posts"), F.sum("k").alias("n_occurrences"))
    return (entries.join(hits, "hashtag", "left")
            .select("hashtag", F.coalesce("n_posts", F.lit(0)).cast("long").alias("n_posts"),
                    F.coalesce("n_occurrences", F.lit(0)).cast("long").alias("n_occurrences")))
