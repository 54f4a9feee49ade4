"""Mentions of top tags and the per-(hashtag, location) documents built from them, in parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.sets import bounded_values
from ..functions.tags import tags_in
from ..functions.text import one_line

#: Mentions in one part of a document, at most.
PART_MENTIONS = 20_000


def mentions(posts_with_tags: DataFrame, top: DataFrame | None = None,
             extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per tag occurrence (only top tags when ``top`` is given).

    Columns: post_id, hashtag, location, message (on one line, null as empty),
    plus ``extra``. The input must already carry ``tags`` and ``location``.
    A tag twice in a post gives two rows; repeated posts rows repeat their rows.
    """
    cols = ["post_id", "location", *extra, one_line("message").alias("message")]
    if top is None:
        return posts_with_tags.select(*cols, F.explode("tags").alias("hashtag"))
    values = bounded_values(top, "hashtag")
    if values is not None:
        return posts_with_tags.select(*cols, F.explode(tags_in("tags", values)).alias("hashtag"))
    exploded = posts_with_tags.select(*cols, F.explode("tags").alias("hashtag"))
    return exploded.join(top.select("hashtag"), "hashtag", "left_semi")


def document_parts(mention_rows: DataFrame, order: tuple[str, ...] = ("post_id", "message"),
                   keys: tuple[str, ...] = ("hashtag", "location"), part_mentions: int = PART_MENTIONS) -> DataFrame:
    """Each key's document, its messages each followed by a line feed in ``order``, cut into numbered parts.

    Mentions are range-partitioned by key and order, so a very large group is spread over
    many tasks, and each part holds ``part_mentions`` at most. Returns the keys, ``part`` (rising
    along the document, not gapless)``, n_messages, document``.
    """
    place = [*keys, *order]
    rows = (mention_rows.repartitionByRange(*place).sortWithinPartitions(*place)
            .select(*keys, "message", F.monotonically_increasing_id().alias("__at")))
    text = F.expr("listagg(concat(message, '\\n'), '') WITHIN GROUP (ORDER BY __at)")
    return (rows.groupBy(*keys, F.floor(F.col("__at") / part_mentions).alias("part"))
            .agg(F.count(F.lit(1)).alias("n_messages"), text.alias("document")))


def whole_documents(parts: DataFrame, keys: tuple[str, ...] = ("hashtag", "location")) -> DataFrame:
    """One document per key from its parts. Only for readers who need it as a single value: that ends at 2 GB."""
    text = F.expr("listagg(document, '') WITHIN GROUP (ORDER BY part)")
    return parts.groupBy(*keys).agg(F.sum("n_messages").alias("n_messages"), text.alias("document"))
