"""Column expressions over the hashtag array of a post."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_list(col: str | Column = "hashTags") -> Column:
    """Lowercased tags of a post: null elements dropped, order and repeats kept.

    A null or missing array gives an empty list, so callers never see null here.
    """
    arr = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.transform(F.array_compact(arr), lambda t: F.lower(t)),
                      F.array().cast("array<string>"))


def tags_in(tags: str | Column, values: list[str]) -> Column:
    """The elements of ``tags`` that are in ``values``, order and repeats kept."""
    t = F.col(tags) if isinstance(tags, str) else tags
    if not values:
        return F.array().cast("array<string>")
    return F.filter(t, lambda x: x.isin(values))
