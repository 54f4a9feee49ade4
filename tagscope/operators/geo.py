"""Resolving a post's place name to a US state label or a fallback label.

The place is split on commas and the first two parts, p0 and p1, are stripped of
white space (tabs too); later parts are ignored and matching is case-sensitive.
The first rule that applies wins:

1. null or no comma: ``Not enough information``
2. p1 has two characters and is a state code: ``Name (CODE)``
3. p1 has two characters otherwise: ``Non-USA``
4. p0 is a state name: ``Name (CODE)``
5. anything else: ``Non-USA``

The heuristic's false positives are kept on purpose: ``Perth, WA`` resolves to
Washington and ``Brooklyn, New York`` to ``Non-USA``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sets import BROADCAST_ROWS
from ..sources.lookups import state_labels

NOT_ENOUGH = "Not enough information"
NON_USA = "Non-USA"

_EDGE_SPACE = r"^\s+|\s+$"


def _part(place: Column, i: int) -> Column:
    return F.regexp_replace(F.get(F.split(place, ","), i), _EDGE_SPACE, "")


def resolve_location(df: DataFrame, states: DataFrame, place: str = "full_name",
                     out: str = "location") -> DataFrame:
    """Add ``out`` to every row of ``df``; row count is preserved.

    The state dimension is joined twice (by code, by name) as a broadcast hash join
    when its size is proven small, so the posts side is never shuffled.
    """
    labels = state_labels(states)
    small = labels.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    by_code = side(labels.dropDuplicates(["code"])
                   .select(F.col("code").alias("__code"), F.col("label").alias("__code_label")))
    by_name = side(labels.dropDuplicates(["name"])
                   .select(F.col("name").alias("__name"), F.col("label").alias("__name_label")))
    pl = F.col(place)
    staged = df.withColumn("__p0", _part(pl, 0)).withColumn("__p1", _part(pl, 1))
    joined = (staged
              .join(by_code, F.col("__p1") == F.col("__code"), "left")
              .join(by_name, F.col("__p0") == F.col("__name"), "left"))
    label = (F.when(pl.isNull() | (F.instr(pl, ",") == 0), F.lit(NOT_ENOUGH))
              .when(F.length("__p1") == 2, F.coalesce(F.col("__code_label"), F.lit(NON_USA)))
              .otherwise(F.coalesce(F.col("__name_label"), F.lit(NON_USA))))
    return joined.withColumn(out, label).drop("__p0", "__p1", "__code", "__code_label", "__name", "__name_label")


def post_locations(posts: DataFrame, states: DataFrame) -> DataFrame:
    """One row per posts row: post_id, full_name and the resolved location."""
    return resolve_location(posts.select("post_id", "full_name"), states)


def location_kind(location: str | Column = "location") -> Column:
    """``state`` for a state label, otherwise the fallback label itself."""
    loc = F.col(location) if isinstance(location, str) else location
    return F.when(loc.isin(NON_USA, NOT_ENOUGH), loc).otherwise(F.lit("state"))
