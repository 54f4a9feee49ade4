"""Moves of authors between places, with their posts in one group or spread over days."""

import pytest

from tagscope.functions.sets import frequent_values
from tagscope.plans import spread

# Posts made up for the test: author, place and time; some come twice, or lack a place, a time or a name.
POSTS = [
    ("ann", "Austin, TX", "2026-03-01T10:00:00Z"), ("ann", "Austin, TX", "2026-03-01T10:00:00Z"), ("ann", "Boise, ID", "2026-03-01T12:00:00Z"),
    ("ann", None, "2026-03-01T13:00:00Z"), ("ann", "Austin, TX", None), ("ann", "Boise, ID", "2026-03-01T20:00:00Z"), ("ann", "Austin, TX", "2026-03-02T02:00:00Z"),
    ("ann", "Boise, ID", "2026-03-05T02:00:00Z"), ("ann", "Boise, ID", "2026-03-05T02:00:00Z"),
    ("bob", "Boise, ID", "2026-03-01T10:00:00Z"), ("bob", "Austin, TX", "2026-03-01T10:00:00Z"), ("bob", "Austin, TX", "2026-03-09T10:00:00Z"),
    (None, "Austin, TX", "2026-03-01T10:00:00Z"), (None, "Paris, France", "2026-03-02T11:00:00Z"),
]


@pytest.fixture
def tables(spark, scratch):
    spark.createDataFrame(POSTS, "name string, full_name string, timestamp string").write.parquet(f"{scratch}/posts.parquet")
    spark.createDataFrame([("Texas", "TX"), ("Idaho", "ID")], "name string, code string").write.parquet(f"{scratch}/state_codes.parquet")
    return scratch


@pytest.mark.parametrize("most_posts", [0, 3, 100])
def test_moves_are_the_same_however_authors_are_spread(spark, tables, most_posts):
    texas, idaho = "Texas (TX)", "Idaho (ID)"
    # Bob's two posts of the same moment are in order of their places.
    assert sorted(map(tuple, spread.author_movements(spark, tables, most_posts).collect())) == [
        (idaho, texas, 2, 2, 3.0), (texas, idaho, 2, 1, 37.0), (texas, "Non-USA", 1, 1, 25.0)]


def test_posts_are_read_and_shuffled_once_without_busy_authors(spark, tables):
    plan = spread.author_movements(spark, tables)._jdf.queryExecution().executedPlan().toString()
    # Besides the posts, the states by code and by name are shuffled, and the sums of each pair of places.
    assert plan.count("Exchange hashpartitioning") == 4 and plan.count("posts.parquet") == 1


def test_frequent_values_are_few(spark):
    names = spark.createDataFrame([(x,) for x in ["a"] * 4 + ["b"] * 3 + ["c"] + [None] * 5], "name string")
    assert frequent_values(names, "name", 2) == ["a", "b"] and frequent_values(names, "name", 0, limit=1) == ["a"] and frequent_values(names, "name", 4) == []
