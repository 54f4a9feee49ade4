"""Bursts of a tag in one state, and what is shuffled to find them."""

import datetime
import re

import pytest

from tagscope.plans import spread


@pytest.fixture
def tables(spark, scratch):
    # Posts made up for the test: three people (one without a name) at ten, four at eleven, one of them again and again; few at other hours.
    post = lambda day, hour, name, tags=("Fair",), place="Boise, ID": (name, place, f"2026-03-{day:02}T{hour:02}:20:00Z", list(tags))
    posts = [post(2, 10, n) for n in ("ann", "bob", None)] + [post(2, 11, n) for n in ("ann", "bob", "cy", "dee", "dee")] + [post(2, 11, "ann", ["fair", "FAIR"])]
    posts += [post(5, 9, "ann"), post(5, 9, "ann"), post(5, 9, "bob"), post(9, 9, "eve")]
    posts += [post(3, 7, "ann")] * 6 + [post(4, 7, n, place=p) for n in ("ann", "bob", "cy") for p in ("Paris, France", None)] + [post(6, 7, n, ["fair", "spam"]) for n in ("ann", "bob", "cy")]
    spark.createDataFrame(posts, "name string, full_name string, timestamp string, hashTags array<string>").write.parquet(f"{scratch}/posts.parquet")
    spark.createDataFrame([("Texas", "TX"), ("Idaho", "ID")], "name string, code string").write.parquet(f"{scratch}/state_codes.parquet")
    spark.createDataFrame([("spam",)], "hashtag string").write.parquet(f"{scratch}/blocked_tags.parquet")
    return scratch


def test_people_count_once_an_hour_and_quiet_hours_count_as_usual(spark, tables):
    at = lambda hour: datetime.datetime(2026, 3, 2, hour)
    hours = 7 * 24  # from the 2nd at 10 to the 9th at 9
    # Three and four people in the run, and one, two and one in quiet hours.
    assert [tuple(r) for r in spread.local_events(spark, tables).collect()] == [("fair", "Idaho (ID)", at(10), at(11), 5, 10, 11 / hours)]


def test_mentions_of_quiet_hours_are_not_joined(spark, tables):
    plan = spread.local_events(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Filter [^\n]*authors#\d+L >= 3[^\n]*\n[^\n]*LogicalRDD", plan)) == 1
