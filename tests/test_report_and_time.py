"""Report upserts, time parsing and near-duplicate grouping."""

import datetime as dt
import itertools
import random
import re

import pytest
from tagscope.functions.times import post_time
from tagscope.operators.report import latest_per_key, upsert_snapshot
from tagscope.sources.storage import latest_snapshot

TIMES = [
    ("Tue Mar 03 09:15:00 PST 2026", dt.datetime(2026, 3, 3, 17, 15)),
    ("Sun Mar 01 18:04:07 CST 2026", dt.datetime(2026, 3, 2, 0, 4, 7)),
    ("Mon Mar 02 00:05:16 GMT 2026", dt.datetime(2026, 3, 2, 0, 5, 16)),
    ("Fri Feb 27 23:30:00 EST 2026", dt.datetime(2026, 2, 28, 4, 30)),
    ("Wed Mar 04 10:00:00 MST 2026", dt.datetime(2026, 3, 4, 17, 0)),
    ("Mon Mar 02 00:05:16 UTC 2026", dt.datetime(2026, 3, 2, 0, 5, 16)),
    ("2026-03-03T17:15:00Z", dt.datetime(2026, 3, 3, 17, 15)),
    ("2026-03-03T17:15:00.25Z", dt.datetime(2026, 3, 3, 17, 15, 0, 250000)),
    ("Tue Feb 30 09:15:00 PST 2026", None),
    ("Tue Mar 03 09:15:60 PST 2026", None),
    ("Tue Mar 03 09:15:00 CET 2026", None),
    ("Tue Mar  3 09:15:00 PST 2026", None),
    ("2026-03-03 17:15:00", None),
    ("2026-03-03T17:15:00+01:00", None),
    ("", None),
    (None, None),
]


def test_post_time(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TIMES)], "i int, timestamp string")
    got = {r.i: r.t for r in df.select("i", post_time("timestamp").alias("t")).collect()}
    for i, (text, expected) in enumerate(TIMES):
        assert got[i] == expected, text


def test_upsert_is_idempotent_and_newest_wins(spark, scratch):
    table = f"{scratch}/report"
    cols = "hashtag string, location string, v long"
    upsert_snapshot(spark, table, spark.createDataFrame([("a", "x", 0), ("b", "x", 0)], cols), ["hashtag", "location"])
    updates = spark.createDataFrame([("b", "x", 1), ("b", "x", 2), ("c", "x", 1)], cols)
    newest = latest_per_key(updates, ["hashtag", "location"], ["v"])
    upsert_snapshot(spark, table, newest, ["hashtag", "location"])
    once = sorted(map(tuple, spark.read.parquet(latest_snapshot(spark, table)).collect()))
    upsert_snapshot(spark, table, newest, ["hashtag", "location"])
    twice = sorted(map(tuple, spark.read.parquet(latest_snapshot(spark, table)).collect()))
    assert once == twice == [("a", "x", 0), ("b", "x", 2), ("c", "x", 1)]


def test_upsert_report_ignores_order(spark, data_dir):
    from tagscope.plans import serving
    root = f"{data_dir}/sf0.01"
    rows = sorted(map(str, serving.upsert_report(spark, root).collect()))
    from tagscope.sources.scores import import_score_lines
    from tagscope.sources.tables import read_table
    lines = read_table(spark, root, "score_lines")
    shuffled = lines.unionByName(lines).repartition(7)
    again = latest_per_key(import_score_lines(shuffled), ["hashtag", "location"], ["run_id", "score_file", "line_no"])
    assert sorted(map(str, again.select("hashtag", "location", "run_id", "sentiment_label", "sentiment_score",
                                        "obscenity_overall", "obscenity_pure", "emotion").collect())) == rows
