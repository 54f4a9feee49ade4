"""Graph jobs against brute-force versions, and approximate jobs against their error bounds."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagscope.operators import posts as P
from tagscope.operators.graph import connected_components
from tagscope.plans import approx, tag_stats
from tagscope.plans.context import Tables

ROOT = "sf0.001"


def kept_tag_sets(spark, root):
    t = Tables(spark, root)
    return [r.tags for r in P.kept_posts(t.posts, t.blocked_tags).select("tags").collect()]


def test_long_shuffled_chain_is_one_component(spark):
    ids = list(range(2000))
    random.Random(5).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(5001, 5000), (None, 3)], "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in ids + [5000, 5001, 7000]], "node long")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {i: 0 for i in ids} | {5000: 5000, 5001: 5000, 7000: 7000}


def test_approx_top_hashtags_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    t = Tables(spark, root)
    exact = {r.hashtag: r.n for r in P.count_tags(P.kept_posts(t.posts, t.blocked_tags)).collect()}
    c = sorted(exact.values(), reverse=True)[39]
    got = {r.hashtag: r.n_est for r in approx.approx_top_hashtags(spark, root).collect()}
    assert all(h in got for h, n in exact.items() if n >= 1.02 * c)
    assert not any(exact[h] < 0.98 * c for h in got)
    assert all(abs(got[h] - exact[h]) <= 0.01 * exact[h] for h in got)


def test_approx_author_reach_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r.hashtag: (r.n, r.n_authors) for r in tag_stats.tag_author_reach(spark, root).collect()}
    got = {r.hashtag: (r.n, r.n_authors_est) for r in approx.approx_tag_author_reach(spark, root).collect()}
    assert set(got) == set(exact)
    errors = []
    for h, (n, a) in exact.items():
        assert got[h][0] == n and got[h][1] >= 1
        if a <= 100:
            assert got[h][1] == a, h
        errors.append(abs(got[h][1] - a) / max(a, 1))
    assert max(errors) <= 0.15 and np.mean([e <= 0.05 for e in errors]) >= 0.95


def test_approx_quantiles_positions(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    t = Tables(spark, root)
    from tagscope.operators.geo import resolve_location
    rows = resolve_location(t.posts.select("full_name", "message"), t.state_codes).where("message is not null")
    lengths = defaultdict(list)
    for r in rows.select("location", F.length("message").alias("n")).collect():
        lengths[r.location].append(r.n)
    for r in approx.approx_message_length_quantiles(spark, root).collect():
        vals = sorted(lengths[r.location])
        m = len(vals)
        assert r.n_messages == m
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target, slack = math.ceil(q * m), max(1, 0.01 * m)
            ok = [vals[i - 1] for i in range(1, m + 1) if abs(i - target) <= slack]
            assert est in ok, (r.location, q)


def test_approx_distinct_tags_per_day(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    daily = tag_stats.daily_tag_counts(spark, root).groupBy("day").agg(
        F.count("*").alias("tags"), F.sum("n").alias("n")).collect()
    exact = {r.day: (r.n, r.tags) for r in daily}
    for r in approx.approx_distinct_tags_per_day(spark, root).collect():
        n, tags = exact[r.day]
        assert r.n_mentions == n and abs(r.n_tags_est - tags) <= 0.03 * tags
