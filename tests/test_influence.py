"""Influence against a dense solution of its equations."""

import re
from collections import defaultdict

import numpy as np
import pytest

from tagscope.plans.influence import attention, influential_authors, next_values


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_influence_solves_its_equations(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    given, authors = defaultdict(set), set()
    for r in spark.read.parquet(f"{root}/posts.parquet").select("post_id", "name", "replied_to", "message").collect():
        a = r.name.lower()
        authors.add(a)
        repost = re.match(r"\s*RT @([A-Za-z0-9_]+)", r.message or "", re.ASCII)
        for b in {(r.replied_to or "").strip(), repost[1] if repost else ""} - {"", "N/A"}:
            if b.lower() != a:
                given[a, b.lower()].add(r.post_id)
                authors.add(b.lower())
    at = {a: i for i, a in enumerate(sorted(authors))}
    w = np.zeros((len(at), len(at)))
    for (a, b), ids in given.items():
        w[at[b], at[a]] = len(ids)
    out = w.sum(axis=0)
    walk = np.where(out > 0, w / np.where(out > 0, out, 1), 1 / len(at))
    p = np.linalg.solve(np.eye(len(at)) - 0.85 * walk, np.full(len(at), 0.15 / len(at)))
    rows = influential_authors(spark, root).collect()
    assert sorted(r.author for r in rows) == sorted(at)
    for r in rows:
        i = at[r.author]
        assert r.influence == pytest.approx(p[i], rel=1e-9)
        assert (r.n_posts, r.n_authors) == (w[i].sum(), (w[i] > 0).sum())


def test_attention_counts_posts_once_and_not_oneself(spark):
    # Made-up posts: a reply that is also a repost, its copy, white space, an author's own name.
    rows = [(1, "Ann", "BOB", " RT @bob: hi"), (1, "Ann", "BOB", " RT @bob: hi"), (2, "ann", " bob\t", None), (3, "bob", "Bob", "rt @ann"),
            (4, "bob", " N/A ", "RT @Ann_1-x"), (5, "cy", "", "RT @é"), (6, "cy", "n/a", "so RT @ann")]
    posts = spark.createDataFrame(rows, "post_id long, name string, replied_to string, message string")
    assert sorted(map(tuple, attention(posts).collect())) == [("ann", "bob", 2), ("bob", "ann_1", 1), ("cy", "n/a", 1)]


def test_no_posts_and_no_attention(spark, scratch):
    schema = "post_id long, name string, replied_to string, message string"
    for name, rows in {"none": [], "silent": [(1, "a", "N/A", None), (2, "b", "N/A", "x")]}.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}/posts.parquet")
    assert influential_authors(spark, f"{scratch}/none").collect() == []
    assert sorted(map(tuple, influential_authors(spark, f"{scratch}/silent").collect())) == [("a", 0.5, 0, 0), ("b", 0.5, 0, 0)]


def test_a_step_brings_no_values_to_the_driver(spark):
    start = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "author string, x double")
    shares = spark.createDataFrame([("a", "b", 0.5), ("b", "a", 0.25)], "src string, dst string, share double")
    after = next_values(start, shares, start)
    assert sorted(map(tuple, after.collect())) == [("a", 1.25), ("b", 1.5)]
    assert "Broadcast" not in after._jdf.queryExecution().executedPlan().toString()
