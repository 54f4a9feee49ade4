"""Chat repair over many tasks, quality scores and page groups, each against a plain computation.

All turns, pages and numbers are made up for these tests.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagscope.llm import chat, quality, url_filter


def test_long_chats_cost_what_one_search_finds(spark):
    rnd = random.Random(5)
    roles = {1: [rnd.choice(["user", "assistant", "assistant", "system", None]) for _ in range(6000)], 2: ["assistant", "user"], 3: ["system"] * 600}
    rows = [(conv, i, role, f"{conv}:{i}") for conv, given in roles.items() for i, role in enumerate(given)] + 3 * [(None, 1, "user", "alone")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = chat.format_chats(turns.repartition(5)).collect()
    assert sum(r.conv_id is None for r in found) == 3
    for conv, given in roles.items():
        parts = sorted((r for r in found if r.conv_id == conv), key=lambda r: r.part)
        assert [r.part for r in parts] == list(range(len(parts))) and len(parts) >= len(given) / chat.PART_TURNS
        assert sum(r.cost for r in parts) == min(chat.costs([chat.ROLES.get(x, 0) for x in given])[:4])
        text = "".join(r.rendered for r in parts)
        assert re.findall(r"^\d+:\d+$", text, re.M) == [f"{conv}:{i}" for i in range(len(given))]
        initials = "".join(re.findall(r"^<\|(.)\w+\|>$", text, re.M))
        assert re.fullmatch("s?(ua)*u?", initials) and len(initials) == sum(r.n_turns for r in parts)


def test_quality_scores_equal_normal_densities():
    rnd = np.random.default_rng(2)
    d, rows = 5, [rnd.normal(size=(n, 5)) @ rnd.normal(size=(5, 5)) + k for k, n in enumerate((40, 70))]
    model = quality.discriminant(np.array([40, 70]), np.array([x.sum(axis=0) for x in rows]), np.array([x.T @ x for x in rows]), shrinkage=0.2)
    pooled = np.cov(np.vstack(rows).T, bias=True) + 1e-6 * np.eye(d)
    points = rnd.normal(size=(20, d)) * 2
    density = []
    for x in rows:
        cov = (len(x) * np.cov(x.T, bias=True) + d * pooled) / (len(x) + d)
        cov = np.where(np.eye(d, dtype=bool), cov, 0.8 * cov) + 1e-4 * np.eye(d)
        away = points - x.mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(cov), away)
        density.append((len(x) + 1) / 112 * np.exp(-distance / 2) / np.sqrt(np.linalg.det(cov)))
    assert model.scores(points) == pytest.approx(density[1] / (density[0] + density[1]))


def test_linked_pages_share_decisions(spark):
    rnd = random.Random(9)
    urls = [f"http://h{i}.com/p" for i in range(120)]
    links = [(rnd.choice(urls), rnd.choice(urls)) for _ in range(70)]
    own = {url: rnd.choice(["allow", "block"]) for url in rnd.sample(urls, 25)}
    near = {url: {url} for url in urls}
    for a, b in links:
        joined = near[a] | near[b]
        for url in joined:
            near[url] = joined
    expected = {}
    for url in urls:
        decisions = {own.get(x) for x in near[url]}
        expected[url] = own.get(url) or ("block" if "block" in decisions and "allow" not in decisions else "allow")
    rules = spark.createDataFrame([(url[7:-2], "/", action) for url, action in own.items()], "host string, path string, action string")
    # Further columns, also of clashing names, don't matter.
    pages = spark.createDataFrame([(url, url, "x", 1) for url in urls], "page_id string, url string, verdict string, site int")
    got = url_filter.judge_pages(pages, rules, spark.createDataFrame(links, "src string, dst string")).collect()
    assert {r.page_id: r.verdict for r in got} == expected and len(got) == len(urls)
    assert url_filter.judge_pages(pages.limit(0), rules, spark.createDataFrame([], "src string, dst string")).count() == 0


def test_texts_are_measured_once_for_training(spark, monkeypatch):
    """Learning from labelled rows takes one pass over their texts, and one worker for each task."""
    plans, fit = [], quality.fit
    monkeypatch.setattr(quality, "fit", lambda rows, *rest: plans.append(rows._jdf.queryExecution().toString()) or fit(rows, *rest))
    docs = spark.createDataFrame([(i, "plain words " * i) for i in range(9)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)], "doc_id long, quality int")
    quality.keep_good(docs, labels, F.lit(True))
    assert len(plans) == 1 and "EvalPython" not in plans[0]


def test_whole_texts_are_judged_a_few_at_a_time(spark):
    """Texts don't gather in batches of thousands, and the rows that stay are those that score well."""
    rnd = random.Random(4)
    texts = {i: " ".join(rnd.choice(["plain", "words", "here."] if i % 2 else ["#*$", "9%", "A"]) for _ in range(rnd.randrange(5, 60))) for i in range(80)}
    docs = spark.createDataFrame([*texts.items(), (80, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 60)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels, F.lit(True))
    assert "ArrowEvalPython" not in kept._jdf.queryExecution().toString()
    scored = quality.score_quality(docs, labels, F.lit(True)).collect()
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in scored if r.predicted}
    assert {r.doc_id for r in scored if r.predicted} >= {i for i in texts if i % 2} and len(scored) == 82
