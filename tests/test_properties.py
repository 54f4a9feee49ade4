"""Properties: ties at the cutoff, independence from partitioning, export/import round trip."""

import pytest
from pyspark.sql import functions as F

from tagscope.functions.ranking import rank_desc, top_k_with_ties
from tagscope.operators import posts as P
from tagscope.plans import core, pipelines, serving
from tagscope.plans.context import Tables
from tagscope.sources.scores import import_score_lines


@pytest.fixture(scope="module")
def counts(spark):
    rows = [("a", 9), ("b", 7), ("c", 7), ("d", 5), ("e", 5), ("f", 5), ("g", 1)]
    return spark.createDataFrame(rows, "hashtag string, n long")


@pytest.mark.parametrize("k,expected", [(1, {"a"}), (2, {"a", "b", "c"}), (3, {"a", "b", "c"}),
                                        (4, {"a", "b", "c", "d", "e", "f"}), (7, set("abcdefg")), (50, set("abcdefg"))])
def test_top_k_keeps_ties(counts, k, expected):
    assert {r.hashtag for r in top_k_with_ties(counts, "n", k).collect()} == expected


def test_competition_rank(counts):
    got = {r.hashtag: r.rank for r in rank_desc(counts, "n").collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 4, "e": 4, "f": 4, "g": 7}


def test_results_do_not_depend_on_partitioning(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.01")
    one = t.posts.coalesce(1)
    many = t.posts.repartition(13, "name")
    results = []
    for i, posts in enumerate((one, many)):
        top, selected = pipelines.trending_corpus(spark, posts, t.blocked_tags, f"{scratch}/{i}", 40)
        rows = pipelines.score_report(pipelines.top_tag_mentions(selected, top, t.state_codes), t.lexicon)
        results.append((sorted(map(str, top.collect())), selected.count(), sorted(map(str, rows.collect()))))
    assert results[0] == results[1]


def test_counts_sum_to_occurrences(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    kept = P.kept_posts(t.posts, t.blocked_tags)
    total = kept.select(F.sum(F.size("tags"))).first()[0]
    assert P.count_tags(kept).select(F.sum("n")).first()[0] == total


def test_exported_records_import_back(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    records = serving.export_score_records(spark, root)
    report = core.regional_report(spark, root)
    lines = records.select(F.lit(1).cast("long").alias("run_id"), F.lit("export").alias("score_file"),
                           F.monotonically_increasing_id().alias("line_no"), "line")
    back = import_score_lines(lines)
    got = {(r.hashtag, r.location): (r.sentiment_label, r.sentiment_score, r.obscenity_overall, r.obscenity_pure,
                                     r.emotion) for r in back.collect()}
    want = {(r.hashtag, r.location): (r.sentiment.label, r.sentiment.score, r.obscenity_overall, r.obscenity_pure,
                                      r.emotion) for r in report.collect()}
    assert got == want
