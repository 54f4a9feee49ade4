"""Physical plans of the main jobs, and the file-based sources."""

import os

import pytest

from tagscope.plans import core, tag_stats
from tagscope.sources.lookups import blocklist_tags, load_blocklist, load_states
from tagscope.sources.tables import scan_lines

BAD = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]


@pytest.mark.parametrize("job", [core.top_hashtags, core.tag_mentions, core.sentiment_scores, core.post_locations,
                                 tag_stats.tag_counts_by_location, tag_stats.favorites_by_tag])
def test_plan_has_no_nested_loops_or_python(spark, data_dir, job):
    df = job(spark, f"{data_dir}/sf0.001")
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [b for b in BAD if b in plan]


def test_locations_join_states_by_broadcast(spark, data_dir):
    df = core.post_locations(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan


def test_count_pass_reads_only_the_tag_column(spark, data_dir):
    df = core.top_hashtags(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "message" not in plan


def test_csv_lookups(spark, scratch):
    blk = os.path.join(scratch, "blocked.txt")
    with open(blk, "w") as fh:
        fh.write("spamtag,\nspamtag,\nother,\n")
    st = os.path.join(scratch, "states.txt")
    with open(st, "w") as fh:
        fh.write("Texas,TX\nDistrict of Columbia, DC\n")
    assert sorted(r.hashtag for r in blocklist_tags(load_blocklist(spark, blk)).collect()) == ["other", "spamtag"]
    assert sorted(map(tuple, load_states(spark, st).collect())) == [("District of Columbia", "DC"), ("Texas", "TX")]


def test_scan_lines_keeps_repeats_across_files(spark, scratch):
    for name in ("a.jsonl", "b.jsonl"):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write('{"x":1}\n{"x":1}\n\n')
    rows = scan_lines(spark, scratch).collect()
    assert len(rows) == 6 and sum(r.line == '{"x":1}' for r in rows) == 4
