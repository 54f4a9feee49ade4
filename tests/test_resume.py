"""Stopped jobs resume from their finished stages and reruns change nothing."""

import json
import os

from pyspark.sql import functions as F

from tagscope.operators.report import read_latest
from tagscope.plans import core, pipelines, serving, streams
from tagscope.plans.context import Tables
from tagscope.sources import dumps
from tagscope.sources.storage import list_children
from tagscope.sources.tables import read_table


def run_chain(spark, t, folder):
    top, selected = pipelines.trending_corpus(spark, t.posts, t.blocked_tags, folder, 40)
    pipelines.regional_documents(spark, top, selected, t.state_codes, folder)
    rows = pipelines.score_report(pipelines.top_tag_mentions(selected, top, t.state_codes), t.lexicon)
    return pipelines.publish_report(spark, rows, f"{folder}/run", f"{folder}/report")


def test_resume_after_first_stage_equals_full_run(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    pipelines.trending_corpus(spark, t.posts, t.blocked_tags, f"{scratch}/stopped", 40)
    resumed = sorted(map(str, run_chain(spark, t, f"{scratch}/stopped").collect()))
    fresh = sorted(map(str, run_chain(spark, t, f"{scratch}/fresh").collect()))
    assert resumed == fresh


def test_report_upsert_rerun_changes_nothing(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.001")
    first = sorted(map(str, run_chain(spark, t, scratch).collect()))
    report_v1 = sorted(map(str, read_latest(spark, f"{scratch}/report").collect()))
    second = sorted(map(str, run_chain(spark, t, scratch).collect()))
    report_v2 = sorted(map(str, read_latest(spark, f"{scratch}/report").collect()))
    assert first == second and report_v1 == report_v2


def copy_tables(spark, source, target, names):
    for name in names:
        read_table(spark, source, name).write.parquet(f"{target}/{name}.parquet")


def test_report_keeps_rows_of_earlier_posts_and_takes_those_of_the_last_run(spark, data_dir, scratch):
    copy_tables(spark, f"{data_dir}/sf0.001", scratch, core.SCORED)
    posts = read_table(spark, f"{data_dir}/sf0.001", "posts")
    report = lambda: {(r.hashtag, r.location): str(r) for r in read_latest(spark, Tables(spark, scratch).state("report")).collect()}
    run = lambda: {(r.hashtag, r.location): str(r) for r in core.tag_location_report(spark, scratch).collect()}
    first = run()
    assert report() == first
    posts.where("post_id % 2 = 0").write.mode("overwrite").parquet(f"{scratch}/posts.parquet")
    second = run()
    assert first.keys() - second.keys() and report() == first | second
    posts.write.mode("overwrite").parquet(f"{scratch}/posts.parquet")
    assert run() == first and report() == second | first


def test_only_new_dump_files_are_ingested(spark, data_dir, scratch):
    lines = read_table(spark, f"{data_dir}/odd", "post_lines")
    last = lines.agg(F.max("dump_file")).first()[0]
    rows = lambda df: sorted(map(str, df.collect()))
    old = serving.ingest_new_dumps(spark, lines.where(F.col("dump_file") != last), f"{scratch}/dumps")
    assert rows(old) == rows(dumps.ingest_post_dumps(lines.where(F.col("dump_file") != last)))
    every = serving.ingest_new_dumps(spark, lines, f"{scratch}/dumps")
    again = serving.ingest_new_dumps(spark, lines, f"{scratch}/dumps")
    assert rows(every) == rows(again) == rows(dumps.ingest_post_dumps(lines))
    assert [r.dump_file for r in spark.read.parquet(f"{scratch}/dumps/manifest/batch=000002").collect()] == [last]
    assert len(list_children(spark, f"{scratch}/dumps/manifest")) == 2


def test_stream_over_part_files_reads_only_new_ones(spark, data_dir, scratch):
    lines = read_table(spark, f"{data_dir}/odd", "post_lines")
    rows = lambda df: sorted(map(str, df.collect()))
    table = f"{scratch}/post_lines.parquet"
    lines.where("line_no % 2 = 0").repartition(3).write.parquet(table)
    streams.streaming_post_ingest(spark, scratch)
    lines.where("line_no % 2 = 1 or line_no is null").coalesce(1).write.mode("append").parquet(table)
    assert rows(streams.streaming_post_ingest(spark, scratch)) == rows(dumps.ingest_post_dumps(lines))
    second = spark.read.parquet(f"{Tables(spark, scratch).state('streaming_post_ingest')}/posts/v=00000002")
    assert rows(second) == rows(dumps.ingest_post_dumps(lines.where("line_no % 2 = 1 or line_no is null")))


def test_report_from_raw_files(spark, data_dir, scratch):
    # Posts made up for the test.
    post = lambda tag, place, text: json.dumps({"hashTags": [tag], "full_name": place, "message": text})
    os.makedirs(f"{scratch}/raw")
    with open(f"{scratch}/raw/a.jsonl", "w") as out:
        out.write("\n".join([post("Sun", "Boise, ID", "warm"), "broken", post("spam", "Boise, ID", "buy")]))
    with open(f"{scratch}/raw/b.jsonl", "w") as out:
        out.write(post("sun", "Idaho, USA", "so warm"))
    for name, text in (("blocked.csv", "spam,\n"), ("states.csv", "Idaho,ID\n")):
        with open(f"{scratch}/{name}", "w") as out:
            out.write(text)
    lexicon = spark.createDataFrame([("sentiment", "warm", None, 2)], "kind string, term string, label string, weight int")
    got = pipelines.report_from_files(spark, f"{scratch}/raw", f"{scratch}/blocked.csv", f"{scratch}/states.csv", lexicon,
                                      f"{scratch}/run", f"{scratch}/report").collect()
    assert [(r.hashtag, r.sentiment.score, r.sentiment.label) for r in got] == [("sun", 2.0, "positive")]
    assert read_latest(spark, f"{scratch}/report").count() == 1
