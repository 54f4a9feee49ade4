"""Streaming jobs end with the batch jobs' rows, across batches and restarts."""

from pyspark.sql import functions as F

from tagscope.operators import posts as P
from tagscope.sources import dumps
from tagscope.sources.tables import read_table
from tagscope.streaming import jobs


def land(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files named in arrival order; returns the file names."""
    ranked = df.withColumn("__part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window
                                                         .orderBy(*order_col)))
    names = []
    for i in range(1, parts + 1):
        name = f"{folder}/part-{i:03d}"
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(name)
        names.append(name)
    return names


def rows(df):
    return sorted(map(str, df.collect()))


def test_ingest_stream_resumes_without_loss_or_duplicates(spark, data_dir, scratch):
    lines = read_table(spark, f"{data_dir}/odd", "post_lines")
    staging = f"{scratch}/staging"
    land(lines, staging, 4, ["dump_file", "line_no"])
    source, out = f"{scratch}/landing", f"{scratch}/out"
    for i in (1, 2):
        spark.read.parquet(f"{staging}/part-{i:03d}").write.parquet(f"{source}/batch-{i}.parquet")
    jobs.ingest_stream(spark, source, "*.parquet", out, files_per_batch=1)
    for i in (3, 4):
        spark.read.parquet(f"{staging}/part-{i:03d}").write.parquet(f"{source}/batch-{i}.parquet")
    got = jobs.ingest_stream(spark, source, "*.parquet", out, files_per_batch=1)
    assert rows(got) == rows(dumps.ingest_post_dumps(lines))
    assert rows(jobs.ingested_rejects(spark, out)) == rows(dumps.rejected_lines(lines))


def test_trending_stream_equals_batch_top(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    posts = read_table(spark, root, "posts")
    blocked = read_table(spark, root, "blocked_tags")
    # later posts arrive first: order must not matter
    land(posts, f"{scratch}/landing", 3, [F.col("post_id").desc()])
    got = jobs.trending_stream(spark, f"{scratch}/landing", "*.parquet", blocked, f"{scratch}/out", files_per_batch=1)
    expected = P.top_tags(P.count_tags(P.kept_posts(posts, blocked)), 40)
    assert rows(got.select("hashtag", "n", "rank")) == rows(expected)


def test_report_stream_keeps_newest_run(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    lines = read_table(spark, root, "score_lines")
    # newest runs land first, so an older run arriving later must not win
    land(lines, f"{scratch}/landing", 3, [F.col("run_id").desc()])
    got = jobs.report_stream(spark, f"{scratch}/landing", "*.parquet", f"{scratch}/out", files_per_batch=1)
    from tagscope.plans import serving
    assert rows(got) == rows(serving.upsert_report(spark, root))


def test_location_stream_counts(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    lines = read_table(spark, root, "post_lines")
    states = read_table(spark, root, "state_codes")
    land(lines, f"{scratch}/landing", 3, ["dump_file", "line_no"])
    got = jobs.location_stream(spark, f"{scratch}/landing", "*.parquet", states, f"{scratch}/out", files_per_batch=1)
    from tagscope.operators.geo import resolve_location
    expected = (resolve_location(dumps.ingest_post_dumps(lines), states)
                .groupBy("location").agg(F.count("*").alias("n_posts")))
    assert rows(got) == rows(expected)


def test_stream_reads_all_part_files_of_a_table(spark, scratch):
    from tagscope.streaming.common import file_stream, run_to_end
    table = spark.range(100)
    table.repartition(4).write.parquet(f"{scratch}/in/numbers.parquet")
    run_to_end(file_stream(spark, f"{scratch}/in", table.schema, "numbers.parquet").writeStream.format("parquet")
               .option("path", f"{scratch}/out"), f"{scratch}/progress")
    assert spark.read.parquet(f"{scratch}/out").count() == 100
