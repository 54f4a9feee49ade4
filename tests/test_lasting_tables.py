"""Daily runs, the post archive and the score history: right rows in any order of arrival, and again."""

import json
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tagscope.operators import posts as P
from tagscope.operators.scoring import score_groups
from tagscope.plans import archive, daily, pipelines, regions
from tagscope.sources import dumps
from tagscope.sources import scores as S
from tagscope.sources.tables import read_table, scan_lines


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return {name: read_table(spark, f"{data_dir}/odd", name) for name in ("post_lines", "blocked_tags", "state_codes", "lexicon", "score_lines")}


def day_of(path):
    found = re.search(r"dumps/(\d{4}-\d{2}-\d{2})/", path)
    return found and found[1]


def test_daily_runs_equal_separate_reports(spark, tables, scratch):
    lines, lookups = tables["post_lines"], [tables[x] for x in ("blocked_tags", "state_codes", "lexicon")]
    days = sorted({day_of(r[0]) for r in lines.select("dump_file").distinct().collect()} - {None})[:3]
    some = lines.where(F.regexp_extract("dump_file", r"dumps/([\d-]+)/", 1).isin(days)).checkpoint()
    together = daily.apply_daily_runs(spark, some, *lookups, f"{scratch}/together", k=5)

    expected = {}
    for day in days:
        posts = dumps.ingest_post_dumps(some.where(F.col("dump_file").contains(f"dumps/{day}/")))
        kept = P.kept_posts(posts, lookups[0])
        top = P.top_tags(P.count_tags(kept), 5)
        mentions = pipelines.top_tag_mentions(P.select_posts(kept, top).withColumn("post_id", F.lit(None).cast("long")), top, lookups[1])
        for r in score_groups(mentions, ["hashtag", "location"], "message", lookups[2]).collect():
            expected[r.hashtag, r.location] = (day, r.sentiment, r.obscenity_overall, r.obscenity_pure, r.emotion)
    got = {(r.hashtag, r.location): (str(r.run_date), r.sentiment, r.obscenity_overall, r.obscenity_pure, r.emotion) for r in together.collect()}
    assert got == expected and len(got) == together.count()

    for day in [*reversed(days), days[0]]:  # latest first, and one day twice
        one_by_one = daily.apply_daily_runs(spark, some.where(F.col("dump_file").contains(f"dumps/{day}/")), *lookups, f"{scratch}/single", k=5)
    assert rows(one_by_one) == rows(together)
    assert rows(daily.rejected_dump_lines(spark, f"{scratch}/single")) == rows(dumps.rejected_lines(some))


def write_files(lines, folder, tmp_path):
    """Write dump lines as text files under ``folder``; returns them as (file, number, line)."""
    files = defaultdict(list)
    for r in lines.orderBy("dump_file", "line_no").collect():
        files[r.dump_file].append((r.line or "").replace("\n", " ").replace("\r", " "))
    for name, content in files.items():
        path = tmp_path / folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(content) + "\n")
    return {(name, i + 1, line) for name, content in files.items() for i, line in enumerate(content)}


def test_reports_from_raw_files(spark, tables, tmp_path, scratch):
    written = write_files(tables["post_lines"], "landing", tmp_path)
    for name, table in (("blocked.csv", "blocked_tags"), ("states.csv", "state_codes")):
        (tmp_path / name).write_text("".join(",".join(x or "" for x in r) + "\n" for r in tables[table].collect()))
    from_files = daily.daily_reports_from_files(spark, str(tmp_path / "landing"), str(tmp_path / "blocked.csv"), str(tmp_path / "states.csv"),
                                                tables["lexicon"], f"{scratch}/files")
    from_table = daily.apply_daily_runs(spark, spark.createDataFrame(list(written), "dump_file string, line_no long, line string"),
                                        tables["blocked_tags"], tables["state_codes"], tables["lexicon"], f"{scratch}/table")
    assert rows(from_files) == rows(from_table) and from_files.count() > 0


def test_lines_are_numbered_across_splits(spark, tmp_path):
    expected = set()
    for name, n in (("a.jsonl", 5000), ("b.jsonl", 1), ("c.jsonl", 700)):
        lines = [f"{name} {i} {'x' * (i % 40)}" if i % 7 else "" for i in range(n)]
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        expected |= {(name, i + 1, line) for i, line in enumerate(lines)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        found = scan_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {(r.dump_file.rsplit("/", 1)[1], r.line_no, r.line) for r in found} == expected and len(found) == len(expected)


def test_archive_keeps_each_post_once(spark, tables, scratch):
    lines = tables["post_lines"]
    expected = {}
    for r in dumps.ingest_post_dumps(lines).orderBy("dump_file", "line_no").collect():
        fields = r.asDict()
        place, likes = (fields.pop("dump_file"), fields.pop("line_no")), fields.pop("favorites")
        found = expected.setdefault(json.dumps(fields, sort_keys=True), [place, None, 0])
        found[1] = likes if found[1] is None else max(found[1], likes or found[1])
        found[2] += 1
    together = archive.add_to_archive(spark, lines, f"{scratch}/together")
    got = {json.dumps({k: v for k, v in r.asDict().items() if k not in ("day", "dump_file", "line_no", "n_copies", "favorites")}, sort_keys=True):
           [(r.dump_file, r.line_no), r.favorites, r.n_copies] for r in together.collect()}
    assert got == expected and together.count() == len(expected)

    part = F.pmod(F.xxhash64("dump_file"), F.lit(3))
    for i in (2, 0, 2, 1):
        archive.add_to_archive(spark, lines.where(part == i), f"{scratch}/parts")
    assert rows(archive.read_archive(spark, f"{scratch}/parts")) == rows(together)
    day = next(str(r.day) for r in together.select("day").distinct().collect() if r.day)
    assert rows(archive.read_archive(spark, f"{scratch}/parts", day)) == rows(together.where(F.col("day") == day))


def test_history_keeps_every_version(spark, tables, scratch):
    lines = tables["score_lines"]
    values = ["sentiment_label", "sentiment_score", "obscenity_overall", "obscenity_pure", "emotion"]
    results = {}
    for r in S.import_score_lines(lines).orderBy("run_id", "score_file", "line_no").collect():
        results.setdefault((r.hashtag, r.location), {})[r.run_id] = [r[c] for c in values]
    expected = set()
    for key, runs in results.items():
        versions = []
        for run, value in sorted(runs.items()):
            if versions and versions[-1][2] == value:
                versions[-1][1] = run
            else:
                versions.append([run, run, value])
        for i, (start, last, value) in enumerate(versions):
            change = value[1] - versions[i - 1][2][1] if i and None not in (value[1], versions[i - 1][2][1]) else None
            expected.add((*key, start, last, i == len(versions) - 1, str(value), change))
    for runs in ([3], [1, 2], [3]):
        history = archive.add_score_runs(spark, lines.where(F.col("run_id").isin(runs)), f"{scratch}/history")
    got = {(r.hashtag, r.location, r.from_run, r.last_run, r.is_current, str([r[c] for c in values]), r.score_change) for r in history.collect()}
    assert got == expected and history.count() == len(expected)


def test_distinctive_tags_of_billions_of_mentions(spark):
    counts = spark.createDataFrame([("A", "x", 4_000_000_000), ("A", "y", 1), ("B", "x", 1), ("B", "y", 4_000_000_000)], "location string, hashtag string, n long")
    found = {(r.location, r.hashtag): r.expected for r in regions.distinctive_tags(counts).collect()}
    assert found == {("A", "x"): pytest.approx(2e9, rel=1e-6), ("B", "y"): pytest.approx(2e9, rel=1e-6)}
