"""Parsing of raw dump lines and scorer output lines."""

import pytest

from tagscope import schemas
from tagscope.sources import dumps, scores

GOOD = ('{"favorites":3,"country":"United States","replied_to":"N/A","hashTags":["Rain","Tea"],'
        '"full_name":"Austin, TX","possibly_sensitive":false,"place_type":"city","name":"user_1",'
        '"location":"N/A","language":"en","message":"good good day","timestamp":"Tue Jan 02 09:15:00 PST 2024"}')

# made-up dump lines covering each way a line can be valid, blank or broken
LINES = [
    (GOOD, "valid"),
    ('{ "message" : "a \\"quoted\\" line\\nnext \\ud83d\\ude00", "hashTags" : ["x,y"], "favorites": 2 }', "valid"),
    ('{"hashTags": null, "unknown": {"a": [1]}}', "valid"),
    ("{}", "valid"),
    ("", "blank"),
    ("   \t ", "blank"),
    (GOOD[:80], "not_json"),
    ("<html>rate limited</html>", "not_json"),
    ('{"a":1} trailing', "not_json"),
    ('{"a":1}{"b":2}', "not_json"),
    ('[{"a":1}]', "not_json"),
    ('"just text"', "not_json"),
    ('{"favorites":"many"}', "bad_type"),
    ('{"favorites":1.5}', "bad_type"),
    ('{"name":5}', "bad_type"),
    ('{"hashTags":[1,2]}', "bad_type"),
    ('{"possibly_sensitive":"yes"}', "bad_type"),
]


@pytest.fixture(scope="module")
def classified(spark):
    df = spark.createDataFrame([("f", i + 1, line) for i, (line, _) in enumerate(LINES)], schemas.POST_LINES)
    return {r.line_no: r.status for r in dumps.classify_lines(df).select("line_no", "status").collect()}


@pytest.mark.parametrize("i", range(len(LINES)))
def test_line_status(classified, i):
    assert classified[i + 1] == LINES[i][1], LINES[i][0]


def test_decoded_fields(spark):
    df = spark.createDataFrame([("f", 1, LINES[1][0]), ("f", 2, GOOD)], schemas.POST_LINES)
    rows = {r.line_no: r for r in dumps.ingest_post_dumps(df).collect()}
    assert rows[1].message == 'a "quoted" line\nnext \U0001F600'
    assert rows[1].hashTags == ["x,y"] and rows[1].favorites == 2
    assert rows[2].hashTags == ["Rain", "Tea"] and rows[2].possibly_sensitive is False


def test_every_nonblank_line_lands_once(spark, data_dir):
    from tagscope.sources.tables import read_table
    lines = read_table(spark, f"{data_dir}/odd", "post_lines")
    posts, rejects = dumps.split_dump(lines)
    blank = dumps.classify_lines(lines).where("status = 'blank'").count()
    assert posts.count() + rejects.count() + blank == lines.count()


# made-up scorer lines in both forms, plus broken ones
SCORE_LINES = [
    ("(u'game_day,Non-USA', \"{u'label': u'neutral', u'score': u'0.0'}\", (1e-05, 0.5), "
     "\"{u'disgust': u'0.1', u'joy': u'0.7'}\")"),
    ('{"hashtag": "caf\\u00e9", "location": "Texas (TX)", "sentiment": {"label": "positive", "score": "1.5"}, '
     '"obscenity": {"overall": 0.25, "pure": 2}, "emotion": {}}'),
    "(u'rain,Texas (TX)', \"{u'label': u'negative', u'score': u'-0.5'}\", (0.0, 0.0), \"{}\")",
    "",
    "(u'game_day,Non-USA', \"{u'label': u'neutral'",
    '{"hashtag": "x"}',
]


def test_score_lines(spark):
    df = spark.createDataFrame([(1, "s", i + 1, line) for i, line in enumerate(SCORE_LINES)], schemas.SCORE_LINES)
    rows = {r.line_no: r for r in scores.import_score_lines(df).collect()}
    assert sorted(rows) == [1, 2, 3]
    a = rows[1]
    assert (a.hashtag, a.location, a.sentiment_label, a.sentiment_score) == ("game_day", "Non-USA", "neutral", 0.0)
    assert (a.obscenity_overall, a.obscenity_pure) == (1e-05, 0.5)
    assert a.emotion == {"disgust": 0.1, "joy": 0.7}
    b = rows[2]
    assert (b.hashtag, b.sentiment_score, b.obscenity_pure, b.emotion) == ("café", 1.5, 2.0, {})
    assert rows[3].location == "Texas (TX)" and rows[3].emotion == {}
    assert sorted(r.line_no for r in scores.rejected_score_lines(df).collect()) == [4, 5, 6]


def test_dump_line_audit_against_brute_force(spark, data_dir):
    import re
    from collections import defaultdict

    from tagscope.sources.tables import read_table
    lines = read_table(spark, f"{data_dir}/odd", "post_lines")
    status = {(r.dump_file, r.line_no): r.status
              for r in dumps.classify_lines(lines).select("dump_file", "line_no", "status").collect()}
    raw = [(r.dump_file, r.line_no, r.line) for r in lines.collect()]
    files_of = defaultdict(set)
    for f, _, line in raw:
        files_of[line].add(f)
    expected = defaultdict(lambda: [0, 0, 0, 0, 0])
    for f, n, line in raw:
        e = expected[f]
        e[0] += 1
        s = status[(f, n)]
        blank = line is None or re.fullmatch(r"\s*", line) is not None
        assert (s == "blank") == blank
        e[1] += s == "blank"
        e[2] += s == "valid"
        e[3] += s in ("not_json", "bad_type")
        e[4] += (not blank) and min(files_of[line]) < f
    got = {r.dump_file: [r.n_lines, r.n_blank, r.n_valid, r.n_rejected, r.n_seen_before]
           for r in dumps.dump_line_audit(lines).collect()}
    assert got == dict(expected)


def test_late_dump_lines_against_brute_force(spark, data_dir):
    import datetime as dt
    import re

    from tagscope.functions.times import post_time
    from tagscope.sources.tables import read_table
    lines = read_table(spark, f"{data_dir}/sf0.01", "post_lines")
    posts = dumps.ingest_post_dumps(lines).select("dump_file", "line_no", post_time("timestamp").alias("t"))
    expected = set()
    for r in posts.collect():
        m = re.search(r"(?:^|/)dumps/(\d{4})-(\d{2})-(\d{2})/(\d{2})/", r.dump_file)
        if r.t is None or m is None:
            continue
        hour = dt.datetime(*map(int, m.groups()))
        if r.t < hour - dt.timedelta(minutes=60):
            expected.add((r.dump_file, r.line_no, r.t, int((hour - r.t).total_seconds() // 60)))
    got = {(r.dump_file, r.line_no, r.post_time, r.lag_minutes) for r in dumps.late_dump_lines(lines).collect()}
    assert got == expected and got


def test_text_after_an_object_is_not_json(spark):
    from tagscope.sources.dumps import classify_lines
    lines = ['{"message":"a"}', '{"message":"a"}] trailing', '{"message":"a"}]', '{"message":"a"},{"message":"b"}', '{"message":"a"},', '[]']
    rows = classify_lines(spark.createDataFrame([(x,) for x in lines], "line string")).select("line", "status").collect()
    assert {r.line: r.status for r in rows} == {x: "valid" if x == lines[0] else "not_json" for x in lines}


def test_score_numbers_are_strict_and_repeated_emotions_settle(spark):
    # Scorer lines made up for the test.
    from tagscope.sources.scores import import_score_lines
    tuple_line = """(u'a,Idaho', "{u'label': u'x', u'score': u'%s'}", (0.5, 1e-05), "{u'joy': u'0.1', u'joy': u'0.3'}")"""
    json_line = '{"hashtag":"b","location":"c","sentiment":{"label":"x","score":%s},"obscenity":{"overall":1,"pure":"1e-05"},"emotion":{"joy":0.5}}'
    lines = [tuple_line % "1", tuple_line % "1d", tuple_line % "nan", json_line % "0.25", json_line % "true", json_line % "2" + "] more"]
    df = spark.createDataFrame([(1, "f", i, x) for i, x in enumerate(lines)], "run_id long, score_file string, line_no long, line string")
    got = {r.line_no: (r.sentiment_score, r.obscenity_pure, r.emotion) for r in import_score_lines(df).collect()}
    assert got == {0: (1.0, 1e-05, {"joy": 0.3}), 3: (0.25, 1e-05, {"joy": 0.5})}


def test_lateness_ignores_the_session_time_zone(spark):
    # One post made up for the test, around a clock change in Los Angeles.
    from tagscope.sources.dumps import late_dump_lines
    df = spark.createDataFrame([("dumps/2026-03-08/12/x.jsonl", 1, '{"timestamp":"Sun Mar 08 08:00:00 UTC 2026"}')],
                               "dump_file string, line_no long, line string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert [r.lag_minutes for r in late_dump_lines(df).collect()] == [240]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
