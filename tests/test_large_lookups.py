"""Lookups too large to inline, repeated keys and copies that differ give the rows that small cases give."""

from pyspark.sql import functions as F

from tagscope import schemas
from tagscope.operators import documents
from tagscope.operators import posts as P
from tagscope.operators import scoring
from tagscope.sources import dumps
from tagscope.sources.tables import read_table
from tagscope.streaming import jobs


def rows(df):
    return sorted(map(str, df.collect()))


def test_large_lexicon_scores_like_a_small_one(spark, data_dir, monkeypatch):
    root = f"{data_dir}/odd"
    posts, lexicon = read_table(spark, root, "posts").select("language", "message"), read_table(spark, root, "lexicon")
    small = rows(scoring.score_groups(posts, ["language"], "message", lexicon))
    monkeypatch.setattr(scoring.prepare_lexicon, "__defaults__", (0,))
    assert rows(scoring.score_groups(posts, ["language"], "message", lexicon)) == small


def test_every_label_of_a_large_lexicon_appears(spark):
    labels = spark.range(30_000).select(F.lit("emotion").alias("kind"), F.concat(F.lit("w"), "id").alias("term"),
                                        F.concat(F.lit("feeling "), "id").alias("label"), F.lit(1).alias("weight"))
    texts = spark.createDataFrame([("a", "w7 w7 w12 other"), ("b", "nothing")], "k string, text string")
    found = {r.k: r.emotion for r in scoring.score_groups(texts, ["k"], "text", labels).collect()}
    assert {k: len(v) for k, v in found.items()} == {"a": 30_000, "b": 30_000}
    assert {k: v for k, v in found["a"].items() if v} == {"feeling 7": 2 / 3, "feeling 12": 1 / 3} and not any(found["b"].values())


def test_stream_with_a_large_blocklist(spark, data_dir, scratch):
    posts = read_table(spark, f"{data_dir}/sf0.001", "posts")
    common = P.count_tags(P.with_tags(posts)).orderBy(F.desc("n"), "hashtag").limit(5).select("hashtag")
    blocked = common.union(spark.range(30_000).select(F.concat(F.lit("noise"), "id"))).checkpoint()
    posts.repartition(3).write.parquet(f"{scratch}/landing/a.parquet")
    got = jobs.trending_stream(spark, f"{scratch}/landing", "*.parquet", blocked, f"{scratch}/out", files_per_batch=1)
    assert rows(got.select("hashtag", "n", "rank")) == rows(P.top_tags(P.count_tags(P.kept_posts(posts, blocked)), 40))
    assert not {r.hashtag for r in got.collect()} & {r.hashtag for r in common.collect()}


def test_repeated_keys_keep_the_last_value(spark):
    lines = [('{"x":1,"x":2,"message":"a"}', "a"), ('{"message":"a","message":"b"}', "b")]
    table = spark.createDataFrame([("f", i, line) for i, (line, _) in enumerate(lines)], schemas.POST_LINES)
    assert [r.message for r in dumps.ingest_post_dumps(table).orderBy("line_no").collect()] == [m for _, m in lines]


def test_blocked_posts_name_a_blocked_copy(spark):
    post = lambda name, tags: (1, 0, None, "N/A", tags, None, None, None, name, None, None, None, None)
    posts = spark.createDataFrame([post("ann", ["tea"]), post("zoe", ["Spam", "tea"])], schemas.POSTS)
    blocked = spark.createDataFrame([("spam", None)], schemas.BLOCKLIST)
    assert [tuple(r) for r in P.blocked_posts(posts, blocked).collect()] == [(1, "zoe", 2, ["spam"])]


def test_documents_in_small_parts_are_whole(spark, data_dir):
    posts = read_table(spark, f"{data_dir}/odd", "posts")
    mentions = P.tag_occurrences(P.tagged_posts(posts), "post_id", F.coalesce("full_name", F.lit("")).alias("location"),
                                 F.translate(F.coalesce("message", F.lit("")), "\n", " ").alias("message"))
    parts = documents.document_parts(mentions, part_mentions=3)
    assert parts.agg(F.max("n_messages")).first()[0] <= 3
    expected = {}
    for r in sorted(mentions.collect(), key=lambda r: (r.post_id, r.message.encode())):
        expected.setdefault((r.hashtag, r.location), []).append(r.message + "\n")
    got = {(r.hashtag, r.location): (r.n_messages, r.document) for r in documents.whole_documents(parts).collect()}
    assert got == {k: (len(v), "".join(v)) for k, v in expected.items()}
