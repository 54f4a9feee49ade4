"""A small end-to-end case checked by hand: tags, blocklist, ties, documents and scores."""

import pytest

from tagscope import schemas
from tagscope.operators import posts as P
from tagscope.operators.documents import whole_documents
from tagscope.plans import pipelines

STATES = [("Texas", "TX"), ("Massachusetts", "MA")]
LEXICON = [("sentiment", "good", None, 2), ("sentiment", "awful", None, -3), ("obscenity", "darn", None, 2),
           ("emotion", "good", "joy", 1), ("emotion", "awful", "disgust", 1),
           ("emotion", "good", "joy", 1)]  # a repeated row changes nothing


def post(pid, tags, place, message):
    return (pid, 0, "United States", "N/A", tags, place, False, "city", f"user_{pid}", None, "en", message,
            "Tue Jan 02 09:15:00 PST 2024")


POSTS = [
    post(1, ["Rain", "Tea"], "Austin, TX", "good good day"),
    post(2, ["rain", "RAIN"], "Texas, USA", "darn awful"),
    post(3, ["Jazz", "Owls"], "Toronto, ON", "good set"),
    post(4, ["jazz", "tea"], "United States", "quiet night"),
    post(5, ["Hiring", "Owls"], "Boston, MA", "apply now"),
    post(6, [], "Boston, MA", "no tags"),
]


@pytest.fixture(scope="module")
def tables(spark):
    return dict(
        posts=spark.createDataFrame(POSTS, schemas.POSTS),
        blocked=spark.createDataFrame([("hiring", "")], schemas.BLOCKLIST),
        states=spark.createDataFrame(STATES, schemas.STATES),
        lexicon=spark.createDataFrame(LEXICON, schemas.LEXICON),
    )


def test_counts_and_top_with_ties(tables):
    counts = P.count_tags(P.kept_posts(tables["posts"], tables["blocked"]))
    assert {r.hashtag: r.n for r in counts.collect()} == {"rain": 3, "jazz": 2, "tea": 2, "owls": 1}
    top = P.top_tags(counts, 2)
    assert sorted((r.hashtag, r.n, r.rank) for r in top.collect()) == [("jazz", 2, 2), ("rain", 3, 1), ("tea", 2, 2)]


def test_pipeline_documents_and_scores(spark, tables, scratch):
    top, selected = pipelines.trending_corpus(spark, tables["posts"], tables["blocked"], scratch, 2)
    assert sorted(r.post_id for r in selected.collect()) == [1, 2, 3, 4]
    docs = pipelines.regional_documents(spark, top, selected, tables["states"], scratch)
    got = {(r.hashtag, r.location): r.document for r in whole_documents(docs).collect()}
    assert got == {
        ("jazz", "Non-USA"): "good set\n",
        ("jazz", "Not enough information"): "quiet night\n",
        ("rain", "Texas (TX)"): "good good day\ndarn awful\ndarn awful\n",
        ("tea", "Not enough information"): "quiet night\n",
        ("tea", "Texas (TX)"): "good good day\n",
    }
    from_docs = pipelines.score_report(pipelines.document_messages(docs), tables["lexicon"])
    from_mentions = pipelines.score_report(pipelines.top_tag_mentions(selected, top, tables["states"]), tables["lexicon"])
    rows = {(r.hashtag, r.location): r for r in from_docs.collect()}
    rain = rows[("rain", "Texas (TX)")]
    assert rain.sentiment.score == pytest.approx(-0.5) and rain.sentiment.label == "negative"
    assert rain.obscenity_overall == pytest.approx(4 / 7) and rain.obscenity_pure == pytest.approx(2.0)
    assert rain.emotion == {"joy": pytest.approx(0.5), "disgust": pytest.approx(0.5)}
    quiet = rows[("tea", "Not enough information")]
    assert quiet.sentiment.label == "neutral" and quiet.emotion == {"joy": 0.0, "disgust": 0.0}
    assert sorted(map(str, from_docs.collect())) == sorted(map(str, from_mentions.collect()))


def test_large_lookup_path_gives_same_rows(spark, tables, monkeypatch):
    from tagscope.functions import sets
    kept_small = sorted(r.post_id for r in P.kept_posts(tables["posts"], tables["blocked"]).collect())
    monkeypatch.setattr(sets.flag_rows_with_any, "__defaults__", (0,))
    kept_large = sorted(r.post_id for r in P.kept_posts(tables["posts"], tables["blocked"]).collect())
    assert kept_small == kept_large == [1, 2, 3, 4]


def test_null_and_repeated_rows(spark, tables):
    rows = POSTS + [POSTS[0], post(7, None, None, None), post(8, [None, "Tea", None], "Austin, TX", None)]
    posts = spark.createDataFrame(rows, schemas.POSTS)
    counts = {r.hashtag: r.n for r in P.count_tags(P.kept_posts(posts, tables["blocked"])).collect()}
    assert counts == {"rain": 4, "jazz": 2, "tea": 4, "owls": 1}
