"""Every stage of the corpus pipeline keeps the right rows, whole, also of odd tables.

All texts are made up for these tests.
"""

from collections import Counter

import pytest

import corpus_pipeline as stages

SCHEMA = "doc_id long, text string, source string, row_key string, copies int, component_id int"
PLAIN = " ".join(f"word{i}" for i in range(300))
ROWS = [(1, None, "a"), (2, "", "b"), (3, "Same text here", "a"), (4, "same TEXT here", None), (4, "same TEXT here", None), (None, "same text here", "b"),
        (5, PLAIN, "a"), (6, PLAIN.replace("word150 ", "other "), "b"), (7, "Über das Wetter spricht man gern.", "a"), (None, None, None)]


def table(spark, rows):
    return spark.createDataFrame([(*r, "mine", 7, 8) for r in rows], SCHEMA)


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_one_of_equal_texts_stays(spark):
    kept = rows_of(stages.distinct_documents(spark, table(spark, ROWS), ""))
    assert kept == Counter((*r, "mine", 7, 8) for r in [ROWS[1], ROWS[3], *ROWS[6:9]])


def test_one_of_near_duplicates_stays(spark):
    kept = rows_of(stages.dissimilar_documents(spark, table(spark, [ROWS[i] for i in (1, 3, 6, 7, 8)]), ""))
    assert kept == Counter((*ROWS[i], "mine", 7, 8) for i in (1, 3, 6, 8))


def test_mix_takes_whole_rows(spark):
    docs = table(spark, [(i, f"{PLAIN} {i}", "abc"[i % 3]) for i in range(60)] + ROWS[:2])
    mixed = rows_of(stages.mixed_documents(spark, docs, ""))
    assert set(mixed) <= set(rows_of(docs)) and max(mixed.values()) <= 2
    words = Counter()
    for row, times in mixed.items():
        words[row[2]] += times * len((row[1] or "").split())
    # Weights 5, 2, 1 of 150% of all words; a source is taken twice at most, and the rest is shared out again.
    for source, target in {"a": 2, "b": 5 / 3, "c": 5 / 6}.items():
        assert words[source] == pytest.approx(target * 20 * 301, rel=0.1)


def test_classifier_keeps_good_texts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stages.good_documents(spark, docs, folder)
    assert kept.columns == docs.columns
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").collect()}
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    share = {q: sum(i in ids for i in labels if labels[i] == q) / sum(x == q for x in labels.values()) for q in (0, 1)}
    assert share[1] > 0.9 and share[0] < 0.1


def test_stages_of_no_documents(spark, data_dir):
    for _, stage in stages.STAGES:
        assert stage(spark, table(spark, []), f"{data_dir}/sf0.001").collect() == []
