"""Cross-parsing with made-up texts: scripts without spaces, number signs, and equality with a plain parse."""

import random

from tagscope.llm.language_id import STRETCH, LanguageModel, SuffixAutomaton, normalised, train

TEXTS = {"ja": "きょうはいいてんきですねあしたはあめがふるでしょうからかさをもっていきます", "zh": "今天天气很好我们去公园散步吧明天可能会下雨请带上雨伞",
         "en": " the old bridge over the river was closed in the winter when the lamp went out "}


def test_scripts_without_spaces_and_number_signs():
    model = LanguageModel(TEXTS)
    got = model.predict(["あしたはいいてんきでしょう", "明天天气很好", "the river in winter", "½ ²", "①② Ⅷ", "", None, "x²"])
    assert [x for x, _ in got] == ["ja", "zh", "en", "und", "und", "und", "und", got[-1][0]] and got[-1][0] != "und"
    assert all(0 <= score <= 1 for _, score in got)


def test_phrases_of_many_texts_equal_single_parses():
    rnd = random.Random(4)
    model = LanguageModel(TEXTS)
    texts = [normalised("".join(rnd.choice("theriv んで明天 é") for _ in range(n))).encode() for n in (0, 1, 5, 80, 900, 4000)]
    for language, row in zip(model.languages, model.phrases(texts)):
        automaton = SuffixAutomaton(TEXTS[language].encode())
        assert list(row) == [sum(automaton.phrases(t[i:i + STRETCH]) for i in range(0, len(t), STRETCH)) for t in texts]


def test_training_skips_rows_without_language(spark):
    rows = [(1, "a b", "x"), (2, None, "x"), (None, "c", "x"), (3, "d e", None), (4, "f", "y")]
    assert train(spark.createDataFrame(rows, "doc_id int, text string, lang string")).languages == ["x", "y"]
    assert train(spark.createDataFrame([], "doc_id int, text string, lang string")).languages == []
