"""Language identification by cross-parsing with suffix automata."""

from __future__ import annotations

import re
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

#: Labelled documents that a language is learnt from, and characters of each, at most.
TRAIN_DOCS, TRAIN_CHARS = 200, 200
#: Bytes that are parsed in one go; a phrase ends there.
STRETCH = 1024
#: Texts parsed side by side.
BATCH = 2000
_LETTERS = re.compile(r"[^\W\d_]+")
_RESULT = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])


def _letters_only(word: str) -> list[str]:
    """Words left without number signs such as U+00B2 or U+2167, which the pattern takes for letters."""
    return "".join(c if c.isalpha() else " " for c in word).split()


class SuffixAutomaton:
    """All substrings of a text, or of its bytes, as the smallest automaton that accepts them."""

    def __init__(self, text: str | bytes):
        self.moves: list[dict] = [{}]
        length, link, last = [0], [-1], 0
        for ch in text:
            new, at = len(length), last
            length.append(length[last] + 1)
            link.append(0)
            self.moves.append({})
            while at >= 0 and ch not in self.moves[at]:
                self.moves[at][ch] = new
                at = link[at]
            if at >= 0:
                to = self.moves[at][ch]
                if length[to] == length[at] + 1:
                    link[new] = to
                else:
                    copy = len(length)
                    length.append(length[at] + 1)
                    link.append(link[to])
                    self.moves.append(dict(self.moves[to]))
                    link[to] = link[new] = copy
                    while at >= 0 and self.moves[at].get(ch) == to:
                        self.moves[at][ch] = copy
                        at = link[at]
            last = new

    def phrases(self, text: str) -> int:
        """Number of longest matches, taken one after another, that make up ``text``.

        A character that the automaton doesn't know is a phrase of its own.
        """
        count, state, moves = 1, 0, self.moves
        for ch in text:
            to = moves[state].get(ch)
            if to is None:
                count += state != 0
                to = moves[0].get(ch)
                if to is None:
                    count += 1
                    to = 0
            state = to
        return count - (state == 0)


class LanguageModel:
    """One suffix automaton for each language, over labelled text in UTF-8.

    Bytes keep an automaton's table small whatever the script: a row for each state and a
    column for each byte that occurs, with the next state and the phrases that end.
    """

    def __init__(self, texts: dict[str, str]):
        self.languages = sorted(texts)
        # Bits to name a phrase: where in the training text it starts.
        self.bits = np.array([log2(len(texts[x].encode()) + 2) for x in self.languages])
        self.columns, self.tables = [], []
        for language in self.languages:
            moves = SuffixAutomaton(texts[language].encode()).moves
            column = np.zeros(256, np.int32)  # column 0 stands for all bytes that never occur
            column[sorted(moves[0])] = np.arange(1, len(moves[0]) + 1)
            # Without a way on, the phrase ends and the next starts at the root.
            restart = np.ones(len(moves[0]) + 1, np.int32)
            restart[column[list(moves[0])]] = np.array(list(moves[0].values())) * 4
            table = np.tile(restart + 1, (len(moves), 1))
            table[0] -= 1
            for state, ways in enumerate(moves):
                table[state, column[list(ways)]] = np.array(list(ways.values()), np.int32) * 4
            self.columns.append(column)
            self.tables.append(table)

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Number of longest matches that make up each text, a row for each language.

        Texts are parsed in stretches of ``STRETCH`` bytes, all of a batch side by side.
        """
        raw = np.frombuffer(b"".join(texts), np.uint8)
        sizes = np.array([len(x) for x in texts])
        parts = -(-sizes // STRETCH)
        of = np.repeat(np.arange(len(texts)), parts)
        part = np.arange(len(of)) - np.repeat(np.cumsum(parts) - parts, parts)
        lengths = np.minimum(sizes[of] - part * STRETCH, STRETCH)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, of = ((np.cumsum(sizes) - sizes)[of] + part * STRETCH)[order], lengths[order], of[order]
        alive = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), side="left")
        found = []
        for column, table in zip(self.columns, self.tables):
            state, count = np.zeros(len(of), np.int32), np.ones(len(of), np.int64)
            for i, n in enumerate(alive):
                step = table[state[:n], column[raw[starts[:n] + i]]]
                count[:n] += step & 3
                state[:n] = step >> 2
            found.append(np.bincount(of, count - (state == 0), len(texts)))
        return np.array(found)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language with the cheapest phrases for each text, and 1 minus its cost over the runner-up's.

        ``und`` with score 0 for null, for texts without letters, and if there is no language.
        """
        words = [normalised(t) for t in texts]
        if not self.languages or not texts:
            return [("und", 0.0)] * len(texts)
        costs = self.phrases([w.encode() for w in words]) * self.bits[:, None]
        best = costs.argmin(axis=0)
        ranked = np.sort(costs, axis=0)
        scores = 1 - ranked[0] / ranked[1] if len(costs) > 1 else np.ones(len(texts))
        return [(self.languages[i], float(x)) if w != " " else ("und", 0.0) for i, x, w in zip(best, scores, words)]


def normalised(text: str | None) -> str:
    """The text's words in lower case, with a space around each; only letters count."""
    words = _LETTERS.findall(text.lower()) if text else []
    return " ".join(["", *[w for x in words for w in ([x] if x.isalpha() else _letters_only(x))], ""]) or " "


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn each language from a bounded sample of its labelled text.

    The sample holds ``TRAIN_DOCS`` documents of each language, those of lowest id hash, and
    ``TRAIN_CHARS`` characters from the start of each, so that no long document crowds out the
    others. Rows without a language or an id are left out.
    """
    order = F.xxhash64("id")
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    first = Window.partitionBy("lang").orderBy("order")
    # Only ids are ranked, and each task hands on no more of them than the sample has.
    cuts = (rows.where("lang is not null and id is not null and text is not null").select("lang", order.alias("order"))
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= TRAIN_DOCS)
            .groupBy("lang").agg(F.max("order").alias("cut")).collect())
    if not cuts:
        return LanguageModel({})
    cut = F.create_map(*[F.lit(x) for row in cuts for x in (row["lang"], row["cut"])])
    sample = rows.where(order <= cut[F.col("lang")]).select("lang", order.alias("order"), F.left("text", F.lit(TRAIN_CHARS)).alias("text"))
    texts: dict[str, str] = {}
    for row in sorted(sample.collect(), key=lambda r: (r["lang"], r["order"], r["text"] or "")):
        texts[row["lang"]] = texts.get(row["lang"], "") + normalised(row["text"])
    return LanguageModel(texts)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    ``und`` with score 0 stands for null, for texts without a letter, and for all texts if
    the model knows no language. Repeated rows are judged alike; an empty table gives an
    empty result. Returns ``doc_id, lang_pred, score``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_RESULT)
    def predict(texts: pa.Array) -> pa.Array:
        found = [x for at in range(0, len(texts), BATCH) for x in shared.value.predict(texts.slice(at, BATCH).to_pylist())]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())], ["lang_pred", "score"])

    return docs.select(F.col(id_col).alias("doc_id"), predict(text_col).alias("found")).select("doc_id", "found.*")
