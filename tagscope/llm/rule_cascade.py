"""Quality rules as a short-circuit cascade, ordered by what each rejects per unit of cost."""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

_SPACES = " \t\n\x0b\x0c\r"
#: Words in a window; a text repeats itself where such a window occurs again.
WINDOW = 8
#: Length of the longest text in the sample that rules are timed on.
SAMPLE_CHARS = 20_000


@dataclass(frozen=True)
class Rule:
    """A condition under which a row is rejected; null doesn't reject."""

    name: str
    rejects: Column


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _joined(spans: Column, step: int) -> Column:
    """Hashes of spans twice as long: each span with the one ``step`` places on."""
    return F.zip_with(F.slice(spans, 1, F.greatest(F.size(spans) - step, F.lit(0))),
                      F.slice(spans, step + 1, F.greatest(F.size(spans), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def _covered(windows: Column) -> Column:
    """Number of words in windows whose hash occurs twice or more."""
    def repeated(pairs: Column) -> Column:
        same = lambda e, at: (e["hash"] == F.get(pairs, at)["hash"])
        return F.sort_array(F.transform(
            F.filter(pairs, lambda e, i: F.coalesce(same(e, i - 1), F.lit(False)) | F.coalesce(same(e, i + 1), F.lit(False))),
            lambda e: e["at"]))

    pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    steps = lambda at: F.zip_with(at, F.slice(at, 2, F.greatest(F.size(at), F.lit(1))),
                                  lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return _with(_with(pairs, repeated), lambda at: F.aggregate(steps(at), F.lit(0), lambda total, x: total + x))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in an eight-word window found at least twice among ``words``."""
    windows = _with(_joined(words, 1), lambda two: _with(_joined(two, 2), lambda four: _joined(four, 4)))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(
        _with(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_covered(w))))


def text_counts(text: Column) -> Column:
    """Struct of the counts that quality rules build on; null counts as the empty text.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, those of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier one;
    ``n_repeat_words``, see ``repeated_words``.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACES)) != "")
    n_dup_lines = _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return _with(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        n_dup_lines.cast("long").alias("n_dup_lines"), repeated_words(w).cast("long").alias("n_repeat_words")))


def order_rules(df: DataFrame, rules: list[Rule], sample_rows: int = 1000) -> list[Rule]:
    """Rules by rejected rows per second, highest first, as measured on the first ``sample_rows`` rows of ``df(text, ...)``.

    Spark reads only as many partitions as hold them, and very long texts are left out, so
    the sample has the same size whatever the table's. The order affects how long a cascade
    takes, never its verdicts.
    """
    spark = df.sparkSession
    rows = df.where(F.length("text") <= SAMPLE_CHARS).take(sample_rows)
    sample = spark.createDataFrame(rows, df.schema).repartition(spark.sparkContext.defaultParallelism)
    checkpoint_root(spark)
    sample = sample.checkpoint()

    def seconds(*columns: Column) -> float:
        began = time.perf_counter()
        sample.select(*columns).write.format("noop").mode("overwrite").save()
        return time.perf_counter() - began

    hits = sample.agg(*[F.count_if(r.rejects).alias(str(i)) for i, r in enumerate(rules)]).first()
    idle = seconds(F.lit(1))
    gain = {r.name: hits[i] / max(seconds(r.rejects) - idle, 1e-4) for i, r in enumerate(rules)}
    return sorted(rules, key=lambda r: -gain[r.name])


def passes(rules: list[Rule]) -> Column:
    """True if no rule rejects; a rule is evaluated only where all before it let the row pass."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(False)).otherwise(verdict)
    return verdict


def corpus_rules(text: Column, counts: Column) -> list[Rule]:
    """Rules for prose: mean word length, symbols, repeated lines, capitals."""
    n = counts["n_words"]
    return [
        Rule("word_length", (counts["word_chars"] < 2 * n) | (counts["word_chars"] > 15 * n)),
        Rule("symbols", counts["n_symbols"] * 10 > n * 2),
        Rule("repeated_lines", counts["n_dup_lines"] * 100 > 30 * F.regexp_count(text, F.lit(r"(?m)^.*\S.*$"))),
        Rule("capitals", F.regexp_count(text, F.lit(r"\p{Lu}")) * 2 > counts["word_chars"]),
    ]


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict for every document.

    ``base_failed`` marks texts under 20 words, or with over 30% of words in repeated
    windows. ``kept`` needs the base and every rule of ``corpus_rules`` passed. Null and
    empty texts fail the base; repeated rows are judged alike; an empty table gives an
    empty result. Returns ``doc_id``, the counts, ``base_failed`` and ``kept``.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("counts", text_counts(F.col("text")))
    rules = order_rules(rows, corpus_rules(F.col("text"), F.col("counts")))
    n = F.col("counts.n_words")
    judged = rows.withColumn("base_failed", (n < 20) | (F.col("counts.n_repeat_words") * 100 > n * 30))
    return judged.select("doc_id", "counts.*", "base_failed", (~F.col("base_failed") & passes(rules)).alias("kept"))
