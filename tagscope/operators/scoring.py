"""Lexicon scoring of text groups: sentiment, obscenity and emotion.

Tokens are maximal runs of Unicode letters, digits and apostrophes in the
lowercased text. The caller's lexicon has rows (kind, term, label, weight) with
kind ``sentiment``, ``obscenity`` or ``emotion``.

- sentiment: score = matched weight / matched tokens; label by the sign of score.
- obscenity: overall = matched weight / all tokens; pure = matched weight / matched tokens.
- emotion: each label's share of all matched emotion weight; every lexicon label is present.

A zero denominator gives 0.0. All measures are ratios of sums, so a group's
scores can be computed from its mentions without building its document: the
sums are aggregated per group with a map-side partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import evaluate_once
from ..functions.sets import INLINE_LIMIT
from ..functions.text import tokens
from ..sources.lookups import lexicon_rows


@dataclass
class PreparedLexicon:
    """The lexicon pivoted to one row per term, plus its emotion labels.

    A small lexicon has a column ``e0..e{n-1}`` for each emotion label; a large one keeps a
    term's emotions as ``emotions array<struct<label, weight>>`` and its labels in a subquery.
    """
    by_term: DataFrame          # term, s_w, o_w and the emotions
    labels: list[str] | Column  # emotion labels, sorted
    terms: list[str] | None     # all terms when few enough to inline, else None
    sentiment_terms: list[str] | None
    obscenity_terms: list[str] | None


def prepare_lexicon(lexicon: DataFrame, limit: int = INLINE_LIMIT) -> PreparedLexicon:
    """Pivot the lexicon to one row per term.

    A lexicon of at most ``limit`` rows is read to the driver once and pivoted
    there into a small local table, which joins as a broadcast; a larger one is
    pivoted by a distributed aggregation and joined as adaptive execution decides.
    """
    lex = lexicon_rows(lexicon)
    rows = lex.select("kind", "term", "label", "weight").limit(limit + 1).collect()
    if len(rows) <= limit:
        return _pivot_locally(lexicon.sparkSession, rows)
    is_emotion = (F.col("kind") == "emotion") & F.col("label").isNotNull()
    weight = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("weight")))
    emotion = F.when(is_emotion & F.col("weight").isNotNull(), F.struct("label", F.col("weight").cast("long").alias("weight")))
    return PreparedLexicon(
        by_term=lex.groupBy("term").agg(weight("sentiment").alias("s_w"), weight("obscenity").alias("o_w"),
                                        F.collect_list(emotion).alias("emotions")),
        labels=lex.where(is_emotion).agg(F.sort_array(F.collect_set("label"))).scalar(),
        terms=None,
        sentiment_terms=None,
        obscenity_terms=None,
    )


def _pivot_locally(spark, rows) -> PreparedLexicon:
    labels = sorted({r["label"] for r in rows if r["kind"] == "emotion" and r["label"] is not None})
    pos = {lab: i for i, lab in enumerate(labels)}
    table: dict[str, list] = {}
    for r in rows:
        if r["weight"] is None:
            continue
        entry = table.setdefault(r["term"], [None] * (2 + len(labels)))
        slot = {"sentiment": 0, "obscenity": 1}.get(r["kind"])
        if slot is None and r["kind"] == "emotion" and r["label"] is not None:
            slot = 2 + pos[r["label"]]
        if slot is not None:
            entry[slot] = (entry[slot] or 0) + int(r["weight"])
    schema = "term string, s_w bigint, o_w bigint" + "".join(f", e{i} bigint" for i in range(len(labels)))
    by_term = spark.createDataFrame([(t, *v) for t, v in sorted(table.items())], schema)
    return PreparedLexicon(
        by_term=F.broadcast(by_term),
        labels=labels,
        terms=sorted(table),
        sentiment_terms=sorted(t for t, v in table.items() if v[0] is not None),
        obscenity_terms=sorted(t for t, v in table.items() if v[1] is not None),
    )


def token_sums(df: DataFrame, keys: list[str], text: str, lex: PreparedLexicon) -> DataFrame:
    """Per key: n_rows, n_tokens and the matched sums and counts of every measure.

    Only tokens that are lexicon terms are exploded (when the term list is small
    enough to inline), then matched to the pivoted lexicon by a broadcast hash
    join; rows without any match are kept through an outer explode. With a large
    lexicon, terms are counted per key first, see ``_sums_by_term``.
    """
    if lex.terms is None:
        return _sums_by_term(df, keys, text, lex)
    with_toks = evaluate_once(df.select(*keys, text), __toks=tokens(text))
    toks = F.col("__toks")
    matched = F.filter(toks, lambda t: t.isin(lex.terms)) if lex.terms else F.array().cast("array<string>")
    exploded = with_toks.select(*keys, F.size(toks).alias("__nt"),
                                F.posexplode_outer(matched).alias("__pos", "term"))
    joined = exploded.join(lex.by_term, "term", "left")
    first = F.col("__pos").isNull() | (F.col("__pos") == 0)
    e_cols = [f"e{i}" for i in range(len(lex.labels))]
    aggs = [
        F.count_if(first).alias("n_rows"),
        F.coalesce(F.sum(F.when(first, F.col("__nt"))), F.lit(0)).cast("long").alias("n_tokens"),
        F.coalesce(F.sum("s_w"), F.lit(0)).cast("long").alias("s_sum"),
        F.count("s_w").alias("s_n"),
        F.coalesce(F.sum("o_w"), F.lit(0)).cast("long").alias("o_sum"),
        F.count("o_w").alias("o_n"),
    ] + [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in e_cols]
    return joined.groupBy(*keys).agg(*aggs)


def _sums_by_term(df: DataFrame, keys: list[str], text: str, lex: PreparedLexicon) -> DataFrame:
    """``token_sums`` with a lexicon of any size; ``emotions`` maps every emotion label to its sum.

    Terms are counted per key before they meet the lexicon, so a very common word is one
    row of each key. A null term stands for the row itself and counts the rows.
    """
    terms = F.concat(F.array(F.lit(None).cast("string")), tokens(text))
    counts = df.select(*keys, F.explode(terms).alias("term")).groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("n"))
    matched = counts.join(lex.by_term, "term", "left").select(*keys, "term", "n", "s_w", "o_w", F.posexplode_outer("emotions").alias("__pos", "emotion"))
    first = F.coalesce("__pos", F.lit(0)) == 0  # a term with several emotions has as many rows
    total = lambda value, where: F.coalesce(F.sum(F.when(first & where, value)), F.lit(0)).cast("long")
    n, s_w, o_w = F.col("n"), F.col("s_w"), F.col("o_w")
    names = ["n_rows", "n_tokens", "s_sum", "s_n", "o_sum", "o_n"]
    values = [total(n, F.col("term").isNull()), total(n, F.col("term").isNotNull()), total(n * s_w, s_w.isNotNull()),
              total(n, s_w.isNotNull()), total(n * o_w, o_w.isNotNull()), total(n, o_w.isNotNull())]
    by_label = matched.groupBy(*keys, F.col("emotion.label").alias("label")).agg(
        *[v.alias(c) for c, v in zip(names, values)], F.sum(n * F.col("emotion.weight")).alias("weight"))
    emotion = F.when(F.col("label").isNotNull(), F.struct("label", "weight"))
    sums = by_label.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in names], F.map_from_entries(F.collect_list(emotion)).alias("found"))
    weights = F.transform("labels", lambda x: F.coalesce(F.try_element_at("found", x), F.lit(0)))
    return evaluate_once(sums, labels=lex.labels).select(*keys, *names, F.map_from_arrays("labels", weights).alias("emotions"))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, 0.0 when den is 0."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d != 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def sentiment_label(score: str | Column) -> Column:
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > 0, "positive").when(s < 0, "negative").otherwise("neutral")


def emotion_map(lex: PreparedLexicon) -> Column:
    """Map of every emotion label to its share of the matched emotion weight."""
    if isinstance(lex.labels, Column):
        total = F.aggregate(F.map_values("emotions"), F.lit(0).cast("long"), lambda a, b: a + b)
        return F.transform_values("emotions", lambda _, weight: ratio(weight, total))
    if not lex.labels:
        return F.create_map().cast("map<string,double>")
    e_cols = [F.col(f"e{i}") for i in range(len(lex.labels))]
    total = e_cols[0]
    for c in e_cols[1:]:
        total = total + c
    return F.map_from_arrays(F.array(*[F.lit(x) for x in lex.labels]),
                             F.array(*[ratio(c, total) for c in e_cols]))


def scores_from_sums(sums: DataFrame, keys: list[str], lex: PreparedLexicon) -> DataFrame:
    """Report columns from the sums of ``token_sums``."""
    score = ratio("s_sum", "s_n")
    return sums.select(
        *keys,
        F.struct(score.alias("score"), sentiment_label(score).alias("label")).alias("sentiment"),
        ratio("o_sum", "n_tokens").alias("obscenity_overall"),
        ratio("o_sum", "o_n").alias("obscenity_pure"),
        emotion_map(lex).alias("emotion"),
    )


def score_groups(df: DataFrame, keys: list[str], text: str, lexicon: DataFrame) -> DataFrame:
    """Report rows (keys, sentiment, obscenity_overall, obscenity_pure, emotion) per key."""
    lex = prepare_lexicon(lexicon)
    return scores_from_sums(token_sums(df, keys, text, lex), keys, lex)


def sentiment_by(df: DataFrame, keys: list[str], text: str, lexicon: DataFrame) -> DataFrame:
    """Per key: number of rows, sentiment score and label over all rows' text together."""
    lex = prepare_lexicon(lexicon)
    sums = token_sums(df, keys, text, lex)
    score = ratio("s_sum", "s_n")
    return sums.select(*keys, "n_rows", score.alias("score"), sentiment_label(score).alias("label"))


def token_counts(df: DataFrame, keys: list[str], text: str) -> DataFrame:
    """Per key: token occurrences and distinct tokens of all rows' text."""
    per_row = df.select(*keys, tokens(text).alias("__t"))
    total = per_row.groupBy(*keys).agg(F.coalesce(F.sum(F.size("__t")), F.lit(0)).cast("long").alias("n_tokens"))
    distinct = (per_row.select(*keys, F.explode("__t").alias("__tok")).distinct()
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_distinct")))
    return (total.join(distinct, keys, "left")
            .select(*keys, "n_tokens", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct")))
