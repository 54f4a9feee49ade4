"""Importing the external scorer's output lines into typed score rows.

Two line forms are read:

- a printed tuple ``(u'TAG,LOCATION', "{u'label': u'L', u'score': u'S'}",
  (OVERALL, PURE), "{u'E1': u'V1', ...}")``, where only the ``u`` that marks a
  quoted string is removed, never a letter inside text;
- a JSON object with hashtag, location, sentiment {label, score},
  obscenity {overall, pure} and emotion {name: number}.

Numbers, quoted or not, read as doubles (``1e-05`` included). The key of a tuple
line splits at its first comma. Lines that fit neither form are rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import evaluate_once

NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
TUPLE_FORM = (r"^\(u?(?:'([^']*)'|\"([^\"]*)\"), \"\{([^\"]*)\}\", "
              r"\(\s*([^,()\s]+)\s*,\s*([^,()\s]+)\s*\), \"\{([^\"]*)\}\"\)$")
_PAIR = r"u?'([^']*)'\s*:\s*(?:u?'([^']*)'|([^,'\s}]+))"
_PAIRS = rf"^\s*(?:{_PAIR}\s*(?:,\s*{_PAIR}\s*)*)?$"


def _num(text: Column) -> Column:
    return F.when(text.rlike(NUMBER), F.trim(text).try_cast("double"))


def _dict_value(inner: Column, key: str) -> Column:
    pat = rf"u?'{key}'\s*:\s*(?:u?'([^']*)'|([^,'\s}}]+))"
    quoted = F.regexp_extract(inner, pat, 1)
    bare = F.regexp_extract(inner, pat, 2)
    found = inner.rlike(pat)
    return F.when(found, F.when(bare != "", bare).otherwise(quoted))


def _parse_tuple(line: Column) -> list[Column]:
    g = [F.regexp_extract(line, TUPLE_FORM, i) for i in range(1, 7)]
    key = F.when(g[0] != "", g[0]).otherwise(g[1])
    sent, emo = g[2], g[5]
    names = F.regexp_extract_all(emo, F.lit(_PAIR), 1)
    quoted = F.regexp_extract_all(emo, F.lit(_PAIR), 2)
    bare = F.regexp_extract_all(emo, F.lit(_PAIR), 3)
    values = F.zip_with(quoted, bare, lambda q, b: _num(F.when(b != "", b).otherwise(q)))
    ok = (line.rlike(TUPLE_FORM) & (F.instr(key, ",") > 0) & emo.rlike(_PAIRS)
          & F.forall(values, lambda x: x.isNotNull()))
    label = _dict_value(sent, "label")
    score = _num(_dict_value(sent, "score"))
    overall, pure = _num(g[3]), _num(g[4])
    ok = ok & label.isNotNull() & score.isNotNull() & overall.isNotNull() & pure.isNotNull()
    return [ok,
            F.substring_index(key, ",", 1),
            F.substr(key, F.instr(key, ",") + 1),
            label, score, overall, pure,
            _last_of_each(names, values)]


def _last_of_each(names: Column, values: Column) -> Column:
    """Map of names to values; a repeated name keeps its last value."""
    pairs = F.zip_with(names, values, lambda n, x: F.struct(n.alias("name"), x.alias("value")))
    once = F.array_distinct(names)
    return F.map_from_arrays(once, F.transform(once, lambda n: F.element_at(F.filter(pairs, lambda p: p["name"] == n), -1)["value"]))


def _parse_json(line: Column) -> list[Column]:
    # A mark after the line shows that the line is one element, whatever brackets it holds.
    mark = F.xxhash64(line).cast("string")
    w = F.try_parse_json(F.concat(F.lit("["), line, F.lit(',"'), mark, F.lit('"]')))
    one = (F.size(F.try_variant_get(w, "$", "array<variant>")) == 2) & (F.try_variant_get(w, "$[1]", "string") == mark)
    v = F.try_variant_get(w, "$[0]", "variant")

    def typed(path: str, kind: str) -> Column:
        return F.try_variant_get(v, path, kind)

    def is_str(path: str) -> Column:
        return F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "STRING"

    hashtag, location = typed("$.hashtag", "string"), typed("$.location", "string")
    label = typed("$.sentiment.label", "string")
    score = _num(typed("$.sentiment.score", "string"))
    overall, pure = _num(typed("$.obscenity.overall", "string")), _num(typed("$.obscenity.pure", "string"))
    emotion = F.transform_values(typed("$.emotion", "map<string,string>"), lambda _, x: _num(x))
    emo_kind = F.schema_of_variant(F.try_variant_get(v, "$.emotion", "variant"))
    emo_ok = emo_kind.startswith("OBJECT") & emotion.isNotNull() & F.forall(F.map_values(emotion), lambda x: x.isNotNull())
    ok = (w.isNotNull() & one & F.schema_of_variant(v).startswith("OBJECT")
          & is_str("$.hashtag") & is_str("$.location") & is_str("$.sentiment.label")
          & score.isNotNull() & overall.isNotNull() & pure.isNotNull() & emo_ok)
    return [ok, hashtag, location, label, score, overall, pure, emotion]


_OUT = ["hashtag", "location", "sentiment_label", "sentiment_score", "obscenity_overall",
        "obscenity_pure", "emotion"]


def parse_score_lines(score_lines: DataFrame) -> DataFrame:
    """Every score line once: ``fits``, the parsed columns, and the text of lines that fit neither form."""
    line = F.coalesce(F.col("line"), F.lit(""))
    is_tuple = line.startswith("(")
    t, j = _parse_tuple(line), _parse_json(line)
    cols = {name: F.when(is_tuple, a).otherwise(b) for a, b, name in zip(t[1:], j[1:], _OUT)}
    fits = F.coalesce(F.when(is_tuple, t[0]).otherwise(j[0]), F.lit(False))
    parsed = evaluate_once(score_lines, fits=fits, **cols)
    return parsed.select("run_id", "score_file", "line_no", F.when(~F.col("fits"), F.col("line")).alias("line"), *_OUT, "fits")


def parsed_scores(parsed: DataFrame) -> DataFrame:
    """The typed score rows among ``parse_score_lines``."""
    return parsed.where("fits").select("run_id", "score_file", "line_no", *_OUT)


def import_score_lines(score_lines: DataFrame) -> DataFrame:
    """Typed score rows of the lines that fit either form."""
    return parsed_scores(parse_score_lines(score_lines))


def rejected_score_lines(score_lines: DataFrame) -> DataFrame:
    """Lines that fit neither form, with file, line number and text."""
    return parse_score_lines(score_lines).where("not fits").select("run_id", "score_file", "line_no", "line")
