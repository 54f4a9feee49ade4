"""Compare Spark results with DuckDB results as multisets of normalized rows."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["posts", "post_lines", "blocked_tags", "state_codes", "lexicon", "score_lines",
          "report_current", "sentiment_labels"]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    """Hashable, tolerance-aware form of a result value."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            return tuple(sorted((norm(k), norm(x)) for k, x in zip(v["key"], v["value"])))
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def spark_rows(df) -> Counter:
    cols = df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(con, sql: str, cols: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(row[i]) for i in idx) for row in rel.fetchall())


def diff(df, con, sql: str, show: int = 5) -> str | None:
    """None when equal, else a short description of the differences."""
    a = spark_rows(df)
    b = duck_rows(con, sql, df.columns)
    if a == b:
        return None
    only_a = list((a - b).elements())
    only_b = list((b - a).elements())
    return (f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows; "
            f"only spark {len(only_a)}: {sorted(map(str, only_a))[:show]}; "
            f"only duckdb {len(only_b)}: {sorted(map(str, only_b))[:show]}")
