"""Shared column helpers for document texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word: a longest run of characters other than space and the controls U+0009 to U+000D.
WORD = r"[^\x20\x09-\x0D]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; null becomes the empty string.

    ``lower`` is the faster function and gives the same result unless the text holds
    capital letters beyond ASCII.
    """
    text = F.coalesce(text, F.lit(""))
    other_capitals = text.rlike(r"[\p{javaUpperCase}\p{Lt}&&[^A-Z]]")
    return F.when(other_capitals, F.translate(text, _UPPER, _UPPER.lower())).otherwise(F.lower(text))


def unused_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not have yet (Spark's names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Key of a document row: equal for rows with the same id and text only; never null."""
    text = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    return F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit(":"), text)


def pick_rows(df: DataFrame, key: Column, chosen: DataFrame, copies: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``chosen(key)``, one for each key.

    With ``copies``, ``chosen(key, copies)`` says how often each comes back. The rows move
    once, by key; all columns stay, whatever their names.
    """
    own, rank, times = (unused_name(df, x) for x in ("row_key", "row_rank", "row_copies"))
    chosen = chosen.toDF(own, *([times] if copies else []))
    found = df.withColumn(own, key).join(chosen, own, "inner" if copies else "left_semi")
    found = found.withColumn(rank, F.row_number().over(Window.partitionBy(own).orderBy(own))).where(F.col(rank) == 1)
    if copies:
        found = found.withColumn(rank, F.explode(F.sequence(F.lit(1), F.col(times).cast("int"))))
    return found.drop(own, rank, times)
