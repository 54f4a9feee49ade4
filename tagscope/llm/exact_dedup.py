"""Exact deduplication of documents by content-defined chunk recipes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import lower_ascii

#: A chunk ends after the first sentence or line end beyond 1,000 characters, or at 8,000.
#: Equal texts give equal chunks. After an edit, two texts share chunks again from where both end one.
CHUNK = r"(?s).{1000,8000}?[.!?\n](?=\s)|.{1,8000}"


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def verify_chunks(texts: DataFrame) -> None:
    """Check that every chunk identifier (SHA-256) of column ``text`` stands for one content.

    Distinct chunks move once, whatever number of documents holds them. Raises
    ``ValueError`` if two contents share an identifier, so no document is ever dropped
    for a text that differs from its own.
    """
    distinct = (texts.select(F.explode(_chunks(F.col("text"))).alias("chunk"))
                .select(F.sha2("chunk", 256).alias("chunk_id"), "chunk").distinct())
    if not distinct.groupBy("chunk_id").count().where("count > 1").isEmpty():
        raise ValueError("two different chunks have the same SHA-256 digest")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are identical after lower-casing A-Z.

    Every text becomes a recipe, the ordered list of its chunks' verified identifiers;
    recipes are compared in place of texts, so long documents do not move to be compared.
    Of equal texts the row with the largest id stays; null counts as the empty text, and
    a null id is smaller than any other. Repeated rows come back as often as they occur,
    one of them kept at most. An empty table gives an empty result. Other columns are
    ignored. Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), lower_ascii(F.col(text_col)).alias("text"))
    verify_chunks(texts)
    # Copies of a row are counted first: a hot text then spreads over its documents' ids.
    rows = (texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"),
                         F.transform(_chunks(F.col("text")), lambda c: F.unhex(F.sha2(c, 256))).alias("recipe"))
            .groupBy("doc_id", "text_sha256", "recipe").agg(F.count(F.lit(1)).alias("copies")).checkpoint())
    groups = rows.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size"))
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")
    return (rows.join(groups, "recipe").select("doc_id", "keep_id", "group_size", "text_sha256", copy)
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256"))
