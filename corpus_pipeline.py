"""The documents' way into a training mix: rejected, deduplicated, mixed and encoded.

Each stage takes ``(spark, docs, sf_dir)`` and works on all rows that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagscope.llm.exact_dedup import exact_duplicates
from tagscope.llm.jobs import fold, tokenizer_file
from tagscope.llm.mixing import mix_sources
from tagscope.llm.pieces import PieceModel, encode
from tagscope.llm.quality import keep_good
from tagscope.llm.simhash import near_duplicates
from tagscope.llm.text import lower_ascii, pick_rows, row_key
from tagscope.session import checkpoint_root


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the labelled ones, doesn't reject."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), fold(4) != 2)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts, that of the largest id."""
    key = lambda digest: F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), digest)
    kept = exact_duplicates(docs).where("kept").select(key(F.col("text_sha256")))
    return pick_rows(docs, key(F.sha2(lower_ascii(F.col("text")), 256)), kept)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest id."""
    groups = near_duplicates(docs.select("doc_id", "text", row_key().alias("key")), carry=("key",))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    return pick_rows(docs, row_key(), groups.groupBy("group_print").agg(first.alias("first")).select("first.key"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, in whole copies."""
    mix = mix_sources(docs.select("doc_id", "text", "source", row_key().alias("key")), carry=("key",))
    copies = mix.groupBy("key").agg(F.sum("copies").alias("copies")).where("copies > 0")
    return pick_rows(docs, row_key(), copies, copies=True)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document in the mix."""
    return encode(docs, PieceModel.load(tokenizer_file("piece_bpe_32k.model")))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("source mix", mixed_documents),
    ("piece encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written and read again by the next."""
    folder = f"{checkpoint_root(spark)}/corpus-pipeline/{spark.sparkContext.applicationId}-{spark.range(1).select(F.uuid()).first()[0]}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
