"""The operators applied to the corpus tables of a data folder, with production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from . import language_id
from .chat import format_chats
from .exact_dedup import exact_duplicates
from .mixing import mix_sources
from .phrases import mine_phrases
from .pieces import PieceModel, decode, encode
from .quality import score_quality
from .rule_cascade import apply_quality_rules
from .simhash import near_duplicates
from .token_counts import count_tokens
from .url_filter import judge_pages, page_links

#: Hosts and paths whose pages are blocked or allowed.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def fold(folds: int) -> Column:
    """Fold of a document, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _held_out(folds: int, held: int) -> Column:
    return F.coalesce(fold(folds) == held, F.lit(False)).alias("held_out")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which web pages the URL rules allow, with redirects and canonical links followed."""
    pages = _table(spark, root, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return judge_pages(pages, rules, page_links(pages))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a quarter of the labelled ones is held out of training."""
    scored = score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"), fold(4) != 2)
    return scored.select("doc_id", _held_out(4, 2), "score", "predicted")


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation in the chat format, with its roles repaired."""
    return format_chats(_table(spark, root, "conversations"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    model = PieceModel.load(tokenizer_file("piece_bpe_32k.model", tokenizers))
    encoded = encode(_table(spark, root, "documents"), model)
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", decode(F.col("piece_ids"), model).alias("decoded"))


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document; each data folder has a cache of its own beside the checkpoints."""
    path = tokenizer_file("byte_bpe_50k.json", tokenizers)
    cache = f"{checkpoint_root(spark)}/token-counts/{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    return count_tokens(_table(spark, root, "documents"), path, cache)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of training."""
    docs = _table(spark, root, "documents")
    found = language_id.identify(docs, language_id.train(docs.where(fold(3) != 1)))
    return found.select("doc_id", _held_out(3, 1), "lang_pred", "score")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and rule verdict of every document."""
    return apply_quality_rules(_table(spark, root, "documents"))


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which document stands for each group of identical texts."""
    return exact_duplicates(_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group it belongs to."""
    return near_duplicates(_table(spark, root, "documents")).select("doc_id", "fingerprint", "component_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mix_sources(_table(spark, root, "documents")).drop("copies")


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The best collocations of each language."""
    return mine_phrases(_table(spark, root, "documents"))
