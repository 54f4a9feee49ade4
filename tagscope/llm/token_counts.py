"""Token counts of documents behind a cache of content digests."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer, pre_tokenizers

from ..session import checkpoint_root
from ..sources.storage import list_children

#: Words whose counts a Python process remembers, about: the first it meets, so all frequent ones.
MEMO_WORDS = 200_000
# White space as the byte-level split pattern has it: Python's, without U+001C to U+001F.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
_WORD = rf" ?[{_LETTER}]++(?=[\x00-@\[-`{{-\x7f]|\Z)"
_CHUNKS = re.compile(rf"{_WORD}| ?{_OTHER}+|{_SPACE}+(?!{_OTHER})|{_SPACE}+")
_IS_WORD = re.compile(rf" ?[{_LETTER}]+\Z")


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is visible, else the next from U+0100."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_BYTES = _byte_characters()


class TokenCounter:
    """Counts tokens as ``Tokenizer.encode`` does, without added special tokens.

    A byte-level tokenizer never joins two words, so each word is encoded once and its
    count remembered. Texts that hold an added token's string, and all texts of other
    tokenizers, are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        split = self.tokenizer.pre_tokenizer
        self.by_word = (isinstance(split, pre_tokenizers.ByteLevel) and split.use_regex and not split.add_prefix_space
                        and self.tokenizer.normalizer is None)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memo: dict[str, int] = {}

    def _whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def count(self, text: str) -> int:
        if not self.by_word or any(t in text for t in self.added):
            return self._whole(text)
        chunks = _CHUNKS.findall(text)
        known = list(map(self.memo.get, chunks))
        total = sum(filter(None, known))
        if None in known:
            total += sum(self._chunk(c) for c, n in zip(chunks, known) if n is None)
        return total

    def _chunk(self, chunk: str) -> int:
        if _IS_WORD.match(chunk):  # one word to the tokenizer, so its model can be asked directly
            n = len(self.tokenizer.model.tokenize(chunk.encode().decode("latin-1").translate(_BYTES)))
        else:
            n = self._whole(chunk)
        if len(self.memo) < MEMO_WORDS:
            self.memo[chunk] = n
        return n


#: One counter for each tokenizer in a Python process, shared by its tasks.
_COUNTERS: dict[str, TokenCounter] = {}


def _counter(definition: str):
    @F.arrow_udf(LongType())
    def apply(texts: pa.Array) -> pa.Array:
        version = hashlib.sha256(definition.encode()).hexdigest()
        if version not in _COUNTERS:
            _COUNTERS[version] = TokenCounter(definition)
        return pa.array((_COUNTERS[version].count(t.as_py()) for t in texts), pa.int64())
    return apply


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """Count every text's tokens, encoding only texts that the cache hasn't seen.

    The cache, a Parquet table at ``cache_path``, holds ``content, tokenizer, n_tokens``,
    keyed by the SHA-256 of the text and of the tokenizer's file, so another version of the
    tokenizer never reads its counts. One document stands for each missing digest; its text
    is encoded and the count appended. A run that stops before the append leaves the cache
    as it was; counts that two runs append twice agree.

    Null counts as the empty text. Repeated rows come back as often as they occur; an empty
    table gives an empty result. Returns ``doc_id, n_bytes, n_tokens, over_limit``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       F.unhex(F.sha2(text, 256)).alias("content")).checkpoint()
    schema = "content binary, tokenizer string, n_tokens long"

    def cached() -> DataFrame:
        if not list_children(spark, cache_path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(cache_path)

    known = cached().where(F.col("tokenizer") == version)
    # The key of a document's row: texts are joined by it, so copies don't meet in one task. Structs compare null ids as equal.
    key = lambda doc, content: F.struct(F.col(doc).alias("doc_id"), content.alias("content")).alias("key")
    missing = (rows.groupBy("content").agg(F.min("doc_id").alias("doc_id")).join(known, "content", "left_anti")
               .select(key("doc_id", F.col("content"))))
    content = F.unhex(F.sha2(text, 256))
    (docs.select(text.alias("text"), key(id_col, content))
     .join(missing, "key", "left_semi")
     .withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))).where("copy = 1")
     .select("key.content", F.lit(version).alias("tokenizer"), _counter(definition)("text").alias("n_tokens"))
     .write.mode("append").parquet(cache_path))
    counts = cached().where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return rows.join(counts, "content").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
