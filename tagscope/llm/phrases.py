"""Collocations of two to four words, mined by best-first branch and bound.

Words are counted first, then pairs of frequent words. A pair's count bounds the score of
every longer phrase that starts or ends with it. Only the pairs whose bound reaches a
threshold grow; the threshold falls until as many phrases as asked for score above it, so
that no phrase left out can belong to the result.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: Text that is counted together before it leaves a task.
SECTION_BYTES = 8_000_000
#: Size of the table that tells tasks which pairs may matter, one byte each. Pairs that share
#: a place only cause needless counting.
SLOTS = 1 << 24
_BLOCK_BITS = 14
#: Pairs whose hashes meet in one task, about.
GROUP_PAIRS = 2_000_000
#: Pairs above the first threshold for each phrase asked for, and by how much that grows when it was too high.
FRONTIER = 4
SCALE = 2_000_000
_FREQUENT, _STARTS, _ENDS = 1, 2, 4

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Of each byte: 0 in a word, 1 between words, 2 between pieces of text that phrases don't cross.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2


class _Section:
    """Words of one language's texts: ``ids`` into the distinct ``words``, and the ``piece`` that each is in."""

    def __init__(self, lang: str, texts: list[bytes]):
        raw = np.frombuffer(b"\n".join(texts), np.uint8)
        kind = _KIND[raw]
        inside = np.concatenate([[False], kind == 0, [False]])
        turns = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = turns[::2], turns[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        coded = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(_LOWER[raw[inside[1:-1]]])).dictionary_encode()
        self.lang, self.words = lang, coded.dictionary
        self.ids = coded.indices.to_numpy().astype(np.int64)
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[starts]

    def hashes(self) -> np.ndarray:
        return word_hashes(self.lang, self.words)

    def distinct(self, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each distinct phrase of ``n`` words first occurs among the places ``at``, and how often it does."""
        code = self.ids[at]
        for i in range(1, n):
            if i > 1:
                code = np.unique(code, return_inverse=True)[1]
            code = code * len(self.words) + self.ids[at + i]
        _, first, counts = np.unique(code, return_index=True, return_counts=True)
        return at[first], counts

    def counted(self, at: np.ndarray, n: int) -> pa.RecordBatch:
        first, counts = self.distinct(at, n)
        words = [self.words.take(pa.array(self.ids[first + i])).cast(pa.string()) for i in range(n)]
        return _counts(self.lang, pc.binary_join_element_wise(*words, " "), counts)


def _counts(lang: str, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), phrases, pa.array(counts, pa.int64())], ["lang", "phrase", "f"])


def word_hashes(lang: str, words: pa.Array) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(lang.encode())
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()), np.uint64, len(words))


def pair_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _by_section(count):
    """Function for ``mapInArrow`` that applies ``count`` to the texts, some megabytes of a language at a time."""
    def run(batches):
        texts, size = defaultdict(list), 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                raw = text.as_buffer().to_pybytes()
                texts[lang.as_py()].append(raw)
                size += len(raw)
                if size >= SECTION_BYTES:
                    for key in list(texts):
                        yield from count(_Section(key, texts.pop(key)))
                    size = 0
        for key in list(texts):
            yield from count(_Section(key, texts.pop(key)))
    return run


def _count_words(section: _Section):
    yield _counts(section.lang, section.words.cast(pa.string()), np.bincount(section.ids, minlength=len(section.words)))
    yield _counts(section.lang, pa.array([""]), np.array([len(section.ids)]))  # all words


def _table(flags: DataFrame) -> np.ndarray:
    """Put ``flags(slot, flag)`` into one array of ``SLOTS`` bytes, whatever their number."""
    size = 1 << _BLOCK_BITS

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        block = np.zeros(size, np.uint8)
        np.bitwise_or.at(block, rows.column("slot").to_numpy() % size, rows.column("flag").to_numpy().astype(np.uint8))
        return pa.table({"block": pa.array([key[0].as_py()], pa.int64()), "bytes": pa.array([block.tobytes()])})

    table = np.zeros(SLOTS, np.uint8)
    distinct = flags.groupBy("slot").agg(F.bit_or("flag").alias("flag"))
    for row in distinct.groupBy(F.shiftright("slot", _BLOCK_BITS)).applyInArrow(pack, "block long, bytes binary").collect():
        table[row["block"] * size:(row["block"] + 1) * size] = np.frombuffer(row["bytes"], np.uint8)
    return table


def _slots(batches):
    """Places of phrases of one or two words in the table; further columns stay."""
    for batch in batches:
        langs, phrases = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        found = np.zeros(len(langs), np.int64)
        for i, (lang, phrase) in enumerate(zip(langs, phrases)):
            words = word_hashes(lang, pa.array(phrase.split(" ")))
            found[i] = (words if len(words) == 1 else pair_hashes(words[:1], words[1:]))[0] & np.uint64(SLOTS - 1)
        yield pa.RecordBatch.from_arrays([pa.array(found), batch.column(2)], ["slot", "flag"])


def _flagged(phrases: DataFrame, flag: Column) -> np.ndarray:
    return _table(phrases.select("lang", "phrase", flag.cast("int").alias("flag")).mapInArrow(_slots, "slot long, flag int"))


def _frequent_pairs(docs: DataFrame, words, n_words: int, min_count: int) -> np.ndarray:
    """Table of the pairs that occur ``min_count`` times, and of few others.

    Only hashes and counts move, packed; a frequent pair is one entry of each section.
    """
    groups = max(1, n_words // GROUP_PAIRS)
    kind = np.min_scalar_type(min_count)

    def pairs(section: _Section):
        table, hashes = words.value, section.hashes()
        known = (table[hashes & np.uint64(SLOTS - 1)] > 0)[section.ids]
        at = np.flatnonzero(known[:-1] & known[1:] & (section.piece[:-1] == section.piece[1:]))
        first, counts = section.distinct(at, 2)
        found = pair_hashes(hashes[section.ids[first]], hashes[section.ids[first + 1]])
        order = np.argsort(found)
        found, counts = found[order], np.minimum(counts[order], min_count).astype(kind)
        group = ((found >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
        ends = np.searchsorted(group, np.arange(groups + 1))
        parts = [(i, a, b) for i, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, *_ in parts], pa.int32()), pa.array([found[a:b].tobytes() for _, a, b in parts], pa.binary()),
                                          pa.array([counts[a:b].tobytes() for _, a, b in parts], pa.binary())], ["part", "hashes", "counts"])

    def merge(rows: pa.Table) -> pa.Table:
        read = lambda name, of: np.frombuffer(b"".join(rows.column(name).to_pylist()), of)
        hashes, counts = read("hashes", np.uint64), read("counts", kind)
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order].astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        slots = hashes[starts[np.add.reduceat(counts, starts) >= min_count]] & np.uint64(SLOTS - 1)
        return pa.table({"slot": slots.astype(np.int64), "flag": np.full(len(slots), _FREQUENT, np.int32)})

    packed = docs.mapInArrow(_by_section(pairs), "part int, hashes binary, counts binary")
    return _table(packed.groupBy("part").applyInArrow(merge, "slot long, flag int"))


def _marks(section: _Section, table: np.ndarray) -> np.ndarray:
    """Flags of the pair that starts at each word; 0 where a piece ends."""
    hashes = section.hashes()[section.ids]
    found = table[pair_hashes(hashes[:-1], hashes[1:]) & np.uint64(SLOTS - 1)]
    found[section.piece[:-1] != section.piece[1:]] = 0
    return found


def _total(docs: DataFrame, count, min_count: int) -> DataFrame:
    """Phrases ``lang, phrase, f`` that occur ``min_count`` times over all documents."""
    counted = docs.mapInArrow(_by_section(count), "lang string, phrase string, f long")
    return counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= min_count) | (F.col("phrase") == ""))


def _ratio(a: str, b: Column) -> Column:
    """``floor(SCALE * a / b)`` in exact arithmetic."""
    return F.call_function("div", F.col(a).cast("decimal(20,0)") * F.lit(SCALE), b.cast("decimal(20,0)"))


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the lowest score over all cuts as ``score``, with the counts ``l`` and ``r`` of its parts.

    A phrase with a part that isn't in ``counts`` scores below the threshold and is left out.
    """
    words = F.split("phrase", " ")
    part = lambda start, n: F.array_join(F.slice(F.col("words"), start, n), " ")
    cuts = (phrases.withColumn("words", words).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "f", "k", F.size("words").alias("n_words"), part(F.lit(1), F.col("k")).alias("left"),
                    part(F.col("k") + 1, F.size("words")).alias("right")))
    joined = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
              .withColumn("score", _ratio("f", F.col("l").cast("decimal(20,0)") + F.col("r"))))
    return (joined.groupBy("lang", "phrase", "f", "n_words").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.count(F.lit(1)).alias("cuts"))
            .where("cuts = n_words - 1").select("lang", "phrase", "f", "cut.score", "cut.l", "cut.r"))


def _surviving(phrases: DataFrame, longer: DataFrame, absorb: int) -> DataFrame:
    """Phrases without a longer one around them that occurs in ``absorb`` percent of their places.

    One word more is enough to look at: whatever holds the phrase occurs no more often than what lies between.
    """
    words = F.split("phrase", " ")
    inner = F.array(*[F.array_join(F.slice(words, start, F.size(words) - 1), " ") for start in (1, 2)])
    around = longer.select("lang", F.explode(inner).alias("phrase"), F.col("f").alias("around")).groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    return (phrases.join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(exact("around") * 100 < exact("f") * absorb, F.lit(True))).drop("around"))


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", limit: int = 2000, min_count: int = 30,
                 absorb: int = 80) -> DataFrame:
    """Best phrases of each language by how often their parts occur together.

    Texts are lower-cased in A-Z and cut at ``.,;:!?`` and line ends; phrases don't cross
    the cuts. A phrase of 2 to 4 words takes part if it occurs ``min_count`` times. For each way to
    cut it in two, its score is twice its count over the sum of its parts' counts, in
    millionths rounded down; the lowest counts, with the shortest first part among equals.
    Phrases that lie in a longer one at ``absorb`` percent of their places are left out.

    Null texts are empty; a null language is ``und``; an empty table gives an empty result.
    Returns the first ``limit`` of each language, by score, count and code points:
    ``lang, rank, phrase, a`` (its count)``, l, r`` (its parts')``, n`` (all words)``, score``.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = _total(texts, _count_words, min_count).checkpoint()
    totals = counted.where("phrase = ''").select("lang", F.col("f").alias("n"))
    words = counted.where("phrase <> ''")
    n_words = totals.agg(F.sum("n")).first()[0] or 0

    known = spark.sparkContext.broadcast(_flagged(words, F.lit(_FREQUENT)))
    frequent = spark.sparkContext.broadcast(_frequent_pairs(texts, known, n_words, min_count))

    def count_pairs(section: _Section):
        yield section.counted(np.flatnonzero(_marks(section, frequent.value)), 2)

    pairs = _total(texts, count_pairs, min_count)
    pairs = _scored(pairs, words).withColumn("starts", _ratio("f", F.col("l").cast("decimal(20,0)") + F.col("f")))
    pairs = pairs.withColumn("ends", _ratio("f", F.col("r").cast("decimal(20,0)") + F.col("f"))).checkpoint()

    done, wanted = None, limit * FRONTIER
    while done is None or not pairs.isEmpty():
        best = Window.partitionBy("lang").orderBy(F.desc("score"))
        levels = pairs.groupBy("lang", "score").agg(F.count(F.lit(1)).alias("pairs")).withColumn("pairs", F.sum("pairs").over(best))
        thresholds = (levels.groupBy("lang").agg(F.coalesce(F.max(F.when(F.col("pairs") >= wanted, F.col("score"))), F.lit(0)).alias("threshold")))
        pairs = pairs.join(thresholds, "lang").checkpoint()
        reach = lambda bound, flag: F.when(F.col(bound) >= F.col("threshold"), flag).otherwise(0)
        table = spark.sparkContext.broadcast(_flagged(pairs, F.lit(_FREQUENT) + reach("starts", _STARTS) + reach("ends", _ENDS)))
        longer = _total(texts, _grow(table), min_count).where("phrase <> ''").checkpoint()
        short = pairs.select("lang", "phrase", "f")
        scored = (pairs.select("lang", "phrase", "f", "score", "l", "r").union(
            _scored(longer, words.union(short).union(longer)).select("lang", "phrase", "f", "score", "l", "r"))
            .join(pairs.select("lang", "threshold").distinct(), "lang").where("score >= threshold"))
        found = _surviving(scored, longer, absorb).checkpoint()
        enough = found.groupBy("lang").agg(F.count(F.lit(1)).alias("found")).where(F.col("found") >= limit).select("lang")
        settled = pairs.where("threshold = 0").select("lang").union(enough).distinct().checkpoint()
        found = found.join(settled, "lang", "left_semi").drop("threshold")
        done = found if done is None else done.union(found)
        pairs = pairs.drop("threshold").join(settled, "lang", "left_anti").checkpoint()
        wanted *= FRONTIER
        table.unpersist()

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase")
    return (done.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score"))


def _grow(table):
    """Count the phrases of three and four words that the flags of their pairs leave in play."""
    def count(section: _Section):
        marks = _marks(section, table.value)
        frequent, starts, ends = (marks & flag > 0 for flag in (_FREQUENT, _STARTS, _ENDS))
        # Phrases that may reach the threshold, their parts, and those that may absorb one that does.
        yield section.counted(np.flatnonzero(frequent[:-1] & frequent[1:] & (starts[:-1] | ends[1:])), 3)
        yield section.counted(np.flatnonzero(frequent[:-2] & frequent[1:-1] & frequent[2:] & (
            starts[:-2] & (ends[1:-1] | ends[2:]) | starts[1:-1] & ends[2:])), 4)
    return count
