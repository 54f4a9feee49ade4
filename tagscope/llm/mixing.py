"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks."""

from __future__ import annotations

from heapq import heapify, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import WORD

#: Words in a block, the unit in which sources get their share.
BLOCK_WORDS = 16
#: Documents in a shard, about; a source with more documents has several shards.
SHARD_DOCS = 50_000
# Columns of the plan: what is taken from each shard of a source.
_PLAN = pa.schema({"source": pa.string(), "shard": pa.int32(), "shard_words": pa.int64(), "source_size": pa.int64(),
                   "target": pa.float64(), "quota": pa.int64()})


def capped_targets(sizes: np.ndarray, weights: np.ndarray, total: float, cap: float) -> np.ndarray:
    """Split ``total`` by weight, no target above ``cap`` times its source's size.

    What a full source can't take is shared again among the others by weight, until none
    is above; if all are full, the rest of the total is left out.
    """
    limit, open_, targets = cap * sizes, sizes > 0, np.zeros(len(sizes))
    left = float(total)
    while open_.any():
        share = left * weights / weights[open_].sum()
        full = open_ & (share >= limit)
        if not full.any():
            targets[open_] = share[open_]
            break
        targets[full] = limit[full]
        left -= limit[full].sum()
        open_ &= ~full
    return targets


def apportion(votes: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë: seats go one by one to the highest quotient votes / (2 * seats held + 1).

    The seats of all but the last few rounds are given at once: with a divisor slightly too
    large, rounding votes / divisor hands out no seat that the quotients would not.
    """
    votes = np.asarray(votes, float)
    if seats <= 0 or votes.sum() <= 0:
        return np.zeros(len(votes), np.int64)
    held = np.maximum(np.ceil(votes * max(seats - len(votes), 0) / votes.sum() - 0.5), 0).astype(np.int64)
    best = [(-v / (2 * h + 1), i) for i, (v, h) in enumerate(zip(votes.tolist(), held.tolist()))]
    heapify(best)
    for _ in range(seats - int(held.sum())):
        i = best[0][1]
        held[i] += 1
        heapreplace(best, (-votes[i] / (2 * held[i] + 1), i))
    return held


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, cap: float = 2.0, seed: int = 7,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Take words from every source until the mix has its target weights.

    Sources in code point order, null last, get ``weights`` in turn and share ``share``
    times all words; a source gives ``cap`` times its own words at most. Each source's
    target becomes a whole number of blocks, spread over its shards, both by Sainte-Laguë.
    A shard's documents stand in seeded order; its quota takes that sequence of words from
    the start, as often as it needs, so no document exceeds ``ceil(cap)`` passes and reruns
    agree. Sizes are counted over all documents; only one row for each source and shard
    reaches the driver.

    Null texts have no words, and a table without words takes none. Repeated rows count as
    separate documents. Returns ``doc_id, size, source_size, target, taken, copies``:
    ``taken`` counts words with repeats, ``copies`` is the same in whole documents, for
    users who can't cut one (a pass that takes half of a document or more counts). Columns
    named in ``carry`` come along.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *carry).checkpoint()
    shards = sized.groupBy(F.col("source").alias("of")).agg(F.ceil(F.count(F.lit(1)) / SHARD_DOCS).alias("shards"))
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    sized = (sized.join(F.broadcast(shards), F.col("source").eqNullSafe(F.col("of"))).withColumn("order", order)
             .withColumn("shard", F.pmod("order", "shards").cast("int")).drop("of", "shards"))
    parts = sized.groupBy("source", "shard").agg(F.sum("size").alias("words")).toPandas()
    quotas = _quotas(parts, weights, share, cap)
    plan = spark.createDataFrame(pa.Table.from_pylist([dict(zip(_PLAN.names, row)) for row in quotas], _PLAN))
    before = (F.sum("size").over(Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size")
                                 .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size"))
    placed = sized.withColumn("before", before).alias("d").join(
        plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.shard") == F.col("p.shard")))
    passes = F.when(F.col("shard_words") > 0, F.floor(F.col("quota") / F.col("shard_words"))).otherwise(0)
    rest = F.col("quota") - passes * F.col("shard_words")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return placed.select("doc_id", "size", "source_size", "target", (passes * F.col("size") + part).cast("long").alias("taken"),
                         (passes + ((2 * part >= F.col("size")) & (part > 0)).cast("int")).cast("int").alias("copies"), *carry)


def _shard_quotas(words: np.ndarray, blocks: int, cap: float) -> np.ndarray:
    """Words to take from each shard of a source; what a full shard can't take goes to those with room."""
    limit = np.floor(cap * words).astype(np.int64)
    wanted = apportion(words, blocks) * BLOCK_WORDS
    quotas = np.minimum(wanted, limit)
    room = limit - quotas
    return quotas + np.clip((wanted - quotas).sum() - (np.cumsum(room) - room), 0, room)


def _quotas(parts, weights: tuple[float, ...], share: float, cap: float) -> list[tuple]:
    """Words to take from each source and shard."""
    parts = parts.sort_values("shard")
    sources = sorted(parts["source"].unique(), key=lambda s: (s is None, s or ""))
    by_source = {s: (g["shard"].to_numpy(), g["words"].to_numpy()) for s, g in parts.groupby("source", dropna=False)} if len(parts) else {}
    by_source = {None if s != s else s: v for s, v in by_source.items()}
    sizes = np.array([by_source[s][1].sum() for s in sources], float)
    weight = np.array([weights[i % len(weights)] for i in range(len(sources))], float)
    targets = capped_targets(sizes, weight, share * sizes.sum(), cap)
    blocks = apportion(targets, round(targets.sum() / BLOCK_WORDS))
    rows = []
    for source, size, target, n in zip(sources, sizes, targets, blocks):
        shard, words = by_source[source]
        for k, w, q in zip(shard, words, _shard_quotas(words, int(n), cap)):
            rows.append((source, int(k), int(w), int(size), float(target), int(q)))
    return rows
