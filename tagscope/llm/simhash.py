"""SimHash near-duplicate detection with a generalised pigeonhole search.

Two fingerprints within distance ``d`` agree closely on at least one of ``m`` groups of
bits: for thresholds t_1..t_m that add up to ``d - m + 1``, some group i differs in at most
t_i bits. The groups hold correlated bits, the thresholds are chosen to make the fewest
probes and candidates, and every candidate is verified on all 64 bits.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import checkpoint_root

BITS = 64
#: Fingerprints compared with each other in one task at most; larger buckets are split into pairs of blocks.
BLOCK = 2048


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles, as an unsigned number.

    Words are split at ASCII white space and lower-cased in A-Z. Each shingle, repeats
    included, votes with the bits of its XXH64 (seed 42); a bit is set if over half of the
    votes set it. A text with fewer words is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    spans = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    votes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in spans), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(votes), 1 << 16):  # bounded memory for very long texts
        ones += np.unpackbits(votes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(votes)).view(np.uint64)[0])


def _fingerprints(shingle: int):
    @F.arrow_udf("long")
    def apply(texts: pa.Array) -> pa.Array:
        found = (fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts.cast(pa.large_binary()))
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))
    return apply


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _correlation(prints: DataFrame) -> np.ndarray:
    """Absolute correlation of each two bits over all fingerprints."""
    def partial(batches):
        total = np.zeros((BITS + 1, BITS + 1), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            bits = np.hstack([bits, np.ones((len(bits), 1), np.float32)])
            total += np.rint(bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size), "n": total.ravel()})

    sums = prints.mapInArrow(partial, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    both = np.zeros((BITS + 1) ** 2)
    for row in sums:
        both[row["at"]] = row["n"]
    both = both.reshape(BITS + 1, BITS + 1) / max(both[-1], 1)
    mean = both[-1, :-1]
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    return np.abs(both[:-1, :-1] - np.outer(mean, mean)) / np.outer(spread, spread)


def bit_groups(correlation: np.ndarray, m: int) -> list[list[int]]:
    """Split the bits into ``m`` groups of nearly equal size that hold correlated bits together."""
    free, groups = set(range(BITS)), []
    for i in range(m):
        size = BITS // m + (i < BITS % m)
        group = [max(free, key=lambda b: (correlation[b, sorted(free)].sum(), -b))]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (correlation[b, group].sum(), -b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds (-1 or more) that add up to ``total`` at the least sum of costs.

    ``costs[i][t]`` is the cost of threshold t in group i; threshold -1 skips the group.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for have, (paid, chosen) in best.items():
            for t in range(-1, len(cost)):
                option = (paid + (cost[t] if t >= 0 else 0.0), [*chosen, t])
                if have + t not in step or option < step[have + t]:
                    step[have + t] = option
        best = step
    return best[total]


def _mask(bits) -> int:
    return sum(1 << b for b in bits)


def plan_probes(prints: DataFrame, distance: int) -> list[int]:
    """Bit masks such that fingerprints within ``distance`` are equal under one mask at least.

    A group with threshold t gives a mask for each choice of t of its bits to ignore. The
    number of groups and the thresholds follow from the fingerprints' own counts: probes
    to send, and candidates, which are the pairs that are equal on a whole group, at most
    doubled by each ignored bit. Both count as the rows that move for them: a fingerprint
    meets ``BLOCK`` others in one row.
    """
    if distance == 0:
        return [_mask(range(BITS))]
    correlation = _correlation(prints)
    splits = [bit_groups(correlation, m) for m in range(2, distance + 2)]
    masks = sorted({_signed(_mask(g)) for split in splits for g in split})
    keys = prints.select("fp", F.explode(F.array(*[F.lit(x).cast("long") for x in masks])).alias("mask"))
    pairs = {row["mask"]: row["pairs"] for row in
             keys.groupBy("mask", F.col("fp").bitwiseAND(F.col("mask")).alias("key")).agg(F.count(F.lit(1)).cast("double").alias("n"))
             .groupBy("mask").agg(F.sum(F.col("n") * (F.col("n") - 1) / 2).alias("pairs")).collect()}
    n = prints.count()
    options = []
    for split in splits:
        total = distance - len(split) + 1
        costs = [[comb(len(g), t) * (n + 2 ** t * 2 * pairs.get(_signed(_mask(g)), 0.0) / BLOCK) for t in range(total + len(split))]
                 for g in split]
        options.append((*allocate(costs, total), split))
    _, thresholds, split = min(options, key=lambda o: o[0])
    return [_mask(set(g) - set(skip)) for g, t in zip(split, thresholds) if t >= 0 for skip in combinations(g, t)]


def spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints as all pairs within ``distance`` do, one fewer than members at most."""
    links, rest = [], np.unique(values)
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            # On signed numbers, bitwise_count counts the bits of the absolute value.
            near = np.bitwise_count((rest ^ at).view(np.uint64)) <= distance
            if near.any():
                found = rest[near]
                links += [(int(at), int(x)) for x in found]
                queue += list(found)
                rest = rest[~near]
    return links


def _verified(distance: int):
    @F.arrow_udf("array<struct<src: long, dst: long>>")
    def apply(buckets: pa.Array) -> pa.Array:
        flat = buckets.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(buckets.value_lengths().to_numpy(zero_copy_only=False))
        found = [[{"src": a, "dst": b} for a, b in spanning_links(flat[s:e], distance)] for s, e in zip([0, *ends], ends)]
        return pa.array(found, pa.list_(pa.struct([("src", pa.int64()), ("dst", pa.int64())])))
    return apply


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``src, dst`` that connect all distinct fingerprints ``fp`` within ``distance`` of each other.

    No bucket is cut short: one with more than ``BLOCK`` members is split into blocks, and
    each two of its blocks meet in a task of their own. Only such buckets are looked up; all
    others gather their members at once.
    """
    masks = F.array(*[F.lit(_signed(x)).cast("long") for x in plan_probes(prints, distance)])
    probes = prints.select("fp", F.explode(masks).alias("mask")).withColumn("key", F.col("fp").bitwiseAND(F.col("mask")))
    large = (probes.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK)
             .select("mask", "key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    met = (probes.join(large, ["mask", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", block)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .groupBy("mask", "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
           .agg(F.collect_list("fp").alias("fps")).where(F.size("fps") > 1))
    return met.select(F.explode(_verified(distance)("fps")).alias("link")).select("link.*").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    distance: int = 3, carry: tuple[str, ...] = ()) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Null counts as the empty text, whose fingerprint is zero and links like any other.
    Repeated rows come back as often as they occur. ``component_id`` is the smallest id in
    the group, ignoring null ids; it is null if all are null. An empty table gives an empty
    result. Returns ``doc_id, fingerprint`` (16 hex digits)``, component_id, group_print``
    (the group's smallest fingerprint) and the columns named in ``carry``.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), _fingerprints(shingle)(F.col(text_col)).alias("fp"), *carry).checkpoint()
    ids = rows.groupBy("fp").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    prints = ids.select("fp")
    groups = connected_components(prints.withColumnRenamed("fp", "node"), near_links(prints, distance))
    members = ids.join(groups.toDF("fp", "group_print"), "fp").checkpoint()
    smallest = members.groupBy("group_print").agg(F.min("doc_id").alias("component_id"))
    labels = members.select("fp", "group_print").join(smallest, "group_print")
    return rows.join(labels, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "group_print", *carry)
