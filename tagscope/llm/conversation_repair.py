"""Repair of damaged conversations at the least cost, by a parallel Viterbi search.

A conversation may open with a system turn; then user and assistant turns alternate, and
an assistant has the last word. Turns are kept, given another role, deleted or inserted.
Long conversations are cut into chunks. The cost of each way to go on after a chunk is
guessed at first, and chunks whose guess was wrong run again until all costs fit together
but for constants. A forward pass then reads off the edits.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from ..session import checkpoint_root

#: Turns in a chunk, at most. A chunk's turns take one character each.
CHUNK_TURNS = 1 << 15
#: Edits and what they cost; a truncated turn costs more unless it is deleted.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
_SPACE = r"\x20\x09-\x0D"

# States of a conversation: empty, after the system turn, after a user turn, after an assistant's.
_STATES = range(4)
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
#: The role that may be inserted or given in each state.
_NEXT_ROLE = "uuau"
_ROLES = {"u": "user", "a": "assistant"}
# A turn's sign: its role's initial, as a capital if the turn is truncated; o for other roles.
_FORCED = "-"

Costs = tuple[int, ...]


def _with_inserts(costs: list[float]) -> Costs:
    """Least costs when turns may be inserted first, less their minimum."""
    for _ in _STATES:
        costs = [min(c, INSERT + costs[_AFTER[s, _NEXT_ROLE[s]]]) for s, c in enumerate(costs)]
    return tuple(int(c - min(costs)) for c in costs)


#: Costs at a conversation's end, which must be empty or with the assistant's turn last.
END = _with_inserts([0, float("inf"), float("inf"), 0])


def _edits(state: int, sign: str) -> list[tuple[str, int, int]]:
    """Edits of a turn in ASCII order: initial, cost and the state that follows."""
    found = [("D", DELETE, state)]
    if sign != _FORCED:
        more, role = TRUNCATED * sign.isupper(), sign.lower()
        if (state, role) in _AFTER:
            found.append(("K", KEEP + more, _AFTER[state, role]))
        found.append(("R", REROLE + more, _AFTER[state, _NEXT_ROLE[state]]))
    return found


@lru_cache(maxsize=None)
def _before(sign: str, after: Costs) -> Costs:
    """Costs before a turn, by the state that it is met in, from those after it; both count from their minimum.

    Few such vectors exist, so each pair is worked out once.
    """
    return _with_inserts([min(cost + after[to] for _, cost, to in _edits(s, sign)) for s in _STATES])


@lru_cache(maxsize=None)
def _step(sign: str, state: int, after: Costs) -> tuple[str, int]:
    """The ASCII-least among the cheapest edits up to and with this turn, and the state that follows."""
    costs = [min(cost + after[to] for _, cost, to in _edits(s, sign)) for s in _STATES]
    best = list(costs)
    for _ in _STATES:
        best = [min(c, INSERT + best[_AFTER[s, _NEXT_ROLE[s]]]) for s, c in enumerate(best)]
    done = ""
    while True:
        inserted = _AFTER[state, _NEXT_ROLE[state]]
        options = [(e, to) for e, cost, to in _edits(state, sign) if cost + after[to] == best[state]]
        if INSERT + best[inserted] == best[state]:
            options.append(("I", inserted))
        edit, state = min(options)
        done += edit
        if edit != "I":
            return done, state


def start_costs(signs: str, end: Costs) -> Costs:
    """Costs at a chunk's start, from those at its end."""
    for sign in reversed(signs):
        end = _before(sign, end)
    return end


def trace(signs: str, end: Costs, state: int, is_last: bool) -> tuple[str, int]:
    """The chunk's edits, one for each turn with insertions before it, and the state at its end."""
    after = [end]
    for sign in reversed(signs):
        after.append(_before(sign, after[-1]))
    edits = []
    for sign, costs in zip(signs, reversed(after[:-1])):
        edit, state = _step(sign, state, costs)
        edits.append(edit)
    while is_last and state in (1, 2):
        edits.append("I")
        state = _AFTER[state, _NEXT_ROLE[state]]
    return "".join(edits), state


_COSTS = ArrayType(IntegerType())


@F.arrow_udf(_COSTS)
def _start_costs(signs: pa.Array, ends: pa.Array) -> pa.Array:
    return pa.array([start_costs(s.as_py(), tuple(e.as_py())) for s, e in zip(signs, ends)], pa.list_(pa.int32()))


@F.arrow_udf(_COSTS)
def _exits(signs: pa.Array, ends: pa.Array) -> pa.Array:
    """State at a chunk's end for each state at its start."""
    return pa.array([[trace(s.as_py(), tuple(e.as_py()), state, False)[1] for state in _STATES] for s, e in zip(signs, ends)],
                    pa.list_(pa.int32()))


_DONE = StructType([
    StructField("edits", StringType()), StructField("cost", LongType()),
    StructField("turns", ArrayType(StructType([StructField("place", LongType()), StructField("at", LongType()), StructField("role", StringType())])))])


@F.arrow_udf(_DONE)
def _repaired(signs: pa.Array, ends: pa.Array, states: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
    """Edits of a chunk, their cost, and its turns afterwards.

    ``at`` names the turn that was there before, null for an inserted one; ``role`` is the new role, null if kept.
    """
    found = []
    for sign, end, state, first, last in zip(*(x.to_pylist() for x in (signs, ends, states, firsts, lasts))):
        edits, _ = trace(sign, tuple(end), state, last)
        turns, cost, i, inserted = [], 0, 0, 0
        for edit in edits:
            # Two turns at most are inserted at one place, so four numbers for each turn order all.
            place = 4 * (first + i) + inserted
            if edit == "I":
                turns.append((place, None, _ROLES[_NEXT_ROLE[state]]))
                cost, inserted, state = cost + INSERT, inserted + 1, _AFTER[state, _NEXT_ROLE[state]]
                continue
            if edit == "D":
                cost += DELETE
            else:
                role = _NEXT_ROLE[state] if edit == "R" else sign[i].lower()
                turns.append((place, first + i, _ROLES[role] if edit == "R" else None))
                cost, state = cost + (REROLE if edit == "R" else KEEP) + TRUNCATED * sign[i].isupper(), _AFTER[state, role]
            i, inserted = i + 1, 0
        found.append({"edits": edits, "cost": cost, "turns": [dict(zip(("place", "at", "role"), t)) for t in turns]})
    return pa.array(found, pa.struct([("edits", pa.string()), ("cost", pa.int64()), ("turns", pa.list_(pa.struct([
        ("place", pa.int64()), ("at", pa.int64()), ("role", pa.string())])))]))


def _judged(turns: DataFrame, chunk_turns: int) -> DataFrame:
    """Turns in order, without their texts: ``conv, turn, said`` (digest of role and text)``, initial, fault, at, chunk``.

    Range partitions keep a long conversation's turns in order over many tasks. ``at`` rises
    by one from turn to turn within a chunk.
    """
    text, role = F.col("text"), F.col("role")
    light = turns.select(
        "conv", "turn", "role", _said(role, text).alias("said"), F.left(role, F.lit(1)).alias("initial"),
        F.when(~text.rlike(f"[^{_SPACE}]"), "blank").when(~text.rlike(rf"[.!?][{_SPACE}]*\z"), "truncated").alias("flaw"))
    order = ["conv", "turn", "role", "said"]
    rows = light.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    # Aggregated before the shuffle, so a turn that is said over and over doesn't meet in one task.
    firsts = rows.groupBy("conv", "said").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("is_first"))
    fault = F.when(F.col("flaw") == "blank", "blank").when(F.col("is_first").isNull(), "duplicate").otherwise(F.col("flaw"))
    return (rows.join(firsts, "at", "left")
            .select("conv", "turn", "said", "initial", fault.alias("fault"), "at", F.floor(F.col("at") / chunk_turns).alias("chunk")))


def _said(role: Column, text: Column) -> Column:
    return F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))


def _chunks(rows: DataFrame) -> DataFrame:
    """One row for each chunk with its signs, counts of faults and the initials at its ends."""
    initial = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    sign = (F.when(F.col("fault").isin("blank", "duplicate"), _FORCED).when(F.col("fault") == "truncated", F.upper(initial))
            .otherwise(initial))
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    joined = lambda field: F.array_join(F.transform("turns", lambda x: x[field]), "")
    return (rows.groupBy("conv", "chunk")
            .agg(F.sort_array(F.collect_list(F.struct("at", sign.alias("sign"), initial.alias("initial")))).alias("turns"),
                 count("blank"), count("duplicate"), count("truncated"))
            .select("conv", "chunk", "blank", "duplicate", "truncated", F.col("turns")[0]["at"].alias("first"),
                    joined("sign").alias("signs"), joined("initial").alias("initials")))


def _settled(chunks: DataFrame) -> DataFrame:
    """Costs at the end and state at the start of every chunk of the conversations that have several."""
    end = F.array(*map(F.lit, END))
    by_conv = Window.partitionBy("conv")
    in_order = by_conv.orderBy("chunk")
    several = (chunks.select("conv", "chunk").withColumn("n", F.count(F.lit(1)).over(by_conv)).where("n > 1").select("conv", "chunk"))
    signs = chunks.select("conv", "chunk", "signs").join(several, ["conv", "chunk"]).checkpoint()
    # As if the conversation ended after each chunk.
    costs = signs.select("conv", "chunk", end.alias("end"), _start_costs("signs", end).alias("start")).checkpoint()
    while True:
        costs = costs.withColumn("next", F.coalesce(F.lead("start").over(in_order), end)).checkpoint()
        wrong = costs.where(F.col("next") != F.col("end")).select("conv", "chunk", "next")
        if wrong.isEmpty():
            break
        again = wrong.join(signs, ["conv", "chunk"]).select("conv", "chunk", F.col("next").alias("end"), _start_costs("signs", "next").alias("start"))
        costs = costs.where(F.col("next") == F.col("end")).select("conv", "chunk", "end", "start").union(again)
    # The states are passed on along each conversation: four numbers for a chunk.
    exits = signs.join(costs.select("conv", "chunk", "end"), ["conv", "chunk"]).select("conv", "chunk", "end", _exits("signs", "end").alias("exits"))
    passed = exits.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("chunk", "exits", "end"))).alias("all"))
    return (passed.select("conv", F.explode(F.arrays_zip("all", _entries(F.transform("all", lambda x: x["exits"])).alias("state"))).alias("x"))
            .select("conv", F.col("x.all.chunk").alias("chunk"), F.col("x.all.end").alias("end"), F.col("x.state").alias("state")))


@F.arrow_udf(_COSTS)
def _entries(conversations: pa.Array) -> pa.Array:
    """State at each chunk's start."""
    found = []
    for chunks in conversations:
        states = [0]
        for exits in chunks.as_py()[:-1]:
            states.append(exits[states[-1]])
        found.append(states)
    return pa.array(found, pa.list_(pa.int32()))


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", chunk_turns: int = CHUNK_TURNS) -> tuple[DataFrame, DataFrame]:
    """Find and apply the cheapest edits that make every conversation legal.

    Turns are taken by number, nulls first, equal numbers by role and digest. Blank turns and repeats
    (role and text seen earlier in the conversation) must go; a turn that doesn't end in one
    of ``.!?`` counts as truncated. Among equally cheap edits, the ASCII-least string of
    initials wins (D, I, K, R). Null roles and texts count as one space. A null conversation
    id is an id like any other. Empty tables give empty results.

    Returns two tables: one row for each conversation with the number of ``blank``,
    ``duplicate`` and ``truncated`` turns, of ``illegal`` neighbours by role, ``gaps`` in the
    turn numbers, the ``cost`` and the edits as ``audit``; and the repaired turns ``conv_id,
    place, role, text``, in order of ``place``.
    """
    checkpoint_root(turns.sparkSession)
    space = lambda c: F.coalesce(F.col(c), F.lit(" "))
    # Structs compare null ids as equal, unlike join keys.
    turns = turns.select(F.struct(F.col(conv_col).alias("id")).alias("conv"), F.col(turn_col).alias("turn"),
                         space(role_col).alias("role"), space(text_col).alias("text"))
    rows = _judged(turns, chunk_turns).checkpoint()
    chunks = _chunks(rows).checkpoint()
    settled = _settled(chunks)
    by_conv = Window.partitionBy("conv").orderBy("chunk")
    done = (chunks.withColumn("last", F.lead("chunk").over(by_conv).isNull()).join(settled, ["conv", "chunk"], "left")
            .withColumn("done", _repaired("signs", F.coalesce("end", F.array(*map(F.lit, END))), F.coalesce("state", F.lit(0)), "first", "last"))
            .select("conv", "chunk", "blank", "duplicate", "truncated", "initials", "done.*").checkpoint())

    joined = lambda field: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("chunk", field))), lambda x: x[field]), "")
    # Neighbours that are legal overlap, so they are looked for ahead.
    legal = F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    numbers = rows.groupBy("conv", "turn").agg(F.count(F.lit(1)).alias("n"))
    gaps = numbers.groupBy("conv").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    summary = (done.groupBy("conv")
               .agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "cost")], joined("initials").alias("initials"),
                    joined("edits").alias("audit"))
               .join(gaps, "conv")
               .select(F.col("conv.id").alias(conv_col), "gaps", "blank", "duplicate", "truncated",
                       (F.length("initials") - 1 - legal).cast("long").alias("illegal"), "cost", "audit"))

    edited = done.select("conv", F.explode("turns").alias("t")).select("conv", "t.*")
    inserted = edited.where("at is null").select("conv", "place", "role", F.lit("").alias("text"))
    # A turn that stays is the only one of its conversation with this role and text, or the first of equal rows.
    stay = (edited.where("at is not null").select("at", "place", F.col("role").alias("new_role"))
            .join(rows.select("at", "conv", "said"), "at").drop("at"))
    said = turns.withColumn("said", _said(F.col("role"), F.col("text"))).drop("turn")
    kept = (said.join(stay, ["conv", "said"]).withColumn("copy", F.row_number().over(Window.partitionBy("conv", "said").orderBy("place")))
            .where("copy = 1").select("conv", "place", F.coalesce("new_role", "role").alias("role"), "text"))
    return summary, kept.union(inserted).select(F.col("conv.id").alias(conv_col), "place", "role", "text")
