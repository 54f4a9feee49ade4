"""Chat formatting with the cheapest repair of each conversation's roles.

Legal conversations may open with a system turn; then user and assistant take turns,
user first. Dynamic programming over these states finds the cheapest edits: merging a turn
into the one before, giving it another role, or inserting an empty turn.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from ..session import checkpoint_root

#: States of a conversation: nothing yet, or the role of its last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, GUESS, INSERT = 1, 2, 1, 3
FAR = 10 ** 9
#: Turns in a part. Longer conversations have several, repaired in different tasks.
PART_TURNS = 256
NAMES = ("", "system", "user", "assistant")


def _steps() -> dict[int, list[list[tuple[int, str, tuple[int, ...]]]]]:
    """For a turn of each role (0: unknown), from and to each state: cost, action, inserted roles."""
    table = {}
    for role in range(4):
        # Nothing becomes a system turn if it can as well be a user's.
        relabel = [0 if role == to else (RELABEL if role else GUESS) + (to == SYSTEM) for to in range(4)]
        best = [[(FAR, "", ())] * 4 for _ in range(4)]
        for at in range(4):
            paths = [((), at)] + [((a,), a) for a in NEXT[at]] + [((a, b), b) for a in NEXT[at] for b in NEXT[a]]
            for inserted, last in paths:
                for to in NEXT[last]:
                    option = (INSERT * len(inserted) + relabel[to], "turn", inserted)
                    best[at][to] = min(best[at][to], option)
            if at != START:
                best[at][at] = min(best[at][at], (MERGE + relabel[at], "merge", ()))
        table[role] = best
    return table


STEPS = _steps()


def costs(roles: list[int]) -> list[int]:
    """Least cost from each state to each other over these turns, row by row."""
    total = [[0 if a == b else FAR for b in range(4)] for a in range(4)]
    for role in roles:
        step = STEPS[role]
        total = [[min(min(row[m] + step[m][b][0] for m in range(4)), FAR) for b in range(4)] for row in total]
    return [x for row in total for x in row]


def repair(roles: list[int], entry: int, leave: int) -> list[tuple[int, str, tuple[int, ...]]]:
    """The cheapest edits that lead from state ``entry`` to ``leave``: new role, action, inserted roles for each turn."""
    best = [[0 if s == entry else FAR for s in range(4)]]
    for role in roles:
        best.append([min(best[-1][m] + STEPS[role][m][b][0] for m in range(4)) for b in range(4)])
    found, to = [], leave
    for i in range(len(roles), 0, -1):
        step = STEPS[roles[i - 1]]
        at = min(range(4), key=lambda m: (best[i - 1][m] + step[m][to][0], m))
        found.append((to, *step[at][to][1:]))
        to = at
    return found[::-1]


def route(parts: list[list[int]]) -> list[int]:
    """States between the spans of a conversation, from the spans' costs; any role may end it."""
    best, back = [0, FAR, FAR, FAR], []
    for cost in parts:
        choice = [min(range(4), key=lambda m: (best[m] + cost[4 * m + b], m)) for b in range(4)]
        best = [best[m] + cost[4 * m + b] for b, m in enumerate(choice)]
        back.append(choice)
    state = min(range(4), key=lambda b: (best[b], b))
    states = [state]
    for choice in reversed(back):
        state = choice[state]
        states.append(state)
    return states[::-1]


def escaped(text: str) -> str:
    r"""Text whose ``<|`` can't be taken for a role mark: a backslash parts the two characters."""
    return text.replace("<|", "<\\|")


def render(edits: list[tuple[int, str, tuple[int, ...]]], texts: list[str]) -> str:
    """Text of repaired turns; the parts of a conversation can simply be joined."""
    out = []
    for (role, action, inserted), text in zip(edits, map(escaped, texts)):
        out += [f"<|{NAMES[r]}|>\n\n" for r in inserted]
        out.append(f"{text}\n" if action == "merge" else f"<|{NAMES[role]}|>\n{text}\n")
    return "".join(out)


def extended(total: list[int], cost: list[int]) -> tuple[list[int], list[int]]:
    """Add a part to the costs ``total`` of the parts before it.

    Also gives the state between them on the cheapest way from each state to each other.
    """
    between = [min(range(4), key=lambda m: (total[4 * a + m] + cost[4 * m + b], m)) for a in range(4) for b in range(4)]
    return [min(total[i // 4 * 4 + m] + cost[4 * m + i % 4], FAR) for i, m in enumerate(between)], between


_UNMOVED = [0 if a == b else FAR for a in range(4) for b in range(4)]
_ARROW_PART = pa.schema([("conv_id", pa.int64()), ("first", pa.int64()), ("span", pa.int64()), ("at", pa.int64()), ("roles", pa.list_(pa.int32())),
                         ("texts", pa.list_(pa.string())), ("total", pa.list_(pa.int32())), ("between", pa.list_(pa.int32()))])
_PART = "conv_id long, first long, span long, at long, roles array<int>, texts array<string>, total array<int>, between array<int>"
_PLACED = "first long, at long, part long, entry int, leave int"
_SHOWN = StructType([StructField("rendered", StringType()), StructField("n_turns", IntegerType()), StructField("cost", IntegerType())])


def _parts(batches):
    """Cut sorted turns into parts of one conversation and ``PART_TURNS`` turns at most.

    The parts of a conversation in one task are a span, named by its first part's number.
    """
    conv, roles, texts, at, span, total = None, [], [], 0, 0, _UNMOVED

    def part():
        nonlocal total
        total, between = extended(total, costs(roles))
        return pa.RecordBatch.from_pylist([{"conv_id": conv, "first": 0, "span": span, "at": at, "roles": roles, "texts": texts,
                                            "total": total, "between": between}], schema=_ARROW_PART)
    ready = []
    for batch in batches:
        for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            other = key != conv or key is None
            if roles and (other or len(roles) == PART_TURNS):
                ready.append(part())
                at, roles, texts = at + 1, [], []
                if other:
                    span, total = at, _UNMOVED
            conv = key
            roles.append(ROLES.get((role or "").strip().lower(), 0))
            texts.append(text or "")
        if ready:
            yield from pa.Table.from_batches(ready).combine_chunks().to_batches()
            ready = []
    if roles:
        yield part()


def _placed(batches):
    """States before and after each part, from the last part of a span to its first."""
    current = state = None
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if (row["first"], row["span"]) != current:
                current, state = (row["first"], row["span"]), row["leave"]
            before = row["between"][4 * row["entry"] + state]
            found.append((row["first"], row["at"], row["before"] + row["at"] - row["span"], before, state))
            state = before
        if found:
            columns = zip(("first", "at", "part", "entry", "leave"), zip(*found), (pa.int64(),) * 3 + (pa.int32(),) * 2)
            yield pa.RecordBatch.from_pydict({name: pa.array(values, kind) for name, values, kind in columns})


@F.arrow_udf(ArrayType(IntegerType()))
def _routes(parts: pa.Array) -> pa.Array:
    return pa.array([route(p) for p in parts.to_pylist()], pa.list_(pa.int32()))


@F.arrow_udf(_SHOWN)
def _render(roles: pa.Array, texts: pa.Array, entry: pa.Array, leave: pa.Array) -> pa.Array:
    found = []
    for r, t, a, b in zip(*(x.to_pylist() for x in (roles, texts, entry, leave))):
        edits = repair(r, a, b)
        new = sum((action == "turn") + len(inserted) for _, action, inserted in edits)
        found.append({"rendered": render(edits, t), "n_turns": new, "cost": costs(r)[4 * a + b]})
    return pa.array(found, pa.struct([("rendered", pa.string()), ("n_turns", pa.int32()), ("cost", pa.int32())]))


def format_chats(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Repair and render every conversation.

    Turns go by number, those without one first, then by role and text. A repeated row counts
    once if it has a conversation id and a number; without them, equal turns are different
    ones. A null or unknown role may become any role at a lower cost; a null text is
    empty. Each turn without a conversation id is a conversation of its own. An empty table
    gives an empty result.

    The table is sorted by conversation and turn over all tasks, so a conversation of any
    length is spread out: it comes back in parts of at most ``PART_TURNS`` turns, whose texts
    joined in order are the whole. Returns ``conv_id, part, n_turns`` (after repair)``, cost,
    rendered``.
    """
    checkpoint_root(turns.sparkSession)
    order = ["conv_id", "turn", "role", "text", "own"]
    own = F.when(F.col(conv_col).isNull() | F.col(turn_col).isNull(), F.monotonically_increasing_id())
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.col(role_col).alias("role"), F.col(text_col).alias("text"), own.alias("own")).distinct()
    parts = (rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_parts, _PART)
             .withColumn("first", F.spark_partition_id().cast("long")).checkpoint())
    # A conversation has one span for each task that held some of it, so few meet here. A turn
    # without a conversation has nothing to be routed with but itself.
    spans = parts.groupBy("conv_id", "first", "span").agg(F.max_by("total", "at").alias("total"), F.count(F.lit(1)).alias("n"))
    key = F.when(F.col("conv_id").isNull(), F.struct("first", "span"))
    ordered = F.sort_array(F.collect_list(F.struct("first", "span", "total", "n")))
    routes = (spans.groupBy("conv_id", key.alias("lone")).agg(ordered.alias("spans"))
              .select("spans", _routes(F.col("spans.total")).alias("states"), F.posexplode("spans").alias("i", "found"))
              .select("found.first", "found.span", F.get("states", F.col("i")).alias("entry"), F.get("states", F.col("i") + 1).alias("leave"),
                      F.aggregate(F.slice("spans", F.lit(1), F.col("i")), F.lit(0).cast("long"), lambda n, x: n + x["n"]).alias("before")))
    placed = (parts.select("first", "span", "at", "between").join(routes, ["first", "span"])
              .repartition("first").sortWithinPartitions("first", "span", F.desc("at")).mapInArrow(_placed, _PLACED))
    return (parts.join(placed, ["first", "at"])
            .select("conv_id", F.col("part").cast("int").alias("part"), _render("roles", "texts", "entry", "leave").alias("shown"))
            .select("conv_id", "part", "shown.n_turns", "shown.cost", "shown.rendered"))
