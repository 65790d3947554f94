"""Cheapest repair of damaged chat logs, with block tables.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. The cheapest way to make one is a shortest path:
a vector holds, for each state of the conversation so far, the cost of all that
is still to come, and each turn, read from the last to the first, turns one
vector into the next. Up to a common amount there are only a few such vectors.
So the step over every possible block of turns is computed once, as a table, and
conversations are processed block by block, by lookup.

Turns are cut into parts, and a part is summed up for every vector that may
follow it. Only these summaries meet per conversation, so one endless
conversation is spread over many tasks. Then each part is traced: its blocks are
expanded backward into the vector at every turn, and read forward, where of
several cheapest edits the one with the first letter is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexirank.session import stable

RETYPE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
PART_BITS = 12  # a part has up to 2**12 turns
BLOCK = 3

#: A turn as one number: the place of its role's initial in ROLES (others: 3) times 3, plus its fault.
ROLES = "sua"
SOUND, CUT_OFF, USELESS = range(3)
FILLER = 12  # stands in for missing turns in the first block
SYMBOLS = 13

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
INITIAL = {USER: "u", ASSISTANT: "a"}
KEPT = ({0: SYSTEM, 1: USER}, {1: USER}, {2: ASSISTANT}, {1: USER})
FOLLOWS = {(0, 1), (1, 2), (2, 1)}

Costs = tuple[int, ...]


def _with_insertions(costs: list[float]) -> Costs:
    for _ in DUE:
        costs = [min(own, INSERT + costs[DUE[q]]) for q, own in enumerate(costs)]
    return tuple(int(c) for c in costs)


#: Costs after the last turn: only insertions are left, up to a state in which the conversation may end.
AT_END = _with_insertions([0, np.inf, np.inf, 0])


def _edits(symbol: int, state: int, after: Costs) -> list[tuple[str, int, int]]:
    """(edit, cost with all that follows, next state) of the ways to deal with a turn."""
    role, fault = divmod(symbol, 3)
    ways = [("D", DELETE + after[state], state)]
    if fault != USELESS:
        extra = TRUNCATED if fault == CUT_OFF else 0
        if role in KEPT[state]:
            ways.append(("K", extra + after[KEPT[state][role]], KEPT[state][role]))
        ways.append(("R", extra + RETYPE + after[DUE[state]], DUE[state]))
    return ways


def _before(symbol: int, after: Costs) -> Costs:
    if symbol == FILLER:
        return after
    return _with_insertions([min(cost for _, cost, _ in _edits(symbol, q, after)) for q in range(4)])


def _trace(symbol: int, state: int, after: Costs) -> tuple[str, str, int]:
    """(edits, role that each gives, next state) at one turn: insertions before it, then what becomes of it."""
    if symbol == FILLER:
        return "", "", state
    here, edits, roles = _before(symbol, after), "", ""
    while True:
        ways = [*_edits(symbol, state, after), ("I", INSERT + here[DUE[state]], DUE[state])]
        edit, _, following = min(way for way in ways if way[1] == here[state])
        edits += edit
        roles += "-" if edit in "DK" else INITIAL[following]
        state = following
        if edit != "I":
            return edits, roles, state


class Tables(NamedTuple):
    """The steps over single turns and over blocks, by number of the cost vector that follows."""

    vectors: list[Costs]
    one_next: np.ndarray
    traces: list[list[list[tuple[str, str, int]]]]
    block_next: np.ndarray
    block_cost: np.ndarray
    block_exit: np.ndarray


@cache
def tables() -> Tables:
    lowered = lambda costs: tuple(c - min(costs) for c in costs)
    number, vectors = {lowered(AT_END): 0}, [lowered(AT_END)]
    one_next, one_cost = [], []
    for vector in vectors:  # grows while it is read
        steps = [_before(s, vector) for s in range(SYMBOLS)]
        for step in steps:
            if lowered(step) not in number:
                number[lowered(step)] = len(vectors)
                vectors.append(lowered(step))
        one_next.append([number[lowered(step)] for step in steps])
        one_cost.append([min(step) for step in steps])
    traces = [[[_trace(s, q, v) for q in range(4)] for s in range(SYMBOLS)] for v in vectors]
    one_next, one_cost = np.array(one_next), np.array(one_cost)
    one_exit = np.array([[[t[2] for t in by_state] for by_state in by_symbol] for by_symbol in traces])

    symbols = [np.arange(SYMBOLS**BLOCK) // SYMBOLS ** (BLOCK - 1 - i) % SYMBOLS for i in range(BLOCK)]
    at = np.repeat(np.arange(len(vectors))[:, None], SYMBOLS**BLOCK, 1)
    cost, inner = np.zeros_like(at), []
    for symbol in reversed(symbols):
        inner.append(at)
        cost, at = cost + one_cost[at, symbol], one_next[at, symbol]
    leave = np.broadcast_to(np.arange(4), (*at.shape, 4))
    for symbol, vector in zip(symbols, reversed(inner)):
        leave = one_exit[vector[..., None], symbol[:, None], leave]
    return Tables(vectors, one_next, traces, at, cost, leave)


def _blocks(symbols: np.ndarray) -> np.ndarray:
    padded = np.concatenate([np.full(-len(symbols) % BLOCK, FILLER), symbols]).reshape(-1, BLOCK)
    return padded @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)


def summarize(symbols: np.ndarray) -> np.ndarray:
    """For each vector that may follow a part: the vector before it, the cost, and the state it leaves for each state before it."""
    t = tables()
    vector, cost, passed = np.arange(len(t.vectors)), np.zeros(len(t.vectors), int), []
    blocks = _blocks(symbols)
    for block in blocks[::-1]:
        passed.append(vector)
        vector, cost = t.block_next[vector, block], cost + t.block_cost[vector, block]
    state = np.broadcast_to(np.arange(4), (len(t.vectors), 4))
    for block, after in zip(blocks, reversed(passed)):
        state = t.block_exit[after[:, None], block, state]
    return np.column_stack([vector, cost, state])


def trace(symbols: np.ndarray, after: int, state: int, last: bool) -> list[tuple[str, str]]:
    """The edits and the roles they give at each turn of a part; those at the end of a conversation belong to its last turn."""
    t, blocks = tables(), _blocks(symbols)
    ends = [after]
    for block in blocks[:0:-1]:
        ends.append(int(t.block_next[ends[-1], block]))
    padded = np.concatenate([np.full(-len(symbols) % BLOCK, FILLER), symbols]).reshape(-1, BLOCK).tolist()
    out = []
    for block, vector in zip(padded, reversed(ends)):
        inner = []
        for symbol in reversed(block):
            inner.append(vector)
            vector = int(t.one_next[vector, symbol])
        for symbol, following in zip(block, reversed(inner)):
            edits, roles, state = t.traces[following][symbol][state]
            if symbol != FILLER:
                out.append((edits, roles))
    if last:
        edits, roles = out[-1]
        while AT_END[state]:
            state = DUE[state]
            edits, roles = edits + "I", roles + INITIAL[state]
        out[-1] = edits, roles
    return out


def mark_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text with at (number of the row in the order of conversations and turns), fault and symbol.

    A turn without visible characters is blank, one whose role and text came
    before in its conversation is a duplicate, and one that doesn't end with a
    full stop, an exclamation or a question mark is truncated. The first of these
    counts.
    """
    order = ["conv_id", "turn", "role", "text"]
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in order[2:]])
    # Written once: the numbers of the rows must not change when a task is repeated.
    placed = stable(
        filled.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    )
    first = placed.groupBy("conv_id", "role", F.md5(F.col("text").cast("binary")).alias("mark")).agg(F.min("at").alias("at"))
    visible = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(visible == "", "blank").when(F.col("_first").isNull(), "duplicate").when(~visible.isin(*".!?"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    role = F.when(initial == ROLES[0], 0).when(initial == ROLES[1], 1).when(initial == ROLES[2], 2).otherwise(3)
    grade = F.when(F.col("fault") == "truncated", CUT_OFF).when(F.col("fault").isNotNull(), USELESS).otherwise(SOUND)
    marked = placed.join(first.select("at", F.lit(True).alias("_first")), "at", "left").withColumn("fault", fault)
    return marked.drop("_first").withColumn("symbol", (role * 3 + grade).cast("int"))


def misplaced(roles: Iterable[int]) -> int:
    """How many neighbouring turns are not in an order that a sound conversation has."""
    return sum(pair not in FOLLOWS for pair in pairwise(roles))


SUMMARY = "summary array<int>, first int, last int, misplaced long"


def _summary(parts: pd.Series) -> pd.DataFrame:
    rows = []
    for part in parts:
        roles = (np.asarray(part) // 3).tolist()
        rows.append((summarize(np.asarray(part)).ravel().astype(np.int32), roles[0], roles[-1], misplaced(roles)))
    return pd.DataFrame(rows, columns=["summary", "first", "last", "misplaced"])


CHAIN = "cost long, misplaced long, parts array<struct<start: long, after: int, state: int, last: boolean>>"


def _chain(summaries: pd.Series) -> pd.DataFrame:
    """Carries the vectors backward and then the states forward over the parts of each conversation."""
    out = []
    for parts in summaries:
        after, cost, passed = 0, 0, []
        summaries_of = [np.asarray(part["s"]["summary"]).reshape(-1, 6) for part in parts]
        for summary in reversed(summaries_of):
            passed.append(after)
            cost += int(summary[after, 1])
            after = int(summary[after, 0])
        cost += tables().vectors[after][START]
        state, links = START, []
        for part, summary, following in zip(parts, summaries_of, reversed(passed)):
            links.append({"start": part["start"], "after": following, "state": state, "last": len(links) + 1 == len(parts)})
            state = int(summary[following, 2 + state])
        between = sum((a["s"]["last"], b["s"]["first"]) not in FOLLOWS for a, b in pairwise(parts))
        out.append((cost, between + sum(part["s"]["misplaced"] for part in parts), links))
    return pd.DataFrame(out, columns=["cost", "misplaced", "parts"])


TRACED = "array<struct<edits: string, roles: string>>"


def _traced(symbols: pd.Series, after: pd.Series, state: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series([
        [{"edits": edits, "roles": roles} for edits, roles in trace(np.asarray(part), *rest)]
        for part, *rest in zip(symbols, after, state, last)
    ])


class Repair(NamedTuple):
    """The marked turns, the edits in order of at and step, and the cost and misplaced neighbours of each conversation."""

    marked: DataFrame
    edits: DataFrame
    costs: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """The cheapest edits that make every conversation sound.

    ``turns`` has conv_id, turn, role and text; the turns of a conversation are
    taken by turn (NULL first), then role and text. Keeping a turn (K) is free,
    giving it the role that is due (R) costs RETYPE, deleting it (D) costs
    DELETE, and inserting an empty turn (I) costs INSERT. Blank and duplicate turns must go, and
    a truncated one that stays costs TRUNCATED more. NULL counts as an empty
    role or text, rows without conv_id form one conversation, and no rows give
    empty tables. Deleted turns are listed with their old role.
    """
    marked = stable(mark_faults(turns))
    parts = stable(
        marked.groupBy("conv_id", F.shiftright("at", PART_BITS)).agg(
            F.min("at").alias("start"), F.array_sort(F.collect_list(F.struct("at", "symbol"))).alias("rows")
        ).select("conv_id", "start", F.transform("rows", lambda r: r["symbol"]).alias("symbols"))
    )
    summaries = parts.select("conv_id", F.struct("start", F.pandas_udf(_summary, SUMMARY)("symbols").alias("s")).alias("part"))
    chained = stable(
        summaries.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"))
        .select("conv_id", F.pandas_udf(_chain, CHAIN)("parts").alias("c")).select("conv_id", "c.*")
    )
    links = chained.select(F.inline("parts"))
    edits_of = F.pandas_udf(_traced, TRACED)
    traced = parts.join(links, "start").select("start", F.posexplode(edits_of("symbols", "after", "state", "last")))
    steps = traced.select(
        (F.col("start") + F.col("pos")).alias("at"), "col.roles", F.posexplode(F.split("col.edits", "")).alias("step", "edit")
    )
    given = F.substring("roles", F.col("step") + 1, F.lit(1))
    role = F.when(given == "u", "user").when(given == "a", "assistant").otherwise(F.col("role"))
    edits = marked.select("conv_id", "at", "role", "text").join(steps, "at").select(
        "conv_id", "at", "step", "edit", role.alias("role"), F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text")
    )
    return Repair(marked, edits, chained.select("conv_id", "cost", "misplaced"))


def _digests(edits: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256 of the lines ``role:text`` of each repaired conversation, read one turn at a time."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        result = lambda: pa.RecordBatch.from_pydict({
            "conv_id": pa.array([current], kind), "repaired_sha256": [running.hexdigest()]
        })
        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if running is None or conversation != current:
                    if running:
                        yield result()
                    current, running = conversation, hashlib.sha256(line.encode())
                else:
                    running.update(b"\n" + line.encode())
        if running:
            yield result()

    lines = edits.filter("edit != 'D'").select("conv_id", "at", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "at", "step").select("conv_id", "line")
    return ordered.mapInArrow(digest, ordered.select("conv_id").schema.add("repaired_sha256", "string"))


def report_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conv_id of ``conversations``, with what was wrong with its turns and how it was repaired.

    gaps counts the missing numbers between the first and the last turn; blank,
    duplicate and truncated count turns by fault; illegal counts neighbours in a
    wrong order; audit has one letter per edit, and repaired_sha256 tells whether two
    repaired conversations are the same. Conversations without turns get zeros,
    an empty audit and the hash of nothing.
    """
    repair = repair_conversations(turns)
    edits = stable(repair.edits)
    spread = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    faults = repair.marked.groupBy("conv_id").agg(
        F.coalesce(spread, F.lit(0)).cast("long").alias("gaps"), count("blank"), count("duplicate"), count("truncated")
    )
    joined = lambda rows, text: F.array_join(F.transform(F.array_sort(F.collect_list(rows)), lambda r: r[text]), "")
    audits = (
        edits.groupBy("conv_id", F.shiftright("at", PART_BITS).alias("part")).agg(joined(F.struct("at", "step", "edit"), "edit").alias("audit"))
        .groupBy("conv_id").agg(joined(F.struct("part", "audit"), "audit").alias("audit"))
    )
    report = conversations.select("conv_id").distinct()
    for part in (faults, repair.costs.withColumnRenamed("misplaced", "illegal"), audits, _digests(edits)):
        part = part.withColumnRenamed("conv_id", "_id")
        report = report.join(part, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    zeros = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    return report.fillna(zeros | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}).select(
        "conv_id", *zeros, "audit", "repaired_sha256"
    )
