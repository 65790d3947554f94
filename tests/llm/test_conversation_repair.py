"""Repair of small made-up conversations against a best-first search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from lexirank.llm import conversation_repair

RNG = random.Random(4)
FOLLOWING = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}


def by_search(turns):
    """(blank, duplicate, truncated, illegal, cost, audit, sha256): the cheapest edits, then those with the least letters."""
    faults, seen = [], set()
    for turn in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", turn[1])
        faults.append(
            "blank" if not visible else "duplicate" if turn in seen else "truncated" if visible[-1] not in ".!?" else None
        )
        seen.add(turn)
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            break
        due = [(k, name) for k, name in (("u", "user"), ("a", "assistant")) if k in FOLLOWING[last]]
        for k, name in due:
            heapq.heappush(queue, (cost + 3, audit + "I", i, k, (*out, f"{name}:")))
        if i == len(turns):
            continue
        (role, text), extra = turns[i], 3 if faults[i] else 0
        heapq.heappush(queue, (cost + 4, audit + "D", i + 1, last, out))
        if faults[i] not in ("blank", "duplicate"):
            if role[:1] in FOLLOWING[last]:
                heapq.heappush(queue, (cost + extra, audit + "K", i + 1, role[0], (*out, f"{role}:{text}")))
            for k, name in due:
                heapq.heappush(queue, (cost + extra + 3, audit + "R", i + 1, k, (*out, f"{name}:{text}")))
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
    return *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest


@pytest.fixture(scope="module")
def damaged():
    """Damaged conversations, made up for this test: ties in turn, NULLs, repeated rows and one long conversation."""
    rows = []
    for conversation in range(150):
        for turn in range(600 if conversation == 7 else RNG.randrange(9)):
            role = RNG.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = RNG.choice(["Yes.", "No!", "cut off", " \n", None, f"Turn {turn}?", f"Turn {turn}.\t"])
            rows.append((conversation or None, RNG.choice([turn, turn, turn, 2, None]), role, text, "extra"))
    return rows + rows[:40]


@pytest.mark.parametrize("part_bits", [2, 12])
def test_repairs_are_cheapest_and_ties_take_the_first_letter(spark, monkeypatch, damaged, part_bits):
    monkeypatch.setattr(conversation_repair, "PART_BITS", part_bits)
    table = spark.createDataFrame(damaged, "conv_id long, turn long, role string, text string, at string").repartition(3)
    ids = spark.createDataFrame([(None,), *[(i,) for i in range(1, 152)]], "conv_id long")
    found = {r.conv_id: tuple(r)[2:] for r in conversation_repair.report_repairs(table, ids).collect()}
    conversations = {i: [] for i in [None, *range(1, 152)]}
    for conversation, turn, role, text, _ in damaged:
        conversations[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    assert found == {i: by_search([turn[2:] for turn in sorted(own)]) for i, own in conversations.items()}


def test_gaps_and_conversations_without_turns(spark):
    turns = [(1, 2, "user", "A."), (1, 5, "assistant", "B."), (1, 5, "assistant", "B."), (2, None, "user", "A.")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,)], "conv_id long")
    found = {r.conv_id: r for r in conversation_repair.report_repairs(table, ids).collect()}
    assert {i: r.gaps for i, r in found.items()} == {1: 2, 2: 0, 3: 0}
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert conversation_repair.report_repairs(table.limit(0), ids.limit(0)).count() == 0


def test_edits_give_the_repaired_conversation(spark):
    turns = [(1, 1, "assistant", "Hello."), (1, 2, "user", "Hi."), (1, 3, "user", "Hi.")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    edits = conversation_repair.repair_conversations(table).edits.orderBy("at", "step").collect()
    assert [(r.edit, r.role, r.text) for r in edits] == [
        ("I", "user", ""), ("K", "assistant", "Hello."), ("K", "user", "Hi."), ("D", "user", "Hi."), ("I", "assistant", "")
    ]
