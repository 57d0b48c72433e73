"""The conversation repair against a search of all cheapest edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from lexistaff.llm import conversations

NEXT = {0: 2, 1: 2, 2: 3, 3: 2}


def _cheapest(rows):
    """Cost, initials and turns of the repair, by trying edits in order of (cost, initials)."""
    seen, faults = set(), []
    for role, text in rows:
        kept = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, at, state, out = heapq.heappop(queue)
        if at == len(rows) and state in (0, 3):
            return cost, audit, list(out), faults
        if (at, state) in done:
            continue
        done.add((at, state))
        new = NEXT[state]
        name = {2: "user", 3: "assistant"}[new]
        heapq.heappush(queue, (cost + 3, audit + "I", at, new, (*out, f"{name}:")))
        if at == len(rows):
            continue
        role, text = rows[at]
        heapq.heappush(queue, (cost + 4, audit + "D", at + 1, state, out))
        if faults[at] not in ("blank", "duplicate"):
            more = 3 * (faults[at] == "truncated")
            heapq.heappush(queue, (cost + 3 + more, audit + "R", at + 1, new, (*out, f"{name}:{text}")))
            after = {"s": 1 if state == 0 else None, "u": 2 if state != 2 else None, "a": 3 if state == 2 else None}.get((role or " ")[0])
            if after is not None:
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, after, (*out, f"{role}:{text}")))


def _random_conversations(n, longest, seed=5):
    pick = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", "Yes.", None, "é…", "ok. \t", "more text."]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    return {c: [(pick.choice(roles), f"{pick.choice(texts)}" if pick.random() < 0.3 else f"{pick.randrange(60)} {pick.choice(['.', '!', ''])}") for _ in range(pick.randrange(1, longest))] for c in range(n)}


@pytest.mark.parametrize("piece_rows, n, longest", [(10_000, 200, 12), (3, 60, 40), (200, 2, 700)])
def test_repairs_are_the_cheapest(spark, piece_rows, n, longest):
    talks = _random_conversations(n, longest)
    rows = [(c, t, role, text, "clash") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string").repartition(4)
    repaired = conversations.repair(table, piece_rows=piece_rows).persist()
    got = {r.conv_id: r for r in conversations.repair_report(repaired).collect()}
    assert len(got) == len(talks)
    turns = {}
    for r in conversations.repaired_turns(repaired).orderBy("conv_id", "place").collect():
        turns.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for c, talk in talks.items():
        cost, audit, out, faults = _cheapest(talk)
        row = got[c]
        assert (row.cost, row.audit) == (cost, audit), (c, talk)
        assert turns.get(c, []) == out
        assert row.repaired_sha256 == hashlib.sha256("\n".join(out).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [(role or "")[:1] for role, _ in talk]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row.gaps == 0


def test_gaps_null_turns_and_null_ids(spark):
    rows = [(None, 5, "user", "Hi."), (None, 9, "assistant", "Yes."), (1, None, "user", "A."), (1, 2, "assistant", "B."), (1, 2, "assistant", "B."), (1, 4, "user", "x" * 200_000 + ".")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in conversations.repair_report(conversations.repair(table, piece_rows=1)).collect()}
    assert (got[None].gaps, got[None].audit) == (3, "KK")
    assert (got[1].gaps, got[1].duplicate, got[1].audit, got[1].cost) == (1, 1, "KKDKI", 7)


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert conversations.repair_report(conversations.repair(empty)).collect() == []
