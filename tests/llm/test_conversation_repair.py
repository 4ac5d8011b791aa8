"""Conversations are made up for the tests, with faults put in on purpose."""

import hashlib
import random
import re

import pytest

from fornada.llm import conversation_repair, edit_lattice
from fornada.llm.edit_lattice import Turn

LEGAL = re.compile("(s?(ua)+)?")
TURNS = "conv_id long, turn long, role string, text string, part long, audit string"


def _cheapest(turns):
    """(cost, audit, roles) by trying all edits of at most two inserts in a row."""
    found, most = [], 3 * len(turns)

    def go(at, roles, cost, audit, inserts):
        if cost > most:
            return
        if at == len(turns) and LEGAL.fullmatch("".join(r[:1] for r, _ in roles)):
            found.append((cost, audit, roles))
        for role in ("user", "assistant") if inserts < 2 else ():
            go(at, [*roles, (role, None)], cost + 2, audit + "I", inserts + 1)
        if at < len(turns):
            role, faulty, short = turns[at]
            go(at + 1, roles, cost + 3, audit + "D", 0)
            if not faulty:
                go(at + 1, [*roles, (role, at)], cost + short, audit + "K", 0)
                for new in ("user", "assistant"):
                    go(at + 1, [*roles, (new, at)], cost + 2 + short, audit + "R", 0)

    go(0, [], 0, "", 0)
    return min(found, key=lambda way: way[:2])


def _expected(rows):
    """The report of one conversation, computed turn by turn."""
    rows = [(t is not None, t or 0, r or " ", x if x is not None else " ") for t, r, x in rows]
    rows.sort(key=lambda row: (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()))
    seen, turns, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else None
        fault = fault or ("truncated" if text.strip()[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append((role, fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit, roles = _cheapest(turns)
    lines = "\n".join(f"{role}:{'' if at is None else rows[at][3]}" for role, at in roles)
    numbers = {n for known, n, *_ in rows if known}
    initials = [role[:1] for role, *_ in turns]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **counts,
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256(lines.encode()).hexdigest(),
    }


def _random_conversation(pick):
    texts = ["Hello there.", "Why?", "cut off in the", "", " \t", None, "Fine!", "One more thing. "]
    return [
        (pick.choice([None, pick.randint(0, 6)]), pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
         pick.choice(texts))
        for _ in range(pick.randint(1, 5))
    ]


@pytest.mark.parametrize("part_bits", [10, 1, 0])
def test_report_equals_trying_all_edits(spark, monkeypatch, part_bits):
    monkeypatch.setattr(conversation_repair, "PART_BITS", part_bits)
    pick = random.Random(part_bits)
    talks = {i: _random_conversation(pick) for i in range(60)}
    talks[60] = [(1, "user", "Again.")] * 4 + [(2, "assistant", "Yes.")]
    rows = [(i, *turn, 7, "extra") for i, talk in talks.items() for turn in talk]
    got = {r.conv_id: r.asDict() for r in conversation_repair.repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {i: {"conv_id": i, **_expected(talk)} for i, talk in talks.items()}


def test_parts_join_to_the_whole():
    pick = random.Random(2)
    for _ in range(200):
        turns = [Turn(pick.choice("suuaax"), pick.random() < 0.2, pick.random() < 0.3) for _ in range(pick.randint(3, 30))]
        (whole,) = edit_lattice.paths(turns, True, True)
        cut = pick.randint(1, len(turns) - 1)
        parts = [edit_lattice.paths(turns[:cut], True, False), edit_lattice.paths(turns[cut:], False, True)]
        ranked = [
            [(p.start, p.end, p.cost, sorted(q.audit for q in part if q.start == p.start).index(p.audit)) for p in part]
            for part in parts
        ]
        cost, steps = edit_lattice.join_parts(ranked)
        audit = "".join(next(p.audit for p in part if (p.start, p.end) == step) for part, step in zip(parts, steps))
        assert (cost, audit) == (whole.cost, whole.audit)


def test_one_conversation_of_many_equal_turns(spark):
    rows = [(1, None, "user", "Same words.", 0, "")] * 5000 + [(1, 3, "assistant", "An answer.", 0, "")]
    (row,) = conversation_repair.repair_report(spark.createDataFrame(rows, TURNS)).collect()
    assert (row.duplicate, row.illegal, row.cost, row.audit) == (4999, 4999, 3 * 4999, "K" + "D" * 4999 + "K")


def test_empty_table(spark):
    assert conversation_repair.repair_report(spark.createDataFrame([], TURNS)).count() == 0
