"""Cheapest edits that give a conversation's turns a legal order of speakers.

Legal are no turns at all, or pairs of user and assistant, with one system turn
at most, in front. The edits form a lattice: a node says how many turns are read
and who spoke last in the repaired conversation, and each edit is an edge.

* ``K`` keeps a turn, at no cost, where its speaker fits.
* ``R`` gives a turn to whoever has to speak, at cost 2.
* ``D`` deletes a turn, at cost 3; faulty turns must go.
* ``I`` inserts an empty turn of whoever has to speak, at cost 2.

A turn cut short costs 1 more unless it is deleted. Two searches, from either
end, meet in the middle. They go on until every crossing of equal cost is known,
and the least audit (the edits' letters in order) is taken.

Two audits of equal cost that read the same turns are never one the beginning of
the other, since the longer would have more inserts. So the least audit of a
whole consists of least audits of its parts, whichever way it is cut.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

#: Who spoke last in the repaired conversation.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
#: A finished conversation, as the end of its last part.
DONE = 4
NEXT = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIAL = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
ROLE = {USER: "user", ASSISTANT: "assistant"}


class Turn(NamedTuple):
    """One turn, or ``copies`` adjacent ones that must all go."""

    initial: str
    faulty: bool
    short: bool
    copies: int = 1


class Path(NamedTuple):
    start: int
    end: int
    cost: int
    audit: str


def _readings(turn: Turn) -> list[tuple[int, int, int, str]]:
    """(speaker before, speaker after, cost, letters) of every edit that reads ``turn``."""
    found = [(last, last, 3 * turn.copies, "D" * turn.copies) for last in NEXT]
    if not turn.faulty:
        for last, due in NEXT.items():
            found.append((last, due, 2 + turn.short, "R"))
            if turn.initial == INITIAL[due]:
                found.append((last, due, int(turn.short), "K"))
        if turn.initial == INITIAL[SYSTEM]:
            found.append((NOBODY, SYSTEM, int(turn.short), "K"))
    return found


def cheapest(turns: list[Turn], start: int, ends: set[int], open_end: bool) -> tuple[int, str] | None:
    """(cost, audit) of the cheapest edits from speaker ``start`` to one of ``ends``.

    Turns may be inserted after the last one only with ``open_end``. None if no
    edits lead there.
    """
    size = len(turns)
    readings = [_readings(turn) for turn in turns]

    def forward(at: int, last: int) -> Iterator[tuple[int, int, int, str]]:
        if at < size:
            yield from ((at + 1, after, cost, letters) for before, after, cost, letters in readings[at] if before == last)
        if at < size or open_end:
            yield at, NEXT[last], 2, "I"

    def backward(at: int, last: int) -> Iterator[tuple[int, int, int, str]]:
        if at:
            yield from ((at - 1, before, cost, letters) for before, after, cost, letters in readings[at - 1] if after == last)
        if at < size or open_end:
            yield from ((at, before, 2, "I") for before, due in NEXT.items() if due == last)

    # free edits read a turn, so equal costs settle in reading order from either end
    ahead, back = [(0, 0, start)], [(0, -size, end) for end in sorted(ends)]
    prefixes = {(0, start): (0, "")}
    suffixes = {(size, end): (0, "") for end in ends}
    best = 0 if (0, start) in suffixes else float("inf")
    while ahead and back and ahead[0][0] + back[0][0] <= best:
        onward = ahead[0][0] <= back[0][0]
        heap, labels, others = (ahead, prefixes, suffixes) if onward else (back, suffixes, prefixes)
        spent, at, last = heapq.heappop(heap)
        at = abs(at)
        settled, audit = labels[at, last]
        if spent > settled:
            continue
        for to, after, cost, letters in (forward if onward else backward)(at, last):
            label = (spent + cost, audit + letters if onward else letters + audit)
            known = labels.get((to, after))
            if known is None or label < known:
                labels[to, after] = label
                if known is None or label[0] < known[0]:
                    heapq.heappush(heap, (label[0], to if onward else -to, after))
                if (to, after) in others:
                    best = min(best, label[0] + others[to, after][0])
    crossings = [p[1] + suffixes[node][1] for node, p in prefixes.items() if node in suffixes and p[0] + suffixes[node][0] == best]
    return (int(best), min(crossings)) if crossings else None


def paths(turns: list[Turn], first: bool, last: bool) -> list[Path]:
    """Cheapest edits through one part of a conversation, for each way to enter and leave it."""
    starts = [NOBODY] if first else list(NEXT)
    ends = {DONE: {NOBODY, ASSISTANT}} if last else {end: {end} for end in NEXT}
    found = [(start, end, cheapest(turns, start, goal, last)) for start in starts for end, goal in ends.items()]
    return [Path(start, end, *way) for start, end, way in found if way]


def join_parts(parts: list[list[tuple[int, int, int, int]]]) -> tuple[int, list[tuple[int, int]]]:
    """(cost, (start, end) of each part) of the cheapest way through all parts, least audit first.

    A part lists its paths as (start, end, cost, rank), where ``rank`` orders the
    audits of paths with one start.
    """
    best, steps = {NOBODY: (0, 0)}, []
    for part in parts:
        reached: dict[int, tuple[int, int, int, int]] = {}
        for start, end, cost, rank in part:
            if start in best:
                way = (best[start][0] + cost, best[start][1], rank, start)
                reached[end] = min(reached.get(end, way), way)
        order = sorted((before, rank) for _, before, rank, _ in reached.values())
        best = {end: (cost, order.index((before, rank))) for end, (cost, before, rank, _) in reached.items()}
        steps.append({end: start for end, (_, _, _, start) in reached.items()})
    at, chosen = DONE, []
    for step in reversed(steps):
        chosen.append((step[at], at))
        at = step[at]
    return best[DONE][0], chosen[::-1]


def repaired(turns: list[Turn], start: int, audit: str) -> list[tuple[int | None, str | None]]:
    """(index of the turn, new role) of each repaired turn; None for an inserted turn and a kept role."""
    found: list[tuple[int | None, str | None]] = []
    at, last, gone = 0, start, 0
    for letter in audit:
        if letter == "D":
            gone += 1
            if gone == turns[at].copies:
                at, gone = at + 1, 0
            continue
        kept_system = letter == "K" and last == NOBODY and turns[at].initial == INITIAL[SYSTEM]
        last = SYSTEM if kept_system else NEXT[last]
        found.append((None if letter == "I" else at, None if letter == "K" else ROLE[last]))
        at += letter != "I"
    return found
