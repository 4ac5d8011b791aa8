"""Conversations repaired into a legal order of speakers, at the least cost of edits.

Each turn's first fault counts: it is blank, it repeats an earlier turn's
speaker and text, or it ends without a full stop, question or exclamation mark.
Blank and repeated turns are deleted; what else is deleted, inserted or given to
another speaker follows from the cheapest path through the edits
(``edit_lattice``).

A conversation of any length is cut into parts of at most ``PART_ROWS`` rows.
Every part is solved for each way to enter and leave it, and only those ways'
costs meet in one task. Equal rows are counted once, so many copies of a turn
weigh as much as one.

Defined results: a null role or text is one space, so the turn is blank or
belongs to nobody. Turns are read by number, nulls first, then by role and the text's
hash.
Repeated rows are repeated turns. A conversation whose id is null is one like
any other. An empty table gives no rows. Only ``conv_id``, ``turn``, ``role``
and ``text`` are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fornada.llm.columns import NOT_SPACE, SPACE
from fornada.llm.edit_lattice import Turn, join_parts, paths, repaired
from fornada.llm.texts import keep, map_texts

#: Rows of one part, as a power of two.
PART_BITS = 10
PART_ROWS = 1 << PART_BITS

LEGAL_NEIGHBOURS = ("su", "ua", "au")
_EDITS = "array<struct<position: long, role: string>>"
_PATHS = f"array<struct<start: int, end: int, cost: long, rank: int, audit: string, turns: {_EDITS}>>"


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns with their ``position`` in reading order, number of ``copies`` and first fault."""
    space = F.lit(" ")
    turns = conversations.select(
        "conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")
    ).withColumn("digest", F.sha2("text", 256))
    keys = ["conv_id", "turn", "role", "digest"]
    distinct = turns.groupBy(*keys).agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    # a struct orders nulls first, as turns are read
    firsts = turns.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("first")).select(
        *[F.col(c).alias(f"first_{c}") for c in ("conv_id", "role", "digest")], F.col("first.turn").alias("first_turn")
    )
    same = [F.col(c).eqNullSafe(F.col(f"first_{c}")) for c in keys]
    last_sign = F.regexp_extract("text", f"({NOT_SPACE}){SPACE}*\\z", 1)
    fault = (
        F.when(~F.col("text").rlike(NOT_SPACE), "blank")
        .when(F.col("first_role").isNull(), "duplicate")
        .when(~last_sign.isin(".", "?", "!"), "truncated")
    )
    marked = distinct.join(firsts, [*same], "left").select(*keys, "text", "copies", fault.alias("fault"))
    placed = marked.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # numbers rise through each partition, and from one partition to the next
    return keep(placed.withColumn("position", F.monotonically_increasing_id()).drop("digest"), "turns")


def _solve_part(rows: list[dict], first: bool, last: bool) -> dict:
    """A part's cheapest paths, and what its neighbours need to know of it."""
    turns, positions, initials, illegal = [], [], [], 0
    for row in rows:
        faulty = row["fault"] in ("blank", "duplicate")
        turns.append(Turn(row["initial"], faulty, row["fault"] == "truncated", row["copies"] if faulty else 1))
        positions.append(row["position"])
        if not faulty and row["copies"] > 1:
            turns.append(Turn(row["initial"], True, False, row["copies"] - 1))
            positions.append(row["position"])
        # copies of one turn are neighbours of equal speakers
        illegal += row["copies"] - 1 + bool(initials and initials[-1] + row["initial"] not in LEGAL_NEIGHBOURS)
        initials.append(row["initial"])
    found = paths(turns, first, last)
    audits = {start: sorted(p.audit for p in found if p.start == start) for start in {p.start for p in found}}
    return {
        "paths": [
            {
                "start": p.start, "end": p.end, "cost": p.cost, "rank": audits[p.start].index(p.audit), "audit": p.audit,
                "turns": [
                    {"position": None if at is None else positions[at], "role": role}
                    for at, role in repaired(turns, p.start, p.audit)
                ],
            }
            for p in found
        ],
        "illegal": illegal,
        "opening": initials[0],
        "closing": initials[-1],
    }


def solved_parts(turns: DataFrame) -> DataFrame:
    """One row for each part of a conversation, with its paths and its counts of faults."""
    item = F.struct("position", "copies", F.substring("role", 1, 1).alias("initial"), "fault")
    fault, copies = F.coalesce("fault", F.lit("")), F.col("copies")
    parts = turns.groupBy("conv_id", F.shiftright("position", PART_BITS).alias("part")).agg(
        F.sort_array(F.collect_list(item)).alias("items"),
        F.sum(F.when(fault == "blank", copies).otherwise(0)).alias("blank"),
        # every further copy of a turn repeats it
        F.sum(F.when(fault == "blank", 0).when(fault == "duplicate", copies).otherwise(copies - 1)).alias("duplicate"),
        F.count_if(fault == "truncated").alias("truncated"),
    )
    bounds = turns.groupBy("conv_id").agg(
        F.shiftright(F.min("position"), PART_BITS).alias("first"), F.shiftright(F.max("position"), PART_BITS).alias("last")
    ).withColumnRenamed("conv_id", "whole_id")
    known = parts.join(bounds, F.col("conv_id").eqNullSafe(F.col("whole_id")))
    columns = ["conv_id", "part", "blank", "duplicate", "truncated"]
    id_type = turns.schema["conv_id"].dataType.simpleString()
    schema = (
        f"conv_id {id_type}, part long, blank long, duplicate long, truncated long, "
        f"first boolean, last boolean, paths {_PATHS}, illegal long, opening string, closing string"
    )

    def worker():
        def run(batch: pa.RecordBatch) -> dict:
            first, last = batch.column("first").to_pylist(), batch.column("last").to_pylist()
            found = [_solve_part(*row) for row in zip(batch.column("items").to_pylist(), first, last)]
            out = {c: batch.column(c) for c in [*columns, "first", "last"]}
            return out | {c: [row[c] for row in found] for c in ("paths", "illegal", "opening", "closing")}

        return run

    first, last = [(F.col("part") == F.col(c)).alias(c) for c in ("first", "last")]
    return keep(map_texts(known.select(*columns, "items", first, last), worker, schema), "solved-parts")


def chosen_paths(parts: DataFrame) -> DataFrame:
    """Each part with the path that the conversation's cheapest edits take through it.

    ``illegal_joint`` is 1 if the part's first speaker may not follow the part before.
    """
    single = F.col("first") & F.col("last")
    alone = parts.filter(single).select(
        "conv_id", "part", "blank", "duplicate", "truncated", "illegal", F.col("paths")[0].alias("path"), F.lit(0).alias("illegal_joint")
    )
    light = F.transform("paths", lambda p: F.struct(p["start"], p["end"], p["cost"], p["rank"]))
    long_ones = parts.filter(~single)
    members = long_ones.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("part", light.alias("paths"), "opening", "closing"))).alias("parts")
    )
    id_type = parts.schema["conv_id"].dataType.simpleString()

    def worker():
        def run(batch: pa.RecordBatch) -> dict:
            rows = []
            for conv_id, members in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "parts"))):
                _, steps = join_parts([[tuple(p.values()) for p in m["paths"]] for m in members])
                speakers = ["", *(m["closing"] for m in members)]
                for i, (member, (start, end)) in enumerate(zip(members, steps)):
                    joint = i > 0 and speakers[i] + member["opening"] not in LEGAL_NEIGHBOURS
                    rows.append((conv_id, member["part"], start, end, int(joint)))
            return dict(zip(("chosen_id", "chosen_part", "start", "end", "illegal_joint"), zip(*rows)))

        return run

    steps = map_texts(members, worker, f"chosen_id {id_type}, chosen_part long, start int, end int, illegal_joint int")
    same = F.col("conv_id").eqNullSafe(F.col("chosen_id")) & (F.col("part") == F.col("chosen_part"))
    taken = F.filter("paths", lambda p: (p["start"] == F.col("start")) & (p["end"] == F.col("end")))[0]
    joined = long_ones.join(steps, same).select(
        "conv_id", "part", "blank", "duplicate", "truncated", "illegal", taken.alias("path"), "illegal_joint"
    )
    return alone.unionByName(joined)


def repaired_turns(turns: DataFrame, chosen: DataFrame) -> DataFrame:
    """(conv_id, part, number, role, text) of every turn after the repair, in the order of part and number."""
    edits = chosen.select("conv_id", "part", F.posexplode("path.turns").alias("number", "edit"))
    inserted = edits.filter(F.col("edit.position").isNull()).select(
        "conv_id", "part", "number", F.col("edit.role").alias("role"), F.lit("").alias("text")
    )
    kept = edits.select("conv_id", "part", "number", F.col("edit.role").alias("new_role"), F.col("edit.position").alias("position"))
    return kept.join(turns.select("position", "role", "text"), "position").select(
        "conv_id", "part", "number", F.coalesce("new_role", "role").alias("role"), "text"
    ).unionByName(inserted)


def _text_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read in order and never held together."""
    id_type = turns.schema["conv_id"].dataType.simpleString()
    names = ["digest_id", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            found = []
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if state is None or conv_id != current:
                    if state is not None:
                        found.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in found], batch.schema.field("conv_id").type), pa.array([r[1] for r in found], pa.string())], names
            )
        if state is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([current], batch.schema.field("conv_id").type), pa.array([state.hexdigest()])], names
            )

    lines = turns.select("conv_id", "part", "number", F.concat("role", F.lit(":"), "text").alias("line"))
    in_order = lines.repartition("conv_id").sortWithinPartitions("conv_id", "part", "number")
    return in_order.select("conv_id", "line").mapInArrow(run, f"digest_id {id_type}, repaired_sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cheapest edits and a digest of the repaired text.

    ``gaps`` counts the turn numbers missing between the first and the last;
    ``illegal`` counts neighbours that may not follow each other. ``audit`` lists
    the edits' letters.
    """
    turns = ordered_turns(conversations)
    chosen = keep(chosen_paths(solved_parts(turns)), "repair-paths")
    numbers = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    ).withColumnRenamed("conv_id", "gaps_id")
    audits = F.transform(F.sort_array(F.collect_list(F.struct("part", F.col("path.audit").alias("audit")))), lambda p: p["audit"])
    report = chosen.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        F.sum(F.col("illegal") + F.col("illegal_joint")).alias("illegal"),
        F.sum("path.cost").alias("cost"),
        F.array_join(audits, "").alias("audit"),
    )
    digests = _text_digests(repaired_turns(turns, chosen))
    nothing = hashlib.sha256(b"").hexdigest()
    return (
        report.join(numbers, F.col("conv_id").eqNullSafe(F.col("gaps_id")))
        .join(digests, F.col("conv_id").eqNullSafe(F.col("digest_id")), "left")
        .select(
            "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
            F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"),
        )
    )
