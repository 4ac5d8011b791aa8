"""Contiguous shards of nearly equal size that keep copies of a text together.

Documents with equal texts form a group that no cut divides. Groups stand in
the order of their text's hash. The smallest shard capacity is found by binary
search: a capacity is feasible if filling shards greedily, group by group,
needs no more shards than allowed. The cuts are those of the greedy filling.

The search runs on sums. Hash ranges are summed up first; a cut can only fall
into a few of these ranges, and those alone are looked at group by group. So
the driver holds a bounded summary whatever the number of documents, and the
result is the same as over all groups at once. Each document then finds its
shard by comparing its hash with the cuts.

Defined results: a document's size is the UTF-8 length of its text plus 1; a
null text has size 1 and checksum 0 and stands with the empty texts. Repeated
rows each get a slot. With fewer groups than shards, the last shards stay
empty. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fornada.llm.texts import keep, read_table
from fornada.operators.joins import broadcast_if_bounded

SHARDS = 8
#: Groups stand in the order of a hash of this many bits.
KEY_BITS = 63
#: Leading bits by which each look divides a range further: 4096 parts.
RANGE_BITS = 12
#: Cells in which a shard's slots are numbered, for each so many rows.
CELLS, NUMBERED_ROWS = 16, 1_000_000


def fill_greedily(sums: list[int], capacity: int, shards: int) -> list[int] | None:
    """Ends of the shards when each takes as much as fits, or None if something is left.

    ``sums`` has the running totals of the ordered groups; ends are counts of groups.
    """
    ends, done = [], 0
    for _ in range(shards):
        end = bisect_right(sums, done + capacity)
        ends.append(end)
        done = sums[end - 1] if end else 0
    return ends if ends[-1] == len(sums) else None


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """Least capacity with which ``shards`` contiguous shards hold groups of these sizes."""
    sums = list(accumulate(sizes))
    low, high = max(max(sizes), -(-sums[-1] // shards)), sums[-1]
    while low < high:
        middle = (low + high) // 2
        if fill_greedily(sums, middle, shards):
            high = middle
        else:
            low = middle + 1
    return low


def _summary(groups: DataFrame, prefixes: list[int], bits: int) -> list[tuple[int, int, int, int, int]]:
    """(first key, bits, size, largest group, groups) of the parts of the key ranges with these leading bits."""
    finer = min(bits + RANGE_BITS, KEY_BITS)
    inside = groups.filter(F.shiftright("key", KEY_BITS - bits).isin(prefixes)) if bits else groups
    parts = inside.groupBy(F.shiftright("key", KEY_BITS - finer).alias("prefix")).agg(
        F.sum("size").alias("size"), F.max("size").alias("largest"), F.count(F.lit(1)).alias("groups")
    )
    return sorted((r.prefix << (KEY_BITS - finer), finer, r.size, r.largest, r.groups) for r in parts.collect())


def shard_cuts(groups: DataFrame, shards: int = SHARDS) -> list[int]:
    """First key of each shard but the first, for groups (key, size) with distinct 63-bit keys.

    Shards that stay empty at the end have no cut.

    A range of several groups counts as one item at first. That gives a
    feasible capacity, and the best one lies between it and a simple lower
    bound. Each range that could hold a cut for a capacity in between is looked
    into, until all of those are single groups.
    """
    parts = _summary(groups, [], 0)
    while True:
        sizes = [size for _, _, size, _, _ in parts]
        low = max([-(-sum(sizes) // shards), *(largest for _, _, _, largest, _ in parts)])
        high = smallest_capacity(sizes, shards)
        open_ = _cut_ranges(parts, low, high, shards)
        if not open_:
            ends = fill_greedily(list(accumulate(sizes)), high, shards) or []
            return [parts[end][0] for end in ends[:-1] if end < len(parts)]
        finer = []
        for bits in {parts[i][1] for i in open_}:
            prefixes = [parts[i][0] >> (KEY_BITS - bits) for i in open_ if parts[i][1] == bits]
            finer += _summary(groups, prefixes, bits)
        parts = sorted([part for i, part in enumerate(parts) if i not in open_] + finer)


def _cut_ranges(parts: list[tuple], low: int, high: int, shards: int) -> set[int]:
    """Ranges of several groups in which a greedy shard can end for a capacity from ``low`` to ``high``."""
    sums = list(accumulate(size for _, _, size, _, _ in parts))
    found: set[int] = set()
    earliest = latest = 0
    for _ in range(shards - 1):
        first, last = bisect_right(sums, earliest + low), bisect_right(sums, latest + high)
        found.update(i for i in range(first, min(last + 1, len(parts))) if parts[i][4] > 1)
        earliest, latest = (sums[first - 1] if first else 0), latest + high
    return found


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every row; slots count from 0 in each shard."""
    text = F.coalesce("text", F.lit(""))
    rows = keep(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(text), 1).alias("key"),
        ),
        "shard-rows",
    )
    groups = keep(rows.groupBy("key").agg(F.sum("size").alias("size")), "shard-groups")
    shard = F.lit(0)
    for cut in shard_cuts(groups, shards) if groups.limit(1).count() else []:
        shard = shard + (F.col("key") >= cut).cast("int")

    # slots are numbered cell by cell; the id's hash spreads a large group of copies over many cells
    cells = max(1, -(-rows.count() // NUMBERED_ROWS)) * CELLS
    placed = rows.withColumn("shard", shard).withColumn("cell", F.pmod(F.xxhash64("doc_id", "key"), F.lit(cells)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "cell")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "cell").orderBy("doc_id", "key")
    return (
        placed.withColumn("n", F.row_number().over(within))
        .join(broadcast_if_bounded(offsets), ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("n") - 1).alias("slot"))
    )


def sharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of eight, of nearly equal bytes, and its slot there."""
    return assign_shards(read_table(spark, tables_dir, "documents", "doc_id", "text")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
