"""Sequences of items that many owners share, in the order of time.

An owner has a sequence if its items occur at rising times, with anything between.
Owners are divided at random into parts. A sequence that enough owners have is at
least as frequent in one part as in all, so the sequences frequent in some part are
the only candidates; a second pass counts these among all owners. A task follows one
sequence for all owners of its part at once, by the earliest time at which it can end.

A few owners may have very long histories. These are cut into blocks of time. For each
candidate a block tells how far it leads from every place in the sequence, and the
blocks of an owner are then chained, so no task holds such a history whole.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from fornada.session import ensure_rdd_checkpoint_dir

#: Owners in a part: fewer would let chance make more sequences frequent in some part.
PART_OWNERS = 5_000
#: Events from which a history is cut into blocks, and about the events of a block.
LONG_HISTORY = 50_000


def _counter() -> Callable:
    """The function that counts owners of sequences within a task."""

    # defined here so that it is shipped to the workers with the functions that use it
    def count(events: pa.Table, share: float, followers: dict | None = None) -> Iterator[tuple[tuple, int]]:
        """(sequence, owners) of sequences that at least ``share`` of the table's owners, and one, have.

        ``followers`` names the items to try after each sequence; without it all are tried.
        """
        owner = events["owner"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
        ranks, rank = np.unique(events["at"].cast(pa.int64()).to_numpy(), return_inverse=True)
        # owner and time in one number; rank 0 is before all events
        bits = len(ranks).bit_length()
        codes = owner << bits | rank + 1
        item = events["item"].combine_chunks().dictionary_encode()
        order = np.lexsort((codes, item.indices.to_numpy()))
        cuts = np.cumsum(np.bincount(item.indices.to_numpy()))[:-1]
        times = dict(zip(item.dictionary.to_pylist(), np.split(codes[order], cuts)))
        starts = np.arange(owner.max() + 1) << bits
        least = max(1, share * len(starts) - 1e-6)
        known = set()
        growing = deque([((), starts, list(times) if followers is None else followers.get((), ()))])
        while growing:
            sequence, ends, items = growing.popleft()
            owners = ends >> bits
            found = {}
            for item in items:
                # shorter sequences come first: where the rest of one is too rare, so is the whole
                if item in times and (not sequence or (*sequence[1:], item) in known):
                    at = times[item]
                    nexts = at[np.minimum(np.searchsorted(at, ends, "right"), len(at) - 1)]
                    nexts = nexts[(nexts > ends) & (nexts >> bits == owners)]
                    if len(nexts) >= least:
                        found[item] = nexts
            for item, nexts in found.items():
                longer = (*sequence, item)
                yield longer, len(nexts)
                known.add(longer)
                # an item too rare after a sequence is too rare after any longer one
                growing.append((longer, nexts, list(found) if followers is None else followers.get(longer, ())))

    return count


def _count_in_parts(events: DataFrame, share: float, followers: dict | None = None) -> DataFrame:
    """(sequence, owners) for each ``part`` of the owners."""
    count = _counter()
    schema = StructType([StructField("sequence", ArrayType(events.schema["item"].dataType)), StructField("owners", LongType())])

    def run(part: pa.Table) -> pa.Table:
        rows = list(count(part, share, followers))
        sequences = pa.array([s for s, _ in rows], pa.list_(part.schema.field("item").type))
        return pa.table([sequences, pa.array([n for _, n in rows], pa.int64())], ["sequence", "owners"])

    return events.groupBy("part").applyInArrow(run, schema)


def _count_in_blocks(events: DataFrame, block_events: int, followers: dict) -> DataFrame:
    """(sequence, owners) of owners whose histories are too long for one task."""
    count = _counter()
    days = events.groupBy("owner", F.to_date("at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("owner").orderBy("day")) - F.col("n")
    blocks = days.select("owner", "day", F.floor(before / block_events).alias("block"))
    blocked = events.withColumn("day", F.to_date("at")).join(blocks, ["owner", "day"]).select("owner", "block", "item", "at")
    # shorter ones first
    candidates = sorted(((*sequence, item) for sequence, items in followers.items() for item in items), key=len)
    schema = StructType([
        *blocked.select("owner", "block").schema,
        StructField("sequence", ArrayType(blocked.schema["item"].dataType)), StructField("steps", ArrayType(IntegerType())),
    ])

    def run(block: pa.Table) -> pa.Table:
        contained = {sequence for sequence, _ in count(block, 0, followers)}
        reach = {(): 0}
        for sequence in candidates:
            reach[sequence] = len(sequence) if sequence in contained else reach[sequence[:-1]]
        longer = [s for s in candidates if len(s) > 1]
        # the place in the sequence after this block, for each place before it
        steps = [[i + reach[s[i:]] for i in range(len(s) + 1)] for s in longer]
        same = [pa.array([block[name][0].as_py()] * len(longer), block.schema.field(name).type) for name in ("owner", "block")]
        sequences = pa.array(longer, pa.list_(block.schema.field("item").type))
        return pa.table([*same, sequences, pa.array(steps, pa.list_(pa.int32()))], ["owner", "block", "sequence", "steps"])

    chains = blocked.groupBy("owner", "block").applyInArrow(run, schema).groupBy("owner", "sequence").agg(
        F.array_sort(F.collect_list(F.struct("block", "steps"))).alias("chain")
    )
    place = F.aggregate("chain", F.lit(0), lambda place, block: F.get(block["steps"], place))
    return chains.filter(place == F.size("sequence")).groupBy("sequence").agg(F.count(F.lit(1)).alias("owners"))


def frequent_sequences(
    events: DataFrame, min_share: float, min_owners: int, part_owners: int = PART_OWNERS, long_history: int = LONG_HISTORY
) -> DataFrame:
    """(sequence, owners) of every sequence of two or more items that enough owners have.

    ``events`` has ``owner``, ``item`` and a local time ``at``, none null. Enough
    are ``min_share`` of all owners, and at least ``min_owners``. The candidates, of
    which there are little more than results, are gathered to be sent to every task.
    """
    ensure_rdd_checkpoint_dir(events.sparkSession)
    events = events.select("owner", "item", "at").checkpoint()
    histories = events.groupBy("owner").count().checkpoint()
    owners = histories.count()
    # a share of all owners, rounded up, with room for rounding of the product
    least = max(min_owners, -int(-(min_share * owners - 1e-9) // 1))
    # so few that the other owners alone show every candidate
    long = histories.filter(F.col("count") > long_history).orderBy(F.desc("count"), "owner").limit(least // 20).select("owner").checkpoint()
    n_long = long.count()
    events = events.filter(F.col("at").isNotNull())
    # a column, since the number of Spark's partitions may change and small parts would make every sequence a candidate
    part = F.pmod(F.xxhash64("owner"), F.lit(owners // part_owners + 1))
    parts = events.join(F.broadcast(long), "owner", "left_anti").withColumn("part", part)
    share = (least - n_long) / max(1, owners - n_long)
    followers: dict[tuple, list] = {}
    for row in _count_in_parts(parts, share).select("sequence").distinct().collect():
        followers.setdefault(tuple(row.sequence[:-1]), []).append(row.sequence[-1])
    counts = _count_in_parts(parts, 0, followers)
    if n_long:
        counts = counts.unionByName(_count_in_blocks(events.join(F.broadcast(long), "owner"), long_history, followers))
    totals = counts.filter(F.size("sequence") > 1).groupBy("sequence").agg(F.sum("owners").alias("owners"))
    return totals.filter(F.col("owners") >= least).checkpoint()
