"""Sequences shared by many owners; events are made up for the tests."""

import itertools
import random

from fornada.operators.sequences import frequent_sequences
from fornada.plans import habits
from helpers import assert_same_rows, duck


def _has(events, sequence):
    """Whether the items occur at rising times."""
    end = -1
    for item in sequence:
        later = [t for i, t in events if i == item and t > end]
        if not later:
            return False
        end = min(later)
    return True


def test_sequences_equal_trying_all(spark):
    pick = random.Random(4)
    # hours over three days; the last owner has most events
    owned = {o: [(pick.randint(1, 4), pick.randrange(72)) for _ in range(pick.randint(1, 6) if o < 29 else 200)] for o in range(30)}
    rows = [(str(o), item, hour) for o, events in owned.items() for item, hour in events]
    events = spark.createDataFrame(rows, "owner string, item long, hour long").selectExpr(
        "owner", "item", "timestampadd(HOUR, hour, timestamp_ntz'2024-01-01 00:00:00') AS at"
    )
    want = {}
    for size in range(2, 7):
        for sequence in itertools.product(range(1, 5), repeat=size):
            owners = sum(_has(events, sequence) for events in owned.values())
            if owners >= 5:
                want[sequence] = owners
    got = {tuple(r.sequence): r.owners for r in frequent_sequences(events, 0.15, 2).collect()}
    assert got == want and max(map(len, got)) > 2


def test_long_histories_in_blocks_and_owners_in_parts(spark):
    pick = random.Random(5)
    # hours over four days; the last three owners have the most events, one kind of item a day or all mixed
    owned = {o: [(pick.randint(1, 3), pick.randrange(96)) for _ in range(pick.randint(3, 9))] for o in range(117)}
    owned[117] = [(3 - hour // 24, hour) for hour in range(72)]
    owned[118] = [(1 + hour // 24, hour) for hour in range(0, 72, 2)]
    owned[119] = [(pick.randint(1, 2) if hour < 90 else 3, hour) for hour in range(0, 96, 3)]
    rows = [(str(o), item, hour) for o, events in owned.items() for item, hour in events]
    events = spark.createDataFrame(rows, "owner string, item long, hour long").selectExpr(
        "owner", "item", "timestampadd(HOUR, hour, timestamp_ntz'2024-01-01 00:00:00') AS at"
    )
    want = {}
    for size in range(2, 6):
        for sequence in itertools.product(range(1, 4), repeat=size):
            owners = sum(_has(events, sequence) for events in owned.values())
            if owners >= 60:
                want[sequence] = owners
    found = frequent_sequences(events, 0.1, 60, part_owners=40, long_history=10).collect()
    assert {tuple(r.sequence): r.owners for r in found} == want and want


def test_longer_sequences_need_no_more_jobs(spark):
    def jobs(length):
        rows = [(str(o), item) for o in range(20) for item in range(length)]
        events = spark.createDataFrame(rows, "owner string, item long").selectExpr(
            "owner", "item", "timestampadd(HOUR, item, timestamp_ntz'2024-01-01 00:00:00') AS at"
        )
        group = f"sequences of {length}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            # every choice of two or more items, in order
            assert frequent_sequences(events, 0.5, 2).count() == 2**length - length - 1
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(3) == jobs(7) > 0


def test_no_events(spark):
    assert frequent_sequences(spark.createDataFrame([], "owner string, item long, at timestamp_ntz"), 0.1, 2).count() == 0


def test_followers_of_the_tables(spark, sf001):
    found = habits.flavour_sequences_job(spark, sf001).toPandas()
    pairs = found[found.flavours.map(len) == 2].reset_index(drop=True)
    assert_same_rows(pairs, duck(sf001, habits.FLAVOUR_FOLLOWERS_SQL))
    support = {tuple(row.flavours): row.customers for row in found.itertuples()}
    # leaving out a flavour never lowers the number of customers
    for sequence, customers in support.items():
        for i in range(len(sequence)):
            shorter = sequence[:i] + sequence[i + 1:]
            assert len(shorter) < 2 or support[shorter] >= customers
