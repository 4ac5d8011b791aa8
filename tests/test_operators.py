"""Operators checked against brute-force versions on small built inputs."""

import datetime as dt
import itertools
import random

from fornada.operators.cooccurrence import pair_counts
from fornada.operators.dedup import keep_first
from fornada.operators.gaps import max_consecutive_gap
from fornada.operators.graph import link_by_shared_value


def test_keep_first_takes_smallest_order_and_groups_nulls(spark):
    df = spark.createDataFrame(
        [("f", "a", 3, 30.0), ("f", "a", 1, 10.0), ("f", None, 5, 50.0), ("f", None, 4, 40.0), ("g", "a", 9, 90.0)],
        "file string, id string, pos long, v double",
    )
    got = {(r.file, r.id): r.v for r in keep_first(df, ["file", "id"], ["pos"]).collect()}
    assert got == {("f", "a"): 10.0, ("f", None): 40.0, ("g", "a"): 90.0}


def test_max_gap_matches_a_sorted_scan(spark):
    rng = random.Random(3)
    base = dt.datetime(2024, 1, 1)
    rows = []
    # one hot key with many events spread over many buckets, others sparse; equal times included
    for key, n in [("hot", 400), ("b", 3), ("c", 1), ("d", 2)]:
        for _ in range(n):
            rows.append((key, base + dt.timedelta(minutes=rng.randrange(0, 60 * 24 * 20))))
    rows += [("d", base), ("d", base), (None, base)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    got = {r.k: r.max_gap for r in max_consecutive_gap(df, "k", "t", bucket_seconds=3600).collect()}
    want = {}
    for key, grp in itertools.groupby(sorted(r for r in rows if r[0] is not None), key=lambda r: r[0]):
        times = sorted(t for _, t in grp)
        if len(times) >= 2:
            want[key] = max((b - a).total_seconds() / 3600 for a, b in zip(times, times[1:]))
    assert got.keys() == want.keys()
    for key in want:
        assert abs(got[key] - want[key]) < 1e-9


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node, value in pairs:
        if node is None:
            continue
        find(node)
        if value is not None:
            a, b = find(node), find(("value", value))
            if a != b:
                parent[a] = b
    groups = {}
    for node in [n for n in parent if not isinstance(n, tuple)]:
        groups.setdefault(find(node), []).append(node)
    return {n: (min(members), len(members)) for members in groups.values() for n in members}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    # a long chain, a star, isolated accounts, accounts without a phone, a null account
    pairs = [(f"c{i:03d}", 1000 + i // 2) for i in range(60)] + [(f"c{i:03d}", 1000 + (i + 1) // 2) for i in range(60)]
    pairs += [(f"s{i}", 7) for i in range(20)] + [(f"x{i}", rng.randrange(5000, 5010)) for i in range(30)]
    pairs += [("lonely", None), (None, 7), ("c059", 7)]
    df = spark.createDataFrame(pairs, "client_id string, client_phone long")
    got = {r.client_id: (r.group_id, r.group_size) for r in link_by_shared_value(df, "client_id", "client_phone").collect()}
    assert got == _union_find(pairs)


def test_pair_counts_match_enumerated_pairs(spark):
    rng = random.Random(11)
    baskets = [sorted(rng.sample(range(1, 30), rng.randint(1, 5))) for _ in range(500)] + [[], [4]]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<long>").repartition(3)
    got = {(r.item_a, r.item_b): r.baskets for r in pair_counts(df, "items", block_items=7, chunk_rows=50).collect()}
    want = {}
    for b in baskets:
        for pair in itertools.combinations(b, 2):
            want[pair] = want.get(pair, 0) + 1
    assert got == want
