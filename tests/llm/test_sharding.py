import random
import zlib
from itertools import accumulate

import pytest
from corpora import ENGLISH, ODD_TEXTS, prose, table, with_clashing_columns

from fornada.llm import sharding


@pytest.mark.parametrize("range_bits", [12, 4])
def test_cuts_reach_the_smallest_capacity(spark, monkeypatch, range_bits):
    monkeypatch.setattr(sharding, "RANGE_BITS", range_bits)
    pick = random.Random(range_bits)
    for count, largest in ((1, 5), (5, 9), (60, 30), (60, 2)):
        groups = {pick.getrandbits(63): pick.randint(1, largest) for _ in range(count)}
        groups[max(groups)] *= 1 + count // 2
        sums = list(accumulate(size for _, size in sorted(groups.items())))
        least = next(c for c in range(max(groups.values()), sums[-1] + 1) if sharding.fill_greedily(sums, c, 4))
        cuts = sharding.shard_cuts(spark.createDataFrame(list(groups.items()), "key long, size long"), 4)
        sizes = [0] * 4
        for key, size in groups.items():
            sizes[sum(key >= cut for cut in cuts)] += size
        assert max(sizes) == least


def test_copies_stay_together_and_slots_have_no_gaps(spark):
    texts = [*ODD_TEXTS, *[prose(ENGLISH, 30, seed % 40) for seed in range(120)]]
    docs = with_clashing_columns(table(spark, texts, ids=[None, *range(1, len(texts))]))
    rows = sharding.assign_shards(docs.unionByName(docs.limit(5))).collect()
    assert len(rows) == len(texts) + 5
    slots, shard_of = {}, {}
    for row in rows:
        text = texts[row.doc_id or 0] or ""
        assert (row.size, row.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        slots.setdefault(row.shard, []).append(row.slot)
        assert shard_of.setdefault(text, row.shard) == row.shard
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert set(slots) <= set(range(sharding.SHARDS))
    assert sharding.assign_shards(table(spark, [])).count() == 0
