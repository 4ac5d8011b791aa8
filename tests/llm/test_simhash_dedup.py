import random

import pytest
import xxhash
from corpora import ENGLISH, ODD_TEXTS, prose, table, with_clashing_columns

from fornada.llm import simhash_dedup, trie_join


def _components(values, linked):
    """Smallest member of each value's component, by union of the given pairs."""
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in linked:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    return {v: root(v) for v in values}


@pytest.mark.parametrize("cell_values", [20_000, 8])
@pytest.mark.parametrize("max_distance", [1, 2])
def test_trie_links_reach_what_all_pairs_reach(spark, monkeypatch, cell_values, max_distance):
    monkeypatch.setattr(trie_join, "CELL_VALUES", cell_values)
    pick = random.Random(7)
    values = {0, 2**63 - 1, -1}
    for _ in range(15):
        centre = pick.getrandbits(64) - 2**63
        for _ in range(10):
            near = centre
            for _ in range(pick.randint(0, 4)):
                bit = 1 << pick.randrange(64)
                near = (near ^ bit) if bit < 2**63 else near ^ -(2**63)
            values.add(near)
    pairs = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_distance]
    links = trie_join.close_links(spark.createDataFrame([(v,) for v in values], "value long"), max_distance).collect()
    assert _components(values, [(r.src, r.dst) for r in links]) == _components(values, pairs)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two\tTHREE x four\nfive six"
    words = ["one", "two", "three x", "four", "five", "six"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(4)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash_dedup.simhash(text) == want
    assert simhash_dedup.simhash("Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash_dedup.simhash(None) == simhash_dedup.simhash(" \n") == 0


def test_blocks_of_a_long_text_add_up(monkeypatch):
    text = prose(ENGLISH, 500, 1)
    whole = simhash_dedup.simhash(text)
    monkeypatch.setattr(simhash_dedup, "BLOCK_SHINGLES", 7)
    assert simhash_dedup.simhash(text) == whole


def test_copies_share_a_group_and_one_document_stays(spark):
    texts = [prose(ENGLISH, 60, seed) for seed in (1, 2, 1, 3)] + [None, "", prose(ENGLISH, 60, 1).upper()]
    docs = table(spark, texts, ids=[5, 6, 7, 8, 9, 10, 11])
    docs = with_clashing_columns(docs.unionByName(docs.filter("doc_id = 5")))
    found = {r.doc_id: r for r in simhash_dedup.near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == {5: 5, 6: 6, 7: 5, 8: 8, 9: 9, 10: 9, 11: 5}
    assert found[9].fingerprint == "0" * 16
    kept = simhash_dedup.keep_first_of_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [5, 6, 8, 9]


def test_odd_and_empty_tables(spark):
    found = simhash_dedup.near_duplicates(table(spark, ODD_TEXTS, ids=[None, *range(1, len(ODD_TEXTS))])).collect()
    assert len(found) == len(ODD_TEXTS)
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {1}
    assert simhash_dedup.near_duplicates(table(spark, [])).count() == 0
    assert simhash_dedup.keep_first_of_group(table(spark, [])).count() == 0
