import random

import numpy as np
import pytest
from corpora import ENGLISH, GERMAN, ODD_TEXTS, prose, table, with_clashing_columns

from fornada.llm import decontaminate


def _benchmark(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def _edit_distance_inside(passage, text):
    """Fewest edits that turn some part of the text into the passage."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
    return min(row)


def _edited(text, count, pick):
    letters = list(text)
    for _ in range(count):
        at = pick.randrange(len(letters))
        change = pick.choice("xyz ")
        letters[at : at + pick.choice([0, 1])] = [change] if pick.random() < 0.7 else []
    return "".join(letters)


@pytest.mark.parametrize("seed", range(4))
def test_matches_equal_full_alignment(spark, seed):
    pick = random.Random(seed)
    items = [prose(ENGLISH, 10 + 5 * i, seed * 100 + i) for i in range(6)]
    budgets = [decontaminate.edit_budget(len(item)) for item in items]
    texts = []
    for item, budget in zip(items, budgets):
        for edits in (0, budget // 2, budget, budget + 3):
            texts.append(f"{prose(GERMAN, 20, edits)}\n{_edited(item, edits, pick)} {prose(GERMAN, 9, edits)}")
    found = decontaminate.find_passages(with_clashing_columns(table(spark, texts)), _benchmark(spark, items)).collect()
    got = {(r.doc_id, r.item_id): r for r in found}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            edits = _edit_distance_inside(item.lower(), text.lower().replace("\n", " "))
            assert ((d, i) in got) == (edits <= budgets[i])
            if (d, i) in got:
                assert got[d, i].edits == edits


def test_long_items_match_by_parts_and_blocks_add_up(spark, monkeypatch):
    long_item = prose(ENGLISH, 300, 1)
    items = [long_item, long_item, prose(ENGLISH, 30, 2), None, "short"]
    docs = table(spark, [long_item[350:900].upper(), f"a {items[2]} b {items[2]}", "short", *ODD_TEXTS])
    want = [(0, 0), (0, 1), (1, 2), (1, 2)]
    for index_chars in (20_000_000, 900):
        monkeypatch.setattr(decontaminate, "INDEX_CHARS", index_chars)
        rows = decontaminate.find_passages(docs, _benchmark(spark, items)).collect()
        assert sorted((r.doc_id, r.item_id) for r in rows) == want
    kept = decontaminate.drop_contaminated(with_clashing_columns(docs), _benchmark(spark, items))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(2, 3 + len(ODD_TEXTS)))


def test_excerpts_of_long_items_are_found_wherever_they_start(spark):
    item = prose(ENGLISH, 200, 3)[:800]
    cuts = [(100, 700), *((at, at + 300) for at in (0, 1, 99, 250, 399, 500))]
    docs = table(spark, [f"{prose(GERMAN, 20, a)}\n{item[a:b]}" for a, b in cuts])
    rows = decontaminate.find_passages(docs, _benchmark(spark, [item])).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(cuts)))
    assert decontaminate.drop_contaminated(docs, _benchmark(spark, [item])).count() == 0


def test_blocks_of_a_long_text_overlap(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARS", 50)
    item = prose(ENGLISH, 30, 5)
    text = prose(GERMAN, 100, 1) + item
    rows = decontaminate.find_passages(table(spark, [text]), _benchmark(spark, [item])).collect()
    assert [(r.start, r.end, r.edits) for r in rows] == [(len(text) - len(item), len(text), 0)]


def test_empty_tables(spark):
    docs = table(spark, ["some text"])
    assert decontaminate.find_passages(docs, _benchmark(spark, [])).count() == 0
    assert decontaminate.find_passages(table(spark, []), _benchmark(spark, [prose(ENGLISH, 30, 1)])).count() == 0
    assert decontaminate.drop_contaminated(docs, _benchmark(spark, [])).count() == 1


def test_a_full_index_takes_little_memory():
    random_codes = np.random.default_rng(1).integers(97, 120, (decontaminate.INDEX_CHARS // 400, 400), np.uint32)
    index = decontaminate.PassageIndex.build(list(random_codes))
    matcher = decontaminate.PassageMatcher(index)
    arrays = [index.hashes, index.passage, index.position, matcher.first, matcher.seen]
    assert sum(a.nbytes for a in arrays) < 300_000_000
    text = "".join(map(chr, random_codes[77]))
    assert matcher.matches(f"x {text} y") == [(77, 2, 402, 0)]
