import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from corpora import ENGLISH, ODD_TEXTS, prose, table, with_clashing_columns

from fornada.llm import packing
from fornada.llm.tokens import ChunkEncoder, tokenizer_file


@pytest.fixture(scope="module")
def encoder():
    return ChunkEncoder(tokenizer_file())


@pytest.mark.parametrize("text", [
    prose(ENGLISH, 300, 4), "a<|endoftext|>b  <|startoftext|>", "İstanbul ΣΑΣ naïve ²³ ½ x²", "\tfoo\x0bbar\x1cbaz qux",
    "été café", "don't 'STOP' it's!'s we'll", "中文字符 テスト 😀👍", "ªº µ ÿ Ÿ ß ẞ", "", "  ", "a_b-c__d ***",
])
def test_chunks_give_the_tokenizers_own_ids(encoder, text):
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want


def _fewest(lengths, capacity):
    """Least number of sequences, by trying every assignment."""
    for count in range(1, len(lengths) + 1):
        for places in itertools.product(range(count), repeat=len(lengths)):
            if all(sum(n for n, p in zip(lengths, places) if p == s) <= capacity for s in range(count)):
                return count
    return 0


def test_bound_never_exceeds_the_best_packing():
    pick = random.Random(3)
    for _ in range(60):
        lengths = [pick.randint(1, 20) for _ in range(pick.randint(1, 6))]
        sequence, offset, opened = packing.best_fit_decreasing(np.array(lengths), 20)
        assert packing.fewest_sequences(np.array(lengths), 20) <= _fewest(lengths, 20) <= opened
        assert all(o + n <= 20 for o, n in zip(offset, lengths))


def test_every_document_is_packed_without_gaps(spark, encoder, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 10)
    texts = [prose(ENGLISH, 5 * seed, seed) for seed in range(60)] + ODD_TEXTS
    docs = with_clashing_columns(table(spark, texts)).unionByName(with_clashing_columns(table(spark, texts[:1])))
    pieces = packing.cut_pieces(docs, tokenizer_file(), 512)
    rows = packing.pack(pieces, 512).collect()
    assert sorted((r.doc_id, r.piece) for r in rows) == sorted((r.doc_id, r.piece) for r in pieces.collect())
    placed = {}
    for r in rows:
        placed.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in placed.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(spans))]
        assert [o for o, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 512
    for r in rows:
        ids = encoder.encode(texts[r.doc_id] or "") + np.array([packing.END_ID], "<u4").tobytes()
        assert r.start == 512 * r.piece
        assert r.ids_crc32 == zlib.crc32(ids[4 * r.start : 4 * (r.start + r.length)])
    # groups of ten pieces leave little to choose from, yet the exchange brings them near the bound
    assert len(placed) <= 1.01 * packing.fewest_sequences(np.array([r.length for r in rows]), 512)


def test_one_group_comes_within_one_of_the_bound(spark):
    docs = table(spark, [prose(ENGLISH, 10 + 7 * seed % 300, seed) for seed in range(200)])
    rows = packing.pack(packing.cut_pieces(docs, tokenizer_file(), 512), 512).collect()
    lengths = np.array([r.length for r in rows])
    assert len({r.sequence_id for r in rows}) <= packing.fewest_sequences(lengths, 512) + 1


def test_empty_table(spark):
    assert packing.pack(packing.cut_pieces(table(spark, []), tokenizer_file())).count() == 0


def test_large_ids_beside_null_and_one_id_for_many_rows(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 20)
    ids = [None, 2**53 + 1, 2**53 + 3, 2**53 + 5] + [7] * 60
    docs = table(spark, [prose(ENGLISH, 30, i) for i in range(len(ids))], ids=ids)
    rows = packing.pack(packing.cut_pieces(docs, tokenizer_file())).collect()
    assert Counter(r.doc_id for r in rows) == Counter(ids)
