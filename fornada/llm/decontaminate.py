"""Benchmark passages inside documents, found by the q-gram lemma.

A passage of ``m`` characters that stands in a text with at most ``e`` edits
still shares at least ``m + 1 - q - e * q`` of its character q-grams with it,
and all of them lie on neighbouring diagonals (position in the text minus
position in the passage). So shared grams are counted in overlapping bands of
diagonals, only bands that reach the bound are kept, and a banded alignment
confirms each of them.

The benchmark is the stated query set: it is read in blocks of bounded size,
each block indexed once and matched against every document, so neither side is
ever paired up whole.

Defined results: case is ignored and any white space equals a space. Null and
empty texts match nothing, nor do benchmark items of fewer than ``q``
characters or null items. Items longer than ``PASSAGE_CHARS`` are matched by
overlapping pieces, so that an excerpt is found too: one that is unchanged and
has ``PIECE_CHARS + PIECE_STEP`` characters holds a whole piece wherever it
starts. Pieces of an item that overlap in the text are one match; its edits are
those of the piece with the most. Repeated document rows each get their
matches; equal items are matched once and reported under each of their ids.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fornada.llm.texts import filter_texts, keep, map_texts, read_table

GRAM = 8
#: Edits allowed for each character of a passage.
EDIT_RATE = 0.1
#: Longer items are matched in pieces.
PASSAGE_CHARS = 400
#: Length of a piece, and characters from one piece's start to the next one's.
PIECE_CHARS, PIECE_STEP = 200, 100
#: Characters of benchmark text indexed at once; a larger benchmark takes more passes.
INDEX_CHARS = 5_000_000
#: Positions of a text looked up at once; bounds the memory that a long text takes.
BLOCK_CHARS = 1_000_000

_BASE = 0x9E3779B97F4A7C15


def character_codes(text: str) -> np.ndarray:
    """Code points in lower case, white space as plain spaces, character for character."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    codes = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where((codes <= 32) | (codes == 0xA0), np.uint32(32), codes)


def gram_hashes(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``GRAM`` characters, by doubling run lengths."""
    if len(codes) < GRAM:
        return np.empty(0, np.uint64)
    hashes, factor, run = codes.astype(np.uint64) + np.uint64(1), _BASE, 1
    while run < GRAM:
        hashes = hashes[:-run] * np.uint64(factor) + hashes[run:]
        factor, run = factor * factor % (1 << 64), run * 2
    return hashes


def edit_budget(length: int) -> int:
    """Edits allowed in a passage: the rate, as far as one shared gram stays certain."""
    return max(0, min(int(EDIT_RATE * length), (length - GRAM) // GRAM))


@dataclass
class PassageIndex:
    """Grams of the benchmark passages: sorted hashes and where each occurs."""

    passages: list[np.ndarray]
    hashes: np.ndarray
    passage: np.ndarray
    position: np.ndarray

    @classmethod
    def build(cls, passages: list[np.ndarray]) -> PassageIndex:
        found = [gram_hashes(p) for p in passages]
        hashes = np.concatenate([*found, np.empty(0, np.uint64)])
        passage = np.repeat(np.arange(len(passages), dtype=np.int32), [len(h) for h in found])
        position = np.concatenate([*(np.arange(len(h), dtype=np.int32) for h in found), np.empty(0, np.int32)])
        order = np.argsort(hashes, kind="stable")
        return cls(passages, hashes[order], passage[order], position[order])


class PassageMatcher:
    """Finds the index's passages in texts."""

    def __init__(self, index: PassageIndex):
        self.index = index
        self.lengths = np.array([len(p) for p in index.passages], np.int64)
        self.budgets = np.array([edit_budget(n) for n in self.lengths], np.int64)
        self.bounds = self.lengths + 1 - GRAM - self.budgets * GRAM
        # the slot of a hash is its leading bits, so a slot's grams are neighbours in the index
        size = len(index.hashes).bit_length()
        self.slot_bits, self.seen_bits = max(16, size + 1), max(20, size + 4)
        self.first = np.zeros((1 << self.slot_bits) + 1, np.int32)
        slots, counts = np.unique(self._slot(index.hashes, self.slot_bits), return_counts=True)
        self.first[slots + 1] = counts
        np.cumsum(self.first, out=self.first)
        # a finer table of single bytes settles most grams of a text with one look
        self.seen = np.zeros(1 << self.seen_bits, bool)
        self.seen[self._slot(index.hashes, self.seen_bits)] = True

    @staticmethod
    def _slot(hashes: np.ndarray, bits: int) -> np.ndarray:
        return (hashes >> np.uint64(64 - bits)).astype(np.int64)

    def _shared_grams(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index entry, text position) of each gram that the text shares with a passage."""
        entries, places = [], []
        for at in range(0, max(1, len(codes) - GRAM + 1), BLOCK_CHARS):
            hashes = gram_hashes(codes[at : at + BLOCK_CHARS + GRAM - 1])
            where = np.flatnonzero(self.seen[self._slot(hashes, self.seen_bits)])
            slots = self._slot(hashes[where], self.slot_bits)
            low = self.first[slots].astype(np.int64)
            count = self.first[slots + 1] - low
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            place = np.repeat(where, count)
            same = self.index.hashes[entry] == hashes[place]
            entries.append(entry[same])
            places.append(place[same] + at)
        return np.concatenate(entries), np.concatenate(places)

    def regions(self, codes: np.ndarray):
        """(passage, lowest diagonal, highest diagonal) of bands that reach the passage's bound."""
        entry, place = self._shared_grams(codes)
        passage = self.index.passage[entry].astype(np.int64)
        enough = np.bincount(passage, minlength=len(self.bounds)) >= self.bounds
        inside = enough[passage]
        entry, place, passage = entry[inside], place[inside], passage[inside]
        if not len(passage):
            return
        position = self.index.position[entry].astype(np.int64)
        # a match spreads over at most budget + 1 diagonals, so one of the overlapping double bands holds it whole
        band = np.floor_divide(place - position, self.budgets[passage] + 1)
        stride = 2 * (len(codes) + PASSAGE_CHARS) + 3
        key = passage * stride + band + stride // 2
        order = np.argsort(key, kind="stable")
        key, position = key[order], position[order]
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        ends = np.r_[starts[1:], len(key)]
        follows = np.r_[key[starts[1:]] == key[starts[:-1]] + 1, False]
        ends = np.where(follows, np.r_[ends[1:], len(key)], ends)
        bounds = self.bounds[key[starts] // stride]
        for i in np.flatnonzero(ends - starts >= bounds):
            # repeated words share one gram many times; the bound is about different grams of the passage
            if len(np.unique(position[starts[i] : ends[i]])) < bounds[i]:
                continue
            which, first = divmod(int(key[starts[i]]), stride)
            first, step = first - stride // 2, int(self.budgets[which]) + 1
            yield which, first * step, (first + 2) * step - 1

    def matches(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """(passage, start, end, edits) of the confirmed, non-overlapping matches, in text order."""
        if not text or not len(self.index.hashes):
            return []
        codes = character_codes(text)
        found = []
        for which, low, high in self.regions(codes):
            passage, budget = self.index.passages[which], int(self.budgets[which])
            begin = max(0, low - budget)
            region = codes[begin : max(0, high + budget + len(passage))]
            if hit := align(passage, region, budget):
                found.append((hit[2], which, begin + hit[0], begin + hit[1]))
        kept: list[tuple[int, int, int, int]] = []
        last: dict[int, list[tuple[int, int]]] = {}
        for edits, which, start, end in sorted(set(found)):
            if all(end <= a or b <= start for a, b in last.get(which, [])):
                last.setdefault(which, []).append((start, end))
                kept.append((which, start, end, edits))
        return sorted(kept, key=lambda m: (m[1], m[0]))


def align(passage: np.ndarray, region: np.ndarray, budget: int) -> tuple[int, int, int] | None:
    """(start, end, edits) of the passage's best place in the region, or None beyond the budget.

    One row for each character of the passage, over the band of places that
    the region leaves it. Costs carry their start, so no second pass is needed.
    """
    exact = _find(passage, region)
    if exact >= 0:
        return exact, exact + len(passage), 0
    a, b = passage, region
    band = max(0, len(b) - len(a)) + 2 * budget + 1
    # column j of row i stands for the region's position i + j - budget
    offset = np.arange(band) - budget
    scale = np.int64(1 << 32)
    far = np.int64(budget + 1) * scale * 4
    outside = (offset < 0) | (offset > len(b))
    cost = np.where(outside, far, offset)
    padded = np.full(len(b) + 2 * band + len(a) + 2, -1, np.int64)
    padded[band : band + len(b)] = b
    steps = np.arange(band) * scale
    for i, code in enumerate(a):
        place = offset + i
        same = padded[band + i - budget : 2 * band + i - budget] == code
        next_ = np.minimum(cost + np.where(same, 0, scale), np.r_[cost[1:], far] + scale)
        next_[(place + 1 < 0) | (place + 1 > len(b))] = far
        cost = np.minimum(np.minimum.accumulate(next_ - steps) + steps, far)
        if cost.min() >= scale * (budget + 1):
            return None
    best = int(np.argmin(cost // scale))
    edits, start = divmod(int(cost[best]), int(scale))
    return (start, int(offset[best]) + len(a), edits) if edits <= budget else None


def _find(passage: np.ndarray, region: np.ndarray) -> int:
    """Where the passage stands unchanged in the region, or -1."""
    for at in np.flatnonzero(region[: len(region) - len(passage) + 1] == passage[0]):
        if np.array_equal(region[at : at + len(passage)], passage):
            return int(at)
    return -1


def _pieces(codes: np.ndarray) -> list[bytes]:
    """Code points of an item, or of its overlapping pieces if it is long.

    The last two pieces halve the item's end, so that no edits are counted twice there.
    """
    size = len(codes)
    if size <= PASSAGE_CHARS:
        return [codes.tobytes()]
    starts = {*range(0, size - PIECE_CHARS, PIECE_STEP), size - 2 * PIECE_CHARS, size - PIECE_CHARS}
    return [codes[at : at + PIECE_CHARS].tobytes() for at in sorted(starts)]


def index_blocks(benchmark: DataFrame):
    """(whether it is the last, index, items of each passage, ids of each item) for blocks of the benchmark (item_id, text).

    Each block is within ``INDEX_CHARS`` on average, whatever the benchmark's size.
    """
    items = benchmark.filter(F.length("text") >= GRAM).select("item_id", "text")
    indexed = F.length("text") * F.when(F.length("text") > PASSAGE_CHARS, -(-PIECE_CHARS // PIECE_STEP)).otherwise(1)
    size = items.agg(F.sum(indexed)).first()[0] or 0
    blocks = -(-size // INDEX_CHARS)
    for block in range(blocks):
        ids: dict[bytes, set] = {}
        for row in items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect():
            ids.setdefault(character_codes(row.text).tobytes(), set()).add(row.item_id)
        owners: dict[bytes, list[int]] = {}
        for item, text in enumerate(ids):
            for passage in dict.fromkeys(_pieces(np.frombuffer(text, "<u4"))):
                owners.setdefault(passage, []).append(item)
        passages = sorted(owners)
        index = PassageIndex.build([np.frombuffer(p, "<u4") for p in passages])
        yield block == blocks - 1, index, [owners[p] for p in passages], [sorted(i, key=lambda i: (i is None, i)) for i in ids.values()]


def join_overlapping(places: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, end, edits) of the places, those that overlap as one with the most edits of any."""
    joined: list[tuple[int, int, int]] = []
    for start, end, edits in sorted(places):
        if joined and start < joined[-1][1]:
            first, last, most = joined.pop()
            start, end, edits = first, max(last, end), max(most, edits)
        joined.append((start, end, edits))
    return joined


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits): each place where a document holds a benchmark passage.

    Positions count characters; ``end`` is exclusive.
    """
    kinds = [table.schema[c].dataType.simpleString() for table, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, start long, end long, edits long"

    def worker_for(index, owners, ids):
        def worker():
            matcher = PassageMatcher(index)

            def places(text):
                found = defaultdict(list)
                for which, *place in matcher.matches(text):
                    for item in owners[which]:
                        found[item].append(tuple(place))
                # items of one id may share a piece
                return dict.fromkeys((i, *p) for item in found for p in join_overlapping(found[item]) for i in ids[item])

            def run(batch):
                rows = [
                    (doc_id, *place)
                    for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")))
                    for place in places(text)
                ]
                columns = ("doc_id", "item_id", "start", "end", "edits")
                return dict(zip(columns, zip(*rows))) if rows else {c: [] for c in columns}

            return run

        return worker

    texts = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for last, index, owners, ids in index_blocks(benchmark):
        places = map_texts(texts, worker_for(index, owners, ids), schema)
        # written block by block, so that no more than one index is held at a time
        found = found.unionByName(places if last else keep(places, "passages"))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns stay as they are."""

    def worker_for(index):
        def worker():
            matcher = PassageMatcher(index)
            return lambda batch: [not matcher.matches(text) for text in batch.column("text").to_pylist()]

        return worker

    for last, index, *_ in index_blocks(benchmark):
        clean = filter_texts(docs, worker_for(index))
        docs = clean if last else keep(clean, "decontaminated")
    return docs


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    return find_passages(
        read_table(spark, tables_dir, "documents", "doc_id", "text"),
        read_table(spark, tables_dir, "benchmark", "item_id", "text"),
    )
