"""Documents packed into as few token sequences of a fixed capacity as possible.

Each document becomes its token ids and an end id; only documents longer than
a sequence are cut. The pieces are dealt into groups, and each group is packed
by best-fit decreasing. A lower bound from dual feasible functions certifies a
group that no packing could fit into fewer sequences. The others have a gap:
they give up the documents of their emptiest sequences, which meet those of the
other groups and are packed again. A certified group gives up its last, partly
filled sequence, so that a corpus of many groups wastes no more than one of
few.

Defined results: a null or empty text is its end id alone. Every row is packed,
repeated rows too, each into a place of its own. An empty table gives no rows.
Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fornada.llm.texts import keep, map_texts, read_table
from fornada.llm.tokens import ChunkEncoder, tokenizer_file

CAPACITY = 4096
END_ID = 1
#: Pieces that one group holds on average.
GROUP_PIECES = 50_000
#: A sequence is given up for another round if at least this share of it is free.
FREE_SHARE = 0.01
#: Rounds of exchange between groups; what is left then stays as it is packed.
ROUNDS = 4


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every row's token ids with the end id."""
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    )
    end = np.array([END_ID], "<u4").tobytes()

    def worker():
        encoder = ChunkEncoder(tokenizer_path)

        def run(batch):
            rows = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                ids = encoder.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            return dict(zip(("doc_id", "piece", "start", "length", "ids_crc32"), zip(*rows)))

        return run

    return map_texts(docs.select("doc_id", "text"), worker, schema)


def fewest_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """Lower bound on the sequences that hold pieces of these lengths.

    A dual feasible function re-weights lengths so that whatever fits into one
    sequence still weighs at most 1; the total weight is then a bound. Two
    families are tried: one rounds large pieces up and drops small ones, the
    other rounds lengths down to multiples of a fraction of the capacity.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    number, total = np.r_[0, np.cumsum(count)], np.r_[0, np.cumsum(count * size)]
    small = np.arange(capacity // 2 + 1)
    large = capacity - small
    weight = (number[-1] - number[large + 1]) * capacity + total[large + 1] - total[small]
    best = -(-int(weight.max()) // capacity)
    for k in range(1, 21):
        scaled = size * (k + 1)
        exact = scaled % capacity == 0
        # in units of 1 / (capacity * k), so that the sum stays whole
        weights = np.where(exact, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((count * weights).sum()) // (capacity * k)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, int]:
    """(sequence, offset) of each piece, and the number of sequences.

    Longest first, each piece goes where it leaves least room.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms is set while a sequence has r tokens left
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, place = capacity, opened
            opened += 1
        sequence[i], offset[i] = place, capacity - room
        left = room - length
        if left:
            by_room[left].append(place)
            rooms |= 1 << left
    return sequence, offset, opened


def _pack_group(turn: int, capacity: int):
    """Function that packs one group and marks the pieces it gives up."""

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([(c, "ascending") for c in ("doc_id", "piece", "ids_crc32")])
        lengths = group.column("length").to_numpy()
        sequence, offset, opened = best_fit_decreasing(lengths, capacity)
        free = capacity - np.bincount(sequence, weights=lengths, minlength=opened)
        certified = opened == fewest_sequences(lengths, capacity)
        given = free >= (max(free.max(), FREE_SHARE * capacity) if certified else FREE_SHARE * capacity)
        number = (turn << 56) + (group.column("part").to_numpy() << 24) + sequence
        placed = group.drop_columns("part").append_column("sequence_id", pa.array(number))
        return placed.append_column("offset", pa.array(offset)).append_column("given", pa.array(given[sequence]))

    return pack


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, start, length, ids_crc32) with ``sequence_id`` and ``offset``."""
    columns = pieces.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema.fields)
    schema += ", sequence_id long, offset long, given boolean"
    done, left = [], pieces
    for turn in range(ROUNDS):
        groups = max(1, -(-left.count() // GROUP_PIECES))
        packed = keep(
            # by row, so that many rows of one id are dealt into many groups
            left.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(turn)), F.lit(groups)))
            .groupBy("part")
            .applyInArrow(_pack_group(turn, capacity), schema),
            "packed",
        )
        # a single group has nobody to exchange with
        last = groups == 1 or turn == ROUNDS - 1
        done.append(packed if last else packed.filter(~F.col("given")))
        if last:
            break
        left = packed.filter("given").select(*columns)
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.drop("given")


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in sequences of 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return pack(keep(cut_pieces(docs, tokenizer_file()), "pieces"))
