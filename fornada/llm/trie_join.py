"""Pairs of bit strings within a small Hamming distance, by a binary trie joined with itself.

Two 64-bit values that differ in at most ``k`` bits agree on at least one of
``k + 1`` blocks of bits. So each value enters ``k + 1`` tries, each with
another block rotated to the front, and only values under the same first
block need comparing. From there the trie is walked in pairs of nodes: a pair
carries the number of bits by which its two prefixes differ and is dropped as
soon as that exceeds ``k``.

The upper walk runs as DataFrame steps: a cell is a pair of nodes with the
values below them. A cell with too many values for one task steps down four
levels, into as many smaller cells as the error budget allows, until every
cell is small. The lower walk handles many small cells in one task, on arrays.
Links are returned as a spanning forest of each task's matches, which connects
the same values as all pairs would without listing them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fornada.llm.texts import keep
from fornada.operators.joins import broadcast_if_bounded

BITS = 64
#: Values one cell may hold before it steps down the trie as a DataFrame step.
CELL_VALUES = 20_000
#: Values that one task's group of cells holds on average.
GROUP_VALUES = 50_000
#: Levels of one step down.
STEP = 4
#: Node pairs expanded at once inside a task.
FRONTIER = 500_000

CELL = ["turn", "left", "right", "depth", "errors"]


def _blocks(max_distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of the blocks, of nearly equal widths."""
    cuts = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _root_cells(values: DataFrame, max_distance: int) -> DataFrame:
    """Each value once for every block, with that block first; cells share the block."""
    turns = F.array(*[
        F.struct(
            F.lit(at).alias("turn"),
            F.lit(width).alias("depth"),
            (
                F.shiftleft("value", at).bitwiseOR(F.shiftrightunsigned("value", BITS - at)) if at else F.col("value")
            ).alias("key"),
        )
        for at, width in _blocks(max_distance)
    ])
    rows = values.select(F.explode(turns).alias("t")).select("t.*")
    node = F.expr("shiftrightunsigned(key, 64 - depth)")
    return rows.select(
        "turn", node.alias("left"), node.alias("right"), "depth", F.lit(0).alias("errors"), F.lit(0).alias("side"), "key"
    )


def _useful(cells: DataFrame) -> DataFrame:
    """Cells that can hold a pair, with their number of values."""
    sizes = cells.groupBy(*CELL).agg(F.count(F.lit(1)).alias("values"), F.sum("side").alias("rights"))
    return sizes.filter(
        F.when(F.col("left") == F.col("right"), F.col("values") > 1).otherwise(
            (F.col("rights") > 0) & (F.col("rights") < F.col("values"))
        )
    ).drop("rights")


def _step_down(cells: DataFrame, max_distance: int) -> DataFrame:
    """The cells' values in the cells ``STEP`` levels below, within the error budget."""
    masks = F.array(*[F.lit(m).cast("long") for m in range(1 << STEP)])
    own = F.expr(f"shiftrightunsigned(key, 64 - depth - {STEP}) & {(1 << STEP) - 1}")
    rows = (
        cells.withColumn("own", own)
        .withColumn("mask", F.explode(masks))
        .withColumn("errors", (F.col("errors") + F.bit_count("mask")).cast("int"))
        .filter(F.col("errors") <= max_distance)
        .withColumn("other", F.col("own").bitwiseXOR(F.col("mask")))
    )
    # below a single node the smaller child is the left one; a pair of nodes keeps its sides
    right = F.when(F.col("left") == F.col("right"), F.col("own") > F.col("other")).otherwise(F.col("side") == 1)
    child = {
        "left": F.when(right, F.col("other")).otherwise(F.col("own")),
        "right": F.when(right, F.col("own")).otherwise(F.col("other")),
    }
    return rows.select(
        "turn",
        *[(F.shiftleft(side, STEP).bitwiseOR(value)).alias(side) for side, value in child.items()],
        (F.col("depth") + STEP).alias("depth"),
        "errors",
        F.when(right, 1).otherwise(0).alias("side"),
        "key",
    )


class Forest:
    """Union-find on arrays: roots are the smallest members."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.parent[a], self.parent[b]
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))
            self.compress()

    def compress(self) -> None:
        while True:
            above = self.parent[self.parent]
            if np.array_equal(above, self.parent):
                return
            self.parent = above


def _first_set(keys: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """For each sorted range [low, high), where the keys with ``bit`` set begin."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        is_set = (keys[np.where(open_, middle, 0)] >> bit) & np.uint64(1) == 1
        high = np.where(open_ & is_set, middle, high)
        low = np.where(open_ & ~is_set, middle + 1, low)
    return low


def walk_pairs(keys, a0, a1, b0, b1, errors, depth, max_distance: int, found) -> None:
    """Walk node pairs down the trie; call ``found(i, j)`` with positions of close keys.

    ``keys`` is sorted within each node's range; [a0, a1) and [b0, b1) are the
    ranges of a pair's nodes, equal for a node paired with itself.
    """
    stack = [(a0, a1, b0, b1, errors, depth)]
    while stack:
        pairs = stack.pop()
        if len(pairs[0]) > FRONTIER:
            stack += [tuple(x[i : i + FRONTIER] for x in pairs) for i in range(0, len(pairs[0]), FRONTIER)]
            continue
        a0, a1, b0, b1, errors, depth = pairs
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        leaf = single & (a0 != b0)
        i, j = a0[leaf], b0[leaf]
        close = np.bitwise_count(keys[i] ^ keys[j]) <= max_distance
        found(i[close], j[close])
        a0, a1, b0, b1, errors, depth = (x[~single] for x in pairs)
        if not len(a0):
            continue
        bit = (BITS - 1 - depth).astype(np.uint64)
        same = a0 == b0
        am = _first_set(keys, a0, a1, bit)
        bm = np.where(same, am, 0)
        bm[~same] = _first_set(keys, b0[~same], b1[~same], bit[~same])
        apart = errors < max_distance
        children = [
            (a0, am, b0, bm, errors, True),
            (am, a1, bm, b1, errors, True),
            (a0, am, bm, b1, errors + 1, apart),
            (am, a1, b0, bm, errors + 1, apart & ~same),
        ]
        parts = []
        for c0, c1, d0, d1, spent, allowed in children:
            ok = (c0 < c1) & (d0 < d1) & allowed
            parts.append((c0[ok], c1[ok], d0[ok], d1[ok], spent[ok], depth[ok] + 1))
        stack.append(tuple(np.concatenate(x) for x in zip(*parts)))


def _link_cells(max_distance: int):
    """Function for one group of cells: links (src, dst) as a spanning forest."""

    def link(group: pd.DataFrame) -> pd.DataFrame:
        keys = group["key"].to_numpy().view(np.uint64)
        cell = group.groupby(CELL, sort=False).ngroup().to_numpy() * 2 + group["side"].to_numpy()
        order = np.lexsort((keys, cell))
        keys, cell = keys[order], cell[order]
        turn = group["turn"].to_numpy()[order].astype(np.uint64)
        values = np.where(turn == 0, keys, (keys >> turn) | (keys << ((np.uint64(BITS) - turn) % np.uint64(BITS))))
        distinct, node = np.unique(values, return_inverse=True)

        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        ends = np.r_[starts[1:], len(cell)]
        left = np.flatnonzero(cell[starts] % 2 == 0)
        # the right node of a cell follows its left one; a cell without right values pairs its node with itself
        paired = np.zeros(len(left), bool)
        inner = left + 1 < len(starts)
        paired[inner] = cell[starts[left[inner] + 1]] == cell[starts[left[inner]]] + 1
        alone = (group["left"] == group["right"]).to_numpy()[order][starts[left]]
        left, paired = left[paired | alone], paired[paired | alone]
        right = np.where(paired, left + 1, left)
        first = starts[left]
        column = {c: group[c].to_numpy()[order][first].astype(np.int64) for c in ("errors", "depth")}

        forest = Forest(len(distinct))
        walk_pairs(
            keys, first, ends[left], starts[right], ends[right], column["errors"], column["depth"],
            max_distance, lambda i, j: forest.link(node[i], node[j]),
        )
        forest.compress()
        linked = np.flatnonzero(forest.parent != np.arange(len(distinct)))
        return pd.DataFrame({
            "src": distinct[linked].view(np.int64), "dst": distinct[forest.parent[linked]].view(np.int64)
        })

    return link


def close_links(values: DataFrame, max_distance: int) -> DataFrame:
    """Links (src, dst) that connect the distinct 64-bit integers ``value`` within ``max_distance`` bits.

    Following links reaches exactly the values that a chain of pairs within
    the distance reaches; not every such pair is listed. An empty table gives
    no links.
    """
    cells = _root_cells(values, max_distance)
    is_large = F.col("values") > CELL_VALUES
    large = keep(_useful(cells).filter(is_large), "trie-large")
    links = _links_within(_without(cells, large), values.count() * (max_distance + 1), max_distance)
    while large.limit(1).count():
        cells = keep(_step_down(cells.join(broadcast_if_bounded(large), CELL, "left_semi"), max_distance), "trie-cells")
        sizes = keep(_useful(cells), "trie-sizes")
        large = sizes.filter(is_large)
        small = cells.join(sizes.filter(~is_large), CELL, "left_semi")
        count = sizes.filter(~is_large).agg(F.sum("values")).first()[0] or 0
        links = links.unionByName(_links_within(small, count, max_distance))
    return links


def _without(cells: DataFrame, large: DataFrame) -> DataFrame:
    return cells.join(broadcast_if_bounded(large), CELL, "left_anti") if large.limit(1).count() else cells


def _links_within(cells: DataFrame, count: int, max_distance: int) -> DataFrame:
    """Links inside small cells, many cells to a task."""
    groups = max(1, -(-count // GROUP_VALUES))
    return (
        cells.withColumn("part", F.pmod(F.xxhash64(*CELL), F.lit(groups)))
        .groupBy("part")
        .applyInPandas(_link_cells(max_distance), "src long, dst long")
    )
