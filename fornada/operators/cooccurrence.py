"""Pair co-occurrence counts as a distributed Gram matrix.

For baskets given as arrays of distinct items, the number of baskets that
hold both items a and b is entry (a, b) of XᵀX, where X is the 0/1
basket-by-item matrix. Each Arrow batch of baskets builds its own X over
the items it contains and emits the upper triangle of its partial XᵀX;
the partial matrices are summed by a final ``groupBy``. No basket is ever
expanded into its pairs, and a batch emits at most one row per distinct
item pair it contains.

Memory per batch is bounded by processing baskets in row chunks and the
item domain in column blocks of ``block_items``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_SCHEMA = "item_a long, item_b long, baskets long"


def pair_counts(baskets: DataFrame, items_col: str, block_items: int = 2048, chunk_rows: int = 4096) -> DataFrame:
    """(item_a, item_b, baskets) with item_a < item_b, for every pair found together.

    ``items_col`` is an array of distinct non-null item ids per basket.
    """
    # defined here so that it is shipped to the workers with its arguments
    def run(batches: Iterator[pd.DataFrame]):
        for pdf in batches:
            lists = [np.asarray(v, dtype=np.int64) for v in pdf[items_col] if v is not None and len(v) >= 2]
            if not lists:
                continue
            totals: dict[tuple[int, int], int] = {}
            for start in range(0, len(lists), chunk_rows):
                chunk = lists[start:start + chunk_rows]
                lengths = np.fromiter((len(v) for v in chunk), dtype=np.int64, count=len(chunk))
                flat = np.concatenate(chunk)
                rows = np.repeat(np.arange(len(chunk)), lengths)
                domain, cols = np.unique(flat, return_inverse=True)
                for i0 in range(0, len(domain), block_items):
                    for j0 in range(i0, len(domain), block_items):
                        # float64 products go through BLAS and stay exact for counts below 2**53
                        xi = np.zeros((len(chunk), min(block_items, len(domain) - i0)), dtype=np.float64)
                        xj = np.zeros((len(chunk), min(block_items, len(domain) - j0)), dtype=np.float64)
                        in_i = (cols >= i0) & (cols < i0 + xi.shape[1])
                        in_j = (cols >= j0) & (cols < j0 + xj.shape[1])
                        xi[rows[in_i], cols[in_i] - i0] = 1
                        xj[rows[in_j], cols[in_j] - j0] = 1
                        gram = np.rint(xi.T @ xj).astype(np.int64)
                        a_idx, b_idx = np.nonzero(gram)
                        a_items, b_items = domain[a_idx + i0], domain[b_idx + j0]
                        upper = a_items < b_items
                        for a, b, n in zip(a_items[upper], b_items[upper], gram[a_idx[upper], b_idx[upper]]):
                            key = (int(a), int(b))
                            totals[key] = totals.get(key, 0) + int(n)
            if totals:
                keys = np.array(list(totals.keys()), dtype=np.int64)
                yield pd.DataFrame({"item_a": keys[:, 0], "item_b": keys[:, 1],
                                    "baskets": np.fromiter(totals.values(), dtype=np.int64, count=len(totals))})

    partial = baskets.select(items_col).mapInPandas(run, PAIR_SCHEMA)
    return partial.groupBy("item_a", "item_b").agg(F.sum("baskets").cast("long").alias("baskets"))
