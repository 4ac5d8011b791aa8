"""Embeddings whitened along their principal components.

A vector's entries become whole numbers, so that sums over any number of rows
are exact. Each task then centres its rows and reduces them block by block to a
triangular factor no larger than (dimensions x dimensions); factors of many
tasks are stacked and reduced in the same way until one is left. Its singular
values and right vectors (``singular``) are those of all centred rows, found
without forming the covariance. No row leaves its task, and the driver receives
one factor.

Defined results: rows whose vector is null, empty or holds null or non-finite
entries are left out. Repeated rows each count and each get their result.
Directions in which all vectors agree are no components, so a table of few or
equal vectors gives fewer of them, or no rows. Vectors of different lengths
raise an error. Only the id and the vector are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fornada.llm.singular import largest
from fornada.llm.texts import keep, read_table
from fornada.llm.vectors import is_finite, matrix

COMPONENTS = 8
#: A vector entry c counts as the whole number floor(SCALE * c) + OFFSET.
SCALE = 1024
OFFSET = 100_000
#: Triangular factors that one task stacks and reduces.
FACTORS = 32


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into whitened components; the same for every row."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def apply(self, whole: np.ndarray) -> np.ndarray:
        """Whitened components of rows of whole numbers."""
        return _centred(whole, self.rows, self.sums) @ self.directions / self.deviations


def _whole(column: pa.Array) -> np.ndarray:
    return np.floor(SCALE * matrix(column)).astype(np.int64) + OFFSET


def _centred(whole: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    # the difference is taken between whole numbers: nothing cancels
    return (whole * rows - sums) / rows


def _totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of vectors and the sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = 0, 0
        for batch in batches:
            if batch.num_rows:
                count, sums = count + batch.num_rows, sums + _whole(batch.column(0)).sum(axis=0)
        if count:
            yield pa.RecordBatch.from_pydict(
                {"dimension": np.arange(len(sums)), "count": np.full(len(sums), count), "sum": sums}
            )

    parts = vectors.mapInArrow(add, "dimension long, count long, sum long")
    rows = parts.groupBy("dimension").agg(F.sum("count").alias("count"), F.sum("sum").alias("sum")).orderBy("dimension").collect()
    if len({row["count"] for row in rows}) > 1:
        raise ValueError("vectors of different lengths in one table")
    return (rows[0]["count"] if rows else 0), np.array([row["sum"] for row in rows], np.int64)


def _reduced(factor: np.ndarray | None, rows: np.ndarray) -> np.ndarray:
    """Triangular factor of ``rows`` below an earlier factor."""
    return np.linalg.qr(rows if factor is None else np.vstack([factor, rows]), mode="r")


def _factor(vectors: DataFrame, rows: int, sums: np.ndarray) -> np.ndarray:
    """Triangular factor of all centred rows, as a square matrix."""
    schema, width = "part long, factor array<double>", len(sums)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = None
        for batch in batches:
            if batch.num_rows:
                factor = _reduced(factor, _centred(_whole(batch.column(0)), rows, sums))
        if factor is not None:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "factor": [factor.ravel()]})

    def stack(table: pa.Table) -> pa.Table:
        factor = None
        for flat in table.column("factor"):
            factor = _reduced(factor, np.array(flat.values).reshape(-1, width))
        return pa.table({"part": [table.column("part")[0].as_py() // FACTORS], "factor": [factor.ravel()]})

    factors = keep(vectors.mapInArrow(reduce_rows, schema), "factors")
    while factors.limit(2).count() > 1:
        factors = keep(factors.groupBy(F.floor(F.col("part") / FACTORS)).applyInArrow(stack, schema), "factors")
    found = np.array(factors.first()["factor"]).reshape(-1, width)
    return np.vstack([found, np.zeros((width - len(found), width))])


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Whitening of a one-column table of finite vectors; None if it has no component."""
    rows, sums = _totals(vectors)
    if not rows:
        return None
    factor = _factor(vectors, rows, sums)
    values, directions = largest(factor, components)
    if not len(values):
        return None
    return Whitening(rows, sums, directions, values / np.sqrt(rows), values**2 / (factor**2).sum())


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry by which the whitened vectors' covariance differs from the identity."""
    size = len(model.deviations)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            if batch.num_rows:
                white = model.apply(_whole(batch.column(0)))
                total += np.vstack([white.T @ white, white.sum(axis=0)])
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    cells = vectors.mapInArrow(multiply, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.array([row["value"] for row in cells.orderBy("cell").collect()]).reshape(size + 1, size) / model.rows
    return float(np.abs(total[:-1] - np.outer(total[-1], total[-1]) - np.eye(size)).max())


def _squares(differences: np.ndarray) -> list[int]:
    """Exact sum of squares of each row of whole numbers."""
    largest_one = int(np.abs(differences).max(initial=0))
    exact = differences if largest_one**2 * differences.shape[1] < 2**63 else differences.astype(object)
    return (exact * exact).sum(axis=1).tolist()


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row for each finite vector of ``embeddings`` (vec_id, embedding) and component.

    ``n`` vectors were fitted. ``deviation`` is the vector's squared distance
    from the mean times n squared, exact, and null where a long cannot hold it.
    ``whitened`` has unit variance; ``explained`` is the component's share of
    all variance; ``identity_error`` measures the whole result.
    """
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    schema = (
        f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    finite = embeddings.filter(is_finite("embedding")).select("vec_id", "embedding")
    model = fit(finite.select("embedding"), components)
    if model is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    error, size = identity_error(finite.select("embedding"), model), len(model.deviations)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole, count = _whole(batch.column("embedding")), batch.num_rows
            each = np.repeat(np.arange(count), size)
            squares = [s if s < 2**63 else None for s in _squares(whole * model.rows - model.sums)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), count)),
                    pa.array(np.full(len(each), model.rows)),
                    pa.array(squares, pa.int64()).take(pa.array(each)),
                    pa.array(model.apply(whole).ravel()),
                    pa.array(np.tile(model.explained, count)),
                    pa.array(np.full(len(each), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return finite.mapInArrow(write, schema)


def whitening_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened components of every embedding."""
    return whiten(read_table(spark, tables_dir, "embeddings", "vec_id", "embedding"))
