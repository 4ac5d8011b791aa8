"""Helpers shared by the text operators: reading tables, mapping texts, keeping results."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fornada.session import checkpoint_root

#: Rows handed to a text function at once; bounds a Python worker's memory.
SLICE_ROWS = 1000


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").select(*columns)


def id_remainder(doc_id: str, modulus: int):
    """crc32 of the id written as text, modulo ``modulus``: a stable split of documents."""
    return F.crc32(F.col(doc_id).cast("string")) % modulus


def map_texts(df: DataFrame, make_worker: Callable[[], Callable], schema: str) -> DataFrame:
    """Apply a Python function to slices of rows, in tasks Spark schedules.

    ``make_worker()`` runs once per task and returns a function from a
    ``pyarrow.RecordBatch`` slice to a dict of columns or a record batch with
    the columns of ``schema``.
    """
    target = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = make_worker()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                out = worker(batch.slice(at, SLICE_ROWS))
                yield out if isinstance(out, pa.RecordBatch) else pa.RecordBatch.from_pydict(out, schema=target)

    return df.mapInArrow(run, schema)


def filter_texts(df: DataFrame, make_worker: Callable[[], Callable]) -> DataFrame:
    """Rows of ``df``, all columns unchanged, whose slice mask is true.

    ``make_worker()`` returns a function from a record batch slice to a list
    of booleans, one for each row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker = make_worker()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                yield part.filter(pa.array(worker(part), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Used for results read more than once: a lost executor then costs a
    re-read, not a recomputation, and the lineage ends here.
    """
    path = f"{checkpoint_root(df.sparkSession)}/fornada/{purpose}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

