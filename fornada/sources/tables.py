"""Reading the raw exports and lookup tables stored as Parquet.

A table folder holds one Parquet dataset per table (``<name>.parquet``).
Each read selects the declared columns, so Spark prunes everything else at
the scan and any filter written later is pushed into it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fornada.sources import schemas


class LayoutError(ValueError):
    """A table or export does not have the declared columns."""


def check_layout(df: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Reject a table that lacks a declared column or has one of another type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"{field.name} is {actual[field.name].simpleString()}, not {field.dataType.simpleString()}")
    if problems:
        raise LayoutError(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


class Tables:
    """The raw and lookup tables found in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return check_layout(df, schema, name) if schema is not None else df

    def insta_orders(self) -> DataFrame:
        return self.read("insta_orders", schemas.with_source(schemas.INSTA_ORDERS))

    def quero_orders(self) -> DataFrame:
        return self.read("quero_orders", schemas.with_source(schemas.QUERO_ORDERS))

    def order_items(self) -> DataFrame:
        return self.read("order_items", schemas.with_source(schemas.ORDER_ITEMS))

    def order_addons(self) -> DataFrame:
        return self.read("order_addons", schemas.with_source(schemas.ORDER_ADDONS))

    def upload_events(self) -> DataFrame:
        return self.read("upload_events", schemas.UPLOAD_EVENTS)

    def lookup(self, name: str) -> DataFrame:
        return self.read(name, schemas.with_position(schemas.LOOKUP_TABLES[name]))

    def signature(self, names) -> tuple:
        """(name, modification time, size) of the given tables' files, to detect changes."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        out = []
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.path(name))
            fs = path.getFileSystem(conf)
            if not fs.exists(path):
                out.append((name, None, None))
                continue
            statuses = fs.listStatus(path)
            out.append((name, max(st.getModificationTime() for st in statuses), sum(st.getLen() for st in statuses)))
        return tuple(out)

    @cached_property
    def dims(self):
        """The six lookup tables, reduced to one row per key.

        They are prepared once per session and folder, like lookup files
        loaded at process start, and prepared again if a file changes.
        """
        from fornada.sources.dimensions import LOOKUP_NAMES, Dimensions

        key = (self.spark.sparkContext.applicationId, self.folder, self.signature(LOOKUP_NAMES))
        if key not in _PREPARED_LOOKUPS:
            _PREPARED_LOOKUPS[key] = Dimensions.load(self, cache=True)
        return _PREPARED_LOOKUPS[key]


# Lookup tables prepared in this process, by (application, folder, file signature).
_PREPARED_LOOKUPS: dict = {}
