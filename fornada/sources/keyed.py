"""Tables with one row per key, updated in place bucket by bucket.

Parquet has no ``MERGE``; this table gets the same effect by rewriting the
buckets that a merge touches. It suits small tables of running aggregates: keys
hash evenly, so a merge of many keys touches most buckets:

* rows are partitioned by ``__bucket = pmod(hash(keys), buckets)``;
* ``merge`` computes its updates once (kept in memory or on local disk
  while it runs), reads only the buckets they touch, combines existing and new rows per key, materialises
  the result with ``checkpoint()`` and overwrites exactly those bucket
  partitions (dynamic partition overwrite);
* each bucket records the sequence number of the last batch merged into it
  (``__batch``). A batch whose number is not above a bucket's mark is
  skipped for that bucket, so replaying a micro-batch, or re-running after
  a crash that left some buckets written and others not, changes nothing.

``combine`` says how existing and new rows of a key meet:

* ``"replace"``: the new row wins (for running aggregates whose new value
  is the full value, as Structured Streaming's update mode emits them);
* a dict ``{column: "sum" | "min" | "max"}``: values are added or compared
  (for partial aggregates of new data);
* a callable taking the union (with ``__new`` = 1 for new rows) and
  returning one row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fornada.session import ensure_rdd_checkpoint_dir

BUCKET, BATCH, NEW = "__bucket", "__batch", "__new"
_AGGS = {"sum": F.sum, "min": F.min, "max": F.max}


class KeyedTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 64, fmt: str = "parquet"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets
        self.fmt = fmt

    def _exists(self) -> bool:
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hpath) and any(s.isDirectory() for s in fs.listStatus(hpath))

    def _bucket(self) -> F.Column:
        return F.pmod(F.hash(*[F.col(k) for k in self.keys]), F.lit(self.buckets))

    def read(self, empty: T.StructType | None = None) -> DataFrame | None:
        """Current rows without the bookkeeping columns.

        Before the first merge: an empty DataFrame of schema ``empty``, or
        None when no schema is given.
        """
        if not self._exists():
            return None if empty is None else self.spark.createDataFrame([], empty)
        return self.spark.read.format(self.fmt).load(self.path).drop(BUCKET, BATCH)

    def _combine(self, union: DataFrame, combine) -> DataFrame:
        if combine == "replace":
            newest = Window.partitionBy(*self.keys).orderBy(F.col(NEW).desc())
            return union.withColumn("__pick", F.row_number().over(newest)).filter("__pick = 1").drop("__pick", NEW)
        if isinstance(combine, dict):
            return union.groupBy(*self.keys).agg(*[_AGGS[how](c).alias(c) for c, how in combine.items()])
        return combine(union)

    def next_batch(self) -> int:
        """One above the highest batch number merged so far (0 for a new table)."""
        if not self._exists():
            return 0
        top = self.spark.read.format(self.fmt).load(self.path).agg(F.max(BATCH)).first()[0]
        return 0 if top is None else int(top) + 1

    def merge(self, updates: DataFrame, batch: int | None = None, combine: str | dict | Callable = "replace") -> None:
        """Merge ``updates`` as batch number ``batch`` (by default the next one).

        Streams pass their micro-batch id, so a replayed micro-batch keeps its
        number and is recognised.
        """
        ensure_rdd_checkpoint_dir(self.spark)
        batch = self.next_batch() if batch is None else batch
        # kept while merging: the touched buckets and the merge both read it
        upd = updates.withColumn(BUCKET, self._bucket()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._merge(upd, batch, combine)
        finally:
            upd.unpersist()

    def _merge(self, upd: DataFrame, batch: int, combine) -> None:
        if not self._exists():
            # a new table: nothing to combine with and nothing read from the target
            self._write(self._combine(upd.withColumn(NEW, F.lit(1)), combine), upd, batch)
            return
        touched = sorted(r[0] for r in upd.select(BUCKET).distinct().collect())
        if not touched:
            return
        current = self.spark.read.format(self.fmt).load(self.path).filter(F.col(BUCKET).isin(touched))
        marks = current.groupBy(BUCKET).agg(F.max(BATCH).alias("mark"))
        done = [r[BUCKET] for r in marks.filter(F.col("mark") >= batch).collect()]
        touched = [b for b in touched if b not in done]
        if not touched:
            return
        upd = upd.filter(F.col(BUCKET).isin(touched))
        union = current.filter(F.col(BUCKET).isin(touched)).drop(BATCH).withColumn(NEW, F.lit(0)).unionByName(
            upd.withColumn(NEW, F.lit(1)), allowMissingColumns=True
        )
        # materialised before the partitions it was read from are replaced
        self._write(self._combine(union, combine), upd, batch, materialise=True)

    def _write(self, merged: DataFrame, upd: DataFrame, batch: int, materialise: bool = False) -> None:
        # keep the stored types stable from one merge to the next
        types = {f.name: f.dataType for f in upd.schema.fields if f.name != BUCKET}
        merged = merged.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in merged.columns])
        if BUCKET not in merged.columns:
            merged = merged.withColumn(BUCKET, self._bucket())
        merged = merged.drop(NEW).withColumn(BATCH, F.lit(batch).cast("long"))
        if materialise:
            merged = merged.checkpoint()
        (
            merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET).format(self.fmt).save(self.path)
        )
