"""Incremental daily summary: refresh only the days new export files touch.

Export files are processed in upload order (files never announced last), in
steps. A run first plans its steps: it lists the files that no earlier run
planned, once, and records which step takes each. A step costs a few jobs
however few files it takes, so a long backlog is cut into a limited number of
larger steps unless the caller sets their size.

The order rows of all open steps are read once, as additive summary parts
(counts and exact sums) per step and day. Then for each step:

1. its parts are added, per day, to the stored parts;
2. the report rows of the days the step touched are recomputed from the
   stored parts and replace the old rows; other days keep theirs;
3. the step is recorded as done.

A step interrupted before it was done runs again with the same number and
exactly the planned files, whatever has landed since; the per-bucket batch
marks of ``KeyedTable`` keep its rows from being added twice. After all files
the table equals the daily summary over all rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fornada.feeds import INSTA
from fornada.operators.joins import broadcast_if_bounded
from fornada.plans.quality import upload_times
from fornada.plans.summaries import finish_summary, summary_parts
from fornada.session import fresh_folder
from fornada.sources.keyed import KeyedTable
from fornada.sources.tables import Tables

PLANNED = T.StructType([T.StructField("export_file", T.StringType()), T.StructField("step", T.LongType())])
DONE = T.StructType([T.StructField("step", T.LongType())])
#: A backlog is cut into at most so many steps, of at least so many files each.
BACKLOG_STEPS, LEAST_FILES = 12, 50


class IncrementalSummary:
    def __init__(self, spark: SparkSession, tables: Tables, state: str, buckets: int = 64):
        self.spark = spark
        self.tables = tables
        self.state = state
        self.parts = KeyedTable(spark, f"{state}/parts", ["day"], buckets)
        self.summary = KeyedTable(spark, f"{state}/summary", ["day"], buckets)

    def _records(self, name: str, schema: T.StructType) -> DataFrame:
        path = f"{self.state}/{name}"
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return self.spark.read.schema(schema).parquet(path) if fs.exists(hpath) else self.spark.createDataFrame([], schema)

    def plan(self, files_per_step: int | None = None) -> None:
        """Give every file not planned yet a step, in upload order, and record all of them at once."""
        planned = self._records("planned", PLANNED)
        top = planned.agg(F.max("step")).first()[0]
        files = (
            self.tables.insta_orders().select("export_file").filter(F.col("export_file").isNotNull()).distinct()
            .join(planned, "export_file", "left_anti")
            .join(upload_times(self.tables.upload_events()), "export_file", "left")
        )
        # only names are ranked: one row for each export file
        order = Window.orderBy(F.col("uploaded_at").asc_nulls_last(), F.col("export_file"))
        backlog = F.count(F.lit(1)).over(Window.partitionBy())
        size = F.lit(files_per_step) if files_per_step else F.greatest(F.lit(LEAST_FILES), F.ceil(backlog / BACKLOG_STEPS))
        step = F.floor((F.row_number().over(order) - 1) / size) + F.lit(0 if top is None else top + 1)
        found = files.select("export_file", step.alias("step")).coalesce(1)
        found.write.mode("append").parquet(f"{self.state}/planned")

    def step(self, step: int, new_parts: DataFrame) -> None:
        """Add the parts of one planned step's rows, one for each day, to the summary."""
        self.parts.merge(new_parts, step, {c: "sum" for c in new_parts.columns if c != "day"})
        touched = new_parts.select("day")
        refreshed = finish_summary(self.parts.read().join(touched, "day", "left_semi"), INSTA)
        self.summary.merge(refreshed, step, "replace")
        self.spark.createDataFrame([(step,)], DONE).write.mode("append").parquet(f"{self.state}/done")

    def run(self, files_per_step: int | None = None) -> DataFrame:
        self.plan(files_per_step)
        open_files = self._records("planned", PLANNED).join(self._records("done", DONE), "step", "left_anti")
        rows = self.tables.insta_orders().join(broadcast_if_bounded(open_files), "export_file")
        # kept for the run, a row for each step and day: every step reads its own
        parts = summary_parts(rows, INSTA, ("step", "day")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for row in sorted(open_files.select("step").distinct().collect()):
                self.step(row.step, parts.filter(F.col("step") == row.step).drop("step"))
        finally:
            parts.unpersist()
        current = self.summary.read()
        if current is None:
            none = self.tables.insta_orders().filter(F.lit(False))
            current = finish_summary(summary_parts(none, INSTA), INSTA)
        return current


def incremental_daily_summary_job(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, files_per_step: int | None = None
) -> DataFrame:
    """Platform-one daily summary built file batch by file batch in upload order."""
    state = state_dir or fresh_folder(spark, "incremental-summary")
    table = IncrementalSummary(spark, Tables(spark, tables_dir), state).run(files_per_step)
    return table.select("day", "dia_semana", *[c for c in table.columns if c not in ("day", "dia_semana")])
