"""Stream sources and a runner for file-arrival streams.

Exports and notifications land as files in a folder; a stream reads the
new files of one table with its declared schema. ``run_until_caught_up``
processes everything that has arrived (``trigger(availableNow=True)``)
with a checkpoint, so a later run resumes after the last committed
micro-batch: stopping and restarting neither loses nor repeats input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def stream_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of the rows of a table's Parquet files as they arrive.

    When ``<folder>/<name>.parquet`` is a folder, its files are streamed;
    otherwise files named ``<name>*.parquet`` landing in ``folder`` are.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table_path = f"{folder.rstrip('/')}/{name}.parquet"
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(table_path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def run_until_caught_up(
    stream: DataFrame,
    checkpoint: str,
    for_each_batch: Callable[[DataFrame, int], None],
    output_mode: str = "update",
    name: str | None = None,
) -> None:
    """Process all input that has arrived, micro-batch by micro-batch, then stop."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(for_each_batch)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
