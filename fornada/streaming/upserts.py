"""Current-order table: one row per (platform, order id), latest export winning.

Each export is consolidated as usual and its rows are appended, tagged with
their export file; a batch writes its own rows and nothing else. Which row of an
order is current is decided on reading: when an order appears in several
exports, the row from the file uploaded last wins, by the earliest creation time
of the file's name among the upload notifications known by then. Equal times go
to the greater file name, and files never announced rank below all others. So
neither the order of the batches nor a late notification matters.

``compact`` drops rows that can no longer win. Picking the latest row is an
aggregation (``max`` of a struct) with a partial phase, so a hot key such as the
empty order id does not gather all its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fornada.plans.consolidate import consolidate_insta, consolidate_quero
from fornada.plans.erasure import without_identity
from fornada.plans.quality import broadcast_upload_times
from fornada.session import fresh_folder
from fornada.sources import schemas
from fornada.sources.schemas import CANONICAL_COLUMNS, CANONICAL_ORDER
from fornada.sources.tables import Tables
from fornada.sources.warehouse import WarehouseTable
from fornada.streaming.runtime import run_until_caught_up, stream_table

KEYS = ["plataforma", "pedidoId"]
STORED = T.StructType([*CANONICAL_ORDER.fields, T.StructField("export_file", T.StringType())])
_VALUES = [c for c in CANONICAL_COLUMNS if c not in KEYS]


def tag_upload_time(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Consolidated rows (with ``export_file``) plus their file's upload time."""
    return orders.join(broadcast_upload_times(events), "export_file", "left")


def latest_per_key(df: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per (platform, order id): the latest upload time, then the greatest file name.

    Order columns that ``df`` lacks are left out. For rows of one platform
    ``keys`` can be the order id alone; the result then joins by it without
    another shuffle.
    """
    values = ["uploaded_at", "export_file", *[c for c in _VALUES if c in df.columns]]
    best = F.max(F.struct(*values)).alias("best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"best.{c}").alias(c) for c in values])


def consolidated_with_source(tables: Tables, insta: DataFrame, quero: DataFrame) -> DataFrame:
    dims = tables.dims
    rows = consolidate_insta(insta, dims, keep_source=True).unionByName(consolidate_quero(quero, dims, keep_source=True))
    return rows.drop("line_no")


def current_orders(table: WarehouseTable, tables: Tables) -> DataFrame:
    """The current row of every order (none before the first append)."""
    rows = table.read(STORED).select(*CANONICAL_COLUMNS, "export_file")
    return latest_per_key(tag_upload_time(rows, tables.upload_events())).select(*CANONICAL_COLUMNS)


def compact(table: WarehouseTable, tables: Tables) -> None:
    """Rewrite the table without rows that a later announced export has replaced.

    Rows of files not announced yet all stay: their notification may still
    come and make them current.
    """

    def change(rows: DataFrame) -> DataFrame:
        tagged = tag_upload_time(rows, tables.upload_events())
        latest = latest_per_key(tagged.filter(F.col("uploaded_at").isNotNull()))
        kept = latest.unionByName(tagged.filter(F.col("uploaded_at").isNull()).select(*latest.columns))
        return kept.select(*STORED.fieldNames())

    table.rewrite(change)


def orders_warehouse_upsert_job(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Append every new export of ``tables_dir`` to the current-order table; returns its current rows."""
    tables = Tables(spark, tables_dir)
    warehouse = warehouse_dir or fresh_folder(spark, "warehouse")
    table = WarehouseTable(spark, f"{warehouse}/current_orders")
    rows = consolidated_with_source(tables, tables.insta_orders(), tables.quero_orders())
    table.append(without_identity(rows, warehouse), "export_file")
    return current_orders(table, tables)


def streaming_orders_upsert_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream both order exports into the current-order table, one append per micro-batch."""
    tables = Tables(spark, tables_dir)
    state = state_dir or fresh_folder(spark, "stream-upsert")
    table = WarehouseTable(spark, f"{state}/current_orders")
    insta_cols = schemas.with_source(schemas.INSTA_ORDERS).fieldNames()
    quero_cols = schemas.with_source(schemas.QUERO_ORDERS).fieldNames()
    both = stream_table(spark, tables_dir, "insta_orders", schemas.with_source(schemas.INSTA_ORDERS)).withColumn(
        "__feed", F.lit("INSTADELIVERY")
    ).unionByName(
        stream_table(spark, tables_dir, "quero_orders", schemas.with_source(schemas.QUERO_ORDERS)).withColumn(
            "__feed", F.lit("QUERODELIVERY")
        ),
        allowMissingColumns=True,
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        insta = batch.filter(F.col("__feed") == "INSTADELIVERY").select(*insta_cols)
        quero = batch.filter(F.col("__feed") == "QUERODELIVERY").select(*quero_cols)
        rows = without_identity(consolidated_with_source(tables, insta, quero), state)
        # the micro-batch is the unit that a replay repeats
        table.append(rows.withColumn("micro_batch", F.lit(str(batch_id))), "micro_batch")

    run_until_caught_up(both, f"{state}/checkpoint", apply, "append")
    return current_orders(table, tables)


def _upsert_sql() -> str:
    from fornada.plans.consolidate import CONSOLIDATE_INSTA_BODY_SQL, CONSOLIDATE_QUERO_BODY_SQL, FIRST_ROW_LOOKUPS_SQL

    cols = ", ".join(CANONICAL_COLUMNS)
    return (
        f"WITH {FIRST_ROW_LOOKUPS_SQL}, up AS (SELECT name, min(time_created) AS uploaded_at FROM upload_events GROUP BY 1), "
        f"o AS (SELECT * FROM ({CONSOLIDATE_INSTA_BODY_SQL}) UNION ALL SELECT * FROM ({CONSOLIDATE_QUERO_BODY_SQL})) "
        f"SELECT {cols} FROM (SELECT o.*, row_number() OVER (PARTITION BY plataforma, pedidoId "
        f"ORDER BY up.uploaded_at DESC NULLS LAST, o.export_file DESC) AS rn "
        f"FROM o LEFT JOIN up ON up.name = o.export_file) WHERE rn = 1"
    )


# One current row per (platform, order id), the latest uploaded export winning.
ORDERS_WAREHOUSE_UPSERT_SQL = _upsert_sql()
