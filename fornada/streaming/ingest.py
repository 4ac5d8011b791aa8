"""File-arrival ingest: load each announced export exactly once as notifications stream in.

Upload notifications are read as a stream. Every micro-batch records the
names it saw (in a partition of its own, rewritten if the micro-batch is
replayed) with the feed their prefix gives: orders of either platform, item
lines, add-on lines, or none. Then every recorded name that the warehouse
tables have not loaded yet is tried: its rows go through the matching load
into the order, item and add-on tables. ``WarehouseTable`` records each
loaded export in its ledger, so a name announced again, with a new generation
or in a replayed micro-batch, loads nothing more. An export that lands after
its notification stays on the list and is loaded by the next micro-batch or
run.

The result lists every announced name with its feed and the rows its load
appended (0 when skipped or empty).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fornada.operators.joins import broadcast_if_bounded
from fornada.plans.erasure import without_identity
from fornada.plans.loads import conform_orders, enrich_addons, enrich_items
from fornada.plans.consolidate import consolidate_insta, consolidate_quero
from fornada.session import fresh_folder
from fornada.sources import routing, schemas
from fornada.sources.tables import Tables
from fornada.sources.warehouse import WarehouseTable
from fornada.streaming.runtime import run_until_caught_up, stream_table


OBJECTS = T.StructType([T.StructField("name", T.StringType()), T.StructField("feed", T.StringType())])


class Ingest:
    """Warehouse tables and the per-feed loads of one ingest state folder."""

    def __init__(self, spark: SparkSession, tables: Tables, state: str):
        self.spark = spark
        self.tables = tables
        self.objects_path = f"{state}/objects"
        self.warehouse_dir = f"{state}/warehouse"
        self.warehouse = {name: WarehouseTable(spark, f"{self.warehouse_dir}/{name}") for name in ("orders", "items", "addons")}
        self.batches = 0

    def objects(self) -> DataFrame:
        """Every announced name with its feed, null where no job loads it."""
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.objects_path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hpath) and any(st.isDirectory() for st in fs.listStatus(hpath)):
            return self.spark.read.parquet(self.objects_path).select("name", "feed").distinct()
        return self.spark.createDataFrame([], OBJECTS)

    def ledger(self) -> DataFrame:
        """Ledger rows of the three warehouse tables."""
        return reduce(DataFrame.unionByName, [w.ledger() for w in self.warehouse.values()])

    def loads(self, names: DataFrame, feeds: set[str]):
        """(warehouse table, rows to append, exports that have landed) for the feeds among ``names``.

        Tables of other feeds are not read.
        """
        t, dims = self.tables, self.tables.dims
        raw = {"INSTADELIVERY": t.insta_orders, "QUERODELIVERY": t.quero_orders, "ITENS": t.order_items, "COMPLEMENTOS": t.order_addons}
        rows = {feed: routing.rows_of_objects(raw[feed](), routing.objects_of_feed(names, feed)) for feed in feeds}
        orders = [
            consolidate(rows[feed], dims, keep_source=True)
            for feed, consolidate in (("INSTADELIVERY", consolidate_insta), ("QUERODELIVERY", consolidate_quero))
            if feed in feeds
        ]
        if orders:
            stored = conform_orders(reduce(DataFrame.unionByName, orders)).drop("line_no")
            # an export whose orders are all cancelled has landed, but adds no row
            landed = [rows[feed].select("export_file") for feed in routing.ORDER_PREFIXES if feed in feeds]
            yield "orders", without_identity(stored, self.warehouse_dir), reduce(DataFrame.unionByName, landed).distinct()
        if "ITENS" in feeds:
            yield "items", enrich_items(rows["ITENS"], dims), None
        if "COMPLEMENTOS" in feeds:
            yield "addons", enrich_addons(rows["COMPLEMENTOS"], dims), None

    def load_missing(self) -> None:
        """Load every announced export that no warehouse table holds yet and whose rows have landed."""
        loaded = self.ledger().select(F.col("source").alias("name"))
        names = self.objects().filter(F.col("feed").isNotNull()).join(loaded, "name", "left_anti")
        feeds = {row.feed for row in names.select("feed").distinct().collect()}
        # the loads are independent; submitting them together lets their
        # (often small) jobs share the executors
        loads = list(self.loads(broadcast_if_bounded(names), feeds)) if feeds else []
        with ThreadPoolExecutor(max_workers=max(1, len(loads))) as pool:
            for future in [pool.submit(self.warehouse[t].append, rows, "export_file", landed=landed) for t, rows, landed in loads]:
                future.result()

    def apply(self, notifications: DataFrame, batch_id: int) -> None:
        names = notifications.select("name").distinct().withColumn("feed", routing.feed_of("name", routing.ALL_PREFIXES))
        # names seen by this micro-batch; a replay rewrites the same partition
        (
            names.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(self.objects_path)
        )
        self.load_missing()
        self.batches += 1

    def result(self) -> DataFrame:
        per_name = self.ledger().groupBy(F.col("source").alias("name")).agg(F.sum("rows").alias("rows_loaded"))
        return self.objects().join(per_name, "name", "left").select(
            "name", "feed", F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("long").alias("rows_loaded")
        )


def file_arrival_ingest_job(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the upload notifications of ``tables_dir`` and load every announced export once."""
    state = state_dir or fresh_folder(spark, "ingest")
    ingest = Ingest(spark, Tables(spark, tables_dir), state)
    notifications = stream_table(spark, tables_dir, "upload_events", schemas.UPLOAD_EVENTS)
    run_until_caught_up(notifications, f"{state}/checkpoint", ingest.apply, "append")
    if not ingest.batches:
        # no new notification, but exports announced earlier may have landed since
        ingest.load_missing()
    return ingest.result()


def _ingest_sql() -> str:
    from fornada.plans.consolidate import CONSOLIDATE_INSTA_BODY_SQL, CONSOLIDATE_QUERO_BODY_SQL, FIRST_ROW_LOOKUPS_SQL

    return f"""
WITH {FIRST_ROW_LOOKUPS_SQL},
n AS (SELECT DISTINCT name FROM upload_events),
r AS (SELECT export_file, 'INSTADELIVERY' AS feed, count(*) AS k FROM ({CONSOLIDATE_INSTA_BODY_SQL}) GROUP BY 1
      UNION ALL SELECT export_file, 'QUERODELIVERY', count(*) FROM ({CONSOLIDATE_QUERO_BODY_SQL}) GROUP BY 1
      UNION ALL SELECT export_file, 'ITENS', count(*) FROM order_items GROUP BY 1
      UNION ALL SELECT export_file, 'COMPLEMENTOS', count(*) FROM order_addons GROUP BY 1),
f AS (SELECT name, CASE WHEN starts_with(name, 'INSTADELIVERY') THEN 'INSTADELIVERY'
                        WHEN starts_with(name, 'QUERODELIVERY') THEN 'QUERODELIVERY'
                        WHEN starts_with(name, 'ITENS') THEN 'ITENS'
                        WHEN starts_with(name, 'COMPLEMENTOS') THEN 'COMPLEMENTOS' END AS feed FROM n)
SELECT f.name, f.feed, coalesce(r.k, 0) AS rows_loaded FROM f LEFT JOIN r ON r.export_file = f.name AND r.feed = f.feed
"""


# Every announced name, its feed and the rows its load appends.
FILE_ARRIVAL_INGEST_SQL = _ingest_sql()
