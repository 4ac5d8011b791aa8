"""Stops, replays, late exports and late notifications lose no row and add none twice."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fornada.plans import summaries
from fornada.sources.tables import Tables
from fornada.streaming import aggregates, incremental, ingest
from helpers import assert_same_rows, duck

RAW = ("insta_orders", "quero_orders", "order_items", "order_addons")
OTHER = ("upload_events", "sales_channels", "payment_methods", "payment_codes", "item_sizes", "menu_groups", "flavours")


class Landing:
    """A table folder whose tables are folders, so that files can land later."""

    def __init__(self, source: str, path: str):
        self.source, self.path, self.files = source, path, 0

    def land(self, name: str, table: pa.Table) -> None:
        os.makedirs(f"{self.path}/{name}.parquet", exist_ok=True)
        self.files += 1
        pq.write_table(table, f"{self.path}/{name}.parquet/part-{self.files}.parquet")

    def table(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.source}/{name}.parquet")

    def exports(self, name: str, late: bool) -> pa.Table:
        """Rows of the table's last export file, or of all others."""
        table = self.table(name)
        is_last = pc.equal(table["export_file"], pc.max(table["export_file"]))
        return table.filter(is_last if late else pc.invert(is_last))

    def land_all(self, *names: str) -> None:
        for name in names:
            self.land(name, self.table(name))


@pytest.fixture()
def landing(sf0001, tmp_path):
    return Landing(sf0001, str(tmp_path / "landing"))


def _total(ledger):
    return sum(r.rows for r in ledger.collect())


def test_ingest_loads_exports_that_land_after_their_notification(spark, landing, scratch):
    landing.land_all(*OTHER)
    for name in RAW:
        landing.land(name, landing.exports(name, late=False))
    before = ingest.file_arrival_ingest_job(spark, landing.path, scratch).toPandas()
    for name in RAW:
        landing.land(name, landing.exports(name, late=True))
    want = duck(landing.source, ingest.FILE_ARRIVAL_INGEST_SQL)
    assert before.rows_loaded.sum() < want.rows_loaded.sum()
    # a replay of the first micro-batch first, then an ordinary run
    state = ingest.Ingest(spark, Tables(spark, landing.path), scratch)
    state.apply(spark.read.parquet(f"{landing.path}/upload_events.parquet"), 0)
    for _ in range(2):
        assert_same_rows(ingest.file_arrival_ingest_job(spark, landing.path, scratch).toPandas(), want)
    stored = sum(table.read().count() for table in state.warehouse.values())
    assert stored == want.rows_loaded.sum() == _total(state.ledger())


def test_an_ordinary_run_loads_late_exports_without_new_notifications(spark, landing, scratch):
    landing.land_all(*OTHER, "quero_orders", "order_items", "order_addons")
    landing.land("insta_orders", landing.exports("insta_orders", late=False))
    ingest.file_arrival_ingest_job(spark, landing.path, scratch)
    landing.land("insta_orders", landing.exports("insta_orders", late=True))
    want = duck(landing.source, ingest.FILE_ARRIVAL_INGEST_SQL)
    assert_same_rows(ingest.file_arrival_ingest_job(spark, landing.path, scratch).toPandas(), want)


@pytest.mark.parametrize("stop_after", ["parts", "summary"])
def test_summary_survives_a_stop_between_merges_and_new_files(spark, landing, scratch, monkeypatch, stop_after):
    landing.land_all("upload_events")
    landing.land("insta_orders", landing.exports("insta_orders", late=False))
    job = incremental.IncrementalSummary(spark, Tables(spark, landing.path), scratch)
    table = getattr(job, stop_after)
    merge = table.merge

    def merge_and_stop(*args):
        merge(*args)
        raise InterruptedError

    monkeypatch.setattr(table, "merge", merge_and_stop)
    with pytest.raises(InterruptedError):
        job.run(2)
    landing.land("insta_orders", landing.exports("insta_orders", late=True))
    got = incremental.incremental_daily_summary_job(spark, landing.path, scratch, 2).toPandas()
    assert_same_rows(got, duck(landing.source, summaries.DAILY_SUMMARY_INSTA_SQL), atol=0.0101)


def _without_events_of(landing, name):
    events, last = landing.table("upload_events"), pc.max(landing.table(name)["export_file"])
    is_last = pc.equal(events["name"], last)
    return events.filter(pc.invert(is_last)), events.filter(is_last)


def test_revenue_counts_files_that_nobody_announced(spark, landing, scratch):
    landing.land_all(*OTHER[1:], "insta_orders", "quero_orders")
    landing.land("upload_events", _without_events_of(landing, "insta_orders")[0])
    got = aggregates.streaming_daily_revenue_job(spark, landing.path, scratch).toPandas()
    assert_same_rows(got, duck(landing.source, aggregates.STREAMING_DAILY_REVENUE_SQL))
