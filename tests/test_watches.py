"""Exports that stay away and stores that fall silent, however the input is dealt over time."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from fornada.streaming import watches
from helpers import assert_same_rows, duck

TABLES = ("upload_events", *watches.FEED_TABLES.values())


def _deal(source, folder, name, step, steps):
    """Land one share of a table's rows, dealt at random."""
    table = pq.read_table(f"{source}/{name}.parquet")
    original = table.num_rows
    if name == "upload_events" and step == 0:
        # made-up notifications of exports that never come, one of them too late to be overdue
        first, last = table["event_time"].to_pylist()[0], max(table["event_time"].to_pylist())
        extra = [{**table.slice(0, 1).to_pylist()[0], "event_id": n, "name": n, "event_time": t, "generation": 1}
                 for n, t in (("ITENS lost.csv", first), ("itens.csv", first), ("COMPLEMENTOS new.csv", last))]
        table = pa.concat_tables([table, pa.Table.from_pylist(extra, table.schema)])
    if name == "insta_orders" and step == 0:
        # a made-up store that sends one order and no more
        table = pa.concat_tables([table, pa.Table.from_pylist([{**table.slice(0, 1).to_pylist()[0], "store_id": "closed"}], table.schema)])
    pick = random.Random(name)
    share = [i for i in range(table.num_rows) if pick.randrange(steps) == step or i >= original]
    (folder / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table.take(share), folder / f"{name}.parquet" / f"part-{step}.parquet")


@pytest.mark.parametrize("job, sql", [
    (watches.overdue_exports_job, watches.OVERDUE_EXPORTS_SQL), (watches.silent_stores_job, watches.SILENT_STORES_SQL),
])
def test_whole_tables_at_once(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001).toPandas(), duck(sf001, sql))
