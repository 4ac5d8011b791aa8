"""CSV exports, as uploaded, load to the rows that the tables give."""

import csv
import os

import pandas as pd
import pytest

from fornada import cli
from fornada.plans import loads
from fornada.sources import schemas
from helpers import duck


@pytest.fixture(scope="module")
def uploads(sf0001, tmp_path_factory):
    """The raw tables' export files as CSV files named like them."""
    folder = tmp_path_factory.mktemp("uploads")
    for name, schema in schemas.RAW_TABLES.items():
        table = pd.read_parquet(f"{sf0001}/{name}.parquet", dtype_backend="pyarrow").sort_values("line_no")
        for file, rows in table.groupby("export_file"):
            with open(folder / file, "w", newline="", encoding="utf-8") as out:
                writer = csv.writer(out)
                writer.writerow(schema.fieldNames())
                for row in rows[schema.fieldNames()].itertuples(index=False):
                    writer.writerow(["" if pd.isna(v) else str(v).lower() if isinstance(v, bool) else v for v in row])
    return str(folder)


def test_command_line_loads_exports(spark, sf0001, uploads, scratch, capsys):
    assert cli.main(["load", "--exports", uploads, "--tables", sf0001, "--warehouse", scratch]) == 0
    count = len(duck(sf0001, loads.LOAD_ORDERS_SQL))
    assert f"{count} orders in the warehouse" in capsys.readouterr().out
