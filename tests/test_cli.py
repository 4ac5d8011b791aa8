"""The command line lists the jobs and writes a job's result to a new folder."""

import os

import pandas as pd
import pytest

from fornada.cli import JOBS, main
from fornada.plans import loads


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == len(JOBS)
    assert all(line.split()[0] in JOBS and len(line.split()) > 1 for line in printed)


def test_run_writes_a_new_folder_and_refuses_an_existing_one(spark, sf0001, scratch):
    out = os.path.join(scratch, "calendar")
    assert main(["run", "weekday_calendar", "--tables", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["run", "weekday_calendar", "--tables", sf0001, "--output", out])
