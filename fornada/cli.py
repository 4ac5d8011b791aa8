"""Command line: run one job over a table folder and write or show its result.

    python -m fornada list
    python -m fornada run daily_summary_insta --tables /data/exports --show 20
    python -m fornada run load_orders --tables /data/exports --output /data/reports/orders --format parquet
    python -m fornada load --exports /data/uploads --tables /data/exports --warehouse /data/warehouse
    python -m fornada compact --warehouse /data/warehouse
    python -m fornada backfill --tables /data/exports --warehouse /data/warehouse

``--output`` must name a folder that does not exist yet; the result is
written there with Spark's writer. Without it, ``--show`` prints rows.
``load`` reads the announced CSV exports of a folder and adds them to the
warehouse tables; a second run adds only files that are new. ``compact`` rewrites
those tables in few large files, without changing a row. ``backfill`` gives stored
orders the payment methods of codes that the lookup tables have gained since.
Use ``spark-submit`` (or a configured ``SparkSession``) to run on a cluster;
set ``spark.checkpoint.dir`` to shared storage for the jobs that keep state.
"""

from __future__ import annotations

import argparse
import sys

from fornada.plans import (
    assembly, backfill, consolidate, corrections, customers, deliveries, flavour_names, habits, loads, menu, models, periods, prices,
    quality, recommendations, reports, restatement, returns, rows, summaries, trends,
)
from fornada.sources.tables import Tables
from fornada.sources.warehouse import WarehouseTable
from fornada.streaming import aggregates, incremental, ingest, upserts, watches

WAREHOUSE_TABLES = ("orders", "items", "addons", "current_orders")
MODULES = (
    aggregates, assembly, consolidate, corrections, customers, deliveries, flavour_names, habits, incremental, ingest, loads, menu,
    models, periods, prices, quality, recommendations, reports, restatement, returns, rows, summaries,
    trends, upserts, watches,
)
# Every job function of these modules, under its name without the ending.
JOBS = {
    name.removesuffix("_job"): job
    for module in MODULES
    for name, job in vars(module).items()
    if name.endswith("_job") and not name.startswith("_") and job.__module__ == module.__name__
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fornada", description="Restaurant order analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding the tables, one <name>.parquet each")
    run.add_argument("--output", help="new folder to write the result to")
    run.add_argument("--format", default="parquet", help="output format (parquet, orc, json, csv)")
    run.add_argument("--show", type=int, default=20, help="rows to print when no output folder is given")
    run.add_argument("--master", help="Spark master, when not submitted with spark-submit")
    run.add_argument("--large-cluster", action="store_true", help="use the large-cluster partition settings")
    load = sub.add_parser("load", help="load announced CSV exports into the warehouse tables")
    load.add_argument("--exports", required=True, help="folder of CSV exports, named as they were uploaded")
    load.add_argument("--tables", required=True, help="folder holding upload_events and the lookup tables")
    load.add_argument("--warehouse", required=True, help="folder of the warehouse tables")
    load.add_argument("--master", help="Spark master, when not submitted with spark-submit")
    load.add_argument("--large-cluster", action="store_true", help="use the large-cluster partition settings")
    compact = sub.add_parser("compact", help="gather the warehouse tables' many loads in few large files")
    compact.add_argument("--warehouse", required=True, help="folder of the warehouse tables")
    compact.add_argument("--master", help="Spark master, when not submitted with spark-submit")
    compact.add_argument("--large-cluster", action="store_true", help="use the large-cluster partition settings")
    fill = sub.add_parser("backfill", help="give stored orders the payment methods that the lookups have gained since")
    fill.add_argument("--tables", required=True, help="folder holding the raw exports and the lookup tables")
    fill.add_argument("--warehouse", required=True, help="folder of the warehouse tables")
    fill.add_argument("--master", help="Spark master, when not submitted with spark-submit")
    fill.add_argument("--large-cluster", action="store_true", help="use the large-cluster partition settings")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            summary = (job.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {summary[0] if summary else ''}")
        return 0

    from fornada.session import build_session

    spark = build_session(args.master, large_cluster=args.large_cluster)
    if args.command == "load":
        orders = loads.load_csv_exports(spark, args.exports, args.tables, args.warehouse)
        print(f"{orders.count()} orders in the warehouse")
        return 0
    if args.command == "compact":
        for name in WAREHOUSE_TABLES:
            WarehouseTable(spark, f"{args.warehouse}/{name}").compact()
        return 0
    if args.command == "backfill":
        backfill.backfill_payment_methods(Tables(spark, args.tables), args.warehouse)
        return 0
    result = JOBS[args.job](spark, args.tables)
    if args.output:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
