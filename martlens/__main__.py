"""Command line: ``python -m martlens <command> --source DIR [options]``.

Commands:
  etl        store the raw exports and the rate, build, store and export the master
  ingest     store the raw exports and the chosen rate only
  transform  build, store and export the master from what is stored
  reports    build the master and store the eight dashboard reports
  figures    every figure of the eight reports over what an earlier run has stored
  orders     every stored row of the orders given with --order
  profile    row and column count of every stored raw table
"""

from __future__ import annotations

import argparse

from martlens import jobs
from martlens.plans import bundle, etl
from martlens.plans.order_lookup import order_rows
from martlens.session import build_session
from martlens.sources.store import TableStore, store_root


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(
        prog="martlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    p.add_argument("command", choices=["etl", "ingest", "transform", "reports", "figures", "orders", "profile"])
    p.add_argument("--source", help="folder holding the raw exports (shop_orders.parquet, ...)")
    p.add_argument("--file", action="append", default=[], metavar="TABLE=NAME",
                   help="file in the source folder that holds a table, where it isn't named after it; repeatable")
    p.add_argument("--order", action="append", default=[], metavar="ID", help="order to look up; repeatable")
    p.add_argument("--store", help="shared folder for stored tables (default: under spark.checkpoint.dir)")
    p.add_argument("--rate", type=float, help="explicit BRL to USD rate (default: from the saved pages)")
    p.add_argument("--year", type=int, help="year filter for the monthly reports")
    p.add_argument("--top", type=int, default=10, help="categories in the dashboard slice (5 to 20)")
    p.add_argument("--master", help="Spark master URL (default: from spark-submit)")
    a = p.parse_args(argv)

    spark = build_session(master=a.master)
    store = TableStore(spark, a.store or store_root(spark))
    if a.command in ("etl", "ingest", "reports") and not a.source:
        p.error("--source is required")
    files = dict(f.split("=", 1) for f in a.file)
    if unknown := set(files) - set(etl.STORED_INPUTS):
        p.error(f"--file names no table of ours: {', '.join(sorted(unknown))}")
    if a.command == "etl":
        master = etl.full_run(spark, a.source, store, a.rate, files)
        print(f"master rows: {master.count()}")
    elif a.command == "ingest":
        etl.ingest(spark, a.source, store, a.rate, files).status.show(truncate=False)
    elif a.command == "transform":
        print(f"master rows: {etl.transform(spark, store).count()}")
    elif a.command == "reports":
        master = etl.full_run(spark, a.source, store, a.rate, files)
        stored = bundle.store_reports(store, bundle.report_bundle(master, a.year, a.top))
        bundle.bundle_summary(stored).show(truncate=False)
    elif a.command == "figures":
        figures = jobs.stored_figures(store)
        figures.show(figures.count(), truncate=False)
    elif a.command == "orders":
        for name, rows in order_rows(store, a.order).items():
            print(name)
            rows.show(rows.count(), truncate=False)
    elif a.command == "profile":
        etl.table_profile(spark, store).show(truncate=False)


if __name__ == "__main__":
    main()
