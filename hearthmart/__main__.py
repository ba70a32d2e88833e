"""Command line: run a load into a warehouse folder, or print a report or an audit.

    python -m hearthmart load --sources DIR --warehouse DIR --load-date 2025-01-01 --since 2019-01-01
    python -m hearthmart report top_states --warehouse DIR --start 2023-01-01 --end 2023-12-31
    python -m hearthmart audit primary_key_audit_all --sources DIR

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings (master,
``spark.checkpoint.dir``) are taken from the environment, for example ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect
import json

from pyspark.sql import SparkSession

from hearthmart.plans import audits, reports
from hearthmart.plans.params import LoadParams
from hearthmart.plans.pipeline import Star, full_load
from hearthmart.sources.tables import SourceTables
from hearthmart.sources.warehouse import Warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="hearthmart")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="stage one batch and load it into the warehouse")
    load.add_argument("--sources", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--load-date", required=True)
    load.add_argument("--since")
    load.add_argument("--until")
    load.add_argument("--run-ts")
    load.add_argument("--calendar-start", default="2018-01-01")
    load.add_argument("--calendar-end", default="2030-01-01")
    load.add_argument("--date-basis", choices=("load", "service"), default="load")
    rep = sub.add_parser("report", help="print a report over the published warehouse")
    rep.add_argument("name")
    rep.add_argument("--warehouse", required=True)
    rep.add_argument("--start")
    rep.add_argument("--end")
    rep.add_argument("--day")
    rep.add_argument("--city")
    rep.add_argument("--rows", type=int, default=50)
    aud = sub.add_parser("audit", help="print an audit of the source tables")
    aud.add_argument("name")
    aud.add_argument("--sources", required=True)
    aud.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("hearthmart").getOrCreate()
    if args.command == "load":
        p = LoadParams(load_date=args.load_date, since=args.since, until=args.until, run_ts=args.run_ts,
                       calendar_start=args.calendar_start, calendar_end=args.calendar_end, date_basis=args.date_basis)
        m = full_load(spark, SourceTables(spark, args.sources), Warehouse(spark, args.warehouse), p)
        print(json.dumps({k: v for k, v in m.counts.items()}, indent=1, default=str))
    elif args.command == "report":
        fn = getattr(reports, args.name)
        kwargs = {k: getattr(args, k) for k in ("start", "end", "day", "city")
                  if getattr(args, k) and k in inspect.signature(fn).parameters}
        fn(Star(Warehouse(spark, args.warehouse)), **kwargs).show(args.rows, truncate=False)
    else:
        getattr(audits, args.name)(SourceTables(spark, args.sources)).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
