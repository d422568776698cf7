"""Command-line entry points.

    python -m autolien.cli market-v2 --data DIR --out DIR [--year 2022] [--as-of 2022-06-15]
    python -m autolien.cli market-v1 --data DIR --out DIR [--year ...] [--as-of ...]
    python -m autolien.cli land --data DIR --out DIR
    python -m autolien.cli land-workbooks --data DIR --out DIR [--sheet NAME] [--year 2022]
    python -m autolien.cli ledger-refresh --data DIR --out DIR [--max-files N]
    python -m autolien.cli query NAME --data DIR --out DIR

``--data`` is a folder of landed Parquet tables (``<name>.parquet``), for
``land-workbooks`` one of source workbooks (``<table>/*.xlsx``); ``--out`` is where
results are written.  The Spark master and settings come from
``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from autolien.plans import jobs
from autolien.plans.market_v1 import REPORT_AS_OF, REPORT_YEAR
from autolien.session import build_session
from autolien.sources.source_workbooks import land_source_workbooks


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="autolien")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("market-v1", "market-v2"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--year", type=int, default=REPORT_YEAR)
        p.add_argument("--as-of", type=_date, default=REPORT_AS_OF)
    p = sub.add_parser("land")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p = sub.add_parser("land-workbooks")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--sheet", help="sheet of the monthly registration workbooks; the first one if not given")
    p.add_argument("--year", type=int, help="year of file names that give only a day and a month")
    p = sub.add_parser("ledger-refresh")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--max-files", type=int, default=None)
    p = sub.add_parser("query")
    p.add_argument("name")
    p.add_argument("--data", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "market-v1":
        result = jobs.market_v1_publish(spark, args.data, args.out, args.year, args.as_of)
    elif args.command == "market-v2":
        result = jobs.market_v2_publish(spark, args.data, args.out, args.year, args.as_of)
    elif args.command == "land":
        result = jobs.land_registrations(spark, args.data, args.out).groupBy("row_status").count()
    elif args.command == "land-workbooks":
        result = land_source_workbooks(spark, args.data, args.out, args.sheet, subfolders=True, year=args.year)
    elif args.command == "ledger-refresh":
        from autolien.plans.ledger_refresh import refresh_ledger
        from autolien.plans.lenders import lender_name_map
        from autolien.sources.tables import Tables
        t = Tables(spark, args.data)
        done = refresh_ledger(spark, t.registrations, t.pledge_history, lender_name_map(t.creditor_map, t.lessor_map),
                              f"{args.out}/ledger", args.max_files)
        result = spark.createDataFrame([(f,) for f in done] or [("",)], "processed string")
    else:
        fn = getattr(jobs, args.name, None)
        if fn is None:
            parser.error(f"unknown query {args.name}")
        fn(spark, args.data).write.mode("overwrite").parquet(f"{args.out}/{args.name}")
        result = spark.read.parquet(f"{args.out}/{args.name}").groupBy().count()
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
