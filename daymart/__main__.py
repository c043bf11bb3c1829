"""Command line: build, rebuild or check a warehouse, or run one job.

    python -m daymart build   --input DIR --warehouse DIR [--transport-csv PATH]
    python -m daymart rebuild --input DIR --warehouse DIR --model dim_date
    python -m daymart check   --warehouse DIR
    python -m daymart run     --input DIR --job price_change_events --output DIR

Spark settings (master, memory, shuffle partitions) come from
``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .plans import checks
from .plans.warehouse import MODELS, Warehouse
from .session import build_session
from .sources import feeds, sinks


def _job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params[:2] == ["spark", "input_dir"] and not name.startswith("_"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="daymart", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="build all ten warehouse tables")
    r = sub.add_parser("rebuild", help="rebuild one table and everything downstream of it")
    c = sub.add_parser("check", help="run the warehouse checks; exit 1 if any fails")
    j = sub.add_parser("run", help="run one job and write its result as Parquet")
    for p in (b, r, j):
        p.add_argument("--input", required=True, help="folder with the raw feed tables")
    for p in (b, r, c):
        p.add_argument("--warehouse", required=True, help="root folder of the warehouse tables")
    for p in (b, r):
        p.add_argument("--transport-csv", help="read the transport feed from this CSV file or folder (header "
                       "date,transport_type,value) instead of the input folder's Parquet table")
    r.add_argument("--model", required=True, choices=list(MODELS))
    j.add_argument("--job", required=True, choices=_job_names())
    j.add_argument("--output", required=True, help="folder for the job's result")
    args = parser.parse_args(argv)

    spark = build_session("daymart")
    if args.command in ("build", "rebuild"):
        wh = Warehouse(spark, args.warehouse)
        retail = jobs.raw_retail(spark, args.input)
        if args.transport_csv:
            transport = feeds.read_transport_csv(spark, args.transport_csv)
        else:
            transport = jobs.raw_transport(spark, args.input)
        counts = wh.build(retail, transport) if args.command == "build" else wh.rebuild_from(args.model, retail, transport)
        for name, n in counts:
            print(f"{name}\t{n}")
    elif args.command == "check":
        result = checks.warehouse_output_checks(Warehouse(spark, args.warehouse).tables()).collect()
        for row in result:
            print(f"{row['check_name']}\t{row['failing_rows']}")
        return 1 if any(row["failing_rows"] for row in result) else 0
    else:
        sinks.write_parquet(getattr(jobs, args.job)(spark, args.input), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
