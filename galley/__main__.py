"""Command line: run one job over a tables folder and print or save its result.

    python -m galley order_sync_cycle --tables /data/catering --as-of 2024-10-20
    python -m galley kitchen_manifest --tables /data/catering --out /data/reports/manifest
"""

from __future__ import annotations

import argparse
import inspect

from galley.plans import (audit_jobs, demand_jobs, demand_log, forecast_jobs, held_order_jobs, horizon_jobs, order_jobs,
                          pricing_jobs, report_jobs, state_jobs)
from galley.session import build_session
from galley.streaming import booking_streams, document_delivery, order_sync

MODULES = (demand_jobs, pricing_jobs, order_jobs, report_jobs, audit_jobs, state_jobs, forecast_jobs, held_order_jobs,
           horizon_jobs, demand_log, booking_streams, document_delivery, order_sync)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="galley", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--tables", required=True, help="folder holding one Parquet table per source")
    parser.add_argument("--as-of", help="cycle date for the jobs that take one (yyyy-mm-dd)")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    fn = available[args.job]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
