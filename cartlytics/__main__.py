"""Command line: run one job over a folder of tables.

    python -m cartlytics list
    python -m cartlytics run cart_summary --tables /data/shop --out /data/out/cart_summary
    python -m cartlytics run hourly_cart_summary_load --tables /data/shop --param run_time=2024-06-05T00:20:00Z

Without ``--out`` the first rows are printed. ``--master`` defaults to local[*];
on a cluster, submit with spark-submit and leave it out.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cartlytics.plans import batch, loads, ml_jobs, stream_jobs


def jobs() -> dict:
    found = {}
    for module in (batch, loads, ml_jobs, stream_jobs):
        for name, fn in vars(module).items():
            if name.startswith("run_") and callable(fn) and fn.__module__ == module.__name__:
                found[name[len("run_"):]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartlytics", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print without --out")
    run.add_argument("--param", action="append", default=[], help="job parameter name=value")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from cartlytics.session import build_session
    spark = build_session(args.master or "local[*]")
    params = dict(p.split("=", 1) for p in args.param)
    result = available[args.job](spark, args.tables, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
