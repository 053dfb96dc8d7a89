"""Command line: run one job over a data folder and write its result.

    spark-submit --py-files ipwarden.zip -m ipwarden list
    python -m ipwarden run brute_force /data/netlogs /data/out/brute_force
    python -m ipwarden run detect_threats_history /data/netlogs /data/out/alerts --format json

Every job is a function of (spark, data_dir) in ``ipwarden.plans``; its
result is written to the output path (Parquet by default).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ipwarden.plans import alerts, analysis, detection, ingest, live

MODULES = (detection, alerts, ingest, analysis, live)


def jobs() -> dict:
    """Public functions of the plan modules that take (spark, data_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ipwarden", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    from ipwarden.session import build_session
    spark = build_session(args.master, app_name=f"ipwarden-{args.job}")
    result = available[args.job](spark, args.data_dir)
    result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
