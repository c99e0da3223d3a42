"""Run one job over a data folder and write its result as Parquet.

    python -m voltgrid list
    python -m voltgrid best_station /data/fleet /data/out/best_station [--master local[8]]

Job names are the job functions of ``voltgrid.plans`` without their ``_job``
suffix.
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = ("routing_jobs", "rule_jobs", "dispatch_jobs", "pricing_jobs", "policy_jobs", "report_jobs",
           "stream_jobs")


def jobs() -> dict:
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"voltgrid.plans.{name}")
        for attr in dir(module):
            if attr.endswith("_job") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="voltgrid", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the fleet tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir or not args.output:
        parser.error(f"unknown job {args.job!r} or missing folders; try 'list'")
    from voltgrid.session import build_session
    spark = build_session(args.master)
    available[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
