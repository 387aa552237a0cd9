"""Run one aerocast job from the command line.

    python -m aerocast JOB DATA_DIR [--out PATH] [--show N] [--master URL]

JOB is a job name from ``aerocast.plans`` (``python -m aerocast --list`` prints them); DATA_DIR is
the folder holding the input tables. The result is written as Parquet to PATH, or its first N rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from aerocast.plans import forecasting, history_build, observations, serving, stations, warmup
from aerocast.session import build_session

MODULES = [forecasting, history_build, observations, serving, stations, warmup]


def jobs() -> dict:
    """Every public function of the plan modules that takes (spark, data_dir) and returns a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            returns = inspect.signature(fn).return_annotation
            if ([p.name for p in params[:2]] == ["spark", "data_dir"] and len(required) == 2
                    and returns in ("DataFrame", "pyspark.sql.DataFrame")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m aerocast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    spark = build_session(f"aerocast-{args.job}", master=args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
