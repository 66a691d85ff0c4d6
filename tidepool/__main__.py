"""Run one named job over a folder of tables.

    python -m tidepool --list
    python -m tidepool word_leaderboard_top5 /data/tables --out /data/results/leaderboard
    python -m tidepool event_time_sessions /data/tables --show 20

Jobs are the public ``(spark, folder)`` functions of ``tidepool.plans``. With ``--out`` the result is
written as Parquet to a new folder (the write fails if it exists); with ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import tidepool.plans as plans_package
from tidepool.session import STATE_SETTING


def available_jobs() -> dict[str, object]:
    jobs = {}
    for info in pkgutil.iter_modules(plans_package.__path__):
        module = importlib.import_module(f"tidepool.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidepool", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--state", help="folder where streaming jobs keep their state, to go on from in later runs")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:38s} {doc}")
        return 0
    if args.job not in jobs or not args.folder:
        parser.error("give a job name from --list and a table folder")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tidepool-{args.job}").config("spark.ui.enabled", "false")
    if args.master:
        builder = builder.master(args.master)
    if args.state:
        builder = builder.config(STATE_SETTING, args.state)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
