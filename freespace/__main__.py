"""Run one job over a folder of tables from the command line.

    python -m freespace build_rollup /data/parking --output /data/out/rollup
    spark-submit --py-files freespace.zip -m freespace live_rows /data/parking --show 20

Without ``--output`` the result is shown on the console.
"""

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from freespace.plans import jobs


def available_jobs() -> dict:
    """Job name -> function, for every public job of ``freespace.plans.jobs``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="freespace", description="Run a car-park feed job over a folder of tables.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--target", help="lasting table or archive that the job updates, for jobs that keep one")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    args = parser.parse_args(argv)

    keeps = "target" in inspect.signature(known[args.job]).parameters
    if args.target and not keeps:
        parser.error(f"{args.job} keeps no table, so it takes no --target")

    spark = SparkSession.builder.appName(f"freespace-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables_dir, **({"target": args.target} if args.target else {}))
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
