"""Run one job from the command line and write its result.

    python -m contrail JOB FOLDER [--out PATH] [--show N]

FOLDER holds flights, weather, airports and time_zones (``<name>.parquet``).
With ``--out`` the result is written there as Parquet (replacing what is
there); with ``--show`` the first N rows are printed.  The Spark session comes
from the environment (``spark-submit`` settings or a local default).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from contrail import jobs


def job_names() -> list[str]:
    """Public functions of ``contrail.jobs`` that take (spark, folder)."""
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not callable(fn) or inspect.isclass(fn):
            continue
        try:
            params = list(inspect.signature(fn).parameters)
        except (TypeError, ValueError):
            continue
        if params == ["spark", "folder"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m contrail", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"contrail {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count(), "rows")


if __name__ == "__main__":
    main()
