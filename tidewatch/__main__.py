"""Run one job over an input folder: `python -m tidewatch <job> <folder> [--output PATH]`.

Jobs are the functions of `tidewatch.plans.jobs` and `tidewatch.plans.build`
that take (spark, folder).  Without --output the first rows are shown;
with it the full result is written as Parquet.  Under spark-submit the
session takes the cluster's configuration; `spark.checkpoint.dir` must name
a folder every executor can reach for jobs that store layers.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidewatch.plans import build, jobs


def available() -> dict:
    out = {}
    for module in (jobs, build):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if not name.startswith("_") and fn.__module__ == module.__name__ and params == ["spark", "folder"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    registry = available()
    parser = argparse.ArgumentParser(prog="python -m tidewatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("folder", help="folder holding log_records.parquet, channel_status.parquet, ...")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidewatch-{args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
