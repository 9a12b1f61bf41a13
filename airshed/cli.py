"""Command-line interface for running a single job on a data directory."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from airshed.jobs import JOBS
from airshed.session import build_session
from airshed.sources.versions import publish

DEFAULT_JOB = "zone_risk"


def run_job(
    spark: SparkSession, name: str, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a job by name. If the job does not write its own output, publish the result to ``<out_dir>/<name>``."""
    job = JOBS[name]
    if "out_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, out_dir)
    result = job(spark, data_dir)
    return publish(result, f"{out_dir}/{name}") if out_dir else result


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the job and print the first rows of its result."""
    parser = argparse.ArgumentParser(
        prog="airshed", description="Air-quality and weather analytics on Spark."
    )
    parser.add_argument(
        "job",
        nargs="?",
        default=DEFAULT_JOB,
        help=f"the job to run (default: {DEFAULT_JOB})",
    )
    parser.add_argument(
        "--data", metavar="FOLDER", help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--out",
        metavar="FOLDER",
        help="the folder for stored tables, layers and results",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: 20)",
    )
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list:
        for name, job in JOBS.items():
            print(f"{name:26}{job.__doc__.splitlines()[0].replace('``', '')}")
        return 0
    if args.job not in JOBS:
        parser.error(f"there is no job {args.job}; --list shows them all")
    if not args.data:
        parser.error("--data is required")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    result = run_job(build_session(args.master), args.job, args.data, args.out)
    result.show(args.show, truncate=60)
    return 0
