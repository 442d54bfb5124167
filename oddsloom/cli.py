"""Run a built-in job from the command line: ``python -m oddsloom JOB DATA_DIR``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from oddsloom import plans
from oddsloom.runtime import build_session
from oddsloom.sources.store import StoredTable

Jobs = dict[str, Callable[..., DataFrame]]


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return a module's public functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def find_jobs() -> Jobs:
    """Discover the jobs in all ``oddsloom.plans`` modules."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: job
        for module in modules
        for name, job in get_module_jobs(importlib.import_module(module.name)).items()
    }


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name:34}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="oddsloom",
        description="Run a ready-made job over the tables in a folder.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder that holds the input tables"
    )
    parser.add_argument(
        "--out",
        help="the folder for the job's tables and reports; its result goes to results/JOB",
    )
    parser.add_argument("--master", help="the Spark master, unless it is set elsewhere")
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows to print (default: 20)",
    )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run the selected job and print the first rows of its result. ``jobs`` defaults to the forecast jobs."""
    jobs = jobs or find_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("oddsloom").setLevel(logging.INFO)

    spark = build_session(args.master)
    job = jobs[args.job]
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    result = (
        job(spark, args.data_dir, args.out)
        if accepts_out_dir
        else job(spark, args.data_dir)
    )
    if args.out:
        result = StoredTable(spark, f"{args.out}/results/{args.job}").replace(result)
    result.show(args.show)
