"""Command-line interface for listing jobs, or running one and showing or saving its result."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from typing import Any

from ledgerloom import catalog
from ledgerloom.session import get_session


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    """Parse the arguments and run the requested command. `jobs` defaults to the banking job catalog."""
    jobs = jobs or catalog.jobs()
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job!r}; `list` shows them all")
    if not all("=" in option for option in args.options):
        parser.error("options are written as NAME=VALUE")

    job = jobs[args.job]
    result = job(
        get_session(args.master), args.data_dir, **_parse_job_options(job, args.options)
    )
    if args.explain:
        result.explain("formatted")
    elif args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "data_dir", help="a folder of <table>.parquet files, or a warehouse"
    )
    run_parser.add_argument(
        "options",
        nargs="*",
        metavar="NAME=VALUE",
        help="arguments of the job, such as out_dir or above",
    )
    run_parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    run_parser.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="how many rows to show (default: 20)",
    )
    run_parser.add_argument(
        "--explain",
        action="store_true",
        help="show the result's plan; a job that writes still does so",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, if not started by spark-submit"
    )
    return parser


def _parse_job_options(job: Callable, pairs: Sequence[str]) -> dict[str, Any]:
    """Parse NAME=VALUE pairs, decoding values as JSON where possible unless the job annotates them as `str`."""
    string_params = {
        name
        for name, annotation in inspect.get_annotations(job).items()
        if annotation in (str, str | None)
    }
    options = {}
    for pair in pairs:
        name, value = pair.split("=", 1)
        try:
            options[name] = value if name in string_params else json.loads(value)
        except json.JSONDecodeError:
            options[name] = {"True": True, "False": False}.get(value, value)
    return options
