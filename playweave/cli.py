"""Run any job from the command line."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from playweave import plans, streaming
from playweave.session import build_session
from playweave.sources.tables import table_path, write_table

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find all functions in `plans` and `streaming` that require only `spark` and `data_dir`."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the functions in a module that require only `spark` and `data_dir`."""
    return dict(inspect.getmembers(module, _is_job))


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the named job, or list the available jobs if none is given."""
    jobs = jobs or discover_jobs()
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is None:
        print(
            "\n".join(
                f"{name:28}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
            )
        )
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; leave the job out to list them")
    if not args.data:
        parser.error("--data is required")

    job, parameters = jobs[args.job], dict(args.set)
    signature = inspect.signature(job)
    if "output_dir" in signature.parameters:
        parameters["output_dir"] = args.output
    try:
        signature.bind_partial(**parameters)
    except TypeError as error:
        parser.error(f"{args.job} {error}")

    result = job(build_session(args.master), args.data, **parameters)
    if args.output:
        result = write_table(result, table_path(f"{args.output}/results", args.job))
    result.show(args.show, truncate=80)


def _is_job(member: Any) -> bool:
    if not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    required = [
        p.name for p in parameters if p.default is p.empty and p.kind != p.VAR_KEYWORD
    ]
    return required == ["spark", "data_dir"]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playweave", description=__doc__)
    parser.add_argument(
        "job", nargs="?", help="the job to run; leave it out to list the jobs"
    )
    parser.add_argument("--data", help="the folder of input tables")
    parser.add_argument(
        "--output", help="the folder for the result and whatever the job stores"
    )
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit supplies one"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    parser.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, as JSON or plain text",
    )
    return parser


def _parameter(assignment: str) -> tuple[str, Any]:
    name, raw_value = assignment.split("=", 1)
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value
