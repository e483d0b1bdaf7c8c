"""Command-line interface: ``python -m terrasift JOB --data FOLDER [--output FOLDER] [--set NAME=VALUE ...]``."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from terrasift import plans, streaming
from terrasift.session import build_session
from terrasift.sources.tables import write_table
from terrasift.workspace import scratch_scope

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return the jobs exported via ``__all__`` by the ``plans`` and ``streaming`` modules, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` strings into keyword arguments for ``job``.

    Values are parsed as JSON, falling back to plain strings. For a dataclass option, a JSON object overrides
    individual fields of the default.
    """
    defaults = _get_option_defaults(job)
    options = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has: {', '.join(defaults) or 'none'}"
            )
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        is_dataclass = dataclasses.is_dataclass(defaults[name])
        options[name] = (
            dataclasses.replace(defaults[name], **value) if is_dataclass else value
        )
    return options


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run the job selected on the command line. ``jobs`` defaults to the planet catalogue jobs."""
    jobs = jobs or find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        options = parse_job_options(job, args.set)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    if _writes_tables(job):
        options["output_dir"] = args.output

    spark = build_session(f"terrasift {args.job}", args.master)
    try:
        with scratch_scope(spark):
            result = job(spark, args.data, **options)
            if args.output and args.save_result:
                result = write_table(result, args.output, args.job)
            if args.show:
                result.show(args.show)
    except (FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{args.job}: {error}\n")


def _writes_tables(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _get_option_defaults(job: Job) -> dict[str, Any]:
    _spark, _data_dir, *params = inspect.signature(job).parameters.values()
    return {param.name: param.default for param in params if param.name != "output_dir"}


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="terrasift", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        options = "".join(
            f"\n  {option} (default: {value})"
            for option, value in _get_option_defaults(job).items()
        )
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=options and f"options for --set:{options}",
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument(
            "--data", required=True, help="folder that holds the input tables"
        )
        if _writes_tables(job):
            subparser.add_argument(
                "--output",
                required=True,
                help="folder for the tables that the job keeps",
            )
            subparser.add_argument(
                "--save-result",
                action="store_true",
                help=f"also write the result to OUTPUT/{name}",
            )
        else:
            subparser.add_argument(
                "--output", help=f"write the whole result to OUTPUT/{name}"
            )
            subparser.set_defaults(save_result=True)
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="set a job option",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--master", help="Spark master, if not given by spark-submit"
        )
    return parser
