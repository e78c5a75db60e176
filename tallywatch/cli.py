"""Command-line interface for running jobs. Arguments are derived from each job's signature."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from tallywatch.plans import (
    features,
    forest,
    gate,
    incidents,
    ingestion,
    kmeans,
    maintenance,
    nightly,
    requests,
    streams,
)
from tallywatch.session import session_builder
from tallywatch.sources.versions import publish

JOB_MODULES = (
    nightly,
    forest,
    kmeans,
    requests,
    gate,
    incidents,
    features,
    ingestion,
    maintenance,
    streams,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("tallywatch", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result", help="publish the result here instead of showing its head"
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the arguments, run the selected job, and publish or show its result."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    result_table = options.pop("result")
    result = job(session_builder(f"tallywatch {job.__name__}").getOrCreate(), **options)
    if result_table:
        publish(result, result_table)
    else:
        result.show(truncate=60)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    # Unwrap sequence and optional annotations: the first type argument is the value type.
    value_type = next(iter(typing.get_args(parameter.annotation)), parameter.annotation)
    converter = date.fromisoformat if value_type is date else value_type
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=converter)
    elif value_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag,
            type=converter,
            nargs="+" if isinstance(parameter.default, tuple) else None,
            default=parameter.default,
            help=None if parameter.default is None else "default: %(default)s",
        )
