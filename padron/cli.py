"""CLI: `python -m padron <job> ...` runs any job, exposing its parameters as arguments."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, UnionType

from pyspark.sql import DataFrame

from padron import learning, plans, streaming
from padron.session import build_session
from padron.sinks.files import publish, publish_csv
from padron.sinks.jdbc import Database

# Argument converters by parameter type. Parameters of other types can only be set from Python.
_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    Database: Database,
}

JOB_PACKAGES = (plans, learning, streaming)


def find_jobs(packages: Sequence[ModuleType] = JOB_PACKAGES) -> dict[str, Callable]:
    """Return all jobs by name: public functions in `packages` that take a Spark session first."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public = (
                    function.__module__ == module.__name__ and not name.startswith("_")
                )
                if is_public and _is_job(function):
                    jobs[name] = function
    return jobs


def build_parser(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="padron", description="Run one of Padrón's jobs."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(find_jobs(packages).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if converter := _get_converter(parameter.annotation):
                _add_argument(subparser, parameter, converter)
        subparser.add_argument(
            "--save", metavar="FOLDER", help="store the result there as Parquet"
        )
        subparser.add_argument(
            "--csv", action="store_true", help="make --save write CSV"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = JOB_PACKAGES
) -> None:
    """Run a job, then save its result under the job's name or show the first rows."""
    options = vars(build_parser(packages).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("save")
    as_csv = options.pop("csv")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("padron").setLevel(logging.INFO)

    result = job(build_session(), **options)
    result_df = result if isinstance(result, DataFrame) else result.master
    if output_dir:
        (publish_csv if as_csv else publish)(result_df, output_dir, job.__name__)
    else:
        result_df.show(truncate=40)


def _is_job(function: Callable) -> bool:
    first_param, *other_params = inspect.signature(function).parameters.values() or [
        None
    ]
    if first_param is None or first_param.name != "spark":
        return False
    return all(p.annotation is str for p in other_params if p.default is p.empty)


def _get_converter(annotation) -> Callable | None:
    types = (
        typing.get_args(annotation)
        if isinstance(annotation, UnionType)
        else [annotation]
    )
    return next((_CONVERTERS[type_] for type_ in types if type_ in _CONVERTERS), None)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, converter: Callable
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=converter)
    else:
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            flag, type=converter, default=parameter.default, help="default: %(default)s"
        )
