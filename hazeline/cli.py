"""Run a job from the command line: ``python -m hazeline <job> --data-dir … [--out-dir …]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from hazeline import plans, streaming
from hazeline.session import build_session
from hazeline.sources.endpoints import SINK_SETTING, SOURCE_SETTING

_SENSOR_PACKAGES = (plans, streaming)
_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_jobs(
    packages: Sequence[ModuleType] = _SENSOR_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public, documented ``(spark, data_dir, ...) -> DataFrame`` functions, except ``read_*``."""
    listings = (
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in packages
    )
    modules = [
        importlib.import_module(module_info.name)
        for listing in listings
        for module_info in listing
    ]
    jobs = {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }
    module_names = {module.__name__ for module in modules}
    return {
        name: job
        for name, job in sorted(jobs.items())
        if job.__module__ in module_names
    }


def build_parser(
    packages: Sequence[ModuleType] = _SENSOR_PACKAGES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="hazeline", description="Run a Spark job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(packages).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result-dir",
            help="write the result here as Parquet instead of showing its first rows",
        )
        for option, help_prefix in (
            ("--input", "take an input from"),
            ("--output", "also send an output's new rows to"),
        ):
            help_text = f"{help_prefix} kafka://servers/topic, jdbc:url#table or a Parquet folder"
            subparser.add_argument(
                option,
                action="append",
                default=[],
                metavar="TABLE=ENDPOINT",
                help=help_text,
            )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            parameter_type, *_ = typing.get_args(parameter.annotation) or [
                parameter.annotation
            ]
            required = parameter.default is inspect.Parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_PARSERS.get(parameter_type, parameter_type),
                required=required,
                default=argparse.SUPPRESS,
                help=(
                    None
                    if required or parameter.default is None
                    else f"default: {parameter.default}"
                ),
            )
    return parser


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = _SENSOR_PACKAGES
) -> None:
    arguments = vars(build_parser(packages).parse_args(argv))
    job = arguments.pop("job")
    result_dir = arguments.pop("result_dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hazeline").setLevel(logging.INFO)
    endpoints = {
        setting.format(table=table): endpoint
        for option, setting in (("input", SOURCE_SETTING), ("output", SINK_SETTING))
        for table, endpoint in (spec.split("=", 1) for spec in arguments.pop(option))
    }
    result = job(build_session(settings=endpoints), **arguments)
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)


def _is_job(member: object) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__name__.startswith(("_", "read_"))
        or not member.__doc__
    ):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )
