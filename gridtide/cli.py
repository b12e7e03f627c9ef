"""Command-line interface: `python -m gridtide JOB DATA_DIR [options]`. Options come from each job's signature."""

import argparse
import datetime
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtide.plans import (
    accuracy,
    analysis,
    features,
    forecasting,
    incremental,
    ingest,
    prepare,
    quality,
    resolve,
    screening,
)
from gridtide.session import build_session
from gridtide.streaming import jobs as streams

JOB_MODULES = (
    ingest,
    resolve,
    prepare,
    quality,
    incremental,
    analysis,
    accuracy,
    features,
    screening,
    forecasting,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job modules whose only required parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


def _argparse_options(annotation) -> dict:
    """Return the `add_argument` options for a parameter's type annotation."""
    if isinstance(annotation, types.UnionType):
        annotation = typing.get_args(annotation)[0]
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "*", **_argparse_options(typing.get_args(annotation)[0])}
    return {
        "type": (
            annotation.fromisoformat
            if issubclass(annotation, datetime.date | datetime.time)
            else annotation
        )
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridtide", description="Run one job on a folder of input tables."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("data_dir", help="the folder of the input tables")
        command.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet table"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            option = f"--{parameter.name.replace('_', '-')}"
            default_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            command.add_argument(
                option, **default_kwargs, **_argparse_options(parameter.annotation)
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = all_jobs()[options.pop("job")]
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridtide").setLevel(logging.INFO)
    result = job(SparkSession.getActiveSession() or build_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=False)
