"""Command-line interface: `python -m aislewise JOB DATA_DIR [options]`.

Each job in `aislewise.plans` and `aislewise.streaming` is exposed as a subcommand, with its
parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from aislewise import plans, streaming
from aislewise.period import Period
from aislewise.session import build_session

JobRegistry = dict[str, Callable[..., DataFrame]]


def _period(text: str) -> Period:
    try:
        start, end = map(date.fromisoformat, text.split(":"))
        return Period(start, end)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(
            f"expected START:END as two dates; {exc}"
        ) from exc


# Option parsers, keyed by the default value's type. Other parameters can only be set from Python.
_ARG_PARSERS = {
    Period: _period,
    datetime: datetime.fromisoformat,
    int: int,
    float: float,
    str: str,
    type(None): str,
}


def get_module_jobs(module: ModuleType) -> JobRegistry:
    """Return a module's public functions that take `(spark, data_dir, ...)`, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def find_jobs() -> JobRegistry:
    """Discover all batch and streaming jobs."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            if not module_info.name.endswith("_sql"):
                jobs |= get_module_jobs(import_module(module_info.name))
    return jobs


def build_parser(jobs: JobRegistry | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="aislewise", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted((jobs or find_jobs()).items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the raw tables")
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter.name, parameter.default)
    return parser


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    is_list = isinstance(default, tuple)
    values = default if is_list else [default]
    if arg_type := _ARG_PARSERS.get(type(values[0]) if values else str):
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=arg_type,
            nargs="*" if is_list else None,
            default=default,
            help=f"default: {', '.join(map(str, values))}",
        )


def main(argv: Sequence[str] | None = None, jobs: JobRegistry | None = None) -> None:
    """Run a job, then write its result to Parquet or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    result_df = job(build_session(f"aislewise {job.__name__}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
