"""Command-line interface: ``python -m tillwire JOB --data FOLDER [--output FOLDER] [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwire.plans import (
    classifiers,
    deliveries,
    examples,
    forecasting,
    labelling,
    model_selection,
    model_store,
    runs,
    series,
    weekly,
)
from tillwire.session import build_session
from tillwire.sources.schemas import TABLE_SCHEMAS
from tillwire.sources.tables import table_path
from tillwire.sources.workspace import Workspace
from tillwire.streaming import news as news_streams
from tillwire.streaming import runs as run_streams
from tillwire.streaming import sales as sales_streams

_JOB_MODULES = (
    deliveries,
    series,
    weekly,
    model_selection,
    forecasting,
    model_store,
    labelling,
    examples,
    classifiers,
    runs,
    sales_streams,
    news_streams,
    run_streams,
)

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions whose first parameters are ``spark`` and ``data``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data"]
    }


JOBS = discover_jobs(*_JOB_MODULES)


def _get_job_options(job: Callable) -> dict[str, object]:
    """Return a job's keyword-only parameters and their defaults. Each becomes a CLI option."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _table_and_path(tables: Collection[str], text: str) -> tuple[str, str]:
    table, _, path = text.partition("=")
    if table not in tables or not path:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=PATH with one of {', '.join(tables)}"
        )
    return table, path


def _add_options(
    parser: argparse.ArgumentParser, job: Callable, tables: Collection[str]
) -> None:
    parser.add_argument(
        "--data", metavar="FOLDER", help="holds the inputs as TABLE.parquet"
    )
    parser.add_argument(
        "--input",
        metavar="TABLE=PATH",
        type=partial(_table_and_path, tables),
        action="append",
        default=[],
        help="one input's own Parquet or CSV path",
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="default: only show the first rows"
    )
    parser.add_argument(
        "--show", metavar="N", type=int, default=20, help="rows to show; default: 20"
    )
    parser.add_argument(
        "--order-by",
        metavar="COLUMN",
        nargs="+",
        default=[],
        help="their order; COLUMN:desc descends",
    )
    for name, default in _get_job_options(job).items():
        if isinstance(default, bool):
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif isinstance(default, tuple):
            kwargs = {"type": type(default[0]), "nargs": len(default), "metavar": "N"}
        else:
            kwargs = {"type": type(default)}
        option = "--" + name.replace("_", "-")
        parser.add_argument(
            option, default=default, help="default: %(default)s", **kwargs
        )


def _build_parser(jobs: Jobs, tables: Collection[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwire")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=description),
            job,
            tables,
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Jobs = JOBS,
    tables: Collection[str] = TABLE_SCHEMAS,
) -> None:
    """Run a job. With ``--output``, jobs without an ``output_dir`` have their rows saved as ``result``."""
    args = _build_parser(jobs, tables).parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillwire").setLevel(logging.INFO)
    job = jobs[args.job]
    data = {name: table_path(args.data, name) for name in tables if args.data}
    data.update(args.input)
    job_options = {name: getattr(args, name) for name in _get_job_options(job)}

    spark = build_session()
    if "output_dir" in inspect.signature(job).parameters:
        result_df = job(spark, data, args.output, **job_options)
    else:
        result_df = job(spark, data, **job_options)
        if args.output:
            result_df = Workspace(spark, args.output, args.job).write_table(
                "result", result_df
            )
    sort_cols = [
        F.desc(name.removesuffix(":desc")) if name.endswith(":desc") else name
        for name in args.order_by
    ]
    (result_df.orderBy(*sort_cols) if sort_cols else result_df).show(
        args.show, truncate=60
    )
