"""Command-line interface to run the daily job, warehouse SQL queries or any other job by name."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from trendmart.catalog import Job, all_jobs, get_job_summary
from trendmart.model import Model, load_model
from trendmart.plans.etl.daily import STAGES, run_daily
from trendmart.plans.etl.warehouse_tools import copy_to_database
from trendmart.session import build_session
from trendmart.sources.jdbc import SqlDatabase
from trendmart.sources.sql_access import run_sql
from trendmart.sources.warehouse import Warehouse
from trendmart.storage import StoragePath

_CONVERTERS = {
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Model: load_model,
    Sequence[str]: lambda text: text.split(","),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    _run_command(_build_parser().parse_args(argv))


def run_jobs_cli(
    jobs: dict[str, Job], program: str, argv: Sequence[str] | None = None
) -> None:
    """Run a CLI that exposes each of ``jobs`` as a subcommand."""
    parser, subparsers = _build_base_parser(program, "Run a job by name.")
    _add_job_commands(subparsers, jobs)
    _run_command(parser.parse_args(argv))


def _run_command(arguments: argparse.Namespace) -> None:
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger = logging.getLogger("trendmart")
    previous_level = logger.level
    logger.setLevel(logging.INFO)
    try:
        result_df = arguments.run(build_session(arguments.master), arguments)
    finally:
        logger.setLevel(previous_level)
    if result_df is not None and arguments.save:
        result_df.write.parquet(arguments.save)
    elif result_df is not None:
        result_df.show(arguments.show, truncate=60)


def _build_base_parser(
    program: str, description: str
) -> tuple[argparse.ArgumentParser, argparse.Action]:
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives one"
    )
    return parser, parser.add_subparsers(required=True, metavar="COMMAND")


def _build_parser() -> argparse.ArgumentParser:
    parser, subparsers = _build_base_parser("trendmart", __doc__)

    daily_parser = subparsers.add_parser(
        "daily", help="Extract, load and aggregate one day, resuming after a stop."
    )
    daily_parser.add_argument("root", help="folder of the snapshots and the warehouse")
    daily_parser.add_argument(
        "--graph", help="folder of graph_nodes.parquet and graph_edges.parquet"
    )
    daily_parser.add_argument(
        "--date", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    daily_parser.add_argument(
        "--stage",
        choices=STAGES,
        action="append",
        help="run only this stage; may be repeated",
    )
    daily_parser.add_argument(
        "--redo",
        action="store_true",
        help="run stages again even if they have finished",
    )
    daily_parser.set_defaults(run=_run_daily)

    sql_parser = subparsers.add_parser(
        "sql", help="Run Spark SQL over one snapshot of the warehouse."
    )
    sql_parser.add_argument("root", help="folder of the warehouse")
    sql_parser.add_argument("query", help="SQL text or the path of a .sql file")
    sql_parser.add_argument(
        "--date", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    sql_parser.add_argument(
        "--param",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="binds :NAME",
    )
    _add_result_options(sql_parser)
    sql_parser.set_defaults(run=_run_sql)

    copy_parser = subparsers.add_parser(
        "to-database", help="Deliver one snapshot of the warehouse to an SQL database."
    )
    copy_parser.add_argument("root", help="folder of the warehouse")
    copy_parser.add_argument("url", help="JDBC URL")
    copy_parser.add_argument(
        "--date", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    copy_parser.set_defaults(run=_run_copy)

    _add_job_commands(subparsers, all_jobs())
    return parser


def _add_job_commands(subparsers: argparse.Action, jobs: dict[str, Job]) -> None:
    for name, job in jobs.items():
        _add_job_options(
            subparsers.add_parser(
                name, help=get_job_summary(job), description=inspect.getdoc(job)
            ),
            job,
        )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Expose a job's optional parameters as command-line options."""
    parser.add_argument("data_dir", help="folder of the input tables")
    options = list(inspect.signature(job, eval_str=True).parameters.values())[2:]
    for option in options:
        arg_type = option.annotation
        arg_type = (
            typing.get_args(arg_type)[0]
            if isinstance(arg_type, types.UnionType)
            else arg_type
        )
        default_label = (
            "the packaged model.toml" if arg_type is Model else option.default
        )
        flag = "--" + option.name.replace("_", "-")
        parser.add_argument(
            flag,
            type=_CONVERTERS.get(arg_type, arg_type),
            default=option.default,
            help=f"default: {default_label}",
        )
    _add_result_options(parser)

    def run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
        return job(
            spark,
            arguments.data_dir,
            **{option.name: getattr(arguments, option.name) for option in options},
        )

    parser.set_defaults(run=run_job)


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print; default: 20",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result as Parquet instead of printing",
    )


def _run_daily(spark: SparkSession, arguments: argparse.Namespace) -> None:
    root = StoragePath(spark, arguments.root)
    run_daily(
        root, arguments.date, arguments.graph, arguments.stage or STAGES, arguments.redo
    )


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(StoragePath(spark, arguments.root))
    return run_sql(warehouse, arguments.date, arguments.query, dict(arguments.param))


def _run_copy(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(StoragePath(spark, arguments.root))
    copy_to_database(warehouse, arguments.date, SqlDatabase(spark, arguments.url))
