"""Command line: ``python -m chronomart COMMAND``, or the same arguments under ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chronomart.functions.times import utc, utc_now, format_utc_timestamp
from chronomart.plans.feeds import FEEDS
from chronomart.plans.warehouse import Warehouse
from chronomart.queries import all_jobs
from chronomart.queries.common import open_loaded_warehouse, read_sources
from chronomart.session import build_session, local_session
from chronomart.sources.scratch import scratch_scope
from chronomart.streaming.inbox import InboxRun

_FEEDS = {feed.name: feed for feed in FEEDS}
_REFRESHES = ("full", "incremental", "none")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chronomart").setLevel(logging.INFO)
    spark = spark or (
        local_session(options.cores) if options.cores else build_session()
    )
    options.command(spark, options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chronomart", description="A change-history warehouse."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    load = add_command("load", _run_load)
    load.add_argument("folder", help="the source tables")
    load.add_argument("warehouse")
    load.add_argument("--at", type=utc, help="the load time, UTC; by default now")
    load.add_argument("--route", choices=("table", "csv"), default="table")
    load.add_argument("--refresh", choices=_REFRESHES, default="full")
    load.add_argument(
        "--adopt", action="store_true", help="start from the folder's histories"
    )

    watch = add_command("watch", _run_watch)
    watch.add_argument(
        "inbox", help=f"a folder with the subfolders {', '.join(_FEEDS)}"
    )
    watch.add_argument("warehouse")
    watch.add_argument(
        "--feed", choices=_FEEDS, help="the inbox holds this feed's files directly"
    )
    watch.add_argument("--refresh", choices=_REFRESHES, default="incremental")
    watch.add_argument(
        "--every", help="such as '10 minutes'; by default, catch up and stop"
    )

    show = add_command("show", _show_table)
    show.add_argument("warehouse")
    show.add_argument("table", nargs="?")

    sql = add_command("sql", _run_sql)
    sql.add_argument("warehouse")
    sql.add_argument("query")

    jobs = add_command("run", _run).add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(all_jobs().items()):
        summary = inspect.getdoc(job).splitlines()[0]
        _add_job_arguments(
            jobs.add_parser(name, help=summary, description=summary), job
        )
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a CLI option for each keyword argument of a job, inferring its type from the default."""
    parser.add_argument("folder", help="the source tables")
    parser.add_argument(
        "--output", help="a new folder for the result; by default, show its start"
    )
    params = list(inspect.signature(job).parameters.values())[2:]
    for param in params:
        is_sequence = "Sequence" in str(param.annotation)
        sample_value = (
            param.default[0] if isinstance(param.default, tuple) else param.default
        )
        converters = {datetime: utc, date: date.fromisoformat, int: int, float: float}
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            type=converters.get(type(sample_value), str),
            nargs="+" if is_sequence else None,
            default=param.default,
            help=(
                None
                if is_sequence or sample_value is None
                else f"default: {sample_value}"
            ),
        )
    parser.set_defaults(job=job, settings=[param.name for param in params])


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the scheduled load: stage, merge, extend the calendar, refresh reports and validate."""
    if options.adopt:
        warehouse = open_loaded_warehouse(spark, options.folder, options.warehouse)
    else:
        warehouse = Warehouse(spark, options.warehouse)
    with scratch_scope(spark):
        sources = read_sources(spark, options.folder)
        result = warehouse.run(
            sources, options.at or utc_now(), options.route, options.refresh
        )
    _preview(result.findings)


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the full pipeline on incoming CSV files, once or continuously."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.feed:
        inbox_run = InboxRun(
            {_FEEDS[options.feed]: options.inbox}, refresh=options.refresh
        )
    else:
        inbox_run = InboxRun.of_all_feeds(options.inbox, refresh=options.refresh)
    if options.every:
        inbox_run.start(warehouse, options.every).awaitTermination()
    else:
        _preview(inbox_run.catch_up(warehouse).findings)


def _show_table(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the first rows of a warehouse table, or list the tables."""
    snapshot = Warehouse(spark, options.warehouse).snapshot()
    if options.table:
        _preview(snapshot.read(options.table))
    else:
        print(*sorted(snapshot.tables), sep="\n")


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse tables and show the first rows."""
    snapshot = Warehouse(spark, options.warehouse).snapshot()
    for table in snapshot.tables:
        snapshot.read(table).createOrReplaceTempView(table)
    _preview(spark.sql(options.query))


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the built-in jobs."""
    job_kwargs = {name: getattr(options, name) for name in options.settings}
    with scratch_scope(spark):
        result_df = options.job(spark, options.folder, **job_kwargs)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            _preview(result_df)


def _preview(df: DataFrame) -> None:
    ts_cols = {
        name: format_utc_timestamp(name)
        for name, dtype in df.dtypes
        if dtype == "timestamp"
    }
    df.withColumns(ts_cols).show(truncate=60)
