"""The order warehouse: staging tables, history tables, calendar, reports and logs in one folder."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from chronomart.plans import loading, logs, marts
from chronomart.plans.feeds import CHANGE_LOGS, FEEDS, Feed
from chronomart.plans.loading import Source, TaskResult
from chronomart.session import map_concurrently, run_concurrently
from chronomart.sources.csv_files import csv_export, csv_import
from chronomart.sources.store import Store, Transaction

log = logging.getLogger(__name__)

LoadRoute = Literal["table", "csv"]
RefreshMode = Literal["full", "incremental", "none"]

_REFRESH_HANDLERS = {
    "full": marts.rebuild_reports,
    "incremental": marts.update_reports,
    "none": lambda transaction, load_time: None,
}


@dataclass(frozen=True)
class LoadResult:
    """The merge results of a load and the rows it appended to the task log."""

    tasks: list[TaskResult]
    logged: DataFrame


@dataclass(frozen=True)
class RunResult:
    """The merge results, number of calendar days added and check log rows of a run."""

    loads: list[TaskResult]
    days_added: int
    findings: DataFrame


class Warehouse(Store):
    """A table store with the ETL jobs that populate it.

    Every job commits atomically and is idempotent, so an interrupted run can be recovered by
    rerunning it.
    """

    def run(
        self,
        sources: Mapping[Feed, Source],
        load_time: datetime,
        route: LoadRoute = "table",
        refresh: RefreshMode = "full",
    ) -> RunResult:
        """Run the scheduled load, then extend the calendar, refresh reports, validate and log."""
        with self.transaction() as transaction:
            load_results = _load_feeds(transaction, sources, load_time, route)
            return finish_run(transaction, [*sources], load_results, load_time, refresh)

    def adopt(self, history_paths: Mapping[Feed, str]) -> None:
        """Bootstrap history tables from existing Parquet data, skipping any that already exist."""
        with self.transaction() as transaction:
            for feed, path in history_paths.items():
                transaction.ensure(
                    feed.history, feed.history_schema(), existing_data=path
                )

    def history(self, feed: Feed) -> DataFrame:
        """Read a feed's history table without the internal merge columns."""
        return self.read(feed.history).select(*feed.spec.history_columns)

    def stage(self, sources: Mapping[Feed, Source], load_time: datetime) -> list[int]:
        """Atomically overwrite the feeds' staging tables and return their row counts."""
        with self.transaction() as transaction:
            for feed, source in sources.items():
                loading.log_rejected_files(transaction, feed, source, load_time)
            stage_feed = partial(loading.stage_load, transaction, load_time=load_time)
            return map_concurrently(self.spark, stage_feed, sources, sources.values())

    def load(
        self,
        sources: Mapping[Feed, Source],
        load_time: datetime,
        route: LoadRoute = "table",
    ) -> LoadResult:
        """Stage and merge feeds concurrently, and commit them together with their log rows.

        The ``csv`` route exports tables to gzipped CSV and reimports them, as in a transfer between
        systems with no shared database. Both routes produce the same history tables.
        """
        with self.transaction() as transaction:
            tasks = _load_feeds(transaction, sources, load_time, route)
            return LoadResult(tasks, loading.load_audit(transaction, tasks, load_time))

    def export(self, tables: Mapping[Feed, DataFrame]) -> list[int]:
        """Export feeds to CSV, replacing previous exports, and return their record counts."""
        with self.transaction() as transaction:
            export_feed = partial(_export, transaction)
            exports = map_concurrently(self.spark, export_feed, tables, tables.values())
        return [record_count for _, record_count in exports]

    def export_folder(self, feed: Feed) -> str:
        """Return the folder containing the feed's latest complete export."""
        return self.folder(f"export_{feed.name}")

    def extend_calendar(self, load_time: datetime) -> int:
        """Extend the date dimension through the load date and return the number of days added."""
        with self.transaction() as transaction:
            task = loading.extend_calendar(transaction, load_time)
            loading.load_audit(transaction, [task], load_time)
        return task.counts.appended

    def check(
        self, log_time: datetime, feeds: Sequence[Feed] = CHANGE_LOGS
    ) -> DataFrame:
        """Run quality checks on the feeds' full histories and return the new check log rows."""
        with self.transaction() as transaction:
            return logs.check_histories(transaction, feeds, log_time, rescan=True)

    def repair(self, feed: Feed) -> int:
        """Repair a history table so it passes its checks and return the quarantined row count."""
        with self.transaction() as transaction:
            return loading.repair(transaction, feed)


def run_load(
    spark: SparkSession,
    sources: Mapping[Feed, Source],
    folder: str,
    load_time: datetime,
    route: LoadRoute = "table",
    refresh: RefreshMode = "full",
) -> RunResult:
    """Run one scheduled load against the warehouse in ``folder``, creating it if needed."""
    return Warehouse(spark, folder).run(sources, load_time, route, refresh)


def finish_run(
    transaction: Transaction,
    feeds: Sequence[Feed],
    load_results: list[TaskResult],
    load_time: datetime,
    refresh: RefreshMode,
) -> RunResult:
    """Run the post-merge steps: calendar, report refresh, quality checks, task and check logs."""
    feeds = dict.fromkeys([*FEEDS, *feeds])
    for feed in feeds:
        transaction.ensure(feed.history, feed.history_schema())
    calendar_result, _, findings = run_concurrently(
        transaction.spark,
        partial(loading.extend_calendar, transaction, load_time),
        partial(_REFRESH_HANDLERS[refresh], transaction, load_time),
        partial(
            logs.check_histories, transaction, [f for f in feeds if f.is_log], load_time
        ),
    )
    loading.load_audit(transaction, [*load_results, calendar_result], load_time)
    return RunResult(load_results, calendar_result.counts.appended, findings)


def _load_feeds(
    transaction: Transaction,
    sources: Mapping[Feed, Source],
    load_time: datetime,
    route: LoadRoute,
) -> list[TaskResult]:
    if route not in ("table", "csv"):
        raise ValueError(f"route must be 'table' or 'csv', not {route!r}")

    def load_source(feed: Feed, source: Source) -> tuple[Source, TaskResult]:
        if route == "csv" and isinstance(source, DataFrame):
            folder, _ = _export(transaction, feed, source, compressed=True)
            source = csv_import(transaction.spark, folder, feed.record_schema())
        return source, loading.load_feed(transaction, feed, source, load_time)

    results = map_concurrently(
        transaction.spark, load_source, sources, sources.values()
    )
    for feed, (source, _) in zip(sources, results):
        loading.log_rejected_files(transaction, feed, source, load_time)
    return [task for _, task in results]


def _export(
    transaction: Transaction, feed: Feed, rows: DataFrame, compressed: bool = False
) -> tuple[str, int]:
    folder = transaction.new_folder(f"export_{feed.name}")
    record_count = csv_export(rows.select(*feed.source_columns), folder, compressed)
    log.info("%s: %d records exported to %s", feed.name, record_count, folder)
    return folder, record_count
