"""Warehouse load jobs: end-to-end runs and individual steps."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from chronomart.functions.times import timestamp_literal, utc
from chronomart.operators.joins import union_all
from chronomart.operators.snapshots import latest_snapshot, snapshot_time
from chronomart.plans.feeds import (
    ASSIGNMENT_LOG,
    CHANGE_LOGS,
    EMPLOYEE_DICT,
    STATUS_DICT,
    STATUS_LOG,
    Feed,
)
from chronomart.plans.loading import CALENDAR, Source, load_feed
from chronomart.plans.logs import SOURCE_COUNTS
from chronomart.queries.common import (
    LAST_LOAD,
    NEXT_LOAD,
    format_end_timestamp,
    open_loaded_warehouse,
    open_warehouse,
    union_histories,
    union_logs,
    read_delivery,
    read_logs,
    read_sources,
)
from chronomart.sources.tables import read_table
from chronomart.spec import METADATA_COLUMNS

MONTHLY_LOADS = (utc("2025-02-28 23:00:00"), utc("2025-03-31 23:00:00"), NEXT_LOAD)


class _SimulatedFailure(Exception):
    """Raised to abort a transaction when simulating failure recovery."""


def warehouse_load_run(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    load_time: datetime = NEXT_LOAD,
) -> DataFrame:
    """Run the scheduled load, including reports and checks, and return a load summary."""
    warehouse = open_loaded_warehouse(spark, folder, target)
    run_result = warehouse.run(read_sources(spark, folder), load_time)
    task_results = {task.task_name: task for task in run_result.loads}
    snapshot = warehouse.snapshot()
    row_counts = union_all(
        snapshot.read(name).agg(
            lit(name).alias("history_name"),
            lit(task_results[name].staged).cast("long").alias("staged_rows"),
            lit(task_results[name].counts.appended).cast("long").alias("appended_rows"),
            count("*").alias("history_rows"),
        )
        for name in (feed.history for feed in (*CHANGE_LOGS, EMPLOYEE_DICT))
    )
    findings = run_result.findings.select("history_name", "null_keys", "duplicate_keys")
    return row_counts.join(findings, "history_name", "left")


def warehouse_load_run_csv(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    load_time: datetime = NEXT_LOAD,
) -> DataFrame:
    """Load the sources via CSV export and import, and return the inserted order versions."""
    warehouse = open_loaded_warehouse(spark, folder, target)
    load_result = warehouse.load(read_sources(spark, folder), load_time, route="csv")
    warehouse.extend_calendar(load_time)
    versions_by_table = {task.task_name: task.added for task in load_result.tasks}
    new_versions = union_histories(spark, lambda feed: versions_by_table[feed.history])
    return new_versions.drop("valid_to_dttm", "src_name", *METADATA_COLUMNS)


def warehouse_load_restart(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    load_times: Sequence[datetime] = MONTHLY_LOADS,
) -> DataFrame:
    """Simulate recovery: run three loads into empty histories, failing and retrying the second.

    The failure occurs after the status history is merged, with the assignment history written but
    not yet committed.
    """
    logs = read_logs(spark, folder)
    first_time, second_time, last_time = load_times

    def get_logs_as_of(cutoff: datetime, *feeds: Feed) -> dict[Feed, DataFrame]:
        return {
            feed: logs[feed].filter(col("updated_dttm") <= timestamp_literal(cutoff))
            for feed in feeds
        }

    def fail_before_commit(feed: Feed) -> None:
        with suppress(_SimulatedFailure), warehouse.transaction() as transaction:
            load_feed(
                transaction, feed, get_logs_as_of(second_time, feed)[feed], second_time
            )
            raise _SimulatedFailure

    warehouse = open_warehouse(spark, target)
    warehouse.load(get_logs_as_of(first_time, *CHANGE_LOGS), first_time)
    warehouse.load(get_logs_as_of(second_time, STATUS_LOG), second_time)
    fail_before_commit(ASSIGNMENT_LOG)

    restarted_warehouse = open_warehouse(spark, warehouse.root)
    restarted_warehouse.load(get_logs_as_of(second_time, *CHANGE_LOGS), second_time)
    restarted_warehouse.load(logs, last_time)
    return format_end_timestamp(union_logs(spark, restarted_warehouse.history)).drop(
        "src_name"
    )


def load_audit(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    load_time: datetime = NEXT_LOAD,
) -> DataFrame:
    """Merge both change logs and return the reconciled counts added to the task log."""
    warehouse = open_loaded_warehouse(spark, folder, target)
    task_log_df = warehouse.load(read_logs(spark, folder), load_time).logged
    return task_log_df.drop("refusal", *SOURCE_COUNTS)


def load_status_history(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    load_time: datetime = NEXT_LOAD,
) -> DataFrame:
    """Merge new and late-arriving status events into the history, skipping those already loaded."""
    changes = read_table(spark, folder, STATUS_LOG.name)
    return _load_history(spark, folder, target, STATUS_LOG, changes, load_time)


def load_assignment_history(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    load_time: datetime = NEXT_LOAD,
) -> DataFrame:
    """Merge the assignment log into its history, in the same way as the status log."""
    changes = read_table(spark, folder, ASSIGNMENT_LOG.name)
    return _load_history(spark, folder, target, ASSIGNMENT_LOG, changes, load_time)


def load_employee_history(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge the latest employee snapshot into its history, as of the snapshot timestamp."""
    snapshots = read_table(spark, folder, "employee_snapshots")
    snapshot = latest_snapshot(snapshots)
    taken_at = snapshot_time(snapshots)
    return _load_history(spark, folder, target, EMPLOYEE_DICT, snapshot, taken_at)


def load_status_dictionary_history(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    load_time: datetime = NEXT_LOAD,
) -> DataFrame:
    """Merge the status dictionary CSV into its history, unless the batch is rejected."""
    import_result = read_delivery(spark, folder, STATUS_DICT)
    return _load_history(spark, folder, target, STATUS_DICT, import_result, load_time)


def update_date_calendar(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    load_times: Sequence[datetime] = (LAST_LOAD, NEXT_LOAD),
) -> DataFrame:
    """Extend the stored date dimension through each load date in turn."""
    warehouse = open_loaded_warehouse(spark, folder, target)
    for load_time in load_times:
        warehouse.extend_calendar(load_time)
    return warehouse.read(CALENDAR)


def _load_history(
    spark: SparkSession,
    folder: str,
    target: str | None,
    feed: Feed,
    source: Source,
    load_time: datetime | None,
) -> DataFrame:
    """Load one feed and return its full history.

    A ``load_time`` of ``None`` means no data was received, so the load is skipped.
    """
    warehouse = open_loaded_warehouse(spark, folder, target)
    if load_time is not None:
        warehouse.load({feed: source}, load_time)
    return format_end_timestamp(warehouse.history(feed))
