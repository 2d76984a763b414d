"""Jobs that build, maintain and query SCD Type 2 history tables."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from chronomart.functions.ordering import all_not_null
from chronomart.functions.times import utc
from chronomart.operators import history, temporal
from chronomart.operators.spans import merge_spans
from chronomart.plans.feeds import ASSIGNMENT_LOG, EMPLOYEE_DICT, STATUS_LOG
from chronomart.plans.reports import VALIDITY_COLUMNS
from chronomart.queries.common import (
    NEXT_LOAD,
    format_end_timestamp,
    open_loaded_warehouse,
    read_histories,
)
from chronomart.sources.tables import read_table
from chronomart.spec import METADATA_COLUMNS

MID_JANUARY = utc("2025-01-15 12:00:00")
SUNDAY_NIGHTS = tuple(
    utc("2024-12-01 23:59:59") + timedelta(weeks=week) for week in range(9)
)


def scd2_from_cdc(
    spark: SparkSession, folder: str, load_time: datetime = NEXT_LOAD
) -> DataFrame:
    """Build the status history from its change log alone, for an initial load or full rebuild."""
    changes = read_table(spark, folder, STATUS_LOG.name)
    versions = history.scd2_from_cdc(changes, STATUS_LOG.spec, load_time)
    return format_end_timestamp(versions).drop("src_name", *METADATA_COLUMNS)


def employee_snapshot_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the employee history from all snapshots."""
    snapshots = read_table(spark, folder, "employee_snapshots")
    return format_end_timestamp(
        history.scd2_from_snapshots(snapshots, EMPLOYEE_DICT.spec)
    )


def history_repair(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Repair the assignment history, saving removed rows to a quarantine table."""
    warehouse = open_loaded_warehouse(spark, folder, target)
    warehouse.repair(ASSIGNMENT_LOG)
    return format_end_timestamp(warehouse.history(ASSIGNMENT_LOG))


def history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Merge adjacent versions of an order that have the same status and deletion flag."""
    versions = read_table(spark, folder, STATUS_LOG.history).filter(
        all_not_null("order_id")
    )
    return format_end_timestamp(
        merge_spans(versions, ["order_id", "status_id", "deleted_flg"])
    )


def status_as_of(
    spark: SparkSession, folder: str, moment: datetime = MID_JANUARY
) -> DataFrame:
    """Return the status versions valid as of the given timestamp."""
    versions = temporal.as_of(read_table(spark, folder, STATUS_LOG.history), moment)
    return format_end_timestamp(versions).drop("src_name")


def point_in_time_join(
    spark: SparkSession, folder: str, as_of_times: Sequence[datetime] = SUNDAY_NIGHTS
) -> DataFrame:
    """Return every order's status and assignee as of each given timestamp."""
    histories = read_histories(spark, folder)
    lookups = [
        (
            histories.assignments.select("order_id", "employee_id", *VALIDITY_COLUMNS),
            ["order_id"],
        ),
        (
            histories.status_dict.select("status_id", "status_name", *VALIDITY_COLUMNS),
            ["status_id"],
        ),
        (
            histories.employees.select(
                "employee_id", "employee_name", *VALIDITY_COLUMNS
            ),
            ["employee_id"],
        ),
    ]
    output_cols = (
        "order_id",
        "status_id",
        "status_name",
        "employee_id",
        "employee_name",
        "deleted_flg",
    )
    joined_df = temporal.point_in_time_join(histories.status, lookups, as_of_times)
    return joined_df.select(temporal.AS_OF, *output_cols)


def temporal_intersect(spark: SparkSession, folder: str) -> DataFrame:
    """Intersect the status and assignment histories, preserving every second of overlap."""
    histories = read_histories(spark, folder)
    assignments = histories.assignments.select(
        "order_id", "employee_id", *VALIDITY_COLUMNS
    )
    timeline = temporal.temporal_intersect(histories.status, assignments, ["order_id"])
    return format_end_timestamp(
        timeline.select(
            "order_id", "status_id", "employee_id", "deleted_flg", *VALIDITY_COLUMNS
        )
    )
