"""Queries for employee workload and order assignments over time."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from chronomart.plans import staffing
from chronomart.queries.common import (
    LAST_LOAD,
    LAST_LOAD_DAY,
    format_end_timestamp,
    read_histories,
)
from chronomart.sources.tables import read_table


def employee_daily_workload(
    spark: SparkSession, folder: str, through: date = LAST_LOAD_DAY
) -> DataFrame:
    """Return each employee's actual workload per day."""
    return staffing.daily_workload(
        read_table(spark, folder, "assignment_hist"), through
    )


def employee_time_in_status(
    spark: SparkSession, folder: str, moment: datetime = LAST_LOAD
) -> DataFrame:
    """Return the time in each order status per employee, clipped to their assignment intervals."""
    histories = read_histories(spark, folder)
    return staffing.time_in_status(histories.status, histories.assignments, moment)


def employee_peak_load(
    spark: SparkSession, folder: str, moment: datetime = LAST_LOAD
) -> DataFrame:
    """Return each employee's peak number of concurrent unfinished orders and when it occurred."""
    return staffing.peak_load(read_histories(spark, folder), moment)


def overlapping_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the periods in which two employees were assigned to the same order."""
    return format_end_timestamp(
        staffing.double_assignments(read_table(spark, folder, "assignment_hist"))
    )


def unassigned_periods(
    spark: SparkSession, folder: str, moment: datetime = LAST_LOAD
) -> DataFrame:
    """Return the periods in which an active order had no assignee."""
    histories = read_histories(spark, folder)
    return staffing.unassigned_periods(histories.status, histories.assignments, moment)


def orphaned_assignments(
    spark: SparkSession, folder: str, moment: datetime = LAST_LOAD
) -> DataFrame:
    """Return the periods in which an assigned order was deleted or did not exist yet."""
    histories = read_histories(spark, folder)
    return staffing.orphaned_periods(histories.status, histories.assignments, moment)


def employee_handovers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order handovers between pairs of employees."""
    return staffing.handovers(read_table(spark, folder, "assignment_hist"))


def handover_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return the groups of employees connected by mutual order handovers."""
    return staffing.handover_groups(read_table(spark, folder, "assignment_hist"))


def assignments_by_age_and_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate assignments by employee age group at assignment time and by time of day."""
    histories = read_histories(spark, folder)
    return staffing.takers_by_age_and_hour(histories.assignments, histories.employees)
