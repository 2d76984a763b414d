"""Data quality checks for history tables and change logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chronomart.operators import quality
from chronomart.operators.snapshots import earliest_snapshot, snapshot_time
from chronomart.plans import status_flow
from chronomart.plans.feeds import (
    ASSIGNMENT_LOG,
    EMPLOYEE_DICT,
    STATUS_DICT,
    STATUS_LOG,
    Feed,
)
from chronomart.queries.common import (
    LAST_LOAD,
    format_end_timestamp,
    open_loaded_warehouse,
    union_histories,
    read_histories,
)
from chronomart.sources.tables import read_table


def quality_report(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    log_time: datetime = LAST_LOAD,
) -> DataFrame:
    """Count null keys, duplicate keys and continuity errors, and append them to the check log."""
    return open_loaded_warehouse(spark, folder, target).check(log_time)


def check_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return versions with a null ``order_id`` in either order history table."""

    def find_violations(feed: Feed) -> DataFrame:
        return quality.check_null_keys(
            read_table(spark, folder, feed.history), feed.spec.keys
        )

    return format_end_timestamp(union_histories(spark, find_violations)).drop(
        "order_id"
    )


def check_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate history keys; a distinct row count of 1 indicates exact duplicates."""

    def find_violations(feed: Feed) -> DataFrame:
        key_cols = [*feed.spec.keys, feed.spec.validity.start]
        return quality.check_duplicate_keys(
            read_table(spark, folder, feed.history), key_cols
        )

    return union_histories(spark, find_violations)


def check_open_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with zero or multiple open versions in either history table."""

    def find_violations(feed: Feed) -> DataFrame:
        return quality.check_open_versions(
            read_table(spark, folder, feed.history), feed.spec.keys
        )

    return union_histories(spark, find_violations)


def check_continuity(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps and overlaps: versions whose successor does not start one second after they end."""

    def find_violations(feed: Feed) -> DataFrame:
        return quality.check_continuity(
            read_table(spark, folder, feed.history), feed.spec.keys
        )

    renames = {"next_start": "next_from_dttm", "offset": "offset_seconds"}
    return format_end_timestamp(
        union_histories(spark, find_violations)
    ).withColumnsRenamed(renames)


def check_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return counterparty versions that violate complete, non-overlapping time coverage."""
    counterparties = read_table(spark, folder, "counterparty_hist")
    violations = quality.check_coverage(
        counterparties, ["counterparty_id"], ["version_id"]
    )
    renames = {"next_start": "next_eff_from", "previous_end": "prev_eff_to"}
    return violations.withColumnsRenamed(renames)


def check_dictionary_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return status and employee IDs referenced while they had no valid dictionary entry."""
    dictionaries = {STATUS_LOG: STATUS_DICT, ASSIGNMENT_LOG: EMPLOYEE_DICT}

    def find_violations(feed: Feed) -> DataFrame:
        history = read_table(spark, folder, feed.history)
        dictionary = read_table(spark, folder, dictionaries[feed].history)
        return quality.check_foreign_key(history, dictionary, feed.spec.attributes[0])

    return union_histories(spark, find_violations).select(
        "history_name",
        "value_id",
        "problem",
        "version_count",
        "first_dttm",
        "last_dttm",
    )


def check_log_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Return status events invalid after their predecessor, a sign of lost events or reused IDs."""
    changes = read_table(spark, folder, STATUS_LOG.name)
    history = read_table(spark, folder, STATUS_LOG.history)
    return quality.check_log_sequence(changes, history, STATUS_LOG.spec).drop(
        "create_dttm"
    )


def check_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return transitions not allowed by the status dictionary version in effect at the time."""
    histories = read_histories(spark, folder)
    return status_flow.forbidden_changes(histories.status, histories.status_dict)


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that differ between the status history and the earliest source snapshot."""
    snapshot = earliest_snapshot(read_table(spark, folder, "order_snapshots"))
    history = read_table(spark, folder, STATUS_LOG.history)
    taken_at = snapshot_time(snapshot) or LAST_LOAD
    mismatches = quality.check_against_source(
        history, snapshot, STATUS_LOG.spec, taken_at
    )
    return mismatches.replace("values_differ", "status_differs", "problem").select(
        "order_id",
        "problem",
        col("source.status_id").alias("source_status_id"),
        col("history.status_id").alias("history_status_id"),
        "live_versions",
    )
