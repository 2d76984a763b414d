"""Streaming jobs run as backfills: each replays stored data and returns its final output."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chronomart.plans.feeds import ASSIGNMENT_LOG, EMPLOYEE_DICT, STATUS_LOG
from chronomart.queries.common import (
    NEXT_LOAD,
    NEXT_LOAD_DAY,
    format_end_timestamp,
    open_warehouse,
    read_logs,
)
from chronomart.sources.tables import read_table
from chronomart.streaming import events, histories, latest
from chronomart.streaming.inbox import InboxRun
from chronomart.streaming.replay import replay_files, replay_tables


def stream_history_load(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    load_time: datetime = NEXT_LOAD,
) -> DataFrame:
    """Update the status history by staging, merging, validating and logging each micro-batch."""
    store = open_warehouse(spark, target)
    replay_tables(
        store,
        [read_table(spark, folder, STATUS_LOG.name)],
        lambda changes: histories.incremental_load(
            changes, STATUS_LOG, lambda: load_time
        ),
        deliveries=3,
    )
    return format_end_timestamp(store.history(STATUS_LOG)).drop("src_name")


def stream_csv_inbox(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    load_time: datetime = NEXT_LOAD,
) -> DataFrame:
    """Merge status-log files into the history as they arrive, quarantining invalid files."""
    store = open_warehouse(spark, target)
    replay_files(
        store,
        read_table(spark, folder, "csv_records").filter(col("feed") == STATUS_LOG.name),
        lambda inbox: InboxRun({STATUS_LOG: inbox}, lambda: load_time, refresh="none"),
    )
    return format_end_timestamp(store.history(STATUS_LOG)).drop(
        "deleted_dttm", "src_name"
    )


def stream_order_timeline(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Maintain a combined status and assignee timeline from both change streams."""
    store = open_warehouse(spark, target)
    replay_tables(
        store, list(read_logs(spark, folder).values()), histories.order_timeline
    )
    return format_end_timestamp(histories.read_timeline(store))


def stream_current_state(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Maintain a current-state order table from the status stream using upserts and deletes."""
    store = open_warehouse(spark, target)
    replay_tables(
        store,
        [read_table(spark, folder, STATUS_LOG.name)],
        lambda changes: latest.current_state(changes, STATUS_LOG.spec),
    )
    return latest.read_current_state(store, STATUS_LOG.spec)


def stream_rate_calendar(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    through: date = NEXT_LOAD_DAY,
) -> DataFrame:
    """Maintain the forward-filled rate calendar, recomputing days for late or corrected quotes."""
    store = open_warehouse(spark, target)
    replay_tables(
        store,
        [read_table(spark, folder, "rate_quotes")],
        lambda quotes: latest.rate_calendar(quotes, through),
    )
    return latest.read_rate_calendar(store)


def stream_new_events(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Deduplicate assignment events, excluding those already in the history."""
    store = open_warehouse(spark, target)
    history = read_table(spark, folder, ASSIGNMENT_LOG.history)
    replay_tables(
        store,
        [read_table(spark, folder, ASSIGNMENT_LOG.name)],
        lambda changes: events.new_events(changes, history, ASSIGNMENT_LOG.spec),
    )
    return store.read(events.NEW_EVENTS)


def stream_change_counts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Count the status stream's inserts, updates, deletes and null keys per ten-minute window."""
    store = open_warehouse(spark, target)
    replay_tables(
        store,
        [read_table(spark, folder, STATUS_LOG.name)],
        lambda changes: events.change_counts(changes, STATUS_LOG.spec),
    )
    return store.read(events.CHANGE_COUNTS)


def stream_assignment_enrichment(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Enrich assignment changes with employee attributes as of the event time."""
    store = open_warehouse(spark, target)
    employees = read_table(spark, folder, EMPLOYEE_DICT.history)
    replay_tables(
        store,
        [read_table(spark, folder, ASSIGNMENT_LOG.name)],
        lambda changes: events.assignment_enrichment(changes, employees),
    )
    return store.read(events.ENRICHED_ASSIGNMENTS)


def stream_cascade_check(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Check that each order insert or delete has a matching assignment insert or delete."""
    store = open_warehouse(spark, target)
    replay_tables(store, list(read_logs(spark, folder).values()), events.cascade_check)
    return events.read_cascades(store)
