"""Source-side jobs that maintain the current-state order table and its CDC logs."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from chronomart.functions.ordering import all_not_null
from chronomart.functions.times import timestamp_literal, month_id, utc_date
from chronomart.operators import cdc
from chronomart.operators.joins import union_all
from chronomart.operators.snapshots import TAKEN_AT, latest_snapshot
from chronomart.operators.temporal import asof_join
from chronomart.plans.feeds import ASSIGNMENT_LOG, CHANGE_LOGS, STATUS_LOG, Feed
from chronomart.plans.logs import SOURCE_COUNTS, log_tasks
from chronomart.session import map_concurrently
from chronomart.sources.scratch import observe
from chronomart.sources.store import Transaction
from chronomart.sources.upserts import PartitionedTable
from chronomart.spec import CLOSED

log = logging.getLogger(__name__)

CURRENT_ORDERS = "current_orders"

SOURCE_TASK_NAMES = {
    cdc.INSERT: "src_create_orders",
    cdc.UPDATE: "src_update_orders",
    cdc.DELETE: "src_delete_orders",
}


def run_source_cycle(
    transaction: Transaction,
    snapshots: DataFrame,
    status_log: DataFrame,
    assignment_log: DataFrame,
    now: datetime,
) -> DataFrame:
    """Update the current orders, capture all changes up to the new state and log their counts.

    The new state is treated as an additional snapshot taken at ``now``. Returns the new task log
    rows: one per operation for every snapshot except the first.
    """
    changes = [
        changes_since(snapshots, events) for events in (status_log, assignment_log)
    ]
    apply_changes(transaction, latest_snapshot(snapshots), *changes)
    current_df = transaction.read(CURRENT_ORDERS).withColumn(
        TAKEN_AT, timestamp_literal(now)
    )
    times_df = snapshots.select(TAKEN_AT).union(
        transaction.spark.range(1).select(timestamp_literal(now))
    )
    captured_changes = capture_changes(
        transaction, union_all([snapshots, current_df]), times_df
    )

    expected_df = (
        changes[0]
        .filter(all_not_null("order_id"))
        .select("order_id", "operation_type")
        .distinct()
    )
    count_inputs = [
        expected_df.withColumn("updated_dttm", timestamp_literal(now)),
        *captured_changes,
    ]
    later_times_df = times_df.filter(
        col(TAKEN_AT) > times_df.agg(F.min(TAKEN_AT)).scalar()
    ).distinct()
    operation = explode(lit(list(SOURCE_TASK_NAMES))).alias("operation_type")
    indicator_dfs = [
        later_times_df.select(col(TAKEN_AT).alias("updated_dttm"), operation)
    ]
    indicator_dfs += [
        df.withColumn(name, lit(1)) for df, name in zip(count_inputs, SOURCE_COUNTS)
    ]

    task_names = map_from_arrays(
        lit(list(SOURCE_TASK_NAMES)), lit(list(SOURCE_TASK_NAMES.values()))
    )
    by_task = union_all(indicator_dfs).groupBy(
        col("updated_dttm").alias("log_dttm"),
        task_names[col("operation_type")].alias("task_name"),
    )
    counts_df = by_task.agg(*(count(name).alias(name) for name in SOURCE_COUNTS))
    expected_count = when(col("log_dttm") == timestamp_literal(now), col("rows_exp"))
    return log_tasks(transaction, counts_df.withColumn("rows_exp", expected_count))


def changes_since(snapshots: DataFrame, events: DataFrame) -> DataFrame:
    """Return timestamped events after the latest snapshot, or all of them if no snapshot exists."""
    watermark = snapshots.agg(F.max(TAKEN_AT)).scalar()
    timestamped_df = events.filter(all_not_null("updated_dttm"))
    return timestamped_df.filter(watermark.isNull() | (col("updated_dttm") > watermark))


def capture_changes(
    transaction: Transaction,
    order_snapshots: DataFrame,
    snapshot_times: DataFrame | None = None,
) -> list[DataFrame]:
    """Append the changes between successive snapshots to one log per feed, and return them.

    Snapshots already covered by the logs are skipped, so the job can be rerun incrementally.
    Pass ``snapshot_times`` to list when snapshots were taken if some may be empty.
    """

    def append_new_events(feed: Feed, events: DataFrame) -> DataFrame:
        if feed.name in transaction.tables:
            watermark = transaction.read(feed.name).agg(F.max("updated_dttm")).scalar()
            events = events.filter(
                watermark.isNull() | (col("updated_dttm") > watermark)
            )
        month = month_id(utc_date("updated_dttm"))
        return PartitionedTable(transaction, feed.name, month).append(events)

    specs = [feed.spec for feed in CHANGE_LOGS]
    captured_changes = cdc.cdc_capture_series(
        order_snapshots, specs, times=snapshot_times
    )
    return map_concurrently(
        transaction.spark, append_new_events, CHANGE_LOGS, captured_changes
    )


def apply_changes(
    transaction: Transaction,
    orders: DataFrame,
    status_log: DataFrame,
    assignment_log: DataFrame,
) -> dict[str, int]:
    """Apply both CDC logs to the orders, store the result and return row counts per operation.

    Deleting an order also deletes its assignment, and an assignment never creates an order.
    """
    statuses_df = orders.select("order_id", "status_id", "create_dttm")
    assignees_df = orders.select("order_id", "employee_id")
    applied_df = cdc.cdc_apply_with_effects(
        statuses_df, status_log, STATUS_LOG.spec
    ).join(
        cdc.cdc_apply(assignees_df, assignment_log, ASSIGNMENT_LOG.spec),
        "order_id",
        "left",
    )
    effects = {"inserted": cdc.INSERT, "updated": cdc.UPDATE, "deleted": cdc.DELETE}
    observed_df, observation = observe(
        applied_df,
        **{name: count_if(col("effect") == code) for name, code in effects.items()}
    )
    columns = ("order_id", "status_id", "employee_id", "create_dttm")
    transaction.replace(
        CURRENT_ORDERS, cdc.get_current_state(observed_df).select(*columns)
    )
    counts = {name: observation.get[name] for name in effects}
    log.info("%s: %s", CURRENT_ORDERS, counts)
    return counts


def assignee_at_change(
    status_log: DataFrame, assignment_log: DataFrame, assignment_history: DataFrame
) -> DataFrame:
    """Enrich each status event with the order's assignee at that time, from the log or history."""
    log_df = assignment_log.select(
        "order_id", "updated_dttm", cdc.is_delete(ASSIGNMENT_LOG.spec), "employee_id"
    )
    history_df = assignment_history.select(
        "order_id", CLOSED.start, "deleted_flg", "employee_id"
    )
    changes_df = union_all(
        df.toDF("order_id", "updated_dttm", "deleted", "employee_id")
        for df in (log_df, history_df)
    )
    events = cdc.filter_timestamped_events(status_log, STATUS_LOG.spec).filter(
        all_not_null("order_id")
    )
    joined_df = asof_join(
        events, changes_df, ["order_id"], "updated_dttm", "last", drop_repeats=True
    )
    return joined_df.select(
        "order_id",
        "status_id",
        "operation_type",
        "updated_dttm",
        when(~col("last.deleted"), col("last.employee_id")).alias("employee_id"),
        col("last.updated_dttm").alias("assigned_dttm"),
    )
