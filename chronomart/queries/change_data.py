"""Change data capture (CDC) jobs that derive, apply and inspect change logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chronomart.functions.ordering import all_not_null
from chronomart.functions.times import date_id, utc_date
from chronomart.operators import cdc
from chronomart.operators.joins import union_all
from chronomart.operators.sampling import sample_rows
from chronomart.operators.sketches import heavy_hitters, rolling_approx_distinct
from chronomart.operators.snapshots import TAKEN_AT, latest_snapshot
from chronomart.plans import current_orders
from chronomart.plans.feeds import STATUS_LOG
from chronomart.plans.logs import SOURCE_COUNTS
from chronomart.queries.common import NEXT_LOAD, open_warehouse, union_logs, read_logs
from chronomart.session import map_concurrently
from chronomart.sources.tables import read_table

MONITORED_KEYS = (
    "status_log.order_id",
    "assignment_log.order_id",
    "assignment_log.employee_id",
)


def cdc_capture(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Derive the status and assignment change logs from consecutive order snapshots."""
    warehouse = open_warehouse(spark, target)
    with warehouse.transaction() as transaction:
        current_orders.capture_changes(
            transaction, read_table(spark, folder, "order_snapshots")
        )
    return union_logs(spark, lambda feed: warehouse.read(feed.name))


def cdc_apply(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Update the latest order snapshot with the changes logged since it was taken."""
    snapshots = read_table(spark, folder, "order_snapshots")
    logs = read_logs(spark, folder).values()
    changes = [current_orders.changes_since(snapshots, events) for events in logs]
    with open_warehouse(spark, target).transaction() as transaction:
        current_orders.apply_changes(transaction, latest_snapshot(snapshots), *changes)
    return transaction.read(current_orders.CURRENT_ORDERS)


def source_cycle_run(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    run_time: datetime = NEXT_LOAD,
) -> DataFrame:
    """Run the source-side cycle: apply changes, capture them and log counts per operation."""
    snapshots = read_table(spark, folder, "order_snapshots")
    logs = read_logs(spark, folder)
    with open_warehouse(spark, target).transaction() as transaction:
        task_log_df = current_orders.run_source_cycle(
            transaction, snapshots, *logs.values(), run_time
        )
    return task_log_df.select("log_dttm", "task_name", *SOURCE_COUNTS)


def cdc_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Return status events not yet in the history table, flagging late-arriving events."""
    history = read_table(spark, folder, STATUS_LOG.history)
    events = cdc.cdc_increment(
        read_table(spark, folder, STATUS_LOG.name), history, STATUS_LOG.spec
    )
    return cdc.mark_late_events(events, history, STATUS_LOG.spec)


def cdc_last_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's latest change time per log, falling back to its creation time."""
    logs = read_logs(spark, folder)
    return union_logs(spark, lambda feed: cdc.cdc_last_change(logs[feed], feed.spec))


def change_assignee_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each logged status change with the order's latest assignee as of that change."""
    table_names = ("status_log", "assignment_log", "assignment_hist")
    return current_orders.assignee_at_change(
        *(read_table(spark, folder, name) for name in table_names)
    )


def sample_orders(
    spark: SparkSession, folder: str, size: int = 1000, seed: int = 42
) -> DataFrame:
    """Return a reproducible, fixed-size random sample of the current orders."""
    orders = latest_snapshot(read_table(spark, folder, "order_snapshots")).drop(
        TAKEN_AT
    )
    return sample_rows(orders, ["order_id"], size, seed)


def approx_daily_active_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of changed orders over trailing 1-, 7- and 30-day windows."""
    changes = read_table(spark, folder, STATUS_LOG.name).filter(
        all_not_null("order_id", "updated_dttm")
    )
    activity = changes.withColumn("day", utc_date("updated_dttm"))
    window_days = (1, 7, 30)
    return rolling_approx_distinct(activity, "day", "order_id", window_days).select(
        date_id("day").alias("date_id"),
        "row_count",
        *(col(f"distinct_{days}d").alias(f"orders_{days}d") for days in window_days),
    )


def approx_hot_keys(
    spark: SparkSession, folder: str, min_share: float = 0.01
) -> DataFrame:
    """Find hot order and employee keys in the change logs, such as test labels and scanners."""

    def find_hot_keys(key_name: str) -> DataFrame:
        table, column = key_name.split(".")
        hot_keys = heavy_hitters(read_table(spark, folder, table), column, min_share)
        renamed_df = hot_keys.toDF("key_value", "estimated_rows", "total_rows")
        return renamed_df.select(lit(key_name).alias("key_name"), "*")

    return union_all(map_concurrently(spark, find_hot_keys, MONITORED_KEYS))
