"""Streaming jobs that maintain history tables and the combined order timeline from CDC streams."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from chronomart.functions.ordering import all_not_null
from chronomart.functions.times import utc_now
from chronomart.operators.cdc import is_delete, operation_rank
from chronomart.operators.joins import union_all
from chronomart.operators.reach import Reach
from chronomart.operators.split_window import SplitWindow
from chronomart.plans import loading
from chronomart.plans.feeds import ASSIGNMENT_LOG, STATUS_LOG, Feed
from chronomart.plans.logs import check_histories
from chronomart.session import run_concurrently
from chronomart.sources.filing import PartitionScheme
from chronomart.sources.scratch import materialize
from chronomart.sources.store import Store, Transaction
from chronomart.sources.upserts import PartitionedTable
from chronomart.spec import CLOSED
from chronomart.streaming.batches import StreamJob

Clock = Callable[[], datetime]

TIMELINE = "order_event_timeline"


def incremental_load(
    changes: DataFrame, feed: Feed, clock: Clock = utc_now
) -> StreamJob:
    """Stage and merge each CDC batch, validate the full history, and log the load and the checks."""
    if not feed.is_log:
        raise ValueError(
            f"{feed.name} arrives as whole snapshots and cannot be loaded in batches"
        )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        now = clock()
        task = loading.load_feed(transaction, feed, batch_df, now, "order_free")
        run_concurrently(
            transaction.spark,
            lambda: check_histories(transaction, [feed], now),
            lambda: loading.load_audit(transaction, [task], now),
        )

    return StreamJob(f"load_{feed.name}", changes, process_batch)


def order_timeline(
    status_changes: DataFrame, assignment_changes: DataFrame
) -> StreamJob:
    """Maintain a timeline with a row for each second in which an order's status or assignee changed."""

    def to_change_points(
        changes: DataFrame, feed: Feed, event_column: str
    ) -> DataFrame:
        event_time = col(feed.spec.changed_at)
        rank = operation_rank(feed.spec.operation)
        deleted = is_delete(feed.spec)
        event = struct(
            event_time,
            rank.alias("rank"),
            *feed.spec.attributes,
            deleted.alias("deleted"),
        )
        valid_df = changes.filter(all_not_null("order_id", event_time))
        return valid_df.select(
            "order_id", event_time.alias(CLOSED.start), event.alias(event_column)
        )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        incoming_df = materialize(batch_df, transaction.spark)
        # Each stored row carries the events in effect, so rows that ended earlier can be skipped.
        in_scope = CLOSED.tick_after() >= col("earliest")
        scope = Reach.of(
            incoming_df, ["order_id"], in_scope, earliest=F.min(CLOSED.first_tick())
        )
        partition_scheme = PartitionScheme(["order_id"], CLOSED, CLOSED.is_open())
        prune_folders = partial(
            partition_scheme.affected, events=incoming_df, time=CLOSED.start
        )
        table = PartitionedTable(transaction, TIMELINE, partition_scheme.partition())
        table.rebuild(scope, incoming_df, _build_timeline, prune_folders)

    combined_df = union_all(
        [
            to_change_points(status_changes, STATUS_LOG, "status_event"),
            to_change_points(assignment_changes, ASSIGNMENT_LOG, "assignment_event"),
        ]
    )
    return StreamJob(TIMELINE, combined_df, process_batch)


def read_timeline(store: Store) -> DataFrame:
    """Return the timeline starting at each order's first status event.

    Earlier assignments are also stored, because a late-arriving status event may precede them.
    """
    timeline = store.read(TIMELINE).filter(all_not_null("deleted_flg"))
    return timeline.drop("status_event", "assignment_event")


def _build_timeline(points: DataFrame) -> DataFrame:
    event_columns = ("status_event", "assignment_event")
    window = SplitWindow.fit(points, ["order_id"], [CLOSED.start])
    grouped_by_second = window.group(points, CLOSED.start)
    latest_df = grouped_by_second.agg(
        *(F.max(name).alias(f"own_{name}") for name in event_columns)
    )
    filled_df = window.with_running(
        latest_df, maxima={name: col(f"own_{name}") for name in event_columns}
    )
    status, assignment = map(col, event_columns)
    return window.with_next(filled_df, "next", [CLOSED.start]).select(
        "order_id",
        CLOSED.start,
        CLOSED.end_before(col("next")[CLOSED.start]).alias(CLOSED.end),
        status["status_id"].alias("status_id"),
        when(~assignment["deleted"], assignment["employee_id"]).alias("employee_id"),
        status["deleted"].alias("deleted_flg"),
        *event_columns,
    )
