"""Streaming jobs that deduplicate, enrich, count and match change events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count_if,
    lit,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)

from chronomart.functions.ordering import any_null, all_not_null
from chronomart.functions.times import month_id, utc_date
from chronomart.operators.cdc import (
    DELETE,
    INSERT,
    UPDATE,
    cdc_increment,
    filter_timestamped_events,
)
from chronomart.operators.joins import join_null_safe
from chronomart.operators.reach import Reach
from chronomart.operators.split_window import SplitWindow
from chronomart.plans.staffing import employee_periods, with_employee_as_of
from chronomart.sources.scratch import materialize
from chronomart.sources.store import Store, Transaction
from chronomart.sources.upserts import PartitionedTable
from chronomart.spec import CLOSED, HistorySpec
from chronomart.streaming.batches import StreamJob

NEW_EVENTS = "new_events"
ENRICHED_ASSIGNMENTS = "enriched_assignments"
CHANGE_COUNTS = "change_counts"
CASCADES = "cascade_events"


def new_events(changes: DataFrame, history: DataFrame, spec: HistorySpec) -> StreamJob:
    """Append events that are not in the history, dropping duplicates however late they arrive.

    Deduplicating against the output table avoids an unbounded state store. Only the batch's time
    range is read from the output and the history, and only the batch's keys are compared.
    """
    validity = spec.validity
    event_time = col(spec.changed_at)
    tick = validity.to_ticks(event_time)
    month = month_id(validity.day_of(tick))

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        incoming_df = materialize(
            filter_timestamped_events(batch_df, spec), transaction.spark
        )
        transaction.ensure(NEW_EVENTS, incoming_df.schema)
        months, *tick_range = incoming_df.agg(
            collect_set(month), F.min(tick), F.max(tick)
        ).first()
        in_range = col(validity.start).between(
            *(validity.from_ticks(lit(x or 0)) for x in tick_range)
        )
        scope = Reach.of(incoming_df, spec.keys)
        seen_df = scope.inside(transaction.read(NEW_EVENTS, months))
        increment_df = cdc_increment(
            incoming_df, scope.inside(history.filter(in_range)), spec
        )
        unseen_df = join_null_safe(increment_df, seen_df, spec.log_columns, "left_anti")
        PartitionedTable(transaction, NEW_EVENTS, month).append(unseen_df)

    return StreamJob(NEW_EVENTS, changes, process_batch)


def assignment_enrichment(changes: DataFrame, employees: DataFrame) -> StreamJob:
    """Append each assignment change, enriched with employee attributes as of the event time."""
    periods = employee_periods(employees)

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        table = PartitionedTable(transaction, ENRICHED_ASSIGNMENTS, _change_month_id())
        table.append(with_employee_as_of(batch_df, periods, "updated_dttm"))

    events = changes.select("order_id", "employee_id", "operation_type", "updated_dttm")
    return StreamJob(ENRICHED_ASSIGNMENTS, events, process_batch)


def change_counts(
    changes: DataFrame, spec: HistorySpec, window_duration: str = "10 minutes"
) -> StreamJob:
    """Maintain counts of inserts, updates, deletes and null keys per event-time window."""
    operations = {"insert_num": INSERT, "update_num": UPDATE, "delete_num": DELETE}
    conditions = {
        name: col(spec.operation) == code for name, code in operations.items()
    }
    conditions["null_key_num"] = any_null(*spec.keys)
    counts_df = (
        changes.groupBy(window(spec.changed_at, window_duration))
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .select(col("window.start").alias("window_start"), *conditions)
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        table = PartitionedTable(
            transaction, CHANGE_COUNTS, month_id(utc_date("window_start"))
        )
        table.upsert(batch_df, ["window_start"])

    return StreamJob(CHANGE_COUNTS, counts_df, process_batch, output_mode="update")


def cascade_check(
    status_changes: DataFrame,
    assignment_changes: DataFrame,
    within: timedelta = timedelta(hours=1),
) -> StreamJob:
    """Match each insert or delete of an order with the same operation on its assignment.

    A stream-stream outer join would need a watermark to emit unmatched rows. Instead, an unmatched
    event is stored immediately and updated whenever its match arrives.
    """
    join_keys = ["order_id", "operation_type"]
    event_keys = [*join_keys, "updated_dttm"]
    event_time = unix_seconds("updated_dttm")
    max_lag = int(within.total_seconds())

    def tag_events(changes: DataFrame, is_order: bool) -> DataFrame:
        cascade_df = changes.filter(col("operation_type").isin(INSERT, DELETE))
        tags = {
            "of_order": lit(is_order),
            "partner_time": when(lit(not is_order), event_time),
        }
        return (
            cascade_df.filter(all_not_null(*event_keys))
            .select(*event_keys)
            .withColumns(tags)
        )

    def match_events(events: DataFrame) -> DataFrame:
        desc_window = SplitWindow.fit(events, join_keys, [-event_time])
        merged_df = desc_window.group(events, "updated_dttm").agg(
            bool_or("of_order").alias("of_order"),
            F.min("partner_time").alias("partner_time"),
        )
        candidates_df = desc_window.with_running(
            merged_df, maxima={"earliness": -col("partner_time")}
        )
        next_assignment_time = -col("earliness")
        match_time = when(
            next_assignment_time - event_time <= max_lag, next_assignment_time
        )
        return candidates_df.withColumn("partner_time", match_time).select(
            *events.columns
        )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        incoming_df = materialize(batch_df, transaction.spark)
        in_range = event_time.between(
            col("earliest") - max_lag, col("latest") + max_lag
        )
        scope = Reach.of(
            incoming_df,
            join_keys,
            in_range,
            earliest=F.min(event_time),
            latest=F.max(event_time),
        )
        first_month = F.min(_change_month_id(-max_lag))
        last_month = F.max(_change_month_id(max_lag))
        months = incoming_df.agg(sequence(first_month, last_month)).first()[0] or []
        table = PartitionedTable(transaction, CASCADES, _change_month_id())
        table.rebuild(
            scope, incoming_df, match_events, lambda folders: folders.within(months)
        )

    combined_df = tag_events(status_changes, True).unionByName(
        tag_events(assignment_changes, False)
    )
    return StreamJob(CASCADES, combined_df, process_batch)


def read_cascades(store: Store) -> DataFrame:
    """Return order inserts and deletes with the matching assignment time, or null if unmatched."""
    order_events = store.read(CASCADES).filter("of_order")
    return order_events.select(
        "order_id",
        "operation_type",
        "updated_dttm",
        timestamp_seconds("partner_time").alias("assignment_dttm"),
        (col("partner_time") - unix_seconds("updated_dttm")).alias("lag_seconds"),
    )


def _change_month_id(offset_seconds: int = 0) -> Column:
    return month_id(CLOSED.day_of(unix_seconds("updated_dttm") + offset_seconds))
