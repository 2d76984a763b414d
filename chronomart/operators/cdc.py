"""Change data capture (CDC): derive change logs from snapshots, stage them and apply them.

A change log has one row per event: the row's key and attributes, its creation time, the operation
(``I``, ``U`` or ``D``) and the change timestamp. A delete contains the row's last values.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import TimestampType

from chronomart.functions.fingerprint import fingerprint
from chronomart.functions.ordering import as_column, all_not_null
from chronomart.functions.times import timestamp_literal, truncate_to_seconds
from chronomart.operators.joins import join_null_safe
from chronomart.operators.snapshots import TAKEN_AT, with_adjacent_snapshots
from chronomart.operators.split_window import SplitWindow
from chronomart.session import memory_bounded_task_count
from chronomart.spec import EVENT, FINGERPRINT, LOADED_AT, HistorySpec

INSERT, UPDATE, DELETE = "I", "U", "D"

# Conflict resolution for an event in the same second as a stored version of its key.
# "stored_first": the later load wins, and adds nothing if the version would be identical.
# "order_free": the result depends only on the events, regardless of batching or load order.
MergeRule = Literal["stored_first", "order_free"]


def operation_rank(operation: Column | str) -> Column:
    """Return the sort rank for events within the same second: inserts first, deletes last."""
    operation = as_column(operation)
    return when(operation == INSERT, 1).when(operation == DELETE, 3).otherwise(2)


def is_delete(spec: HistorySpec) -> Column:
    return col(spec.operation).eqNullSafe(DELETE)


def event_tiebreaker(spec: HistorySpec) -> Column:
    """Return the tiebreaker for events whose versions have the same values and start time."""
    return struct(spec.operation, spec.created_at)


def filter_timestamped_events(log: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the events with a non-null change timestamp, dropping any staging columns."""
    return log.select(*spec.log_columns).filter(all_not_null(spec.changed_at))


def with_row_fingerprint(
    df: DataFrame, columns: Sequence[str], name: str = FINGERPRINT
) -> DataFrame:
    """Add a null-safe SHA-256 fingerprint of the given columns."""
    return df.withColumn(name, fingerprint([df.schema[column] for column in columns]))


def stage_rows(
    source: DataFrame,
    fingerprint_cols: Sequence[str],
    source_name: str,
    load_time: datetime,
) -> DataFrame:
    """Add the staging columns ``hash``, ``src_name`` and ``load_dttm`` to a source table.

    Timestamps are truncated to whole seconds to match the precision of history tables.
    """
    timestamp_cols = [
        field.name
        for field in source.schema
        if isinstance(field.dataType, TimestampType)
    ]
    truncated_df = source.withColumns(
        {name: truncate_to_seconds(name) for name in timestamp_cols}
    )
    return with_row_fingerprint(truncated_df, fingerprint_cols).withColumns(
        {"src_name": lit(source_name), LOADED_AT: timestamp_literal(load_time)}
    )


def cdc_capture(
    before: DataFrame, after: DataFrame, spec: HistorySpec, changed_at: datetime
) -> DataFrame:
    """Diff two snapshots into a change log. Keys must be unique within each snapshot."""
    change_timestamp = {spec.changed_at: timestamp_literal(changed_at)}
    return _diff_snapshots(
        before.withColumns(change_timestamp), after.withColumns(change_timestamp), spec
    )


def cdc_capture_series(
    snapshots_df: DataFrame,
    specs: Sequence[HistorySpec],
    snapshot_time_col: str = TAKEN_AT,
    times: DataFrame | None = None,
) -> list[DataFrame]:
    """Build a change log for each spec by diffing all consecutive snapshots in a single join.

    An event gets the timestamp of the first snapshot that reflects it. Pass the snapshot
    timestamps in ``times`` if some snapshots may be empty.
    """
    series_df = with_adjacent_snapshots(snapshots_df, snapshot_time_col, times)
    before_df = series_df.filter(all_not_null("next_snapshot"))
    after_df = series_df.filter(all_not_null("previous_snapshot"))
    return [
        _diff_snapshots(
            before_df.withColumn(spec.changed_at, col("next_snapshot")),
            after_df.withColumn(spec.changed_at, col(snapshot_time_col)),
            spec,
        )
        for spec in specs
    ]


def event_precedence(spec: HistorySpec) -> Column:
    """Return a struct sort key whose maximum identifies a key's latest event.

    Events are ordered by change timestamp, operation (insert < update < delete), attribute values
    and then creation time, with nulls first.
    """
    rank = operation_rank(spec.operation).alias("_rank")
    return struct(
        spec.changed_at, rank, *spec.attributes, spec.created_at, spec.operation
    )


def last_events(log: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return the latest event for each key. Events with a null key or timestamp are ignored."""
    events = filter_timestamped_events(log, spec).filter(all_not_null(*spec.keys))
    latest_df = events.groupBy(*spec.keys).agg(
        F.max(event_precedence(spec)).alias("_last")
    )
    return latest_df.select(*spec.keys, "_last.*").select(*spec.log_columns)


def cdc_apply_with_effects(
    state_df: DataFrame, changes_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Apply changes to a current-state table and label each row with the resulting ``effect``.

    The effect is ``I``, ``U``, ``D``, or null for a row without events. Only the latest event per
    key is applied, and updates act as upserts. Columns missing from the log keep their values.
    """
    update_cols = [
        name for name in (*spec.attributes, spec.created_at) if name in state_df.columns
    ]
    events = last_events(changes_df, spec).select(
        *spec.keys,
        is_delete(spec).alias("_deletes"),
        struct(*update_cols).alias("_new"),
    )
    joined_df = state_df.withColumn("_stored", lit(True)).join(
        events, list(spec.keys), "full"
    )
    is_stored = col("_stored").isNotNull()
    is_deleted = col("_deletes")
    effect = when(is_deleted, DELETE).when(~is_stored, INSERT).when(~is_deleted, UPDATE)
    updates = {
        name: when(~is_deleted, col("_new")[name]).otherwise(col(name))
        for name in update_cols
    }
    effects_df = joined_df.filter(is_stored | ~is_deleted).withColumns(updates)
    return effects_df.select(*state_df.columns, effect.alias("effect"))


def get_current_state(effects_df: DataFrame) -> DataFrame:
    """Drop deleted rows and the ``effect`` column from the output of ``cdc_apply_with_effects``."""
    return effects_df.filter(~col("effect").eqNullSafe(DELETE)).drop("effect")


def cdc_apply(
    state_df: DataFrame, changes_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Apply the upserts and deletes in a change log to a current-state table."""
    return get_current_state(cdc_apply_with_effects(state_df, changes_df, spec))


def cdc_last_change(log: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return ``last_dttm`` per key: the latest change time, or the latest creation time if none."""
    last_change_time = coalesce(F.max(spec.changed_at), F.max(spec.created_at))
    return log.groupBy(*spec.keys).agg(last_change_time.alias("last_dttm"))


def cdc_increment(
    log: DataFrame,
    history: DataFrame,
    spec: HistorySpec,
    rule: MergeRule = "stored_first",
) -> DataFrame:
    """Return the distinct timestamped events not yet in the history, making reloads idempotent.

    An event is already loaded if a version matches its key, attributes, timestamp and delete flag
    under null-safe equality. With ``order_free``, a version that stores event metadata must also
    match on operation and creation time.
    """
    compare_tiebreaker = rule == "order_free" and EVENT in history.columns
    loaded_df = history.select(
        *spec.row_columns,
        col(spec.validity.start).alias(spec.changed_at),
        col(spec.deleted_flag).alias("_deletes"),
        (col(EVENT) if compare_tiebreaker else lit(None)).alias(EVENT),
    )
    # Most events are past the history's high watermark and can skip the anti-join shuffle.
    high_watermark = history.agg(
        spec.validity.to_ticks(F.max(spec.validity.start))
    ).first()[0]
    events = filter_timestamped_events(log, spec)
    if high_watermark is None:
        return _deduplicate_events(events, log, spec)
    is_newer = col(spec.changed_at) >= spec.validity.from_ticks(lit(high_watermark + 1))
    late_df = join_null_safe(
        events.filter(~is_newer).withColumn("_deletes", is_delete(spec)),
        loaded_df.distinct(),
        [*spec.row_columns, spec.changed_at, "_deletes"],
        "left_anti",
        also=col(EVENT).isNull() | (col(EVENT) == event_tiebreaker(spec)),
    )
    return _deduplicate_events(
        events.filter(is_newer).unionByName(late_df.drop("_deletes")), log, spec
    )


def mark_late_events(
    events: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Add ``is_late``, true when the key already has a version that starts after the event."""
    max_starts_df = history.groupBy(*spec.keys).agg(
        F.max(spec.validity.start).alias("_newest")
    )
    is_late = (col("_newest") > col(spec.changed_at)).eqNullSafe(True)
    joined_df = join_null_safe(events, max_starts_df, spec.keys, "left")
    return joined_df.select(*events.columns, is_late.alias("is_late"))


def _deduplicate_events(
    events: DataFrame, log: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Deduplicate a subset of a log's events, bounding task size for large logs to avoid spills."""
    if not memory_bounded_task_count(log.sparkSession, log.count()):
        return events.distinct()
    window = SplitWindow.fit(
        filter_timestamped_events(log, spec), spec.keys, [spec.changed_at]
    )
    return window.distinct(events).select(*events.columns)


def _diff_snapshots(
    before: DataFrame, after: DataFrame, spec: HistorySpec
) -> DataFrame:
    join_keys = [*spec.keys, spec.changed_at]
    values = struct(*spec.attributes, spec.created_at)
    old, new = col("_old"), col("_new")
    joined_df = before.select(*join_keys, values.alias("_old")).join(
        after.select(*join_keys, values.alias("_new")), join_keys, "full"
    )
    operation = when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
    events = joined_df.filter(~old.eqNullSafe(new)).select(
        *join_keys, operation.alias(spec.operation), coalesce(new, old).alias("_values")
    )
    return events.select("*", "_values.*").select(*spec.log_columns)
