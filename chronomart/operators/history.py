"""Build, merge and repair SCD Type 2 history tables from change logs and snapshots.

Merges set each row's ``change`` column to ``kept``, ``closed`` (a stored version whose end time
changed) or ``added``, so that callers can report load metrics and write only the changed rows.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from chronomart.functions.ordering import any_null, all_not_null
from chronomart.operators.cdc import (
    MergeRule,
    cdc_increment,
    event_tiebreaker,
    is_delete,
    operation_rank,
    filter_timestamped_events,
)
from chronomart.operators.copies import repeat_rows
from chronomart.operators.joins import join_null_safe, union_all
from chronomart.operators.quality import check_null_keys
from chronomart.operators.reach import Reach
from chronomart.operators.snapshots import TAKEN_AT, with_adjacent_snapshots
from chronomart.operators.split_window import SplitWindow
from chronomart.sources.scratch import materialize, materialize_with_metrics
from chronomart.spec import CHANGE, EVENT, LINED_UP, HistorySpec

KEPT, ENDED, ADDED = "kept", "closed", "added"


class InvalidSnapshotError(ValueError):
    """Raised when a snapshot may be incomplete, so merging it could delete valid rows."""


@dataclass(frozen=True)
class Revision:
    """A merge result: the labeled ``revised`` versions and the ``replaced`` ones in ``reach``."""

    revised: DataFrame
    replaced: DataFrame
    reach: Reach


def scd2_from_cdc(
    log: DataFrame,
    spec: HistorySpec,
    load_time: datetime,
    source_name: str | None = None,
) -> DataFrame:
    """Build an SCD2 history from a change log, with one version per distinct timestamped event.

    A version is valid until the key's next event, and the last one stays open. A delete also
    creates a version, flagged as deleted and stamped with the load time. When several events share
    a second, all but the last end before they start; these are retained so reloads are idempotent.
    """
    events = filter_timestamped_events(log, spec)
    order_by = [spec.changed_at, operation_rank(spec.operation), *spec.attributes]
    window = SplitWindow.fit(
        events, spec.keys, [*order_by, spec.operation, spec.created_at]
    )
    # Shuffle events rather than the wider version rows, as a task may buffer all its shuffle output.
    sequenced_df = window.with_next(window.distinct(events), "_next", [spec.changed_at])
    end_time = spec.validity.end_before(col("_next")[spec.changed_at])
    return _events_to_versions(
        sequenced_df, spec, load_time, source_name, end_time
    ).withColumn(LINED_UP, lit(True))


def scd2_revise_cdc(
    history: DataFrame,
    log: DataFrame,
    spec: HistorySpec,
    load_time: datetime,
    source_name: str | None = None,
    rule: MergeRule = "stored_first",
) -> Revision:
    """Compute the changes from merging a change log. ``history`` may omit out-of-scope versions.

    For each key with new events, validity intervals are recomputed from the earliest new event
    onward, so late-arriving events are inserted in order. Older versions and other keys are neither
    shuffled nor sorted. The exception is an affected key not marked as contiguous: it may have gaps
    or overlaps, so all of its versions are reprocessed.
    """
    validity = spec.validity
    is_contiguous = (
        col(LINED_UP).eqNullSafe(True) if LINED_UP in history.columns else lit(False)
    )
    in_scope = ~is_contiguous | (
        validity.tick_after() >= validity.to_ticks("_earliest")
    )

    def get_merge_scope(events: DataFrame) -> Reach:
        return Reach.of(events, spec.keys, in_scope, _earliest=F.min(spec.changed_at))

    # Scan the history once for the versions that the log could duplicate or change.
    candidates_df = materialize(
        get_merge_scope(filter_timestamped_events(log, spec)).inside(history)
    )
    increment_df = materialize(cdc_increment(log, candidates_df, spec, rule))
    scope = get_merge_scope(increment_df)

    added_df = _events_to_versions(
        increment_df, spec, load_time, source_name, validity.literal(validity.open_end)
    )
    stored_df = candidates_df.withColumn("_stored", struct(validity.end))
    preserve_order = (
        all_not_null("_stored") if rule == "stored_first" else col(EVENT).isNull()
    )
    order_by = _version_order(spec, preserve_order)
    window = SplitWindow.fit(union_all([added_df, stored_df]), spec.keys, order_by)
    versions_df = union_all([added_df, scope.inside(stored_df)])
    end_changed = ~col(validity.end).eqNullSafe(col("_stored")[validity.end])
    change_type = (
        when(col("_stored").isNull(), ADDED).when(end_changed, ENDED).otherwise(KEPT)
    )
    revised_df = _recompute_end_times(versions_df, spec, window).withColumns(
        {LINED_UP: lit(True), CHANGE: change_type}
    )
    return Revision(revised_df.drop("_stored"), scope.inside(candidates_df), scope)


def scd2_merge_cdc(
    history: DataFrame,
    log: DataFrame,
    spec: HistorySpec,
    load_time: datetime,
    source_name: str | None = None,
    rule: MergeRule = "stored_first",
) -> DataFrame:
    """Merge a change log and return the full history. The merge is idempotent."""
    revision = scd2_revise_cdc(history, log, spec, load_time, source_name, rule)
    unchanged_df = revision.reach.outside(history).withColumn(CHANGE, lit(KEPT))
    return union_all([revision.revised, unchanged_df])


def mark_contiguous_keys(
    history: DataFrame, spec: HistorySpec, full_history: DataFrame | None = None
) -> DataFrame:
    """Set ``LINED_UP`` for keys whose versions are contiguous and whose last version is open.

    The check takes several scans. If ``history`` is a subset of a stored table, pass that table as
    ``full_history`` to scan it instead, so that the subset is computed only once.
    """
    start_col = spec.validity.start
    end_col = spec.validity.end
    intervals_df = (history if full_history is None else full_history).select(
        *spec.keys, start_col, end_col
    )
    window = SplitWindow.fit(intervals_df, spec.keys, [start_col, end_col])
    is_contiguous = col(end_col).eqNullSafe(
        spec.validity.end_before(col("_next")[start_col])
    )
    sequenced_df = window.with_next(window.deal(intervals_df), "_next", [start_col])
    invalid_scope = Reach.of(
        sequenced_df.filter(~is_contiguous | col(start_col).isNull()), spec.keys
    )
    flags_df = invalid_scope.groups.withColumn(LINED_UP, lit(False))
    return join_null_safe(history.drop(LINED_UP), flags_df, spec.keys, "left").fillna(
        {LINED_UP: True}
    )


def scd2_close_missing(
    history: DataFrame, snapshot_df: DataFrame, spec: HistorySpec, load_time: datetime
) -> DataFrame:
    """Soft-delete open versions whose key is not in the snapshot, closing them at the load time."""
    snapshot_df = _validate_snapshot(snapshot_df, spec)
    return _soft_delete(
        _join_snapshot_values(history, snapshot_df, spec), spec, load_time
    ).drop("_wanted")


def scd2_merge_snapshot(
    history: DataFrame,
    snapshot_df: DataFrame,
    spec: HistorySpec,
    load_time: datetime,
    source_name: str | None = None,
) -> DataFrame:
    """Merge a full snapshot of the source and return the full history.

    A new key is valid from ``validity.beginning``. A key that reappears, or whose tracked
    attributes differ from its open version, gets a new version starting at the load time. Missing
    keys are soft-deleted. Identical rows are deduplicated; null keys or conflicting rows for the
    same key raise ``InvalidSnapshotError``.
    """
    validity, keys = spec.validity, list(spec.keys)
    snapshot_df = _validate_snapshot(snapshot_df, spec)
    load_ts = validity.literal(load_time)
    joined_df = _soft_delete(
        _join_snapshot_values(history, snapshot_df, spec), spec, load_time
    )
    is_outdated = validity.is_open() & (col("_wanted") != _tracked(spec))
    stored_df = _update_where(
        joined_df,
        is_outdated,
        {validity.end: validity.end_before(load_ts), CHANGE: ENDED},
    )

    existing_keys_df = stored_df.groupBy(*keys).agg(
        bool_or(validity.is_open()).alias("_is_current")
    )
    new_rows_df = snapshot_df.join(existing_keys_df, keys, "left").filter(
        ~col("_is_current").eqNullSafe(True)
    )
    is_new_key = col("_is_current").isNull()
    start_time = when(is_new_key, validity.literal(validity.beginning)).otherwise(
        load_ts
    )
    added_df = new_rows_df.select(
        *spec.row_columns,
        start_time.alias(validity.start),
        validity.literal(validity.open_end).alias(validity.end),
        lit(False).alias(spec.deleted_flag),
        lit(source_name).cast("string").alias(spec.source),
        lit(ADDED).alias(CHANGE),
    )
    return union_all([stored_df.drop("_wanted"), added_df])


def scd2_from_snapshots(
    snapshots_df: DataFrame, spec: HistorySpec, snapshot_time_col: str = TAKEN_AT
) -> DataFrame:
    """Build an SCD2 history in one pass, equivalent to merging each snapshot in order.

    A version is a run of consecutive snapshots in which a key has the same tracked attributes. Keys
    are unique within a snapshot, so the row count per key is bounded by the number of snapshots.
    """
    validity = spec.validity
    window = SplitWindow(spec.keys, [snapshot_time_col])
    series_df = with_adjacent_snapshots(snapshots_df, snapshot_time_col).withColumn(
        "_tracked", _tracked(spec)
    )
    series_df = window.with_previous(
        series_df, "_before", [snapshot_time_col, "_tracked"]
    )
    series_df = window.with_next(series_df, "_after", [snapshot_time_col, "_tracked"])

    def is_run_boundary(adjacent_row_col: str, adjacent_time_col: str) -> Column:
        unchanged_row = struct(
            col(adjacent_time_col).alias(snapshot_time_col), "_tracked"
        )
        return ~col(adjacent_row_col).eqNullSafe(unchanged_row)

    is_run_start = is_run_boundary("_before", "previous_snapshot")
    is_run_end = is_run_boundary("_after", "next_snapshot")
    boundaries_df = series_df.filter(is_run_start | is_run_end).withColumn(
        "_left", ~col("_after")[snapshot_time_col].eqNullSafe(col("next_snapshot"))
    )
    run_end_cols = ["next_snapshot", "_left"]
    runs_df = window.with_next(boundaries_df, "_run_end", run_end_cols).filter(
        is_run_start
    )
    run_end = when(is_run_end, struct(*run_end_cols)).otherwise(col("_run_end"))
    detected_at = run_end["next_snapshot"]
    is_deleted = run_end["_left"]
    initial_start = validity.literal(validity.beginning)
    start_time = when(col("_before").isNull(), initial_start).otherwise(
        col(snapshot_time_col)
    )
    return runs_df.select(
        *spec.row_columns,
        start_time.alias(validity.start),
        when(is_deleted, detected_at)
        .otherwise(validity.end_before(detected_at))
        .alias(validity.end),
        is_deleted.alias(spec.deleted_flag),
        when(is_deleted, detected_at).alias(spec.deleted_at),
    )


def repair_history(
    history: DataFrame, spec: HistorySpec
) -> tuple[DataFrame, DataFrame]:
    """Return a history with unique, non-null keys and contiguous versions, plus the rejected rows.

    Rows are deduplicated by key and start time, preferring the latest end time, then deleted rows,
    then the greatest values. Duplicates are rejected with the ``reason`` ``duplicate_key``, and
    rows with a null key or start time with ``null_key``.
    """
    primary_key = [*spec.keys, spec.validity.start]
    priority_cols = [spec.validity.end, spec.deleted_flag, *spec.attributes]
    other_cols = [
        name for name in history.columns if name not in primary_key + priority_cols
    ]
    sort_key = struct(*priority_cols, *other_cols)
    keyed_df = history.filter(all_not_null(*primary_key))
    best_rows_df = materialize(
        keyed_df.groupBy(*primary_key).agg(
            F.max(sort_key).alias("_best"), count("*").alias("_rivals")
        )
    )

    deduplicated_df = best_rows_df.select(*primary_key, "_best.*").select(
        *history.columns
    )
    window = SplitWindow.fit(deduplicated_df, spec.keys, [spec.validity.start])

    conflicts_df = keyed_df.join(best_rows_df.filter(col("_rivals") > 1), primary_key)
    duplicate_counts_df = conflicts_df.groupBy(*history.columns).agg(
        (count("*") - F.max((sort_key == col("_best")).cast("int"))).alias("_copies")
    )
    duplicates_df = repeat_rows(duplicate_counts_df, col("_copies"), "_copy").select(
        *history.columns
    )
    null_keys_df = check_null_keys(history, primary_key)
    rejected_df = duplicates_df.withColumn("reason", lit("duplicate_key")).unionByName(
        null_keys_df.withColumn("reason", lit("null_key"))
    )
    return _recompute_end_times(deduplicated_df, spec, window), rejected_df


def _events_to_versions(
    events: DataFrame,
    spec: HistorySpec,
    load_time: datetime,
    source_name: str | None,
    end_time: Column,
) -> DataFrame:
    validity = spec.validity
    return events.select(
        *spec.row_columns,
        col(spec.changed_at).alias(validity.start),
        end_time.alias(validity.end),
        is_delete(spec).alias(spec.deleted_flag),
        when(is_delete(spec), validity.literal(load_time)).alias(spec.deleted_at),
        lit(source_name).cast("string").alias(spec.source),
        event_tiebreaker(spec).alias(EVENT),
    )


def _version_order(spec: HistorySpec, preserve_order: Column) -> list[Column | str]:
    """Return the sort columns that order versions by start time.

    Within the same second, versions matching ``preserve_order`` sort first, by stored end time.
    """
    return [
        spec.validity.start,
        when(~preserve_order, operation_rank(col(EVENT)[spec.operation])),
        when(preserve_order, col(spec.validity.end)),
        *spec.attributes,
        spec.deleted_flag,
        spec.deleted_at,
        spec.source,
        EVENT,
    ]


def _recompute_end_times(
    versions_df: DataFrame, spec: HistorySpec, window: SplitWindow
) -> DataFrame:
    """Derive each end time from the start of the key's next version. Null starts are skipped."""
    start_col = spec.validity.start
    sequenced_df = window.with_next(versions_df, "_next", [start_col])
    updates = {spec.validity.end: spec.validity.end_before(col("_next")[start_col])}
    return _update_where(sequenced_df, col(start_col).isNotNull(), updates).drop(
        "_next"
    )


def _tracked(spec: HistorySpec) -> Column:
    return struct(*spec.tracked_attributes)


def _update_where(df: DataFrame, condition: Column, updates: dict) -> DataFrame:
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


def _validate_snapshot(snapshot_df: DataFrame, spec: HistorySpec) -> DataFrame:
    """Deduplicate a snapshot by key, raising if any key is null or has conflicting rows."""
    values = struct(*spec.attributes)
    is_invalid = any_null(*spec.keys) | (F.min(values) != F.max(values))
    per_key_df = snapshot_df.groupBy(*spec.keys).agg(
        F.min(values).alias("_row"), is_invalid.alias("_is_bad")
    )
    deduplicated_df, metrics = materialize_with_metrics(
        per_key_df.select(*spec.keys, "_row.*", "_is_bad"),
        bad_key=F.min(when(col("_is_bad"), struct(*spec.keys).cast("string"))),
    )
    if metrics["bad_key"] is not None:
        raise InvalidSnapshotError(f"null or repeated key {metrics['bad_key']}")
    return deduplicated_df.drop("_is_bad")


def _join_snapshot_values(
    history: DataFrame, snapshot_df: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Join the snapshot's tracked attributes to each version as ``_wanted`` (null if unmatched)."""
    tracked_df = snapshot_df.select(*spec.keys, _tracked(spec).alias("_wanted"))
    return history.join(tracked_df, list(spec.keys), "left").withColumn(
        CHANGE, lit(KEPT)
    )


def _soft_delete(
    joined_df: DataFrame, spec: HistorySpec, load_time: datetime
) -> DataFrame:
    load_ts = spec.validity.literal(load_time)
    updates = {
        spec.validity.end: load_ts,
        spec.deleted_flag: True,
        spec.deleted_at: load_ts,
        CHANGE: ENDED,
    }
    return _update_where(
        joined_df, spec.validity.is_open() & col("_wanted").isNull(), updates
    )
