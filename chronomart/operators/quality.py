"""Data quality checks for history tables and change logs.

Each check returns its violations, so an empty result means it passed.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from chronomart.functions.ordering import any_null, all_not_null, nulls_last, sort_key
from chronomart.functions.times import timestamp_literal
from chronomart.operators.cdc import (
    DELETE,
    INSERT,
    operation_rank,
    filter_timestamped_events,
)
from chronomart.operators.copies import repeat_rows, repartition_by_keys
from chronomart.operators.joins import union_all
from chronomart.operators.lookups import find_rows_without_version
from chronomart.operators.split_window import SLICE_COLUMNS, SplitWindow
from chronomart.operators.temporal import as_of
from chronomart.spec import CLOSED, HALF_OPEN, HistorySpec, Validity

FINDINGS = ("null_keys", "duplicate_keys", "continuity_errors")


def check_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with a null in any key column."""
    return df.filter(any_null(*keys))


def check_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and number of ``distinct_rows``."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts = row_counts.groupBy(*keys).agg(
        F.sum("_copies").alias("row_count"), count("*").alias("distinct_rows")
    )
    return key_counts.filter(col("row_count") > 1)


def check_open_versions(
    history: DataFrame, keys: Sequence[str], validity: Validity = CLOSED
) -> DataFrame:
    """Return keys that do not have exactly one open version.

    These keys would be missing or duplicated in current-state reports.
    """
    counts = history.groupBy(*keys).agg(
        count_if(validity.is_open()).alias("open_versions"),
        count("*").alias("version_count"),
        F.max(validity.start).alias("last_start"),
    )
    return counts.filter(all_not_null(*keys) & (col("open_versions") != 1))


def check_continuity(
    history: DataFrame, keys: Sequence[str], validity: Validity = CLOSED
) -> DataFrame:
    """Return versions that have a gap or overlap with the next version.

    ``offset`` is ``next_start`` minus its expected value, in ticks, and ``problem`` is ``gap`` or
    ``overlap``. A key's last version always passes, as does one with a null end or next start.
    """
    problem = when(col("offset") > 0, "gap").otherwise("overlap")
    violations = _with_next_start_offset(history, keys, validity).filter(
        col("offset") != 0
    )
    return violations.drop("_repeats").withColumn("problem", problem)


def check_coverage(
    history: DataFrame,
    keys: Sequence[str],
    version_ids: Sequence[str] = (),
    validity: Validity = HALF_OPEN,
) -> DataFrame:
    """Return versions that cause a gap or overlap in a key's coverage of the full time range.

    A version must end at ``next_start`` (ordering by start) and begin at ``previous_end`` (ordering
    by end). Where there is no adjacent version, the bounds of the time range are used. Versions
    that span the full range are exempt, and comparisons with null are not violations.
    """
    start = col(validity.start)
    end = col(validity.end)
    step = int(validity.end_inclusive)
    beginning = validity.literal(validity.beginning)
    open_end = validity.literal(validity.open_end)

    def add_ticks(time_col: Column, ticks: int) -> Column:
        return validity.from_ticks(validity.to_ticks(time_col) + ticks)

    def has_gap_or_overlap(next_start: Column, previous_end: Column) -> Column:
        return (add_ticks(end, step) != next_start) | (
            add_ticks(start, -step) != previous_end
        )

    def get_adjacent_bound(name: str, bound: str, default: Column) -> Column:
        return when(col(name).isNull(), default).otherwise(col(name)[bound])

    version_cols = [*version_ids, validity.start, validity.end]
    by_start = SplitWindow.fit(history, keys, nulls_last(start, end, *version_ids))
    versions = by_start.group(history, *version_cols).agg(count("*").alias("_times"))
    versions = by_start.with_next(versions, "_next", [validity.start]).drop(
        *SLICE_COLUMNS
    )
    by_end = SplitWindow.fit(history, keys, nulls_last(end, start, *version_ids))
    versions = by_end.with_previous(versions, "_previous", [validity.end])
    lead_start = get_adjacent_bound("_next", validity.start, add_ticks(open_end, step))
    lag_end = get_adjacent_bound("_previous", validity.end, add_ticks(beginning, -step))

    # Duplicates of a version are adjacent and have the same relative order in both windows.
    copy_number = col("_copy")
    copy_count = col("_times")
    bounded_versions = versions.filter((start != beginning) | (end != open_end))
    candidates = bounded_versions.filter(
        (copy_count > 1) | has_gap_or_overlap(lead_start, lag_end)
    )
    expanded = repeat_rows(candidates, copy_count, "_copy").select(
        *keys,
        *version_cols,
        when(copy_number == copy_count, lead_start)
        .otherwise(start)
        .alias("next_start"),
        when(copy_number == 1, lag_end).otherwise(end).alias("previous_end"),
    )
    return expanded.filter(has_gap_or_overlap(col("next_start"), col("previous_end")))


def quality_report(
    histories: Mapping[str, DataFrame],
    keys: Sequence[str],
    log_time: datetime,
    validity: Validity = CLOSED,
) -> DataFrame:
    """Return one row of ``count_findings`` results per named history."""
    return union_all(
        count_findings(history, keys, validity).select(
            lit(name).alias("history_name"),
            timestamp_literal(log_time).alias("log_dttm"),
            *FINDINGS,
        )
        for name, history in histories.items()
    )


def count_findings(
    history: DataFrame, keys: Sequence[str], validity: Validity = CLOSED
) -> DataFrame:
    """Return a single row with the violation count for each check in ``FINDINGS``.

    The counts are rows with a null key, duplicated (key, start) pairs, and continuity errors. All
    three are computed from a single window over the history.
    """
    totals = _with_next_start_offset(history, keys, validity).agg(
        count_if(any_null(*keys)),
        count_distinct(when(col("_repeats"), struct(*keys, validity.start))),
        count_if(col("offset") != 0),
    )
    return totals.toDF(*FINDINGS)


def check_foreign_key(
    history: DataFrame, lookup: DataFrame, column: str, validity: Validity = CLOSED
) -> DataFrame:
    """Return foreign key values that are not valid in ``lookup`` when a referencing version starts.

    ``problem`` is ``unknown`` if the value never appears in ``lookup``, and ``not_valid_then``
    otherwise. Each row includes the count of violating versions and their first and last start.
    """
    references = history.filter(all_not_null(column, validity.start))
    violations = (
        find_rows_without_version(
            references, lookup, [column], validity.start, validity
        )
        .groupBy(column)
        .agg(
            count("*").alias("version_count"),
            F.min(validity.start).alias("first_dttm"),
            F.max(validity.start).alias("last_dttm"),
        )
    )
    known_keys = lookup.select(
        column, lit("not_valid_then").alias("problem")
    ).distinct()
    return violations.join(known_keys, column, "left").fillna({"problem": "unknown"})


def check_log_sequence(
    log: DataFrame, history: DataFrame, spec: HistorySpec
) -> DataFrame:
    """Return events that are invalid after their ``previous_operation``.

    These indicate lost events or reused keys. ``problem`` is ``insert_on_live``,
    ``change_after_delete``, or ``no_insert`` for a key that neither starts with an insert nor
    exists in the history.
    """
    keys = list(spec.keys)
    events = filter_timestamped_events(log, spec).filter(all_not_null(*keys))
    order_by = [
        spec.changed_at,
        operation_rank(spec.operation),
        *spec.attributes,
        spec.created_at,
    ]
    window = SplitWindow.fit(events, keys, order_by)
    previous_op = col("_previous")[spec.operation]
    is_insert = col(spec.operation) == INSERT
    problem = (
        when(is_insert & (previous_op != DELETE), "insert_on_live")
        .when(~is_insert & (previous_op == DELETE), "change_after_delete")
        .when(~is_insert & previous_op.isNull(), "no_insert")
    )
    candidates = (
        window.with_previous(window.distinct(events), "_previous", [spec.operation])
        .select(
            *spec.log_columns,
            previous_op.alias("previous_operation"),
            problem.alias("problem"),
        )
        .filter(all_not_null("problem"))
    )
    # Only no_insert events should match a history key. One key can have any number of the other
    # events, so salt those to distribute them across the join's tasks.
    salt = when(col("problem") != "no_insert", F.hash(*spec.log_columns))
    candidates = candidates.withColumn("_sought", sort_key(*keys, salt))
    known_keys = history.select(*keys).distinct()
    known_keys = known_keys.select(
        sort_key(*keys, lit(None).cast("int")).alias("_known")
    )
    row_count = max(window.rows, history.count())
    joined = repartition_by_keys(candidates, ["_sought"], row_count).join(
        repartition_by_keys(known_keys, ["_known"], row_count),
        col("_sought") == col("_known"),
        "left",
    )
    return joined.filter(col("_known").isNull()).drop("_sought", "_known")


def check_against_source(
    history: DataFrame, snapshot: DataFrame, spec: HistorySpec, snapshot_time: datetime
) -> DataFrame:
    """Reconcile the history's active versions with a source snapshot and return mismatched keys.

    ``problem`` is ``missing_in_history``, ``missing_in_source``, ``several_versions`` or
    ``values_differ``. The ``source`` and ``history`` structs hold each side's attributes;
    ``history`` is only set if ``live_versions`` is 1.
    """
    keys = list(spec.keys)
    active = as_of(history, snapshot_time, spec.validity).filter(
        ~col(spec.deleted_flag) & all_not_null(*keys)
    )
    history_state = active.groupBy(*keys).agg(
        count("*").alias("live_versions"),
        F.max(struct(*spec.attributes)).alias("history"),
    )
    source_state = snapshot.select(*keys, struct(*spec.attributes).alias("source"))
    version_count = coalesce("live_versions", lit(0))
    problem = (
        when(version_count == 0, "missing_in_history")
        .when(col("source").isNull(), "missing_in_source")
        .when(version_count > 1, "several_versions")
        .when(col("source") != col("history"), "values_differ")
    )
    compared = source_state.join(history_state, keys, "full").select(
        *keys,
        problem.alias("problem"),
        "source",
        when(version_count == 1, col("history")).alias("history"),
        version_count.alias("live_versions"),
    )
    return compared.filter(all_not_null("problem"))


def _with_next_start_offset(
    history: DataFrame, keys: Sequence[str], validity: Validity
) -> DataFrame:
    """Return each version's keys and bounds, with ``next_start`` and its ``offset``.

    Where applicable, ``offset`` is ``next_start`` minus its expected value, in ticks. ``_repeats``
    is true if the next version has the same start.
    """
    bounds = history.select(*keys, validity.start, validity.end)
    window = SplitWindow.fit(bounds, keys, nulls_last(validity.start, validity.end))
    next_start = col("_next")[validity.start]
    offset = validity.to_ticks(next_start) - validity.tick_after()
    return window.with_next(window.deal(bounds), "_next", [validity.start]).select(
        *bounds.columns,
        next_start.alias("next_start"),
        when(next_start != validity.literal(validity.open_end), offset).alias("offset"),
        (all_not_null("_next") & next_start.eqNullSafe(col(validity.start))).alias(
            "_repeats"
        ),
    )
