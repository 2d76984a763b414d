"""Point-in-time queries and temporal joins on history tables."""

from collections.abc import Sequence
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    struct,
    unix_date,
    when,
)

from chronomart.functions.ordering import all_not_null
from chronomart.functions.times import inclusive_range, utc
from chronomart.operators.copies import repartition_evenly, repartition_by_keys
from chronomart.operators.joins import join_null_safe, union_all
from chronomart.operators.overlap import Bounds, find_skewed_keys, overlap_join
from chronomart.operators.split_window import SplitWindow
from chronomart.spec import CLOSED, Validity

TimestampLike = datetime | date | str

AS_OF = "as_of_dttm"


def as_of(
    history: DataFrame, timestamp: TimestampLike, validity: Validity = CLOSED
) -> DataFrame:
    """Return the versions valid at ``timestamp``, including deleted ones."""
    return history.filter(validity.contains(validity.literal(timestamp)))


def point_in_time_join(
    base: DataFrame,
    others: Sequence[tuple[DataFrame, Sequence[str]]],
    timestamps: Sequence[TimestampLike],
    how: Literal["inner", "left"] = "left",
    validity: Validity = CLOSED,
) -> DataFrame:
    """Join history tables as of each timestamp, recorded in the ``as_of_dttm`` column.

    Each item in ``others`` is a history table and the keys that join it to the result so far. Only
    the validity bounds of ``base`` are kept.
    """
    literals = [
        validity.literal(timestamp) for timestamp in sorted(set(map(utc, timestamps)))
    ]
    if not literals:
        raise ValueError("at least one moment is needed")

    def build_snapshots(history: DataFrame) -> DataFrame:
        in_range = (col(validity.start) <= literals[-1]) & validity.reaches(literals[0])
        valid_times = F.filter(
            array(*literals), lambda timestamp: validity.contains(timestamp)
        )
        return history.filter(in_range).withColumn(AS_OF, explode(valid_times))

    joined_df = build_snapshots(base)
    for history, on in others:
        right_df = build_snapshots(history.filter(all_not_null(*on))).drop(
            validity.start, validity.end
        )
        joined_df = join_null_safe(joined_df, right_df, [AS_OF, *on], how)
    return joined_df


def temporal_intersect(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left"] = "left",
    bounds: Bounds = "closed",
    validity: Validity = CLOSED,
) -> DataFrame:
    """Join overlapping versions of two history tables and clip each pair to its intersection.

    In a left join, unmatched left versions keep their original bounds.
    """
    joined_df = overlap_join(
        left, right, on, how, bounds, left_validity=validity, right_validity=validity
    )
    return clip_to_intersection(joined_df, validity, validity.prefixed("right_"))


def clip_to_intersection(
    joined_df: DataFrame, left: Validity, right: Validity
) -> DataFrame:
    """Clip the left bounds to their intersection with the right bounds, then drop the latter."""
    start = greatest(left.start, right.start)
    end = least(left.end, right.end)
    return joined_df.withColumns({left.start: start, left.end: end}).drop(
        right.start, right.end
    )


def asof_join(
    probes: DataFrame,
    changes: DataFrame,
    on: Sequence[str],
    time: str,
    name: str,
    drop_repeats: bool = False,
) -> DataFrame:
    """Add a struct to each probe row with its key's latest change at or before its ``time``.

    The struct holds the change's time followed by its other columns; ties on time resolve to the
    greatest struct. Changes with a null key or time are ignored. Both sides are unioned and sorted
    once, so no candidate pairs are generated. ``drop_repeats`` deduplicates the probe rows, which
    is cheaper than preserving duplicates.
    """
    if not drop_repeats:
        matches_df = asof_join(
            probes.select(*on, time), changes, on, time, name, drop_repeats=True
        )
        return probes.join(matches_df, [*on, time], "left").select(
            *probes.columns, name
        )

    value_cols = [column for column in changes.columns if column not in (*on, time)]
    change = struct(time, *value_cols).alias("_change")
    combined_df = union_all(
        [probes, changes.filter(all_not_null(*on, time)).select(*on, time, change)]
    )
    is_probe = col("_change").isNull()
    # The other columns break ties, so a hot key can be split even within a single timestamp.
    window = SplitWindow.fit(
        combined_df, on, [time, is_probe, *combined_df.drop(*on, time).columns]
    )
    filled_df = window.with_running(
        window.distinct(combined_df), maxima={name: col("_change")}
    )
    return filled_df.filter(is_probe).select(*probes.columns, name)


def expand_to_days(
    history: DataFrame,
    through: date,
    since: date | None = None,
    carry_by: Sequence[str] | None = None,
    validity: Validity = CLOSED,
) -> DataFrame:
    """Explode each version into one row per UTC ``day`` it overlaps, from ``since`` to ``through``.

    ``day_start`` and ``day_end`` are the version's bounds if they fall on the day. ``carried_in``
    and ``carried_out`` indicate whether it started on an earlier day or ends on a later one; with
    ``carry_by``, whether any version of the same key that overlaps the day does. A version with no
    day in the range is kept as one row with nulls in all these columns.

    Days are generated in the last step, so the exploded rows are never shuffled. With ``carry_by``,
    rows of non-skewed keys are sorted by key within each partition.
    """
    is_valid = validity.is_proper()
    first_day = col("_first_day")
    last_day = col("_last_day")
    day = col("day")
    dated_df = history.withColumns(
        {
            "_first_day": when(is_valid, validity.first_day()),
            "_last_day": when(is_valid, validity.last_day()),
        }
    )
    carried_in = day > first_day
    carried_out = day < last_day
    if carry_by:
        dated_df = _repartition_with_carry_over(dated_df, carry_by)
        carried_in = carried_in | col("_follows")
        carried_out = carried_out | col("_precedes")
    else:
        dated_df = repartition_evenly(dated_df)

    range_start = first_day if since is None else greatest(first_day, lit(since))
    days = when(is_valid, inclusive_range(range_start, least(last_day, lit(through))))
    return dated_df.withColumn("day", explode_outer(days)).select(
        *history.columns,
        "day",
        when(day == first_day, col(validity.start)).alias("day_start"),
        when(day == last_day, col(validity.end)).alias("day_end"),
        when(day.isNotNull(), carried_in).alias("carried_in"),
        when(day.isNotNull(), carried_out).alias("carried_out"),
    )


def _repartition_with_carry_over(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition versions by key, sharing one shuffle with ``_with_carry_over_flags``.

    A skewed key would cause a straggler task. Its flags are computed over its distinct spans
    instead (at most one per pair of calendar days), and its versions are repartitioned evenly.
    """
    skewed_keys = find_skewed_keys(df, df, keys)
    non_skewed_df = skewed_keys.outside(df) if skewed_keys else df
    parts = [
        _with_carry_over_flags(
            repartition_by_keys(non_skewed_df, keys, df.count()), keys
        )
    ]
    if skewed_keys:
        skewed_df = skewed_keys.inside(df)
        span_cols = [*keys, "_first_day", "_last_day"]
        flags_df = _with_carry_over_flags(skewed_df.select(*span_cols).distinct(), keys)
        parts.append(
            repartition_evenly(join_null_safe(skewed_df, flags_df, span_cols, "left"))
        )
    return union_all(parts)


def _with_carry_over_flags(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag whether another span of the key extends into a span's first day or beyond its last."""
    preceding_window = Window.partitionBy(*keys).rangeBetween(
        Window.unboundedPreceding, -1
    )
    earlier_start_window = preceding_window.orderBy(unix_date("_first_day"))
    later_end_window = preceding_window.orderBy(-unix_date("_last_day"))
    follows = F.max("_last_day").over(earlier_start_window) >= col("_first_day")
    precedes = F.min("_first_day").over(later_end_window) <= col("_last_day")
    return spans.withColumns(
        {"_follows": follows.eqNullSafe(True), "_precedes": precedes.eqNullSafe(True)}
    )
