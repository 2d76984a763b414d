"""Interval join on equal keys and overlapping validity periods.

Most keys have only a few versions, so their best plan is an equi-join with the overlap as its
residual condition. For a skewed key, that plan would compare every pair of versions in one task.
Skewed keys are instead joined on a grid of time bins, which distributes them across the cluster
and keeps the cost proportional to the number of input rows plus matches.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    log2,
    sequence,
)

from chronomart import limits
from chronomart.functions.ordering import all_not_null
from chronomart.operators.joins import join_null_safe, union_all
from chronomart.operators.reach import Reach
from chronomart.operators.slices import find_hot_key_slices
from chronomart.sources.scratch import materialize
from chronomart.spec import CLOSED, Validity

Bounds = Literal["sql", "closed"]
JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# The bins at each grid level are 2**6 times as wide as those at the level below.
BITS_PER_LEVEL = 6

# Expected number of sampled rows for a key at the skew threshold. Sets the sampling fraction.
SAMPLED_ROWS = 30


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: JoinType = "inner",
    bounds: Bounds = "sql",
    *,
    left_validity: Validity = CLOSED,
    right_validity: Validity = CLOSED,
    prefix: str = "right_",
    right_is_dictionary: bool = False,
    may_be_crowded: bool = True,
) -> DataFrame:
    """Join rows that have the same non-null key and overlapping validity periods.

    With ``bounds="closed"``, versions overlap if they share a tick. With ``bounds="sql"``, they
    follow SQL's ``OVERLAPS``: they start together or each starts before the other ends, so a
    version that ends in the same second another starts does not match it. Intervals with null or
    reversed bounds never match.

    ``prefix`` is added to the bounds of ``right`` and to its non-key columns also in ``left``.

    Set ``right_is_dictionary`` for a lookup table, where many left rows per key are expected.
    Unless a key also has many versions, Spark handles that skew by broadcasting the lookup table if
    it is small and splitting skewed partitions otherwise. Pass ``may_be_crowded=False`` to skip
    skew detection if the keys from ``find_skewed_keys`` have already been filtered out.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    cols_to_prefix = {*left.columns, right_validity.start, right_validity.end} - set(on)
    right = right.toDF(
        *(prefix + name if name in cols_to_prefix else name for name in right.columns)
    )
    right_validity = right_validity.prefixed(prefix)
    right = right.filter(all_not_null(*on) & right_validity.is_proper())
    overlap = overlap_condition(left_validity, right_validity, bounds)

    def join_by_key(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        if right_is_dictionary:
            return join_null_safe(left_df, right_df, on, how, overlap)
        key_aliases = {name: f"_partner_{name}" for name in on}
        key_conditions = [col(name) == col(key_aliases[name]) for name in on]
        right_df = right_df.withColumnsRenamed(key_aliases).hint("merge")
        return left_df.join(right_df, [*key_conditions, overlap], how).drop(
            *key_aliases.values()
        )

    skewed_keys = (
        find_skewed_keys(left, right, on, right_is_dictionary)
        if may_be_crowded
        else None
    )
    if skewed_keys is None:
        return join_by_key(left, right)

    non_skewed = join_by_key(skewed_keys.outside(left), skewed_keys.outside(right))
    skewed_left = materialize(skewed_keys.inside(left))
    skewed_right = materialize(skewed_keys.inside(right))
    valid_left = skewed_left.filter(all_not_null(*on) & left_validity.is_proper())
    pairs = _join_overlapping_intervals(
        valid_left, left_validity, skewed_right, right_validity, on
    ).filter(overlap)
    if how == "inner":
        return union_all([non_skewed, pairs])

    def filter_by_matches(matches: DataFrame, join_type: JoinType) -> DataFrame:
        join_keys = [*on, *dict.fromkeys((left_validity.start, left_validity.end))]
        return join_null_safe(
            skewed_left, matches.select(*join_keys).distinct(), join_keys, join_type
        )

    if how != "left":
        return union_all([non_skewed, filter_by_matches(pairs, how)])
    pairs = materialize(pairs)
    unmatched = filter_by_matches(pairs, "left_anti")
    # Materialize the unmatched rows: if their null columns stayed literals, a later join on those
    # columns would become a nested loop join.
    return union_all(
        [non_skewed, pairs, materialize(union_all([pairs.limit(0), unmatched]))]
    )


def overlap_condition(left: Validity, right: Validity, bounds: Bounds) -> Column:
    """Build the overlap predicate used by ``overlap_join``."""
    if bounds not in ("sql", "closed"):
        raise ValueError(f"bounds must be 'sql' or 'closed', not {bounds!r}")
    if left.in_days != right.in_days:
        raise ValueError("both sides must be bounded by dates, or both by timestamps")
    left_start = col(left.start)
    right_start = col(right.start)
    both_valid = left.is_proper() & right.is_proper()
    if bounds == "closed":
        return both_valid & left.reaches(right_start) & right.reaches(left_start)
    left = replace(left, end_inclusive=False)
    right = replace(right, end_inclusive=False)
    intersects = left.reaches(right_start) & right.reaches(left_start)
    return both_valid & ((left_start == right_start) | intersects)


def find_skewed_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    right_is_dictionary: bool = False,
) -> Reach | None:
    """Find keys with many rows on both sides, or too many for one task on either side.

    Counts are estimated from a sample, since they affect only the join plan and not the result.
    Return None if no keys are skewed.
    """
    max_versions = limits.HOT_KEY_VERSIONS.of(right.sparkSession)
    max_rows = limits.HOT_KEY_ROWS.of(right.sparkSession)
    fraction = min(SAMPLED_ROWS / max(min(max_versions, max_rows), 1), 1.0)
    left_count = col("_lefts")
    right_count = col("_rights")

    def estimate_counts(df: DataFrame) -> DataFrame:
        is_left = col("_is_left")
        groups = df.sample(fraction, seed=0).groupBy(*on)
        return groups.agg(
            (count_if(is_left) / fraction).alias("_lefts"),
            (count_if(~is_left) / fraction).alias("_rights"),
        )

    right_keys = right.select(*on, lit(False).alias("_is_left"))
    is_skewed = (least(left_count, right_count) > max_versions) | (
        right_count > max_rows
    )
    if not right_is_dictionary:
        is_skewed |= left_count > max_rows
    elif (
        estimate_counts(right_keys)
        .filter(right_count > min(max_versions, max_rows))
        .isEmpty()
    ):
        return None
    all_keys = right_keys.union(left.select(*on, lit(True)))
    skewed_keys = Reach.of(estimate_counts(all_keys).filter(is_skewed), on)
    return skewed_keys if skewed_keys.size else None


def _join_overlapping_intervals(
    left: DataFrame,
    left_validity: Validity,
    right: DataFrame,
    right_validity: Validity,
    on: Sequence[str],
) -> DataFrame:
    """Join overlapping intervals, producing each pair once.

    Two intervals overlap if and only if the later start falls within the other interval.
    """
    left_later = _join_on_start_in_interval(
        left, left_validity, right, right_validity, on
    )
    right_later = _join_on_start_in_interval(
        right, right_validity, left, left_validity, on
    )
    is_strictly_later = col(right_validity.start) > col(left_validity.start)
    return left_later.unionByName(right_later.filter(is_strictly_later))


def _join_on_start_in_interval(
    points: DataFrame,
    point_validity: Validity,
    spans: DataFrame,
    span_validity: Validity,
    on: Sequence[str],
) -> DataFrame:
    """Join each row of ``points`` to the spans with the same key that contain its start.

    Each span is assigned to the finest grid level whose bins are at least as wide as the span, so
    it overlaps at most two bins. Each point probes its own bin at every level in use, and is only
    compared with nearby spans that are not much shorter than the bin. Hot keys are also sliced, so
    that the points within one long span are not all processed by one task.
    """
    columns = list(dict.fromkeys([*points.columns, *spans.columns]))
    tick = point_validity.first_tick()
    first = span_validity.first_tick()
    last = span_validity.tick_after() - 1

    def get_bin_index(position: Column) -> Column:
        return call_function("shiftright", position, col("_level"))

    level = ceil(log2(last - first + 1) / BITS_PER_LEVEL) * BITS_PER_LEVEL
    spans = spans.withColumn("_level", level.cast("int"))
    levels = spans.groupBy(*on, "_level").agg(
        F.min(first).alias("_lo"), F.max(last).alias("_hi")
    )

    join_keys = [*on, "_level", "_cell"]
    slices = find_hot_key_slices(points, on, tick)
    if slices is not None:
        points = slices.locate(points, _slice=tick)
        spans = slices.locate(spans, _first_slice=first, _last_slice=last)
        spans = spans.withColumn(
            "_slice", explode(sequence("_first_slice", "_last_slice"))
        )
        join_keys.append("_slice")

    probes = points.join(materialize(levels), list(on)).withColumn(
        "_cell", get_bin_index(tick)
    )
    probes = probes.filter(tick.between(col("_lo"), col("_hi")))
    binned = spans.withColumn(
        "_cell", explode(sequence(get_bin_index(first), get_bin_index(last)))
    )
    # Force a sort-merge join: the optimizer cannot estimate the size of the exploded spans and
    # might broadcast them.
    candidates = probes.join(binned.hint("merge"), join_keys)
    return candidates.filter(span_validity.contains(col(point_validity.start))).select(
        *columns
    )
