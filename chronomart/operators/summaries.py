"""Reusable aggregations for reports.

``first_last_aggs``, ``state_metric_aggs`` and ``group_profile_aggs`` return lists of aggregates, so
a report can combine several in one ``groupBy(...).agg(...)`` with a single shuffle. Everything here
is pre-aggregated before the shuffle; no group is ever sorted in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    grouping,
    isnotnull,
    lit,
    min_by,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from chronomart.functions.ordering import all_not_null, nulls_last, sort_key
from chronomart.functions.ratios import complement, rounded_mean, rounded_ratio
from chronomart.operators.joins import join_null_safe
from chronomart.operators.split_window import SplitWindow
from chronomart.spec import CLOSED, Validity


def first_last_aggs(
    order: Sequence[Column | str], columns: Sequence[str]
) -> list[Column]:
    """Build ``first_<column>`` and ``last_<column>`` aggregates, ordering rows by ``order``."""
    row = struct(sort_key(*order).alias("_order"), *columns)
    endpoints = {"first": F.min(row), "last": F.max(row)}
    return [
        endpoints[prefix][name].alias(f"{prefix}_{name}")
        for name in columns
        for prefix in endpoints
    ]


def state_metric_aggs(
    state_col: str,
    states: Mapping[str, object],
    deleted_flag: str = "deleted_flg",
    validity: Validity = CLOSED,
) -> list[Column]:
    """Build aggregates for version counts per state and version durations.

    ``<name>_num`` counts each named state and ``deleted_num`` the deleted versions; they are null
    in a group with no versions. ``avg_seconds`` and ``max_seconds`` describe the closed versions,
    and ``span_seconds`` runs from the first start to the last closed end.
    """
    start = unix_seconds(validity.start)
    closed_end = when(~validity.is_open(), unix_seconds(validity.end))
    flags = {name: col(state_col) == value for name, value in states.items()}
    flags["deleted"] = col(deleted_flag)
    return [
        *(
            F.sum(flag.cast("long")).alias(f"{name}_num")
            for name, flag in flags.items()
        ),
        rounded_mean(closed_end - start).alias("avg_seconds"),
        F.max(closed_end - start).alias("max_seconds"),
        (F.max(closed_end) - F.min(start)).alias("span_seconds"),
    ]


def group_profile_aggs(
    member: str,
    flag: str,
    measure: str,
    share_of: str | None = None,
    weight: str | None = None,
    once: str | None = None,
) -> list[Column]:
    """Build aggregates that profile a group. ``weight`` holds row counts for pre-aggregated input.

    ``members`` counts the distinct members and ``member_rows`` their rows. ``flag_share`` is the
    number of rows with the flag set divided by the number where ``share_of`` (by default the flag)
    is non-null, and ``other_share`` is its complement; both are null if the flag is always null.
    ``lowest``, ``highest`` and ``mean`` summarise the measure.

    ``once`` names a boolean column that is true on exactly one row per member in a group. It allows
    members to be counted without the shuffle that a distinct count needs.
    """
    row_weight = col(weight) if weight else lit(1)

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, row_weight).otherwise(0))

    share = rounded_ratio(
        count_where(col(flag)), count_where(isnotnull(share_of or flag))
    )
    share = when(count(flag) > 0, share)
    member_count = (
        count(when(col(once), col(member))) if once else count_distinct(member)
    )
    return [
        member_count.alias("members"),
        count_where(isnotnull(member)).alias("member_rows"),
        share.alias("flag_share"),
        complement(share).alias("other_share"),
        F.min(measure).alias("lowest"),
        F.max(measure).alias("highest"),
        try_divide(
            F.sum(row_weight * col(measure)), count_where(isnotnull(measure))
        ).alias("mean"),
    ]


@dataclass(frozen=True)
class ModeSpec:
    """Specification for computing the mode (most frequent value) of ``column``.

    Ties are resolved by the smallest ``tie_break``, then the smallest value, nulls last. Null can
    be the mode unless ``skip_null`` is set. ``shown`` returns another column of the selected row
    instead, such as a name for an id.
    """

    column: str
    tie_break: Column | str
    skip_null: bool = False
    shown: str | None = None


def group_modes(
    df: DataFrame,
    keys: Sequence[str],
    modes: Mapping[str, ModeSpec],
    weight: str | None = None,
) -> DataFrame:
    """Compute the named modes per group in one pass. ``weight`` holds pre-aggregated row counts."""
    columns = list(dict.fromkeys(mode.column for mode in modes.values()))
    candidates_df = df.withColumns(
        {
            f"_row_{name}": sort_key(
                *nulls_last(mode.tie_break, mode.shown or mode.column)
            )
            for name, mode in modes.items()
        }
    )
    counts_df = candidates_df.groupingSets(
        [[*keys, column] for column in columns], *keys, *columns
    ).agg(
        (F.sum(weight) if weight else count("*")).alias("_votes"),
        *((grouping(column) == 0).alias(f"_for_{column}") for column in columns),
        *(F.min(f"_row_{name}").alias(f"_row_{name}") for name in modes),
    )

    def select_mode(name: str, mode: ModeSpec) -> Column:
        row = col(f"_row_{name}")
        rank = sort_key(-col("_votes"), row["_0"], row["_1"], *nulls_last(mode.column))
        is_eligible = col(f"_for_{mode.column}")
        if mode.skip_null:
            is_eligible &= col(mode.column).isNotNull()
        return min_by(row["_3"], when(is_eligible, rank)).alias(name)

    return counts_df.groupBy(*keys).agg(
        *(select_mode(name, mode) for name, mode in modes.items())
    )


def group_mode(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    tie_break: Column | str,
    skip_null: bool = False,
) -> DataFrame:
    """Return a column's most frequent value per group as ``mode``. See ``ModeSpec`` for ties."""
    return group_modes(df, keys, {"mode": ModeSpec(column, tie_break, skip_null)})


def group_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the exact ``median`` of non-null values per group (the lower one for even counts).

    Uses a cumulative histogram, as Spark's exact percentiles collect a group's values in one task.
    """
    values_df = df.select(*keys, column).filter(all_not_null(column))
    window = SplitWindow.fit(values_df, keys, [column])
    histogram_df = window.group(values_df, column).agg(count("*").alias("_rows"))
    totals_df = values_df.groupBy(*keys).agg(count("*").alias("_total"))
    ranked_df = window.with_running(histogram_df, sums={"_rank": col("_rows")})
    upper_half_df = join_null_safe(ranked_df, totals_df, keys).filter(
        2 * col("_rank") >= col("_total")
    )
    return upper_half_df.groupBy(*keys).agg(F.min(column).alias("median"))
