"""Union, difference and aggregation of time spans using a sweep line.

Each span produces two boundary events, one at its start and one just after its last tick. Events
are summed per key and tick, and a running sum gives the active total at each tick. The cost is
linear in the number of spans, regardless of their length or overlap. Spans with null or reversed
bounds are ignored.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    inline,
    least,
    lit,
    struct,
    when,
)

from chronomart.functions.ordering import all_not_null
from chronomart.functions.times import inclusive_range
from chronomart.operators.split_window import SplitWindow
from chronomart.spec import CLOSED, HALF_OPEN, Validity

DAY_VALIDITY = Validity(
    "first_day", "last_day", True, HALF_OPEN.beginning, HALF_OPEN.open_end
)

# Any two timestamps are less than 2**45 seconds apart.
TICK_BITS = 45


def clip_spans(
    df: DataFrame, through: datetime | date, validity: Validity = CLOSED
) -> DataFrame:
    """Truncate spans at ``through`` (inclusive), dropping those that start after it."""
    cutoff = validity.literal(through)
    max_end = validity.end_before(validity.from_ticks(validity.to_ticks(cutoff) + 1))
    started_df = df.filter(validity.is_proper() & (col(validity.start) <= cutoff))
    return started_df.withColumn(validity.end, least(validity.end, max_end))


def with_day_bounds(
    df: DataFrame, through: date, validity: Validity = CLOSED
) -> DataFrame:
    """Add each version's UTC date range as ``DAY_VALIDITY`` bounds, clipped to ``through``."""
    day_bounds = {
        DAY_VALIDITY.start: validity.first_day(),
        DAY_VALIDITY.end: validity.last_day(),
    }
    return clip_spans(
        df.filter(validity.is_proper()).withColumns(day_bounds), through, DAY_VALIDITY
    )


def merge_spans(
    df: DataFrame, keys: Sequence[str], validity: Validity = CLOSED
) -> DataFrame:
    """Merge overlapping or adjacent spans per key, counting the inputs in ``version_count``."""
    return _stretches(df, keys, {"depth": lit(1)}, lambda depth: depth > 0, validity)


def subtract_spans(
    left: DataFrame, right: DataFrame, keys: Sequence[str], validity: Validity = CLOSED
) -> DataFrame:
    """Return the maximal intervals per key that are covered by ``left`` but not by ``right``."""
    columns = [*keys, validity.start, validity.end]
    combined_df = left.select(*columns, lit(1).alias("_is_left")).unionByName(
        right.select(*columns, lit(0).alias("_is_left"))
    )
    depths = {"kept": col("_is_left"), "taken": 1 - col("_is_left")}
    diff_df = _stretches(
        combined_df, keys, depths, lambda lhs, rhs: (lhs > 0) & (rhs == 0), validity
    )
    return diff_df.select(*columns)


def overlap_periods(
    df: DataFrame, keys: Sequence[str], validity: Validity = CLOSED
) -> DataFrame:
    """Split each key's covered time at every boundary, counting the active spans in ``depth``."""
    totals_df, window = _sweep_running_totals(df, keys, {"depth": lit(1)}, validity)
    covered_df = window.with_next(totals_df, "_over", ["_tick"]).filter(
        col("depth") > 0
    )
    return covered_df.select(
        *keys, *validity.bounds(col("_tick"), col("_over._tick")), "depth"
    )


def split_into_dyadic_intervals(
    df: DataFrame, validity: Validity = CLOSED
) -> DataFrame:
    """Split each span into a few blocks whose length is a power of two that divides their start.

    Different spans share such blocks, and a tick lies in only one block of each length. Aggregating
    per block therefore bounds the overlap depth.
    """
    first_tick = validity.first_tick()
    end_tick = validity.tick_after()
    width = col("_width")
    low = ceil(first_tick / width)
    high = floor(end_tick / width)
    widths_df = df.withColumn(
        "_width", explode(lit([2**bits for bits in range(TICK_BITS)]))
    )
    boundary_blocks = array(when(low % 2 != 0, low), when(high % 2 != 0, high - 1))
    blocks_df = widths_df.filter(low < high).withColumn(
        "_block", explode(boundary_blocks)
    )
    start = col("_block") * width
    other_cols = df.drop(validity.start, validity.end).columns
    return blocks_df.filter(all_not_null("_block")).select(
        *other_cols, *validity.bounds(start, start + width)
    )


def peak_overlap(
    df: DataFrame,
    keys: Sequence[str],
    now: datetime | date,
    validity: Validity = CLOSED,
) -> DataFrame:
    """Return the peak and current number of concurrent spans per key.

    ``peak`` is the maximum, ``peak_at`` when it was first reached and ``current`` the count at
    ``now``.
    """
    totals_df, _ = _sweep_running_totals(df, keys, {"depth": lit(1)}, validity)
    peak = F.max(struct("depth", (-col("_tick")).alias("earliness")))
    has_occurred = col("_tick") <= validity.to_ticks(validity.literal(now))
    return totals_df.groupBy(*keys).agg(
        peak["depth"].alias("peak"),
        validity.from_ticks(-peak["earliness"]).alias("peak_at"),
        F.sum(when(has_occurred, col("depth_change")).otherwise(0)).alias("current"),
    )


def daily_totals(
    df: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Sum each amount over the active ``DAY_VALIDITY`` spans, per key and covered ``day``.

    ``<amount>_change`` is the difference from the previous day. ``minima`` are computed over the
    spans that start on the day. Only the totals are exploded to days, never the input spans.
    """
    minima = minima or {}
    totals_df, window = _sweep_running_totals(
        df, keys, {"_spans": lit(1), **amounts}, DAY_VALIDITY, minima
    )
    periods_df = window.with_next(totals_df, "_next", ["_tick"]).filter(
        col("_spans") > 0
    )
    days = inclusive_range(col("_tick"), col("_next._tick") - 1)
    is_first_day = col("_day") == col("_tick")
    change_cols = [f"{name}_change" for name in amounts]
    return periods_df.withColumn("_day", explode(days)).select(
        *keys,
        DAY_VALIDITY.from_ticks(col("_day")).alias("day"),
        *amounts,
        *(
            when(is_first_day, col(name)).otherwise(0).alias(name)
            for name in change_cols
        ),
        *(when(is_first_day, col(name)).alias(name) for name in minima),
    )


def _sweep_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
    validity: Validity,
    minima: Mapping[str, Column] | None = None,
) -> tuple[DataFrame, SplitWindow]:
    """Return running totals and deltas per key and boundary ``_tick``, plus the window used."""
    boundary_events = array(
        struct(validity.first_tick().alias("_tick"), lit(1).alias("_sign")),
        struct(validity.tick_after().alias("_tick"), lit(-1).alias("_sign")),
    )
    events_df = df.filter(validity.is_proper()).select("*", inline(boundary_events))
    if validity.in_days:
        window = SplitWindow(keys, ["_tick"])
    else:
        window = SplitWindow.fit(events_df, keys, ["_tick"])

    sign = col("_sign")
    deltas = {name: coalesce(amount * sign, lit(0)) for name, amount in amounts.items()}
    deltas["_edges"] = lit(1)
    changes_df = window.group(events_df, "_tick").agg(
        *(F.sum(delta).alias(f"{name}_change") for name, delta in deltas.items()),
        *(
            F.min(when(sign > 0, value)).alias(name)
            for name, value in (minima or {}).items()
        ),
    )
    totals_df = window.with_running(
        changes_df, sums={name: col(f"{name}_change") for name in deltas}
    )
    return totals_df, window


def _stretches(
    df: DataFrame,
    keys: Sequence[str],
    amounts: Mapping[str, Column],
    predicate: Callable[..., Column],
    validity: Validity,
) -> DataFrame:
    """Return the maximal intervals in which the running totals satisfy ``predicate``."""
    totals_df, window = _sweep_running_totals(df, keys, amounts, validity)
    is_match = predicate(*map(col, amounts))
    was_match = predicate(*(col(name) - col(f"{name}_change") for name in amounts))
    transitions_df = window.with_next(
        totals_df.filter(is_match != was_match), "_over", ["_tick", "_edges"]
    )
    boundary_count = col("_over._edges") - col("_edges") + col("_edges_change")
    return transitions_df.filter(is_match).select(
        *keys,
        *validity.bounds(col("_tick"), col("_over._tick")),
        (boundary_count / 2).cast("long").alias("version_count"),
    )
