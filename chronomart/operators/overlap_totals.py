"""Aggregations over each version's overlapping matches that avoid a pairwise join.

If a key has many overlapping versions on both sides, even an optimal join produces a quadratic
number of rows. However, a version's matches are exactly those that start before it ends and do not
end before it starts, and each condition can be computed as a running aggregate over time. Overlap
follows SQL's ``OVERLAPS`` semantics, as in ``overlap_join``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when

from chronomart.functions.ordering import all_not_null
from chronomart.operators.joins import join_null_safe, union_all
from chronomart.operators.overlap import find_skewed_keys, overlap_join
from chronomart.operators.split_window import SplitWindow
from chronomart.sources.scratch import materialize
from chronomart.spec import CLOSED, Validity


def sum_overlaps(
    left: DataFrame, right: DataFrame, on: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add each left row's match count (``partners``) and the matches' summed integer ``amounts``.

    A left row may produce several rows of partial sums, so callers must aggregate the result.
    Nulls count as 0.
    """
    long_amounts = {name: amount.cast("long") for name, amount in amounts.items()}
    right = right.withColumns(long_amounts).select(
        *on, CLOSED.start, CLOSED.end, *amounts
    )
    sum_cols = ["partners", *amounts]

    def join_pairwise(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        with_count = right_df.withColumn("partners", lit(1))
        pairs = overlap_join(left_df, with_count, on, "left", may_be_crowded=False)
        return pairs.select(*left.columns, *sum_cols).fillna(0, sum_cols)

    skewed_keys = find_skewed_keys(left, right, on)
    if skewed_keys is None:
        return join_pairwise(left, right)
    skewed_totals = summarize_overlaps(
        skewed_keys.inside(left), skewed_keys.inside(right), on, list(amounts)
    )
    non_skewed = join_pairwise(skewed_keys.outside(left), skewed_keys.outside(right))
    return non_skewed.unionByName(skewed_totals.select(*non_skewed.columns))


def summarize_overlaps(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    sum_cols: Sequence[str] = (),
    ranked: Column | None = None,
    left_validity: Validity = CLOSED,
    right_validity: Validity = CLOSED,
) -> DataFrame:
    """Add aggregates of the overlapping right rows to each left row.

    ``partners`` is the match count, ``partners_end`` is the latest end among the matches, and each
    of ``sum_cols`` is summed over them.

    ``ranked`` is a struct whose first field is the right row's start, or null to exclude the row
    from ranking. ``first_partner`` is its minimum over the matches. ``last_partner`` is its
    maximum, but is only set if no ranked row starts after the left row ends.
    """
    left = materialize(left)
    if ranked is None:
        ranked = struct(right_validity.start)
    right = right.filter(all_not_null(*on) & right_validity.is_proper())
    right = materialize(right.withColumns({"partners": lit(1), "_ranked": ranked}))
    sum_cols = ["partners", *sum_cols]
    left_first = left_validity.first_tick()
    left_last = _inclusive_end_tick(left_validity)

    def add_running_aggs(
        df: DataFrame,
        name: str,
        probe: Column,
        tick: Column,
        value: Column,
        extrema: Sequence,
    ) -> DataFrame:
        """Add a struct with the sums and extrema of the right rows with ticks up to ``probe``."""
        df = df.withColumn("_tick", probe)
        right_events = right.select(
            *on, tick.alias("_tick"), *sum_cols, value.alias("_value")
        )
        events = union_all([right_events, left.select(*on, probe.alias("_tick"))])
        window = SplitWindow.fit(events, on, ["_tick"])
        per_tick = window.group(events, "_tick").agg(
            *(F.sum(amount).alias(f"_own_{amount}") for amount in sum_cols),
            F.min("_value").alias("_own_least"),
            F.max("_value").alias("_own_greatest"),
        )
        cumulative = window.with_running(
            per_tick,
            sums={amount: col(f"_own_{amount}") for amount in sum_cols},
            minima={"least": col("_own_least")},
            maxima={"greatest": col("_own_greatest")},
        )
        aggregates = cumulative.select(
            *on, "_tick", struct(*sum_cols, *extrema).alias(name)
        )
        return join_null_safe(df, materialize(aggregates), [*on, "_tick"], "left")

    right_end = col(right_validity.end)
    right_last = _inclusive_end_tick(right_validity)
    df = add_running_aggs(
        left, "_begun", left_last, right_validity.first_tick(), right_end, ["greatest"]
    )
    df = add_running_aggs(
        df, "_lasting", -left_first, -right_last, col("_ranked"), ["least", "greatest"]
    )
    totals = right.groupBy(*on).agg(
        struct(*(F.sum(c).alias(c) for c in sum_cols)).alias("_all")
    )

    def sum_matches(amount: str) -> Column:
        started, not_ended, key_total = (
            coalesce(col(struct_col)[amount], lit(0))
            for struct_col in ("_begun", "_lasting", "_all")
        )
        return when(
            left_validity.is_proper(), started + not_ended - key_total
        ).otherwise(0)

    def keep_if_overlapping(candidate: Column) -> Column:
        has_started = (
            right_validity.to_ticks(candidate[right_validity.start]) <= left_last
        )
        return when(left_validity.is_proper() & has_started, candidate)

    summary = join_null_safe(df, totals, on, "left").select(
        *left.columns,
        *(sum_matches(amount).alias(amount) for amount in sum_cols),
        when(sum_matches("partners") > 0, col("_begun.greatest")).alias("partners_end"),
        keep_if_overlapping(col("_lasting.least")).alias("first_partner"),
        keep_if_overlapping(col("_lasting.greatest")).alias("last_partner"),
    )
    return materialize(summary)


def _inclusive_end_tick(validity: Validity) -> Column:
    """Return the last tick under ``OVERLAPS``: the end is excluded unless it equals the start."""
    return greatest(validity.first_tick(), validity.to_ticks(validity.end) - 1)
