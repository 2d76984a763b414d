"""Point-in-time lookups of the history version that is valid at each row's timestamp.

Overlapping versions are resolved on the history side first. The larger table then needs only one
join, with at most one match per row and no aggregation afterwards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from chronomart.functions.ordering import all_not_null
from chronomart.operators.overlap import overlap_join
from chronomart.operators.spans import (
    split_into_dyadic_intervals,
    merge_spans,
    overlap_periods,
)
from chronomart.sources.scratch import materialize, materialize_with_metrics
from chronomart.spec import CLOSED, Validity

# Above this overlap depth, joining each version to every period it covers is too expensive.
DEEP_OVERLAP = 32


def flatten_history(
    history: DataFrame, on: Sequence[str], priority: Column, validity: Validity = CLOSED
) -> DataFrame:
    """Flatten a history into non-overlapping periods for ``lookup_version``.

    For each period, ``matches`` is the number of valid versions and ``best`` is their maximum
    ``priority``, usually a struct whose last fields are the values to look up.
    """
    history = history.filter(all_not_null(*on) & validity.is_proper())
    bounds = [validity.start, validity.end]
    candidates = history.select(*on, *bounds, priority.alias("best"))
    periods, metrics = materialize_with_metrics(
        overlap_periods(history, on, validity).withColumnRenamed("depth", "matches"),
        deepest=F.max("matches"),
    )
    if (metrics["deepest"] or 0) <= 1:
        return candidates.withColumn("matches", lit(1).cast("long"))

    if metrics["deepest"] > DEEP_OVERLAP:
        deep_keys = periods.filter(col("matches") > DEEP_OVERLAP).select(*on).distinct()
        intervals = split_into_dyadic_intervals(
            candidates.join(deep_keys, list(on), "left_semi"), validity
        )
        best_per_interval = materialize(
            intervals.groupBy(*on, *bounds).agg(F.max("best").alias("best"))
        )
        candidates = candidates.join(deep_keys, list(on), "left_anti").unionByName(
            best_per_interval
        )
    matched = lookup_version(periods, candidates, on, validity.start, validity)
    return materialize(
        matched.groupBy(*periods.columns).agg(F.max("best").alias("best"))
    )


def lookup_version(
    df: DataFrame,
    flat_history: DataFrame,
    on: Sequence[str],
    at: str,
    validity: Validity = CLOSED,
) -> DataFrame:
    """Add the history's values as of the time in column ``at``, or nulls if no version matches."""
    bounds = validity.prefixed("right_")
    return _point_in_time_join(df, flat_history, on, at, "left", validity).drop(
        bounds.start, bounds.end
    )


def find_rows_without_version(
    df: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    at: str,
    validity: Validity = CLOSED,
) -> DataFrame:
    """Return the rows that have no valid history version at the time in column ``at``."""
    merged_spans = materialize(merge_spans(history, on, validity))
    return _point_in_time_join(df, merged_spans, on, at, "left_anti", validity)


def _point_in_time_join(
    df: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    at: str,
    how: str,
    validity: Validity,
) -> DataFrame:
    validity_kwargs = {"left_validity": validity.point(at), "right_validity": validity}
    return overlap_join(
        df, history, on, how, "closed", right_is_dictionary=True, **validity_kwargs
    )
