"""Fixed-size sketches for aggregations whose exact computation would shuffle every key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from chronomart.functions.ordering import all_not_null

# 2**15 registers per sketch give distinct counts a standard error of about 0.6%.
SKETCH_BITS = 15


def rolling_approx_distinct(
    df: DataFrame, date_col: str, column: str, window_days: Sequence[int]
) -> DataFrame:
    """Return the exact ``row_count`` and approximate rolling distinct counts per day with data.

    ``distinct_<n>d`` covers the n calendar days ending on that day. The table is scanned once to
    build daily HyperLogLog sketches, which are then merged for each window.
    """
    daily = df.groupBy(date_col).agg(
        count("*").alias("_rows"), hll_sketch_agg(column, SKETCH_BITS).alias("_sketch")
    )
    age = col("_age")
    exploded = daily.withColumn(
        "_age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    unions = {
        days: hll_union_agg(when(age < days, col("_sketch"))) for days in window_days
    }
    rolling_counts = exploded.groupBy(date_add(date_col, age).alias(date_col)).agg(
        F.max(when(age == 0, col("_rows"))).alias("row_count"),
        *(
            hll_sketch_estimate(union).alias(f"distinct_{n}d")
            for n, union in unions.items()
        ),
    )
    return rolling_counts.filter(all_not_null("row_count"))


def heavy_hitters(df: DataFrame, column: str, min_fraction: float) -> DataFrame:
    """Return each ``value`` that makes up at least ``min_fraction`` of a column's non-null values.

    A Misra-Gries summary yields at most ``2 / min_fraction`` candidates, with no false negatives.
    Only those candidates are then counted exactly, as ``value_rows`` out of ``total_rows``.
    """
    values = df.filter(all_not_null(column)).select(col(column).alias("value"))
    candidates = values.freqItems(["value"], min_fraction / 2).first()[0] or []
    candidate = when(col("value").isin(candidates), col("value")).alias("value")
    counts = values.groupBy(candidate).agg(count("*").alias("value_rows"))
    summary = counts.agg(
        collect_list(struct("value", "value_rows")).alias("_counts"),
        F.sum("value_rows").alias("total_rows"),
    )
    value_counts = summary.select(inline("_counts"), "total_rows").filter(
        all_not_null("value")
    )
    return value_counts.filter(col("value_rows") / col("total_rows") >= min_fraction)
