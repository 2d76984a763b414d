"""Null-safe helpers for joining, unioning and comparing DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

COUNT_DIFF = "_surplus"


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, with ``also`` as an extra join condition.

    Also use this join when the left side has hot keys. Adaptive query execution only splits skewed
    partitions if the join shares no shuffle with adjacent operators, which always holds here.
    """
    key_aliases = {name: f"_partner_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(key_aliases[name])) for name in on]
    if also is not None:
        conditions.append(also)
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def diff_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the ``differing_rows`` with their occurrence counts.

    ``_copies`` is the count in ``left``, and ``COUNT_DIFF`` is that minus the count in ``right``.
    """
    signed = left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )
    counts = signed.groupBy(*left.columns).agg(
        count_if(col("_sign") > 0).alias("_copies"), F.sum("_sign").alias(COUNT_DIFF)
    )
    return counts.filter(col(COUNT_DIFF) != 0)


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between two DataFrames."""
    return diff_row_counts(left, right).select(*left.columns)
