"""Transition and path analysis of an attribute across a key's versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
)

from chronomart.functions.ordering import all_not_null, nulls_last
from chronomart.operators.split_window import SplitWindow
from chronomart.sources.scratch import materialize, materialize_with_metrics
from chronomart.spec import HistorySpec

# Maximum number of a key's steps to collect into a single array.
STEPS_PER_CHUNK = 10_000


def value_changes(history: DataFrame, spec: HistorySpec, column: str) -> DataFrame:
    """Return changes between non-null values in consecutive, non-deleted versions of each key.

    The output has the keys, ``from_value``, ``to_value``, ``since`` (the start of the earlier
    version) and ``changed_at`` (the start of the later version).
    """
    start = spec.validity.start
    end = spec.validity.end
    deleted = spec.deleted_flag
    versions = history.select(*spec.keys, start, end, column, deleted)
    versions = versions.filter(all_not_null(*spec.keys, start))
    window = SplitWindow.fit(
        versions, spec.keys, [start, *nulls_last(end, column), deleted]
    )
    previous = col("_before")
    return (
        window.with_previous(versions, "_before", [start, column, deleted])
        .filter(~previous[deleted] & ~col(deleted) & (previous[column] != col(column)))
        .select(
            *spec.keys,
            previous[column].alias("from_value"),
            col(column).alias("to_value"),
            previous[start].alias("since"),
            col(start).alias("changed_at"),
        )
    )


def most_frequent_paths(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    column: str,
    top_n: int,
    steps_per_piece: int = STEPS_PER_CHUNK,
) -> DataFrame:
    """Return the ``top_n`` most frequent per-key value sequences, dropping consecutive duplicates.

    The columns are ``path_rank``, ``path`` (values joined by ``>``), ``step_num`` and ``key_num``.
    Ties are broken by step count, shortest first, then by path text.

    A hot key's path can be too long to fit in memory. It is built, in chunks, only if enough keys
    share its length for it to outrank the short paths; otherwise it cannot be in the top N.
    """
    window = SplitWindow.fit(df, keys, order_by)
    transitions = window.with_previous(df, "_before", [column])
    transitions = transitions.filter(~col("_before")[column].eqNullSafe(col(column)))
    steps, metrics = materialize_with_metrics(
        window.with_running(transitions, sums={"_step": lit(1)}).select(
            *keys, "_step", column
        ),
        longest=F.max("_step"),
    )
    if (metrics["longest"] or 0) <= steps_per_piece:
        return _rank_paths(_count_paths(_concat_path_steps(steps, keys, column)), top_n)

    long_keys = materialize(
        steps.filter(col("_step") > steps_per_piece)
        .groupBy(*keys)
        .agg(F.max("_step").alias("_length"))
    )
    short_steps = steps.join(long_keys, list(keys), "left_anti")
    top_short_paths, metrics = materialize_with_metrics(
        _rank_paths(_count_paths(_concat_path_steps(short_steps, keys, column)), top_n),
        rarest=F.min("key_num"),
    )
    count_threshold = metrics["rarest"] if metrics["rows"] == top_n else 0
    candidate_lengths = (
        long_keys.groupBy("_length").count().filter(col("count") > count_threshold)
    )
    candidate_keys = long_keys.join(candidate_lengths, "_length", "left_semi")
    long_steps = steps.join(candidate_keys, list(keys), "left_semi")
    chunk_id = floor(col("_step") / steps_per_piece).alias("_piece")
    long_paths = _concat_path_steps(
        _concat_path_steps(long_steps, [*keys, chunk_id], column), keys, "path"
    )
    return _rank_paths(
        top_short_paths.drop("path_rank").unionByName(_count_paths(long_paths)), top_n
    )


def _concat_path_steps(
    steps: DataFrame, group_by: Sequence[Column | str], column: str
) -> DataFrame:
    ordered_values = sort_array(collect_list(struct("_step", column)))[column]
    return steps.groupBy(*group_by).agg(
        array_join(ordered_values.cast("array<string>"), ">").alias("path"),
        F.max("_step").alias("_step"),
    )


def _count_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("path", col("_step").alias("step_num")).agg(
        count("*").alias("key_num")
    )


def _rank_paths(paths: DataFrame, top_n: int) -> DataFrame:
    order_by = struct((-col("key_num")).alias("rarity"), "step_num", "path", "key_num")
    top_paths = (
        paths.orderBy(order_by)
        .limit(top_n)
        .agg(sort_array(collect_list(order_by)).alias("_top"))
    )
    return top_paths.select(posexplode("_top")).select(
        (col("pos") + 1).alias("path_rank"), "col.path", "col.step_num", "col.key_num"
    )
