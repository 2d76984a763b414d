"""Ordered window functions that stay parallel under key skew.

``Window.partitionBy(key)`` sends all rows of a key to one task. A ``SplitWindow`` evaluates the
window per slice of a hot key instead, and propagates one summary row per slice across the split
points. Without hot keys it is equivalent to a regular window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lead,
    least,
    struct,
)

from chronomart import limits
from chronomart.functions.ordering import sort_key
from chronomart.operators.copies import repeat_rows
from chronomart.operators.joins import join_null_safe, union_all
from chronomart.operators.slices import IS_HOT, HotKeySlices, find_hot_key_slices
from chronomart.session import memory_bounded_task_count

_SLICE = "_slice"
SLICE_COLUMNS = (IS_HOT, _SLICE)


@dataclass(frozen=True)
class SplitGroupedData:
    """Grouped data split into ``parts`` with disjoint groups."""

    parts: Sequence[GroupedData]

    def agg(self, *aggregates: Column) -> DataFrame:
        return union_all(part.agg(*aggregates) for part in self.parts)

    def count(self) -> DataFrame:
        return self.agg(F.count("*").alias("count"))


@dataclass(frozen=True)
class SplitWindow:
    """A window partitioned by key and sorted ascending, nulls first. Null keys form one group.

    Build it with ``fit``. Calling the constructor directly gives a regular window, suitable for
    groups whose size is bounded by construction, such as one row per calendar day.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    slices: HotKeySlices | None = None
    rows: int | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "SplitWindow":
        """Build a window for ``df`` and rows derived from it. ``df`` should be cheap to scan."""
        row_count = df.count()
        return cls(
            keys,
            order,
            find_hot_key_slices(df, keys, sort_key(*order), row_count),
            row_count,
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition into bounded-size tasks as ``group`` does, if the slices are balanced."""
        return self._gather(df) if self._is_balanced else df

    def group(self, df: DataFrame, *columns: str) -> SplitGroupedData:
        """Group by the keys and ``columns``, sharing one shuffle with the window.

        The result may include ``SLICE_COLUMNS``, which the window functions reuse and preserve.
        """
        return SplitGroupedData(
            [part.groupBy(*self._partition, *columns) for part in self._parts(df)]
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows, using the same partitioning as ``group``."""
        return union_all(part.distinct() for part in self._parts(df))

    def with_next(self, df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
        """Add a struct of the next row's ``columns``. It is null on a key's last row."""
        return self._with_neighbour(df, name, struct(*columns), step=1)

    def with_previous(
        self, df: DataFrame, name: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add a struct of the previous row's ``columns``. It is null on a key's first row."""
        return self._with_neighbour(df, name, struct(*columns), step=-1)

    def with_neighbours(
        self, df: DataFrame, previous_col: str, next_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Apply ``with_previous`` and ``with_next`` in one sort, so a task buffers its rows once.

        Rows with equal sort keys cannot be split, so ``group`` them first if there may be many.
        """
        return self._with_rows_at(df, struct(*columns), {previous_col: -1, next_col: 1})

    def with_running(
        self,
        df: DataFrame,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        minima: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running sums, maxima and minima up to and including each row, ignoring nulls.

        Rows with equal sort keys cannot be split, so ``group`` them first if there may be many.
        """
        sums, maxima, minima = sums or {}, maxima or {}, minima or {}
        values = {**sums, **maxima, **minima}
        agg_specs = ((sums, F.sum), (maxima, F.max), (minima, F.min))
        agg_funcs = {name: agg_func for names, agg_func in agg_specs for name in names}
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running_aggs = {
            name: agg_funcs[name](value).over(running_window)
            for name, value in values.items()
        }
        if self.slices is None:
            return self._bounded(df).withColumns(running_aggs)

        def merge_prior_slices(name: str) -> Column:
            current = col(name)
            prior = col("_carried")[name]
            if name in sums:
                return coalesce(current + prior, current, prior).alias(name)
            return (greatest if name in maxima else least)(current, prior).alias(name)

        slice_aggs = [
            agg_funcs[name](value).alias(name) for name, value in values.items()
        ]
        prior_window = self._across_slices().rowsBetween(Window.unboundedPreceding, -1)
        carry_expr = struct(
            *(agg_funcs[name](name).over(prior_window).alias(name) for name in values)
        )
        windowed_df = self._carry(df, running_aggs, slice_aggs, carry_expr)
        return windowed_df.select(*df.columns, *map(merge_prior_slices, values))

    def _with_neighbour(
        self, df: DataFrame, name: str, value: Column, step: int
    ) -> DataFrame:
        is_grouped = _SLICE in df.columns
        if self.slices is None or is_grouped or not self.slices.has_piles:
            return self._with_rows_at(df, value, {name: step})

        # In a run of duplicates, only one row has a different neighbour; the rest use their own value.
        counts_df = self.group(df, *df.drop(*self.keys).columns).agg(
            F.count("*").alias("_copies")
        )
        boundary_df = self._with_rows_at(counts_df, value, {name: step})
        duplicates_df = repeat_rows(counts_df, col("_copies") - 1, "_copy").withColumn(
            name, value
        )
        return union_all(
            part.select(*df.columns, name) for part in (boundary_df, duplicates_df)
        )

    def _with_rows_at(
        self, df: DataFrame, value: Column, offsets: Mapping[str, int]
    ) -> DataFrame:
        """Add a column per named offset with ``value`` from the next (1) or previous (-1) row."""
        window = self._within_slice(value) if self.slices else self._within_slice()
        window_exprs = {
            name: lead(value, step).over(window) for name, step in offsets.items()
        }
        if self.slices is None:
            return self._bounded(df).withColumns(window_exprs)

        slice_aggs, carry_exprs = [], []
        for name, step in offsets.items():
            agg_func = F.min if step > 0 else F.max
            slice_aggs.append(
                agg_func(sort_key(*self.order, value))[f"_{len(self.order)}"].alias(
                    name
                )
            )
            carry_exprs.append(lead(name, step).over(self._across_slices()).alias(name))
        windowed_df = self._carry(df, window_exprs, slice_aggs, struct(*carry_exprs))
        neighbour_cols = (
            coalesce(name, col("_carried")[name]).alias(name) for name in offsets
        )
        return windowed_df.select(*df.columns, *neighbour_cols)

    def _carry(
        self,
        df: DataFrame,
        window_exprs: dict[str, Column],
        slice_aggs: list[Column],
        carry_expr: Column,
    ) -> DataFrame:
        """Evaluate ``window_exprs`` per slice and add other slices' contribution as ``_carried``.

        The broadcast has one row per slice of a hot key, so at most twice ``MAX_SPLIT_POINTS``.
        """
        sliced_df = self._sliced(df)
        join_keys = [*self.keys, _SLICE]
        summary_df = sliced_df.filter(IS_HOT).groupBy(*self._partition).agg(*slice_aggs)
        carry_df = broadcast(
            summary_df.select(*join_keys, carry_expr.alias("_carried"))
        )
        return join_null_safe(
            self._bounded(sliced_df).withColumns(window_exprs),
            carry_df,
            join_keys,
            "left",
        )

    def _parts(self, df: DataFrame) -> list[DataFrame]:
        """Split rows into parts to aggregate. Slices with many tied rows are not pre-shuffled."""
        sliced_df = self._sliced(df)
        if self._is_balanced:
            return [self._gather(sliced_df)]
        if not self._tasks(df):
            return [sliced_df]
        balanced_df, skewed_df = self.slices.split_piled(sliced_df, _SLICE)
        return [self._gather(balanced_df), skewed_df]

    def _gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key and slice up front."""
        sliced_df = self._sliced(df)
        if self._tasks(df) or not self._partition:
            return self._bounded(sliced_df)
        return sliced_df.repartition(*self._partition)

    def _bounded(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition a large table into bounded-size tasks. Spark skips a redundant shuffle."""
        num_tasks = self._tasks(sliced_df)
        return (
            sliced_df.repartition(num_tasks, *self._partition)
            if num_tasks
            else sliced_df
        )

    def _tasks(self, df: DataFrame) -> int | None:
        if self.rows is None or not self._partition:
            return None
        return memory_bounded_task_count(df.sparkSession, self.rows)

    @property
    def _is_balanced(self) -> bool:
        return self.rows is not None and not (self.slices and self.slices.has_piles)

    def _sliced(self, df: DataFrame) -> DataFrame:
        if self.slices is None or _SLICE in df.columns:
            return df
        return self.slices.locate(df, **{_SLICE: sort_key(*self.order)})

    @property
    def _partition(self) -> list[str]:
        return [*self.keys, *(SLICE_COLUMNS if self.slices else ())]

    def _within_slice(self, *tie_breakers: Column) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(*self.order, *tie_breakers)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, IS_HOT).orderBy(_SLICE)
