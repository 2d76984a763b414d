"""Range partitioning of hot keys into ordered slices, so no task processes an entire hot key.

Split points are quantiles of a sample. They affect only load balancing; results are the same for
any split points.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    broadcast,
    col,
    collect_list,
    explode,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from chronomart import limits
from chronomart.sources.scratch import materialize_with_metrics

# Keep slices well below a task's capacity, so a few can safely hash to the same partition.
SLICES_PER_TASK = 10
SAMPLES_PER_SLICE = 20

# Larger tables get larger slices to stay within this limit, which bounds all per-slice state.
MAX_SPLIT_POINTS = 50_000

IS_HOT = "_is_hot"


@dataclass(frozen=True)
class HotKeySlices:
    """Split points (``cuts``) for a table's hot keys. Every other key has a single slice, 0.

    ``has_piles`` is true if more rows share one position than fit in a slice. No split point can
    separate these tied rows, so they must be aggregated first.
    """

    keys: tuple[str, ...]
    cuts: DataFrame
    most_cuts: int
    has_piles: bool

    def locate(self, df: DataFrame, **positions: Column) -> DataFrame:
        """Add a slice index column for each named position, plus the ``IS_HOT`` flag."""
        sliced = df.join(
            broadcast(self.cuts), _composite_key(self.keys) == col("_hot_key"), "left"
        )
        sliced = sliced.withColumns({name: lit(0) for name in positions})
        # Binary search for the number of split points at or before the position, one bit at a time.
        for bit in reversed(range(self.most_cuts.bit_length())):
            updates = {}
            for name, position in positions.items():
                next_index = col(name) + 2**bit
                should_advance = get("_cuts", next_index - 1) <= position
                updates[name] = when(should_advance, next_index).otherwise(col(name))
            sliced = sliced.withColumns(updates)
        return sliced.withColumn(IS_HOT, col("_cuts").isNotNull()).drop(
            "_hot_key", "_cuts"
        )

    def split_piled(
        self, sliced: DataFrame, slice_col: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows in regular slices and the rows in slices oversized by tied positions.

        ``slice_col`` names the column that holds each row's slice index.
        """

        def get_slice_if_repeated(split_point: Column, index: Column) -> Column:
            return when(split_point == get("_cuts", index - 1), index + 1)

        slice_indices = explode(
            array_compact(transform("_cuts", get_slice_if_repeated))
        )
        oversized = broadcast(
            self.cuts.select("_hot_key", slice_indices.alias("_piled"))
        )
        same_slice = [
            _composite_key(self.keys) == col("_hot_key"),
            col(slice_col) == col("_piled"),
        ]
        return sliced.join(oversized, same_slice, "anti"), sliced.join(
            oversized, same_slice, "semi"
        )


def find_hot_key_slices(
    df: DataFrame, keys: Sequence[str], position: Column, row_count: int | None = None
) -> HotKeySlices | None:
    """Compute split points for keys too large for one task, or return None if there are none.

    ``df`` should be cheap to scan: it is counted unless ``row_count`` is given, and sampled if it
    is large.
    """
    row_count = df.count() if row_count is None else row_count
    hot_key_threshold = limits.HOT_KEY_ROWS.of(df.sparkSession)
    if row_count <= hot_key_threshold:
        return None

    slice_size = max(
        hot_key_threshold // SLICES_PER_TASK, 2 * row_count // MAX_SPLIT_POINTS + 1
    )
    stride = min(SAMPLES_PER_SLICE, slice_size)
    points = df.select(
        _composite_key(keys).alias("_hot_key"), position.alias("position")
    )
    rank = row_number().over(Window.partitionBy("_hot_key").orderBy("position")) - 1
    split_points, metrics = materialize_with_metrics(
        points.sample(stride / slice_size, seed=0)
        .withColumn("rank", rank)
        .filter((col("rank") > 0) & (col("rank") % stride == 0))
        .groupBy("_hot_key")
        .agg(sort_array(collect_list("position")).alias("_cuts")),
        total=F.sum(size("_cuts")),
        most=F.max(size("_cuts")),
        piles=bool_or(size(array_distinct("_cuts")) < size("_cuts")),
    )
    if (metrics["most"] or 0) * slice_size < hot_key_threshold:
        return None
    if metrics["total"] > MAX_SPLIT_POINTS:
        raise RuntimeError("the table grew while its hot keys were being measured")
    return HotKeySlices(tuple(keys), split_points, metrics["most"], metrics["piles"])


def _composite_key(keys: Sequence[str]) -> Column:
    """Combine the key columns into a struct for null-safe comparison. ``keys`` may be empty."""
    return struct(lit(0).alias("_all"), *keys)
