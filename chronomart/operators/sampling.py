"""Reproducible random sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from chronomart.operators.split_window import SplitWindow

# Samples up to this size use a top-k query, whose final stage runs in a single task.
LARGEST_TOP_K = 100_000


def sample_rows(df: DataFrame, keys: Sequence[str], size: int, seed: int) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer.

    Rows are ranked by a seeded hash of their unique ``keys``, so the sample does not depend on row
    order or file layout.
    """
    if size < 0:
        raise ValueError("the size of a sample cannot be negative")
    key_hash = xxhash64(lit(seed).cast("long"), *keys)
    if size <= LARGEST_TOP_K:
        return df.orderBy(key_hash, *keys).limit(size)
    window = SplitWindow.fit(df, [], [key_hash, *keys])
    ranked = window.with_running(df, sums={"_rank": lit(1)})
    return ranked.filter(col("_rank") <= size).drop("_rank")
