"""Row replication and repartitioning helpers that avoid overloading a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from chronomart.session import memory_bounded_task_count, default_task_count

COPIES_PER_BLOCK = 100_000


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin before a step that explodes each row into many.

    Adaptive query execution sizes partitions by that step's input rather than its output, so the
    partition count is set explicitly.
    """
    return df.repartition(default_task_count(df.sparkSession))


def repartition_by_keys(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Hash-partition by key into enough partitions for each to be sorted in memory.

    ``rows`` is the estimated total row count.
    """
    spark = df.sparkSession
    return df.repartition(
        max(default_task_count(spark), memory_bounded_task_count(spark, rows) or 0),
        *keys,
    )


def repeat_rows(df: DataFrame, num_copies: Column, number: str) -> DataFrame:
    """Repeat each row ``num_copies`` times, with a 1-based copy index in the column ``number``.

    The copies are first split into blocks and repartitioned across the cluster, so that a row with
    billions of copies is not exploded in a single task.
    """
    block_starts = sequence(lit(1).cast("long"), num_copies, lit(COPIES_PER_BLOCK))
    blocks_df = df.filter(num_copies > 0).withColumn(
        "_block_start", explode(block_starts)
    )
    start_index = col("_block_start")
    copy_indices = sequence(
        start_index, least(start_index + COPIES_PER_BLOCK - 1, num_copies)
    )
    return (
        repartition_evenly(blocks_df)
        .withColumn(number, explode(copy_indices))
        .drop("_block_start")
    )
