"""Salted joins between a skewed DataFrame and a per-key lookup table.

The rows of a hot key are hashed into salt buckets, and the lookup row for that key is replicated
to every bucket. Unlike adaptive skew handling, this does not depend on session configuration, and
it also helps when a join's input is narrow but its output is wide.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from chronomart import limits
from chronomart.sources.scratch import materialize_with_metrics

# Maximum number of hot keys to broadcast, at 16 bytes each. Any key beyond this limit holds at
# most 1 / SALTED_KEYS of the rows.
SALTED_KEYS = 100_000

# Column that holds each group's row count in a group summary table.
GROUP_SIZE_COLUMN = "members"


@dataclass(frozen=True)
class Salting:
    """Salt bucket counts (``shares``) for any hot keys. Salting never changes a join's result."""

    shares: DataFrame | None = None

    @classmethod
    def of(cls, key_counts: DataFrame, row_weight: int = 1) -> "Salting":
        """Compute salt bucket counts from a two-column DataFrame of keys and row counts.

        ``row_weight`` is the cost of one joined row relative to a narrow row.
        """
        max_rows = max(limits.HOT_KEY_ROWS.of(key_counts.sparkSession) // row_weight, 1)
        bucket_counts, metrics = materialize_with_metrics(
            key_counts.toDF("key", "rows")
            .filter(col("rows") > max_rows)
            .select(xxhash64("key").alias("_hot"), "rows")
            .orderBy(desc("rows"))
            .limit(SALTED_KEYS)
            .groupBy("_hot")
            .agg(ceil(F.sum("rows") / max_rows).alias("_shares"))
        )
        return cls(broadcast(bucket_counts) if metrics["rows"] else None)

    def join(
        self, rows: DataFrame, table: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted ``rows.join(table, on, how)``.

        Supports inner and all left join types. The join key must have the same type on both sides.
        """
        if how != "inner" and not how.startswith("left"):
            raise ValueError(f"unsupported join type {how!r}")
        if dict(rows.dtypes)[on] != dict(table.dtypes)[on]:
            raise ValueError(f"the column {on} must have the same type on both sides")
        if self.shares is None:
            return rows.join(table, on, how)

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined = df.join(self.shares, xxhash64(on) == col("_hot"), "left")
            return joined.select(*df.columns, salt.alias("_salt"))

        num_buckets = coalesce("_shares", lit(1))
        salted_rows = add_salt(rows, pmod(xxhash64(*rows.columns), num_buckets))
        replicated_table = add_salt(table, explode(sequence(lit(0), num_buckets - 1)))
        return salted_rows.join(replicated_table, [on, "_salt"], how).drop("_salt")


def group_size_agg() -> Column:
    """Return the row count aggregate that ``salted_join_groups`` needs in its ``groups`` table."""
    return count("*").alias(GROUP_SIZE_COLUMN)


def salted_join_groups(
    rows: DataFrame, groups: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a materialized group summary, salting based on its ``GROUP_SIZE_COLUMN``."""
    return Salting.of(groups.select(on, GROUP_SIZE_COLUMN)).join(rows, groups, on, how)
