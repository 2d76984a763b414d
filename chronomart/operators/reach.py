"""Key-based filtering of a large table to the rows that an incoming batch can affect."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct

from chronomart import limits
from chronomart.operators.joins import join_null_safe
from chronomart.sources.scratch import materialize_with_metrics

# Hash table overhead per row, in addition to the row's data.
ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class Reach:
    """A null-safe key filter with an optional ``condition`` that matching rows must also meet."""

    keys: Sequence[str]
    groups: DataFrame
    size: int
    condition: Column | None

    @classmethod
    def of(
        cls,
        batch: DataFrame,
        keys: Sequence[str],
        condition: Column | None = None,
        **aggregates: Column,
    ) -> "Reach":
        """Build a filter from a batch's keys. ``condition`` may use the named per-key aggregates.

        If the estimated size of the keys is within the broadcast limit, filtering only scans the
        target table. Otherwise it requires a shuffle join.
        """
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        groups = (
            batch.groupBy(*keys).agg(*agg_exprs)
            if agg_exprs
            else batch.select(*keys).distinct()
        )
        row_bytes = octet_length(struct(*keys).cast("string")) + ROW_OVERHEAD_BYTES
        groups, metrics = materialize_with_metrics(groups, bytes=F.sum(row_bytes))
        can_broadcast = (metrics["bytes"] or 0) <= limits.BROADCAST_KEY_BYTES.of(
            groups.sparkSession
        )
        return cls(
            keys,
            broadcast(groups) if can_broadcast else groups,
            metrics["rows"],
            condition,
        )

    def inside(self, df: DataFrame) -> DataFrame:
        return join_null_safe(df, self.groups, self.keys, "left_semi", self.condition)

    def beside(self, df: DataFrame) -> DataFrame:
        """Return the same rows as ``inside``, with the per-key aggregates added."""
        return join_null_safe(df, self.groups, self.keys, "inner", self.condition)

    def outside(self, df: DataFrame) -> DataFrame:
        return join_null_safe(df, self.groups, self.keys, "left_anti", self.condition)
