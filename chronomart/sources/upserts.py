"""Incremental writes to a partitioned table.

Partitions with only inserts are appended to. Partitions with deleted rows are rewritten.
"""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, count, count_if, lit, when

from chronomart import limits
from chronomart.operators.copies import repeat_rows
from chronomart.operators.history import ADDED, ENDED, KEPT
from chronomart.operators.joins import (
    COUNT_DIFF,
    join_null_safe,
    diff_row_counts,
    union_all,
)
from chronomart.operators.reach import Reach
from chronomart.session import run_concurrently
from chronomart.sources.scratch import materialize, materialize_with_metrics
from chronomart.sources.store import (
    PARTITION_COLUMN,
    Folders,
    Transaction,
    partition_id,
)
from chronomart.spec import CHANGE

Filter = Callable[[DataFrame], DataFrame]

# A partition is compacted into one folder once appends have created this many folders.
FOLDERS_PER_PARTITION = 100

# When at least this fraction of rows in the affected partitions is replaced, a rewrite is cheaper
# than a row-level diff.
BULK_THRESHOLD_FRACTION = 0.1

_STORED_PARTITION_COLUMN = "_filed_in"


@dataclass(frozen=True)
class MergeCounts:
    """Planned and actual row counts of a history merge, used for reconciliation.

    The number of new versions ``found`` should equal the rows ``appended``, and the number of
    versions ``closed`` should equal the old rows ``removed``.
    """

    found: int = 0
    closed: int = 0
    removed: int = 0
    appended: int = 0

    @property
    def balanced(self) -> bool:
        return self.found == self.appended and self.closed == self.removed


@dataclass(frozen=True)
class PartitionedTable:
    """A table in a transaction, partitioned by the integer expression ``partition``."""

    transaction: Transaction
    name: str
    partition: Column

    def append(self, rows: DataFrame) -> DataFrame:
        """Append rows, creating the table if needed, and return them as written."""
        current = self._current(rows)
        if (to_compact := self._with_cluttered(current, ())).paths:
            current = current - to_compact + self._write(self._read(to_compact))[0]
        new_folders, _ = self._write(rows)
        self.transaction.tables[self.name] = new_folders + current
        return self._read(new_folders)

    def overwrite(self, rows: DataFrame) -> None:
        self.transaction.tables[self.name], _ = self._write(rows)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert or replace rows by key. The keys must determine the partition."""
        current, (new_folders, _) = self._current(rows), self._write(rows)
        affected = current.within(new_folders.paths.values())
        if affected.paths:
            keys_df = self._read(new_folders).select(*keys)
            new_folders += self._write(
                join_null_safe(self._read(affected), keys_df, keys, "left_anti")
            )[0]
        self.transaction.tables[self.name] = current - affected + new_folders

    def keep_greatest(
        self, rows: DataFrame, keys: Sequence[str], precedence: Column
    ) -> None:
        """Upsert rows with higher precedence than the stored ones, so arrival order is irrelevant."""
        if self._current(rows).paths:
            rows, metrics = materialize_with_metrics(
                rows, partitions=self._partitions()
            )
            stored_df = self.transaction.read(self.name, metrics["partitions"])
            precedence_df = stored_df.select(*keys, precedence.alias("_rival"))
            rows = join_null_safe(
                rows, precedence_df, keys, "left_anti", col("_rival") >= precedence
            )
        self.upsert(rows, keys)

    def replace(self, scope: Reach, rows: DataFrame) -> None:
        """Replace the stored rows in ``scope`` with ``rows``."""
        current = self._current(rows)
        old_df = scope.inside(self._read(current))
        if (to_rewrite := self._replaced_in_bulk(current, scope, old_df)) is None:
            self.exchange(old_df, rows)
            return
        rows = rows.unionByName(scope.outside(self._read(to_rewrite)))
        new_folders, _ = self.transaction.write(self.name, rows, self.partition)
        self.transaction.tables[self.name] = current - to_rewrite + new_folders

    def exchange(self, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace ``old_df``, which must include all stored duplicates of its rows, with ``new_df``."""
        current = self._current(new_df)
        columns = new_df.columns
        count_diff = col(COUNT_DIFF)
        diff_df, metrics = materialize_with_metrics(
            diff_row_counts(new_df, old_df), left=self._partitions(where=count_diff < 0)
        )
        if metrics["rows"]:
            # If a row's count decreased, delete all of its copies and reinsert those that remain.
            num_copies = when(count_diff > 0, count_diff).otherwise(col("_copies"))
            output_df = repeat_rows(diff_df, num_copies, "_copy").select(*columns)
            to_rewrite = self._with_cluttered(current, metrics["left"])
            if to_rewrite.paths:
                deleted_df = diff_df.filter(count_diff < 0).select(*columns)
                retained_df = join_null_safe(
                    self._read(to_rewrite), deleted_df, columns, "left_anti"
                )
                output_df = output_df.unionByName(retained_df)
            current = current - to_rewrite + self._write(output_df)[0]
        self.transaction.tables[self.name] = current

    def rebuild(
        self,
        scope: Reach,
        incoming_df: DataFrame,
        transform: Filter,
        prune_folders: Callable[[Folders], Folders],
    ) -> None:
        """Recompute the stored rows in ``scope`` by applying ``transform`` to them and ``incoming_df``.

        ``prune_folders`` selects the folders that may contain rows in scope; no others are read.
        ``transform`` must preserve the columns of ``incoming_df``, which the next rebuild needs.
        """
        current = self._current(incoming_df)
        candidate_folders = prune_folders(current)
        if not candidate_folders.paths:
            self.append(transform(incoming_df))
            return
        old_df = materialize(scope.inside(self._read(candidate_folders)))
        new_df = transform(incoming_df.unionByName(old_df.select(*incoming_df.columns)))
        if (to_rewrite := self._replaced_in_bulk(current, scope, old_df)) is None:
            self.exchange(old_df, new_df)
            return
        new_folders, _ = self._write(
            new_df.unionByName(scope.outside(self._read(to_rewrite)))
        )
        self.transaction.tables[self.name] = current - to_rewrite + new_folders

    def read_for_merge(self, folders: Folders) -> DataFrame:
        """Read stored rows and add their partition id, which ``apply_merge`` requires."""
        return self._read(folders).withColumn(
            _STORED_PARTITION_COLUMN, partition_id(self.partition)
        )

    def apply_merge(
        self,
        merged_df: DataFrame,
        others: Filter | None,
        alongside: Callable[[DataFrame], object] | None = None,
    ) -> tuple[MergeCounts, DataFrame]:
        """Write merged versions, tagged by change type, and return the counts and added versions.

        ``others`` selects the stored rows excluded from the merge. An unpartitioned table, such as
        an imported history, is fully rewritten. ``alongside`` is called with the tagged versions
        concurrently with the write, so that they are computed only once.
        """
        current = self.transaction.tables[self.name]
        plan = None
        if current.paths and current.is_partitioned:
            needs_rewrite = (col(CHANGE) == ENDED) | (
                col(_STORED_PARTITION_COLUMN) != partition_id(self.partition)
            )
            stale_partitions = collect_set(
                when(needs_rewrite, col(_STORED_PARTITION_COLUMN))
            )
            merged_df, plan = materialize_with_metrics(
                merged_df, left=stale_partitions, **_planned_counts()
            )
        elif alongside:
            merged_df = materialize(merged_df)
        write_merge = partial(self._store_merge, merged_df, others, plan)
        if alongside is None:
            return write_merge()
        return run_concurrently(
            self.transaction.spark, write_merge, partial(alongside, merged_df)
        )[0]

    def _store_merge(
        self, merged_df: DataFrame, others: Filter | None, plan: dict[str, Any] | None
    ) -> tuple[MergeCounts, DataFrame]:
        change_type = col(CHANGE)
        current = self.transaction.tables[self.name]
        to_rewrite = current
        if plan:
            if not plan["found"] and not plan["left"]:
                return MergeCounts(), self._read(Folders(current.schema))
            to_rewrite = self._with_cluttered(current, plan["left"])
            needs_rewrite = col(_STORED_PARTITION_COLUMN).isin(
                set(to_rewrite.paths.values())
            )
            merged_df = merged_df.filter((change_type == ADDED) | needs_rewrite)

        output_df = merged_df.drop(_STORED_PARTITION_COLUMN)
        old_df = self._read(to_rewrite)
        if others and to_rewrite.paths:
            output_df = union_all(
                [output_df, others(old_df).withColumn(CHANGE, lit(KEPT))]
            )
        new_folders, write_metrics = self._write(output_df, **_planned_counts())
        self.transaction.tables[self.name] = current - to_rewrite + new_folders

        plan = plan or write_metrics
        new_df = self._read(new_folders)
        change_types_df = old_df.select(lit("old").alias(CHANGE)).union(
            new_df.select(CHANGE)
        )
        row_counts = Counter(dict(change_types_df.groupBy(CHANGE).count().collect()))
        num_removed = row_counts["old"] - row_counts[KEPT]
        merge_counts = MergeCounts(
            plan["found"], plan["closed"], num_removed, row_counts[ADDED]
        )
        return merge_counts, new_df.filter(change_type == ADDED).select(
            *current.schema.names
        )

    def _replaced_in_bulk(
        self, current: Folders, scope: Reach, old_df: DataFrame
    ) -> Folders | None:
        """Return the folders to rewrite if ``old_df`` is too large for a row-level diff, else None."""
        if scope.size <= limits.BULK_KEYS.of(self.transaction.spark):
            return None
        num_rows, partitions = old_df.agg(count("*"), self._partitions()).first()
        folders = self._with_cluttered(current, partitions)
        return (
            folders
            if num_rows >= BULK_THRESHOLD_FRACTION * self._read(folders).count()
            else None
        )

    def _with_cluttered(self, current: Folders, partitions: Collection[int]) -> Folders:
        """Return the folders of the given partitions and of any that need compaction."""
        folder_counts = Counter(current.paths.values())
        to_compact = (
            part_id
            for part_id in folder_counts
            if folder_counts[part_id] >= FOLDERS_PER_PARTITION
        )
        return current.within({*partitions, *to_compact})

    def _partitions(self, where: Column | None = None) -> Column:
        """Build an aggregate of distinct partition ids, bounded in size by the table's folder count."""
        part_id = partition_id(self.partition)
        return collect_set(part_id if where is None else when(where, part_id))

    def _current(self, rows: DataFrame) -> Folders:
        return self.transaction.tables.get(self.name, Folders(rows.schema))

    def _read(self, folders: Folders) -> DataFrame:
        return folders.read(self.transaction.spark)

    def _write(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[Folders, dict[str, Any]]:
        """Rebalance rows by partition and write them, avoiding a small file from every task."""
        with_partition_df = rows.withColumn(
            PARTITION_COLUMN, partition_id(self.partition)
        )
        rebalanced_df = with_partition_df.hint("rebalance", PARTITION_COLUMN).drop(
            PARTITION_COLUMN
        )
        return self.transaction.write(
            self.name, rebalanced_df, self.partition, **metrics
        )


def _planned_counts() -> dict[str, Column]:
    change_type = col(CHANGE)
    return {
        "found": count_if(change_type == ADDED),
        "closed": count_if(change_type == ENDED),
    }
