"""History table partitioning, so that a load can prune partitions it cannot affect."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, pmod, when, xxhash64

from chronomart.functions.times import month_id
from chronomart.operators.reach import Reach
from chronomart.sources.store import Folders
from chronomart.spec import Validity


@dataclass(frozen=True)
class PartitionScheme:
    """The partition layout of a history table keyed by ``keys``.

    *Active* versions are those that an in-order event can change, normally the open ones. They are
    partitioned by key hash bucket, which limits what a load reads, and by the ``period`` of their
    start, which avoids rewriting unchanged keys. These partitions have negative IDs. All other
    versions are partitioned by the period in which they were superseded. A load only appends to
    those partitions, and reads them only for late or duplicate events.
    """

    keys: Sequence[str]
    validity: Validity
    is_active: Column
    period: Callable[[Column], Column] = month_id
    buckets: int = 8

    def partition(self) -> Column:
        start_period = coalesce(self._period_of(self.validity.first_tick()), lit(1))
        active_partition = -(start_period * self.buckets + self._bucket())
        return when(self.is_active, active_partition).otherwise(
            self._period_of(self.validity.tick_after())
        )

    def affected(self, table: Folders, events: DataFrame, time: str) -> Folders:
        """Prune ``table`` to the folders that ``events`` can affect.

        These contain all versions of the event keys that are active or did not end before the events.
        """
        if not table.paths or not table.is_partitioned:
            return table
        tick = self.validity.to_ticks(time)
        partitions = set(table.paths.values())
        event_stats = events.agg(
            collect_set(self._bucket()), self._period_of(F.min(tick))
        )
        buckets, min_period = event_stats.first()
        active_folders = table.within(
            [p for p in partitions if p < 0 and -p % self.buckets in buckets]
        )
        if min_period is not None and min_period <= max(partitions):
            min_period = self._first_late_period(
                active_folders.read(events.sparkSession), events, tick
            )
        return active_folders + table.within(
            [p for p in partitions if min_period is not None and p >= min_period]
        )

    def _first_late_period(
        self, active_versions: DataFrame, events: DataFrame, tick: Column
    ) -> int | None:
        is_late = col("_earliest") <= self.validity.first_tick()
        earliest_per_key = Reach.of(events, self.keys, is_late, _earliest=F.min(tick))
        with_late_events = earliest_per_key.beside(
            active_versions.filter(self.validity.is_open())
        )
        return with_late_events.agg(self._period_of(F.min("_earliest"))).first()[0]

    def _period_of(self, tick: Column) -> Column:
        return self.period(self.validity.day_of(tick)).cast("long")

    def _bucket(self) -> Column:
        return pmod(
            xxhash64(*(col(key).cast("string") for key in self.keys)), self.buckets
        )
