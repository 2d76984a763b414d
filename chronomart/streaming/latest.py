"""Streaming jobs that maintain the latest value per key, regardless of arrival order."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from chronomart.functions.times import month_id
from chronomart.operators.cdc import is_delete, last_events
from chronomart.operators.reach import Reach
from chronomart.plans.rates import CALENDAR_COLUMNS, QUOTE_PRECEDENCE, filled_quotes
from chronomart.sources.filing import PartitionScheme
from chronomart.sources.scratch import materialize
from chronomart.sources.store import Store, Transaction
from chronomart.sources.upserts import PartitionedTable
from chronomart.spec import HistorySpec
from chronomart.streaming.batches import StreamJob

LAST_EVENTS = "last_events"
FILLED_QUOTES = "filled_quotes"


def current_state(changes: DataFrame, spec: HistorySpec) -> StreamJob:
    """Maintain the latest event for each key.

    Deletes are kept as tombstones, so an older event cannot restore a deleted key. A batch reads
    only the buckets of its own keys, and inactive keys are not rewritten.
    """
    partition_scheme = PartitionScheme(
        spec.keys, spec.validity.point(spec.changed_at), is_active=lit(True)
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        incoming_df = materialize(last_events(batch_df, spec), transaction.spark)
        table = PartitionedTable(transaction, LAST_EVENTS, partition_scheme.partition())
        prune_folders = partial(
            partition_scheme.affected, events=incoming_df, time=spec.changed_at
        )
        scope = Reach.of(incoming_df, spec.keys)
        table.rebuild(
            scope, incoming_df, partial(last_events, spec=spec), prune_folders
        )

    return StreamJob(LAST_EVENTS, changes, process_batch)


def read_current_state(store: Store, spec: HistorySpec) -> DataFrame:
    """Return the current values and last change time of each non-deleted key."""
    return store.read(LAST_EVENTS).filter(~is_delete(spec)).drop(spec.operation)


def rate_calendar(quotes: DataFrame, through: date) -> StreamJob:
    """Maintain the rate calendar, forward-filled from each code's first quote up to ``through``.

    Each batch is forward-filled independently and overwrites the days for which its quote is newer.
    A late or corrected quote therefore updates exactly the days up to the next stored quote.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        table = PartitionedTable(transaction, FILLED_QUOTES, month_id("dday"))
        daily_rates_df = filled_quotes(
            materialize(batch_df, transaction.spark), None, through
        )
        table.keep_greatest(daily_rates_df, ["code", "dday"], struct(*QUOTE_PRECEDENCE))

    return StreamJob(FILLED_QUOTES, quotes, process_batch)


def read_rate_calendar(store: Store) -> DataFrame:
    return store.read(FILLED_QUOTES).select(*CALENDAR_COLUMNS)
