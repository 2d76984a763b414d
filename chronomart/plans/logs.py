"""Audit log tables for tasks and data quality checks."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from chronomart.functions.times import timestamp_literal, month_id, utc_date
from chronomart.operators.history import Revision
from chronomart.operators.joins import union_all
from chronomart.operators.quality import FINDINGS, count_findings
from chronomart.plans.feeds import Feed
from chronomart.session import map_concurrently, run_concurrently
from chronomart.sources.scratch import materialize
from chronomart.sources.store import Folders, Transaction
from chronomart.sources.upserts import PartitionedTable

TASK_LOG = "task_log"
CHECK_LOG = "check_log"
REJECTED_FILES = "rejected_files"

# Source-side task metrics: orders in the log, and captured status and assignment events.
SOURCE_COUNTS = ("rows_exp", "rows_ord_upd", "rows_emp_upd")

_TASK_COLUMNS = (
    "task_name string, log_dttm timestamp, "
    "rows_staged long, rows_found long, rows_closed long, rows_removed long, rows_appended long, "
    "balanced boolean, refusal string, "
    + ", ".join(f"{name} long" for name in SOURCE_COUNTS)
)


def append_log(transaction: Transaction, table_name: str, df: DataFrame) -> DataFrame:
    """Append rows with a ``log_dttm`` column to a log table and return the written rows."""
    return PartitionedTable(
        transaction, table_name, month_id(utc_date("log_dttm"))
    ).append(df)


def log_tasks(transaction: Transaction, df: DataFrame) -> DataFrame:
    """Append ``df`` to the task log, filling missing columns with nulls."""
    empty_df = Folders(StructType.fromDDL(_TASK_COLUMNS)).read(transaction.spark)
    return append_log(transaction, TASK_LOG, union_all([empty_df, df]))


def create_log_df(
    transaction: Transaction, entries: Iterable[Mapping], log_time: datetime
) -> DataFrame:
    """Build a DataFrame from a small number of entries, with ``log_dttm`` as its second column."""

    def to_literal(value):
        data_type = {bool: "boolean", int: "long"}.get(type(value), "string")
        return lit(value).cast(data_type)

    rows = [
        struct(*(to_literal(entry[name]).alias(name) for name in entry))
        for entry in entries
    ]
    df = transaction.spark.range(1, numPartitions=1).select(inline(array(*rows)))
    first_column, *other_columns = df.columns
    return df.select(
        first_column, timestamp_literal(log_time).alias("log_dttm"), *other_columns
    )


def check_histories(
    transaction: Transaction,
    feeds: Sequence[Feed],
    log_time: datetime,
    rescan: bool = False,
) -> DataFrame:
    """Log and return key and continuity findings for full histories. Findings never fail the load.

    A history is scanned only on the first check, or when ``rescan`` is set. After that, each merge
    updates the cached totals through ``update_finding_totals``.
    """

    def build_log_entry(feed: Feed) -> dict:
        totals = None if rescan else get_cached_findings(transaction, feed)
        if totals is None:
            totals = _count_feed_findings(feed, transaction.read(feed.history))
            cache_findings(transaction, feed, totals)
        return {"history_name": feed.history, **dict(zip(FINDINGS, totals))}

    entries = map_concurrently(transaction.spark, build_log_entry, feeds)
    return append_log(
        transaction, CHECK_LOG, create_log_df(transaction, entries, log_time)
    )


def get_cached_findings(transaction: Transaction, feed: Feed) -> list[int] | None:
    """Return a history's cached ``FINDINGS`` totals, or None if they are missing or stale."""
    cache_entry = transaction.notes.get(f"findings_{feed.history}")
    return (
        cache_entry["totals"]
        if cache_entry and cache_entry["of"] == _history_cache_key(transaction, feed)
        else None
    )


def cache_findings(transaction: Transaction, feed: Feed, totals: list[int]) -> None:
    cache_entry = {"of": _history_cache_key(transaction, feed), "totals": totals}
    transaction.notes[f"findings_{feed.history}"] = cache_entry


def update_finding_totals(
    feed: Feed, totals: list[int], revision: Revision
) -> list[int]:
    """Return post-merge totals by subtracting findings in replaced rows and adding those in new rows.

    A merge replaces each key's most recent versions and preserves their earliest start, so findings
    at the boundary with older versions do not change.
    """
    validity = feed.spec.validity
    replaced = revision.replaced.select(*feed.spec.keys, validity.start, validity.end)
    old_counts, new_counts = run_concurrently(
        replaced.sparkSession,
        lambda: _count_feed_findings(feed, materialize(replaced)),
        lambda: _count_feed_findings(feed, revision.revised),
    )
    return [
        total - removed + added
        for total, removed, added in zip(totals, old_counts, new_counts)
    ]


def _count_feed_findings(feed: Feed, versions: DataFrame) -> list[int]:
    return list(count_findings(versions, feed.spec.keys, feed.spec.validity).first())


def _history_cache_key(transaction: Transaction, feed: Feed) -> str:
    """Hash the history's paths. Published folders are immutable, so paths identify their contents."""
    return sha256(
        "\n".join(sorted(transaction.tables[feed.history].paths)).encode()
    ).hexdigest()
