"""Load steps. Each runs inside a transaction, so batch and streaming jobs can share them."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from chronomart.functions.times import timestamp_literal, utc
from chronomart.operators.calendars import build_date_dimension
from chronomart.operators.cdc import MergeRule, stage_rows
from chronomart.operators.history import (
    ADDED,
    InvalidSnapshotError,
    mark_contiguous_keys,
    repair_history,
    scd2_from_cdc,
    scd2_merge_snapshot,
    scd2_revise_cdc,
)
from chronomart.plans import logs
from chronomart.plans.feeds import CHANGE_LOGS, Feed
from chronomart.session import run_concurrently
from chronomart.sources.csv_files import CsvImportResult
from chronomart.sources.store import Transaction
from chronomart.sources.upserts import MergeCounts, PartitionedTable
from chronomart.spec import CHANGE, LINED_UP

log = logging.getLogger(__name__)

Source = DataFrame | CsvImportResult

CALENDAR = "date_calendar"


@dataclass(frozen=True)
class TaskResult:
    """Result of a load task: row counts, plus ``added`` versions or a snapshot rejection reason."""

    task_name: str
    staged: int
    counts: MergeCounts
    added: DataFrame | None = None
    refusal: str | None = None


def stage_load(
    transaction: Transaction, feed: Feed, source: Source, load_time: datetime
) -> int:
    """Overwrite a feed's staging table with a full copy of the source and return the row count.

    For a CSV import, only accepted files are staged.
    """
    source_df = (
        source.accepted
        if isinstance(source, CsvImportResult)
        else source.select(*feed.source_columns)
    )
    staged_df = stage_rows(source_df, feed.fingerprinted, feed.source_name, load_time)
    staged_count = transaction.replace(feed.stage, staged_df)
    log.info("%s: %d rows staged", feed.name, staged_count)
    return staged_count


def log_rejected_files(
    transaction: Transaction, feed: Feed, source: Source, log_time: datetime
) -> None:
    """Record a CSV import's rejected files in the ``rejected_files`` table."""
    if isinstance(source, CsvImportResult) and source.bad_records:
        audit_columns = {
            "feed": lit(feed.name),
            "log_dttm": timestamp_literal(log_time),
        }
        logs.append_log(
            transaction, logs.REJECTED_FILES, source.rejected.withColumns(audit_columns)
        )
        log.warning(
            "%s: files were rejected, see the table %s", feed.name, logs.REJECTED_FILES
        )


def load_feed(
    transaction: Transaction,
    feed: Feed,
    source: Source,
    load_time: datetime,
    rule: MergeRule = "stored_first",
) -> TaskResult:
    """Stage a feed and merge it into its history. Different feeds can be loaded concurrently.

    A snapshot with a malformed file or invalid keys is rejected entirely, since its missing rows
    would be treated as deletes.
    """
    staged_count = stage_load(transaction, feed, source, load_time)
    transaction.ensure(feed.history, feed.history_schema())
    table = PartitionedTable(transaction, feed.history, feed.partition())
    if feed.is_log:
        return TaskResult(
            feed.history, staged_count, *_merge_log(table, feed, load_time, rule)
        )
    try:
        if isinstance(source, CsvImportResult) and source.bad_records:
            raise InvalidSnapshotError(f"{source.bad_records} malformed records")
        history = table.read_for_merge(transaction.tables[feed.history])
        snapshot = transaction.read(feed.stage)
        merged = scd2_merge_snapshot(
            history, snapshot, feed.spec, load_time, feed.source_name
        )
    except InvalidSnapshotError as error:
        log.warning("%s: snapshot refused, history unchanged: %s", feed.name, error)
        return TaskResult(feed.history, staged_count, MergeCounts(), refusal=str(error))
    return TaskResult(
        feed.history, staged_count, *table.apply_merge(merged, others=None)
    )


def load_audit(
    transaction: Transaction, results: Sequence[TaskResult], log_time: datetime
) -> DataFrame:
    """Write row counts to the task log and return the new log rows.

    Counts that do not reconcile abort the transaction.
    """

    def build_log_entry(result: TaskResult) -> dict:
        counts = result.counts
        if not counts.balanced:
            raise RuntimeError(f"{result.task_name}: counts do not reconcile: {counts}")
        log.info("%s: %s", result.task_name, counts)
        row_counts = {f"rows_{name}": count for name, count in vars(counts).items()}
        outcome = {"balanced": counts.balanced, "refusal": result.refusal}
        return {
            "task_name": result.task_name,
            "rows_staged": result.staged,
            **row_counts,
            **outcome,
        }

    return logs.log_tasks(
        transaction,
        logs.create_log_df(transaction, map(build_log_entry, results), log_time),
    )


def extend_calendar(transaction: Transaction, load_time: datetime) -> TaskResult:
    """Append missing dates to the calendar, from the earliest order version to the load date."""
    histories = [transaction.read(feed.history) for feed in CHANGE_LOGS]
    existing = transaction.read(CALENDAR) if CALENDAR in transaction.tables else None
    missing_dates = build_date_dimension(histories, utc(load_time).date(), existing)
    added = PartitionedTable(transaction, CALENDAR, lit(0)).append(missing_dates)
    count = added.count()
    return TaskResult(CALENDAR, 0, MergeCounts(found=count, appended=count), added)


def repair(transaction: Transaction, feed: Feed) -> int:
    """Repair and overwrite a CDC history, and return the number of quarantined rows."""
    if not feed.is_log:
        raise ValueError(
            f"{feed.history} comes from snapshots, so its gaps stand for absences"
        )
    repaired, quarantined = repair_history(transaction.read(feed.history), feed.spec)
    history_table = PartitionedTable(transaction, feed.history, feed.partition())
    quarantine_table = PartitionedTable(transaction, feed.side_table, lit(0))
    _, quarantined_count = run_concurrently(
        transaction.spark,
        lambda: history_table.overwrite(repaired.withColumn(LINED_UP, lit(True))),
        lambda: quarantine_table.append(quarantined).count(),
    )
    log.info(
        "%s: %d rows moved to %s", feed.history, quarantined_count, feed.side_table
    )
    return quarantined_count


def _merge_log(
    table: PartitionedTable, feed: Feed, load_time: datetime, rule: MergeRule
) -> tuple[MergeCounts, DataFrame]:
    transaction, spec = table.transaction, feed.spec
    events, existing_folders = (
        transaction.read(feed.stage),
        transaction.tables[feed.history],
    )
    if not existing_folders.paths:
        versions = scd2_from_cdc(events, spec, load_time, feed.source_name)
        return table.apply_merge(versions.withColumn(CHANGE, lit(ADDED)), others=None)

    history = table.read_for_merge(
        feed.filing().affected(existing_folders, events, spec.changed_at)
    )
    revision = scd2_revise_cdc(history, events, spec, load_time, feed.source_name, rule)

    def get_unaffected_rows(stored: DataFrame) -> DataFrame:
        unaffected = revision.reach.outside(stored)
        return (
            unaffected
            if existing_folders.is_partitioned
            else mark_contiguous_keys(unaffected, spec, stored)
        )

    if (totals := logs.get_cached_findings(transaction, feed)) is None:
        return table.apply_merge(revision.revised, get_unaffected_rows)

    def update_totals(revised: DataFrame) -> None:
        nonlocal totals
        totals = logs.update_finding_totals(
            feed, totals, replace(revision, revised=revised)
        )

    result = table.apply_merge(
        revision.revised, get_unaffected_rows, alongside=update_totals
    )
    logs.cache_findings(transaction, feed, totals)
    return result
