"""Refresh the eight reports and publish them atomically from one snapshot of the histories."""

import logging
from calendar import monthrange
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, floor, lit, when

from chronomart.functions.times import (
    date_id,
    timestamp_literal,
    month_id,
    utc,
    utc_date,
)
from chronomart.operators.copies import repartition_by_keys
from chronomart.operators.joins import differing_rows, union_all
from chronomart.operators.overlap import find_skewed_keys
from chronomart.operators.reach import Reach
from chronomart.plans import daily, reports
from chronomart.plans.feeds import FEEDS, Feed, Histories
from chronomart.session import map_concurrently, run_concurrently
from chronomart.sources.filing import PartitionScheme
from chronomart.sources.scratch import materialize
from chronomart.sources.store import NULL_PARTITION_ID, Snapshot, Store, Transaction
from chronomart.sources.upserts import PartitionedTable
from chronomart.spec import CLOSED

log = logging.getLogger(__name__)

Reader = Callable[[DataFrame], None]

REPORTS = (
    "order_timeline",
    "order_state",
    "order_state_direct",
    "employee_stats",
    "order_stats",
    "daily_facts",
    "daily_order_stats",
    "daily_staff_stats",
)
DAILY_REPORTS = {
    "daily_order_stats": daily.daily_order_stats,
    "daily_staff_stats": daily.daily_staff_stats,
}

# Stored alongside the facts: each day's most frequent values, earliest start and latest end.
DAILY_MODES = "daily_modes"

# State stored with the reports for the next incremental refresh.
STAFFED_VERSIONS = "reported_staffed_versions"
EMPLOYEE_WORK = "reported_employee_work"
REFRESHED_AT = "reports_refreshed_at"

# Facts are partitioned by month. The latest days added by a refresh get daily partitions, as they
# are the most likely to change. Daily IDs (yyyyMMdd) are greater than all monthly IDs (yyyyMM).
RECENT_DAYS = 3
_MAX_MONTH_ID = 999_912


def refresh_marts(store: Store, moment: datetime) -> None:
    """Rebuild and publish all reports from the stored histories, as of ``moment`` and its date."""
    with store.transaction() as transaction:
        rebuild_reports(transaction, moment)


def refresh_marts_incremental(store: Store, moment: datetime) -> None:
    """Produce the same reports as ``refresh_marts``, recomputing only the affected orders.

    An order can be affected by loads since the last refresh, or by the time that has elapsed.
    Falls back to a full rebuild if there is no earlier refresh.
    """
    with store.transaction() as transaction:
        update_reports(transaction, moment)


def rebuild_reports(transaction: Transaction, moment: datetime) -> None:
    """Run ``refresh_marts`` within an existing transaction."""
    _refresh(transaction, _Everything(transaction, utc(moment)))


def update_reports(transaction: Transaction, moment: datetime) -> None:
    """Run ``refresh_marts_incremental`` within an existing transaction."""
    previous = transaction.notes.get(REFRESHED_AT)
    if previous is None or utc(previous) > utc(moment):
        rebuild_reports(transaction, moment)
    else:
        _refresh(
            transaction, _IncrementalScope(transaction, utc(previous), utc(moment))
        )


def count_report_rows(snapshot: Snapshot) -> DataFrame:
    """Return the row count of each stored report."""
    return union_all(
        snapshot.read(name).agg(
            lit(name).alias("report_name"), count("*").alias("row_count")
        )
        for name in REPORTS
    )


def _refresh(transaction: Transaction, scope: "_Everything | _ChangesSince") -> None:
    """Recompute the reports in scope in dependency order, running independent ones concurrently."""
    spark = transaction.spark
    moment = scope.moment
    histories = scope.histories
    version_partition = PartitionScheme(
        ["order_id"], CLOSED, CLOSED.is_open(), buckets=1
    ).partition()

    def refresh_timeline_and_state(staffed: DataFrame) -> None:
        timeline = reports.order_timeline(
            reports.restore_assigned_versions(staffed), histories.employees
        )
        timeline = scope.store_orders("order_timeline", timeline, version_partition)
        state = reports.order_state(timeline, moment)
        scope.store_orders("order_state", state, _utc_month_id(CLOSED.start))

    def refresh_order_stats(staffed: DataFrame) -> None:
        stats = union_all(
            reports.order_stats(part, moment) for part in _repartition_by_order(staffed)
        )
        scope.store_orders("order_stats", stats, _utc_month_id("start_dttm"))

    def refresh_joined_reports() -> None:
        assigned = reports.build_assigned_versions(histories)
        staffed = reports.build_flagged_staffed_versions(assigned, histories.employees)
        scope.store_join(
            staffed,
            version_partition,
            [scope.store_days, refresh_timeline_and_state, refresh_order_stats],
        )

    def refresh_direct_state() -> None:
        state = reports.order_state_direct(histories, moment)
        scope.store_orders("order_state_direct", state, _utc_month_id(CLOSED.start))

    def refresh_employee_stats() -> None:
        metrics = reports.sum_employee_metrics(
            reports.compute_employee_order_metrics(histories, moment),
            "employee_id",
            "order_id",
        )
        scope.store_orders(EMPLOYEE_WORK, metrics, _utc_month_id("start_dttm"))
        all_metrics = transaction.read(EMPLOYEE_WORK)
        stats = reports.aggregate_employee_stats(
            all_metrics, histories.employees, moment
        )
        transaction.replace("employee_stats", stats)

    run_concurrently(
        spark, refresh_joined_reports, refresh_direct_state, refresh_employee_stats
    )
    for feed in FEEDS:
        transaction.tables[_reported_table_name(feed.history)] = transaction.tables[
            feed.history
        ]
    transaction.notes[REFRESHED_AT] = moment.isoformat()


class _Everything:
    """The scope of a full refresh."""

    def __init__(self, transaction: Transaction, moment: datetime):
        self.transaction = transaction
        self.moment = moment
        self.histories = Histories.read(transaction.read)

    def store_orders(self, report: str, df: DataFrame, partition: Column) -> DataFrame:
        self.transaction.replace(report, df, partition)
        return self.transaction.read(report)

    def store_join(
        self, staffed: DataFrame, partition: Column, readers: Sequence[Reader]
    ) -> None:
        """Write the large join once, then run the downstream readers on the stored result."""
        stored = self.store_orders(STAFFED_VERSIONS, staffed, partition)
        run_concurrently(
            self.transaction.spark, *(partial(reader, stored) for reader in readers)
        )

    def store_days(self, staffed: DataFrame) -> None:
        transaction = self.transaction
        today = self.moment.date()
        facts = daily.daily_facts(daily.select_fact_versions(staffed), today)
        transaction.replace(
            "daily_facts",
            facts,
            _fact_partition_id([_date_to_id(today)], col("date_id")),
        )
        _store_daily_reports(transaction, transaction.read("daily_facts"), kept=None)


class _IncrementalScope:
    """The scope of an incremental refresh: the orders that changed versions may have affected."""

    def __init__(self, transaction: Transaction, previous: datetime, moment: datetime):
        self.transaction = transaction
        self.previous = previous
        self.moment = moment
        current = Histories.read(transaction.read)
        status_keys, assignment_keys, status_dict_keys, employee_keys = map(
            self._changed_keys, FEEDS
        )
        affected_orders = [status_keys, assignment_keys]
        for changed_keys, history in (status_dict_keys, current.status), (
            employee_keys,
            current.assignments,
        ):
            affected_orders.append(
                history.join(changed_keys, changed_keys.columns, "left_semi").select(
                    "order_id"
                )
            )
        self.orders = Reach.of(union_all(affected_orders), ["order_id"])
        log.info("refreshing the reports of %d orders", self.orders.size)

        self.reported = daily.select_fact_versions(transaction.read(STAFFED_VERSIONS))
        tables = current.status, current.assignments
        scoped_tables = map_concurrently(
            transaction.spark, materialize, map(self.orders.inside, tables)
        )
        self.histories = replace(
            current, status=scoped_tables[0], assignments=scoped_tables[1]
        )

    def store_orders(self, report: str, df: DataFrame, partition: Column) -> DataFrame:
        PartitionedTable(self.transaction, report, partition).replace(self.orders, df)
        return df

    def store_join(
        self, staffed: DataFrame, partition: Column, readers: Sequence[Reader]
    ) -> None:
        staffed = materialize(staffed)
        steps = [
            partial(self.store_orders, STAFFED_VERSIONS, partition=partition),
            *readers,
        ]
        run_concurrently(
            self.transaction.spark, *(partial(step, staffed) for step in steps)
        )

    def store_days(self, staffed: DataFrame) -> None:
        """Append facts for new days and overwrite the partitions in which a fact changed.

        Facts far outnumber versions, so they are generated in place and never joined or compared.
        """
        transaction = self.transaction
        previous_day = self.previous.date()
        today = self.moment.date()
        stored = transaction.tables["daily_facts"]
        versions = daily.select_fact_versions(staffed)
        recent_days = {
            max(today - timedelta(offset), previous_day)
            for offset in range(RECENT_DAYS)
        } | {previous_day}
        single_days = {
            *map(_date_to_id, recent_days),
            *(n for n in stored.paths.values() if n > _MAX_MONTH_ID),
        }
        to_partition_id = partial(_fact_partition_id, single_days)
        old_versions = self.orders.inside(self.reported)
        changed_partitions = daily.find_changed_periods(
            old_versions, previous_day, versions, today, to_partition_id
        )
        stale_partitions = {
            NULL_PARTITION_ID if n is None else n for n in changed_partitions
        }

        start_date_ids = (
            n if n > _MAX_MONTH_ID else n * 100 + 1 for n in changed_partitions - {None}
        )
        start_date = _id_to_date(min(start_date_ids, default=_date_to_id(previous_day)))
        is_candidate = ~daily.covers_any_day(today) | (
            CLOSED.last_day() >= lit(start_date)
        )
        needs_refresh = (col("day") > lit(previous_day)) | _is_in_periods(
            changed_partitions, single_days, col("day")
        )
        fact_dfs = [
            daily.daily_facts(versions.filter(is_candidate), today, needs_refresh)
        ]
        if stale_partitions:
            unaffected_versions = materialize(
                self.orders.outside(self.reported.filter(is_candidate))
            )
            fact_dfs.append(
                daily.daily_facts(unaffected_versions, previous_day, needs_refresh)
            )
        if today > previous_day:
            last_facts = self.orders.outside(
                transaction.read("daily_facts", [_date_to_id(previous_day)])
            )
            fact_dfs.append(daily.forward_fill_facts(last_facts, previous_day, today))

        if stale_partitions or today > previous_day:
            day = col("date_id")
            written, _ = transaction.write(
                "daily_facts", union_all(fact_dfs), to_partition_id(day)
            )
            transaction.tables["daily_facts"] = (
                stored - stored.within(stale_partitions) + written
            )
            is_unchanged = (day <= _date_to_id(previous_day)) & ~to_partition_id(
                day
            ).isin(stale_partitions)
            _store_daily_reports(
                transaction, written.read(transaction.spark), is_unchanged
            )

    def _changed_keys(self, feed: Feed) -> DataFrame:
        """Return the keys of versions that changed, started or ended since the last refresh."""
        spark = self.transaction.spark
        tables = self.transaction.tables
        current = tables[feed.history]
        reported = tables[_reported_table_name(feed.history)]
        diff_dfs = (
            folders.read(spark) for folders in (current - reported, reported - current)
        )
        changed_rows = differing_rows(
            *(df.select(*feed.spec.history_columns) for df in diff_dfs)
        )
        # A new day's facts depend on the whole day, including the part after the refresh time.
        is_new_day = self.moment.date() > self.previous.date()
        cutoff = self.moment.date() + timedelta(1) if is_new_day else self.moment
        started, ended = (
            col(bound).between(
                timestamp_literal(self.previous), timestamp_literal(cutoff)
            )
            for bound in reports.VALIDITY_COLUMNS
        )
        return union_all(
            [changed_rows, current.read(spark).filter(started | ended)]
        ).select(*feed.spec.keys)


def _repartition_by_order(staffed: DataFrame) -> list[DataFrame]:
    """Repartition non-skewed orders by ``order_id`` and return skewed orders separately, as is.

    A typical order's few versions are smaller than their partial aggregates, which are shuffled
    twice. Aggregating before the shuffle only pays off for skewed orders.
    """
    keys, row_count = ["order_id"], staffed.count()
    if (skewed_keys := find_skewed_keys(staffed, staffed, keys)) is None:
        return [repartition_by_keys(staffed, keys, row_count)]
    return [
        repartition_by_keys(skewed_keys.outside(staffed), keys, row_count),
        skewed_keys.inside(staffed),
    ]


def _store_daily_reports(
    transaction: Transaction, facts: DataFrame, kept: Column | None
) -> None:
    """Write both daily reports and the modes, retaining the stored days that match ``kept``."""
    fact_counts = daily.DailyFactCounts(facts)

    def write_report(report: str) -> DataFrame:
        df = DAILY_REPORTS[report](fact_counts)
        if kept is not None:
            df = df.unionByName(transaction.read(report).filter(kept))
        transaction.replace(report, df)
        return transaction.read(report)

    order_stats, staff_stats = map_concurrently(
        transaction.spark, write_report, DAILY_REPORTS
    )
    joined = order_stats.join(
        staff_stats.select("date_id", *daily.STAFF_MODES), "date_id"
    )
    transaction.replace(
        DAILY_MODES, joined.select("date_id", *daily.MODES, *daily.TIME_RANGE_COLUMNS)
    )


def _fact_partition_id(single_days: Collection[int], day: Column) -> Column:
    return when(day.isin(*single_days), day).otherwise(floor(day / 100))


def _is_in_periods(
    partition_ids: set[int | None], single_days: set[int], day: Column
) -> Column:
    """Check whether a date falls in one of the partitions. Cheap enough to evaluate per fact."""
    date_ids = {n for n in partition_ids - {None} if n > _MAX_MONTH_ID}
    for month in partition_ids - {None} - date_ids:
        _, days_in_month = monthrange(*divmod(month, 100))
        date_ids |= {month * 100 + n + 1 for n in range(days_in_month)} - single_days
    return when(day.isNull(), None in partition_ids).otherwise(
        day.isin([*map(_id_to_date, date_ids)])
    )


def _reported_table_name(history: str) -> str:
    """Return the table name for a history's snapshot as of the last report refresh."""
    return f"reported_{history}"


def _date_to_id(day: date) -> int:
    return int(day.strftime("%Y%m%d"))


def _id_to_date(number: int) -> date:
    return date(number // 10_000, number // 100 % 100, number % 100)


def _utc_month_id(moment: str) -> Column:
    return month_id(utc_date(moment))
