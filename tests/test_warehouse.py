from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from chronomart import Feed, HistorySpec, Warehouse, run_load
from chronomart.functions.times import date_id
from chronomart.operators.reach import Reach
from chronomart.plans import loading, logs, marts
from chronomart.plans.feeds import (
    CHANGE_LOGS,
    EMPLOYEE_DICT,
    FEEDS,
    STATUS_DICT,
    STATUS_LOG,
)
from chronomart.queries import loads
from chronomart.queries.common import LAST_LOAD, NEXT_LOAD, read_logs, read_sources
from chronomart.sources.csv_files import parse_records, read_records
from chronomart.sources.upserts import MergeCounts
from tests.support import OPEN_END, assert_rows, at, folders_read, table, to_tuples

MONTH_SECONDS = 31 * 86_400


def load_events(warehouse, *events, feed=STATUS_LOG):
    """Load (order_id, status_id, second) update events and return the merge counts."""
    rows = [
        (order_id, status_id, at(0), "U", at(second))
        for order_id, status_id, second in events
    ]
    (result,) = warehouse.load(
        {feed: table(warehouse.spark, "status_log", rows)}, NEXT_LOAD
    ).tasks
    return result.counts


def test_run_load_populates_all_tables_and_is_idempotent(
    spark, small_tables, warehouse
):
    sources = read_sources(spark, small_tables)
    first_run = run_load(spark, sources, warehouse.root, NEXT_LOAD)
    first_snapshot = warehouse.snapshot()
    table_names = [name for feed in FEEDS for name in (feed.stage, feed.history)]
    for name in (*table_names, *marts.REPORTS):
        assert not first_snapshot.read(name).isEmpty(), name
    assert first_run.days_added == first_snapshot.read(loading.CALENDAR).count() > 0

    second_run = run_load(spark, sources, warehouse.root, NEXT_LOAD, refresh="none")
    assert [load.counts for load in second_run.loads] == [MergeCounts()] * 4
    assert second_run.days_added == 0
    assert warehouse.read(logs.TASK_LOG).count() == 10
    assert warehouse.read(logs.CHECK_LOG).count() == 4
    for feed in FEEDS:
        assert (
            warehouse.snapshot().tables[feed.history]
            == first_snapshot.tables[feed.history]
        )


def test_table_and_csv_routes_produce_identical_histories(
    spark, hostile_tables, tmp_path
):
    sources = read_sources(spark, hostile_tables)
    table_warehouse = Warehouse(spark, tmp_path / "direct")
    csv_warehouse = Warehouse(spark, tmp_path / "by file")
    table_warehouse.load(sources, NEXT_LOAD, route="table")
    csv_warehouse.load(sources, NEXT_LOAD, route="csv")
    for feed in FEEDS:
        assert_rows(csv_warehouse.history(feed), table_warehouse.history(feed))


def test_load_failing_after_write_is_not_committed_and_can_be_retried(
    spark, hostile_tables, warehouse, tmp_path, monkeypatch
):
    full_logs = read_logs(spark, hostile_tables)
    initial_logs = {
        feed: log_df.filter(col("updated_dttm") <= LAST_LOAD)
        for feed, log_df in full_logs.items()
    }
    baseline_warehouse = Warehouse(spark, tmp_path / "undisturbed")
    for target in (warehouse, baseline_warehouse):
        target.load(initial_logs, LAST_LOAD)
    baseline_warehouse.load(full_logs, NEXT_LOAD)
    rows_before = to_tuples(warehouse.history(STATUS_LOG))

    def raise_connection_error(transaction, results, log_time):
        raise ConnectionError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(loading, "load_audit", raise_connection_error)
        warehouse.load(full_logs, NEXT_LOAD)
    restarted_warehouse = Warehouse(spark, warehouse.root)
    assert_rows(restarted_warehouse.history(STATUS_LOG), rows_before)

    restarted_warehouse.load(full_logs, NEXT_LOAD)
    for feed in CHANGE_LOGS:
        assert_rows(restarted_warehouse.history(feed), baseline_warehouse.history(feed))


def test_in_order_load_touches_only_open_versions_in_affected_buckets(warehouse):
    events = [
        (order_id, status_id, status_id * MONTH_SECONDS)
        for order_id in range(40)
        for status_id in range(3)
    ]
    assert (
        load_events(warehouse, *events, (99, 1, 0), (99, 2, 3 * MONTH_SECONDS)).appended
        == 122
    )
    table_before = warehouse.snapshot().tables[STATUS_LOG.history]

    with folders_read() as scanned_paths:
        assert load_events(warehouse, (7, 3, 2 * MONTH_SECONDS + 600)) == MergeCounts(
            1, 1, 1, 1
        )
    rewritten = table_before - warehouse.snapshot().tables[STATUS_LOG.history]
    scanned_df = replace(
        table_before, paths=dict.fromkeys(scanned_paths & table_before.paths.keys())
    ).read(warehouse.spark)
    assert len(rewritten.paths) == 1 and rewritten.paths.keys() <= scanned_paths
    assert_rows(scanned_df.select("valid_to_dttm").distinct(), [(OPEN_END,)])
    assert scanned_df.count() < 15


def test_late_and_duplicate_events_do_not_scan_older_partitions(warehouse):
    load_events(warehouse, *((1, month, month * MONTH_SECONDS) for month in range(4)))
    february_paths = (
        warehouse.snapshot().tables[STATUS_LOG.history].within([202402]).paths
    )
    with folders_read() as scanned_paths:
        counts = load_events(
            warehouse, (1, 2, 2 * MONTH_SECONDS), (1, 9, 2 * MONTH_SECONDS + 5)
        )
    assert counts == MergeCounts(1, 1, 1, 1)
    assert february_paths and not scanned_paths & february_paths.keys()
    assert_rows(
        warehouse.history(STATUS_LOG).select("status_id", "valid_to_dttm"),
        [
            (0, at(MONTH_SECONDS - 1)),
            (1, at(2 * MONTH_SECONDS - 1)),
            (2, at(2 * MONTH_SECONDS + 4)),
        ]
        + [(9, at(3 * MONTH_SECONDS - 1)), (3, OPEN_END)],
    )


def test_invalid_imported_history_is_repaired_on_first_event_for_its_key(
    spark, warehouse, tmp_path
):
    versions = [(1, 10, at(0), at(5)), (1, 11, at(50), at(60)), (2, 10, at(0), at(9))]
    rows = [
        (*row, False, None, "old") for row in [*versions, (2, 11, at(10), OPEN_END)]
    ]
    table(spark, "status_hist", rows).write.parquet(str(tmp_path / "old"))
    warehouse.adopt({STATUS_LOG: str(tmp_path / "old")})
    load_events(warehouse, (3, 10, MONTH_SECONDS))
    january_df = warehouse.snapshot().read(STATUS_LOG.history, [202401])
    assert_rows(january_df.select("order_id", "status_id"), [(2, 10)])

    assert load_events(warehouse, (1, 12, 2 * MONTH_SECONDS)) == MergeCounts(1, 2, 2, 1)
    assert_rows(
        warehouse.history(STATUS_LOG)
        .filter("order_id = 1")
        .select("status_id", "valid_to_dttm"),
        [(10, at(49)), (11, at(2 * MONTH_SECONDS - 1)), (12, OPEN_END)],
    )


def test_history_can_be_partitioned_by_day(warehouse):
    daily_feed = replace(STATUS_LOG, filed_by=date_id, key_buckets=1000)
    load_events(warehouse, (1, 10, 0), (1, 11, 86_400), feed=daily_feed)
    assert load_events(warehouse, (1, 12, 2 * 86_400), feed=daily_feed) == MergeCounts(
        1, 1, 1, 1
    )
    partitions = warehouse.snapshot().tables[daily_feed.history].paths.values()
    assert sorted(partition for partition in partitions if partition > 0) == [
        20240102,
        20240103,
    ]


def test_same_second_events_are_deduplicated_and_later_load_wins(spark, warehouse):
    def load_event(status_id, operation, created_second):
        log_df = table(
            spark, "status_log", [(1, status_id, at(created_second), operation, at(60))]
        )
        return warehouse.load({STATUS_LOG: log_df}, NEXT_LOAD).tasks[0].counts

    load_event(10005, "I", 0)
    assert load_event(10005, "U", 1) == MergeCounts()
    assert load_event(10002, "I", 0) == MergeCounts(1, 1, 1, 1)
    history_df = warehouse.history(STATUS_LOG).select("status_id", "valid_to_dttm")
    assert_rows(history_df, [(10005, at(59)), (10002, OPEN_END)])


def test_rerun_jobs_return_only_newly_added_rows(spark, small_tables, warehouse):
    assert loads.warehouse_load_run_csv(spark, small_tables, warehouse.root).count() > 0
    assert (
        loads.warehouse_load_run_csv(spark, small_tables, warehouse.root).count() == 0
    )
    audit_df = loads.load_audit(spark, small_tables, warehouse.root).select(
        "task_name", "rows_found"
    )
    assert_rows(audit_df, [("status_hist", 0), ("assignment_hist", 0)])


def test_merge_that_loses_rows_is_not_committed(warehouse, monkeypatch):
    load_events(warehouse, *((order_id, 10, 0) for order_id in range(1, 41)))
    monkeypatch.setattr(Reach, "outside", lambda self, stored_df: stored_df.limit(0))
    with pytest.raises(RuntimeError, match="do not reconcile"):
        load_events(warehouse, (1, 11, 5))
    assert warehouse.history(STATUS_LOG).count() == 40


@pytest.mark.parametrize(
    ("records", "why"),
    [
        (["1,a,{}", "2,b,{x}"], "malformed"),
        (["1,a,{}", "1,b,{}"], "repeated"),
        ([",a,{}"], "null"),
    ],
)
def test_invalid_dimension_snapshot_is_rejected_and_logged(
    spark, warehouse, records, why
):
    def load_snapshot(lines, second):
        rows = [
            ("file", line_number, line)
            for line_number, line in enumerate(lines, start=1)
        ]
        raw_df = table(
            spark, "file_name string, file_position bigint, record_text string", rows
        )
        parsed_df = parse_records(raw_df, STATUS_DICT.record_schema())
        warehouse.load({STATUS_DICT: parsed_df}, at(second))

    load_snapshot(["7,kept,{7}"], 0)
    load_snapshot(records, 100)
    assert_rows(
        warehouse.history(STATUS_DICT).select("status_id", "valid_to_dttm"),
        [(7, OPEN_END)],
    )
    assert (
        warehouse.read(logs.TASK_LOG).filter(col("refusal").contains(why)).count() == 1
    )


def test_repaired_history_passes_checks_and_accepts_new_loads(warehouse):
    load_events(warehouse, (1, 10, 0), (1, 11, 0), (None, 10, 0))
    assert warehouse.repair(STATUS_LOG) == 2
    quarantined_df = warehouse.read(STATUS_LOG.side_table).select(
        "order_id", "status_id", "reason"
    )
    assert_rows(quarantined_df, [(1, 10, "duplicate_key"), (None, 10, "null_key")])
    assert load_events(warehouse, (1, 12, 5)) == MergeCounts(1, 1, 1, 1)
    report_df = warehouse.check(NEXT_LOAD, [STATUS_LOG])
    assert_rows(report_df, [(STATUS_LOG.history, NEXT_LOAD, 0, 0, 0)])


def test_stage_and_export_overwrite_existing_data(spark, warehouse):
    for name in ("old", "new"):
        employees_df = table(spark, EMPLOYEE_DICT.columns, [(1, name, True, 30)])
        assert warehouse.stage({EMPLOYEE_DICT: employees_df}, NEXT_LOAD) == [1]
        assert warehouse.export({EMPLOYEE_DICT: employees_df}) == [1]
    assert_rows(warehouse.read(EMPLOYEE_DICT.stage).select("employee_name"), [("new",)])
    export_dir = warehouse.export_folder(EMPLOYEE_DICT)
    assert_rows(
        read_records(spark, export_dir).select("record_text"), [("1,new,t,30",)]
    )


def test_new_source_table_requires_only_feed_definition(spark, warehouse):
    price_feed = Feed(
        name="price_log",
        history="price_hist",
        columns="shop string, item bigint, price double",
        spec=HistorySpec(
            keys=("shop", "item"), attributes=("price",), changed_at="changed"
        ),
        is_log=True,
        source_name="shops",
    )
    schema = f"{price_feed.columns}, create_dttm timestamp, operation_type string, changed timestamp"
    for price, second in ((2.5, 60), (1.5, 0)):
        log_df = table(spark, schema, [("north", 1, price, at(0), "U", at(second))])
        warehouse.load({price_feed: log_df}, NEXT_LOAD, route="csv")
    history_df = warehouse.history(price_feed).select(
        "price", "valid_to_dttm", "src_name"
    )
    assert_rows(history_df, [(1.5, at(59), "shops"), (2.5, OPEN_END, "shops")])


def test_staged_row_is_smaller_on_disk_than_its_hex_hash(spark, warehouse):
    rows = [(order_id, 10, at(0), "U", at(order_id)) for order_id in range(20_000)]
    warehouse.load(
        {STATUS_LOG: table(spark, "status_log", rows)}, NEXT_LOAD, route="csv"
    )
    file_uris = map(urlparse, warehouse.read(STATUS_LOG.stage).inputFiles())
    assert sum(Path(uri.path).stat().st_size for uri in file_uris) < 64 * len(rows)
