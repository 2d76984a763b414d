from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from chronomart.operators.quality import quality_report
from chronomart.plans import loading, logs
from chronomart.plans.feeds import STATUS_LOG
from chronomart.sources.tables import SCHEMAS, read_table, table_path
from chronomart.streaming import events, histories, latest
from tests.support import OPEN_END, assert_rows, at, folders_read, table, to_tuples

SPEC = STATUS_LOG.spec
YEAR_SECONDS = 366 * 86_400


class FileStreamSource:
    """A streaming source backed by a directory of Parquet files."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.name = name
        self.path = folder / name
        self.path.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[name]).parquet(str(self.path))

    def put(self, *rows):
        table(self.spark, self.name, rows).coalesce(1).write.mode("append").parquet(
            str(self.path)
        )

    def send(self, *changes):
        """Append CDC events for order 1, given as (value, operation, second) tuples."""
        self.put(
            *(
                (1, value, at(0), operation, at(second))
                for value, operation, second in changes
            )
        )


@pytest.fixture
def statuses(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "status_log")


@pytest.fixture
def assignments(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "assignment_log")


def make_empty_history(stream_df):
    return table(stream_df.sparkSession, "status_hist", [])


def delete_last_checkpoint_commit(warehouse, job):
    """Simulate a crash between publishing a batch and committing it to the checkpoint."""
    commits_dir = Path(
        warehouse.root.removeprefix("file:"), "_streams", job.name, "commits"
    )
    last_batch_id = max(
        path.name for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


def test_replayed_batch_is_loaded_and_logged_exactly_once(warehouse, statuses):
    job = histories.incremental_load(statuses.stream, STATUS_LOG)
    statuses.send((11, "U", YEAR_SECONDS))
    job.catch_up(warehouse)
    delete_last_checkpoint_commit(warehouse, job)
    statuses.send((11, "U", YEAR_SECONDS), (10, "I", 0))
    job.catch_up(warehouse)

    history_df = warehouse.history(STATUS_LOG).select("status_id", "valid_to_dttm")
    assert_rows(history_df, [(10, at(YEAR_SECONDS - 1)), (11, OPEN_END)])
    task_log_df = warehouse.read(logs.TASK_LOG).select("rows_staged", "rows_found")
    assert_rows(task_log_df, [(1, 1), (2, 1)])
    assert warehouse.read(logs.CHECK_LOG).count() == 2


def test_failed_batch_is_loaded_after_restart(warehouse, statuses, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError("machine lost")

    job = histories.incremental_load(statuses.stream, STATUS_LOG)
    statuses.send((10, "I", 0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(loading, "load_audit", raise_connection_error)
        job.catch_up(warehouse)
    assert not warehouse.snapshot().tables
    job.catch_up(warehouse)
    assert warehouse.history(STATUS_LOG).count() == 1


def test_events_are_deduplicated_after_crash_recovery(spark, warehouse, statuses):
    history_df = table(
        spark, "status_hist", [(1, 9, at(0), OPEN_END, False, None, "old")]
    )
    job = events.new_events(statuses.stream, history_df, SPEC)
    statuses.send((9, "I", 0), (None, "U", 5), (11, "U", YEAR_SECONDS))
    job.catch_up(warehouse)
    delete_last_checkpoint_commit(warehouse, job)
    statuses.send((None, "U", 5), (12, "U", 6), (13, "U", None))
    job.catch_up(warehouse)
    assert_rows(
        warehouse.read(events.NEW_EVENTS).select("status_id"), [(None,), (11,), (12,)]
    )


def test_running_query_counts_events_arriving_a_year_late(warehouse, statuses):
    query = events.change_counts(statuses.stream, SPEC).start(
        warehouse, every="200 milliseconds"
    )
    try:
        for batch in (
            [(1, "I", 0), (1, "U", YEAR_SECONDS)],
            [(1, "D", 599), (1, "U", None)],
        ):
            statuses.send(*batch)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        warehouse.read(events.CHANGE_COUNTS),
        [(at(0), 1, 0, 1, 0), (at(YEAR_SECONDS), 0, 1, 0, 0)],
    )


def test_stale_event_does_not_restore_deleted_order(warehouse, statuses):
    job = latest.current_state(statuses.stream, SPEC)
    steps = [
        ((10, "D", 50), []),
        ((11, "U", 40), []),
        ((12, "I", YEAR_SECONDS), [(12,)]),
    ]
    for change, expected in steps:
        statuses.send(change)
        job.catch_up(warehouse)
        assert_rows(
            latest.read_current_state(warehouse, SPEC).select("status_id"), expected
        )


def test_late_events_correct_the_timeline(warehouse, statuses, assignments):
    job = histories.order_timeline(statuses.stream, assignments.stream)
    assignments.send((5, "I", 10), (5, "D", 40))
    statuses.send((11, "U", 30))
    job.catch_up(warehouse)
    statuses.send((10, "I", 20), (12, "U", 35))
    job.catch_up(warehouse)
    assert_rows(
        histories.read_timeline(warehouse).drop("order_id", "deleted_flg"),
        [
            (at(20), at(29), 10, 5),
            (at(30), at(34), 11, 5),
            (at(35), at(39), 12, 5),
            (at(40), OPEN_END, 12, None),
        ],
    )


def test_cascade_is_matched_regardless_of_arrival_order(
    warehouse, statuses, assignments
):
    job = events.cascade_check(statuses.stream, assignments.stream)
    statuses.send((10, "I", 0), (10, "I", 2 * YEAR_SECONDS))
    assignments.send(
        (5, "D", YEAR_SECONDS + 3600),
        (5, "I", 2 * YEAR_SECONDS + 3601),
        (5, "I", 2 * YEAR_SECONDS - 1),
    )
    job.catch_up(warehouse)
    statuses.send((10, "D", YEAR_SECONDS))
    assignments.send((5, "I", 7), (5, "I", 9))
    job.catch_up(warehouse)
    assert_rows(
        events.read_cascades(warehouse).select("updated_dttm", "lag_seconds"),
        [(at(0), 7), (at(YEAR_SECONDS), 3600), (at(2 * YEAR_SECONDS), None)],
    )


def test_late_quote_is_forward_filled_only_until_next_quote(spark, warehouse, tmp_path):
    quotes = FileStreamSource(spark, tmp_path, "rate_quotes")
    job = latest.rate_calendar(quotes.stream, through=date(2024, 1, 5))
    quotes.put((1, "A", datetime(2024, 1, 4), 4.0), (2, "A", datetime(2024, 1, 5), 5.0))
    job.catch_up(warehouse)
    quotes.put((3, "A", datetime(2024, 1, 2), 2.0), (4, "A", datetime(2024, 1, 5), 0.5))
    job.catch_up(warehouse)
    assert_rows(
        latest.read_rate_calendar(warehouse).select("weekday", "quote_value"),
        [("Tuesday", 2.0), ("Wednesday", 2.0), ("Thursday", 4.0), ("Friday", 0.5)],
    )


def test_each_batch_logs_quality_results_for_full_history(
    spark, warehouse, statuses, hostile_tables
):
    warehouse.adopt({STATUS_LOG: table_path(hostile_tables, STATUS_LOG.history)})
    rows = to_tuples(read_table(spark, hostile_tables, STATUS_LOG.name))
    sample_rows = [row for row in rows if (row[0] or 0) % 3 == 0]
    clock_ticks = iter(range(4))
    job = histories.incremental_load(
        statuses.stream, STATUS_LOG, lambda: at(next(clock_ticks))
    )
    for batch_id, batch in enumerate(
        [sample_rows[:5], sample_rows[::2], sample_rows, rows[::3]]
    ):
        statuses.put(*batch)
        job.catch_up(warehouse)
        full_report_df = quality_report(
            {"status_hist": warehouse.history(STATUS_LOG)}, SPEC.keys, at(batch_id)
        )
        (expected,) = to_tuples(full_report_df)
        assert expected in to_tuples(warehouse.read(logs.CHECK_LOG))
        assert batch_id == 3 or min(expected[2:]) > 0


@pytest.mark.parametrize(
    ("make", "name"),
    [
        (lambda df, _: histories.incremental_load(df, STATUS_LOG), STATUS_LOG.history),
        (histories.order_timeline, histories.TIMELINE),
        (events.cascade_check, events.CASCADES),
        (
            lambda df, _: events.new_events(df, make_empty_history(df), SPEC),
            events.NEW_EVENTS,
        ),
    ],
)
def test_in_order_batch_prunes_past_month_partitions(
    warehouse, statuses, assignments, make, name
):
    job = make(statuses.stream, assignments.stream)
    statuses.send((10, "I", 0), (10, "D", 5))
    job.catch_up(warehouse)
    january_paths = warehouse.snapshot().tables[name].within([202401]).paths
    statuses.send((11, "I", YEAR_SECONDS + 86_400))
    with folders_read() as scanned_paths:
        job.catch_up(warehouse)
    assert january_paths and not scanned_paths & january_paths.keys()
    assert january_paths.keys() < warehouse.snapshot().tables[name].paths.keys()


def test_current_state_reads_only_affected_buckets(warehouse, statuses):
    job = latest.current_state(statuses.stream, SPEC)
    statuses.put(*((order_id, 10, at(0), "I", at(0)) for order_id in range(60)))
    job.catch_up(warehouse)
    paths_before = warehouse.snapshot().tables[latest.LAST_EVENTS].paths
    statuses.send((11, "U", 5))
    with folders_read() as scanned_paths:
        job.catch_up(warehouse)
    assert len(scanned_paths & paths_before.keys()) == 1 < len(paths_before)
