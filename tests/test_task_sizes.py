"""Test that task count scales with table size, keeping task size bounded and results unchanged."""

import re

import pytest

from chronomart import limits
from chronomart.queries import (
    change_data,
    checks,
    read_expected_sql,
    histories,
    streams,
)
from chronomart.sources.tables import read_table
from chronomart.sources.upserts import PartitionedTable
from tests.support import assert_matches_sql, get_query_plan, settings

TASK_ROWS = 200


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(
        spark, {limits.ROWS_PER_TASK.name: str(TASK_ROWS), limits.BULK_KEYS.name: "0"}
    ):
        yield


def assert_small_tasks(df, row_count):
    """Assert the order_id shuffle has enough partitions for `row_count` and AQE cannot coalesce them."""
    shuffle_pattern = r"hashpartitioning\(order_id#\w+, (\d+)\), REPARTITION_BY_NUM"
    assert (
        int(re.search(shuffle_pattern, get_query_plan(df))[1]) * TASK_ROWS >= row_count
    )


def test_large_batch_rebuilds_timeline_in_small_tasks(spark, small_tables, monkeypatch):
    def check_and_write(table, df):
        assert_small_tasks(df, df.count() // 2)
        return original_write(table, df)

    original_write = PartitionedTable._write
    monkeypatch.setattr(PartitionedTable, "_write", check_and_write)
    monkeypatch.delattr(PartitionedTable, "exchange")
    timeline_df = streams.stream_order_timeline(spark, small_tables)
    assert_matches_sql(
        timeline_df, small_tables, read_expected_sql("stream_order_timeline")
    )


def test_initial_scd2_build_uses_small_tasks(spark, small_tables):
    result_df = histories.scd2_from_cdc(spark, small_tables)
    assert_small_tasks(
        result_df, read_table(spark, small_tables, "status_log").dropna().count()
    )
    assert_matches_sql(result_df, small_tables, read_expected_sql("scd2_from_cdc"))


def test_assignee_lookup_uses_small_tasks(spark, small_tables):
    result_df = change_data.change_assignee_lookup(spark, small_tables)
    assert_small_tasks(
        result_df, read_table(spark, small_tables, "status_log").dropna().count()
    )
    assert_matches_sql(
        result_df, small_tables, read_expected_sql("change_assignee_lookup")
    )


def test_log_sequence_check_uses_small_tasks(spark, small_tables):
    result_df = checks.check_log_sequence(spark, small_tables)
    assert_small_tasks(
        result_df, read_table(spark, small_tables, "status_log").dropna().count()
    )
    assert_matches_sql(result_df, small_tables, read_expected_sql("check_log_sequence"))
