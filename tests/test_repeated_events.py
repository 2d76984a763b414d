"""Test that a heavily duplicated event does not increase task size for the remaining rows."""

import re

import pyarrow.parquet as pq
import pytest

from chronomart import limits
from chronomart.queries import change_data, checks, read_expected_sql, histories
from chronomart.sources.tables import SCHEMAS, table_path
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    at,
    get_query_plan,
    settings,
)

TASK_ROWS = 100
ORDERS = range(300)
STEPS = ((10, "I", 0), (20, "U", 60), (30, "I", 180))
CUTOFF = 200_000


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(
        spark,
        {limits.ROWS_PER_TASK.name: str(TASK_ROWS), limits.HOT_KEY_ROWS.name: "200"},
    ):
        yield


@pytest.fixture(scope="module")
def piled_tables(tmp_path_factory) -> str:
    """Write synthetic orders with the same event sequence, plus 1,000 duplicates of one event."""
    data_dir = tmp_path_factory.mktemp("piled")
    events = [
        (order_id, status_id, at(0), operation, at(order_id * 1000 + offset_seconds))
        for order_id in ORDERS
        for status_id, operation, offset_seconds in STEPS
    ]
    rows_by_table = {
        "status_log": events + [events[4]] * 1000,
        "assignment_log": [
            (order_id, 7, at(0), "I", at(order_id * 1000 + 30)) for order_id in ORDERS
        ],
    }
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            table_path(data_dir, name),
        )
    return str(data_dir)


def assert_small_tasks(df):
    """Assert that deduplication and windowing each use a fixed, large enough partition count."""
    shuffle_pattern = r"hashpartitioning\(order_id#\w+, _is_hot#\w+, _slice#\w+, (\d+)\), REPARTITION_BY_N"
    partition_counts = [
        int(count) for count in re.findall(shuffle_pattern, get_query_plan(df))
    ]
    assert len(partition_counts) >= 2
    assert min(partition_counts) * TASK_ROWS >= len(ORDERS) * len(STEPS)


def test_initial_scd2_load_uses_small_tasks(spark, piled_tables):
    result = histories.scd2_from_cdc(spark, piled_tables)
    assert_small_tasks(result)
    assert_matches_sql(result, piled_tables, read_expected_sql("scd2_from_cdc"))


def test_assignee_lookup_uses_small_tasks(spark, piled_tables):
    result = change_data.change_assignee_lookup(spark, piled_tables)
    assert_small_tasks(result)
    assert_matches_sql(
        result, piled_tables, read_expected_sql("change_assignee_lookup")
    )


def test_log_sequence_check_uses_small_tasks(spark, piled_tables):
    result = checks.check_log_sequence(spark, piled_tables)
    assert_small_tasks(result)
    assert_matches_sql(result, piled_tables, read_expected_sql("check_log_sequence"))
