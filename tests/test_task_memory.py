"""Test that per-task memory stays bounded: small partitions, narrow rows and no row duplication."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from chronomart import limits
from chronomart.operators.history import scd2_from_cdc
from chronomart.operators.quality import check_log_sequence
from chronomart.plans.current_orders import assignee_at_change
from chronomart.plans.feeds import STATUS_LOG
from tests.support import OPEN_END, T0, assert_rows, at, get_query_plan, settings, table

TASK_ROWS = 200
EVENTS = range(2000)


@pytest.fixture(autouse=True)
def small_tasks(spark):
    row_limits = {
        limit.name: str(TASK_ROWS)
        for limit in (limits.ROWS_PER_TASK, limits.HOT_KEY_ROWS)
    }
    with settings(spark, {**row_limits, "spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_initial_scd2_build_shuffles_events_instead_of_wider_versions(spark):
    updates = [(1, 10, T0, "U", at(2 * n)) for n in EVENTS]
    deleted_at = at(2 * len(EVENTS))
    log_df = table(spark, "status_log", [*updates, (1, 10, T0, "D", deleted_at)])
    history_df = scd2_from_cdc(log_df, STATUS_LOG.spec, T0)
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", get_query_plan(history_df))
    assert shuffle_inputs
    assert not any("deleted_" in columns for columns in shuffle_inputs)
    expected = [(1, 10, at(2 * n), at(2 * n + 1), False, None, None) for n in EVENTS]
    tombstone = (1, 10, deleted_at, OPEN_END, True, T0, None)
    assert_rows(
        history_df.select(*STATUS_LOG.spec.history_columns), [*expected, tombstone]
    )


def get_max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_assignee_lookup_distributes_same_second_changes_across_tasks(spark):
    log_df = table(spark, "status_log", [(1, n, T0, "U", at(5)) for n in EVENTS])
    assignments = [(1, employee_id, T0, "U", at(5)) for employee_id in range(500)]
    assignments = table(
        spark, "assignment_log", [*assignments, (1, 900, T0, "U", at(6))]
    )
    result_df = assignee_at_change(
        log_df, assignments, table(spark, "assignment_hist", [])
    )
    assert get_max_partition_rows(result_df) < 3 * TASK_ROWS
    assert_rows(result_df, [(1, n, "U", at(5), 499, at(5)) for n in EVENTS])


def test_log_sequence_check_distributes_hot_key_violations_across_tasks(spark):
    inserts = [(1, 10, T0, "I", at(n)) for n in EVENTS]
    matched_update, orphan_update = ((order_id, 10, T0, "U", T0) for order_id in (2, 3))
    log_df = table(spark, "status_log", [*inserts, matched_update, orphan_update])
    versions = [
        (order_id, 10, T0, OPEN_END, False, None, "old") for order_id in (1, 2, 2, None)
    ]
    violations_df = check_log_sequence(
        log_df, table(spark, "status_hist", versions), STATUS_LOG.spec
    )
    assert get_max_partition_rows(violations_df) < 3 * TASK_ROWS
    expected = [(*event, "I", "insert_on_live") for event in inserts[1:]]
    assert_rows(violations_df, [*expected, (*orphan_update, None, "no_insert")])
