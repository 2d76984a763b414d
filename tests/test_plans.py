"""Test query plan properties that affect performance on a large cluster."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import lit

from chronomart import limits
from chronomart.operators import cdc
from chronomart.operators.history import mark_contiguous_keys
from chronomart.operators.joins import join_null_safe
from chronomart.operators.overlap import overlap_join
from chronomart.operators.quality import count_findings
from chronomart.operators.temporal import expand_to_days, point_in_time_join
from chronomart.plans.feeds import STATUS_LOG
from chronomart.queries import accounts, change_data, checks, histories, rates
from chronomart.sources.scratch import materialize
from chronomart.sources.tables import read_table
from tests.support import OPEN_END, T0, assert_rows, at, get_query_plan, settings, table

SKEW_SENSITIVE_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (histories.status_as_of, 0),
        (histories.scd2_from_cdc, 1),
        (histories.history_compaction, 1),
        (histories.temporal_intersect, 2),
        (change_data.change_assignee_lookup, 1),
        (checks.check_continuity, 2),
        (accounts.account_audit_by_bank, 1),
        (rates.fill_forward_carry_in, 2),
        (rates.rate_monthly_summary, 2),
    ],
)
def test_number_of_shuffles(spark, small_tables, job, shuffles):
    assert get_query_plan(job(spark, small_tables)).count(") Exchange") == shuffles


def test_point_in_time_filter_is_pushed_down(spark, small_tables):
    plan = get_query_plan(histories.status_as_of(spark, small_tables))
    assert "LessThanOrEqual(valid_from_dttm" in plan
    assert "GreaterThanOrEqual(valid_to_dttm" in plan


def test_expand_to_days_does_not_shuffle_expanded_rows(spark, small_tables):
    history = read_table(spark, small_tables, "status_hist")
    plan = get_query_plan(
        expand_to_days(history, date(2025, 1, 31), carry_by=["order_id"])
    )
    assert plan.index("Generate") < plan.index("Exchange")


def test_expand_to_days_uses_one_shuffle_and_no_join(spark, small_tables):
    history = read_table(spark, small_tables, "status_hist")
    plan = get_query_plan(
        expand_to_days(history, date(2025, 1, 31), carry_by=["order_id"])
    )
    assert plan.count(") Exchange") == 1 and "Join" not in plan


def test_sample_orders_uses_top_k_without_full_sort(spark, small_tables):
    assert "TakeOrderedAndProject" in get_query_plan(
        change_data.sample_orders(spark, small_tables)
    )


def test_account_audit_codegen_stays_below_jit_method_size_limit(spark, small_tables):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = get_query_plan(
            accounts.account_audit_by_bank(spark, small_tables), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_join_with_group_totals_uses_aqe_skew_join(spark):
    df = spark.range(50_000).selectExpr("id", "if(id % 100 = 0, id, 0) AS k")
    joined = (
        join_null_safe(df, df.groupBy("k").count(), ["k"], "left").groupBy("k").max()
    )
    with settings(spark, SKEW_SENSITIVE_CONF):
        joined.collect()
    assert "skew=true" in get_query_plan(joined)


@pytest.mark.parametrize(
    "join",
    [
        lambda df, employees: overlap_join(
            df, employees, ["employee"], right_is_dictionary=True
        ),
        lambda df, employees: point_in_time_join(
            df, [(employees, ["employee"])], [T0], "inner"
        ),
    ],
)
def test_join_with_non_broadcast_dimension_uses_aqe_skew_join(spark, join):
    validity_columns = {"valid_from_dttm": lit(T0), "valid_to_dttm": lit(OPEN_END)}
    df = spark.range(50_000).selectExpr("id", "if(id % 100 = 0, id, 0) AS employee")
    employees = spark.range(50_000).toDF("employee")
    joined = (
        join(df.withColumns(validity_columns), employees.withColumns(validity_columns))
        .groupBy("employee")
        .max("id")
    )
    with settings(spark, SKEW_SENSITIVE_CONF):
        joined.collect()
    assert "skew=true" in get_query_plan(joined)


def test_count_findings_does_not_reshuffle_by_key_and_start_time(spark, small_tables):
    history = read_table(spark, small_tables, "status_hist").withColumn(
        "order_id", lit(1)
    )
    with settings(spark, {limits.HOT_KEY_ROWS.name: "500"}):
        plan = get_query_plan(count_findings(materialize(history), ["order_id"]))
    assert "_slice" in plan
    assert not re.search(
        r"hashpartitioning\(order_id#\w+, valid_from_dttm#\d+, \d+\)", plan
    )


def test_cdc_increment_skips_join_for_events_newer_than_history(spark):
    history = table(
        spark, "status_hist", [(1, 10, at(5), OPEN_END, False, None, "old")]
    )
    late_event, loaded_event, new_event = (
        (1, 10, T0, "U", at(second)) for second in (4, 5, 6)
    )
    log = table(spark, "status_log", [late_event, loaded_event, new_event] * 2)
    with patch.object(cdc, "join_null_safe", wraps=join_null_safe) as join_spy:
        assert_rows(
            cdc.cdc_increment(log, history, STATUS_LOG.spec), [late_event, new_event]
        )
    assert_rows(
        join_spy.call_args.args[0].select("updated_dttm").distinct(),
        [(at(4),), (at(5),)],
    )


def test_mark_contiguous_keys_avoids_shuffle_with_few_invalid_keys(spark):
    versions = [
        (1, at(0), at(4)),
        (1, at(5), OPEN_END),
        (2, at(0), at(3)),
        (None, at(0), at(3)),
    ]
    rows = [(key, 10, start, end, False, None, "old") for key, start, end in versions]
    flagged = mark_contiguous_keys(table(spark, "status_hist", rows), STATUS_LOG.spec)
    assert ") Exchange" not in get_query_plan(flagged)
    expected = [(1, True), (1, True), (2, False), (None, False)]
    assert_rows(flagged.select("order_id", "lined_up"), expected)
