"""Test overlap aggregates against brute force and on inputs too large for a pairwise join."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, struct, timestamp_seconds

from chronomart.functions.times import EPOCH
from chronomart.operators.overlap_totals import summarize_overlaps
from chronomart.plans import daily, reports, staffing
from chronomart.plans.feeds import Histories
from chronomart.sources.scratch import materialize
from tests.support import OPEN_END, T0, assert_rows, at, table

VERSION_COUNT = 100_000
PAIR_COUNT = VERSION_COUNT**2
NOW = T0 + timedelta(days=2)


def test_summarize_overlaps_matches_brute_force(spark, either_plan):
    rng = random.Random(0)

    def generate_versions():
        bounds = [None, *range(25)]
        return [
            (rng.choice([1, 1, 2, None]), *rng.choices(bounds, k=2), n)
            for n in range(120)
        ]

    def overlaps(a, b):
        if None in a + b or a[0] != b[0] or a[1] > a[2] or b[1] > b[2]:
            return False
        return a[1] == b[1] or (a[1] < b[2] and b[1] < a[2])

    def make_df(rows, value_column):
        schema = f"k int, valid_from_dttm timestamp, valid_to_dttm timestamp, {value_column} int"
        return table(
            spark, schema, [(k, at(start), at(end), n) for k, start, end, n in rows]
        )

    left = generate_versions()
    right = generate_versions()
    expected = []
    for row in left:
        matches = [right_row for right_row in right if overlaps(row, right_row)]
        first_match = min(((at(start), n) for _, start, _, n in matches), default=None)
        max_end = at(max((right_row[2] for right_row in matches), default=None))
        expected.append(
            (
                row[3],
                len(matches),
                sum(right_row[3] for right_row in matches),
                max_end,
                first_match,
            )
        )
    rank_key = struct("valid_from_dttm", "n")
    summary = summarize_overlaps(
        make_df(left, "id"), make_df(right, "n"), ["k"], ["n"], rank_key
    )
    assert_rows(
        summary.select("id", "partners", "n", "partners_end", "first_partner"), expected
    )


@pytest.fixture(scope="module")
def all_open(spark):
    """Build histories for one order with open-ended versions starting one second apart."""

    def make_history(column, value):
        return materialize(
            spark.range(VERSION_COUNT).select(
                lit(1).cast("long").alias("order_id"),
                lit(value).cast("long").alias(column),
                timestamp_seconds(col("id") + int(T0.timestamp())).alias(
                    "valid_from_dttm"
                ),
                lit(OPEN_END).alias("valid_to_dttm"),
                lit(False).alias("deleted_flg"),
                lit(None).cast("timestamp").alias("deleted_dttm"),
            )
        )

    scd2_metadata = (EPOCH, OPEN_END, False, None, "old")
    return Histories(
        make_history("status_id", 10001),
        make_history("employee_id", 5),
        table(spark, "status_dict_hist", [(10001, "new", [], *scd2_metadata)]),
        table(spark, "employee_hist", [(5, "E", True, 30, *scd2_metadata)]),
    )


def test_order_and_employee_stats_count_ten_billion_pairs(all_open):
    orders = reports.order_stats(reports.build_weighted_versions(all_open, NOW), NOW)
    assert_rows(
        orders.select("last_emp", "employee_num", "avg_age_num"),
        [("E", 1, Decimal(30))],
    )
    employees = reports.employee_stats(all_open, NOW)
    assert_rows(
        employees.select("orders_num", "unfulfilled_num"), [(PAIR_COUNT, PAIR_COUNT)]
    )


def test_daily_reports_count_ten_billion_pairs(all_open):
    version_counts = daily.VersionTallies.of(all_open, NOW.date())
    expected = [
        (20240101, 86_400 * VERSION_COUNT),
        (20240102, PAIR_COUNT),
        (20240103, PAIR_COUNT),
    ]
    assert_rows(
        daily.daily_order_stats(version_counts).select("date_id", "order_num"), expected
    )
    assert_rows(
        daily.daily_staff_stats(version_counts).select("date_id", "employee_num"),
        expected,
    )


def test_reports_with_empty_results_avoid_join_explosion(all_open):
    assert_rows(staffing.double_assignments(all_open.assignments), [])
    assert_rows(reports.state_report_differences(all_open, NOW), [])
