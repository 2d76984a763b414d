"""Test two orders end to end, from change logs to reports, against hand-computed results."""

from dataclasses import replace

import pytest

from chronomart import Warehouse
from chronomart.functions.times import utc
from chronomart.operators.history import scd2_merge_snapshot
from chronomart.plans import reports
from chronomart.plans.feeds import (
    ASSIGNMENT_LOG,
    EMPLOYEE_DICT,
    STATUS_DICT,
    STATUS_LOG,
    Histories,
)
from tests.support import assert_rows, table


def jan_timestamp(day_and_time):
    return utc(f"2024-01-0{day_and_time}")


NOW = jan_timestamp("3 23:00")
EMPLOYEES = [(20001, "E1", False, 30), (20002, "E2", True, 40), (20003, "E3", True, 50)]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    def make_log(name, *events):
        rows = [
            (order_id, value, None, operation, jan_timestamp(event_time))
            for order_id, value, operation, event_time in events
        ]
        return table(spark, name, rows)

    statuses = [(10001, "unfulfilled", [10002]), (10002, "collected", [10003])]
    sources = {
        STATUS_LOG: make_log(
            "status_log",
            (1, 10001, "I", "1 08:00"),
            (1, 10002, "U", "2 12:00"),
            (2, 10001, "I", "1 18:00"),
            (2, 10001, "D", "3 03:00"),
        ),
        ASSIGNMENT_LOG: make_log(
            "assignment_log",
            (1, 20001, "I", "1 08:00"),
            (1, 20002, "U", "2 20:00"),
            (2, 20002, "I", "1 18:00"),
            (2, 20002, "D", "3 03:00"),
        ),
        STATUS_DICT: table(spark, STATUS_DICT.columns, statuses),
        EMPLOYEE_DICT: table(spark, EMPLOYEE_DICT.columns, EMPLOYEES),
    }
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("two_orders"))
    warehouse.run(sources, NOW)
    return warehouse.snapshot()


@pytest.fixture
def renamed(spark, stored):
    """Return the histories after employee E2 is renamed at noon on the last day."""
    histories = Histories.read(stored.read)
    employee_snapshot = table(
        spark,
        EMPLOYEE_DICT.columns,
        [EMPLOYEES[0], (20002, "E2b", True, 40), EMPLOYEES[2]],
    )
    employees = scd2_merge_snapshot(
        histories.employees,
        employee_snapshot,
        EMPLOYEE_DICT.spec,
        jan_timestamp("3 12:00"),
    )
    return replace(histories, employees=employees)


def test_employee_rename_duplicates_orders_only_in_timeline_state(renamed):
    timeline = reports.order_timeline(
        reports.build_assigned_versions(renamed), renamed.employees
    )
    assert_rows(
        reports.order_state(timeline, NOW).groupBy("order_id").count(), [(1, 2), (2, 2)]
    )
    assert_rows(
        reports.order_state_direct(renamed, NOW).select("order_id"), [(1,), (2,)]
    )
    differences = reports.state_report_differences(renamed, NOW)
    assert_rows(differences, [(1, 2, 1), (2, 2, 1)])


def test_employee_stats_exclude_assignments_ended_before_rename(renamed):
    stats = reports.employee_stats(renamed, NOW).select("employee_name", "orders_num")
    assert_rows(stats, [("E1", 2), ("E2b", 2), ("E3", 0)])
