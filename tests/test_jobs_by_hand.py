"""Test job handling of ties, nulls and boundaries against hand-computed results on small inputs.

Timestamps are in January 2025, which began on a Wednesday. The last load was on the 31st at 23:00.
Names and account numbers are synthetic.
"""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from chronomart.functions.times import EPOCH, utc
from chronomart.queries import accounts, checks, rates, staffing, streams
from chronomart.sources.tables import SCHEMAS, table_path
from tests.support import OPEN_END, make_arrow_table, assert_rows

HOUR, DAY = 3600, 86_400


def jan_timestamp(day, time="00:00:00"):
    return utc(f"2025-01-{day:02} {time}")


def version(*values, deleted=False):
    """Build a history row from its key, attributes and validity bounds."""
    return (*values, deleted, None, "test")


def make_order_versions(order_id, *values, first_day=1):
    """Build one full-day version per value on consecutive days; a negative value marks a delete."""
    return [
        version(
            order_id,
            x and abs(x),
            jan_timestamp(day),
            jan_timestamp(day, "23:59:59"),
            deleted=(x or 0) < 0,
        )
        for day, x in enumerate(values, first_day)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables):
        for name, schema in SCHEMAS.items():
            pq.write_table(
                make_arrow_table(schema, tables.get(name, [])),
                table_path(tmp_path, name),
            )
        return job(spark, str(tmp_path))

    return run_job


def test_daily_workload_uses_inclusive_bounds_and_ends_on_last_load_date(run):
    rows = [version(1, 5, jan_timestamp(29, "23:59:50"), jan_timestamp(30))] * 2
    rows += [version(2, 5, jan_timestamp(30, "12:00"), OPEN_END)]
    rows += [
        version(3, 5, jan_timestamp(30), OPEN_END, deleted=True),
        version(None, 5, jan_timestamp(30), OPEN_END),
    ]
    rows += [
        version(4, 5, jan_timestamp(30), jan_timestamp(29)),
        version(4, None, jan_timestamp(30), OPEN_END),
    ]
    assert_rows(
        run(staffing.employee_daily_workload, assignment_hist=rows),
        [
            (5, 20250129, 1, 0, 1, 10),
            (5, 20250130, 2, 1, 1, 12 * HOUR + 1),
            (5, 20250131, 1, 1, 1, DAY),
        ],
    )


def test_time_in_status_counts_overlapping_seconds_once(run):
    statuses = [version(1, 10, jan_timestamp(30), jan_timestamp(31))] * 2 + [
        version(1, 11, jan_timestamp(31, "22:00"), OPEN_END)
    ]
    statuses += [
        version(1, None, jan_timestamp(1), OPEN_END),
        version(1, 12, jan_timestamp(1), OPEN_END, deleted=True),
    ]
    assignments = [
        version(1, 5, jan_timestamp(31), OPEN_END),
        version(1, 5, jan_timestamp(31, "22:30"), OPEN_END),
    ]
    assert_rows(
        run(
            staffing.employee_time_in_status,
            status_hist=statuses,
            assignment_hist=assignments,
        ),
        [(5, 10, 1, 1), (5, 11, 1, HOUR + 1)],
    )


def test_peak_load_reports_earliest_peak_and_excludes_finished_orders(run):
    statuses = [
        version(order_id, 10, jan_timestamp(1), OPEN_END) for order_id in (1, 2, 3)
    ]
    statuses += [version(4, 19, jan_timestamp(1), OPEN_END)]
    assignments = [
        version(1, 5, jan_timestamp(1), jan_timestamp(2)),
        version(2, 5, jan_timestamp(2), jan_timestamp(9)),
    ]
    assignments += [version(4, 5, jan_timestamp(1), OPEN_END)]
    assignments += [
        version(3, 5, jan_timestamp(8), jan_timestamp(31, "22:59:59")),
        version(3, 6, jan_timestamp(31, "23:00"), OPEN_END),
    ]
    final_statuses = [
        version(19, "done", [19], EPOCH, OPEN_END),
        version(10, "new", [10], EPOCH, jan_timestamp(1)),
    ]
    tables = {
        "status_hist": statuses,
        "assignment_hist": assignments,
        "status_dict_hist": final_statuses,
    }
    assert_rows(
        run(staffing.employee_peak_load, **tables),
        [(5, 2, jan_timestamp(2), 0), (6, 1, jan_timestamp(31, "23:00"), 1)],
    )


def test_overlapping_assignments_detects_one_second_overlap(run, either_plan):
    rows = [version(1, 6, jan_timestamp(1), jan_timestamp(2))] * 2
    rows += [version(1, 5, jan_timestamp(day), OPEN_END) for day in (2, 3, 4)]
    rows += [
        version(1, 7, jan_timestamp(1), OPEN_END, deleted=True),
        version(1, None, jan_timestamp(1), OPEN_END),
    ]
    rows += [
        version(1, 8, jan_timestamp(5), jan_timestamp(4)),
        *(
            version(None, employee_id, jan_timestamp(1), OPEN_END)
            for employee_id in (5, 6)
        ),
    ]
    assert_rows(
        run(staffing.overlapping_assignments, assignment_hist=rows),
        [(1, 5, 6, jan_timestamp(2), "2025-01-02 00:00:00")],
    )


def test_unassigned_periods_span_status_changes(run):
    statuses = [
        *make_order_versions(1, 10, 11),
        version(1, 12, jan_timestamp(3), OPEN_END),
        version(None, 10, jan_timestamp(1), OPEN_END),
    ]
    assignments = [
        version(1, None, jan_timestamp(1), OPEN_END),
        version(1, 5, jan_timestamp(2, "00:00:01"), jan_timestamp(31, "22:59:59")),
    ]
    assignments += [version(1, 5, jan_timestamp(31, "23:00"), OPEN_END, deleted=True)]
    assert_rows(
        run(
            staffing.unassigned_periods,
            status_hist=statuses,
            assignment_hist=assignments,
        ),
        [
            (1, jan_timestamp(1), jan_timestamp(2), DAY + 1),
            (1, jan_timestamp(31, "23:00"), jan_timestamp(31, "23:00"), 1),
        ],
    )


def test_assignments_are_orphaned_before_insert_and_after_delete(run):
    assignments = [
        version(1, 5, jan_timestamp(1, "23:59:59"), jan_timestamp(3, "00:00:09")),
        version(2, None, jan_timestamp(1), OPEN_END),
    ]
    statuses = make_order_versions(1, 10, -10, first_day=2)
    assert_rows(
        run(
            staffing.orphaned_assignments,
            status_hist=statuses,
            assignment_hist=assignments,
        ),
        [
            (1, jan_timestamp(1, "23:59:59"), jan_timestamp(1, "23:59:59"), 1),
            (1, jan_timestamp(3), jan_timestamp(3, "00:00:09"), 10),
        ],
    )


def test_handovers_are_not_counted_across_nulls_or_deletes(run):
    rows = (
        make_order_versions(1, 5, 6, 6, 5, 6, None, 7, -7, 8)
        + make_order_versions(None, 5, 6)
        + make_order_versions(2, 6)
        + make_order_versions(2, 5)
    )
    assert_rows(
        run(staffing.employee_handovers, assignment_hist=rows),
        [
            (5, 6, 3, 2, jan_timestamp(1), jan_timestamp(5)),
            (6, 5, 1, 1, jan_timestamp(4), jan_timestamp(4)),
        ],
    )


def test_handover_groups_require_bidirectional_handovers(run):
    rows = (
        make_order_versions(1, 7, 6, 7)
        + make_order_versions(2, 6, 5)
        + make_order_versions(3, 5, 6)
    )
    rows += make_order_versions(4, 7, 8, None) + make_order_versions(None, 9)
    assert_rows(
        run(staffing.handover_groups, assignment_hist=rows),
        [(5, 5, 3), (6, 5, 3), (7, 5, 3), (8, 8, 1), (9, 9, 1)],
    )


def test_age_groups_and_hour_bands_have_inclusive_bounds(run):
    employees = [version(5, "A", True, 34, EPOCH, jan_timestamp(2, "05:00"))]
    employees += [version(6, "B", False, 20, EPOCH, OPEN_END)]
    employees += [version(5, "A", True, 35, jan_timestamp(2, "05:00"), OPEN_END)]
    starts = [(6, jan_timestamp(1, "04:00")), (5, jan_timestamp(1, "04:59:59"))]
    starts += [(5, jan_timestamp(2, "05:00")), (9, jan_timestamp(1, "17:00"))]
    assignments = [
        version(1, employee_id, start, OPEN_END) for employee_id, start in starts * 2
    ]
    assert_rows(
        run(
            staffing.assignments_by_age_and_hour,
            assignment_hist=assignments,
            employee_hist=employees,
        ),
        [
            ("YA", "night", 2, 2, Decimal("0.50"), 6),
            ("MA", "morning", 1, 1, Decimal("1.00"), 5),
            ("OA", "evening", 1, 1, None, 9),
        ],
    )


def test_transitions_are_validated_against_point_in_time_rules(run):
    rules = [
        version(10, "a", [11], EPOCH, jan_timestamp(2)),
        version(11, "b", None, EPOCH, OPEN_END),
    ]
    rows = make_order_versions(1, 10, 11, 10, 11, -10) + make_order_versions(
        None, 11, 10
    )
    assert_rows(
        run(checks.check_status_transitions, status_hist=rows, status_dict_hist=rules),
        [
            (1, 11, 10, jan_timestamp(3), "forbidden"),
            (1, 10, 11, jan_timestamp(4), "no_rule"),
        ],
    )


def test_references_must_be_valid_at_version_start(run):
    findings = run(
        checks.check_dictionary_references,
        status_hist=[
            *make_order_versions(1, 10, 10, 10, -10, None),
            version(2, 99, None, OPEN_END),
        ],
        assignment_hist=make_order_versions(None, 5) * 2,
        status_dict_hist=[
            version(10, "a", [], jan_timestamp(2), jan_timestamp(3), deleted=True)
        ],
    )
    assert_rows(
        findings,
        [
            (
                "status_hist",
                10,
                "not_valid_then",
                2,
                jan_timestamp(1),
                jan_timestamp(4),
            ),
            ("assignment_hist", 5, "unknown", 2, jan_timestamp(1), jan_timestamp(1)),
        ],
    )


def test_log_sequence_orders_timestamp_ties_as_insert_update_delete(run):
    events = [
        (1, "D", 1),
        (1, "U", 1),
        (1, "I", 1),
        (1, "I", 1),
        (1, "U", 2),
        (1, "I", 3),
    ]
    events += [(2, "U", 1), (3, "U", 1), (None, "D", 1)]
    log = [
        (order_id, 10, None, operation, jan_timestamp(day))
        for order_id, operation, day in events
    ]
    assert_rows(
        run(
            checks.check_log_sequence,
            status_log=log,
            status_hist=make_order_versions(3, 10),
        ),
        [
            (1, 10, "U", jan_timestamp(2), "D", "change_after_delete"),
            (1, 10, "I", jan_timestamp(3), "U", "insert_on_live"),
            (2, 10, "U", jan_timestamp(1), None, "no_insert"),
        ],
    )


def test_order_requires_exactly_one_open_version(run):
    statuses = [version(1, 10, jan_timestamp(1), OPEN_END)] * 2 + [
        version(2, 10, jan_timestamp(1), OPEN_END),
        *make_order_versions(None, 10),
    ]
    assignments = [version(2, 5, None, None)]
    assert_rows(
        run(
            checks.check_open_versions,
            status_hist=statuses,
            assignment_hist=assignments,
        ),
        [
            ("status_hist", 1, 2, 2, jan_timestamp(1)),
            ("assignment_hist", 2, 0, 1, None),
        ],
    )


def test_reconciliation_uses_earliest_snapshot_and_null_safe_equality(run):
    source_rows = [(1, None, 2), (2, 10, 2), (3, 10, 2), (4, None, 2), (5, 10, 9)]
    snapshots = [
        (order_id, status_id, None, None, jan_timestamp(day))
        for order_id, status_id, day in source_rows
    ]
    rows = [
        version(1, None, jan_timestamp(1), jan_timestamp(2)),
        *make_order_versions(2, 10, -10),
        *make_order_versions(3, 10, 10) * 2,
    ]
    rows += make_order_versions(4, 10, 11) + make_order_versions(5, 10, 12)
    assert_rows(
        run(checks.source_reconciliation, order_snapshots=snapshots, status_hist=rows),
        [
            (2, "missing_in_history", 10, None, 0),
            (3, "several_versions", 10, None, 2),
            (4, "status_differs", None, 11, 1),
            (5, "missing_in_source", None, 12, 1),
        ],
    )


def test_enrichment_uses_latest_valid_version_and_preserves_all_rows(run):
    employees = [
        version(5, "A", True, 30, EPOCH, jan_timestamp(3)),
        version(5, "B", None, 31, jan_timestamp(2), jan_timestamp(2)),
    ]
    changes = [
        (5, jan_timestamp(2)),
        (5, jan_timestamp(3)),
        (5, jan_timestamp(3)),
        (5, jan_timestamp(4)),
        (5, None),
        (None, jan_timestamp(2)),
    ]
    log = [
        (1, employee_id, None, "U", event_time) for employee_id, event_time in changes
    ]
    enriched = run(
        streams.stream_assignment_enrichment,
        assignment_log=log,
        employee_hist=employees,
    )
    names = ["B", "A", "A", None, None, None]
    assert_rows(
        enriched.select("employee_id", "updated_dttm", "employee_name", "is_known"),
        [(*change, name, name is not None) for change, name in zip(changes, names)],
    )


def test_weekend_quote_applies_from_monday_and_highest_id_breaks_ties(run):
    sunday = datetime(2025, 3, 30)
    month_end = datetime(2025, 4, 30, 23)
    quotes = [(2, "A", sunday, 1.0), (1, "A", sunday, 9.0)]
    quotes += [(3, "A", month_end, 23.0), (4, "a", month_end, 0.0)]
    assert_rows(
        run(rates.rate_monthly_summary, rate_quotes=quotes * 2),
        [
            ("A", date(2025, 3, 1), 1, 1.0, 1.0, 1.0, 1.0, 1.0),
            ("A", date(2025, 4, 1), 22, 1.0, 23.0, 1.0, 23.0, 2.0),
            ("a", date(2025, 4, 1), 1, 0.0, 0.0, 0.0, 0.0, 0.0),
        ],
    )


def test_account_audit_ignores_null_inputs_and_counts_failed_rows_once(run):
    zeros, bank_code = "0" * 20, "040000000"
    valid_row = (zeros, "00000", bank_code, False, "000", "0" * 10, 1, None)
    invalid_row = (
        "1" + zeros[1:],
        "00000",
        bank_code,
        False,
        "000",
        "0" * 9 + "1",
        1,
        None,
    )
    padded_row = (zeros + " ", None, None, True, "000", None, None, None)
    assert_rows(
        run(
            accounts.account_audit_by_bank,
            bank_accounts=[
                valid_row,
                invalid_row,
                invalid_row,
                padded_row,
                (None,) * 8,
            ],
        ),
        [(bank_code, 3, 2, 2, 0, 2, 2), (None, 2, 0, 0, 1, 0, 1)],
    )
