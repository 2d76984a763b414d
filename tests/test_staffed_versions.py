from itertools import product

from chronomart.plans import reports
from tests.support import assert_rows, at, table

ASSIGNMENTS_SCHEMA = (
    "employee_id long, held_valid_from_dttm timestamp, held_valid_to_dttm timestamp"
)
EMPLOYEES_SCHEMA = (
    "employee_id long, employee_name string, sex_flg boolean, age_num int, "
    "valid_from_dttm timestamp, valid_to_dttm timestamp"
)


def test_employee_join_is_reversible_for_all_span_combinations(spark, either_plan):
    spans = list(product(map(at, [None, 0, 1, 2, 3]), repeat=2))
    spans_by_employee = dict(enumerate(product(spans, repeat=2)))
    employee_rows = [
        (employee_id, "E", True, 30, *span)
        for employee_id in spans_by_employee
        for span in spans_by_employee[employee_id]
    ]
    assignment_rows = [
        (employee_id, *span)
        for employee_id in [*spans_by_employee, None, -1]
        for span in spans
    ]
    assignments = table(spark, ASSIGNMENTS_SCHEMA, assignment_rows * 2)
    employees = table(spark, EMPLOYEES_SCHEMA, employee_rows * 2)

    flagged = reports.build_flagged_staffed_versions(assignments, employees)
    assert_rows(
        flagged.drop(reports.IS_REPEATED),
        reports.build_staffed_versions(assignments, employees),
    )
    assert_rows(reports.restore_assigned_versions(flagged), assignments)
