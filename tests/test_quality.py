from datetime import date

from chronomart.functions.times import EPOCH
from chronomart.operators import quality
from chronomart.spec import CLOSED, HALF_OPEN
from tests.support import OPEN_END, assert_rows, at, table

TIMESTAMP_SCHEMA = "k int, valid_from_dttm timestamp, valid_to_dttm timestamp"
DATE_SCHEMA = "k int, effective_from_date date, effective_to_date date"
LOW = HALF_OPEN.beginning
HIGH = HALF_OPEN.open_end
NEW_YEAR = date(2020, 1, 1)
NEXT_DAY = date(2020, 1, 2)


def test_duplicates_are_counted_as_groups_and_null_keys_as_rows(spark, either_plan):
    rows = [(1, at(0), at(9))] * 40 + [
        (1, at(0), OPEN_END),
        (None, None, OPEN_END),
        (None, None, OPEN_END),
    ]
    history = table(spark, TIMESTAMP_SCHEMA, rows)
    assert quality.check_null_keys(history, ["k"]).count() == 2
    duplicates = quality.check_duplicate_keys(history, ["k", CLOSED.start])
    assert_rows(duplicates, [(1, at(0), 41, 2), (None, None, 2, 1)])
    assert_rows(
        quality.quality_report({"h": history}, ["k"], at(0)), [("h", at(0), 2, 2, 40)]
    )


def test_empty_history_has_zero_findings(spark):
    report = quality.quality_report(
        {"empty": table(spark, TIMESTAMP_SCHEMA, [])}, ["k"], at(0)
    )
    assert_rows(report, [("empty", at(0), 0, 0, 0)])


def test_continuity_distinguishes_gaps_from_overlaps(spark):
    invalid_rows = [(1, at(0), at(9)), (1, at(11), at(20)), (1, at(20), at(30))]
    exempt_rows = [
        (2, at(0), None),
        (2, at(50), at(60)),
        (2, OPEN_END, OPEN_END),
        (2, None, at(1)),
    ]
    findings = quality.check_continuity(
        table(spark, TIMESTAMP_SCHEMA, invalid_rows + exempt_rows), ["k"]
    )
    assert_rows(
        findings,
        [
            (*invalid_rows[0], at(11), 1, "gap"),
            (*invalid_rows[1], at(20), -1, "overlap"),
        ],
    )


def test_half_open_versions_are_contiguous_when_end_equals_next_start(spark):
    rows = [
        (1, LOW, NEW_YEAR),
        (1, NEW_YEAR, HIGH),
        (2, LOW, NEW_YEAR),
        (2, NEXT_DAY, HIGH),
    ]
    history = table(spark, DATE_SCHEMA, rows)
    findings = quality.check_continuity(history, ["k"], HALF_OPEN)
    assert_rows(findings, [(2, LOW, NEW_YEAR, NEXT_DAY, 1, "gap")])
    assert_rows(
        quality.check_coverage(history, ["k"]),
        [(2, LOW, NEW_YEAR, NEXT_DAY, LOW), (2, NEXT_DAY, HIGH, HIGH, NEW_YEAR)],
    )


def test_coverage_exempts_full_range_rows_but_not_late_starts(spark):
    history = table(
        spark, DATE_SCHEMA, [(1, LOW, HIGH), (1, LOW, HIGH), (2, NEW_YEAR, HIGH)]
    )
    assert_rows(
        quality.check_coverage(history, ["k"]), [(2, NEW_YEAR, HIGH, HIGH, LOW)]
    )


def test_coverage_with_closed_intervals(spark):
    rows = [(1, EPOCH, at(9)), (1, at(10), OPEN_END), (2, EPOCH, at(9))]
    findings = quality.check_coverage(
        table(spark, TIMESTAMP_SCHEMA, rows), ["k"], validity=CLOSED
    )
    assert_rows(findings.select("k"), [(2,)])
