from datetime import date

import pytest
from pyspark.sql.functions import col

from chronomart.functions.times import EPOCH
from chronomart.operators import history as scd2
from chronomart.operators.quality import check_coverage, quality_report
from chronomart.plans.feeds import ASSIGNMENT_LOG, EMPLOYEE_DICT, STATUS_LOG
from chronomart.sources.scratch import materialize
from chronomart.sources.tables import EMPLOYEE_COLUMNS, read_table
from chronomart.spec import HALF_OPEN, HistorySpec
from tests.support import OPEN_END, assert_rows, at, table, to_tuples

SPEC = STATUS_LOG.spec
NOW = at(1000)
COMPARED_COLUMNS = ("status_id", "valid_from_dttm", "valid_to_dttm", "change")


def merge(spark, versions, events):
    """Merge (status, operation, second) events into (status, start, end) versions of one order."""
    history_df = table(
        spark, "status_hist", [(1, *row, False, None, "old") for row in versions]
    )
    log_df = table(
        spark, "status_log", [(1, status, at(0), op, at(t)) for status, op, t in events]
    )
    return scd2.scd2_merge_cdc(history_df, log_df, SPEC, NOW, "new")


def merge_snapshots(spark, *snapshots, spec=EMPLOYEE_DICT.spec):
    """Merge snapshots into an empty SCD2 history at 100, 200, ... seconds after ``T0``."""
    history_df = table(spark, "employee_hist", [])
    for i, rows in enumerate(snapshots, start=1):
        snapshot_df = table(spark, EMPLOYEE_COLUMNS, rows)
        history_df = materialize(
            scd2.scd2_merge_snapshot(history_df, snapshot_df, spec, at(100 * i))
        )
    return history_df.select(
        "employee_name", "valid_from_dttm", "valid_to_dttm", "deleted_dttm"
    )


def test_update_closes_open_version_and_duplicate_events_are_ignored(spark):
    merged_df = merge(
        spark, [(10, at(0), OPEN_END)], [(10, "I", 0), (11, "U", 60), (11, "U", 60)]
    )
    assert_rows(
        merged_df.select(*COMPARED_COLUMNS),
        [(10, at(0), at(59), "closed"), (11, at(60), OPEN_END, "added")],
    )


def test_late_arriving_event_is_inserted_in_event_time_order(spark):
    merged_df = merge(spark, [(10, at(60), OPEN_END)], [(11, "U", 30)])
    assert_rows(
        merged_df.select(*COMPARED_COLUMNS),
        [(11, at(30), at(59), "added"), (10, at(60), OPEN_END, "kept")],
    )


def test_same_timestamp_events_are_ordered_insert_update_delete(spark):
    merged_df = merge(
        spark, [(13, at(5), OPEN_END)], [(10, "D", 5), (11, "U", 5), (12, "I", 5)]
    )
    assert_rows(
        merged_df.select("status_id", "valid_to_dttm", "deleted_flg", "deleted_dttm"),
        [(status, at(4), False, None) for status in (11, 12, 13)]
        + [(10, OPEN_END, True, NOW)],
    )


def test_key_without_new_events_retains_gaps_and_duplicates(spark):
    versions = [(10, at(0), at(5)), (11, at(50), OPEN_END), (11, at(50), OPEN_END)]
    merged_df = merge(spark, versions, [(10, "I", 0)])
    assert_rows(
        merged_df.select(*COMPARED_COLUMNS),
        [(*version, "kept") for version in versions],
    )


def test_validity_intervals_are_recomputed_for_key_with_new_events(spark):
    versions = [(9, None, at(1)), (10, at(0), at(5)), (11, at(50), None)]
    merged_df = merge(spark, versions, [(12, "U", 90)])
    assert_rows(
        merged_df.select(*COMPARED_COLUMNS),
        [
            (9, None, at(1), "kept"),
            (10, at(0), at(49), "closed"),
            (11, at(50), at(89), "closed"),
            (12, at(90), OPEN_END, "added"),
        ],
    )


def test_incremental_merge_revises_only_latest_versions(spark):
    def make_status_log(seconds):
        return table(spark, "status_log", [(1, t, at(0), "U", at(t)) for t in seconds])

    history_df = scd2.scd2_from_cdc(make_status_log(range(0, 1000, 10)), SPEC, NOW)
    revised_df = scd2.scd2_revise_cdc(
        history_df, make_status_log([985]), SPEC, NOW
    ).revised
    expected = [(980, "closed"), (985, "added"), (990, "kept")]
    assert_rows(revised_df.select("status_id", "change"), expected)


def test_merging_random_batches_matches_full_rebuild(
    spark, hostile_tables, either_plan
):
    log_df = read_table(spark, hostile_tables, "status_log")
    history_df = table(spark, "status_hist", [])
    for batch_df in (*log_df.randomSplit([1.0, 1.0, 1.0], seed=1), log_df):
        history_df = materialize(
            scd2.scd2_merge_cdc(history_df, batch_df, SPEC, NOW, rule="order_free")
        )
    assert_rows(history_df.select("change").distinct(), [("kept",)])
    assert_rows(history_df.drop("change"), scd2.scd2_from_cdc(log_df, SPEC, NOW))


def test_reverted_value_creates_new_version(spark):
    history_df = merge_snapshots(spark, *([(1, name, True, 30)] for name in "ABA"))
    assert_rows(
        history_df,
        [
            ("A", EPOCH, at(199), None),
            ("B", at(200), at(299), None),
            ("A", at(300), OPEN_END, None),
        ],
    )


def test_missing_key_is_soft_deleted_and_can_be_reinserted(spark):
    row = (1, None, None, 30)
    history_df = merge_snapshots(spark, [row, row], [], [row], [row])
    assert_rows(
        history_df, [(None, EPOCH, at(200), at(200)), (None, at(300), OPEN_END, None)]
    )


def test_close_missing_ignores_updated_and_new_keys(spark):
    versions = [
        (key, "A", True, 30, EPOCH, OPEN_END, False, None, "old") for key in (1, 2)
    ]
    history_df = table(spark, "employee_hist", versions)
    snapshot_df = table(
        spark, EMPLOYEE_COLUMNS, [(1, "B", True, 30), (3, "C", True, 30)]
    )
    result_df = scd2.scd2_close_missing(
        history_df, snapshot_df, EMPLOYEE_DICT.spec, NOW
    )
    assert_rows(
        result_df.select("employee_id", "valid_to_dttm", "deleted_flg", "change"),
        [(1, OPEN_END, False, "kept"), (2, NOW, True, "closed")],
    )


def test_only_tracked_attribute_changes_create_versions(spark):
    age_change_snapshots = [(1, "A", True, 30)], [(1, "A", True, 31)]
    assert merge_snapshots(spark, *age_change_snapshots).count() == 1
    track_all_spec = HistorySpec(EMPLOYEE_DICT.spec.keys, EMPLOYEE_DICT.spec.attributes)
    assert (
        merge_snapshots(spark, *age_change_snapshots, spec=track_all_spec).count() == 2
    )


@pytest.mark.parametrize("keys", [(1, None), (1, 1)])
def test_snapshot_with_null_or_duplicate_keys_is_rejected(spark, keys):
    with pytest.raises(scd2.InvalidSnapshotError):
        merge_snapshots(spark, [(key, name, True, 30) for key, name in zip(keys, "AB")])


def test_bulk_snapshot_replay_matches_sequential_merges(spark, hostile_tables):
    snapshots_df = read_table(spark, hostile_tables, "employee_snapshots")
    spec = EMPLOYEE_DICT.spec
    history_df = table(spark, "employee_hist", [])
    for (snapshot_time,) in sorted(
        to_tuples(snapshots_df.select("snapshot_dttm").distinct())
    ):
        snapshot_df = snapshots_df.filter(col("snapshot_dttm") == snapshot_time)
        history_df = materialize(
            scd2.scd2_merge_snapshot(history_df, snapshot_df, spec, snapshot_time)
        )
    assert_rows(
        scd2.scd2_from_snapshots(snapshots_df, spec),
        history_df.drop("src_name", "change"),
    )


def test_half_open_history_with_composite_key_has_no_coverage_gaps(spark):
    spec = HistorySpec(keys=("bank", "id"), attributes=("name",), validity=HALF_OPEN)
    snapshot_ddl = "bank string, id int, name string"
    scd2_ddl = "effective_from_date date, effective_to_date date, deleted_flg boolean"
    history_df = table(
        spark, f"{snapshot_ddl}, {scd2_ddl}, deleted_dttm date, src_name string", []
    )
    for name, load_date in (("old", date(2020, 1, 1)), ("new", date(2021, 1, 1))):
        snapshot_df = table(spark, snapshot_ddl, [("a", 1, name), ("b", 1, "same")])
        history_df = materialize(
            scd2.scd2_merge_snapshot(history_df, snapshot_df, spec, load_date)
        )
    assert_rows(
        history_df.select("name", HALF_OPEN.start, HALF_OPEN.end),
        [
            ("old", date(1900, 1, 1), date(2021, 1, 1)),
            ("new", date(2021, 1, 1), date(2999, 12, 31)),
            ("same", date(1900, 1, 1), date(2999, 12, 31)),
        ],
    )
    assert_rows(check_coverage(history_df, spec.keys), [])


def test_repair_accounts_for_all_rows_passes_quality_checks_and_is_idempotent(
    spark, hostile_tables
):
    invalid_df = read_table(spark, hostile_tables, "assignment_hist")
    repaired_df, removed_df = scd2.repair_history(invalid_df, ASSIGNMENT_LOG.spec)
    combined_df = repaired_df.unionByName(removed_df.drop("reason"))
    assert_rows(combined_df.drop("valid_to_dttm"), invalid_df.drop("valid_to_dttm"))
    assert_rows(
        quality_report({"h": repaired_df}, ["order_id"], NOW), [("h", NOW, 0, 0, 0)]
    )

    rerun_repaired_df, rerun_removed_df = scd2.repair_history(
        repaired_df, ASSIGNMENT_LOG.spec
    )
    assert_rows(rerun_repaired_df, repaired_df)
    assert_rows(rerun_removed_df, [])
