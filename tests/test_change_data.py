from hypothesis import given, settings
from hypothesis import strategies as st

from chronomart.operators import cdc
from chronomart.plans import current_orders
from chronomart.plans.feeds import STATUS_LOG
from tests.support import OPEN_END, assert_rows, at, table

SPEC = STATUS_LOG.spec
STATE_SCHEMA = "order_id bigint, status_id bigint, create_dttm timestamp"

states = st.dictionaries(
    st.integers(0, 9),
    st.tuples(st.sampled_from([None, 1, 2]), st.sampled_from([None, at(0)])),
).map(lambda state: [(key, *values) for key, values in state.items()])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(before=states, after=states)
def test_applying_captured_changes_reproduces_later_snapshot(spark, before, after):
    before_df = table(spark, STATE_SCHEMA, before)
    changes_df = cdc.cdc_capture(
        before_df, table(spark, STATE_SCHEMA, after), SPEC, at(9)
    )
    assert_rows(cdc.cdc_apply(before_df, changes_df, SPEC), after)


def test_capture_logs_new_values_except_for_deletes(spark):
    before_df = table(
        spark, STATE_SCHEMA, [(1, 10, at(0)), (2, 20, at(0)), (3, None, None)]
    )
    after_df = table(
        spark, STATE_SCHEMA, [(1, None, at(0)), (3, None, None), (4, None, None)]
    )
    assert_rows(
        cdc.cdc_capture(before_df, after_df, SPEC, at(9)),
        [
            (1, None, at(0), "U", at(9)),
            (2, 20, at(0), "D", at(9)),
            (4, None, None, "I", at(9)),
        ],
    )


def test_repeated_capture_appends_only_changes_from_newer_snapshots(spark, warehouse):
    snapshots = [(1, status, 5, at(0), at(status)) for status in (10, 20, 30)]
    for batch in (snapshots[:2], snapshots[:2], snapshots):
        with warehouse.transaction() as transaction:
            current_orders.capture_changes(
                transaction, table(spark, "order_snapshots", batch)
            )
    assert_rows(
        warehouse.read("status_log"), [(1, n, at(0), "U", at(n)) for n in (20, 30)]
    )
    assert_rows(warehouse.read("assignment_log"), [])


def test_source_cycle_logs_every_operation_when_all_orders_are_deleted(
    spark, warehouse
):
    snapshots = [
        (1, 10, 5, at(0), at(1)),
        (1, 10, 6, at(0), at(2)),
        (2, 10, 6, at(2), at(2)),
    ]
    events = [
        (1, 10, at(0), "D", at(3)),
        (2, 10, at(2), "D", at(3)),
        (2, 10, at(2), "I", at(2)),
    ]
    events += [(3, 10, at(4), "I", at(4))] * 2 + [(3, 10, at(4), "D", at(5))]
    tables = {"order_snapshots": snapshots, "status_log": events, "assignment_log": []}
    warehouse.load({STATUS_LOG: table(spark, "status_log", events)}, at(8))
    with warehouse.transaction() as transaction:
        input_dfs = (table(spark, name, rows) for name, rows in tables.items())
        task_log_df = current_orders.run_source_cycle(transaction, *input_dfs, at(9))
    assert_rows(
        task_log_df.select(
            "log_dttm", "task_name", "rows_exp", "rows_ord_upd", "rows_emp_upd"
        ),
        [
            (at(2), "src_create_orders", None, 1, 1),
            (at(2), "src_update_orders", None, 0, 1),
            (at(2), "src_delete_orders", None, 0, 0),
            (at(9), "src_create_orders", 1, 0, 0),
            (at(9), "src_update_orders", 0, 0, 0),
            (at(9), "src_delete_orders", 3, 2, 2),
        ],
    )
    assert warehouse.read("task_log").count() == 7


def test_deletes_cascade_and_assignments_do_not_create_orders(spark, warehouse):
    orders_df = table(
        spark, "order_snapshots", [(key, 10, 5, at(0), at(1)) for key in (1, 2, 3)]
    )
    statuses = [
        (1, 10, at(0), "D", at(5)),
        (1, 11, at(0), "U", at(5)),
        (2, 12, at(0), "U", at(5)),
    ]
    statuses += [
        (4, 10, at(4), "U", at(5)),
        (8, 10, at(0), "D", at(5)),
        (3, 99, at(0), "U", None),
    ]
    assignments = [(key, 6, at(0), "U", at(7)) for key in (1, 4, 9)] + [
        (2, 5, at(0), "D", at(7))
    ]
    log_dfs = table(spark, "status_log", statuses), table(
        spark, "assignment_log", assignments
    )
    with warehouse.transaction() as transaction:
        counts = current_orders.apply_changes(transaction, orders_df, *log_dfs)
    assert counts == {"inserted": 1, "updated": 1, "deleted": 1}
    assert_rows(
        warehouse.read(current_orders.CURRENT_ORDERS),
        [(2, 12, None, at(0)), (3, 10, 5, at(0)), (4, 10, 6, at(4))],
    )


def test_last_change_falls_back_to_creation_time(spark):
    events = [
        (1, 1, at(9), "I", None),
        (1, 1, at(9), "U", at(3)),
        (2, 1, at(4), "I", None),
    ]
    last_change_df = cdc.cdc_last_change(table(spark, "status_log", events), SPEC)
    assert_rows(last_change_df, [(1, at(3)), (2, at(4))])


def test_increment_is_null_safe_and_distinguishes_deletes(spark):
    history_df = table(
        spark, "status_hist", [(None, None, at(5), OPEN_END, False, None, "old")]
    )
    loaded_event = (None, None, at(0), "U", at(5))
    delete_event = (None, None, at(0), "D", at(5))
    late_event = (None, 1, at(0), "U", at(2))
    null_time_event = (1, 1, at(0), "U", None)
    log_df = table(
        spark,
        "status_log",
        [loaded_event, delete_event, delete_event, late_event, null_time_event],
    )
    increment_df = cdc.cdc_increment(log_df, history_df, SPEC)
    assert_rows(
        cdc.mark_late_events(increment_df, history_df, SPEC),
        [(*delete_event, False), (*late_event, True)],
    )
