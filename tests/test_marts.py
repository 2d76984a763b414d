from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from chronomart import Warehouse
from chronomart.functions.times import utc
from chronomart.plans import marts
from chronomart.queries.common import (
    LAST_LOAD,
    open_loaded_warehouse,
    read_logs,
)
from chronomart.sources.scratch import new_folder
from tests.support import assert_rows, settings, table


def clone_warehouse(warehouse):
    """Return a shallow clone of the warehouse that shares its tables' data files."""
    clone = Warehouse(warehouse.spark, new_folder(warehouse.spark))
    snapshot = warehouse.snapshot()
    with clone.transaction() as transaction:
        transaction.tables.update(snapshot.tables)
        transaction.notes.update(snapshot.notes)
    return clone


def assert_equals_full_refresh(warehouse, as_of):
    rebuilt = clone_warehouse(warehouse)
    marts.refresh_marts(rebuilt, as_of)
    for report in marts.REPORTS:
        assert warehouse.read(report).columns == rebuilt.read(report).columns
        assert_rows(warehouse.read(report), rebuilt.read(report))


@pytest.fixture(scope="module")
def refreshed(spark, hostile_tables):
    warehouse = open_loaded_warehouse(spark, hostile_tables, None)
    marts.refresh_marts_incremental(warehouse, LAST_LOAD)
    return warehouse


def test_incremental_refresh_on_later_date_without_new_data(refreshed):
    warehouse = clone_warehouse(refreshed)
    as_of = LAST_LOAD + timedelta(days=3)
    marts.refresh_marts_incremental(warehouse, as_of)
    assert_equals_full_refresh(warehouse, as_of)


def test_incremental_refresh_after_same_day_late_events(
    spark, refreshed, hostile_tables
):
    warehouse = clone_warehouse(refreshed)
    as_of = LAST_LOAD + timedelta(minutes=10)
    order_filter = col("order_id").isNull() | col("order_id").isin(1, 2, 3)
    logs = read_logs(spark, hostile_tables)
    warehouse.load(
        {feed: log.filter(order_filter) for feed, log in logs.items()}, as_of
    )
    marts.refresh_marts_incremental(warehouse, as_of)
    assert_equals_full_refresh(warehouse, as_of)
