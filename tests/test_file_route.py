"""Test that CSV loads write small compressed files and partition counts scale with log size."""

import gzip
import re
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

from chronomart import limits
from chronomart.operators import cdc
from chronomart.operators.history import scd2_revise_cdc
from chronomart.plans.feeds import STATUS_LOG
from chronomart.queries.common import NEXT_LOAD
from chronomart.sources import csv_files
from tests.support import OPEN_END, assert_rows, at, get_query_plan, settings, table

ORDERS = range(1000)
EVENTS = [(order_id, 10, at(0), "U", at(9)) for order_id in ORDERS]


def list_exported_files(warehouse) -> list[Path]:
    return list(Path(urlparse(warehouse.export_folder(STATUS_LOG)).path).glob("part-*"))


def test_csv_load_writes_compressed_files_within_record_limit(spark, warehouse):
    log_df = table(spark, "status_log", EVENTS).coalesce(1)
    with patch.object(csv_files, "RECORDS_PER_COMPRESSED_FILE", 400):
        warehouse.load({STATUS_LOG: log_df}, NEXT_LOAD, route="csv")
    lines_by_file = [
        gzip.decompress(file.read_bytes()).splitlines()
        for file in list_exported_files(warehouse)
    ]
    assert sorted(map(len, lines_by_file)) == [200, 400, 400]
    assert (
        min(map(min, lines_by_file))
        == b"0,10,2024-01-01 00:00:00+00,U,2024-01-01 00:00:09+00"
    )
    assert_rows(warehouse.read(STATUS_LOG.stage).select(*log_df.columns), EVENTS)


def test_standalone_export_is_uncompressed(spark, warehouse):
    warehouse.export({STATUS_LOG: table(spark, "status_log", EVENTS)})
    assert sum(
        file.read_text().count("\n") for file in list_exported_files(warehouse)
    ) == len(EVENTS)


def test_large_log_is_repartitioned_by_rows_per_task(spark):
    history_df = table(
        spark, "status_hist", [(1, 5, at(0), OPEN_END, False, None, "old")]
    )
    log_df = table(spark, "status_log", EVENTS * 2)
    with settings(spark, {limits.ROWS_PER_TASK.name: "200"}):
        increment_df = cdc.cdc_increment(log_df, history_df, STATUS_LOG.spec)
        revised_df = scd2_revise_cdc(
            history_df, log_df, STATUS_LOG.spec, NEXT_LOAD
        ).revised
    for df in (increment_df, revised_df):
        assert re.search(
            r"hashpartitioning\(order_id#\w+, \d+\), REPARTITION_BY_N",
            get_query_plan(df),
        )
        assert df.rdd.getNumPartitions() * 200 >= len(EVENTS)
    assert_rows(increment_df, EVENTS)
    expected_end_times = [(1, at(8)), *((order_id, OPEN_END) for order_id in ORDERS)]
    assert_rows(revised_df.select("order_id", "valid_to_dttm"), expected_end_times)
