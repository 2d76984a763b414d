"""Ingestion from source systems into staging tables, directly or through CSV files."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chronomart.operators.joins import union_all
from chronomart.operators.snapshots import (
    earliest_snapshot,
    latest_snapshot,
    snapshot_time,
)
from chronomart.plans.feeds import CHANGE_LOGS, EMPLOYEE_DICT, FEEDS, STATUS_DICT, Feed
from chronomart.queries.common import (
    NEXT_LOAD,
    open_warehouse,
    union_logs,
    read_delivery,
    read_logs,
)
from chronomart.session import map_concurrently
from chronomart.sources.csv_files import POSITION, CsvImportResult, read_records
from chronomart.sources.tables import read_table
from chronomart.spec import CLOSED


def export_change_logs_csv(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export both change logs as CSV and return the records read back from the files."""
    return _export(spark, target, read_logs(spark, folder))


def export_dictionaries_csv(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export the current employees and statuses as CSV and return the exported records."""
    dictionaries = {
        EMPLOYEE_DICT: latest_snapshot(read_table(spark, folder, "employee_snapshots")),
        STATUS_DICT: read_table(spark, folder, STATUS_DICT.history).filter(
            CLOSED.is_open()
        ),
    }
    return _export(spark, target, dictionaries)


def stage_change_logs(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    load_time: datetime = NEXT_LOAD,
) -> DataFrame:
    """Overwrite the staging tables with full copies of both change logs, adding row hashes."""
    warehouse = open_warehouse(spark, target)
    warehouse.stage(read_logs(spark, folder), load_time)
    staged = union_logs(spark, lambda feed: warehouse.read(feed.stage))
    return staged.withColumnRenamed("updated_dttm", "update_dttm")


def stage_employee_dictionary(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Stage the earliest employee snapshot, then overwrite it with the latest."""
    warehouse = open_warehouse(spark, target)
    snapshots = read_table(spark, folder, "employee_snapshots")
    for snapshot in (earliest_snapshot(snapshots), latest_snapshot(snapshots)):
        warehouse.stage({EMPLOYEE_DICT: snapshot}, snapshot_time(snapshot) or NEXT_LOAD)
    return warehouse.read(EMPLOYEE_DICT.stage)


def stage_change_logs_csv(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    load_time: datetime = NEXT_LOAD,
) -> DataFrame:
    """Load change-log CSV files into staging, rejecting any file with an invalid record."""
    column_mapping = {
        "status_id": "value_id",
        "employee_id": "value_id",
        "updated_dttm": "update_dttm",
    }
    return _stage_files(spark, folder, target, load_time, CHANGE_LOGS, column_mapping)


def stage_dictionaries_csv(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    load_time: datetime = NEXT_LOAD,
) -> DataFrame:
    """Load dictionary CSV files into staging, rejecting any file with an invalid record."""
    column_mapping = {
        "employee_id": "entry_id",
        "employee_name": "entry_name",
        "status_id": "entry_id",
        "status_name": "entry_name",
    }
    return _stage_files(
        spark, folder, target, load_time, (EMPLOYEE_DICT, STATUS_DICT), column_mapping
    )


def rejected_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file that would be rejected, with its first invalid record and the error."""
    return union_all(
        result.rejected.select(lit(feed.name).alias("feed"), "*")
        for feed, result in _read_deliveries(spark, folder, FEEDS).items()
    )


def _export(
    spark: SparkSession, target: str | None, tables: Mapping[Feed, DataFrame]
) -> DataFrame:
    warehouse = open_warehouse(spark, target)
    warehouse.export(tables)

    def read_exported_records(feed: Feed) -> DataFrame:
        records = read_records(spark, warehouse.export_folder(feed))
        return records.select(lit(feed.name).alias("feed"), "record_text")

    return union_all(map_concurrently(spark, read_exported_records, tables))


def _read_deliveries(
    spark: SparkSession, folder: str, feeds: Sequence[Feed]
) -> dict[Feed, CsvImportResult]:
    return dict(
        zip(
            feeds, map_concurrently(spark, partial(read_delivery, spark, folder), feeds)
        )
    )


def _stage_files(
    spark: SparkSession,
    folder: str,
    target: str | None,
    load_time: datetime,
    feeds: Sequence[Feed],
    column_mapping: dict[str, str],
) -> DataFrame:
    """Stage several feeds from CSV files. A file that fails for one feed is rejected for all."""
    import_results = _read_deliveries(spark, folder, feeds)
    failed_files = union_all(result.failed_files for result in import_results.values())
    sources = {
        feed: replace(
            result,
            accepted=result.accepted.join(failed_files, "file_name", "left_anti"),
        )
        for feed, result in import_results.items()
    }
    warehouse = open_warehouse(spark, target)
    warehouse.stage(sources, load_time)

    staged = union_all(
        warehouse.read(feed.stage)
        .withColumnsRenamed({**column_mapping, POSITION: "record_no"})
        .withColumn("feed", lit(feed.name))
        for feed in feeds
    )
    lineage_cols = ["file_name", "record_no", "feed"]
    audit_cols = ["src_name", "load_dttm"]
    data_cols = staged.drop(*lineage_cols, *audit_cols, "hash").columns
    return staged.select(*lineage_cols, *data_cols, *audit_cols)
