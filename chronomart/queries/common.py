"""Default timestamps, input readers and output formatting shared by the built-in jobs."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from chronomart.functions.times import utc, format_utc_timestamp
from chronomart.operators.joins import union_all
from chronomart.operators.snapshots import latest_snapshot
from chronomart.plans.feeds import (
    CHANGE_LOGS,
    EMPLOYEE_DICT,
    FEEDS,
    STATUS_DICT,
    Feed,
    Histories,
)
from chronomart.plans.loading import Source
from chronomart.plans.warehouse import Warehouse
from chronomart.session import map_concurrently
from chronomart.sources.csv_files import POSITION, CsvImportResult, parse_records
from chronomart.sources.scratch import new_folder
from chronomart.sources.tables import read_table, table_path
from chronomart.spec import CLOSED

# Load times of the existing history tables and of the pending logs and files, respectively.
LAST_LOAD = utc("2025-01-31 23:00:00")
NEXT_LOAD = utc("2025-04-30 23:00:00")
LAST_LOAD_DAY = LAST_LOAD.date()
NEXT_LOAD_DAY = NEXT_LOAD.date()


def read_histories(spark: SparkSession, folder: str) -> Histories:
    return Histories.read(partial(read_table, spark, folder))


def read_logs(spark: SparkSession, folder: str) -> dict[Feed, DataFrame]:
    return {feed: read_table(spark, folder, feed.name) for feed in CHANGE_LOGS}


def read_delivery(spark: SparkSession, folder: str, feed: Feed) -> CsvImportResult:
    """Parse a feed's CSV files from the ``csv_records`` table."""
    records = read_table(spark, folder, "csv_records").filter(col("feed") == feed.name)
    return parse_records(
        records.withColumnRenamed("record_no", POSITION), feed.record_schema()
    )


def read_sources(spark: SparkSession, folder: str) -> dict[Feed, Source]:
    """Read pending sources: both change logs, the status file and the latest employee snapshot."""
    return {
        **read_logs(spark, folder),
        STATUS_DICT: read_delivery(spark, folder, STATUS_DICT),
        EMPLOYEE_DICT: latest_snapshot(read_table(spark, folder, "employee_snapshots")),
    }


def open_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    return Warehouse(spark, target or new_folder(spark))


def open_loaded_warehouse(
    spark: SparkSession, folder: str, target: str | None
) -> Warehouse:
    """Open a warehouse, bootstrapping any missing history tables from ``folder``."""
    warehouse = open_warehouse(spark, target)
    warehouse.adopt({feed: table_path(folder, feed.history) for feed in FEEDS})
    return warehouse


def format_end_timestamp(df: DataFrame, column: str = CLOSED.end) -> DataFrame:
    return df.withColumn(column, format_utc_timestamp(column))


def union_logs(spark: SparkSession, build_df: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union the ``build_df`` results for both change logs, labeled by ``feed``."""
    return _union_with_labels(
        spark, build_df, "feed", [feed.name for feed in CHANGE_LOGS]
    )


def union_histories(
    spark: SparkSession, build_df: Callable[[Feed], DataFrame]
) -> DataFrame:
    """Union the ``build_df`` results for both order histories, labeled by ``history_name``."""
    return _union_with_labels(
        spark, build_df, "history_name", [feed.history for feed in CHANGE_LOGS]
    )


def _union_with_labels(
    spark: SparkSession,
    build_df: Callable[[Feed], DataFrame],
    label_col: str,
    labels: list[str],
) -> DataFrame:
    """Union the per-feed results with a leading label column.

    The status or employee ID column is renamed to ``value_id`` so the schemas match.
    """

    def build_labeled_df(feed: Feed, label: str) -> DataFrame:
        renamed_df = build_df(feed).withColumnRenamed(
            feed.spec.attributes[0], "value_id"
        )
        return renamed_df.select(lit(label).alias(label_col), "*")

    return union_all(map_concurrently(spark, build_labeled_df, CHANGE_LOGS, labels))
