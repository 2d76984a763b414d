"""Definitions of the order warehouse's four feeds and their history tables.

To track history for another source table, define a new ``Feed``. Staging, CSV import and export,
merging and streaming are all driven by that definition.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType, VarcharType

from chronomart.functions.times import month_id
from chronomart.sources import tables
from chronomart.sources.filing import PartitionScheme
from chronomart.spec import EVENT, LINED_UP, HistorySpec

# Names of the source systems, as recorded in staging and history tables.
CHANGE_LOG_SOURCE = "oltp_cdc_src_system"
DICTIONARY_SOURCE = "oltp_src_system"


@dataclass(frozen=True)
class Feed:
    """A source table delivered as either a CDC log or full snapshots.

    ``columns`` is the DDL for its keys and attributes, in file column order.

    ``filed_by`` maps a date to its period ID. Together with ``key_buckets``, it defines the
    ``PartitionScheme`` of a CDC history. For a large, frequently loaded history, use ``date_id``
    and hundreds of buckets. Neither setting can be changed once the history exists.
    """

    name: str
    history: str
    columns: str
    spec: HistorySpec
    is_log: bool
    source_name: str
    filed_by: Callable[[Column], Column] = month_id
    key_buckets: int = PartitionScheme.buckets

    @property
    def stage(self) -> str:
        return f"stage_{self.name}"

    @property
    def side_table(self) -> str:
        """Name of the quarantine table for rows removed from the history during a repair."""
        return f"set_aside_{self.history}"

    @property
    def source_columns(self) -> list[str]:
        return self.spec.log_columns if self.is_log else self.spec.row_columns

    @property
    def fingerprinted(self) -> list[str]:
        spec = self.spec
        return (
            spec.log_columns if self.is_log else [*spec.keys, *spec.tracked_attributes]
        )

    def partition(self) -> Column:
        """Return the partition expression for the history table.

        Snapshots are compared with the full history, so theirs is partitioned by start date only.
        """
        if self.is_log:
            return self.filing().partition()
        return self.filed_by(self.spec.validity.first_day())

    def filing(self) -> PartitionScheme:
        """Return the partition scheme for a CDC history.

        All versions of a non-contiguous key stay active, because its next event changes them all.
        """
        validity = self.spec.validity
        is_contiguous = col(LINED_UP).eqNullSafe(True) & col(validity.start).isNotNull()
        is_active = validity.is_open() | ~is_contiguous
        return PartitionScheme(
            self.spec.keys, validity, is_active, self.filed_by, self.key_buckets
        )

    def record_schema(self) -> StructType:
        """Return the schema of a CSV record."""
        schema = StructType.fromDDL(self.columns)
        spec = self.spec
        if self.is_log:
            schema.add(spec.created_at, "timestamp").add(spec.operation, VarcharType(1))
            schema.add(spec.changed_at, self._time_type)
        return schema

    def history_schema(self) -> StructType:
        schema = StructType.fromDDL(self.columns)
        spec = self.spec
        schema.add(spec.validity.start, self._time_type).add(
            spec.validity.end, self._time_type
        )
        schema.add(spec.deleted_flag, "boolean").add(spec.deleted_at, self._time_type)
        schema.add(spec.source, "string")
        if self.is_log:
            event_schema = (
                StructType()
                .add(spec.operation, "string")
                .add(spec.created_at, "timestamp")
            )
            schema.add(EVENT, event_schema).add(LINED_UP, "boolean")
        return schema

    @property
    def _time_type(self) -> str:
        return "date" if self.spec.validity.in_days else "timestamp"


STATUS_LOG = Feed(
    name="status_log",
    history="status_hist",
    columns=tables.STATUS_COLUMNS,
    spec=HistorySpec(keys=("order_id",), attributes=("status_id",)),
    is_log=True,
    source_name=CHANGE_LOG_SOURCE,
)
ASSIGNMENT_LOG = Feed(
    name="assignment_log",
    history="assignment_hist",
    columns=tables.ASSIGNMENT_COLUMNS,
    spec=HistorySpec(keys=("order_id",), attributes=("employee_id",)),
    is_log=True,
    source_name=CHANGE_LOG_SOURCE,
)
STATUS_DICT = Feed(
    name="status_dict",
    history="status_dict_hist",
    columns=tables.STATUS_DICT_COLUMNS,
    spec=HistorySpec(
        keys=("status_id",),
        attributes=("status_name", "next_status_list"),
        tracked=("status_name",),
    ),
    is_log=False,
    source_name=DICTIONARY_SOURCE,
)
EMPLOYEE_DICT = Feed(
    name="employee_dict",
    history="employee_hist",
    columns=tables.EMPLOYEE_COLUMNS,
    spec=HistorySpec(
        keys=("employee_id",),
        attributes=("employee_name", "sex_flg", "age_num"),
        tracked=("employee_name", "sex_flg"),
    ),
    is_log=False,
    source_name=DICTIONARY_SOURCE,
)

CHANGE_LOGS = (STATUS_LOG, ASSIGNMENT_LOG)
DICTIONARIES = (STATUS_DICT, EMPLOYEE_DICT)
FEEDS = CHANGE_LOGS + DICTIONARIES


@dataclass(frozen=True)
class Histories:
    """History tables for order statuses, assignments and the two dictionaries."""

    status: DataFrame
    assignments: DataFrame
    status_dict: DataFrame
    employees: DataFrame

    @classmethod
    def read(cls, read_table: Callable[[str], DataFrame]) -> "Histories":
        """Load the four histories by calling ``read_table`` with each table name."""
        return cls(
            *(
                read_table(feed.history).select(*feed.spec.history_columns)
                for feed in FEEDS
            )
        )
