"""Specifications of versioned tables, passed to operators instead of hard-coded column names."""

from collections import Counter
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_seconds,
    unix_date,
    unix_seconds,
)

from chronomart.functions.times import (
    EPOCH,
    from_epoch_day,
    timestamp_literal,
    utc,
    utc_date,
)


@dataclass(frozen=True)
class Validity:
    """The start and end columns of a version's validity interval, and their semantics.

    The bounds are whole-second timestamps if ``open_end`` is a datetime, and dates if it is a
    date. A *tick* is one second or one day, respectively.
    """

    start: str
    end: str
    end_inclusive: bool
    beginning: datetime | date
    open_end: datetime | date

    @property
    def in_days(self) -> bool:
        return not isinstance(self.open_end, datetime)

    def prefixed(self, prefix: str) -> "Validity":
        """Return a copy with both column names prefixed, for use after a join."""
        return replace(self, start=prefix + self.start, end=prefix + self.end)

    def point(self, column: str) -> "Validity":
        """Return a point-in-time validity that covers only the tick in ``column``."""
        return replace(self, start=column, end=column, end_inclusive=True)

    def literal(self, timestamp: datetime | date | str) -> Column:
        return (
            lit(utc(timestamp).date()) if self.in_days else timestamp_literal(timestamp)
        )

    def to_ticks(self, timestamp: Column | str) -> Column:
        return (
            unix_date(timestamp).cast("long")
            if self.in_days
            else unix_seconds(timestamp)
        )

    def from_ticks(self, ticks: Column) -> Column:
        return from_epoch_day(ticks) if self.in_days else timestamp_seconds(ticks)

    def first_tick(self) -> Column:
        return self.to_ticks(self.start)

    def tick_after(self) -> Column:
        """Return the exclusive end of the interval, in ticks."""
        return self.to_ticks(self.end) + int(self.end_inclusive)

    def first_day(self) -> Column:
        return col(self.start) if self.in_days else utc_date(self.start)

    def last_day(self) -> Column:
        """Return the UTC date of the last tick in the interval."""
        return self.day_of(self.tick_after() - 1)

    def day_of(self, tick: Column) -> Column:
        timestamp = self.from_ticks(tick)
        return timestamp if self.in_days else utc_date(timestamp)

    def end_before(self, next_start: Column) -> Column:
        """Derive the end bound from the next version's start, or use ``open_end`` if that is null."""
        end = self.from_ticks(self.to_ticks(next_start) - int(self.end_inclusive))
        return coalesce(end, self.literal(self.open_end))

    def bounds(self, start_tick: Column, end_tick: Column) -> list[Column]:
        """Return the start and end columns for the half-open range ``[start_tick, end_tick)``."""
        end = self.from_ticks(end_tick - int(self.end_inclusive))
        return [self.from_ticks(start_tick).alias(self.start), end.alias(self.end)]

    def reaches(self, timestamp: Column) -> Column:
        """Check that the version has not expired as of ``timestamp``."""
        end = col(self.end)
        return timestamp <= end if self.end_inclusive else timestamp < end

    def contains(self, timestamp: Column) -> Column:
        return (col(self.start) <= timestamp) & self.reaches(timestamp)

    def is_proper(self) -> Column:
        """Check that the interval covers at least one tick. Null or reversed bounds cover none."""
        return self.reaches(col(self.start))

    def is_open(self) -> Column:
        return col(self.end).eqNullSafe(self.literal(self.open_end))


# The two interval conventions in use, with their sentinels for an unbounded start and end.
CLOSED = Validity(
    start="valid_from_dttm",
    end="valid_to_dttm",
    end_inclusive=True,
    beginning=EPOCH,
    open_end=utc("2999-12-31 11:00:00"),
)
HALF_OPEN = Validity(
    start="effective_from_date",
    end="effective_to_date",
    end_inclusive=False,
    beginning=date(1900, 1, 1),
    open_end=date(2999, 12, 31),
)

# Metadata columns that merges maintain in a CDC-fed history: the remaining fields of a version's
# source event, and whether the version is known to be contiguous with the next one.
EVENT = "source_event"
LINED_UP = "lined_up"
METADATA_COLUMNS = (EVENT, LINED_UP)

# The column in which a merge records each version's change type.
CHANGE = "change"

# Columns added during staging, in addition to the source name.
FINGERPRINT = "hash"
LOADED_AT = "load_dttm"


@dataclass(frozen=True)
class HistorySpec:
    """The columns of a source table across its change log, staging table and history table.

    ``tracked`` lists the attributes whose changes create a new version during snapshot loads, and
    defaults to all attributes. The remaining fields name the technical columns.
    """

    keys: tuple[str, ...]
    attributes: tuple[str, ...]
    tracked: tuple[str, ...] | None = None
    validity: Validity = CLOSED
    operation: str = "operation_type"
    created_at: str = "create_dttm"
    changed_at: str = "updated_dttm"
    deleted_flag: str = "deleted_flg"
    deleted_at: str = "deleted_dttm"
    source: str = "src_name"

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError("a history needs at least one key column")
        unknown = set(self.tracked or ()) - set(self.attributes)
        if unknown:
            raise ValueError(f"tracked columns must be attributes: {sorted(unknown)}")
        technical_columns = [
            self.operation,
            self.created_at,
            self.changed_at,
            *METADATA_COLUMNS,
            CHANGE,
        ]
        name_counts = Counter(
            [*self.history_columns, *technical_columns, FINGERPRINT, LOADED_AT]
        )
        if duplicates := [name for name in name_counts if name_counts[name] > 1]:
            raise ValueError(f"column names are reserved or used twice: {duplicates}")

    @property
    def tracked_attributes(self) -> tuple[str, ...]:
        return self.attributes if self.tracked is None else self.tracked

    @property
    def row_columns(self) -> list[str]:
        return [*self.keys, *self.attributes]

    @property
    def log_columns(self) -> list[str]:
        return [*self.row_columns, self.created_at, self.operation, self.changed_at]

    @property
    def history_columns(self) -> list[str]:
        bounds = [self.validity.start, self.validity.end]
        return [
            *self.row_columns,
            *bounds,
            self.deleted_flag,
            self.deleted_at,
            self.source,
        ]
