"""Date and timestamp conversion, formatting and calendar helpers.

Everything here is UTC and is computed from epoch seconds, so results do not depend on the time
zone of the Spark session or of the machine.
"""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    expr,
    floor,
    get,
    least,
    lit,
    month,
    pmod,
    sequence,
    timestamp_add,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
    when,
    year,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc(moment: datetime | date | str) -> datetime:
    """Convert to a UTC datetime truncated to seconds. Naive values are assumed to be UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if not isinstance(moment, datetime):
        moment = datetime.combine(moment, time.min)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc).replace(microsecond=0)


def utc_now() -> datetime:
    return utc(datetime.now(timezone.utc))


def from_epoch_seconds(seconds: int) -> datetime:
    return EPOCH + timedelta(seconds=seconds)


def timestamp_literal(moment: datetime | date | str) -> Column:
    """Build a timestamp literal with second precision."""
    return timestamp_seconds(lit(int(utc(moment).timestamp())))


def truncate_to_seconds(moment: Column | str) -> Column:
    return timestamp_seconds(unix_seconds(moment))


def second_of_day(moment: Column | str) -> Column:
    return pmod(unix_seconds(moment), lit(SECONDS_PER_DAY))


def to_epoch_day(moment: Column | str) -> Column:
    """Return the number of days since 1970-01-01."""
    return floor(unix_seconds(moment) / SECONDS_PER_DAY)


def from_epoch_day(epoch_day: Column) -> Column:
    return date_from_unix_date(epoch_day.cast("int"))


def utc_date(moment: Column | str) -> Column:
    return from_epoch_day(to_epoch_day(moment))


def utc_hour(moment: Column | str) -> Column:
    return floor(second_of_day(moment) / SECONDS_PER_HOUR)


def format_utc_timestamp(moment: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC.

    Open-ended intervals end beyond the pandas timestamp range, so they are output as strings.
    """
    epoch_ntz = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(moment), epoch_ntz).cast("string")


def month_id(day: Column | str) -> Column:
    """Return the month of a date as a ``yyyyMM`` integer."""
    return year(day) * 100 + month(day)


def date_id(day: Column | str) -> Column:
    """Return a date as a ``yyyyMMdd`` integer."""
    return month_id(day) * 100 + dayofmonth(day)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def day_name(day: Column | str) -> Column:
    names = (
        "Monday",
        "Tuesday",
        "Wednesday",
        "Thursday",
        "Friday",
        "Saturday",
        "Sunday",
    )
    return get(array(*map(lit, names)), weekday(day))


def is_working_day(day: Column | str) -> Column:
    """Return true for Monday to Friday, ignoring public holidays."""
    return weekday(day) < 5


def working_days_between(start: Column, end: Column) -> Column:
    """Count the working days from ``start`` (exclusive) to ``end`` (inclusive)."""

    def working_day_index(day: Column) -> Column:
        weeks = floor(unix_date(week_start(day)) / 7)
        return weeks * 5 + least(weekday(day), lit(4))

    return (working_day_index(end) - working_day_index(start)).cast("int")


def inclusive_range(first: Column, last: Column) -> Column:
    """Return the array ``first..last`` of dates or integers, or null if ``first > last``."""
    return when(first <= last, sequence(first, last))
