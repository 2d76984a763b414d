"""Date dimensions, working-day calendars and forward filling of time series."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    dayofmonth,
    explode,
    greatest,
    lag,
    lead,
    lit,
    month,
    quarter,
    struct,
    weekday,
    weekofyear,
    when,
    year,
)

from chronomart.functions.ordering import all_not_null
from chronomart.functions.times import (
    date_id,
    day_name,
    inclusive_range,
    is_working_day,
)
from chronomart.operators.joins import union_all
from chronomart.spec import CLOSED, Validity


def build_date_dimension(
    histories: Sequence[DataFrame],
    end_date: date,
    existing_df: DataFrame | None = None,
    validity: Validity = CLOSED,
) -> DataFrame:
    """Build one row per date from the earliest version through ``end_date``.

    Dates already in ``existing_df`` are excluded.
    """
    starts_df = union_all(history.select(validity.start) for history in histories)
    min_start_df = starts_df.agg(F.min(validity.start).alias(validity.start))
    day = col("date_actual")
    exploded_dates = explode(inclusive_range(validity.first_day(), lit(end_date)))
    dates_df = min_start_df.select(exploded_dates.alias("date_actual"))
    if existing_df is not None:
        dates_df = dates_df.join(existing_df, "date_actual", "left_anti")
    return dates_df.select(
        date_id(day).alias("date_id"),
        day,
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        weekofyear(day).alias("week"),
        dayofmonth(day).alias("day_of_month"),
        (weekday(day) + 1).alias("day_of_week"),
        is_working_day(day).alias("is_weekday"),
        (~is_working_day(day)).alias("is_holiday"),
        year(day).alias("fiscal_year"),
    )


def build_working_calendar(
    ranges_df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Explode each inclusive range into one row per working day ``dday``, with its ``weekday``."""
    dates_df = ranges_df.withColumn(
        "dday", explode(inclusive_range(col(start_col), col(end_col)))
    )
    working_days_df = dates_df.filter(is_working_day("dday")).drop(start_col, end_col)
    return working_days_df.withColumn("weekday", day_name("dday"))


def forward_fill(
    readings_df: DataFrame,
    keys: Sequence[str],
    time: str,
    start_date: date | None,
    end_date: date,
    include_off_calendar: bool = False,
) -> DataFrame:
    """Return one row per series and working day ``dday``, with the latest reading as of that day.

    ``time`` names a date or local timestamp column. Ties are broken by the greatest values in the
    other columns. Only readings on working days within the range are used, unless
    ``include_off_calendar`` also allows those from weekends and earlier dates. Every input series
    gets the full calendar, with nulls before its first reading. If ``start_date`` is None, each
    series starts at its first reading.

    Readings are first deduplicated to one per series and day, so the calendar bounds the size of
    even a heavily skewed series. Each is then exploded into the days it covers, avoiding a join.
    """
    value_cols = [
        time,
        *(name for name in readings_df.columns if name not in (*keys, time)),
    ]
    reading_date = col(time).cast("date")
    is_eligible = reading_date <= lit(end_date)
    if not include_off_calendar:
        is_eligible &= is_working_day(reading_date)
        if start_date is not None:
            is_eligible &= reading_date >= lit(start_date)

    # Ineligible readings become nulls on the first day, so their series still appears in the output.
    first_day = lit(start_date).cast("date")
    daily_df = (
        readings_df.groupBy(
            *keys, greatest(when(is_eligible, reading_date), first_day).alias("_from")
        )
        .agg(F.max(when(is_eligible, struct(*value_cols))).alias("_reading"))
        .filter(all_not_null("_from"))
    )
    window = Window.partitionBy(*keys).orderBy("_from")
    end_exclusive = lit(end_date + timedelta(days=1))
    intervals_df = daily_df.withColumns(
        {
            "_to": date_sub(coalesce(lead("_from").over(window), end_exclusive), 1),
            "_lead_in": when(lag("_from").over(window).isNull(), first_day),
        }
    )
    calendar_df = build_working_calendar(
        intervals_df.withColumn("_start", coalesce("_lead_in", "_from")),
        "_start",
        "_to",
    )
    reading = when(col("dday") >= col("_from"), col("_reading"))
    return calendar_df.select(
        *keys, "dday", *(reading[name].alias(name) for name in value_cols), "weekday"
    )
