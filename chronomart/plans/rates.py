"""Resample sparse quotes of financial instruments onto a working-day calendar."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    lit,
    trunc,
    year,
)

from chronomart.functions.ordering import all_not_null
from chronomart.operators.calendars import forward_fill, build_working_calendar
from chronomart.operators.joins import union_all
from chronomart.operators.split_window import SplitWindow
from chronomart.operators.summaries import first_last_aggs
from chronomart.sources.store import Store
from chronomart.sources.upserts import PartitionedTable

RATE_CALENDAR = "rate_calendar"
CALENDAR_COLUMNS = ("code", "dday", "quote_value", "weekday")

# When a day has several quotes, the one that sorts highest by these columns is used.
QUOTE_PRECEDENCE = ("quote_dttm", "quote_id", "quote_value")


def filled_quotes(
    quotes: DataFrame,
    start: date | None,
    end: date,
    codes: str | Sequence[str] | None = None,
    carry_in: bool = False,
) -> DataFrame:
    """Forward-fill quotes over working days for one code, a list of codes or all codes.

    A requested code with no quotes still gets its rows. See ``forward_fill`` for which quotes apply.
    """
    quotes = quotes.select("code", *QUOTE_PRECEDENCE).filter(all_not_null("code"))
    if codes is not None:
        requested_codes = (
            [codes]
            if isinstance(codes, str)
            else [code for code in codes if code is not None]
        )
        code_col = explode(lit(requested_codes).cast("array<string>")).alias("code")
        placeholders = quotes.sparkSession.range(1).select(code_col)
        quotes = union_all(
            [quotes.filter(col("code").isin(requested_codes)), placeholders]
        )
    return forward_fill(quotes, ["code"], "quote_dttm", start, end, carry_in)


def load_rate_calendar(
    store: Store,
    quotes: DataFrame,
    start: date,
    end: date,
    codes: str | Sequence[str] | None = None,
    carry_in: bool = False,
) -> DataFrame:
    """Upsert the given codes and dates into the stored calendar and return the full table."""
    daily_quotes = filled_quotes(quotes, start, end, codes, carry_in).select(
        *CALENDAR_COLUMNS
    )
    with store.transaction() as transaction:
        PartitionedTable(transaction, RATE_CALENDAR, year("dday")).upsert(
            daily_quotes, ["code", "dday"]
        )
    return transaction.read(RATE_CALENDAR)


def quote_ages(quotes: DataFrame, start: date, end: date) -> DataFrame:
    """Return the last known quote on each working day, however old, with its date and age."""
    quote_date = col("quote_dttm").cast("date")
    return filled_quotes(quotes, start, end, carry_in=True).select(
        "code",
        "dday",
        "quote_value",
        quote_date.alias("quote_date"),
        datediff("dday", quote_date).alias("age_days"),
    )


def monthly_summary(quotes: DataFrame, start: date, end: date) -> DataFrame:
    """Return the open, close, min, max and mean of forward-filled quotes per code and month."""
    daily_quotes = filled_quotes(quotes, start, end, carry_in=True).filter(
        all_not_null("quote_dttm")
    )
    summary = daily_quotes.groupBy(
        "code", trunc("dday", "month").alias("month_start")
    ).agg(
        count("*").alias("day_count"),
        *first_last_aggs(["dday"], ["quote_value"]),
        F.min("quote_value").alias("min_value"),
        F.max("quote_value").alias("max_value"),
        avg("quote_value").alias("avg_value"),
    )
    return summary.withColumnsRenamed(
        {"first_quote_value": "open_value", "last_quote_value": "close_value"}
    )


def quote_coverage(quotes: DataFrame) -> DataFrame:
    """List each code's working days from its first quote to its last, flagging days with a quote."""
    quote_dates = quotes.select(
        "code", col("quote_dttm").cast("date").alias("quoted")
    ).distinct()
    with_next_date = SplitWindow(["code"], ["quoted"]).with_next(
        quote_dates, "next", ["quoted"]
    )
    quote_intervals = with_next_date.withColumns(
        {"start": col("quoted"), "end": coalesce(date_sub("next.quoted", 1), "quoted")}
    )
    return build_working_calendar(quote_intervals, "start", "end").select(
        "code", "dday", "weekday", (col("dday") == col("quoted")).alias("has_quote")
    )
