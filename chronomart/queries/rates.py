"""Queries for financial instrument quotes on a working-day calendar."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chronomart.plans import rates
from chronomart.queries.common import NEXT_LOAD_DAY, open_warehouse
from chronomart.sources.tables import read_table


def rate_calendar_load(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    start: date = date(2024, 5, 6),
    end: date = NEXT_LOAD_DAY,
    codes: str | Sequence[str] | None = None,
) -> DataFrame:
    """Forward-fill working-day quotes for the given codes (default: all) and save the calendar."""
    quotes = read_table(spark, folder, "rate_quotes")
    return rates.load_rate_calendar(
        open_warehouse(spark, target), quotes, start, end, codes
    )


def working_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return each instrument's working-day calendar, showing the days with no quote."""
    return rates.quote_coverage(read_table(spark, folder, "rate_quotes"))


def fill_forward_carry_in(
    spark: SparkSession,
    folder: str,
    start: date = date(2025, 1, 1),
    end: date = NEXT_LOAD_DAY,
) -> DataFrame:
    """Forward-fill from all earlier quotes, including weekend quotes, and report quote age."""
    return rates.quote_ages(read_table(spark, folder, "rate_quotes"), start, end)


def rate_monthly_summary(
    spark: SparkSession,
    folder: str,
    start: date = date(2024, 5, 1),
    end: date = NEXT_LOAD_DAY,
) -> DataFrame:
    """Return the first, last, min, max and mean forward-filled quote per instrument and month."""
    return rates.monthly_summary(read_table(spark, folder, "rate_quotes"), start, end)
