from datetime import date, datetime

from chronomart.functions.times import utc
from chronomart.operators.calendars import build_date_dimension, build_working_calendar
from chronomart.plans.rates import filled_quotes, load_rate_calendar
from tests.support import assert_rows, table

FRIDAY, SATURDAY, SUNDAY, MONDAY, TUESDAY = (date(2024, 3, day) for day in range(1, 6))


def quotes(spark, *rows):
    """Create a ``rate_quotes`` DataFrame from (code, day, value) tuples, with sequential IDs."""
    quote_rows = [
        (code, datetime(day.year, day.month, day.day), value)
        for code, day, value in rows
    ]
    return table(
        spark,
        "rate_quotes",
        [(quote_id, *row) for quote_id, row in enumerate(quote_rows)],
    )


def test_date_dimension_flags_sundays_and_includes_end_date(spark):
    history_df = table(
        spark, "valid_from_dttm timestamp", [(utc("2023-01-01 23:59:59"),), (None,)]
    )
    sunday = (20230101, date(2023, 1, 1), 2023, 1, 1, 52, 1, 7, False, True, 2023)
    monday = (20230102, date(2023, 1, 2), 2023, 1, 1, 1, 2, 1, True, False, 2023)
    assert_rows(build_date_dimension([history_df], date(2023, 1, 2)), [sunday, monday])
    existing_df = build_date_dimension([history_df], date(2023, 1, 1))
    assert_rows(
        build_date_dimension([history_df], date(2023, 1, 2), existing_df), [monday]
    )
    assert_rows(build_date_dimension([history_df], date(2022, 12, 1)), [])


def test_working_calendar_skips_weekends_and_empty_ranges(spark):
    ranges = [
        (1, FRIDAY, MONDAY),
        (2, SATURDAY, SUNDAY),
        (3, MONDAY, FRIDAY),
        (4, None, MONDAY),
    ]
    calendar_df = build_working_calendar(
        table(spark, "k int, a date, b date", ranges), "a", "b"
    )
    assert_rows(calendar_df, [(1, FRIDAY, "Friday"), (1, MONDAY, "Monday")])


def test_sparse_quotes_are_forward_filled_over_working_days(spark, warehouse):
    fill_days = {1: [1, 4, 5, 6, 7, 8], 11: [11, 12], 13: [13, 14, 15]}
    rates = {
        (code, day): base + day
        for code, base in (("A", 0.5), ("B", 0.25))
        for day in fill_days
    }
    quotes_df = quotes(
        spark, *((code, date(2024, 3, day), v) for (code, day), v in rates.items())
    )
    calendar_df = load_rate_calendar(
        warehouse, quotes_df, date(2024, 3, 1), date(2024, 3, 15)
    )
    expected = [
        (code, date(2024, 3, day), value)
        for (code, quote_day), value in rates.items()
        for day in fill_days[quote_day]
    ]
    assert len(expected) == 22
    assert_rows(calendar_df.drop("weekday"), expected)


def test_loading_one_code_preserves_other_codes(spark, warehouse):
    quotes_df = quotes(spark, ("A", MONDAY, 1.0), ("B", MONDAY, 2.0))
    load_rate_calendar(warehouse, quotes_df, MONDAY, MONDAY)
    corrected_df = quotes(spark, ("A", MONDAY, 1.5), ("B", MONDAY, 9.0))
    calendar_df = load_rate_calendar(
        warehouse, corrected_df, MONDAY, TUESDAY, codes="A"
    )
    expected = [("A", MONDAY, 1.5), ("A", TUESDAY, 1.5), ("B", MONDAY, 2.0)]
    assert_rows(calendar_df.drop("weekday"), expected)


def test_weekend_and_earlier_quotes_are_used_only_with_carry_in(spark):
    quotes_df = quotes(
        spark, ("A", FRIDAY, 1.0), ("A", SATURDAY, 2.0), ("B", date(2020, 1, 1), 3.0)
    )

    def get_monday_quotes(**options):
        monday_df = filled_quotes(quotes_df, FRIDAY, MONDAY, **options).filter(
            "weekday = 'Monday'"
        )
        return monday_df.select("code", "quote_value")

    assert_rows(get_monday_quotes(), [("A", 1.0), ("B", None)])
    assert_rows(get_monday_quotes(carry_in=True), [("A", 2.0), ("B", 3.0)])


def test_code_filter_accepts_string_list_or_none(spark):
    quotes_df = quotes(
        spark, ("A", TUESDAY, 5.0), ("A", TUESDAY, 0.0), ("B", MONDAY, 2.0)
    )

    def get_quote_values(codes):
        return filled_quotes(quotes_df, MONDAY, TUESDAY, codes).select(
            "code", "quote_value"
        )

    assert_rows(get_quote_values("A"), [("A", None), ("A", 0.0)])
    assert_rows(
        get_quote_values([None, "B", "unquoted"]), [("B", 2.0), ("unquoted", None)] * 2
    )
    assert_rows(get_quote_values([]), [])
    assert get_quote_values(None).count() == 4
