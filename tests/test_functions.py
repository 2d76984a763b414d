from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from chronomart.functions import times
from chronomart.functions.ratios import complement, rounded_ratio
from chronomart.functions.times import utc
from chronomart.operators.cdc import with_row_fingerprint, stage_rows
from chronomart.plans.vocabulary import age_group, hour_band
from chronomart.spec import HistorySpec
from tests.support import OPEN_END, assert_rows, at, settings, table, to_tuples


def test_time_functions_use_utc_regardless_of_session_time_zone(spark):
    df = table(
        spark, "t timestamp", [(utc("1969-12-31 23:59:59"),), (OPEN_END,), (None,)]
    )
    assert_rows(
        df.select(
            times.format_utc_timestamp("t"), times.utc_date("t"), times.utc_hour("t")
        ),
        [
            ("1969-12-31 23:59:59", date(1969, 12, 31), 23),
            ("2999-12-31 11:00:00", date(2999, 12, 31), 11),
            (None, None, None),
        ],
    )


def test_inputs_without_time_zone_default_to_utc():
    assert utc("2024-01-01 03:00:00.9+03:00") == utc(date(2024, 1, 1)) == at(0)


def test_working_days_between_matches_brute_force_count(spark):
    start_dates = [date(1969, 12, 25) + timedelta(n) for n in range(14)]
    expected = [
        (
            start,
            start + timedelta(n),
            sum((start.weekday() + k + 1) % 7 < 5 for k in range(n)),
        )
        for start in start_dates
        for n in range(20)
    ]
    ranges_df = table(spark, "a date, b date", [row[:2] for row in expected])
    assert_rows(
        ranges_df.select("*", times.working_days_between(col("a"), col("b"))), expected
    )


def test_ratios_round_half_away_from_zero(spark):
    df = table(
        spark, "n bigint, d bigint", [(29, 200), (-1, 8), (1, 0), (10**18, 2 * 10**8)]
    )
    ratio = rounded_ratio(col("n"), col("d"))
    assert to_tuples(df.select(ratio, complement(ratio))) == [
        (Decimal("0.15"), Decimal("0.85")),
        (Decimal("-0.13"), Decimal("1.13")),
        (None, None),
        (Decimal(5 * 10**9), Decimal(1 - 5 * 10**9)),
    ]


def test_age_and_hour_buckets_have_inclusive_bounds(spark):
    age_groups = {
        -1: "OA",
        0: "child",
        12: "child",
        13: "teen",
        19: "teen",
        20: "YA",
        34: "YA",
    }
    age_groups |= {35: "MA", 49: "MA", 50: "OA", None: "OA"}
    ages_df = table(spark, "age int", [(age,) for age in age_groups])
    assert dict(to_tuples(ages_df.select("age", age_group("age")))) == age_groups

    hour_bands = {
        at(5 * 3600 - 1): "night",
        at(5 * 3600): "morning",
        at(10 * 3600): "afternoon",
    }
    hour_bands |= {at(17 * 3600): "evening", at(-1): "evening", None: None}
    events_df = table(spark, "t timestamp", [(timestamp,) for timestamp in hour_bands])
    assert dict(to_tuples(events_df.select("t", hour_band("t")))) == hour_bands


def test_distinct_rows_have_distinct_fingerprints(spark):
    pairs = [
        ("1", "23"),
        ("12", "3"),
        (None, ""),
        ("", None),
        ("N", ""),
        ("1:a", ""),
        ("a", "0:"),
    ]
    pairs += [("é", ""), ("é", ""), ("a ", ""), ("A", "")]
    arrays = [None, [], [None], [1, 23], [12, 3]]
    rows = [(*pair, items) for pair in pairs for items in arrays]
    hashed_df = with_row_fingerprint(
        table(spark, "a string, b string, c array<int>", rows * 2), "abc"
    )
    hashes = {row[-1] for row in to_tuples(hashed_df)}
    assert len(hashes) == len(rows)
    assert {len(value) for value in hashes} == {64}


def test_staging_truncates_to_seconds_and_hash_ignores_time_zone_and_load_time(spark):
    def stage_timestamp(timestamp, load_time):
        df = table(spark, "t timestamp", [(timestamp,)])
        return to_tuples(stage_rows(df, ["t"], "source", load_time).select("t", "hash"))

    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        tokyo_rows = stage_timestamp(at(5) + timedelta(milliseconds=900), at(100))
    assert tokyo_rows == stage_timestamp(at(5), at(200))


def test_history_spec_rejects_invalid_arguments():
    with pytest.raises(ValueError, match="tracked"):
        HistorySpec(keys=("id",), attributes=("a",), tracked=("b",))
    with pytest.raises(ValueError, match="reserved"):
        HistorySpec(keys=("id",), attributes=("change",))
    with pytest.raises(ValueError, match="key"):
        HistorySpec(keys=(), attributes=("a",))
