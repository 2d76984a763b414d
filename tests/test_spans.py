"""Test interval operations against a brute-force reference that enumerates every time step."""

import random
from collections import Counter
from datetime import date, timedelta

from pyspark.sql.functions import lit

from chronomart.operators import spans
from chronomart.spec import HALF_OPEN
from tests.support import OPEN_END, assert_rows, at, table

SCHEMA = "k int, valid_from_dttm timestamp, valid_to_dttm timestamp"
KEYS = (None, 1, 2)


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


def random_spans(seed):
    rng = random.Random(seed)
    starts = [(rng.choice([*KEYS, 1, 1]), rng.randrange(200)) for _ in range(90)]
    rows = [(key, start, start + rng.randrange(-1, 6)) for key, start in starts]
    return rows + rows[:9]


def make_spans_df(spark, rows):
    null_bound_rows = [(1, None, at(500)), (1, at(0), None)]
    return table(
        spark,
        SCHEMA,
        [(key, at(start), at(end)) for key, start, end in rows] + null_bound_rows,
    )


def count_spans_per_tick(rows, key):
    return Counter(
        tick for k, start, end in rows if k == key for tick in range(start, end + 1)
    )


def get_contiguous_ranges(ticks):
    starts = sorted(tick for tick in ticks if tick - 1 not in ticks)
    return zip(starts, sorted(tick for tick in ticks if tick + 1 not in ticks))


def test_merge_spans(spark, either_plan):
    rows = random_spans(1)
    expected = [
        (
            key,
            at(start),
            at(end),
            sum(k == key and start <= a <= b <= end for k, a, b in rows),
        )
        for key in KEYS
        for start, end in get_contiguous_ranges(count_spans_per_tick(rows, key))
    ]
    assert_rows(spans.merge_spans(make_spans_df(spark, rows), ["k"]), expected)


def test_half_open_spans_merge_only_when_contiguous(spark):
    rows = [
        (1, day(0), day(2)),
        (1, day(2), day(4)),
        (1, day(5), day(6)),
        (1, day(8), day(8)),
    ]
    df = table(spark, "k int, effective_from_date date, effective_to_date date", rows)
    merged = spans.merge_spans(df, ["k"], HALF_OPEN)
    assert_rows(merged, [(1, day(0), day(4), 2), (1, day(5), day(6), 1)])


def test_subtract_spans(spark, either_plan):
    left, right = random_spans(2), random_spans(3)
    expected = [
        (key, at(start), at(end))
        for key in KEYS
        for start, end in get_contiguous_ranges(
            set(count_spans_per_tick(left, key)) - set(count_spans_per_tick(right, key))
        )
    ]
    assert_rows(
        spans.subtract_spans(
            make_spans_df(spark, left), make_spans_df(spark, right), ["k"]
        ),
        expected,
    )


def test_peak_overlap(spark, either_plan):
    rows = random_spans(4)

    def get_expected_row(key):
        counts = count_spans_per_tick(rows, key)
        peak_tick = min(counts, key=lambda tick: (-counts[tick], tick))
        return key, counts[peak_tick], at(peak_tick), counts[100]

    assert_rows(
        spans.peak_overlap(make_spans_df(spark, rows), ["k"], at(100)),
        list(map(get_expected_row, KEYS)),
    )


def test_daily_totals(spark):
    rows = random_spans(5)
    date_spans = [(key, day(start), day(end)) for key, start, end in rows]
    df = table(spark, "k int, first_day date, last_day date", date_spans)
    counts_by_key = {key: count_spans_per_tick(rows, key) for key in KEYS}
    expected = [
        (key, day(tick), counts[tick], counts[tick] - counts[tick - 1])
        for key, counts in counts_by_key.items()
        for tick in counts
    ]
    assert_rows(spans.daily_totals(df, ["k"], {"n": lit(1)}), expected)


def test_clip_spans(spark):
    rows = [
        (1, at(0), OPEN_END),
        (2, at(5), at(9)),
        (3, at(6), OPEN_END),
        (4, at(0), None),
    ]
    clipped = spans.clip_spans(table(spark, SCHEMA, rows), at(5))
    assert_rows(clipped, [(1, at(0), at(5)), (2, at(5), at(5))])
