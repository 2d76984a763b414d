import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from chronomart import limits
from chronomart.operators import lookups, temporal
from chronomart.operators.overlap import overlap_join
from chronomart.spec import CLOSED, HALF_OPEN
from tests.support import OPEN_END, assert_rows, at, settings, table, to_tuples

TIMESTAMP_SCHEMA_TEMPLATE = (
    "k int, {} int, valid_from_dttm timestamp, valid_to_dttm timestamp"
)
DATE_SCHEMA_TEMPLATE = "k int, {} int, effective_from_date date, effective_to_date date"
DAY_SECONDS = 86_400


def day(number):
    return None if number is None else date(2024, 1, 1) + timedelta(number)


def random_versions(seed, to_time):
    """Generate intervals of widely varying length near bin boundaries, some null or inverted."""
    rng = random.Random(seed)

    def make_version(number):
        start = rng.choice([0, 60, 4090, -20_000]) + rng.randrange(8)
        end = start + rng.choice([-1, 0, 0, 1, 2, 5, 63, 64, 4096, 300_000])
        start, end = (None if rng.random() < 0.05 else bound for bound in (start, end))
        return (
            rng.choice([None, 1, 1, 1, 2, number]),
            number,
            to_time(start),
            to_time(end),
        )

    rows = [make_version(number) for number in range(70)]
    return rows + rows[:5]


def brute_force_join(left, right, how, overlaps):
    for left_row in left:
        matches = [
            right_row[1:]
            for right_row in right
            if None not in (*left_row, *right_row)
            and left_row[0] == right_row[0]
            and overlaps(*left_row[2:], *right_row[2:])
        ]
        if how in ("left_semi", "left_anti"):
            yield from [left_row] * (bool(matches) == (how == "left_semi"))
        else:
            yield from (
                left_row + match for match in matches or [(None,) * 3] * (how == "left")
            )


OVERLAP_PREDICATES = {
    "closed": lambda s1, e1, s2, e2: max(s1, s2) <= min(e1, e2),
    "sql": lambda s1, e1, s2, e2: s1 <= e1
    and s2 <= e2
    and (s1 == s2 or (s1 < e2 and s2 < e1)),
}


@pytest.mark.parametrize(
    ("how", "bounds"),
    [
        ("inner", "closed"),
        ("left", "sql"),
        ("left_semi", "sql"),
        ("left_anti", "closed"),
    ],
)
def test_overlap_join_matches_brute_force(spark, either_plan, how, bounds):
    left = random_versions(1, at)
    right = random_versions(2, at)
    join_inputs = table(spark, TIMESTAMP_SCHEMA_TEMPLATE.format("a"), left), table(
        spark, TIMESTAMP_SCHEMA_TEMPLATE.format("b"), right
    )
    expected = list(brute_force_join(left, right, how, OVERLAP_PREDICATES[bounds]))
    assert_rows(overlap_join(*join_inputs, ["k"], how, bounds), expected)


def test_overlap_join_supports_half_open_date_intervals(spark, either_plan):
    left = random_versions(3, day)
    right = random_versions(4, day)
    join_inputs = table(spark, DATE_SCHEMA_TEMPLATE.format("a"), left), table(
        spark, DATE_SCHEMA_TEMPLATE.format("a"), right
    )
    joined_df = overlap_join(
        *join_inputs, ["k"], "left", left_validity=HALF_OPEN, right_validity=HALF_OPEN
    )
    assert joined_df.columns[4] == "right_a"
    expected = brute_force_join(
        left, right, "left", lambda s1, e1, s2, e2: max(s1, s2) < min(e1, e2)
    )
    assert_rows(joined_df, list(expected))


def test_intervals_sharing_an_endpoint_match_only_with_closed_bounds(spark):
    left_df = table(
        spark,
        TIMESTAMP_SCHEMA_TEMPLATE.format("a"),
        [(1, 1, at(0), at(10)), (1, 2, at(10), at(10))],
    )
    right_df = table(
        spark, TIMESTAMP_SCHEMA_TEMPLATE.format("b"), [(1, 9, at(10), at(20))]
    )
    assert_rows(
        overlap_join(left_df, right_df, ["k"], bounds="sql").select("a"), [(2,)]
    )
    assert_rows(
        overlap_join(left_df, right_df, ["k"], bounds="closed").select("a"),
        [(1,), (2,)],
    )


def test_overlap_join_avoids_cartesian_product_on_hot_key(spark):
    """A Cartesian product would require 30 billion comparisons in a single task."""

    def make_contiguous_versions(num_versions, duration):
        bounds = CLOSED.bounds(col("id") * duration, (col("id") + 1) * duration)
        return spark.range(num_versions).select(lit(1).alias("k"), *bounds)

    joined_df = overlap_join(
        make_contiguous_versions(300_000, 10),
        make_contiguous_versions(100_000, 30),
        ["k"],
        bounds="closed",
    )
    assert joined_df.count() == 300_000


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_overlap_join_distributes_long_version_matches_across_tasks(spark, hot_side):
    join_key = lit(1).alias("k")
    short_versions_df = spark.range(60_000).select(
        join_key, *CLOSED.bounds(col("id"), col("id") + 1)
    )
    long_version_df = spark.range(1).select(
        join_key, *CLOSED.bounds(col("id"), col("id") + 10**9)
    )
    join_inputs = (
        (short_versions_df, long_version_df)
        if hot_side == "left"
        else (long_version_df, short_versions_df)
    )
    no_coalesce_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "20",
    }
    with settings(spark, {limits.HOT_KEY_ROWS.name: "5000", **no_coalesce_conf}):
        partition_counts_df = (
            overlap_join(*join_inputs, ["k"]).groupBy(spark_partition_id()).count()
        )
        partition_sizes = [size for _, size in to_tuples(partition_counts_df)]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 10_000


def test_temporal_intersect_clips_overlaps_and_keeps_unmatched_versions(spark):
    left_df = table(
        spark,
        TIMESTAMP_SCHEMA_TEMPLATE.format("a"),
        [(1, 1, at(0), at(99)), (2, 2, at(0), OPEN_END)],
    )
    right_df = table(
        spark,
        TIMESTAMP_SCHEMA_TEMPLATE.format("b"),
        [(1, 7, at(-5), at(9)), (1, 8, at(50), OPEN_END)],
    )
    assert_rows(
        temporal.temporal_intersect(left_df, right_df, ["k"]),
        [
            (1, 1, at(0), at(9), 7),
            (1, 1, at(50), at(99), 8),
            (2, 2, at(0), OPEN_END, None),
        ],
    )


def test_as_of_respects_inclusive_and_exclusive_end_bounds(spark):
    closed_df = table(
        spark,
        TIMESTAMP_SCHEMA_TEMPLATE.format("a"),
        [(1, 1, at(0), at(5)), (1, 2, at(5), None)],
    )
    assert_rows(temporal.as_of(closed_df, at(5)).select("a"), [(1,)])
    half_open_df = table(
        spark,
        DATE_SCHEMA_TEMPLATE.format("a"),
        [(1, 1, day(0), day(5)), (1, 2, day(5), day(6))],
    )
    assert_rows(temporal.as_of(half_open_df, day(5), HALF_OPEN).select("a"), [(2,)])


def test_point_in_time_join_matches_versions_valid_at_same_time(spark):
    base_df = table(spark, DATE_SCHEMA_TEMPLATE.format("a"), [(1, 1, day(0), day(9))])
    other_df = table(
        spark,
        DATE_SCHEMA_TEMPLATE.format("b"),
        [(1, 7, day(0), day(2)), (1, 8, day(2), day(3))],
    )
    as_of_dates = [day(1), day(2), day(3), day(3), day(9)]
    joined_df = temporal.point_in_time_join(
        base_df, [(other_df, ["k"])], as_of_dates, validity=HALF_OPEN
    )
    assert_rows(
        joined_df.select("as_of_dttm", "b"), [(day(1), 7), (day(2), 8), (day(3), None)]
    )


def test_asof_join_preserves_all_left_rows(spark, either_plan):
    left_rows = [
        (1, 4),
        (1, 5),
        (1, 5),
        (2, 9),
        (None, 9),
        (1, None),
        *((1, t) for t in range(6, 60)),
    ]
    changes = [(1, 5, "a"), (1, 5, "b"), (1, 30, None), (None, 1, "x"), (1, None, "y")]
    joined_df = temporal.asof_join(
        table(spark, "k int, t int", left_rows),
        table(spark, "k int, t int, v string", changes),
        on=["k"],
        time="t",
        name="found",
    )

    def get_expected_match(key, time):
        if key != 1 or time is None or time < 5:
            return None
        return (5, "b") if time < 30 else (30, None)

    assert_rows(joined_df, [(*row, get_expected_match(*row)) for row in left_rows])


@pytest.mark.parametrize("deep_overlap", [2, 1000])
def test_lookup_matches_brute_force_at_any_overlap_depth(
    spark, monkeypatch, deep_overlap
):
    monkeypatch.setattr(lookups, "DEEP_OVERLAP", deep_overlap)
    versions = random_versions(5, day)
    probe_rows = [
        (key, bound) for key, _, *bounds in random_versions(6, day) for bound in bounds
    ]
    history_df = table(spark, DATE_SCHEMA_TEMPLATE.format("a"), versions)
    flattened_df = lookups.flatten_history(history_df, ["k"], col("a"), HALF_OPEN)
    probe_df = table(spark, "k int, d date", probe_rows)
    result_df = lookups.lookup_version(probe_df, flattened_df, ["k"], "d", HALF_OPEN)

    def get_expected_row(key, as_of_date):
        non_null_versions = [row for row in versions if None not in (*row, as_of_date)]
        matches = [
            value
            for k, value, start, end in non_null_versions
            if k == key and start <= as_of_date < end
        ]
        return key, as_of_date, len(matches) or None, max(matches, default=None)

    assert_rows(
        result_df.select("k", "d", "matches", "best"),
        [get_expected_row(*row) for row in probe_rows],
    )


def test_expand_to_days_clips_to_date_range_and_keeps_unmatched_versions(spark):
    versions = [
        (1, 1, at(10), at(DAY_SECONDS + 9)),
        (1, 2, at(DAY_SECONDS + 10), OPEN_END),
    ]
    versions += [
        (1, 3, at(9 * DAY_SECONDS), OPEN_END),
        (1, 4, at(5), at(4)),
        (1, 5, at(5), None),
    ]
    history_df = table(spark, TIMESTAMP_SCHEMA_TEMPLATE.format("a"), versions)
    output_cols = ("a", "day", "day_start", "day_end", "carried_in", "carried_out")
    unmatched_rows = [(version, None, None, None, None, None) for version in (3, 4, 5)]
    assert_rows(
        temporal.expand_to_days(history_df, day(2)).select(*output_cols),
        [
            (1, day(0), at(10), None, False, True),
            (1, day(1), None, at(DAY_SECONDS + 9), True, False),
            (2, day(1), at(DAY_SECONDS + 10), None, False, True),
            (2, day(2), None, None, True, True),
            *unmatched_rows,
        ],
    )
    assert_rows(
        temporal.expand_to_days(
            history_df, day(1), since=day(1), carry_by=["k"]
        ).select(*output_cols),
        [
            (1, day(1), None, at(DAY_SECONDS + 9), True, True),
            (2, day(1), at(DAY_SECONDS + 10), None, True, True),
            *unmatched_rows,
        ],
    )
