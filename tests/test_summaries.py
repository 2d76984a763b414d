import random
import statistics
from collections import Counter
from decimal import Decimal
from itertools import groupby

import pytest

from chronomart.operators import summaries
from chronomart.operators.sequences import most_frequent_paths
from tests.support import OPEN_END, assert_rows, at, table


def test_first_last_aggs_preserve_nulls(spark):
    df = table(spark, "t int, v string", [(2, "b"), (1, None), (3, "a")])
    assert_rows(df.agg(*summaries.first_last_aggs(["t"], ["v"])), [(None, "a")])


def test_group_mode_breaks_ties_by_time_then_value(spark):
    groups = {
        "count": [("a", 1), ("b", 5), ("b", 6)],
        "time": [("a", None), ("b", 9), ("c", 8)],
        "value": [(None, 1), ("b", 1), ("a", 1)],
        "null": [(None, 1), (None, 1), ("z", 1)],
        "only null": [(None, 1)],
    }
    rows = [(key, *row) for key, group_rows in groups.items() for row in group_rows]
    df = table(spark, "k string, v string, t int", rows)
    common_expected = [
        ("count", "b"),
        ("time", "c"),
        ("value", "a"),
        ("only null", None),
    ]
    assert_rows(
        summaries.group_mode(df, ["k"], "v", "t"), [*common_expected, ("null", None)]
    )
    assert_rows(
        summaries.group_mode(df, ["k"], "v", "t", skip_null=True),
        [*common_expected, ("null", "z")],
    )


def test_state_metrics_exclude_open_versions_from_durations(spark):
    versions = [
        (1, at(0), at(10), False),
        (1, at(11), at(26), False),
        (2, at(27), OPEN_END, True),
    ]
    history_df = table(
        spark, "status_hist", [(7, *row, None, "source") for row in versions]
    )
    metrics = summaries.state_metric_aggs("status_id", {"new": 1, "done": 2, "lost": 3})
    assert_rows(history_df.agg(*metrics), [(2, 1, 0, 1, Decimal("12.50"), 15, 26)])


def test_weighted_profile_matches_profile_of_expanded_rows(spark):
    weighted_rows = [
        (1, True, 30, 2),
        (2, False, 60, 1),
        (3, None, None, 4),
        (None, None, None, 1),
    ]
    schema = "id int, male boolean, age int, n int"
    profile_cols = ("id", "male", "age")
    expected = [(3, 7, Decimal("0.67"), Decimal("0.33"), 30, 60, 40.0)]
    expanded_df = table(
        spark, schema, [row for row in weighted_rows for _ in range(row[-1])]
    )
    assert_rows(expanded_df.agg(*summaries.group_profile_aggs(*profile_cols)), expected)
    weighted_aggs = summaries.group_profile_aggs(*profile_cols, weight="n")
    assert_rows(table(spark, schema, weighted_rows).agg(*weighted_aggs), expected)


def test_group_median_is_exact(spark, either_plan):
    rng = random.Random(0)
    groups = {
        key: rng.choices(range(60), k=size)
        for key, size in {None: 2, 1: 1, 2: 200}.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians_df = summaries.group_median(table(spark, "k int, v int", rows), ["k"], "v")
    assert_rows(
        medians_df,
        [(key, statistics.median_low(values)) for key, values in groups.items()],
    )


@pytest.mark.parametrize("top", [1, 2, 10])
def test_long_and_short_paths_are_ranked_consistently(spark, top):
    sequences = (
        [[1, 1, 2]] * 4 + [[1, 2] * 9] * 3 + [[2]] * 2 + [[2, 1] * 9, [3, 1] * 20, [10]]
    )
    rows = [
        (key, t, value)
        for key, sequence in enumerate(sequences)
        for t, value in enumerate(sequence)
    ]
    path_counts = Counter(
        ">".join(str(value) for value, _ in groupby(sequence)) for sequence in sequences
    )
    ranked = sorted(
        (-count, path.count(">") + 1, path) for path, count in path_counts.items()
    )[:top]
    steps_df = table(spark, "k int, t int, v int", rows)
    assert_rows(
        most_frequent_paths(steps_df, ["k"], ["t"], "v", top, steps_per_piece=4),
        [
            (rank, path, length, -neg_count)
            for rank, (neg_count, length, path) in enumerate(ranked, start=1)
        ],
    )
