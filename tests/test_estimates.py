"""Test that approximate results (samples, sketches and forecasts) stay within error bounds."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, date_from_unix_date, when
from chronomart.operators import sampling
from chronomart.operators.sketches import heavy_hitters, rolling_approx_distinct
from chronomart.queries import change_data, read_expected_sql
from chronomart.sources.tables import read_table
from tests.support import assert_rows, run_sql, table, to_tuples


@pytest.fixture(params=["medium_tables", "hostile_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def load_train_test_examples(data_dir):
    """Load the training and test sets as lists of (order, time, status, next status, seconds)."""
    rows = to_tuples(run_sql(data_dir, read_expected_sql("shared/status_examples")))
    return (
        [row[:-1] for row in rows if row[-1] == is_test] for is_test in (False, True)
    )


def test_order_sample_has_exact_size_and_uniform_distribution(spark, medium_tables):
    snapshots = to_tuples(read_table(spark, medium_tables, "order_snapshots"))
    latest_snapshot_time = max(row[-1] for row in snapshots)
    orders = sorted(row[:-1] for row in snapshots if row[-1] == latest_snapshot_time)
    sample = set(to_tuples(change_data.sample_orders(spark, medium_tables)))
    assert len(sample) == 1000
    quartile_counts = Counter(4 * orders.index(row) // len(orders) for row in sample)
    assert all(180 <= quartile_counts[quartile] <= 320 for quartile in range(4))


def test_sampling_is_deterministic_for_given_seed(spark, hot, monkeypatch):
    df = spark.range(500)
    sample = to_tuples(sampling.sample_rows(df, ["id"], 100, seed=1))
    assert_rows(sampling.sample_rows(df.repartition(7), ["id"], 100, seed=1), sample)
    assert set(to_tuples(sampling.sample_rows(df, ["id"], 100, seed=2))) != set(sample)
    assert sampling.sample_rows(df, ["id"], 999, seed=1).count() == 500
    monkeypatch.setattr(sampling, "LARGEST_TOP_K", 10)
    assert_rows(sampling.sample_rows(df, ["id"], 100, seed=1), sample)


def test_active_order_estimates_are_within_five_percent(spark, folder):
    changes_df = (
        read_table(spark, folder, "status_log")
        .select("updated_dttm", "order_id")
        .dropna()
    )
    orders_by_day = group_by_key(
        (timestamp.date(), order_id) for timestamp, order_id in to_tuples(changes_df)
    )
    result_df = change_data.approx_daily_active_orders(spark, folder)
    actual_by_date_id = {row[0]: row[1:] for row in to_tuples(result_df)}
    assert len(actual_by_date_id) == len(orders_by_day)
    for day, orders in orders_by_day.items():
        row_count, *estimates = actual_by_date_id[int(day.strftime("%Y%m%d"))]
        assert row_count == len(orders)
        for window_days, estimate in zip((1, 7, 30), estimates):
            window_orders = [
                orders_by_day.get(day - timedelta(lag), [])
                for lag in range(window_days)
            ]
            assert estimate == pytest.approx(
                len(set().union(*window_orders)), rel=0.05, abs=2
            )


def test_approx_distinct_counts_are_accurate_at_high_cardinality(spark):
    day_col = date_from_unix_date((col("id") % 2).cast("int")).alias("day")
    counts_df = rolling_approx_distinct(
        spark.range(2_000_000).select(day_col, "id"), "day", "id", [2]
    )
    assert [row[-1] for row in sorted(to_tuples(counts_df))] == pytest.approx(
        [1e6, 2e6], rel=0.03
    )


def test_heavy_hitters_include_value_exactly_at_threshold(spark):
    id_col = col("id")
    value_col = (
        when(id_col % 100 == 0, -1).when(id_col % 101 == 0, -2).otherwise(id_col)
    )
    df = spark.range(50_000, numPartitions=7).select(value_col.alias("v"))
    assert_rows(heavy_hitters(df, "v", 0.01), [(-1, 500, 50_000)])
