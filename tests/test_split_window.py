import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, struct, when

from chronomart import limits
from chronomart.functions.ordering import sort_key
from chronomart.operators import copies
from chronomart.operators.slices import find_hot_key_slices
from chronomart.operators.split_window import SLICE_COLUMNS, SplitWindow
from tests.support import assert_rows, get_query_plan, settings, table


def plain():
    return Window.partitionBy("k").orderBy("t", "v")


def make_skewed_df(spark, pile=0):
    rng = random.Random(0)
    rows = {
        (rng.choice([None, 1, 1, 1, 2, 3]), rng.choice([None, *range(150)]), value)
        for value in [None, *range(-3, 4)] * 150
    }
    return table(spark, "k int, t int, v int", [*rows, *[(1, 70, 9)] * pile])


@pytest.fixture
def small_slices(spark):
    with settings(spark, {limits.HOT_KEY_ROWS.name: "150"}):
        yield


@pytest.mark.parametrize("pile", [0, 500])
def test_lead_and_lag_match_standard_window(spark, small_slices, pile):
    df = make_skewed_df(spark, pile)
    window = SplitWindow.fit(df, ["k"], ["t", "v"])
    assert window.slices.has_piles == bool(pile)
    row = struct("t", "v")
    assert_rows(
        window.with_next(df, "n", ["t", "v"]), df.select("*", lead(row).over(plain()))
    )
    assert_rows(
        window.with_previous(df, "n", ["t", "v"]),
        df.select("*", lag(row).over(plain())),
    )


def test_running_aggregates_match_standard_window(spark, small_slices):
    df = make_skewed_df(spark)
    window = SplitWindow.fit(df, ["k"], ["t", "v"])
    sparse_column = when(col("t") % 40 == 0, col("t"))
    assert_rows(
        window.with_running(
            df, sums={"s": col("v"), "r": sparse_column}, maxima={"m": sparse_column}
        ),
        df.select(
            "*",
            *(
                agg.over(plain())
                for agg in (F.sum("v"), F.sum(sparse_column), F.max(sparse_column))
            ),
        ),
    )


def test_lead_skips_slices_emptied_by_filter(spark, small_slices):
    df = make_skewed_df(spark, pile=500)
    window = SplitWindow.fit(df, ["k"], ["t", "v"])
    result = window.with_next(window.distinct(df).filter("t % 50 = 20"), "n", ["t"])
    expected = (
        df.distinct().filter("t % 50 = 20").select("*", lead(struct("t")).over(plain()))
    )
    assert_rows(result.drop(*SLICE_COLUMNS), expected)


def test_hot_key_is_distributed_evenly_across_slices(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    skewed_time = F.pow("id", 4)
    df = spark.range(300_000).select(key.alias("k"), skewed_time.alias("t"))
    with settings(spark, {limits.HOT_KEY_ROWS.name: "20000"}):
        slices = find_hot_key_slices(df, ["k"], sort_key("t"))
    slice_sizes = slices.locate(df, slice=sort_key("t")).groupBy("k", "slice").count()
    assert slice_sizes.agg(F.max("count")).first()[0] < 5_000


def test_grouping_and_window_share_one_shuffle_without_hot_keys(spark):
    df = make_skewed_df(spark)
    window = SplitWindow.fit(df, ["k"], ["t"])
    plan = get_query_plan(window.with_next(window.group(df, "t").count(), "n", ["t"]))
    assert plan.count(") Exchange") == 1
    assert "Join" not in plan


def test_repeat_rows_numbers_every_copy(spark, monkeypatch):
    monkeypatch.setattr(copies, "COPIES_PER_BLOCK", 3)
    counts = [0, 1, 3, 7]
    repeated = copies.repeat_rows(
        table(spark, "n bigint", zip(counts)), col("n"), "copy"
    )
    assert_rows(
        repeated, [(n, copy_index + 1) for n in counts for copy_index in range(n)]
    )
