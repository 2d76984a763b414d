"""Test that salted joins match unsalted joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from chronomart.operators import salting
from chronomart.operators.salting import Salting, group_size_agg, salted_join_groups
from tests.support import assert_rows, get_query_plan, settings

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "12",
}


@pytest.fixture
def rows(spark):
    """Return skewed rows: half have key 0, a sixth have key 1 and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 6 = 1 THEN 1 WHEN id % 6 = 3 THEN id END"
    )
    return spark.range(3000).selectExpr("id", f"{key_expr} AS k")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, hot, how):
    right = rows.filter("id < 60 AND NOT k <=> 1").toDF("partner", "k")
    joined = Salting.of(rows.groupBy("k").count()).join(rows, right, "k", how)
    assert_rows(joined, rows.join(right, "k", how))


def test_hot_key_is_distributed_across_partitions(spark, rows, hot):
    with settings(spark, NO_AQE_OR_BROADCAST_CONF):
        joined = salted_join_groups(rows, rows.groupBy("k").agg(group_size_agg()), "k")
        partition_sizes = joined.groupBy(spark_partition_id()).count()
        assert max(count for _, count in partition_sizes.collect()) < 500


def test_no_rows_are_lost_when_hot_keys_exceed_broadcast_limit(rows, hot, monkeypatch):
    monkeypatch.setattr(salting, "SALTED_KEYS", 1)
    groups = rows.groupBy("k").agg(group_size_agg())
    assert Salting.of(groups).shares.count() == 1
    assert_rows(salted_join_groups(rows, groups, "k"), rows.join(groups, "k"))


def test_salting_is_skipped_without_hot_keys(rows):
    assert "_salt" not in get_query_plan(
        salted_join_groups(rows, rows.groupBy("k").agg(group_size_agg()), "k")
    )


def test_rejects_unsupported_join_type_and_mismatched_key_types(rows):
    with pytest.raises(ValueError, match="join type"):
        Salting().join(rows, rows, "k", "full")
    with pytest.raises(ValueError, match="same type"):
        Salting().join(rows, rows.select(col("k").cast("int")), "k")
