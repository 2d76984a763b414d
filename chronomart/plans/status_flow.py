"""Order status analytics: dwell times, transitions, backlog and outcomes."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    lit,
    percentile_approx,
    struct,
    unix_seconds,
    when,
)

from chronomart.functions.ordering import all_not_null, nulls_last
from chronomart.functions.times import (
    date_id,
    timestamp_literal,
    utc_date,
    week_start,
    working_days_between,
)
from chronomart.operators.graphs import absorption_probabilities, shortest_path_lengths
from chronomart.operators.joins import join_null_safe, union_all
from chronomart.operators.lookups import lookup_version, find_rows_without_version
from chronomart.operators.sequences import most_frequent_paths, value_changes
from chronomart.operators.spans import (
    DAY_VALIDITY,
    clip_spans,
    daily_totals,
    with_day_bounds,
    merge_spans,
)
from chronomart.operators.summaries import group_median, state_metric_aggs
from chronomart.operators.temporal import as_of
from chronomart.plans.feeds import STATUS_LOG, Histories
from chronomart.plans.vocabulary import STATUS_IDS, final_statuses, filter_undeleted
from chronomart.sources.scratch import materialize
from chronomart.spec import CLOSED


def status_changes(status_df: DataFrame) -> DataFrame:
    """Return one row per order status transition."""
    changes = value_changes(status_df, STATUS_LOG.spec, "status_id")
    return changes.withColumnsRenamed(
        {"from_value": "from_status_id", "to_value": "to_status_id"}
    )


def dwell_stats(status_df: DataFrame) -> DataFrame:
    """Compute order counts and dwell time statistics for each status."""
    dwell_seconds = when(
        ~CLOSED.is_open(), unix_seconds(CLOSED.end) - CLOSED.first_tick()
    )
    versions = status_df.filter(CLOSED.is_proper()).withColumn("seconds", dwell_seconds)
    stats = versions.groupBy("status_id").agg(
        count("*").alias("version_num"),
        count_distinct("order_id").alias("order_num"),
        count_if(CLOSED.is_open()).alias("open_num"),
        *state_metric_aggs("status_id", {}),
    )
    medians = group_median(versions, ["status_id"], "seconds")
    return join_null_safe(stats, medians, ["status_id"], "left").select(
        "status_id",
        "version_num",
        "order_num",
        "deleted_num",
        "open_num",
        "avg_seconds",
        col("median").alias("median_seconds"),
        "max_seconds",
        "span_seconds",
    )


def weekly_dwell_quantiles(status_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 dwell times of closed versions by status and week.

    The rank error is at most 0.01%.
    """
    closed_versions = filter_undeleted(status_df).filter(
        CLOSED.is_proper() & ~CLOSED.is_open()
    )
    percentiles = (50, 90, 99)
    dwell_seconds = unix_seconds(CLOSED.end) - CLOSED.first_tick()
    quantiles = percentile_approx(
        dwell_seconds, [percent / 100 for percent in percentiles], 10_000
    )
    return closed_versions.groupBy(
        "status_id", week_start(CLOSED.first_day()).alias("week_start")
    ).agg(
        count("*").alias("version_num"),
        *(
            quantiles[i].alias(f"p{percent}_seconds")
            for i, percent in enumerate(percentiles)
        ),
    )


def transition_matrix(status_df: DataFrame) -> DataFrame:
    """Compute the count, probability and mean preceding dwell time of each status transition."""
    dwell_seconds = unix_seconds("changed_at") - unix_seconds("since")
    transitions = materialize(
        status_changes(status_df)
        .groupBy("from_status_id", "to_status_id")
        .agg(
            count("*").alias("change_num"),
            count_distinct("order_id").alias("order_num"),
            avg(dwell_seconds).alias("avg_seconds"),
        )
    )
    outgoing_totals = transitions.groupBy("from_status_id").agg(
        F.sum("change_num").alias("leaving")
    )
    return transitions.join(outgoing_totals, "from_status_id").select(
        "from_status_id",
        "to_status_id",
        "change_num",
        "order_num",
        (col("change_num") / col("leaving")).alias("share"),
        "avg_seconds",
    )


def forbidden_changes(status_df: DataFrame, status_dict: DataFrame) -> DataFrame:
    """Return transitions not allowed by the status dictionary version in effect at the time."""
    rules = status_dict.withColumnRenamed("status_id", "from_status_id")
    allowed = rules.withColumn("to_status_id", explode("next_status_list"))
    join_keys = ["from_status_id", "to_status_id"]
    violations = find_rows_without_version(
        status_changes(status_df), allowed, join_keys, "changed_at"
    )
    rule_spans = materialize(merge_spans(rules, ["from_status_id"]))
    return lookup_version(
        violations, rule_spans, ["from_status_id"], "changed_at"
    ).select(
        "order_id",
        *join_keys,
        col("changed_at").alias("changed_dttm"),
        when(all_not_null("version_count"), "forbidden")
        .otherwise("no_rule")
        .alias("problem"),
    )


def skip_distances(status_df: DataFrame, status_dict: DataFrame) -> DataFrame:
    """Return the shortest allowed path length per observed transition, or null if unreachable."""
    allowed_edges = status_dict.filter(CLOSED.is_open()).select(
        col("status_id").alias("source"), explode("next_status_list").alias("target")
    )
    join_keys = ["from_status_id", "to_status_id"]
    path_lengths = shortest_path_lengths(allowed_edges).toDF(*join_keys, "min_steps")
    observed = (
        status_changes(status_df)
        .groupBy(*join_keys)
        .agg(count("*").alias("change_num"))
    )
    return observed.join(path_lengths, join_keys, "left")


def outcome_probabilities(status_df: DataFrame, status_dict: DataFrame) -> DataFrame:
    """Compute the probability of ending in each final status from each status.

    Models orders as an absorbing Markov chain with the observed transition probabilities.
    """
    transitions = transition_matrix(status_df).select(
        "from_status_id", "to_status_id", "share"
    )
    final_status_df = final_statuses(status_dict.filter(CLOSED.is_open()))
    probabilities = absorption_probabilities(
        transitions.toDF("source", "target", "chance"), final_status_df.toDF("node")
    )
    return probabilities.toDF("status_id", "final_status_id", "probability")


def top_paths(status_df: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent order status sequences."""
    versions = filter_undeleted(status_df, "order_id", "status_id", CLOSED.start)
    steps = versions.select("order_id", CLOSED.start, CLOSED.end, "status_id")
    order_by = [CLOSED.start, *nulls_last(CLOSED.end), "status_id"]
    paths = most_frequent_paths(steps, ["order_id"], order_by, "status_id", top_n)
    return paths.withColumnRenamed("key_num", "order_num")


def weekly_lead_times(status_df: DataFrame) -> DataFrame:
    """Summarize order outcomes and working days to handover by order start week."""
    start = col(CLOSED.start)
    is_deleted = col("deleted_flg")
    is_received = ~is_deleted & (col("status_id") == STATUS_IDS["received"])
    is_returned = ~is_deleted & (col("status_id") == STATUS_IDS["returned"])
    orders = (
        status_df.filter(all_not_null("order_id", CLOSED.start))
        .groupBy("order_id")
        .agg(
            utc_date(F.min(start)).alias("began"),
            utc_date(F.min(when(is_received, start))).alias("handed_over"),
            bool_or(is_returned).alias("returned"),
            bool_or(is_deleted).alias("deleted"),
        )
    )
    lead_time = working_days_between(col("began"), col("handed_over"))
    return orders.groupBy(week_start("began").alias("week_start")).agg(
        count("*").alias("order_num"),
        count("handed_over").alias("handed_num"),
        count_if("returned").alias("returned_num"),
        count_if("deleted").alias("deleted_num"),
        avg(lead_time).alias("avg_working_days"),
        F.max(lead_time).alias("max_working_days"),
    )


def stalled_orders(
    histories: Histories, as_of_time: datetime, idle_threshold: timedelta
) -> DataFrame:
    """Return orders in a non-final status unchanged for longer than ``idle_threshold``."""

    def get_current_versions(history: DataFrame, value_col: str) -> DataFrame:
        valid_versions = as_of(history, as_of_time).filter(all_not_null("order_id"))
        latest_version = F.max(struct(CLOSED.start, "deleted_flg", value_col)).alias(
            "version"
        )
        return filter_undeleted(
            valid_versions.groupBy("order_id")
            .agg(latest_version)
            .select("order_id", "version.*")
        )

    final_status_df = final_statuses(as_of(histories.status_dict, as_of_time))
    assignees = get_current_versions(histories.assignments, "employee_id").select(
        "order_id", "employee_id"
    )
    idle_seconds = unix_seconds(timestamp_literal(as_of_time)) - CLOSED.first_tick()
    return (
        get_current_versions(histories.status, "status_id")
        .filter(idle_seconds > int(idle_threshold.total_seconds()))
        .join(assignees, "order_id", "left")
        .join(final_status_df, "status_id", "left_anti")
        .select(
            "order_id",
            "status_id",
            col(CLOSED.start).alias("since_dttm"),
            idle_seconds.alias("idle_seconds"),
            "employee_id",
        )
    )


def daily_backlog(status_df: DataFrame, end_date: date) -> DataFrame:
    """Return the end-of-day count of non-deleted orders per status and its day-over-day change."""
    last_counted_day = date_sub(utc_date(CLOSED.from_ticks(CLOSED.tick_after())), 1)
    day_spans = filter_undeleted(status_df, "order_id").withColumns(
        {DAY_VALIDITY.start: CLOSED.first_day(), DAY_VALIDITY.end: last_counted_day}
    )
    merged_spans = merge_spans(
        clip_spans(day_spans, end_date, DAY_VALIDITY),
        ["order_id", "status_id"],
        DAY_VALIDITY,
    )
    return daily_totals(merged_spans, ["status_id"], {"order_num": lit(1)}).select(
        date_id("day").alias("date_id"),
        "status_id",
        "order_num",
        col("order_num_change").alias("change_num"),
    )


def daily_deleted_share(status_df: DataFrame, end_date: date) -> DataFrame:
    """Count the orders with a version overlapping each day, with the number and share deleted."""
    versions = with_day_bounds(status_df.filter(all_not_null("order_id")), end_date)
    deleted_versions = versions.filter("deleted_flg")
    versions_by_measure = {
        "order_num": versions,
        "deleted_num": deleted_versions,
        "newly_deleted_num": deleted_versions.withColumn(
            DAY_VALIDITY.end, col(DAY_VALIDITY.start)
        ),
    }
    spans = union_all(
        df.withColumn("measure", lit(name)) for name, df in versions_by_measure.items()
    )
    merged_spans = merge_spans(spans, ["order_id", "measure"], DAY_VALIDITY)
    totals = daily_totals(merged_spans, ["measure"], {"orders": lit(1)})
    daily_counts = (
        totals.groupBy("day").pivot("measure", list(versions_by_measure)).sum("orders")
    )
    return daily_counts.fillna(0).select(
        date_id("day").alias("date_id"),
        *versions_by_measure,
        (col("deleted_num") / col("order_num")).alias("deleted_share"),
    )
