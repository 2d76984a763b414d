"""Order assignment analytics: workload, handovers, and overlapping or missing assignments."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from chronomart.functions.ordering import all_not_null
from chronomart.functions.times import SECONDS_PER_DAY, date_id, second_of_day
from chronomart.operators.graphs import connected_components
from chronomart.operators.joins import join_null_safe
from chronomart.operators.lookups import flatten_history, lookup_version
from chronomart.operators.overlap import find_skewed_keys, overlap_join
from chronomart.operators.sequences import value_changes
from chronomart.operators.spans import (
    DAY_VALIDITY,
    clip_spans,
    daily_totals,
    with_day_bounds,
    merge_spans,
    peak_overlap,
    subtract_spans,
)
from chronomart.operators.summaries import group_mode, group_profile_aggs
from chronomart.operators.temporal import clip_to_intersection, temporal_intersect
from chronomart.plans.feeds import ASSIGNMENT_LOG, Histories
from chronomart.plans.reports import VALIDITY_COLUMNS, EMPLOYEE_ATTRIBUTES
from chronomart.plans.vocabulary import (
    age_group,
    final_statuses,
    hour_band,
    filter_undeleted,
)
from chronomart.session import run_concurrently
from chronomart.sources.scratch import materialize
from chronomart.spec import CLOSED


def employee_periods(employees: DataFrame) -> DataFrame:
    """Flatten the employee history, resolving overlaps in favor of the latest start time."""
    return flatten_history(
        employees, ["employee_id"], struct(CLOSED.start, *EMPLOYEE_ATTRIBUTES)
    )


def with_employee_as_of(
    df: DataFrame, periods: DataFrame, timestamp_col: str
) -> DataFrame:
    """Add the attributes from ``employee_periods`` as of each row's timestamp, and ``is_known``."""
    joined = lookup_version(df, periods, ["employee_id"], timestamp_col)
    attribute_cols = [f"best.{name}" for name in EMPLOYEE_ATTRIBUTES]
    return joined.select(
        *df.columns, *attribute_cols, all_not_null("best").alias("is_known")
    )


def daily_workload(assignments: DataFrame, end_date: date) -> DataFrame:
    """Compute each employee's daily order count, carryover counts and assigned seconds."""
    valid_assignments = filter_undeleted(assignments, "order_id", "employee_id").filter(
        CLOSED.is_proper()
    )
    first_day = CLOSED.first_day()
    last_day = CLOSED.last_day()

    def build_measure_span(
        measure: str, start: Column, end: Column, amount: Column | int = 1
    ) -> Column:
        return struct(
            lit(measure).alias("measure"),
            start.alias(DAY_VALIDITY.start),
            end.alias(DAY_VALIDITY.end),
            lit(amount).cast("long").alias("amount"),
        )

    # Count whole days per assignment, then subtract the seconds before its start and after its end.
    per_assignment = array(
        build_measure_span("carried_in_num", date_add(first_day, 1), last_day),
        build_measure_span("carried_out_num", first_day, date_sub(last_day, 1)),
        build_measure_span("held_seconds", first_day, last_day, SECONDS_PER_DAY),
        build_measure_span(
            "held_seconds", first_day, first_day, -second_of_day(CLOSED.start)
        ),
        build_measure_span(
            "held_seconds",
            last_day,
            last_day,
            second_of_day(CLOSED.end) + 1 - SECONDS_PER_DAY,
        ),
    )
    per_order = array(
        build_measure_span("order_num", col(DAY_VALIDITY.start), col(DAY_VALIDITY.end))
    )
    deduplicated = valid_assignments.select(
        "order_id", "employee_id", *VALIDITY_COLUMNS
    ).distinct()
    order_spans = merge_spans(
        with_day_bounds(valid_assignments, end_date),
        ["order_id", "employee_id"],
        DAY_VALIDITY,
    )
    spans = deduplicated.select("employee_id", inline(per_assignment)).unionByName(
        order_spans.select("employee_id", inline(per_order))
    )

    measures = ("order_num", "carried_in_num", "carried_out_num", "held_seconds")
    amounts = {name: when(col("measure") == name, col("amount")) for name in measures}
    totals = daily_totals(
        clip_spans(spans, end_date, DAY_VALIDITY), ["employee_id"], amounts
    )
    return totals.select("employee_id", date_id("day").alias("date_id"), *measures)


def time_in_status(
    status: DataFrame, assignments: DataFrame, moment: datetime
) -> DataFrame:
    """Compute how long each employee was assigned to orders in each status, up to ``moment``."""
    versions = filter_undeleted(status, "order_id", "status_id")
    assigned_spans = _intersect_with_assignments(
        versions, ["order_id", "status_id"], assignments, moment
    )
    return assigned_spans.groupBy("employee_id", "status_id").agg(
        count_distinct("order_id").alias("order_num"),
        F.sum(CLOSED.tick_after() - CLOSED.first_tick()).alias("held_seconds"),
    )


def peak_load(histories: Histories, moment: datetime) -> DataFrame:
    """Return each employee's peak unfinished order count, its time, and the count at ``moment``."""
    final_status_ids = final_statuses(histories.status_dict.filter(CLOSED.is_open()))
    versions = filter_undeleted(histories.status, "order_id", "status_id")
    unfinished = versions.join(final_status_ids, "status_id", "left_anti")
    assigned_spans = materialize(
        _intersect_with_assignments(
            unfinished, ["order_id"], histories.assignments, moment
        )
    )
    peaks = peak_overlap(assigned_spans, ["employee_id"], moment)
    return peaks.toDF("employee_id", "peak_orders", "peak_dttm", "current_orders")


def double_assignments(assignments: DataFrame) -> DataFrame:
    """Return the periods in which two employees were assigned to the same order.

    For skewed orders, each assignment is first joined to merged per-employee spans to find the
    other assignees. This avoids joining an employee's own assignments to each other.
    """
    left = filter_undeleted(assignments, "order_id", "employee_id")
    left = left.select("order_id", "employee_id", *VALIDITY_COLUMNS)
    right = left.withColumnRenamed("employee_id", "other_employee_id")
    is_ordered_pair = col("employee_id") < col("other_employee_id")
    other_assignee_keys = ["order_id", "other_employee_id"]

    def find_overlaps(
        left_df: DataFrame,
        right_df: DataFrame,
        join_keys: list[str],
        may_be_crowded: bool,
    ) -> DataFrame:
        sides = left_df.distinct(), right_df.distinct()
        pairs = overlap_join(
            *sides, join_keys, bounds="closed", may_be_crowded=may_be_crowded
        )
        periods = clip_to_intersection(
            pairs.filter(is_ordered_pair), CLOSED, CLOSED.prefixed("right_")
        )
        return periods.select(
            "order_id", "employee_id", "other_employee_id", *VALIDITY_COLUMNS
        )

    skewed_keys = find_skewed_keys(left, right, ["order_id"])
    if skewed_keys is None:
        return find_overlaps(left, right, ["order_id"], may_be_crowded=False)
    skewed_left = materialize(skewed_keys.inside(left).distinct())
    skewed_right = skewed_left.toDF(*right.columns)
    merged_spans = materialize(merge_spans(skewed_right, other_assignee_keys))
    matches = overlap_join(
        skewed_left, merged_spans, ["order_id"], bounds="closed"
    ).filter(is_ordered_pair)
    candidates = materialize(matches.select(*skewed_left.columns, "other_employee_id"))
    non_skewed_overlaps = find_overlaps(
        skewed_keys.outside(left), skewed_keys.outside(right), ["order_id"], False
    )
    return non_skewed_overlaps.unionByName(
        find_overlaps(
            candidates, skewed_right, other_assignee_keys, may_be_crowded=True
        )
    )


def unassigned_periods(
    status: DataFrame, assignments: DataFrame, moment: datetime
) -> DataFrame:
    """Return the periods, up to ``moment``, in which a non-deleted order had no assignee."""
    versions = filter_undeleted(status, "order_id")
    valid_assignments = filter_undeleted(assignments, "order_id", "employee_id")
    return _uncovered_periods(versions, valid_assignments, moment)


def orphaned_periods(
    status: DataFrame, assignments: DataFrame, moment: datetime
) -> DataFrame:
    """Return the periods, up to ``moment``, in which a deleted or missing order had an assignee.

    These indicate a delete that did not cascade, or lost status events.
    """
    versions = filter_undeleted(status, "order_id")
    valid_assignments = filter_undeleted(assignments, "order_id", "employee_id")
    return _uncovered_periods(valid_assignments, versions, moment)


def handovers(assignments: DataFrame) -> DataFrame:
    """Count order handovers from one employee to another, with the first and last timestamps."""
    changes = value_changes(assignments, ASSIGNMENT_LOG.spec, "employee_id")
    return changes.groupBy(
        col("from_value").alias("from_employee_id"),
        col("to_value").alias("to_employee_id"),
    ).agg(
        count("*").alias("handover_num"),
        count_distinct("order_id").alias("order_num"),
        F.min("changed_at").alias("first_dttm"),
        F.max("changed_at").alias("last_dttm"),
    )


def handover_groups(assignments: DataFrame) -> DataFrame:
    """Group employees into the connected components of the graph of mutual handovers."""
    from_id = col("from_value")
    to_id = col("to_value")
    edges = (
        value_changes(assignments, ASSIGNMENT_LOG.spec, "employee_id")
        .groupBy(
            least(from_id, to_id).alias("source"),
            greatest(from_id, to_id).alias("target"),
        )
        .agg((bool_or(from_id < to_id) & bool_or(from_id > to_id)).alias("mutual"))
        .filter("mutual")
    )
    employees = (
        assignments.filter(all_not_null("employee_id")).select("employee_id").distinct()
    )
    members = connected_components(employees.toDF("node"), edges).toDF(
        "employee_id", "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_null_safe(members, group_sizes, ["group_id"])


def takers_by_age_and_hour(assignments: DataFrame, employees: DataFrame) -> DataFrame:
    """Summarize assignments by the employee's age group and the time of day when they started."""
    columns = ("order_id", "employee_id", CLOSED.start)
    assignment_starts = (
        filter_undeleted(assignments, *columns).select(*columns).distinct()
    )
    group_cols = {
        "age_group": age_group("age_num"),
        "hour_band": hour_band(CLOSED.start),
    }
    assignees = with_employee_as_of(
        assignment_starts, employee_periods(employees), CLOSED.start
    ).withColumns(group_cols)
    profile = assignees.groupBy(*group_cols).agg(
        count("*").alias("assignment_num"),
        *group_profile_aggs("employee_id", "sex_flg", "age_num"),
    )
    most_active = group_mode(assignees, list(group_cols), "employee_id", CLOSED.start)
    return profile.join(most_active, list(group_cols)).select(
        *group_cols,
        "assignment_num",
        col("members").alias("employee_num"),
        col("flag_share").alias("male_prp_num"),
        col("mode").alias("most_active_employee_id"),
    )


def _uncovered_periods(
    spans: DataFrame, covering_spans: DataFrame, moment: datetime
) -> DataFrame:
    return subtract_spans(
        clip_spans(spans, moment), covering_spans, ["order_id"]
    ).select(
        "order_id",
        col(CLOSED.start).alias("from_dttm"),
        col(CLOSED.end).alias("to_dttm"),
        (CLOSED.tick_after() - CLOSED.first_tick()).alias("seconds_num"),
    )


def _intersect_with_assignments(
    versions: DataFrame, merge_keys: list[str], assignments: DataFrame, moment: datetime
) -> DataFrame:
    """Intersect status spans with assignment spans, up to ``moment``.

    Spans on both sides are merged first to avoid double counting and to keep the join small.
    """

    def clip_and_merge(spans: DataFrame, keys: list[str]) -> DataFrame:
        return materialize(
            merge_spans(clip_spans(spans, moment), keys).drop("version_count")
        )

    valid_assignments = filter_undeleted(assignments, "order_id", "employee_id")
    status_spans, assignment_spans = run_concurrently(
        versions.sparkSession,
        lambda: clip_and_merge(versions, merge_keys),
        lambda: clip_and_merge(valid_assignments, ["order_id", "employee_id"]),
    )
    return temporal_intersect(status_spans, assignment_spans, ["order_id"], "inner")
