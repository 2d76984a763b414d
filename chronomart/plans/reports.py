"""Order and employee reports.

Versions are joined using SQL ``OVERLAPS`` semantics. Counts, ratios and averages are computed over
joined versions, not distinct orders or employees, and include deleted versions. Dimension versions
never clip a period, so a rename during a period produces an extra row for it.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    unix_seconds,
    when,
)

from chronomart.functions.ordering import all_not_null, nulls_last, sort_key
from chronomart.functions.ratios import TWO_DECIMALS, complement, rounded_ratio
from chronomart.functions.times import timestamp_literal
from chronomart.operators.joins import join_null_safe, union_all
from chronomart.operators.overlap import find_skewed_keys, overlap_join
from chronomart.operators.overlap_totals import summarize_overlaps, sum_overlaps
from chronomart.operators.reach import Reach
from chronomart.operators.temporal import (
    as_of,
    clip_to_intersection,
    point_in_time_join,
)
from chronomart.plans.feeds import Histories
from chronomart.plans.vocabulary import STATUS_IDS
from chronomart.sources.scratch import materialize
from chronomart.spec import CLOSED, Validity

# Validity columns of the assignment and the two dimension versions joined to a status version.
ASSIGNMENT_VALIDITY = CLOSED.prefixed("held_")
STATUS_NAME_VALIDITY = CLOSED.prefixed("named_")
EMPLOYEE_VALIDITY = CLOSED.prefixed("employed_")

VALIDITY_COLUMNS = (CLOSED.start, CLOSED.end)
EMPLOYEE_ATTRIBUTES = ("employee_name", "sex_flg", "age_num")
DELETION_COLUMNS = ("deleted_flg", "deleted_dttm")
STATE_COLUMNS = (
    "order_id",
    "status_name",
    *EMPLOYEE_ATTRIBUTES,
    *VALIDITY_COLUMNS,
    *DELETION_COLUMNS,
)
STATUS_COUNTS = {f"{name}_num": status for name, status in STATUS_IDS.items()}

# The number of joined rows that a row represents; defaults to 1 if the column is absent.
WEIGHT = "weight"

# True for a row that duplicates another, except for a later version of the same employee.
IS_REPEATED = "is_repeated"

_join_dictionary = partial(overlap_join, right_is_dictionary=True)


@dataclass(frozen=True)
class SkewedOrders:
    """Both sides of the staffed versions join, for orders with too many versions to join in full.

    ``named`` has status versions with their names, and ``held`` has assignments with their employees.
    """

    named: DataFrame
    held: DataFrame


def build_assigned_versions(histories: Histories) -> DataFrame:
    """Join each status version to its assignments and status names.

    This join of the two large histories is shared by the timeline, the order statistics and the
    daily facts.
    """
    return _with_status_name(
        _with_assignment(*_select_order_versions(histories)), histories
    )


def build_assigned_versions_as_of(histories: Histories, moment: datetime) -> DataFrame:
    """Return the assigned versions valid at ``moment``, filtering the inputs before the join."""
    versions, assignments = _select_order_versions(histories)
    versions = as_of(versions, moment)
    current_assignments = as_of(assignments, moment)
    return _with_status_name(
        _with_current_assignment(versions, current_assignments, assignments), histories
    )


def split_skewed_orders(histories: Histories) -> tuple[DataFrame, SkewedOrders | None]:
    """Return the staffed versions of non-skewed orders, and the skewed orders if there are any."""
    versions, assignments = _select_order_versions(histories)
    skewed_keys = find_skewed_keys(versions, assignments, ["order_id"])
    skewed_orders = None
    if skewed_keys is not None:
        skewed_assignments = skewed_keys.inside(assignments).toDF(
            "order_id",
            "employee_id",
            ASSIGNMENT_VALIDITY.start,
            ASSIGNMENT_VALIDITY.end,
        )
        skewed_orders = SkewedOrders(
            materialize(_with_status_name(skewed_keys.inside(versions), histories)),
            materialize(
                build_staffed_versions(skewed_assignments, histories.employees)
            ),
        )
        versions = skewed_keys.outside(versions)
        assignments = skewed_keys.outside(assignments)
    assigned = _with_status_name(
        _with_assignment(versions, assignments, may_be_crowded=False), histories
    )
    return build_staffed_versions(assigned, histories.employees), skewed_orders


def build_weighted_versions(histories: Histories, moment: datetime) -> DataFrame:
    """Build the staffed versions that ``order_stats`` needs, with a row count linear in the input.

    For skewed orders, each version is joined to at most its first and last match.
    An assignment's first match carries the ``WEIGHT`` of all its matches.
    """
    staffed, skewed_orders = split_skewed_orders(histories)
    if skewed_orders is None:
        return staffed
    versions = skewed_orders.named.filter(
        STATUS_NAME_VALIDITY.reaches(timestamp_literal(moment))
    )
    assignments = skewed_orders.held
    match_count = col("partners")

    def to_sortable_struct(df: DataFrame, *order_by: str) -> Column:
        return struct(*order_by, *df.drop("order_id", *order_by).columns)

    def select_pairs(
        summary: DataFrame, left: DataFrame, match_col: str, weight: Column
    ) -> DataFrame:
        return summary.select(
            *left.columns, f"{match_col}.*", weight.cast("long").alias(WEIGHT)
        )

    version_struct = to_sortable_struct(
        versions, CLOSED.start, STATUS_NAME_VALIDITY.start, "status_id", "status_name"
    )
    assignment_matches = summarize_overlaps(
        assignments,
        versions,
        ["order_id"],
        (),
        version_struct,
        ASSIGNMENT_VALIDITY,
        CLOSED,
    )
    assignment_struct = to_sortable_struct(assignments, ASSIGNMENT_VALIDITY.start)
    version_matches = summarize_overlaps(
        versions,
        assignments,
        ["order_id"],
        (),
        assignment_struct,
        CLOSED,
        ASSIGNMENT_VALIDITY,
    )
    return union_all(
        [
            staffed.withColumn(WEIGHT, lit(1)),
            select_pairs(
                assignment_matches.filter(match_count > 0),
                assignments,
                "first_partner",
                match_count,
            ),
            select_pairs(
                assignment_matches.filter(all_not_null("last_partner")),
                assignments,
                "last_partner",
                lit(0),
            ),
            select_pairs(version_matches, versions, "first_partner", match_count == 0),
        ]
    )


def build_staffed_versions(assigned: DataFrame, employees: DataFrame) -> DataFrame:
    """Join assigned versions to the employee versions that overlap the assignment."""
    return _with_employee(assigned, employees, during=ASSIGNMENT_VALIDITY, how="left")


def build_flagged_staffed_versions(
    assigned: DataFrame, employees: DataFrame
) -> DataFrame:
    """Build staffed versions with ``IS_REPEATED`` so ``restore_assigned_versions`` can undo the join.

    The flag only needs a window over the dimension, which has at most one version per employee per
    load. If a version overlaps an assignment, so does every earlier version that has not ended by
    the time the assignment starts.
    """
    employee_window = Window.partitionBy("employee_id").orderBy(
        *VALIDITY_COLUMNS, *EMPLOYEE_ATTRIBUTES
    )
    preceding_rows = employee_window.rowsBetween(Window.unboundedPreceding, -1)
    max_bounds = [
        F.max(bound).over(preceding_rows).alias(f"earlier_{bound}")
        for bound in VALIDITY_COLUMNS
    ]
    staffed = _with_employee(
        assigned,
        employees.filter(CLOSED.is_proper()),
        ASSIGNMENT_VALIDITY,
        "left",
        *max_bounds,
    )
    start = col(ASSIGNMENT_VALIDITY.start)
    earlier = CLOSED.prefixed("earlier_")
    is_repeated = (start <= col(earlier.start)) | (start < col(earlier.end))
    return staffed.withColumn(IS_REPEATED, is_repeated.eqNullSafe(True)).drop(
        earlier.start, earlier.end
    )


def restore_assigned_versions(flagged: DataFrame) -> DataFrame:
    """Recover the assigned versions from the output of ``build_flagged_staffed_versions``."""
    return flagged.filter(~col(IS_REPEATED)).drop(
        IS_REPEATED,
        *EMPLOYEE_ATTRIBUTES,
        EMPLOYEE_VALIDITY.start,
        EMPLOYEE_VALIDITY.end,
    )


def order_timeline(assigned: DataFrame, employees: DataFrame) -> DataFrame:
    """Return each period in which an order's status and assignee stayed the same.

    Employee versions are matched against the whole status version, not the clipped period.
    """
    staffed = _with_employee(assigned, employees, during=CLOSED, how="left")
    return clip_to_intersection(staffed, CLOSED, ASSIGNMENT_VALIDITY).select(
        "order_id",
        "status_id",
        "status_name",
        "employee_id",
        *EMPLOYEE_ATTRIBUTES,
        *VALIDITY_COLUMNS,
        *DELETION_COLUMNS,
    )


def order_state(timeline: DataFrame, moment: datetime) -> DataFrame:
    """Return the timeline rows that are valid at ``moment``."""
    return as_of(timeline, moment).select(*STATE_COLUMNS)


def order_state_direct(histories: Histories, moment: datetime) -> DataFrame:
    """Return each order's status and assignee at ``moment`` by inner joining all four histories."""
    assignment_bounds = {
        ASSIGNMENT_VALIDITY.start: col(CLOSED.start),
        ASSIGNMENT_VALIDITY.end: col(CLOSED.end),
    }
    assignments = histories.assignments.select(
        "order_id", "employee_id", *VALIDITY_COLUMNS
    )
    joins = [
        (assignments.withColumns(assignment_bounds), ["order_id"]),
        (
            histories.status_dict.select("status_id", "status_name", *VALIDITY_COLUMNS),
            ["status_id"],
        ),
        (
            histories.employees.select(
                "employee_id", *EMPLOYEE_ATTRIBUTES, *VALIDITY_COLUMNS
            ),
            ["employee_id"],
        ),
    ]
    state = point_in_time_join(histories.status, joins, [moment], "inner")
    return clip_to_intersection(state, CLOSED, ASSIGNMENT_VALIDITY).select(
        *STATE_COLUMNS
    )


def state_report_differences(histories: Histories, moment: datetime) -> DataFrame:
    """Return the orders whose row counts differ between the two current-state reports.

    The timeline repeats an order after a rename; the direct report drops one without an assignee.
    Counts are computed without building either report: an employee's valid assignments to an order
    are pre-aggregated for the join, and the direct report's row count is a product of two counts.
    """
    versions, assignments = _select_order_versions(histories)
    versions = as_of(versions, moment)
    current_assignments = as_of(assignments, moment)

    # Whether two valid versions overlap depends only on which of their bounds equal the as-of time.
    tick = CLOSED.to_ticks(timestamp_literal(moment))
    clamped_bounds = greatest(CLOSED.first_tick(), tick - 1), least(
        CLOSED.tick_after(), tick + 2
    )
    assignment_groups = current_assignments.groupBy(
        "order_id", "employee_id", *CLOSED.bounds(*clamped_bounds)
    )
    assigned = _with_current_assignment(
        versions, assignment_groups.agg(count("*").alias(WEIGHT)), assignments
    )
    timeline = _with_employee(
        _with_status_name(assigned, histories), histories.employees, CLOSED, "left"
    )

    def count_dimension_matches(
        df: DataFrame, dimension: DataFrame, key: str
    ) -> DataFrame:
        by_key = as_of(dimension, moment).filter(all_not_null(key)).groupBy(key)
        joined = join_null_safe(df, by_key.agg(count("*").alias(f"by_{key}")), [key])
        return joined.select("order_id", f"by_{key}")

    partial_counts = [
        timeline.select("order_id", coalesce(WEIGHT, lit(1)).alias(WEIGHT)),
        count_dimension_matches(versions, histories.status_dict, "status_id"),
        count_dimension_matches(
            current_assignments, histories.employees, "employee_id"
        ),
    ]
    by_order = (
        union_all(partial_counts)
        .filter(all_not_null("order_id"))
        .fillna(0)
        .groupBy("order_id")
    )
    counts = by_order.agg(
        F.sum(WEIGHT).alias("timeline_rows"),
        (F.sum("by_status_id") * F.sum("by_employee_id")).alias("direct_rows"),
    )
    return counts.filter(col("timeline_rows") != col("direct_rows"))


def employee_stats(histories: Histories, moment: datetime) -> DataFrame:
    """Summarize the order versions each current employee handled since their record last changed."""
    return aggregate_employee_stats(
        compute_employee_order_metrics(histories, moment), histories.employees, moment
    )


def compute_employee_order_metrics(histories: Histories, moment: datetime) -> DataFrame:
    """Compute current employees' order metrics, to be aggregated by ``sum_employee_metrics``."""
    versions, assignments = _select_order_versions(histories)
    is_closed = ~CLOSED.is_open()
    measures = {
        **{name: col("status_id") == status for name, status in STATUS_COUNTS.items()},
        "with_status": all_not_null("status_id"),
        "deleted_num": col("deleted_flg"),
        "with_deletion_flag": all_not_null("deleted_flg"),
        "seconds": when(
            is_closed, unix_seconds(CLOSED.end) - unix_seconds(CLOSED.start)
        ),
        "with_end": is_closed,
    }
    assignment_totals = sum_overlaps(assignments, versions, ["order_id"], measures)
    current_employees = histories.employees.filter(
        CLOSED.reaches(timestamp_literal(moment))
    )
    has_ended = (col("partners") == 0) | (col("with_end") > 0)
    return _with_employee(
        assignment_totals, current_employees, during=CLOSED, how="inner"
    ).select(
        "employee_id",
        "order_id",
        col(CLOSED.start).alias("start_dttm"),
        when(has_ended, col(CLOSED.end)).alias("end_dttm"),
        when(all_not_null("order_id"), greatest("partners", lit(1))).alias(
            "orders_num"
        ),
        *measures,
    )


def sum_employee_metrics(metrics: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the output of ``compute_employee_order_metrics`` by ``keys``."""
    agg_overrides = {
        "start_dttm": F.min,
        "end_dttm": F.max,
        **dict.fromkeys(EMPLOYEE_ATTRIBUTES, F.max),
    }
    measures = metrics.drop("employee_id", "order_id").columns
    aggs = [agg_overrides.get(name, F.sum)(name).alias(name) for name in measures]
    return metrics.groupBy(*keys).agg(*aggs)


def aggregate_employee_stats(
    metrics: DataFrame, employees: DataFrame, moment: datetime
) -> DataFrame:
    """Build ``employee_stats`` from the employee metrics for all orders."""
    # Union in a placeholder row per employee to retain those with no orders. Unlike an outer join
    # from the dimension, this lets the busiest employee's rows be spread across tasks.
    current_employees = employees.filter(
        CLOSED.reaches(timestamp_literal(moment))
    ).select("employee_id", *EMPLOYEE_ATTRIBUTES)

    def count_or_null(name: str, non_null_count_col: str) -> Column:
        return when(col(non_null_count_col) > 0, col(name)).alias(name)

    return sum_employee_metrics(
        union_all([metrics, current_employees]), "employee_id"
    ).select(
        "employee_id",
        *EMPLOYEE_ATTRIBUTES,
        coalesce("orders_num", lit(0)).alias("orders_num"),
        rounded_ratio(col("seconds"), col("with_end")).alias("duration_avg"),
        "start_dttm",
        "end_dttm",
        *(count_or_null(name, "with_status") for name in STATUS_COUNTS),
        count_or_null("deleted_num", "with_deletion_flag"),
    )


def order_stats(staffed: DataFrame, moment: datetime) -> DataFrame:
    """Compute lifecycle and staffing statistics per order, over versions with a current status name.

    ``staffed`` is the output of ``build_staffed_versions`` or ``build_weighted_versions``.
    """
    weight = col(WEIGHT) if WEIGHT in staffed.columns else lit(1)

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(when(condition, weight).otherwise(0))

    start_cols = (
        CLOSED.start,
        ASSIGNMENT_VALIDITY.start,
        EMPLOYEE_VALIDITY.start,
        STATUS_NAME_VALIDITY.start,
    )
    position = sort_key(*nulls_last(*start_cols, "status_id", "employee_id"))
    row = struct(position.alias("position"), "status_name", "employee_name")
    has_employee = col(EMPLOYEE_VALIDITY.start).isNotNull()
    per_employee = (
        staffed.filter(STATUS_NAME_VALIDITY.reaches(timestamp_literal(moment)))
        .groupBy("order_id", "employee_id")
        .agg(
            weighted_count_if(has_employee).alias("known_rows"),
            weighted_count_if(~has_employee).alias("unknown_rows"),
            F.min(when(has_employee, row)).alias("first_known"),
            F.min(when(~has_employee, row)).alias("first_unknown"),
            F.max(row).alias("last"),
            *(F.max(name).alias(name) for name in DELETION_COLUMNS),
            F.min(CLOSED.start).alias("start"),
            F.max(when(~CLOSED.is_open(), col(CLOSED.end))).alias("end"),
            weighted_count_if(col("sex_flg")).alias("males"),
            weighted_count_if(all_not_null("sex_flg")).alias("sexes"),
            F.min("age_num").alias("youngest"),
            F.max("age_num").alias("oldest"),
            F.sum(weight * col("age_num")).alias("years"),
            weighted_count_if(all_not_null("age_num")).alias("ages"),
        )
    )

    # When picking the most active employee, all rows with no known employee form one candidate.
    known_rank = F.min(sort_key(-col("known_rows"), "first_known"))
    unknown_rank = sort_key(-F.sum("unknown_rows"), F.min("first_unknown"))
    most_active = least(known_rank, unknown_rank)["_1"]
    first = F.min(least("first_known", "first_unknown"))
    last = F.max("last")
    duration = unix_seconds(F.max("end")) - unix_seconds(F.min("start"))
    male_share = rounded_ratio(F.sum("males"), F.sum("sexes"))
    return per_employee.groupBy("order_id").agg(
        first["status_name"].alias("first_status"),
        last["status_name"].alias("last_status"),
        F.max("deleted_flg").alias("deleted_flg"),
        F.min("start").alias("start_dttm"),
        F.max("end").alias("end_dttm"),
        F.max("deleted_dttm").alias("deleted_dttm"),
        duration.cast(TWO_DECIMALS).alias("duration"),
        first["employee_name"].alias("first_emp"),
        last["employee_name"].alias("last_emp"),
        most_active["employee_name"].alias("most_active_emp"),
        count("employee_id").alias("employee_num"),
        male_share.alias("male_prp_num"),
        complement(male_share).alias("female_prp_num"),
        F.min("youngest").alias("min_age_num"),
        F.max("oldest").alias("max_age_num"),
        rounded_ratio(F.sum("years"), F.sum("ages")).alias("avg_age_num"),
    )


def _select_order_versions(histories: Histories) -> tuple[DataFrame, DataFrame]:
    return (
        histories.status.select(
            "order_id", "status_id", *VALIDITY_COLUMNS, *DELETION_COLUMNS
        ),
        histories.assignments.select("order_id", "employee_id", *VALIDITY_COLUMNS),
    )


def _with_assignment(
    versions: DataFrame, assignments: DataFrame, **options
) -> DataFrame:
    return overlap_join(
        versions, assignments, ["order_id"], "left", prefix="held_", **options
    )


def _with_current_assignment(
    versions: DataFrame, current_assignments: DataFrame, all_assignments: DataFrame
) -> DataFrame:
    """Join current assignments, keeping unmatched versions only if they overlap no assignment."""
    # Both joins below use subsets of these two tables, so one skew check covers both.
    has_skew = find_skewed_keys(versions, all_assignments, ["order_id"]) is not None
    joined = materialize(
        _with_assignment(versions, current_assignments, may_be_crowded=has_skew)
    )
    unmatched = joined.filter(col(ASSIGNMENT_VALIDITY.start).isNull())
    candidates = Reach.of(unmatched, ["order_id"]).inside(
        all_assignments.select("order_id", *VALIDITY_COLUMNS)
    )
    never_assigned = overlap_join(
        unmatched, candidates, ["order_id"], "left_anti", may_be_crowded=has_skew
    )
    return joined.filter(all_not_null(ASSIGNMENT_VALIDITY.start)).unionByName(
        never_assigned
    )


def _with_status_name(df: DataFrame, histories: Histories) -> DataFrame:
    status_names = histories.status_dict.select(
        "status_id", "status_name", *VALIDITY_COLUMNS
    )
    return _join_dictionary(df, status_names, ["status_id"], "left", prefix="named_")


def _with_employee(
    df: DataFrame, employees: DataFrame, during: Validity, how: str, *extra_cols: Column
) -> DataFrame:
    employee_versions = employees.select(
        "employee_id", *EMPLOYEE_ATTRIBUTES, *VALIDITY_COLUMNS, *extra_cols
    )
    return _join_dictionary(
        df,
        employee_versions,
        ["employee_id"],
        how,
        left_validity=during,
        prefix="employed_",
    )
