"""Daily reports and the fact table they are built from.

A fact is one row of ``build_staffed_versions`` for one calendar day that its status version covers.
Assignees are joined per version, so they also count on days when the order was not assigned to them.

The reports only need aggregated fact counts. ``DailyFactCounts`` computes these from stored facts,
and ``VersionTallies`` from the histories, without expanding them into the much larger fact table.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    explode_outer,
    floor,
    greatest,
    lead,
    least,
    lit,
    make_date,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    unix_seconds,
    when,
)

from chronomart.functions.ordering import all_not_null, sort_key
from chronomart.functions.times import date_id, inclusive_range, month_id, utc_date
from chronomart.operators.copies import repartition_evenly
from chronomart.operators.joins import COUNT_DIFF, diff_row_counts, union_all
from chronomart.operators.overlap_totals import summarize_overlaps
from chronomart.operators.spans import (
    DAY_VALIDITY,
    daily_totals,
    with_day_bounds,
    merge_spans,
)
from chronomart.operators.summaries import ModeSpec, group_modes, group_profile_aggs
from chronomart.operators.temporal import expand_to_days
from chronomart.plans.feeds import Histories
from chronomart.plans.reports import (
    VALIDITY_COLUMNS,
    EMPLOYEE_VALIDITY,
    ASSIGNMENT_VALIDITY,
    EMPLOYEE_ATTRIBUTES,
    SkewedOrders,
    split_skewed_orders,
)
from chronomart.plans.vocabulary import HOUR_BANDS, age_group, hour_band
from chronomart.session import default_task_count
from chronomart.sources.scratch import materialize, materialize_with_metrics
from chronomart.spec import CLOSED

STATUS_MODES = ("most_active_sts", "most_freq_sts_nm")
STAFF_MODES = ("most_active_age_group", "most_active_emp")
HOUR_MODES = ("most_freq_start_int", "most_freq_end_int")
MODES = STATUS_MODES + STAFF_MODES + HOUR_MODES
TIME_RANGE_COLUMNS = ("first_order_start_dttm", "last_order_end_dttm")

FACT_COLUMNS = (
    "order_id",
    "status_id",
    "deleted_flg",
    *VALIDITY_COLUMNS,
    "status_name",
    "employee_id",
)

# The employee ID, or null if the employee dictionary had no match during the assignment.
KNOWN_EMPLOYEE_ID = "known_employee_id"

# Grouping columns for the fact counts.
STATUS_ATTRIBUTES = ("status_id", "status_name", "has_order")
STAFF_ATTRIBUTES = ("employee_id", KNOWN_EMPLOYEE_ID, *EMPLOYEE_ATTRIBUTES)


def select_fact_versions(staffed_versions: DataFrame) -> DataFrame:
    """Select the columns needed for facts from the output of ``build_staffed_versions``."""
    return _with_known_employee_id(staffed_versions).select(
        *FACT_COLUMNS, *EMPLOYEE_ATTRIBUTES, KNOWN_EMPLOYEE_ID
    )


def daily_facts(
    versions: DataFrame, through: date, day_filter: Column | None = None
) -> DataFrame:
    """Build the base report by expanding ``select_fact_versions`` rows to one row per day.

    Start and end timestamps are set only on the day they fall on. Two flags mark whether any
    version of the order carries over from an earlier day or into a later one.
    ``day_filter`` is an optional predicate on the ``day`` date column.
    """
    daily_rows = expand_to_days(versions, through, carry_by=["order_id"])
    if day_filter is not None:
        daily_rows = daily_rows.filter(day_filter)
    same_day_bounds = {CLOSED.start: col("day_start"), CLOSED.end: col("day_end")}
    return daily_rows.withColumns(same_day_bounds).select(
        date_id("day").alias("date_id"),
        *versions.columns,
        col("carried_in").alias("is_ord_from_past"),
        col("carried_out").alias("is_ord_from_feat"),
    )


def forward_fill_facts(facts: DataFrame, day: date, through: date) -> DataFrame:
    """Forward-fill one day's open facts up to ``through``, for orders unchanged in that period."""
    fill_dates = explode(sequence(lit(day + timedelta(1)), lit(through)))
    overrides = {
        "date_id": date_id("day"),
        CLOSED.start: lit(None).cast("timestamp"),
        "is_ord_from_past": lit(True),
    }
    open_facts = repartition_evenly(facts.filter(col(CLOSED.end).isNull()))
    return open_facts.withColumn("day", fill_dates).withColumns(overrides).drop("day")


def find_changed_periods(
    old: DataFrame,
    old_through: date,
    new: DataFrame,
    new_through: date,
    to_period: Callable[[Column], Column],
) -> set[int | None]:
    """Return the periods whose facts differ between ``old`` and ``new``, up to ``old_through``.

    Both inputs come from ``select_fact_versions``. ``to_period`` maps a ``date_id`` to itself or
    its month. None represents undated facts, evaluated as of ``old_through`` for ``old`` and
    ``new_through`` for ``new``. Versions are clipped to each period and compared, which avoids
    expanding them into facts.
    """
    value_columns = old.drop(*VALIDITY_COLUMNS).columns
    first_day = col(DAY_VALIDITY.start)
    last_day = col(DAY_VALIDITY.end)

    def clip_versions(versions: DataFrame, through: date) -> DataFrame:
        end = when(CLOSED.last_day() <= lit(old_through), col(CLOSED.end))
        dated = with_day_bounds(versions, old_through).withColumn(CLOSED.end, end)
        return union_all(
            [dated, versions.filter(~covers_any_day(through)).select(*value_columns)]
        )

    def null_outside_period(bound: str) -> Column:
        day = utc_date(bound)
        return when(col("_period").isin(date_id(day), month_id(day)), col(bound))

    periods = transform(
        inclusive_range(first_day, last_day), lambda day: to_period(date_id(day))
    )
    period_diffs = (
        diff_row_counts(
            clip_versions(new, new_through), clip_versions(old, old_through)
        )
        .withColumn("_period", explode_outer(array_distinct(periods)))
        .groupBy("_period", *value_columns, *map(null_outside_period, VALIDITY_COLUMNS))
        .agg(F.sum(COUNT_DIFF).alias(COUNT_DIFF))
    )
    changed_periods = (
        period_diffs.filter(col(COUNT_DIFF) != 0).select("_period").distinct()
    )
    return {row[0] for row in changed_periods.collect()}


def covers_any_day(through: date) -> Column:
    """Check whether a version covers a day up to ``through``. If not, it yields one undated fact."""
    return (CLOSED.is_proper() & (CLOSED.first_day() <= lit(through))).eqNullSafe(True)


class DailyCounts(ABC):
    """Fact counts per ``date_id``, and the modes derived from them.

    Ties are broken by the earliest start on the day, or by the latest end for the end-hour mode.
    """

    @abstractmethod
    def statuses(self) -> DataFrame:
        """Return the ``facts`` count and ``earliest`` start per day and ``STATUS_ATTRIBUTES``."""

    @abstractmethod
    def staff(self) -> DataFrame:
        """Return the ``facts`` count and ``earliest`` start per day and ``STAFF_ATTRIBUTES``."""

    @abstractmethod
    def orders(self) -> DataFrame:
        """Return the distinct ``orders`` count for each day that has orders."""

    @abstractmethod
    def times(self, bound: str) -> DataFrame:
        """Return the ``bound`` timestamps that fall on each day, with their ``facts`` counts."""

    @cached_property
    def staff_days(self) -> DataFrame:
        """Materialized ``staff`` counts, with window columns precomputed to avoid repeated shuffles.

        ``once`` flags one row per employee and day. ``votes`` counts that employee's facts for the
        day that have a match in the employee dictionary.
        """
        employee_day_window = Window.partitionBy("employee_id", "date_id").orderBy(
            KNOWN_EMPLOYEE_ID
        )
        unbounded_window = employee_day_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        is_first_row = row_number().over(employee_day_window) == 1
        matched_fact_count = F.sum(
            when(all_not_null(KNOWN_EMPLOYEE_ID), col("facts"))
        ).over(unbounded_window)
        staff = self.staff().select("date_id", *STAFF_ATTRIBUTES, "facts", "earliest")
        return materialize(
            staff.withColumns({"once": is_first_row, "votes": matched_fact_count})
        )

    def summary(self, modes: Sequence[str]) -> DataFrame:
        """Return each day's earliest start, latest end and the requested ``MODES``."""
        builders = {STATUS_MODES: self._status_modes, STAFF_MODES: self._staff_modes}
        mode_dfs = [
            build() for names, build in builders.items() if set(names) & set(modes)
        ]
        return _join_daily_metrics(*mode_dfs, self._working_hours()).select(
            "date_id", *modes, *TIME_RANGE_COLUMNS
        )

    def _status_modes(self) -> DataFrame:
        mode_specs = (
            ModeSpec("status_id", "earliest"),
            ModeSpec("status_name", "earliest"),
        )
        return group_modes(
            self.statuses(), ["date_id"], dict(zip(STATUS_MODES, mode_specs)), "facts"
        )

    def _staff_modes(self) -> DataFrame:
        """Compute the most active age group and employee per day.

        The only employee candidates are those with the day's highest count, and all unmatched
        employees as a single group.
        """
        staff, (age_mode, employee_mode) = self.staff_days, STAFF_MODES
        age_counts = staff.groupBy("date_id", age_group("age_num").alias("ages")).agg(
            F.sum("facts").alias("facts"), F.min("earliest").alias("earliest")
        )
        max_counts = broadcast(
            staff.groupBy("date_id").agg(F.max("votes").alias("most"))
        )
        is_candidate = ~all_not_null(KNOWN_EMPLOYEE_ID) | (col("votes") == col("most"))
        candidates = staff.join(max_counts, "date_id").filter(is_candidate)
        employee_spec = ModeSpec(KNOWN_EMPLOYEE_ID, "earliest", shown="employee_name")
        return _join_daily_metrics(
            group_modes(
                age_counts,
                ["date_id"],
                {age_mode: ModeSpec("ages", "earliest")},
                "facts",
            ),
            group_modes(
                candidates, ["date_id"], {employee_mode: employee_spec}, "facts"
            ),
        )

    def _working_hours(self) -> DataFrame:
        """Compute each day's time range and its most frequent start and end hour bands.

        There are only a few bands, so each gets its own conditional aggregates in a single pass.
        """

        def most_frequent_band(bound: str, tie_break: Column) -> Column:
            def band_sort_key(band: str) -> Column:
                in_band = col(f"{bound}_band") == band
                fact_count = F.sum(when(in_band, col("facts")).otherwise(0))
                return sort_key(-fact_count, F.min(when(in_band, tie_break)), lit(band))

            return when(count(bound) > 0, least(*map(band_sort_key, HOUR_BANDS))["_2"])

        start, end = VALIDITY_COLUMNS
        banded_times = (
            self.times(name).withColumn(f"{name}_band", hour_band(name))
            for name in VALIDITY_COLUMNS
        )
        by_day = union_all(banded_times).groupBy("date_id")
        return by_day.agg(
            F.min(start).alias(TIME_RANGE_COLUMNS[0]),
            F.max(end).alias(TIME_RANGE_COLUMNS[1]),
            most_frequent_band(start, unix_seconds(start)).alias("most_freq_start_int"),
            most_frequent_band(end, -unix_seconds(end)).alias("most_freq_end_int"),
        )


class DailyFactCounts(DailyCounts):
    """Counts from all stored facts for a set of days. Raw facts are scanned but never shuffled."""

    def __init__(self, facts: DataFrame):
        self._facts = facts.filter(all_not_null("date_id")).withColumn(
            "has_order", all_not_null("order_id")
        )
        grouped = self._facts.groupBy("date_id", *STATUS_ATTRIBUTES)
        self._statuses, metrics = materialize_with_metrics(
            grouped.agg(
                count("*").alias("facts"), F.min(CLOSED.start).alias("earliest")
            ),
            days=collect_set("date_id"),
            previous=collect_set(date_id(_fact_date() - 1)),
            following=collect_set(date_id(_fact_date() + 1)),
        )
        self._first_days = set(metrics["days"]) - set(metrics["following"])
        self._last_days = set(metrics["days"]) - set(metrics["previous"])

    def statuses(self) -> DataFrame:
        return self._statuses

    def staff(self) -> DataFrame:
        """Count facts as a running sum of +1/-1 deltas at the edges of each version's date ranges.

        A plain count would gain little from map-side aggregation, because each task sees too few
        facts per employee and day.
        """
        is_range_start = all_not_null(CLOSED.start) | col("date_id").isin(
            self._first_days
        )
        is_range_end = all_not_null(CLOSED.end) | col("date_id").isin(self._last_days)
        delta = col("_step")
        change_date = col("_edge")
        changes = (
            self._facts.filter(is_range_start | is_range_end)
            .withColumn(
                "_step", explode(array(when(is_range_start, 1), when(is_range_end, -1)))
            )
            .filter(all_not_null(delta))
            .withColumn("_edge", _fact_date() + (delta < 0).cast("int"))
            .groupBy(*STAFF_ATTRIBUTES, change_date)
            .agg(
                F.sum(delta).alias("_step"),
                F.min(when(delta > 0, col(CLOSED.start))).alias("earliest"),
            )
        )
        window = Window.partitionBy(*STAFF_ATTRIBUTES).orderBy(change_date)
        by_employee = changes.repartition(
            default_task_count(changes.sparkSession), "employee_id"
        )
        running_totals = by_employee.withColumns(
            {
                "facts": F.sum(delta).over(window),
                "_next": lead(change_date).over(window),
            }
        )
        days = explode(inclusive_range(change_date, col("_next") - 1))
        earliest = when(col("day") == change_date, col("earliest")).alias("earliest")
        daily_counts = _with_date_id(
            running_totals.filter(col("facts") > 0).withColumn("day", days)
        )
        return daily_counts.select("date_id", *STAFF_ATTRIBUTES, "facts", earliest)

    def orders(self) -> DataFrame:
        """Count distinct orders per day, shuffling only one bitmask of days per order and month."""
        day_of_month = col("date_id") % 100
        day_bit = call_function("shiftleft", lit(1).cast("long"), day_of_month)
        return (
            self._facts.filter("has_order")
            .groupBy("order_id", (col("date_id") - day_of_month).alias("month"))
            .agg(bit_or(day_bit).alias("days"))
            .withColumn("day", explode(sequence(lit(1), lit(31))))
            .filter(bit_get("days", "day") == 1)
            .groupBy((col("month") + col("day")).alias("date_id"))
            .agg(count("*").alias("orders"))
        )

    def times(self, bound: str) -> DataFrame:
        return self._facts.filter(all_not_null(bound)).select(
            "date_id", bound, lit(1).alias("facts")
        )


class VersionTallies(DailyCounts):
    """Counts from ``select_fact_versions`` rows, as running sums of ``facts`` over date spans."""

    def __init__(
        self,
        versions: DataFrame,
        through: date,
        skewed_orders: SkewedOrders | None = None,
    ):
        spans = with_day_bounds(versions, through).withColumn("facts", lit(1))
        self._status_spans = self._staff_spans = spans
        self._through = through
        if skewed_orders:
            status_spans, staff_spans = _build_weighted_spans(skewed_orders, through)
            self._status_spans = union_all([self._status_spans, status_spans])
            self._staff_spans = union_all([self._staff_spans, staff_spans])

    @classmethod
    def of(cls, histories: Histories, through: date) -> "VersionTallies":
        """Build counts from histories at near-linear cost, however many versions of an order overlap."""
        staffed_versions, skewed_orders = split_skewed_orders(histories)
        return cls(
            materialize(select_fact_versions(staffed_versions)), through, skewed_orders
        )

    def statuses(self) -> DataFrame:
        spans = self._status_spans.withColumn("has_order", all_not_null("order_id"))
        return self._by(spans, STATUS_ATTRIBUTES)

    def staff(self) -> DataFrame:
        return self._by(self._staff_spans, STAFF_ATTRIBUTES)

    def orders(self) -> DataFrame:
        order_spans = merge_spans(self._status_spans, ["order_id"], DAY_VALIDITY)
        order_spans = order_spans.withColumn("known", all_not_null("order_id"))
        return _with_date_id(
            daily_totals(order_spans, ["known"], {"orders": lit(1)}).filter("known")
        )

    def times(self, bound: str) -> DataFrame:
        spans = self._status_spans.filter(utc_date(bound) <= lit(self._through))
        return spans.select(date_id(utc_date(bound)).alias("date_id"), bound, "facts")

    @staticmethod
    def _by(spans: DataFrame, group_columns: Sequence[str]) -> DataFrame:
        facts = {"facts": col("facts")}
        earliest = {"earliest": col(CLOSED.start)}
        return _with_date_id(daily_totals(spans, group_columns, facts, earliest))


def daily_modes(tallies: DailyCounts) -> DataFrame:
    """Return all ``MODES``, the earliest start and the latest end for each day."""
    return tallies.summary(MODES)


def daily_order_stats(tallies: DailyCounts) -> DataFrame:
    """Return daily order and status counts, with the time range and the status and hour modes."""
    by_day = tallies.statuses().groupBy("date_id")
    counts = by_day.agg(
        F.sum(when(col("has_order"), col("facts")).otherwise(0)).alias("order_num"),
        count_distinct("status_id").alias("uniq_status_num"),
    )
    return _join_daily_metrics(
        counts, tallies.orders(), tallies.summary(STATUS_MODES + HOUR_MODES)
    ).select(
        "date_id",
        "order_num",
        coalesce("orders", lit(0)).alias("uniq_order_num"),
        "uniq_status_num",
        *TIME_RANGE_COLUMNS,
        *STATUS_MODES,
        *HOUR_MODES,
    )


def daily_staff_stats(tallies: DailyCounts) -> DataFrame:
    """Return daily employee counts and demographics, with the time range and the staff and hour modes."""
    profile_columns = ("employee_id", "sex_flg", "age_num")
    aggregates = group_profile_aggs(
        *profile_columns, share_of="employee_id", weight="facts", once="once"
    )
    profile = tallies.staff_days.groupBy("date_id").agg(*aggregates)
    return _join_daily_metrics(
        profile, tallies.summary(STAFF_MODES + HOUR_MODES)
    ).select(
        "date_id",
        *TIME_RANGE_COLUMNS,
        col("member_rows").alias("employee_num"),
        col("members").alias("uniq_employee_num"),
        col("flag_share").alias("male_prp_num"),
        col("other_share").alias("female_prp_num"),
        col("mean").alias("avg_age_num"),
        *STAFF_MODES,
        *HOUR_MODES,
    )


def _build_weighted_spans(
    skewed_orders: SkewedOrders, through: date
) -> tuple[DataFrame, DataFrame]:
    """Build status and staff spans for skewed orders, weighted by their overlap counts.

    An assignment's fact count varies from day to day, so it is computed per day.
    """
    versions = with_day_bounds(skewed_orders.named, through)
    assignments = skewed_orders.held
    day = col("day")
    status_overlaps = summarize_overlaps(
        versions, assignments, ["order_id"], right_validity=ASSIGNMENT_VALIDITY
    )
    status_spans = status_overlaps.withColumn("facts", greatest("partners", lit(1)))
    unassigned = status_spans.filter(col("partners") == 0)

    def explode_days(
        df: DataFrame, first_day: Column, last_day: Column, columns: list[str]
    ) -> DataFrame:
        days = inclusive_range(first_day, least(last_day, lit(through)))
        return repartition_evenly(df).select(*columns, explode(days).alias("day"))

    assignment_overlaps = summarize_overlaps(
        assignments, versions, ["order_id"], left_validity=ASSIGNMENT_VALIDITY
    )
    first_start = col("first_partner")[CLOSED.start]
    daily_overlaps = summarize_overlaps(
        explode_days(
            assignment_overlaps,
            utc_date(first_start),
            utc_date("partners_end"),
            assignments.columns,
        ),
        explode_days(
            versions,
            col(DAY_VALIDITY.start),
            col(DAY_VALIDITY.end),
            ["order_id", *VALIDITY_COLUMNS],
        ),
        ["order_id", "day"],
        ranked=when(CLOSED.first_day() == day, struct(CLOSED.start)),
        left_validity=ASSIGNMENT_VALIDITY,
    )
    fact_count = col("partners")
    span_columns = {
        DAY_VALIDITY.start: day,
        DAY_VALIDITY.end: day,
        CLOSED.start: first_start,
        "facts": fact_count,
    }
    assigned = _with_known_employee_id(
        daily_overlaps.filter(fact_count > 0)
    ).withColumns(span_columns)
    staff_spans = union_all(
        [
            assigned.select(*STAFF_ATTRIBUTES, *span_columns),
            unassigned.select(*span_columns),
        ]
    )
    return status_spans.select(*versions.columns, "facts"), staff_spans


def _with_known_employee_id(df: DataFrame) -> DataFrame:
    return df.withColumn(
        KNOWN_EMPLOYEE_ID,
        when(all_not_null(EMPLOYEE_VALIDITY.start), col("employee_id")),
    )


def _fact_date() -> Column:
    day = col("date_id")
    return make_date(floor(day / 10_000), pmod(floor(day / 100), 100), pmod(day, 100))


def _with_date_id(df: DataFrame) -> DataFrame:
    return df.withColumn("date_id", date_id("day"))


def _join_daily_metrics(base_df: DataFrame, *metric_dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.join(df, "date_id", "left"), metric_dfs, base_df)
