from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from chronomart.plans import daily, reports
from chronomart.queries.common import LAST_LOAD_DAY, read_histories
from chronomart.sources.scratch import materialize
from tests.support import assert_rows, get_query_plan


def test_staff_counts_handle_date_gaps_and_avoid_count_distinct(spark, hostile_tables):
    histories = read_histories(spark, hostile_tables)
    staffed_df = reports.build_staffed_versions(
        reports.build_assigned_versions(histories), histories.employees
    )
    facts_df = daily.daily_facts(daily.select_fact_versions(staffed_df), LAST_LOAD_DAY)
    facts_df = materialize(facts_df.filter(col("date_id") % 5 != 0))
    fact_counts = daily.DailyFactCounts(facts_df)
    grouped_facts = facts_df.groupBy("date_id", *daily.STAFF_ATTRIBUTES)
    assert_rows(
        fact_counts.staff(), grouped_facts.agg(count("*"), F.min("valid_from_dttm"))
    )
    assert "count(distinct" not in get_query_plan(daily.daily_staff_stats(fact_counts))
