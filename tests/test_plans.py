"""Physical plans have the shape that scales: pruned and filtered scans,
hash joins instead of nested loops, no Python in batch reports, per-task top-k."""

import re

import pytest

from farebox.plans import books, clicks, fleet, ledger, rides, spend
from farebox.sinks.files import cluster_for_partitioned_write
from farebox.sources.tables import read_table


def plan(df) -> str:
    """The formatted physical plan, node details included (as ``explain("formatted")`` prints it)."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def nodes(p: str, name: str) -> int:
    """How many physical operators called ``name`` the formatted plan details."""
    return len(re.findall(rf"^\(\d+\) {name}\b", p, flags=re.M))


def test_either_key_join_is_two_hash_lookups(spark, folder):
    p = plan(rides.area_popularity(read_table(spark, folder, "rides"), read_table(spark, folder, "zones")))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
    assert nodes(p, "BroadcastHashJoin") == 2


def test_filters_and_columns_reach_the_scan(spark, folder):
    p = plan(fleet.long_trip_count(spark, folder))
    assert "PushedFilters: [IsNotNull(trip_miles), GreaterThan(trip_miles,50.0)]" in p
    assert "ReadSchema: struct<trip_miles:float>" in p
    p = plan(ledger.ledger_daily_debit_average(spark, folder))
    assert "EqualTo(TransactionType,debit)" in p and "LessThan(SubmissionDate,2017-10-06)" in p
    p = plan(fleet.company_payment_summary(spark, folder))
    assert "ReadSchema: struct<trip_miles:float,fare:float,tips:float,trip_total:float,payment_type:string,company:string>" in p


@pytest.mark.parametrize(
    "job",
    [rides.ride_quality_report, rides.zone_pair_flows, fleet.taxi_shift_sessions, fleet.monthly_top_companies,
     books.author_catalog_summary, clicks.click_busiest_page_per_window, clicks.click_late_event_count,
     spend.spend_running_balance, spend.top_spending_accounts],
)
def test_batch_reports_stay_in_the_jvm(spark, folder, job):
    p = plan(job(spark, folder))
    assert "EvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_top_k_per_group_is_trimmed_before_the_shuffle(spark, folder):
    p = plan(books.top_books_by_reviews_per_year(spark, folder))
    assert nodes(p, "WindowGroupLimit") >= 2


def test_top_k_overall_is_not_a_full_sort(spark, folder):
    assert "TakeOrderedAndProject" in plan(fleet.top_companies_by_revenue(spark, folder))


def test_partitioned_writes_are_balanced_without_sampling(spark, folder):
    df = read_table(spark, folder, "rides").selectExpr("*", "substr(tpep_pickup_datetime, 1, 7) AS m")
    p = plan(cluster_for_partitioned_write(df, "m"))
    assert "REBALANCE_PARTITIONS_BY_COL" in p and "rangepartitioning" not in p
