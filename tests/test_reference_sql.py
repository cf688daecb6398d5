"""Every SQL-expressible report equals its reference SQL run on DuckDB."""

import pytest

from farebox.ml import drift
from farebox.plans import books, circulation, clicks, countries, fleet, fleet_use, ledger, recovery, rides, spend, staging
from farebox.streaming import silences
from farebox.sources.tables import read_table
from farebox.streaming import spend as spend_streams
from tests.conftest import assert_same_rows, duck


def _area_popularity(spark, folder):
    return rides.area_popularity(read_table(spark, folder, "rides"), read_table(spark, folder, "zones"))


CASES = {
    "borough_popularity": (_area_popularity, rides.BOROUGH_POPULARITY_SQL),
    "zone_popularity": (rides.zone_popularity, rides.ZONE_POPULARITY_SQL),
    "unmatched_zone_ids": (rides.unmatched_zone_ids, rides.UNMATCHED_ZONE_IDS_SQL),
    "zone_pair_flows": (rides.zone_pair_flows, rides.ZONE_PAIR_FLOWS_SQL),
    "rides_zone_enrichment": (rides.rides_zone_enrichment, rides.RIDES_ZONE_ENRICHMENT_SQL),
    "top_pickup_zones_per_borough": (rides.top_pickup_zones_per_borough, rides.TOP_PICKUP_ZONES_PER_BOROUGH_SQL),
    "pickup_hour_report": (rides.pickup_hour_report, rides.PICKUP_HOUR_REPORT_SQL),
    "hourly_demand_by_borough": (rides.hourly_demand_by_borough, rides.HOURLY_DEMAND_BY_BOROUGH_SQL),
    "weekday_hour_demand": (rides.weekday_hour_demand, rides.WEEKDAY_HOUR_DEMAND_SQL),
    "daily_trip_moving_average": (rides.daily_trip_moving_average, rides.DAILY_TRIP_MOVING_AVERAGE_SQL),
    "vendor_daily_revenue": (rides.vendor_daily_revenue, rides.VENDOR_DAILY_REVENUE_SQL),
    "fare_stats_by_payment_type": (rides.fare_stats_by_payment_type, rides.FARE_STATS_BY_PAYMENT_TYPE_SQL),
    "tip_rate_by_borough": (rides.tip_rate_by_borough, rides.TIP_RATE_BY_BOROUGH_SQL),
    "trip_distance_stats_report": (rides.trip_distance_stats_report, rides.TRIP_DISTANCE_STATS_SQL),
    "distance_stats_by_vendor": (rides.distance_stats_by_vendor, rides.DISTANCE_STATS_BY_VENDOR_SQL),
    "ride_quality_report": (rides.ride_quality_report, rides.RIDE_QUALITY_REPORT_SQL),
    "rides_dedup": (rides.rides_dedup, rides.RIDES_DEDUP_SQL),
    "rides_ingest_validated": (rides.rides_ingest_validated, rides.RIDES_INGEST_VALIDATED_SQL),
    "monthly_top_companies": (fleet.monthly_top_companies, fleet.MONTHLY_TOP_COMPANIES_SQL),
    "company_monthly_revenue_change": (fleet.company_monthly_revenue_change, fleet.COMPANY_MONTHLY_REVENUE_CHANGE_SQL),
    "company_revenue_share_by_month": (fleet.company_revenue_share_by_month, fleet.COMPANY_REVENUE_SHARE_BY_MONTH_SQL),
    "top_companies_by_revenue": (fleet.top_companies_by_revenue, fleet.TOP_COMPANIES_BY_REVENUE_SQL),
    "company_payment_summary": (fleet.company_payment_summary, fleet.COMPANY_PAYMENT_SUMMARY_SQL),
    "payment_mix_by_company": (fleet.payment_mix_by_company, fleet.PAYMENT_MIX_BY_COMPANY_SQL),
    "long_trip_count": (fleet.long_trip_count, fleet.LONG_TRIP_COUNT_SQL),
    "community_area_flows": (fleet.community_area_flows, fleet.COMMUNITY_AREA_FLOWS_SQL),
    "taxi_daily_utilization": (fleet.taxi_daily_utilization, fleet.TAXI_DAILY_UTILIZATION_SQL),
    "taxi_shift_sessions": (fleet.taxi_shift_sessions, fleet.TAXI_SHIFT_SESSIONS_SQL),
    "trip_speed_outliers": (fleet.trip_speed_outliers, fleet.TRIP_SPEED_OUTLIERS_SQL),
    "taxi_idle_gaps": (fleet.taxi_idle_gaps, fleet.TAXI_IDLE_GAPS_SQL),
    "fleet_trips_typed_store": (fleet.fleet_trips_typed_store, fleet.FLEET_TRIPS_TYPED_STORE_SQL),
    "ledger_type_average_on_day": (ledger.ledger_type_average_on_day, ledger.LEDGER_TYPE_AVERAGE_ON_DAY_SQL),
    "ledger_daily_debit_average": (ledger.ledger_daily_debit_average, ledger.LEDGER_DAILY_DEBIT_AVERAGE_SQL),
    "ledger_monthly_type_totals": (ledger.ledger_monthly_type_totals, ledger.LEDGER_MONTHLY_TYPE_TOTALS_SQL),
    "ledger_daily_net": (ledger.ledger_daily_net, ledger.LEDGER_DAILY_NET_SQL),
    "book_genre_year_stats": (books.book_genre_year_stats, books.BOOK_GENRE_YEAR_STATS_SQL),
    "top_books_by_reviews_per_year": (books.top_books_by_reviews_per_year, books.TOP_BOOKS_BY_REVIEWS_PER_YEAR_SQL),
    "author_catalog_summary": (books.author_catalog_summary, books.AUTHOR_CATALOG_SUMMARY_SQL),
    "books_latest_edition": (books.books_latest_edition, books.BOOKS_LATEST_EDITION_SQL),
    "countries_flatten_export": (countries.countries_flatten_export, countries.COUNTRIES_FLATTEN_EXPORT_SQL),
    "countries_region_area_summary": (countries.countries_region_area_summary, countries.COUNTRIES_REGION_AREA_SUMMARY_SQL),
    "staging_folder_line_counts": (staging.staging_folder_line_counts, staging.STAGING_FOLDER_LINE_COUNTS_SQL),
    "click_json_parse": (clicks.click_json_parse, clicks.CLICK_JSON_PARSE_SQL),
    "click_window_counts_batch": (clicks.click_window_counts_batch, clicks.CLICK_WINDOW_COUNTS_BATCH_SQL),
    "click_hourly_rollup": (clicks.click_hourly_rollup, clicks.CLICK_HOURLY_ROLLUP_SQL),
    "click_busiest_page_per_window": (clicks.click_busiest_page_per_window, clicks.CLICK_BUSIEST_PAGE_PER_WINDOW_SQL),
    "topic_partition_tail": (clicks.topic_partition_tail, clicks.TOPIC_PARTITION_TAIL_SQL),
    "top_spending_accounts": (spend.top_spending_accounts, spend.TOP_SPENDING_ACCOUNTS_SQL),
    "spend_hourly_totals_batch": (spend.spend_hourly_totals_batch, spend.SPEND_HOURLY_TOTALS_SQL),
    "spend_account_daily_stats": (spend.spend_account_daily_stats, spend.SPEND_ACCOUNT_DAILY_STATS_SQL),
    "spend_running_balance": (spend.spend_running_balance, spend.SPEND_RUNNING_BALANCE_SQL),
    "spend_feed_quarantine": (spend.spend_feed_quarantine, spend.SPEND_FEED_QUARANTINE_SQL),
    "spend_feed_republish": (spend.spend_feed_republish, spend.SPEND_FEED_REPUBLISH_SQL),
    "taxi_cohort_retention": (fleet.taxi_cohort_retention, fleet.TAXI_COHORT_RETENTION_SQL),
    "ride_pooling_potential": (circulation.ride_pooling_potential, circulation.RIDE_POOLING_POTENTIAL_SQL),
    "staging_records_load": (staging.staging_records_load, staging.STAGING_RECORDS_LOAD_SQL),
    "topic_recovery_replay": (recovery.topic_recovery_replay, recovery.TOPIC_RECOVERY_REPLAY_SQL),
    "spend_test_charge_alerts": (spend_streams.spend_test_charge_alerts, spend_streams.SPEND_TEST_CHARGE_ALERTS_SQL),
    "company_peak_cabs": (fleet_use.company_peak_cabs, fleet_use.COMPANY_PEAK_CABS_SQL),
    "fleet_empty_miles": (fleet_use.fleet_empty_miles, fleet_use.FLEET_EMPTY_MILES_SQL),
    "click_page_silences": (silences.click_page_silences, silences.CLICK_PAGE_SILENCES_SQL),
    "flower_feature_drift": (drift.flower_feature_drift, drift.FLOWER_FEATURE_DRIFT_SQL),
    "spend_report_backfill": (spend.spend_report_backfill, spend.SPEND_REPORT_BACKFILL_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(job(spark, folder), expected)
