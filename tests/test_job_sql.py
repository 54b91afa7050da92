"""Load, build and streaming jobs leave exactly what their check SQL states."""

from __future__ import annotations

import pytest
from rowcompare import compare

from storelens.plans import catalog, pipelines, report_queries
from storelens.streaming import ingest, payouts, watch

CASES = {
    "revenue_raw_to_silver": (pipelines.revenue_raw_to_silver, pipelines.REVENUE_RAW_TO_SILVER_SQL),
    "app_performance_raw_to_silver": (pipelines.app_performance_raw_to_silver, pipelines.APP_PERFORMANCE_RAW_TO_SILVER_SQL),
    "subscriptions_raw_to_silver": (pipelines.subscriptions_raw_to_silver, pipelines.SUBSCRIPTIONS_RAW_TO_SILVER_SQL),
    "silver_write_daily": (pipelines.silver_write_daily, pipelines.SILVER_WRITE_DAILY_SQL),
    "silver_write_monthly": (pipelines.silver_write_monthly, pipelines.SILVER_WRITE_MONTHLY_SQL),
    "silver_scan": (pipelines.silver_scan, pipelines.SILVER_SCAN_SQL),
    "restated_month_reload": (pipelines.restated_month_reload, pipelines.RESTATED_MONTH_RELOAD_SQL),
    "full_history_backfill": (pipelines.full_history_backfill, pipelines.FULL_HISTORY_BACKFILL_SQL),
    "gold_star_build": (pipelines.gold_star_build, pipelines.GOLD_STAR_BUILD_SQL),
    "silver_validation": (pipelines.silver_validation, report_queries.SILVER_VALIDATION_SQL),
    "ingest_new_reports": (ingest.ingest_new_reports, pipelines.INGEST_NEW_REPORTS_SQL),
    "streaming_payout_totals": (payouts.streaming_payout_totals, payouts.STREAMING_PAYOUT_TOTALS_SQL),
    "late_delivery_watch": (watch.late_delivery_watch, watch.LATE_DELIVERY_WATCH_SQL),
    "catalog_tables": (catalog.catalog_tables, catalog.CATALOG_TABLES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_check_sql(spark, small_dir, name):
    job, sql = CASES[name]
    ok, message = compare(job(spark, small_dir), small_dir, sql)
    assert ok, message
