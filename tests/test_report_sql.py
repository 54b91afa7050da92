"""Checks, audits, parse maps and analytics return exactly the rows their check SQL gives."""

from __future__ import annotations

import pytest
from rowcompare import compare

from storelens.plans import report_queries as rq

NAMES = (
    "check_required_columns", "check_not_empty", "delivery_completeness", "header_drift_report", "raw_delivery_scan",
    "parse_count", "parse_amount", "parse_report_date", "timestamp_prefix_date",
    "late_rows_report", "restatement_diff", "restatement_revenue_impact", "repeated_lines_audit", "duplicate_grain_keys",
    "country_code_audit", "unparseable_values_audit", "currency_mismatch_report", "unmatched_app_ids",
    "distinct_orders", "sales_earnings_reconciliation", "earnings_payout_breakdown", "refund_rate",
    "product_type_mix", "apple_finance_vs_sales", "revenue_mom_growth", "revenue_trend_fit",
    "top_apps_by_country", "revenue_rollup", "country_revenue_share", "daily_units_rolling_7d",
    "app_activity_span", "installs_rolling_7d", "installs_dense_daily", "crash_rate_spikes",
    "vitals_threshold_breaches", "worst_crash_days", "installs_country_share", "installs_cube",
    "units_per_install", "subscription_churn", "subscription_sku_mix",
)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_matches_check_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    ok, message = compare(getattr(rq, name)(spark, tables_dir), tables_dir, getattr(rq, f"{name.upper()}_SQL"))
    assert ok, message
