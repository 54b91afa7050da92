"""Analytics on small facts with results worked out by hand: gaps, missing values, NULL keys and a change of year."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from storelens.operators import analytics


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


@pytest.fixture(scope="module")
def installs(spark):
    rows = [
        ("installs", "US", day("2025-01-01"), 2025, 7), ("installs", "US", day("2025-01-07"), 2025, 14),
        ("installs", "US", day("2025-01-08"), 2025, None), ("installs", None, day("2025-01-07"), 2025, 1),
        ("installs", "US", None, None, 100), ("crashes", "US", day("2025-01-09"), 2025, None),
    ]
    columns = "source_system string, app_id string, report_type string, country_code string, period_date date, year int, installs bigint"
    return spark.createDataFrame([("google", "a", *r) for r in rows], columns)


@pytest.fixture(scope="module")
def revenue(spark):
    rows = [
        ("a", "earnings", "US", "2024-12-31", -4), ("a", "earnings", "US", "2025-01-01", 4), ("a", "earnings", None, "2025-01-31", 6),
        ("a", "earnings", "GB", "2025-02-01", 15), ("a", "earnings", "US", "2025-04-01", 0), ("a", "earnings", "US", "2025-05-01", 3),
        (None, "earnings", "US", "2025-01-01", 1), ("a", "estimated_sales", "US", "2025-03-01", 99),
    ]
    columns = "source_system string, app_id string, report_type string, country_code string, currency_code string, period_date date, year int, units bigint, net_amount decimal(18,4)"
    return spark.createDataFrame([("google", a, t, c, "USD", day(d), int(d[:4]), 1, Decimal(n)) for a, t, c, d, n in rows], columns)


def test_rolling_week_counts_days_not_rows(installs):
    found = {(r.country_code, r.day.day): (r.installs, r.installs_7d, r.avg_7d) for r in analytics.installs_rolling_7d(installs).collect()}
    assert found == {("US", 1): (7, 7, 1.0), ("US", 7): (14, 21, 3.0), ("US", 8): (0, 14, 2.0), (None, 7): (1, 1, 1 / 7)}


def test_dense_days_tell_gaps_from_reported_zeros(installs):
    found = {r.day.day: (r.installs, r.reported) for r in analytics.installs_dense_daily(installs).collect()}
    assert found == {1: (7, True), **{d: (0, False) for d in range(2, 7)}, 7: (15, True), 8: (0, True)}


def test_cube_keeps_missing_keys_apart_from_totals(installs):
    found = {tuple(r) for r in analytics.installs_cube(installs).collect()}
    assert found == {
        (0, "google", "US", 2025, 21), (0, "google", "US", None, 100), (0, "google", None, 2025, 1),
        (1, "google", "US", None, 121), (1, "google", None, None, 1), (2, "google", None, 2025, 22), (2, "google", None, None, 100),
        (3, "google", None, None, 122), (4, None, "US", 2025, 21), (4, None, "US", None, 100), (4, None, None, 2025, 1),
        (5, None, "US", None, 121), (5, None, None, None, 1), (6, None, None, 2025, 22), (6, None, None, None, 100), (7, None, None, None, 122),
    }


def test_growth_needs_the_month_before(revenue):
    found = {(r.app_id, r.report_month): (r.net_amount, r.prev_net_amount, r.growth) for r in analytics.revenue_mom_growth(revenue).collect()}
    assert found == {
        ("a", "202412"): (-4, None, None), ("a", "202501"): (10, -4, 3.5), ("a", "202502"): (15, 10, 0.5),
        ("a", "202504"): (0, None, None), ("a", "202505"): (3, 0, None), (None, "202501"): (1, None, None),
    }


def test_rollup_has_a_row_for_a_missing_country(revenue):
    found = {tuple(r) for r in analytics.revenue_rollup(revenue).collect()}
    assert found == {
        ("country", "USD", 2024, "US", 1, -4), ("country", "USD", 2025, "US", 4, 8), ("country", "USD", 2025, None, 1, 6),
        ("country", "USD", 2025, "GB", 1, 15), ("year", "USD", 2024, None, 1, -4), ("year", "USD", 2025, None, 6, 29),
        ("currency", "USD", None, None, 7, 25),
    }
