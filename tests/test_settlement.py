"""Payout reports, spike impact and the stored scorecard against rows worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from builders import at, write_tables

from storelens.operators import analytics, gold
from storelens.operators.feeds import DOMAINS, FEEDS
from storelens.plans import pipelines, settlement_queries
from storelens.plans.model import StoreModel
from storelens.sources.tables import EXCHANGE_RATES_SCHEMA


def rows_of(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def payouts_dir(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("payouts"))
    files = [
        (i, i * 10, feed, "2025-04" if feed == "apple_finance" else "202504", f"f{i}.csv",
         ",".join(FEEDS[feed].headers), at("2025-05-02"))
        for i, feed in enumerate(DOMAINS["revenue"], 1)
    ]
    feeds = {
        "google_estimated_sales": [
            (1, "GPA.1", "2025-04-02 10:00:00 UTC", "com.a", "Gem", "inapp", "US", "EUR", "10.00", "11"),
            (1, "GPA.2", "2025-04-02 11:00:00 UTC", "com.a", "Gem", "inapp", "US", "XXX", "5", "6"),
        ],
        "google_earnings": [(2, "2025-04-03", "com.a", "Gem", "Charge", "US", "EUR", "10", "GBP", "8")],
        "apple_sales": [
            (3, "P", "US", "s1", "D", "A", "1", "IA1", "2", "3.5", "2025-04-05", "2025-04-05", "US", "USD"),
            (3, "P", "US", "s1", "D", "B", "1", "IA1", "6", None, "2025-04-05", "2025-04-05", "US", "USD"),
        ],
        "apple_finance": [
            (4, "2025-04-01", "2025-04-30", "s1", "US", "USD", "4", "1.5", "8"),
            (4, "2025-04-01", "2025-04-30", "s2", None, "USD", "5", None, None),
        ],
    }
    write_tables(spark, root, files, feeds, [(1, "app", "apple", None, "A", "google", "com.a")])
    rates = [(1, "202504", "EUR", 1.1), (2, "202504", "EUR", 1.2), (3, "202504", "EUR", None),
             (4, "202504", "GBP", 1.3), (5, "202504", "USD", 1.0), (6, "202505", "XXX", 2.0)]
    spark.createDataFrame(rates, EXCHANGE_RATES_SCHEMA).write.parquet(f"{root}/exchange_rates.parquet")
    return root


def test_revenue_in_dollars_uses_the_last_rate_of_each_amounts_own_currency(spark, payouts_dir):
    assert rows_of(settlement_queries.fx_normalized_revenue(spark, payouts_dir)) == {
        ("google", "estimated_sales", "com.a", "202504", Decimal("12.0000"), None, 1),
        ("google", "earnings", "com.a", "202504", Decimal("12.0000"), Decimal("10.4000"), 0),
        ("apple", "sales", "A", "202504", None, Decimal("3.5000"), 0),
        ("apple", "sales", "B", "202504", None, None, 0),
        ("apple", "finance", "example_app", "202504", Decimal("6.0000"), Decimal("8.0000"), 0),
    }


def test_linked_apps_share_a_row_per_currency(spark, payouts_dir):
    assert rows_of(settlement_queries.revenue_by_canonical_app(spark, payouts_dir)) == {
        ("google", "com.a", "202504", "GBP", Decimal("8.0000"), None),
        ("google", "com.a", "202504", "USD", None, Decimal("3.5000")),
        ("apple", "B", "202504", "USD", None, None),
    }


def test_settlements_are_split_by_sales_and_stay_whole_without_any(spark, payouts_dir):
    assert rows_of(settlement_queries.apple_finance_by_app(spark, payouts_dir)) == {
        ("A", "202504", "USD", 1.0, 2.0), ("B", "202504", "USD", 3.0, 6.0), (None, "202504", "USD", 5.0, None),
    }


def test_spike_impact_compares_reported_days_only(spark):
    def day(n: int) -> datetime.date:
        return datetime.date(2025, 4, n)

    crashes = [("google", "com.a", None, "crashes", day(n), None, 0.05 if n == 11 else 0.01) for n in range(1, 12)]
    installs = [("google", "com.a", None, "installs", day(n), i, None)
                for n, i in ((3, 900), (4, 10), (7, 20), (10, 0), (11, 800), (12, 4), (18, 6), (19, 700), (13, None))]
    facts = spark.createDataFrame(
        crashes + installs, "source_system string, app_id string, country_code string, report_type string, "
        "period_date date, installs bigint, crash_rate double")
    assert rows_of(analytics.crash_spike_install_impact(facts)) == {
        ("google", "com.a", None, day(11), 0.05, 3, 2, 10.0, 5.0, -0.5)
    }


def test_scorecard_from_stored_gold_keeps_every_fact(spark, small_dir):
    card = pipelines.gold_app_scorecard(spark, small_dir)
    keys = ["store_name", "app_id", "report_month"]
    assert card.select(*keys).distinct().count() == card.count()
    total = card.selectExpr("sum(paid_units)", "sum(installs)", "sum(active_subscribers)", "sum(new_subscribers)").first()
    model = StoreModel(spark, small_dir)
    paid = model.fact_revenue.where("report_type IN ('estimated_sales', 'sales')").selectExpr("sum(units)").first()
    installs = model.fact_app_performance.selectExpr("sum(installs)").first()
    subscribers = model.fact_subscriptions.selectExpr("sum(active_subscribers)", "sum(new_subscribers)").first()
    assert tuple(total) == (*paid, *installs, *subscribers)


def test_clashing_surrogate_keys_fail(spark):
    apps = spark.createDataFrame([(1, "google", "a"), (1, "google", "b")], "app_key bigint, source_system string, app_id string")
    with pytest.raises(gold.KeyClash):
        gold.require_unique_keys(apps, "dim_app")
    gold.require_unique_keys(apps.where("app_id = 'a'"), "dim_app")
