"""Physical plans stay in the JVM, broadcast the small side, and prune what they read."""

from __future__ import annotations

import re

import pytest

from storelens.operators.deliveries import Deliveries
from storelens.plans import model_queries, report_queries
from storelens.sources.tables import ReportTables
from storelens.streaming.payouts import delivery_contributions


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = (
    model_queries.normalize_google_estimated_sales, model_queries.fact_revenue, model_queries.star_query,
    model_queries.kpi_app_performance, model_queries.conform_with_aliases, report_queries.installs_rolling_7d,
    report_queries.sales_earnings_reconciliation, report_queries.unparseable_values_audit,
    report_queries.worst_crash_days, report_queries.restatement_diff,
)


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_plans(spark, small_dir, query):
    plan = plan_of(query(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_feed_scan_joins_broadcast_file_list_and_prunes_columns(spark, small_dir):
    plan = plan_of(model_queries.fact_revenue(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    sales = [s for s in scans if "order_charged_date" in s]
    assert sales, scans
    assert all("order_number" not in s and "product_type" not in s for s in sales)


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    plan = plan_of(report_queries.worst_crash_days(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_a_normaliser_reads_its_own_feed_only(spark, small_dir):
    from storelens.operators.feeds import FEEDS
    from storelens.plans import model_queries

    for feed in FEEDS:
        files = getattr(model_queries, f"normalize_{feed}")(spark, small_dir).inputFiles()
        assert {f.rsplit("/", 1)[-1].split(".")[0] for f in files if "/raw_" in f} == {f"raw_{feed}"}


def test_payout_contributions_scan_only_known_files(spark, small_dir):
    tables = ReportTables(spark, small_dir)
    known = tables.report_files().where("feed = 'google_earnings'").orderBy("file_id").limit(2)
    deliveries = Deliveries(tables, ["google_earnings"], known)
    deliveries.materialize()
    plan = plan_of(delivery_contributions(deliveries))
    assert "GreaterThanOrEqual(file_id," in plan and "LessThanOrEqual(file_id," in plan
