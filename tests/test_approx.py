"""Approximate aggregates stay within their stated error against exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from storelens.operators.deliveries import Deliveries
from storelens.plans import model_queries, report_queries
from storelens.sources.tables import ReportTables


def test_approx_distinct_orders_error(spark, odd_dir):
    approx = {(r.app_id, r.report_month): r.approx_orders
              for r in report_queries.approx_distinct_orders(spark, odd_dir).collect()}
    exact = {(r.app_id, r.report_month): r.orders for r in report_queries.distinct_orders(spark, odd_dir).collect()}
    assert set(approx) == set(exact)
    for key, true in exact.items():
        if true >= 100:
            assert abs(approx[key] - true) <= 0.05 * true, key
        else:
            assert abs(approx[key] - true) <= 5, key


def test_approx_quantiles_rank_error(spark, odd_dir):
    facts = model_queries.fact_app_performance(spark, odd_dir).where(
        (F.col("report_type") == "crashes") & F.col("crash_rate").isNotNull()
    )
    rates: dict = {}
    for r in facts.select("source_system", "app_id", "crash_rate").collect():
        rates.setdefault((r.source_system, r.app_id), []).append(r.crash_rate)
    got = report_queries.approx_crash_rate_quantiles(spark, odd_dir).collect()
    assert {(r.source_system, r.app_id) for r in got} == set(rates)
    for r in got:
        values = sorted(rates[(r.source_system, r.app_id)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1, (r.app_id, q)


def test_approx_top_products_bounds(spark, odd_dir):
    current = Deliveries(ReportTables(spark, odd_dir), ["google_estimated_sales"]).current_rows("google_estimated_sales")
    exact = {(r.package_name, r.product_title): r["count"]
             for r in current.groupBy("package_name", "product_title").count().collect()}
    total = sum(exact.values())
    got = {(r.app_id, r.product_id): r.approx_lines for r in report_queries.approx_top_products(spark, odd_dir).collect()}
    for key, true in exact.items():
        if true > 0.01 * total:
            assert key in got, key
        if true < 0.005 * total:
            assert key not in got, key
    for key, estimate in got.items():
        assert exact[key] <= estimate <= exact[key] + 0.005 * total, key
