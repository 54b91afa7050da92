"""Every model query with check SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest
from rowcompare import compare

from storelens.plans import model_queries as mq

CASES = {
    **{f"normalize_{feed}": (getattr(mq, f"normalize_{feed}"), sql) for feed, sql in mq.NORMALIZED_FEED_SQL.items()},
    "revenue_union": (mq.revenue_union, mq.REVENUE_UNION_SQL),
    "app_performance_union": (mq.app_performance_union, mq.APP_PERFORMANCE_UNION_SQL),
    "subscriptions_union": (mq.subscriptions_union, mq.SUBSCRIPTIONS_UNION_SQL),
    "dim_source_system": (mq.dim_source_system, mq.DIM_SOURCE_SYSTEM_SQL),
    "dim_report_type": (mq.dim_report_type, mq.DIM_REPORT_TYPE_SQL),
    "dim_country": (mq.dim_country, mq.DIM_COUNTRY_SQL),
    "dim_app": (mq.dim_app, mq.DIM_APP_SQL),
    "dim_product": (mq.dim_product, mq.DIM_PRODUCT_SQL),
    "dim_date": (mq.dim_date, mq.DIM_DATE_SQL),
    "fact_revenue": (mq.fact_revenue, mq.FACT_REVENUE_SQL),
    "fact_app_performance": (mq.fact_app_performance, mq.FACT_APP_PERFORMANCE_SQL),
    "fact_subscriptions": (mq.fact_subscriptions, mq.FACT_SUBSCRIPTIONS_SQL),
    "star_query": (mq.star_query, mq.STAR_QUERY_SQL),
    "kpi_revenue": (mq.kpi_revenue, mq.KPI_REVENUE_SQL),
    "kpi_app_performance": (mq.kpi_app_performance, mq.KPI_APP_PERFORMANCE_SQL),
    "kpi_subscriptions": (mq.kpi_subscriptions, mq.KPI_SUBSCRIPTIONS_SQL),
    "app_alias_closure": (mq.app_alias_closure, mq.APP_ALIAS_CLOSURE_SQL),
    "conform_with_aliases": (mq.conform_with_aliases, mq.CONFORM_WITH_ALIASES_SQL),
    "cross_store_app_summary": (mq.cross_store_app_summary, mq.CROSS_STORE_APP_SUMMARY_SQL),
    "cross_store_subscriptions": (mq.cross_store_subscriptions, mq.CROSS_STORE_SUBSCRIPTIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_query_matches_check_sql(spark, request, folder, name):
    tables_dir = request.getfixturevalue(folder)
    query, sql = CASES[name]
    ok, message = compare(query(spark, tables_dir), tables_dir, sql)
    assert ok, message
