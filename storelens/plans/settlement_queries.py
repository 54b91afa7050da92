"""Reports of what developers are paid, over the report tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import settlement
from storelens.operators.deliveries import Deliveries
from storelens.operators.feeds import DOMAINS
from storelens.sources.tables import ReportTables


def fx_normalized_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue of every app and revenue report in US dollars at each month's rate."""
    tables = ReportTables(spark, tables_dir)
    return settlement.fx_normalized_revenue(Deliveries(tables, DOMAINS["revenue"]), tables.exchange_rates())


def revenue_by_canonical_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue of each app on both stores side by side, per currency paid in."""
    tables = ReportTables(spark, tables_dir)
    return settlement.revenue_by_canonical_app(Deliveries(tables, ["google_earnings", "apple_sales"]), tables.id_aliases())


def apple_finance_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apple's settled monthly units and proceeds attributed to apps by their daily sales."""
    deliveries = Deliveries(ReportTables(spark, tables_dir), ["apple_finance", "apple_sales"])
    return settlement.apple_finance_by_app(deliveries.current_rows("apple_finance"), deliveries.current_rows("apple_sales"))
