"""Reports on single Google orders, over the report tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import order_matching, order_sketches
from storelens.operators.deliveries import Deliveries
from storelens.session import fresh_work_dir
from storelens.sources.tables import ReportTables


def match_orders_to_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Google orders paired with the charges that paid them, up to three days apart, and what stays unpaired."""
    deliveries = Deliveries(ReportTables(spark, tables_dir), ["google_estimated_sales", "google_earnings"])
    return order_matching.match_orders_to_payouts(deliveries.current_rows("google_estimated_sales"), deliveries.current_rows("google_earnings"))


def distinct_orders_any_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of each app and month, then estimate distinct orders of all spans from the summaries."""
    path = f"{fresh_work_dir(spark, 'order-sketches')}/monthly"
    rows = Deliveries(ReportTables(spark, tables_dir), ["google_estimated_sales"]).current_rows("google_estimated_sales")
    order_sketches.store_sketches(order_sketches.monthly_order_sketches(rows), path)
    return order_sketches.distinct_orders_by_span(order_sketches.read_sketches(spark, path))
