"""Distinct Google orders of any span of months, from one small stored summary for each app and month.

Distinct counts of months can't be added up, as renewals bring an order back.
Sketches can be merged: a span's orders are those of its months' sketches
together. A month's orders are read once, when its summary is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.parsing import month_text, timestamp_prefix_date

SKETCHES_SCHEMA = "app_id string, orders binary, report_month string"
#: 2 to this power registers: a standard error of about 0.8 %, and at most 8 KB for each app and month.
LOG_REGISTERS = 14


def monthly_order_sketches(estimated_sales_rows: DataFrame) -> DataFrame:
    """One sketch of distinct orders for each app and charge month.

    A renewal (an order number that ends in ``..`` and digits) counts as its first
    order. Lines without an order number or a readable charge date are left out.
    """
    order = F.regexp_replace("order_number", r"\.\.[0-9]+\z", "")
    rows = estimated_sales_rows.select(F.col("package_name").alias("app_id"), order.alias("order"), month_text(timestamp_prefix_date("order_charged_date")).alias("report_month"))
    known = rows.where(F.col("order").isNotNull() & F.col("report_month").isNotNull())
    return known.groupBy("app_id", "report_month").agg(F.hll_sketch_agg(F.xxhash64("order"), LOG_REGISTERS).alias("orders"))


def store_sketches(sketches: DataFrame, path: str) -> None:
    """Store the sketches by month; months that are stored already are replaced, others stay."""
    by_month = sketches.select("app_id", "orders", "report_month")
    by_month.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_month").parquet(path)


def read_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SKETCHES_SCHEMA).parquet(path)


def distinct_orders_by_span(sketches: DataFrame) -> DataFrame:
    """Distinct orders from each month of an app to each later one (or the same), estimated from its sketches.

    Each sketch is merged once for every first month: the spans that start in a
    month are running totals.
    """
    starts = sketches.select(F.col("app_id").alias("start_app"), F.col("report_month").alias("first_month"))
    later = F.col("app_id").eqNullSafe(F.col("start_app")) & (F.col("report_month") >= F.col("first_month"))
    so_far = Window.partitionBy("app_id", "first_month").orderBy("report_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = sketches.join(starts, later).withColumn("merged", F.hll_union_agg("orders").over(so_far))
    return merged.select("app_id", "first_month", F.col("report_month").alias("last_month"), F.hll_sketch_estimate("merged").cast("double").alias("approx_orders"))
