"""Delivery checks and raw-to-silver reconciliation.

The two checks every load runs (required headers per file, rows per
delivery) are exposed as reports here, together with a reconciliation of raw
rows against silver rows per feed and delivery month.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.headers import BOM
from storelens.functions.parsing import month_start, month_text
from storelens.operators.deliveries import Deliveries, file_checks, required_headers_by_feed
from storelens.operators.feeds import FEEDS, TYPED_COLUMNS


def check_required_columns(report_files: DataFrame) -> DataFrame:
    """For every delivered file, the required headers its header line lacks."""
    return file_checks(report_files).select("file_id", "feed", "missing", "passed")


def check_not_empty(deliveries: Deliveries) -> DataFrame:
    """For every delivery: its file count, rows in its files and whether it is empty."""
    return deliveries.outcomes().select(
        "delivery_id", "feed", "report_month", "files",
        F.col("rows_found").alias("rows"),
        (F.col("rows_found") == 0).alias("empty"),
    )


def header_drift_report(report_files: DataFrame) -> DataFrame:
    """Delivered files grouped by exact header line per feed, with what is odd about each variant."""
    checked = file_checks(report_files)
    required = F.coalesce(F.try_element_at(required_headers_by_feed(), F.col("feed")), F.array().cast("array<string>"))
    variants = checked.groupBy("feed", "header_line").agg(
        F.count(F.lit(1)).alias("files"),
        F.first("names").alias("names"),
        F.first("passed").alias("passed"),
    )
    in_order = F.filter(F.col("names"), lambda n: F.array_contains(required, n))
    extras = F.array_sort(F.array_distinct(F.filter(F.col("names"), lambda n: ~F.array_contains(required, n))))
    return variants.select(
        "feed", "header_line", "files",
        F.col("header_line").startswith(BOM).alias("has_bom"),
        "passed",
        (F.col("passed") & (in_order != required)).alias("reordered"),
        extras.alias("extras"),
    )


#: Silver columns converted from text.
CONVERTED = (
    "transaction_date", "metric_date", "units", "gross_amount", "net_amount", "installs", "crash_rate", "anr_rate",
    "active_subscribers", "new_subscribers", "revenue", "developer_proceeds",
)


def _values(columns: list[str]) -> Column:
    """How many of the columns' values aren't NULL."""
    return reduce(lambda a, b: a + b, [F.count(c) for c in columns])


def _feed_validation(deliveries: Deliveries, feed_name: str, stored: DataFrame) -> DataFrame:
    feed, typed = FEEDS[feed_name], TYPED_COLUMNS[feed_name]
    converted = [c for c in CONVERTED if c in feed.silver_columns and (c != "units" or "count" in typed.values())]
    date_col = next((c for c in converted if c.endswith("_date")), None)
    date = F.col(date_col) if date_col else F.lit(None).cast("date")
    raw_side = deliveries.current_rows(feed_name).groupBy("delivery_month").agg(
        F.count(F.lit(1)).alias("raw_rows"), _values(list(typed)).alias("raw_values"),
    )
    silver_side = stored.groupBy("delivery_month").agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(F.col("app_id").isNull()).alias("null_app_rows"),
        F.count_if(F.col("country_code").isNull()).alias("null_country_rows"),
        (F.count_if(date.isNull()) if date_col else F.lit(0)).alias("null_date_rows"),
        _values(converted).alias("silver_values"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
    )
    joined = raw_side.join(silver_side, "delivery_month", "full")

    def number(column: Column | str) -> Column:
        return F.coalesce(column, F.lit(0)).cast("bigint")

    return joined.select(
        F.lit(feed_name).alias("feed"), F.col("delivery_month").alias("report_month"),
        *[number(c).alias(c) for c in ("raw_rows", "silver_rows", "null_app_rows", "null_country_rows", "null_date_rows")],
        (number("raw_values") - number("silver_values")).alias("failed_casts"), "first_date", "last_date",
    )


def silver_validation(deliveries: Deliveries, stored_silver: dict[str, DataFrame]) -> DataFrame:
    """Raw rows of the current deliveries against silver read back from storage, per feed and delivery month.

    ``stored_silver`` holds each feed's silver with its ``delivery_month``. Everything but ``raw_rows`` is measured on it.
    ``failed_casts`` is the number of raw values that have no silver value. A month that only one side holds has 0
    rows on the other.
    """
    return reduce(DataFrame.unionByName, [_feed_validation(deliveries, f, stored_silver[f]) for f in deliveries.feeds])


def delivery_completeness(deliveries: Deliveries) -> DataFrame:
    """Feed months of the reporting span that silver cannot hold: nothing delivered, or every delivery failed.

    The span runs from the earliest to the latest delivery month of any feed
    (``yyyy-MM`` and ``yyyyMM`` read alike). The calendar is generated per
    feed from that span, so its size is feeds times months, never data-sized.
    """
    outcomes = deliveries.outcomes().withColumn("month", month_start("report_month"))
    per_month = outcomes.groupBy("feed", "month").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("status") == "loaded").alias("loaded"),
    )
    span = outcomes.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = span.select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    ).select(F.explode(F.array(*[F.lit(f) for f in deliveries.feeds])).alias("feed"), "month")
    joined = calendar.join(per_month, ["feed", "month"], "left")
    gaps = joined.where(F.coalesce(F.col("loaded"), F.lit(0)) == 0)
    return gaps.select(
        "feed",
        month_text("month").alias("report_month"),
        F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint").alias("deliveries"),
        F.when(F.col("deliveries").isNull(), F.lit("missing")).otherwise(F.lit("failed")).alias("status"),
    )
