"""Watching arrivals: feed months whose first delivery came late.

A streaming aggregation over arriving ``report_files`` rows keeps, per feed
and report month, the first and last arrival and the set of delivery ids
(a handful per month, so the state stays tiny). Each trigger writes the
complete aggregate (one row per feed month) to a result table; the stream
checkpoint holds the aggregation state, so a restarted watch continues from
where it stopped. Lateness is derived when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.parsing import month_start
from storelens.session import fresh_work_dir
from storelens.streaming.ingest import report_files_stream

ARRIVALS_SCHEMA = (
    "feed string, report_month string, first_delivered_at timestamp_ntz, "
    "last_delivered_at timestamp_ntz, delivery_ids array<bigint>"
)


def start_delivery_watch(spark: SparkSession, source_dir: str, result_path: str, checkpoint_dir: str,
                         file_glob: str | None = None, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    arrivals = report_files_stream(spark, source_dir, file_glob, max_files_per_trigger).groupBy(
        "feed", "report_month"
    ).agg(
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.collect_set("delivery_id").alias("delivery_ids"),
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = arrivals.writeStream.outputMode("complete").foreachBatch(publish).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def lateness(arrivals: DataFrame, allowed_hours: float = 96.0) -> DataFrame:
    """Hours from the end of each report month to its first arrival, and whether that exceeds the allowance."""
    month_end = F.add_months(month_start("report_month"), 1).cast("timestamp_ntz")
    hours = F.expr("timestampdiff(MICROSECOND, month_end, first_delivered_at)") / F.lit(3.6e9)
    return arrivals.withColumn("month_end", month_end).select(
        "feed", "report_month", "first_delivered_at", "last_delivered_at",
        F.size("delivery_ids").cast("bigint").alias("deliveries"),
        hours.alias("hours_late"),
        (hours > allowed_hours).alias("late"),
    )


def read_watch(spark: SparkSession, result_path: str) -> DataFrame:
    return lateness(spark.read.schema(ARRIVALS_SCHEMA).parquet(result_path))


def late_delivery_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the data directory's report_files through the watch; lateness per feed month."""
    root = fresh_work_dir(spark, "watch")
    query = start_delivery_watch(
        spark, tables_dir, f"{root}/arrivals", f"{root}/checkpoint", file_glob="report_files.parquet"
    )
    query.awaitTermination()
    return read_watch(spark, f"{root}/arrivals")


# Check SQL (DuckDB dialect) of the final watch result, from report_files in one batch.
LATE_DELIVERY_WATCH_SQL = """
SELECT feed, report_month, first_delivered_at, last_delivered_at, deliveries,
       date_diff('microsecond', CAST(month_end AS TIMESTAMP), first_delivered_at) / 3.6e9 AS hours_late,
       date_diff('microsecond', CAST(month_end AS TIMESTAMP), first_delivered_at) / 3.6e9 > 96 AS late
FROM (SELECT feed, report_month, min(delivered_at) AS first_delivered_at, max(delivered_at) AS last_delivered_at,
             count(DISTINCT delivery_id) AS deliveries,
             make_date(CAST(substr(replace(report_month, '-', ''), 1, 4) AS INTEGER),
                       CAST(substr(replace(report_month, '-', ''), 5, 2) AS INTEGER), 1) + INTERVAL 1 MONTH AS month_end
      FROM report_files GROUP BY feed, report_month)"""
