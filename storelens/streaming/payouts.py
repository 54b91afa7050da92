"""Running Google payout totals that retract restated deliveries.

Each micro-batch of arriving ``report_files`` rows re-evaluates the
google_earnings months it touches. Every loaded delivery of those months is
reduced to its contribution, one row per (app, merchant currency) with line
count and exact payout, and written into a contributions table partitioned
by ``delivery_id`` (dynamic overwrite, so recomputing a delivery replaces it
whole). Delivery outcomes go to a load log. Totals at any time are the
contributions of the current delivery of each month, so a restatement
retracts the earlier delivery's contribution simply by replacing it as
current. The state kept is one small aggregate per delivery, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.functions.parsing import parse_amount, sum_money
from storelens.operators.deliveries import Deliveries
from storelens.operators.feeds import SQL_PARSERS
from storelens.plans.lake import SilverLake
from storelens.plans.pipelines import new_run_id
from storelens.plans.report_queries import REPORT_CTES_SQL
from storelens.session import checkpoint_root, fresh_work_dir
from storelens.sources.tables import ReportTables
from storelens.streaming.ingest import ArrivalLog, report_files_stream

FEED = "google_earnings"
CONTRIBUTION_SCHEMA = "app_id string, merchant_currency string, lines bigint, payout decimal(18,4), delivery_id bigint"


def delivery_contributions(deliveries: Deliveries) -> DataFrame:
    """Lines and exact payout per loaded delivery, app and merchant currency."""
    loaded = deliveries.outcomes().where(F.col("status") == "loaded").select("delivery_id")
    files = deliveries.files().select("file_id", "delivery_id").join(loaded, "delivery_id", "left_semi")
    rows = deliveries.scan(FEED).join(files, "file_id")
    return rows.groupBy("delivery_id", F.col("package_name").alias("app_id"), "merchant_currency").agg(
        F.count(F.lit(1)).alias("lines"),
        sum_money(parse_amount("merchant_amount")).alias("payout"),
    )


def payout_totals(state_root: str, spark: SparkSession) -> DataFrame:
    """Totals per app and merchant currency over the current delivery of every month."""
    lake = SilverLake(spark, state_root)
    current = lake.outcomes([FEED]).where("current").select("delivery_id")
    try:
        contributions = spark.read.schema(CONTRIBUTION_SCHEMA).parquet(f"{state_root.rstrip('/')}/contributions")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        contributions = spark.createDataFrame([], CONTRIBUTION_SCHEMA)
    return contributions.join(current, "delivery_id", "left_semi").groupBy("app_id", "merchant_currency").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("payout").cast("decimal(18,4)").alias("payout"),
    )


def start_payout_totals(spark: SparkSession, tables_dir: str, source_dir: str, state_root: str,
                        checkpoint_dir: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    tables = ReportTables(spark, tables_dir)
    lake = SilverLake(spark, state_root)
    arrivals = ArrivalLog(spark, f"{state_root.rstrip('/')}/_arrived_files")
    checkpoint_root(spark)

    def update(batch: DataFrame, epoch_id: int) -> None:
        earnings = batch.where(F.col("feed") == FEED)
        if earnings.isEmpty():
            return
        arrivals.append(earnings)
        deliveries = Deliveries(tables, [FEED], arrivals.of_months(earnings))
        deliveries.materialize()  # both the contributions and the log read the outcomes
        (
            delivery_contributions(deliveries).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("delivery_id")
            .parquet(f"{state_root.rstrip('/')}/contributions")
        )
        outcomes = deliveries.outcomes().select(
            "feed", "report_month", "delivery_id", "status", "rows", "first_delivered_at",
            F.col("current").alias("held"),
        )
        lake.append_log(outcomes, new_run_id())

    writer = report_files_stream(spark, source_dir, file_glob, max_files_per_trigger).writeStream.foreachBatch(
        update
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streaming_payout_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the data directory's report_files and return the final payout totals."""
    root = fresh_work_dir(spark, "payouts")
    query = start_payout_totals(
        spark, tables_dir, tables_dir, f"{root}/state", f"{root}/checkpoint", file_glob="report_files.parquet"
    )
    query.awaitTermination()
    return payout_totals(f"{root}/state", spark)


# Check SQL (DuckDB dialect) of the final totals: the same sums over current rows, in one batch.
STREAMING_PAYOUT_TOTALS_SQL = REPORT_CTES_SQL + """
SELECT package_name AS app_id, merchant_currency, count(*) AS lines,
       CAST(sum(CAST(round(CAST(""" + SQL_PARSERS["amount"]("merchant_amount") + """ AS DECIMAL(30,10)), 4) AS DECIMAL(18,4))) AS DECIMAL(18,4)) AS payout
FROM current_raw_google_earnings GROUP BY ALL"""
