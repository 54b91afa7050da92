"""Silver storage with month-safe replacement, and the load log.

Layout under a lake root (any Hadoop-compatible URI)::

    silver/{domain}/{source_system}/{report_type}/
        source_system=S/delivery_month=M/year=Y/month=m/part-*.parquet     (daily feeds)
        source_system=S/delivery_month=M/report_month=R/part-*.parquet     (monthly feeds)
    _load_log/part-*.parquet

Silver is partitioned by store and the row's own year and month (daily
feeds) or report month (monthly feeds), as the reports are queried. A
delivery for month M may carry rows dated in other months, and a
restatement may drop some of them, so replacing "the data of M" cannot be a
plain partition overwrite by row date. The extra ``delivery_month``
bookkeeping level sits above the date levels: replacing a delivery month
is one static overwrite of the subtree ``source_system=S/delivery_month=M``,
which removes every row the previous delivery of M wrote, whatever its date,
and never touches another month. Readers never see the bookkeeping column.

The load log records one row per delivery a run evaluated (status, rows,
arrival, and whether silver holds it after that run). What silver holds for
a feed month is what the latest run touching that month left there. A run
compares the deliveries it knows with that and rewrites only feed months
whose held delivery changes, so reruns do nothing and a job that died before
logging simply redoes its months. The first load of a feed writes all of its
months in one job by overwriting the feed's folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.operators.feeds import FEEDS, Feed, normalize

LOG_SCHEMA = (
    "feed string, report_month string, delivery_id bigint, status string, rows bigint, "
    "first_delivered_at timestamp_ntz, held boolean, run_id string, logged_at timestamp, files bigint"
)
OUTCOME_COLUMNS = ("feed", "report_month", "delivery_id", "status", "rows", "current")


def stored_schema(feed: Feed) -> StructType:
    """Silver columns plus the partition columns as stored (store, delivery month, date or month levels)."""
    base = StructType.fromDDL(feed.schema)
    fields = [f for f in base.fields if f.name not in feed.partition_columns]
    by_name = {f.name: f for f in base.fields}
    ordered = fields + [by_name["source_system"]]
    ordered.append(StructType.fromDDL("delivery_month string").fields[0])
    ordered += [by_name[c] for c in feed.partition_columns if c != "source_system"]
    return StructType(ordered)


@dataclass(frozen=True)
class SilverLake:
    """Silver datasets and the load log under one lake root."""

    spark: SparkSession
    root: str

    def feed_path(self, feed: Feed | str) -> str:
        f = FEEDS[feed] if isinstance(feed, str) else feed
        return f"{self.root.rstrip('/')}/silver/{f.domain}/{f.source_system}/{f.report_type}"

    @property
    def log_path(self) -> str:
        return f"{self.root.rstrip('/')}/_load_log"

    # Reading.

    def read_with_delivery_month(self, feed: Feed | str) -> DataFrame:
        """Stored silver of a feed, with the delivery_month bookkeeping column."""
        f = FEEDS[feed] if isinstance(feed, str) else feed
        schema = stored_schema(f)
        path = self.feed_path(f)
        try:
            return self.spark.read.schema(schema).option("basePath", path).parquet(path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)

    def read(self, feed: Feed | str, months: tuple[str, str] | None = None) -> DataFrame:
        """Stored silver of a feed in silver column order, optionally for a range of months.

        ``months`` is an inclusive ``("yyyyMM", "yyyyMM")`` range; for daily
        feeds it becomes a filter on the year and month partition columns, so
        only those folders are listed and read. Rows with an unknown date are
        outside every range.
        """
        f = FEEDS[feed] if isinstance(feed, str) else feed
        df = self.read_with_delivery_month(f)
        if months is not None:
            lo, hi = (int(m.replace("-", "")) for m in months)
            if f.monthly:
                key = F.regexp_replace(F.col("report_month"), "-", "").try_cast("int")
            else:
                key = F.col("year") * 100 + F.col("month")
            df = df.where(key.between(lo, hi))
        return df.select(*f.silver_columns)

    def read_log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def outcomes(self, feeds=None) -> DataFrame:
        """Latest logged outcome of every delivery, with whether silver holds it now.

        Run ids sort in run order, so a delivery's latest entry gives its
        status, and a month's holder is the delivery the latest run touching
        that month marked as held.
        """
        log = self.read_log()
        if feeds is not None:
            log = log.where(F.col("feed").isin(list(feeds)))
        latest = Window.partitionBy("delivery_id").orderBy(F.col("run_id").desc())
        last = log.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r")
        last_run = F.max("run_id").over(Window.partitionBy("feed", "report_month"))
        holders = (
            log.withColumn("_last_run", last_run)
            .where((F.col("run_id") == F.col("_last_run")) & F.coalesce(F.col("held"), F.lit(False)))
            .select("delivery_id", F.lit(True).alias("_held"))
            .distinct()
        )
        return (
            last.join(holders, "delivery_id", "left")
            .withColumn("current", F.coalesce(F.col("_held"), F.lit(False)))
            .select(*OUTCOME_COLUMNS)
        )

    def held_entries(self, feeds=None) -> DataFrame:
        """Latest log entry (all logged columns) of every delivery silver holds now."""
        log = self.read_log()
        if feeds is not None:
            log = log.where(F.col("feed").isin(list(feeds)))
        latest = Window.partitionBy("delivery_id").orderBy(F.col("run_id").desc())
        last = log.withColumn("_r", F.row_number().over(latest)).where("_r = 1").drop("_r")
        held = self.outcomes(feeds).where("current").select("delivery_id")
        return last.join(held, "delivery_id", "left_semi")

    def counted_deliveries(self, feeds) -> DataFrame:
        """delivery_id, files and rows of every delivery as last logged, for loads that count only what is new."""
        log = self.read_log().where(F.col("feed").isin(list(feeds)) & F.col("files").isNotNull())
        return log.groupBy("delivery_id").agg(
            F.max_by("files", "run_id").alias("files"), F.max_by("rows", "run_id").alias("rows"))

    # Writing.

    def write_delivery_months(self, feed: Feed | str, rows: DataFrame, months: list[str],
                              first_load: bool, rebalance: bool = False) -> None:
        """Store normalised rows (carrying delivery_month) replacing exactly the given delivery months.

        Raw files each belong to one delivery month, so without a shuffle a task
        writes few partitions. ``rebalance`` adds an adaptive rebalance on the
        partition columns first, for inputs whose splits mix many months:
        fewer, larger files at the cost of one shuffle (skewed partitions are
        still split).
        """
        f = FEEDS[feed] if isinstance(feed, str) else feed
        silver = normalize(f, rows, keep=("delivery_month",))
        if rebalance:
            silver = silver.hint("rebalance", "source_system", "delivery_month",
                                 *[c for c in f.partition_columns if c != "source_system"])
        date_parts = [c for c in f.partition_columns if c != "source_system"]
        path = self.feed_path(f)
        if first_load:
            (
                silver.write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy("source_system", "delivery_month", *date_parts)
                .parquet(path)
            )
            return
        for month in months:
            (
                silver.where(F.col("delivery_month") == month)
                .drop("source_system", "delivery_month")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy(*date_parts)
                .parquet(f"{path}/source_system={f.source_system}/delivery_month={month}")
            )

    def append_log(self, entries: DataFrame, run_id: str) -> None:
        """Record a run's evaluated deliveries; ``held`` marks those silver holds after the run."""
        entries.select(
            "feed", "report_month", "delivery_id", "status", "rows", "first_delivered_at",
            F.col("held").cast("boolean").alias("held"),
            F.lit(run_id).alias("run_id"), F.current_timestamp().alias("logged_at"),
            F.col("files") if "files" in entries.columns else F.lit(None).cast("bigint").alias("files"),
        ).write.mode("append").parquet(self.log_path)
