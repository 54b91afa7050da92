"""Load report CSV files into silver as they land in the raw lake, each once.

The raw lake itself is the stream: new files are noticed by their paths. Each
micro-batch

1. notes the arrived paths,
2. parses every noted file that the manifest lists and that isn't landed yet,
   and stores its rows, its header line and its broken lines as Parquet,
3. judges the deliveries that are complete, with all files landed, and loads
   them with the same checks and the same loader as the batch jobs.

``report_files`` is the manifest: it tells which files form a delivery, and
when they arrived. What files hold, header lines included, comes from the lake.
A file that the manifest lists later is landed by the next micro-batch.

Everything a micro-batch stores lies in a folder named after its number, so a
retry after a crash overwrites what the first attempt left, and the load log
keeps months that already hold their delivery from being written again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.operators.feeds import FEEDS, Feed
from storelens.plans.lake import SilverLake
from storelens.plans.pipelines import load_feeds, run_concurrently
from storelens.session import fresh_work_dir
from storelens.sources.csv_reports import first_lines, read_files
from storelens.sources.tables import ReportTables, raw_table_schema

#: A path in the raw lake has so many parts from ``raw`` on.
_PATH_PARTS = 6

#: Most rows in a stored file. Loading sorts each task's rows by folder, and tasks get files by their compressed size,
#: which can be tiny for any number of rows.
ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class LandedReports(ReportTables):
    """Report tables made of landed CSV files; ``root`` is their folder and ``manifest`` lists the delivered files."""

    manifest: DataFrame

    def _landed(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        if not hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(hadoop):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)

    def arrived(self) -> DataFrame:
        """file_path (from ``raw`` on) and full path of every file noticed so far."""
        return self._landed("_arrived", "file_path string, path string").groupBy("file_path").agg(F.min("path").alias("path"))

    def headers(self) -> DataFrame:
        """file_id and header_line of every landed file; an empty file has an empty header line."""
        return self._landed("_headers", "file_id bigint, header_line string").dropDuplicates(["file_id"])

    def broken_lines(self) -> DataFrame:
        """Lines with too few or too many fields, once each: file_id, file_path, reason and line."""
        parts = [self._lines(f).where(F.col("reason").isNotNull()).select("file_id", "reason", "line") for f in FEEDS.values()]
        return reduce(DataFrame.unionByName, parts).join(self.manifest.select("file_id", "file_path"), "file_id").select("file_id", "file_path", "reason", "line")

    def report_files(self) -> DataFrame:
        """Landed files as the manifest lists them, with the header lines that they really have."""
        return self.manifest.drop("header_line").join(self.headers(), "file_id")

    def feed(self, feed: Feed | str) -> DataFrame:
        """Whole lines of a feed's landed files."""
        return self._lines(FEEDS[feed] if isinstance(feed, str) else feed).where(F.col("reason").isNull()).drop("reason", "line")

    def _lines(self, feed: Feed) -> DataFrame:
        return self._landed(feed.table, f"{raw_table_schema(feed)}, reason string, line string")

    def store(self, rows: DataFrame, name: str, batch: int) -> None:
        rows.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(f"{self.root}/{name}/batch-{batch:010d}")

    def land(self, batch: int) -> None:
        """Parse the arrived files that aren't landed yet; only their paths and header lines reach the driver."""
        waiting = (
            self.manifest.where(F.col("feed").isin(list(FEEDS))).select("file_id", "feed", "file_path")
            .join(self.arrived(), "file_path").join(self.headers().select("file_id"), "file_id", "left_anti").collect()
        )
        if not waiting:
            return
        paths = [r.path for r in waiting]
        uris = self.spark.read.format("binaryFile").load(paths).select("path", F.col("_metadata.file_path").alias("file_uri"))
        heads = uris.join(first_lines(self.spark, paths), "file_uri", "left").collect()
        head_of = {r.path: (r.file_uri, r.header_line or "") for r in heads}
        files = self.spark.createDataFrame(
            [(r.file_id, r.feed, *head_of[r.path]) for r in waiting],
            "file_id bigint, feed string, file_uri string, header_line string",
        )

        def parse(name: str) -> None:
            known = F.broadcast(files.where(F.col("feed") == name).select("file_id", "file_uri"))  # a row for each file of this batch
            lines = read_files(self.spark, FEEDS[name], [(r.path, head_of[r.path][1]) for r in waiting if r.feed == name and head_of[r.path][1]])
            self.store(lines.join(known, "file_uri").select("file_id", *FEEDS[name].raw_columns, "reason", "line"), FEEDS[name].table, batch)

        run_concurrently(parse, sorted({r.feed for r in waiting}))
        self.store(files.select("file_id", "header_line"), "_headers", batch)  # last: a file counts as landed from here on


def start_csv_loading(spark: SparkSession, raw_root: str, manifest: DataFrame, lake_root: str, checkpoint_dir: str,
                      max_files_per_trigger: int = 10_000, available_now: bool = True) -> StreamingQuery:
    """Start loading the CSV files under ``raw_root``; with ``available_now`` it stops once those there are loaded.

    ``manifest`` has the columns of ``report_files`` and is read anew by every micro-batch.
    """
    lake = SilverLake(spark, lake_root)
    landed = LandedReports(spark, f"{lake_root.rstrip('/')}/_landed", manifest)
    arrivals = (
        spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d").load(f"{raw_root.rstrip('/')}/raw")
        .select(F.substring_index("path", "/", -_PATH_PARTS).alias("file_path"), "path")  # contents aren't read here
    )

    def load_batch(batch: DataFrame, number: int) -> None:
        landed.store(batch, "_arrived", number)
        landed.land(number)
        # Months are judged anew if one of their files came in this batch or was landed by it.
        files = landed.report_files().join(landed.manifest.groupBy("delivery_id").agg(F.count("*").alias("listed")), "delivery_id")
        whole = files.groupBy("delivery_id", "listed").agg(F.count("*").alias("landed")).where("landed = listed").select("delivery_id")
        held = lake.outcomes().select("delivery_id")
        new = whole.join(held, "delivery_id", "left_anti")
        months = landed.manifest.join(new, "delivery_id", "left_semi").select("feed", "report_month").distinct()
        known = files.drop("listed").join(whole, "delivery_id", "left_semi").join(months, ["feed", "report_month"], "left_semi").checkpoint(eager=True)
        feeds = [r.feed for r in known.select("feed").distinct().collect()]
        if feeds:
            load_feeds(landed, lake, feeds, known_files=known)

    writer = arrivals.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


#: Silver column that sums up a feed's business.
MEASURES = {"revenue": "net_amount", "installs": "installs", "crashes": "crash_rate", "subscriptions": "active_subscribers"}


def held_months(lake: SilverLake) -> DataFrame:
    """What stored silver holds for each feed and delivery month, with an exact total of the feed's main measure."""
    held = lake.outcomes().where("current").select("feed", "report_month", "delivery_id")
    parts = []
    for name, feed in FEEDS.items():
        measure = F.col(MEASURES.get(feed.report_type, MEASURES.get(feed.domain))).try_cast("decimal(38,6)")
        # Counting two kinds of distinct values triples its input, so that is a row for each app and country by then.
        markets = lake.read_with_delivery_month(name).groupBy("delivery_month", "app_id", "country_code").agg(
            F.count("*").alias("lines"), F.sum(measure).cast("decimal(38,6)").alias("total"))
        parts.append(markets.groupBy(F.lit(name).alias("feed"), F.col("delivery_month").alias("report_month")).agg(
            F.sum("lines").alias("silver_rows"), F.count_distinct("app_id").alias("apps"),
            F.count_distinct("country_code").alias("countries"), F.sum("total").cast("decimal(38,6)").alias("measure_total"),
        ))
    return held.join(reduce(DataFrame.unionByName, parts), ["feed", "report_month"]).select("feed", "report_month", "delivery_id", "silver_rows", "apps", "countries", "measure_total")


def file_report(landed: LandedReports, lake: SilverLake) -> DataFrame:
    """For every delivered file, its delivery's status, its whole, short and long lines, and its rows in silver."""
    whole = reduce(DataFrame.unionByName, [landed.feed(f).select("file_id") for f in FEEDS]).groupBy("file_id").agg(F.count("*").alias("whole_lines"))
    broken = landed.broken_lines().groupBy("file_id").agg(
        F.count_if(F.col("reason") == "too few fields").alias("short_lines"), F.count_if(F.col("reason") == "too many fields").alias("long_lines"))
    outcomes = lake.outcomes().select("delivery_id", "status", "current")
    every = landed.report_files().join(outcomes, "delivery_id").join(whole, "file_id", "left").join(broken, "file_id", "left")
    lines = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("whole_lines", "short_lines", "long_lines")}
    return every.withColumns(lines).select(
        "file_id", "feed", "status", *lines, F.when(F.col("current"), F.col("whole_lines")).otherwise(F.lit(0)).cast("bigint").alias("silver_rows"))
