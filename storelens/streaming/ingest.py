"""Streaming ingestion: load each newly arrived delivery into silver once.

``report_files`` rows are the arrival events: a file-source stream reads new
Parquet files of them as they land (in the order they land), and each
micro-batch is handed to ``foreachBatch``:

1. the batch's file rows are appended to an arrivals table in the lake;
2. every feed month the batch touches is re-evaluated from all files of that
   month that have arrived so far, with the same checks and the same loader
   (``plans.pipelines.load_feeds``) as the batch jobs, so a restating
   delivery replaces its month in silver and a failing one changes nothing.

Progress is durable twice over: the stream checkpoint records which source
files were consumed (a restarted query never re-reads them), and the lake's
load log records what silver holds (a micro-batch retried after a crash finds
its months already current and writes nothing again). Both live on shared
storage, so a lost driver or executor resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from storelens.operators.feeds import FEEDS
from storelens.plans.lake import SilverLake
from storelens.plans.pipelines import load_feeds
from storelens.session import fresh_work_dir
from storelens.sources.tables import REPORT_FILES_SCHEMA, ReportTables


def report_files_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of ``report_files`` rows from Parquet files landing in ``source_dir``.

    ``file_glob`` keeps to entries of the folder with such names: files, or folders of files as Spark writes them.
    """
    reader = spark.readStream.schema(REPORT_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # In braces even a plain name is a pattern, which may stand for a file; a plain path has to be a folder.
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{file_glob}}}" if file_glob else source_dir)


class ArrivalLog:
    """Report files seen so far, kept next to the data they load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, batch: DataFrame) -> None:
        batch.select(*[c.split(" ")[0] for c in REPORT_FILES_SCHEMA.split(", ")]).write.mode("append").parquet(self.path)

    def files(self) -> DataFrame:
        """Every arrived file once (a retried micro-batch may have appended it twice)."""
        return self.spark.read.schema(REPORT_FILES_SCHEMA).parquet(self.path).dropDuplicates(["file_id"])

    def of_months(self, batch: DataFrame) -> DataFrame:
        """Arrived files of the feed months a batch touches."""
        touched = batch.select("feed", "report_month").distinct()
        return self.files().join(touched, ["feed", "report_month"], "left_semi")


def start_ingestion(spark: SparkSession, tables_dir: str, source_dir: str, lake_root: str,
                    checkpoint_dir: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the ingestion stream; with ``available_now`` it stops once the arrived files are loaded."""
    tables = ReportTables(spark, tables_dir)
    lake = SilverLake(spark, lake_root)
    arrivals = ArrivalLog(spark, f"{lake_root.rstrip('/')}/_arrived_files")

    def load_batch(batch: DataFrame, epoch_id: int) -> None:
        feeds = [r.feed for r in batch.select("feed").distinct().collect() if r.feed in FEEDS]
        if not feeds:
            return
        arrivals.append(batch)
        load_feeds(tables, lake, feeds, known_files=arrivals.of_months(batch))

    writer = report_files_stream(spark, source_dir, file_glob, max_files_per_trigger).writeStream.foreachBatch(
        load_batch
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_new_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the data directory's report_files through ingestion into a fresh lake; outcomes per delivery."""
    root = fresh_work_dir(spark, "ingest")
    query = start_ingestion(
        spark, tables_dir, tables_dir, f"{root}/lake", f"{root}/checkpoint", file_glob="report_files.parquet"
    )
    query.awaitTermination()
    return SilverLake(spark, f"{root}/lake").outcomes()
