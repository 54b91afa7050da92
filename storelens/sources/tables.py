"""Readers for the report tables of a data directory.

A data directory holds one Parquet dataset per table: ``report_files`` (one
row per delivered CSV file), one ``raw_<feed>`` table per feed (the file's
rows as text, tagged with ``file_id``) and ``id_aliases`` (cross-store and
rename links). Reads are lazy; Catalyst prunes columns and pushes filters into
each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storelens.operators.feeds import FEEDS, Feed

REPORT_FILES_SCHEMA = (
    "file_id bigint, delivery_id bigint, feed string, report_month string, file_path string, "
    "header_line string, delivered_at timestamp_ntz"
)
ID_ALIASES_SCHEMA = (
    "alias_id bigint, kind string, source_system string, app_id string, from_id string, "
    "target_source_system string, to_id string"
)

EXCHANGE_RATES_SCHEMA = "rate_id bigint, rate_month string, currency_code string, usd_per_unit double"


def raw_table_schema(feed: Feed) -> str:
    return "file_id bigint, " + ", ".join(f"{c} string" for c in feed.raw_columns)


@dataclass(frozen=True)
class ReportTables:
    """The report tables stored under one directory."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table; with a schema no inference job runs and columns keep fixed types."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def report_files(self) -> DataFrame:
        return self.read("report_files", REPORT_FILES_SCHEMA)

    def feed(self, feed: Feed | str) -> DataFrame:
        """Raw rows of one feed: ``file_id`` then one text column per required header."""
        f = FEEDS[feed] if isinstance(feed, str) else feed
        return self.read(f.table, raw_table_schema(f))

    def id_aliases(self) -> DataFrame:
        return self.read("id_aliases", ID_ALIASES_SCHEMA)

    def exchange_rates(self) -> DataFrame:
        return self.read("exchange_rates", EXCHANGE_RATES_SCHEMA)
