"""Reading delivered report CSV files from a raw lake.

A delivery month of a feed lives at
``{root}/raw/{domain}/{source_system}/{report_type}/report_month={month}/``
as one or more CSV files with a header line. Every column is read as text.
Values may hold commas, quotes (doubled) and line breaks inside quotes, so a
file is read by one task; stores deliver files that a task can hold.

``read_files`` reads any number of files of a feed. Files are grouped by their
header line and every variant is one scan, in which columns are named by the
header. Lines with more or fewer fields than their file's header are set apart
instead of shifting or losing values.

``read_delivery`` runs the two checks every load needs before anything is
replaced: all required headers present (exact, case-sensitive; extras and
order do not matter) and at least one row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from storelens.functions.headers import BOM, column_name, header_names
from storelens.operators.feeds import FEEDS, Feed

#: Values are kept exactly as delivered: no trimming, and only the empty field reads as NULL.
CSV_OPTIONS = {
    "header": True, "multiLine": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}
BROKEN_LINE = "_broken_line"


class RejectedDelivery(ValueError):
    """A delivery that must not replace what is stored."""


class MissingColumns(RejectedDelivery):
    """Headers of the feed have no column; ``missing`` lists them in the feed's order."""

    def __init__(self, feed: Feed, columns: list[str]):
        self.missing = [h for h in feed.headers if h not in columns]
        super().__init__(f"{feed.name}: no column for {', '.join(self.missing)}")


class EmptyDelivery(RejectedDelivery):
    """There is a header but no row."""


def accept_delivery(rows: DataFrame, feed: Feed) -> None:
    """Raise RejectedDelivery unless the rows have every header of the feed and there is at least one row."""
    if not set(feed.headers).issubset(rows.columns):
        raise MissingColumns(feed, rows.columns)
    if rows.isEmpty():
        raise EmptyDelivery(f"{feed.name}: the delivery holds a header but no rows")


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All CSV files under ``path`` as text columns named by the first file's header."""
    headers = spark.read.options(header=True, inferSchema=False, escape='"').csv(path).columns
    schema = StructType([StructField(h, StringType()) for h in headers])
    df = spark.read.schema(schema).options(enforceSchema=False, **CSV_OPTIONS).csv(path)
    return df.toDF(*[h[1:] if h.startswith(BOM) else h for h in headers])


def read_delivery(spark: SparkSession, raw_root: str, feed: Feed | str, report_month: str) -> DataFrame:
    """Checked raw rows of one delivery month, with snake-case column names and the delivery month."""
    f = FEEDS[feed] if isinstance(feed, str) else feed
    df = read_csv_text(spark, f.raw_path(raw_root, report_month))
    accept_delivery(df, f)
    renamed = df.select(*[F.col(f"`{h}`").alias(column_name(h)) for h in df.columns if h in f.headers])
    return renamed.withColumn("delivery_month", F.lit(report_month))


def read_deliveries(spark: SparkSession, raw_root: str, feed: Feed | str, report_months: list[str]) -> DataFrame:
    """Checked raw rows of several delivery months of one feed, with snake-case column names and the delivery month.

    All months take one scan for each header variant, so files may order their columns differently. Raises if a file
    lacks a required header or a month has no rows. Broken lines are left out; ``read_files`` lists them.
    """
    f = FEEDS[feed] if isinstance(feed, str) else feed
    heads = first_lines(spark, [f.raw_path(raw_root, m) for m in report_months]).withColumn("names", header_names("header_line")).collect() if report_months else []
    for head in heads:
        if not set(f.headers).issubset(head.names):
            raise MissingColumns(f, head.names)
    lines = read_files(spark, f, [(unquote(h.file_uri), h.header_line) for h in heads])
    month = F.regexp_extract("file_uri", "report_month=([^/]+)/", 1).alias("delivery_month")
    rows = lines.where(F.col("reason").isNull()).select(*f.raw_columns, month)
    # A column's maximum is asked for too, as Spark can't look for broken lines alone.
    found = {r.delivery_month for r in rows.groupBy("delivery_month").agg(F.max(f.raw_columns[0])).collect()}
    for missing in sorted(set(report_months) - found):
        raise EmptyDelivery(f"{f.name}: the delivery of {missing} holds no rows")
    return rows


def first_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(file_uri, header_line) of every file that isn't empty."""
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_uri"), "value", F.monotonically_increasing_id().alias("place"),
        F.col("_metadata.file_block_start").alias("block"),
    )
    return lines.where("block = 0").groupBy("file_uri").agg(F.min_by("value", "place").alias("header_line"))


def _fields(line: Column) -> Column:
    """Number of fields in a line: commas outside quotes, and one."""
    return F.length(F.regexp_replace(F.regexp_replace(line, '"[^"]*"', ""), "[^,]", "")) + 1


def read_files(spark: SparkSession, feed: Feed, files: Iterable[tuple[str, str]]) -> DataFrame:
    """All lines of a feed's files, given as (path, header line).

    Columns: ``file_uri``, the feed's snake-case columns (NULL where a file lacks the header), ``reason`` and ``line``.
    The last two are NULL except for broken lines, whose reason is ``too few fields`` or ``too many fields``. Save the
    result before picking out broken lines, which Spark can't do while it reads.
    """
    variants: dict[str, list[str]] = defaultdict(list)
    for path, header_line in files:
        variants[header_line].append(path)
    named = spark.createDataFrame([(v,) for v in variants], "header_line string").select("header_line", header_names("header_line").alias("names"))
    parts = []
    for variant in named.collect():
        columns = [f"c{i}" for i in range(len(variant.names))]
        schema = StructType([StructField(c, StringType()) for c in [*columns, BROKEN_LINE]])
        lines = spark.read.schema(schema).options(columnNameOfCorruptRecord=BROKEN_LINE, **CSV_OPTIONS).csv(variants[variant.header_line])
        uri, line = F.col("_metadata.file_path").alias("file_uri"), F.col(BROKEN_LINE)
        place = {name: column for name, column in reversed(list(zip(variant.names, columns, strict=True)))}
        values = [(F.col(place[h]) if h in place else F.lit(None).cast("string")).alias(column_name(h)) for h in feed.headers]
        reason = F.when(line.isNotNull(), F.when(_fields(line) < len(columns), "too few fields").otherwise("too many fields"))
        parts.append(lines.select(uri, *values, reason.alias("reason"), line.alias("line")))
    if not variants:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in ("file_uri", *feed.raw_columns, "reason", "line")))
    return reduce(DataFrame.unionByName, parts)
