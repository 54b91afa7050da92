"""Deliveries: which delivered files count, and which raw rows are current.

Stores deliver each feed month as one or more CSV files; files that share a
``delivery_id`` form a delivery, and a later delivery of the same feed and
month restates the earlier one. Loading deliveries one by one in order of
arrival gives a simple final state, which is computed here set-wise instead
of by replaying the history:

* a delivery fails ``missing_columns`` when any of its files' header lines
  lacks a required header of the feed (exact, case-sensitive comparison after
  dropping a byte-order mark and unquoting; extras and order do not matter);
* otherwise it fails ``empty`` when its files hold no rows;
* otherwise it is ``loaded``, and the last loaded delivery of a feed month
  (by the earliest arrival of its files) is that month's *current* delivery.

The current raw rows of a feed are its raw rows whose file belongs to a
current delivery. Only the per-file row counts are aggregated from the large
feed tables; that aggregate is combined map-side, so its shuffle is one row
per file. The list of current files is joined back to the feed table by
broadcast when it holds at most ``BROADCAST_MAX_FILES`` files; above that it
is a shuffle join, which adaptive query execution splits when one file is far
larger than the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.headers import header_names, missing_headers, string_array
from storelens.operators.feeds import FEEDS, Feed, normalize
from storelens.session import checkpoint_root
from storelens.sources.tables import ReportTables

# Largest number of delivered files whose current-file list is broadcast.
BROADCAST_MAX_FILES = 2_000_000


def broadcast_if_few_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Broadcast ``df`` (at most one row per delivered file) when ``files`` counts at most BROADCAST_MAX_FILES."""
    if files.limit(BROADCAST_MAX_FILES + 1).count() <= BROADCAST_MAX_FILES:
        return F.broadcast(df)
    return df


def required_headers_by_feed() -> Column:
    """Map literal: feed name -> array of its required headers."""
    pairs: list[Column] = []
    for name, feed in FEEDS.items():
        pairs += [F.lit(name), string_array(feed.headers)]
    return F.create_map(*pairs)


def file_checks(report_files: DataFrame) -> DataFrame:
    """One row per delivered file with its parsed header names and missing required headers."""
    names = header_names("header_line")
    required = F.coalesce(F.try_element_at(required_headers_by_feed(), F.col("feed")), F.array().cast("array<string>"))
    return report_files.select(
        "file_id", "delivery_id", "feed", "report_month", "delivered_at", "header_line",
        names.alias("names"),
        missing_headers(names, required).alias("missing"),
    ).withColumn("passed", F.size("missing") == 0)


def rows_per_file(tables: ReportTables, feeds: Mapping[str, Column]) -> DataFrame:
    """Row count of every file id in the given feed tables that meets its feed's condition (repeated lines counted)."""
    ids = reduce(DataFrame.unionByName, [tables.feed(f).select("file_id").where(only) for f, only in feeds.items()])
    return ids.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_found"))


def _status(headers_ok: Column, rows_found: Column) -> Column:
    return (
        F.when(~headers_ok, F.lit("missing_columns"))
        .when(rows_found == 0, F.lit("empty"))
        .otherwise(F.lit("loaded"))
    )


class Deliveries:
    """Delivery outcomes and current rows over a set of delivered files.

    ``known_files`` restricts the history to some ``report_files`` rows (for
    instance the files that have arrived so far); by default every delivered
    file of the chosen feeds is known. ``counted`` holds deliveries whose rows an
    earlier load counted (delivery_id, files, rows). Unless such a delivery has got
    more files since, its rows aren't read again.
    """

    def __init__(self, tables: ReportTables, feeds: Iterable[str] | None = None,
                 known_files: DataFrame | None = None, counted: DataFrame | None = None):
        self.tables = tables
        self.feeds = tuple(feeds) if feeds is not None else tuple(FEEDS)
        files = known_files if known_files is not None else tables.report_files()
        self._files = files.where(F.col("feed").isin(list(self.feeds)))
        # The id range of the known files (a streamed batch's months) is pushed into
        # the feed scans, so they read only row groups that can hold those files.
        self._only: Column | None = None
        if known_files is not None:
            least, greatest = self._files.agg(F.min("file_id"), F.max("file_id")).first()
            self._only = F.col("file_id").between(least, greatest) if least is not None else F.lit(False)
        self._counted = counted
        self._outcomes: DataFrame | None = None
        self._current_files: DataFrame | None = None
        self._broadcast = False

    def files(self) -> DataFrame:
        """Known files of the chosen feeds with their header check."""
        return file_checks(self._files)

    def _with_row_counts(self) -> DataFrame:
        """Known files with their ``rows_found``, or the ``counted_rows`` of a delivery that was counted before."""
        files, no_count = self.files(), F.lit(None).cast("bigint")
        if self._counted is None:
            everywhere = self._only if self._only is not None else F.lit(True)
            counts = rows_per_file(self.tables, {f: everywhere for f in self.feeds})
            return files.join(counts, "file_id", "left").withColumn("counted_rows", no_count)
        unchanged = (
            files.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("files"))
            .join(self._counted, ["delivery_id", "files"]).select("delivery_id", F.col("rows").alias("counted_rows"))
        )
        files = files.join(unchanged, "delivery_id", "left")
        # One row per feed: the id range of its new files, which lets a scan skip the row groups of older ones.
        spans = files.where(F.col("counted_rows").isNull()).groupBy("feed").agg(
            F.min("file_id").alias("least"), F.max("file_id").alias("greatest")).collect()
        if not spans:
            return files.withColumn("rows_found", no_count)
        counts = rows_per_file(self.tables, {s.feed: F.col("file_id").between(s.least, s.greatest) for s in spans})
        return files.join(counts, "file_id", "left")

    def outcomes(self) -> DataFrame:
        """One row per delivery.

        Columns: delivery_id, feed, report_month, first_delivered_at, files,
        first_file and last_file (its range of file ids), fresh (not counted by an
        earlier load), rows_found (rows in its files whatever the checks say),
        headers_ok, status, rows (rows_found when loaded, else 0) and current.
        """
        if self._outcomes is None:
            grouped = self._with_row_counts().groupBy("delivery_id").agg(
                F.min("feed").alias("feed"),
                F.min("report_month").alias("report_month"),
                F.min("delivered_at").alias("first_delivered_at"),
                F.count(F.lit(1)).alias("files"),
                F.min("file_id").alias("first_file"),
                F.max("file_id").alias("last_file"),
                F.max("counted_rows").isNull().alias("fresh"),
                F.coalesce(F.max("counted_rows"), F.sum("rows_found"), F.lit(0)).cast("bigint").alias("rows_found"),
                (F.min(F.col("passed").cast("int")) == 1).alias("headers_ok"),
            )
            status = _status(F.col("headers_ok"), F.col("rows_found"))
            latest_first = Window.partitionBy("feed", "report_month", "loaded").orderBy(
                F.col("first_delivered_at").desc(), F.col("delivery_id").desc()
            )
            self._outcomes = (
                grouped.withColumn("status", status)
                .withColumn("loaded", F.col("status") == "loaded")
                .withColumn("rows", F.when(F.col("loaded"), F.col("rows_found")).otherwise(F.lit(0)).cast("bigint"))
                .withColumn("current", F.col("loaded") & (F.row_number().over(latest_first) == 1))
                .drop("loaded")
            )
        return self._outcomes

    def materialize(self) -> DataFrame:
        """Compute the outcome table once and keep it (reliable checkpoint); later calls reuse it."""
        checkpoint_root(self.tables.spark)
        self._outcomes = self.outcomes().checkpoint(eager=True)
        return self._outcomes

    def current_files(self) -> DataFrame:
        """file_id, feed, delivery_id and delivery_month of every file of a current delivery.

        The list is materialised once with a reliable checkpoint (it holds one
        row per delivered file, far fewer than rows): every feed scan joins the
        same small table, its exact size decides between a broadcast and a
        shuffle join, and its lineage no longer reaches back into the feed
        tables.
        """
        if self._current_files is None:
            checkpoint_root(self.tables.spark)
            current = self.outcomes().where("current").select(
                "delivery_id", F.col("report_month").alias("delivery_month")
            )
            files = self._files.select("file_id", "feed", "delivery_id").join(current, "delivery_id")
            self._current_files = files.checkpoint(eager=True)
            self._broadcast = self._current_files.count() <= BROADCAST_MAX_FILES
        return self._current_files

    def scan(self, feed: str) -> DataFrame:
        """Raw rows of the feed within the id range of the known files."""
        rows = self.tables.feed(feed)
        return rows if self._only is None else rows.where(self._only)

    def current_rows(self, feed: Feed | str) -> DataFrame:
        """Raw rows of the feed's current deliveries, tagged with delivery_id and delivery_month."""
        name = feed if isinstance(feed, str) else feed.name
        files = self.current_files().select("file_id", "delivery_id", "delivery_month")
        if self._broadcast:
            files = F.broadcast(files)
        return self.scan(name).join(files, "file_id")

    def silver(self, feed: Feed | str, keep: Iterable[str] = ()) -> DataFrame:
        """Silver rows of the feed's current deliveries (the normaliser output)."""
        name = feed if isinstance(feed, str) else feed.name
        return normalize(name, self.current_rows(name), keep=tuple(keep))


# Check SQL (DuckDB dialect) for the same rules, used to test the Spark
# plans. Header lines are split at every comma: the stores quote header
# names but never put commas inside them.
def _required_headers_values() -> str:
    rows = []
    for name, feed in FEEDS.items():
        quoted = ", ".join("'" + h.replace("'", "''") + "'" for h in feed.headers)
        rows.append(f"('{name}', [{quoted}])")
    return ",\n        ".join(rows)


def _file_rows_union() -> str:
    return "\n        UNION ALL ".join(
        f"SELECT file_id, count(*) AS n FROM {feed.table} GROUP BY file_id" for feed in FEEDS.values()
    )


CURRENT_FILES_CTES_SQL = f"""
    required_headers AS (
        SELECT * FROM (VALUES
        {_required_headers_values()}
        ) AS t(feed, headers)
    ),
    file_checks AS (
        SELECT f.file_id, f.delivery_id, f.feed, f.report_month, f.delivered_at, f.header_line,
               list_transform(string_split(regexp_replace(f.header_line, '^' || chr(65279), ''), ','),
                              lambda p: regexp_replace(p, '^"(.*)"$', '\\1')) AS names
        FROM report_files f
    ),
    file_status AS (
        SELECT c.*, list_filter(r.headers, lambda h: NOT list_contains(c.names, h)) AS missing,
               len(list_filter(r.headers, lambda h: NOT list_contains(c.names, h))) = 0 AS passed
        FROM file_checks c JOIN required_headers r USING (feed)
    ),
    file_rows AS (
        {_file_rows_union()}
    ),
    delivery_totals AS (
        SELECT delivery_id, min(feed) AS feed, min(report_month) AS report_month,
               min(delivered_at) AS first_delivered_at, count(*) AS files,
               coalesce(sum(n), 0) AS rows_found, bool_and(passed) AS headers_ok
        FROM file_status LEFT JOIN file_rows USING (file_id)
        GROUP BY delivery_id
    ),
    delivery_status AS (
        SELECT *, CASE WHEN NOT headers_ok THEN 'missing_columns'
                       WHEN rows_found = 0 THEN 'empty' ELSE 'loaded' END AS status
        FROM delivery_totals
    ),
    current_deliveries AS (
        SELECT delivery_id, feed, report_month AS delivery_month FROM (
            SELECT *, row_number() OVER (PARTITION BY feed, report_month
                                         ORDER BY first_delivered_at DESC, delivery_id DESC) AS rn
            FROM delivery_status WHERE status = 'loaded')
        WHERE rn = 1
    ),
    delivery_outcomes AS (
        SELECT s.*, CASE WHEN s.status = 'loaded' THEN s.rows_found ELSE 0 END AS rows,
               c.delivery_id IS NOT NULL AS current
        FROM delivery_status s LEFT JOIN current_deliveries c USING (delivery_id)
    ),
    current_files AS (
        SELECT f.file_id, d.feed, d.delivery_id, d.delivery_month
        FROM report_files f JOIN current_deliveries d USING (delivery_id)
    )"""

# One CTE per feed, current_raw_<feed>: the raw rows of current deliveries
# with their delivery_month, over the current_files CTE.
CURRENT_RAW_CTES_SQL = ",\n    ".join(
    f"current_raw_{name} AS (SELECT r.*, c.delivery_month, c.delivery_id "
    f"FROM {feed.table} r JOIN current_files c USING (file_id))"
    for name, feed in FEEDS.items()
)
