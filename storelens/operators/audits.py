"""Data-quality audits of the delivered reports.

Each audit reads raw text (current deliveries unless stated otherwise) and
reports what silver would silently absorb: late rows, restatements, repeated
lines, conflicting keys, unclean country codes, values that do not parse and
currency mismatches. All are aggregations that combine map-side, so their
shuffles carry one row per reported group rather than per raw row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.parsing import month_text, parse_amount, sum_money
from storelens.operators.deliveries import Deliveries, broadcast_if_few_files
from storelens.operators.feeds import COUNTRY_COLUMN, FEEDS, PARSERS, TYPED_COLUMNS, row_date, silver_columns
from storelens.sources.tables import ReportTables


def distinct_value_map(tables: ReportTables, columns: dict[str, list[str]], parser) -> DataFrame:
    """Every distinct non-NULL raw text of the given feed columns, with its parsed value.

    Reads all rows of the feed tables (every delivery), since the map documents
    how any delivered text is stored.
    """
    parts = [
        tables.feed(feed).select(F.col(c).alias("raw_text"))
        for feed, cols in columns.items() for c in cols
    ]
    texts = reduce(DataFrame.unionByName, parts).where(F.col("raw_text").isNotNull()).distinct()
    return texts.select("raw_text", parser(F.col("raw_text")).alias("value"))


def typed_columns_of(kind: str, feeds=None) -> dict[str, list[str]]:
    """Raw columns converted with parser ``kind``, per feed."""
    out: dict[str, list[str]] = {}
    for feed, cols in TYPED_COLUMNS.items():
        if feeds is not None and feed not in feeds:
            continue
        chosen = [c for c, k in cols.items() if k == kind]
        if chosen:
            out[feed] = chosen
    return out


def late_rows_report(deliveries: Deliveries) -> DataFrame:
    """Per daily feed and delivery month: rows dated before, after or outside any month."""
    parts = []
    for feed in deliveries.feeds:
        f = FEEDS[feed]
        if f.monthly:
            continue
        row_month = month_text(row_date(f))
        parts.append(
            deliveries.current_rows(feed)
            .select(F.col("delivery_month").alias("report_month"), row_month.alias("row_month"))
            .groupBy("report_month")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("row_month") < F.col("report_month")).alias("late_rows"),
                F.count_if(F.col("row_month") > F.col("report_month")).alias("early_rows"),
                F.count_if(F.col("row_month").isNull()).alias("null_date_rows"),
            )
            .select(F.lit(feed).alias("feed"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def restatement_pairs(tables: ReportTables, feeds) -> tuple[DataFrame, DataFrame]:
    """The last two deliveries of every feed month that has at least two.

    Returns (pairs, sides): one row per feed month with old and new delivery
    ids, and one row per file of those deliveries with ``pos`` 1 (new) or 2
    (old) and its ``delivery_month``.
    """
    files = tables.report_files().where(F.col("feed").isin(list(feeds)))
    deliveries = files.groupBy("delivery_id").agg(
        F.min("feed").alias("feed"), F.min("report_month").alias("report_month"),
        F.min("delivered_at").alias("first_delivered_at"),
    )
    latest = Window.partitionBy("feed", "report_month").orderBy(
        F.col("first_delivered_at").desc(), F.col("delivery_id").desc()
    )
    in_month = F.count(F.lit(1)).over(Window.partitionBy("feed", "report_month"))
    # Months with a single delivery have nothing to compare, so none of their rows pass the join.
    ranked = (
        deliveries.withColumn("pos", F.row_number().over(latest)).withColumn("deliveries", in_month)
        .where("pos <= 2 AND deliveries > 1")
    )
    pairs = ranked.groupBy("feed", "report_month").agg(
        F.max(F.when(F.col("pos") == 2, F.col("delivery_id"))).alias("old_delivery_id"),
        F.max(F.when(F.col("pos") == 1, F.col("delivery_id"))).alias("new_delivery_id"),
    )
    sides = files.join(ranked.select("delivery_id", "pos"), "delivery_id").select(
        "file_id", "feed", F.col("report_month").alias("delivery_month"), "pos"
    )
    return pairs, broadcast_if_few_files(sides, files)


def restatement_revenue_impact(tables: ReportTables) -> DataFrame:
    """How each restating revenue delivery changed units and net per currency against the one it replaced.

    Both deliveries are read with silver parsing whatever their check results;
    sums are exact (net rounded to 4 decimals), a side without rows counts 0.
    """
    feeds = ("google_estimated_sales", "google_earnings", "apple_sales", "apple_finance")
    pairs, sides = restatement_pairs(tables, feeds)
    parts = []
    for feed in feeds:
        rows = tables.feed(feed).join(sides.where(F.col("feed") == feed), "file_id")
        silver = rows.select(
            "pos", "delivery_month", *silver_columns(FEEDS[feed], F.col("delivery_month"))
        ).select("pos", "delivery_month", "currency_code", "units", "net_amount")
        parts.append(
            silver.groupBy(F.col("delivery_month").alias("report_month"), "currency_code").agg(
                F.sum(F.when(F.col("pos") == 2, F.col("units"))).cast("bigint").alias("old_units"),
                F.sum(F.when(F.col("pos") == 1, F.col("units"))).cast("bigint").alias("new_units"),
                sum_money(F.when(F.col("pos") == 2, F.col("net_amount"))).alias("old_net"),
                sum_money(F.when(F.col("pos") == 1, F.col("net_amount"))).alias("new_net"),
            ).select(F.lit(feed).alias("feed"), "*")
        )
    impact = reduce(DataFrame.unionByName, parts).join(F.broadcast(pairs.select("feed", "report_month")),
                                                        ["feed", "report_month"], "left_semi")
    zero = F.lit(0).cast("decimal(18,4)")
    return impact.select(
        "feed", "report_month", "currency_code", "old_units", "new_units",
        (F.coalesce("new_units", F.lit(0)) - F.coalesce("old_units", F.lit(0))).cast("bigint").alias("unit_change"),
        "old_net", "new_net",
        (F.coalesce("new_net", zero) - F.coalesce("old_net", zero)).cast("decimal(18,4)").alias("net_change"),
    )


def restatement_diff(tables: ReportTables, feeds=None) -> DataFrame:
    """What the last delivery of a feed month changed against the one before it.

    Rows are compared on all report columns as multisets (NULL equal to NULL),
    whatever the deliveries' check results were.
    """
    feeds = tuple(feeds) if feeds is not None else tuple(FEEDS)
    pairs, sides = restatement_pairs(tables, feeds)
    parts = []
    for feed in feeds:
        f = FEEDS[feed]
        rows = tables.feed(feed).join(sides.where(F.col("feed") == feed), "file_id")
        counted = rows.groupBy("delivery_month", *f.raw_columns).agg(
            F.count_if(F.col("pos") == 2).alias("old_n"), F.count_if(F.col("pos") == 1).alias("new_n")
        )
        parts.append(
            counted.groupBy(F.col("delivery_month").alias("report_month")).agg(
                F.sum(F.greatest(F.col("old_n") - F.col("new_n"), F.lit(0))).alias("removed_rows"),
                F.sum(F.greatest(F.col("new_n") - F.col("old_n"), F.lit(0))).alias("added_rows"),
                F.sum(F.least(F.col("old_n"), F.col("new_n"))).alias("kept_rows"),
            ).select(F.lit(feed).alias("feed"), "*")
        )
    diffs = reduce(DataFrame.unionByName, parts)
    return pairs.join(diffs, ["feed", "report_month"], "left").select(
        "feed", "report_month", "old_delivery_id", "new_delivery_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("removed_rows", "added_rows", "kept_rows")],
    )


def repeated_lines_audit(tables: ReportTables) -> DataFrame:
    """Files (of any delivery) holding some line more than once."""
    parts = []
    for feed, f in FEEDS.items():
        per_line = tables.feed(feed).groupBy("file_id", *f.raw_columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_line.groupBy("file_id").agg(
                F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
            ).select(F.lit(feed).alias("feed"), "*")
        )
    return (
        reduce(DataFrame.unionByName, parts)
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
        .where(F.col("repeated_rows") > 0)
        .select("feed", "file_id", "rows", "distinct_rows", "repeated_rows")
    )


def duplicate_grain_keys(deliveries: Deliveries) -> DataFrame:
    """Install keys reported more than once in one delivery with different counts."""
    spec = {"google_installs": ("package_name", "country", "installs"),
            "apple_installs": ("app_name", "country_code", "app_units")}
    parts = []
    for feed, (app, country, count) in spec.items():
        rows = deliveries.current_rows(feed).select(
            F.col("delivery_month").alias("report_month"), F.col(app).alias("app_id"),
            F.col(country).alias("country_code"), "report_date", F.col(count).alias("count_text"),
        )
        grouped = rows.groupBy("report_month", "app_id", "country_code", "report_date").agg(
            F.count(F.lit(1)).alias("copies"),
            F.array_sort(F.collect_set("count_text")).alias("counts"),
            F.max(F.col("count_text").isNull().cast("int")).alias("has_null"),
        )
        parts.append(
            grouped.where((F.col("copies") > 1) & (F.size("counts") + F.col("has_null") > 1))
            .select(F.lit(feed).alias("feed"), "report_month", "app_id", "country_code", "report_date",
                    "copies", "counts")
        )
    return reduce(DataFrame.unionByName, parts)


def country_code_audit(deliveries: Deliveries) -> DataFrame:
    """Country texts that are not two upper-case ASCII letters, per feed, with a suggested fix."""
    parts = []
    for feed in deliveries.feeds:
        text = F.col(COUNTRY_COLUMN[feed])
        parts.append(
            deliveries.current_rows(feed)
            .select(text.alias("country_text"))
            .where(F.col("country_text").isNull() | ~F.col("country_text").rlike(r"^[A-Z]{2}\z"))
            .groupBy("country_text").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(feed).alias("feed"), "*")
        )
    trimmed = F.trim(F.col("country_text"))
    return reduce(DataFrame.unionByName, parts).withColumn(
        "fixed", F.when(trimmed.rlike(r"^[A-Za-z]{2}\z"), F.upper(trimmed))
    ).select("feed", "country_text", "rows", "fixed")


def unparseable_values_audit(deliveries: Deliveries) -> DataFrame:
    """Per feed and converted column, the non-NULL raw texts that silver stores as NULL."""
    parts = []
    for feed in deliveries.feeds:
        typed = TYPED_COLUMNS[feed]
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"),
                     PARSERS[kind](F.col(c)).isNull().alias("bad"))
            for c, kind in typed.items()
        ])).alias("cell")
        bad = (
            deliveries.current_rows(feed).select(cells).select("cell.*")
            .where(F.col("text").isNotNull() & F.col("bad"))
        )
        parts.append(
            bad.groupBy("column_name").agg(
                F.count(F.lit(1)).alias("bad_values"),
                F.count_distinct("text").alias("distinct_bad"),
                F.min("text").alias("example"),
            ).select(F.lit(feed).alias("feed"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def currency_mismatch_report(deliveries: Deliveries) -> DataFrame:
    """Google earnings lines whose merchant currency differs from the buyer currency silver labels them with."""
    rows = deliveries.current_rows("google_earnings").where(
        F.col("buyer_currency").isNotNull() & F.col("merchant_currency").isNotNull()
        & (F.col("buyer_currency") != F.col("merchant_currency"))
    )
    return rows.groupBy(
        F.col("package_name").alias("app_id"), "buyer_currency", "merchant_currency"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        sum_money(parse_amount("buyer_amount")).alias("buyer_amount"),
        sum_money(parse_amount("merchant_amount")).alias("merchant_amount"),
    )


def unmatched_app_ids(revenue: DataFrame, performance: DataFrame, subscriptions: DataFrame,
                      aliases: DataFrame) -> DataFrame:
    """Store app ids that no app alias link touches, with their row counts across the unions."""
    rows = reduce(DataFrame.unionByName, [
        df.select("source_system", "app_id") for df in (revenue, performance, subscriptions)
    ]).where(F.col("app_id").isNotNull())
    counts = rows.groupBy("source_system", "app_id").agg(F.count(F.lit(1)).alias("rows"))
    app_links = aliases.where(F.col("kind") == "app")
    linked = F.broadcast(
        app_links.select(F.col("source_system").alias("l_sys"), F.col("from_id").alias("l_id"))
        .unionByName(app_links.select(F.col("target_source_system").alias("l_sys"), F.col("to_id").alias("l_id")))
        .distinct()
    )
    return counts.join(
        linked, (F.col("source_system") == F.col("l_sys")) & (F.col("app_id") == F.col("l_id")), "left_anti"
    )
