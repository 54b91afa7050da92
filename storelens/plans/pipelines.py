"""Raw-to-silver loads, restatement reloads, full backfills and the gold build.

``load_feeds`` is the one loader every job uses. Given the delivered files it
knows, it computes each delivery's outcome set-wise (see
``operators.deliveries``), rewrites in silver only the feed months whose
current delivery changed since the load log last saw them, and appends the
outcomes to the log. Failures are recorded, never raised mid-run, so every
feed is tried; ``raise_on_failure`` reports them all at the end.

Loading every delivery in arrival order and loading only the final current
delivery of each month leave the same silver, so batch jobs load once.
``load_in_waves`` replays history instead (first deliveries, then the
restatements), which exercises in-place replacement exactly as an operator
rerunning months by hand would.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators import checks, conform, gold, kpis, markets
from storelens.operators.deliveries import Deliveries
from storelens.operators.feeds import DOMAINS, FEEDS, silver_select_sql
from storelens.plans.lake import SilverLake
from storelens.plans.report_queries import REPORT_CTES_SQL
from storelens.session import checkpoint_root, fresh_work_dir
from storelens.sources.tables import ReportTables


class LoadFailed(RuntimeError):
    """Raised after a load when some deliveries failed their checks."""


def run_concurrently(task, items, max_workers: int = 4) -> list:
    """Run independent Spark jobs (one per item) from a few driver threads; errors are re-raised.

    Feeds and gold tables are written to separate folders, so their jobs can
    share the cluster instead of queueing behind the largest one.
    """
    items = list(items)
    if len(items) <= 1:
        return [task(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return [f.result() for f in [pool.submit(task, i) for i in items]]


def new_run_id() -> str:
    """Run ids sort in start order (nanosecond clock first)."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def load_feeds(tables: ReportTables, lake: SilverLake, feeds: Iterable[str],
               known_files: DataFrame | None = None, raise_on_failure: bool = False) -> DataFrame:
    """Check and load the known deliveries of the given feeds into silver; return all logged outcomes."""
    feeds = tuple(feeds)
    spark = tables.spark
    checkpoint_root(spark)
    logged_feeds = {r.feed for r in lake.read_log().select("feed").distinct().collect()}
    deliveries = Deliveries(tables, feeds, known_files, lake.counted_deliveries(feeds) if logged_feeds else None)
    # The outcome table is small (one row per delivery) and is read several
    # times below; a reliable checkpoint computes it once and cuts its lineage.
    outcomes = deliveries.materialize().select(
        "feed", "report_month", "delivery_id", "status", "rows", "first_delivered_at", "current",
        "files", "fresh", "first_file", "last_file",
    )

    # Feed months the known files touch: their current delivery (if any) must
    # be what silver holds, with the same row count (a delivery's later files
    # may add rows, or a bad later file may make it fail).
    in_scope = outcomes.select("feed", "report_month").distinct()
    wanted = outcomes.where("current").select("feed", "report_month", "delivery_id", "rows", "first_file", "last_file")
    held_log = lake.held_entries(feeds).join(in_scope, ["feed", "report_month"], "left_semi")
    held = held_log.select(
        "feed", "report_month", F.col("delivery_id").alias("held_id"), F.col("rows").alias("held_rows")
    )
    known = outcomes.select(F.col("delivery_id").alias("held_id"), F.lit(True).alias("held_known"))
    compared = wanted.join(held, ["feed", "report_month"], "full").join(known, "held_id", "left")
    # Only failures known and the holder not among them: failures leave the month as it is.
    keep = F.col("delivery_id").isNull() & F.col("held_id").isNotNull() & F.col("held_known").isNull()
    differs = (
        F.col("held_id").isNull() | F.col("delivery_id").isNull()
        | (F.col("held_id") != F.col("delivery_id")) | (F.col("held_rows") != F.col("rows"))
    )
    # Only the list of affected feed months (metadata, bounded by feeds x months)
    # reaches the driver; rows never do.
    decisions = compared.where(differs).select(
        "feed", "report_month", "delivery_id", "first_file", "last_file", keep.alias("keep")).collect()
    plan = [r for r in decisions if not r.keep]
    kept = [(r.feed, r.report_month) for r in decisions if r.keep]

    def current_rows(feed: str, months: list) -> DataFrame:
        """Rows that the given months must hold; the range of file ids keeps other months' row groups unread."""
        held = [r for r in months if r.delivery_id is not None]
        if not held:
            return deliveries.current_rows(feed).where(F.lit(False))
        in_files = F.col("file_id").between(min(r.first_file for r in held), max(r.last_file for r in held))
        return deliveries.current_rows(feed).where(in_files & F.col("delivery_id").isin([r.delivery_id for r in held]))

    def write(feed: str) -> None:
        todo = [r for r in plan if r.feed == feed]
        if feed not in logged_feeds:
            lake.write_delivery_months(feed, current_rows(feed, todo), [r.report_month for r in todo], first_load=True)
            return
        for r in todo:
            lake.write_delivery_months(feed, current_rows(feed, [r]), [r.report_month], first_load=False)

    if plan:
        # Built once here, not lazily by several writer threads at the same time.
        deliveries.current_files()
    run_concurrently(write, [f for f in feeds if any(r.feed == f for r in plan)])

    # Months with nothing new and nothing rewritten keep their earlier entries, so the log grows with deliveries.
    rewritten = F.struct("feed", "report_month").isin([F.struct(F.lit(r.feed), F.lit(r.report_month)) for r in plan])
    news = F.max("fresh").over(Window.partitionBy("feed", "report_month"))
    entries = outcomes.withColumn("news", news).where(F.col("news") | (rewritten if plan else F.lit(False))).select(
        "feed", "report_month", "delivery_id", "status", "rows", "first_delivered_at", F.col("current").alias("held"), "files"
    )
    if kept:
        # The holders of untouched months are logged again so this run still names them.
        carried = held_log.where(
            F.struct("feed", "report_month").isin([F.struct(F.lit(f), F.lit(m)) for f, m in kept])
        ).select("feed", "report_month", "delivery_id", "status", "rows", "first_delivered_at", F.lit(True).alias("held"), "files")
        entries = entries.unionByName(carried)
    lake.append_log(entries, new_run_id())
    result = lake.outcomes(feeds)
    if raise_on_failure:
        failed = result.where(F.col("status") != "loaded").collect()
        if failed:
            listed = ", ".join(f"{r.feed} {r.report_month} #{r.delivery_id}: {r.status}" for r in failed)
            raise LoadFailed(f"{len(failed)} deliveries failed: {listed}")
    return result


def delivery_waves(tables: ReportTables, feeds: Iterable[str]) -> DataFrame:
    """report_files rows of the given feeds with ``wave``: the delivery's position within its feed month."""
    files = tables.report_files().where(F.col("feed").isin(list(feeds)))
    firsts = files.groupBy("delivery_id", "feed", "report_month").agg(F.min("delivered_at").alias("first_at"))
    order = Window.partitionBy("feed", "report_month").orderBy("first_at", "delivery_id")
    waves = firsts.withColumn("wave", F.row_number().over(order)).select("delivery_id", "wave")
    return files.join(waves, "delivery_id")


def load_in_waves(tables: ReportTables, lake: SilverLake, feeds: Iterable[str],
                  months: DataFrame | None = None) -> DataFrame:
    """Load deliveries in arrival order: every month's first delivery, then each restatement.

    ``months`` optionally restricts the history to some (feed, report_month) pairs.
    """
    feeds = tuple(feeds)
    files = delivery_waves(tables, feeds)
    if months is not None:
        files = files.join(months.select("feed", "report_month"), ["feed", "report_month"], "left_semi")
    files = files.checkpoint(eager=True)
    last_wave = files.agg(F.max("wave")).first()[0] or 0
    result = lake.outcomes(feeds)
    for wave in range(1, last_wave + 1):
        known = files.where(F.col("wave") <= wave).drop("wave")
        result = load_feeds(tables, lake, feeds, known_files=known)
    return result


def raw_to_silver(spark: SparkSession, tables_dir: str, lake_root: str, domain: str,
                  raise_on_failure: bool = False) -> DataFrame:
    """Load every delivery of one domain's feeds into silver under ``lake_root``; return outcomes."""
    tables = ReportTables(spark, tables_dir)
    return load_feeds(tables, SilverLake(spark, lake_root), DOMAINS[domain], raise_on_failure=raise_on_failure)


def validate_lake(spark: SparkSession, tables_dir: str, lake_root: str) -> DataFrame:
    """Reconcile what a lake's silver holds with the raw rows of the current deliveries.

    One row per feed and delivery month (see ``checks.silver_validation``);
    ``silver_rows`` is counted from storage, so a partial or stale write shows
    up as a difference from ``raw_rows``.
    """
    lake = SilverLake(spark, lake_root)
    stored = {feed: lake.read_with_delivery_month(feed) for feed in FEEDS}
    return checks.silver_validation(Deliveries(ReportTables(spark, tables_dir)), stored)


def read_silver(lake: SilverLake) -> dict[str, DataFrame]:
    return {feed: lake.read(feed) for feed in FEEDS}


GOLD_TABLES = (
    "dim_source_system", "dim_report_type", "dim_country", "dim_app", "dim_product", "dim_date",
    "fact_revenue", "fact_app_performance", "fact_subscriptions",
)


def build_gold(spark: SparkSession, lake: SilverLake, gold_root: str, database: str) -> DataFrame:
    """Write the six dimensions and three facts from stored silver as tables of ``database``.

    The dimensions other than products are derived from one materialised key
    table (the distinct apps, countries and periods), so silver is scanned once
    for them instead of once per dimension. Dimension keys are computed from natural keys alone, so facts
    carry the same keys without joining the dimensions, and a rerun on
    unchanged silver writes identical tables. Facts are partitioned by year
    and month. The nine writes run as concurrent jobs.
    """
    silver = read_silver(lake)
    revenue = conform.stack_revenue(silver)
    performance = conform.stack_performance(silver)
    subscriptions = conform.stack_subscriptions(silver)
    checkpoint_root(spark)
    keys = gold.dimension_keys(revenue, performance, subscriptions).checkpoint(eager=True)
    apps, countries, dates = (keys.where(F.col("kind") == kind) for kind in ("app", "country", "date"))
    tables = {
        "dim_source_system": gold.dim_source_system(dates),
        "dim_report_type": gold.dim_report_type(dates),
        "dim_country": gold.dim_country(countries),
        "dim_app": gold.dim_app(apps),
        "dim_product": gold.dim_product(revenue, subscriptions),
        "dim_date": gold.dim_date(dates),
        "fact_revenue": gold.fact_revenue(revenue),
        "fact_app_performance": gold.fact_app_performance(performance),
        "fact_subscriptions": gold.fact_subscriptions(subscriptions),
    }
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{gold_root}'")

    def write(name: str) -> None:
        df = tables[name]
        keyed = gold.with_surrogate_key(df, name) if name.startswith("dim_") else gold.with_fact_keys(df, name)
        writer = keyed.write.mode("overwrite").option("path", f"{gold_root.rstrip('/')}/{name}")
        if name.startswith("fact_"):
            writer = writer.partitionBy("year", "month")
        writer.saveAsTable(f"{database}.{name}")
        if name.startswith("dim_"):
            gold.require_unique_keys(spark.table(f"{database}.{name}"), name)

    run_concurrently(write, tables, max_workers=4)
    counts = [
        spark.table(f"{database}.{name}").select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        .groupBy("table_name").agg(F.sum("rows").alias("rows"))
        for name in tables
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# Entry points over a data directory. Each writes under a fresh folder of the
# session's shared checkpoint location and returns what storage holds.

def revenue_raw_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every revenue delivery into silver; one outcome row per delivery."""
    return raw_to_silver(spark, tables_dir, fresh_work_dir(spark, "lake"), "revenue")


def app_performance_raw_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every installs and crash delivery into silver; one outcome row per delivery."""
    return raw_to_silver(spark, tables_dir, fresh_work_dir(spark, "lake"), "app_performance")


def subscriptions_raw_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every subscription delivery into silver; one outcome row per delivery."""
    return raw_to_silver(spark, tables_dir, fresh_work_dir(spark, "lake"), "subscriptions")


def silver_write_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """google_earnings loaded delivery by delivery into a fresh lake, read back from storage."""
    lake = SilverLake(spark, fresh_work_dir(spark, "lake"))
    load_in_waves(ReportTables(spark, tables_dir), lake, ["google_earnings"])
    return lake.read("google_earnings")


def silver_write_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """apple_finance loaded delivery by delivery into a fresh lake, read back from storage."""
    lake = SilverLake(spark, fresh_work_dir(spark, "lake"))
    load_in_waves(ReportTables(spark, tables_dir), lake, ["apple_finance"])
    return lake.read("apple_finance")


def silver_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """google_installs silver for October to December 2025, read through partition filters."""
    lake = SilverLake(spark, fresh_work_dir(spark, "lake"))
    load_feeds(ReportTables(spark, tables_dir), lake, ["google_installs"])
    return lake.read("google_installs", months=("202510", "202512"))


def restated_month_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload every restated google_estimated_sales month in arrival order; silver of those months after."""
    feed = "google_estimated_sales"
    tables = ReportTables(spark, tables_dir)
    lake = SilverLake(spark, fresh_work_dir(spark, "lake"))
    files = tables.report_files().where(F.col("feed") == feed)
    restated = (
        files.groupBy("feed", "report_month").agg(F.count_distinct("delivery_id").alias("n"))
        .where(F.col("n") >= 2).select("feed", "report_month")
    )
    load_in_waves(tables, lake, [feed], months=restated)
    stored = lake.read_with_delivery_month(feed)
    return stored.select(F.col("delivery_month").alias("report_month"), *FEEDS[feed].silver_columns)


def full_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all silver and gold from the whole raw history; one summary row per feed."""
    tables = ReportTables(spark, tables_dir)
    root = fresh_work_dir(spark, "backfill")
    lake = SilverLake(spark, root)
    for domain in DOMAINS:
        load_feeds(tables, lake, DOMAINS[domain])
    build_gold(spark, lake, f"{root}/gold", f"storelens_gold_{uuid.uuid4().hex[:12]}")
    outcomes = lake.outcomes()
    delivered = tables.report_files().groupBy("feed").agg(F.count_distinct("delivery_id").alias("deliveries"))
    per_feed = outcomes.groupBy("feed").agg(
        F.count_if(F.col("status") == "loaded").alias("loaded"),
        F.count_if(F.col("status") != "loaded").alias("failed"),
        F.count_if("current").alias("current_months"),
    )
    stored = [
        lake.read(feed).select(F.lit(feed).alias("feed")).groupBy("feed").agg(F.count(F.lit(1)).alias("silver_rows"))
        for feed in FEEDS
    ]
    silver_rows = stored[0]
    for s in stored[1:]:
        silver_rows = silver_rows.unionByName(s)
    return (
        delivered.join(per_feed, "feed", "left").join(silver_rows, "feed", "left")
        .select(
            "feed", "deliveries",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("loaded", "failed", "current_months", "silver_rows")],
        )
    )


def silver_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all silver, then check what storage holds against the raw rows, per feed and delivery month."""
    root = fresh_work_dir(spark, "validation")
    load_feeds(ReportTables(spark, tables_dir), SilverLake(spark, root), FEEDS)
    return validate_lake(spark, tables_dir, root)


def _load_and_build_gold(spark: SparkSession, tables_dir: str) -> tuple[str, DataFrame]:
    """Load all silver and build gold in a database of its own; its name and the rows per table."""
    root = fresh_work_dir(spark, "gold-build")
    lake = SilverLake(spark, root)
    load_feeds(ReportTables(spark, tables_dir), lake, FEEDS)
    database = f"storelens_gold_{uuid.uuid4().hex[:12]}"
    return database, build_gold(spark, lake, f"{root}/gold", database)


def gold_star_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all silver, then write the nine gold tables to their own database; rows per table."""
    return _load_and_build_gold(spark, tables_dir)[1]


def gold_app_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store gold, then read the monthly scorecard of every app from its stored tables."""
    database, _ = _load_and_build_gold(spark, tables_dir)
    return kpis.app_scorecard({name: spark.table(f"{database}.{name}") for name in GOLD_TABLES})


def market_quarter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store gold, then compare every market's first quarter of 2026 with that of 2025 from its tables."""
    database, _ = _load_and_build_gold(spark, tables_dir)
    return markets.market_quarters({name: spark.table(f"{database}.{name}") for name in GOLD_TABLES}, 2026, 1)


# Loading from a raw CSV lake, one delivery month per feed, as the stores' files arrive.

def load_csv_month(spark: SparkSession, raw_root: str, lake_root: str, feed: str, report_month: str) -> int:
    """Check one delivery month's CSV files and replace that month in silver; return rows written.

    A failed check raises before anything is written, so silver keeps the
    month's previous content.
    """
    from storelens.sources.csv_reports import read_delivery

    rows = read_delivery(spark, raw_root, feed, report_month)
    lake = SilverLake(spark, lake_root)
    lake.write_delivery_months(feed, rows, [report_month], first_load=False)
    written = rows.count()
    # Logged like any delivery (stamped with the load time, under a negative id
    # that no store assigns), so later loads know the month is held.
    entry = spark.range(1).select(
        F.lit(feed).alias("feed"), F.lit(report_month).alias("report_month"),
        F.lit(-(time.time_ns() // 1000)).cast("bigint").alias("delivery_id"), F.lit("loaded").alias("status"),
        F.lit(written).cast("bigint").alias("rows"), F.localtimestamp().alias("first_delivered_at"),
        F.lit(True).alias("held"),
    )
    lake.append_log(entry, new_run_id())
    return written


def run_domain_csv(spark: SparkSession, raw_root: str, lake_root: str, domain: str,
                   months: dict[str, str], raise_on_failure: bool = True) -> DataFrame:
    """Load the given month of every feed of a domain from CSV; failures are raised together at the end.

    ``months`` maps each feed to its delivery month (finance deliveries are
    named ``yyyy-MM``, the others ``yyyyMM``). Returns (feed, report_month,
    status, rows_written).
    """
    results = []
    errors = []
    for feed in DOMAINS[domain]:
        month = months[feed]
        try:
            written = load_csv_month(spark, raw_root, lake_root, feed, month)
            results.append((feed, month, "loaded", written))
        except Exception as err:
            status = type(err).__name__
            results.append((feed, month, status, 0))
            errors.append(f"{feed} {month}: {err}")
    if errors and raise_on_failure:
        raise LoadFailed("; ".join(errors))
    return spark.createDataFrame(results, "feed string, report_month string, status string, rows_written bigint")


# Check SQL (DuckDB dialect) of the load jobs' results, over the report tables
# registered as views under their names: what storage must hold afterwards.

def _outcomes_sql(feeds) -> str:
    listed = ", ".join(f"'{f}'" for f in feeds)
    return REPORT_CTES_SQL + f"""
SELECT feed, report_month, delivery_id, status, CAST(rows AS BIGINT) AS rows, current
FROM delivery_outcomes WHERE feed IN ({listed})"""


REVENUE_RAW_TO_SILVER_SQL = _outcomes_sql(DOMAINS["revenue"])
APP_PERFORMANCE_RAW_TO_SILVER_SQL = _outcomes_sql(DOMAINS["app_performance"])
SUBSCRIPTIONS_RAW_TO_SILVER_SQL = _outcomes_sql(DOMAINS["subscriptions"])
INGEST_NEW_REPORTS_SQL = _outcomes_sql(FEEDS)

SILVER_WRITE_DAILY_SQL = REPORT_CTES_SQL + "SELECT * FROM silver_google_earnings"
SILVER_WRITE_MONTHLY_SQL = REPORT_CTES_SQL + "SELECT * FROM silver_apple_finance"
SILVER_SCAN_SQL = REPORT_CTES_SQL + "SELECT * FROM silver_google_installs WHERE year = 2025 AND month IN (10, 11, 12)"

RESTATED_MONTH_RELOAD_SQL = REPORT_CTES_SQL.rstrip() + ",\n    " + silver_select_sql(
    FEEDS["google_estimated_sales"], "reloaded", ["c.delivery_month AS delivery_report_month"]
) + """
SELECT delivery_report_month AS report_month, * EXCLUDE (delivery_report_month) FROM reloaded
WHERE delivery_report_month IN (
    SELECT report_month FROM report_files WHERE feed = 'google_estimated_sales'
    GROUP BY report_month HAVING count(DISTINCT delivery_id) >= 2)"""

FULL_HISTORY_BACKFILL_SQL = REPORT_CTES_SQL + """
SELECT d.feed, count(*) AS deliveries, count(*) FILTER (WHERE d.status = 'loaded') AS loaded,
       count(*) FILTER (WHERE d.status <> 'loaded') AS failed, count(*) FILTER (WHERE d.current) AS current_months,
       CAST(any_value(s.n) AS BIGINT) AS silver_rows
FROM delivery_outcomes d JOIN (""" + " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, count(*) AS n FROM silver_{feed}" for feed in FEEDS
) + """) s USING (feed)
GROUP BY d.feed"""

GOLD_STAR_BUILD_SQL = REPORT_CTES_SQL + """
SELECT 'dim_source_system' AS table_name, count(*) AS rows FROM dim_source_system
UNION ALL SELECT 'dim_report_type', count(*) FROM dim_report_type
UNION ALL SELECT 'dim_country', count(*) FROM (SELECT DISTINCT country_code FROM all_union_rows)
UNION ALL SELECT 'dim_app', count(*) FROM (SELECT DISTINCT source_system, app_id FROM all_union_rows)
UNION ALL SELECT 'dim_product', count(*) FROM (
    SELECT DISTINCT source_system, app_id, product_id FROM revenue_union
    UNION SELECT DISTINCT source_system, app_id, subscription_sku FROM subscriptions_union)
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_revenue', count(*) FROM fact_revenue
UNION ALL SELECT 'fact_app_performance', count(*) FROM fact_app_performance
UNION ALL SELECT 'fact_subscriptions', count(*) FROM fact_subscriptions"""

MARKET_QUARTER_REPORT_SQL = REPORT_CTES_SQL + """
SELECT store_name, market, installs, installs_before,
       CASE WHEN installs_before > 0 THEN CAST(installs - installs_before AS DOUBLE) / installs_before END AS installs_growth,
       paid_units, paid_units_before,
       CASE WHEN paid_units_before > 0 THEN CAST(paid_units - paid_units_before AS DOUBLE) / paid_units_before END AS units_growth
FROM (SELECT store_name, translate(trim(country_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS market,
             CAST(sum(installs) FILTER (year(period_date) = 2026) AS BIGINT) AS installs,
             CAST(sum(installs) FILTER (year(period_date) = 2025) AS BIGINT) AS installs_before,
             CAST(sum(units) FILTER (year(period_date) = 2026) AS BIGINT) AS paid_units,
             CAST(sum(units) FILTER (year(period_date) = 2025) AS BIGINT) AS paid_units_before
      FROM (SELECT source_system, country_code, period_date, installs, NULL AS units FROM app_performance_union WHERE report_type = 'installs'
            UNION ALL
            SELECT source_system, country_code, period_date, NULL, units FROM revenue_union WHERE report_type IN ('estimated_sales', 'sales'))
      JOIN dim_source_system USING (source_system)
      WHERE year(period_date) IN (2025, 2026) AND quarter(period_date) = 1
      GROUP BY ALL)"""
