"""Bring stored gold up to date after new deliveries, touching only what changed.

Next to the gold tables lies ``_members``: for every delivery month of a feed,
the delivery it came from and the distinct stores, report types, apps,
countries, products and dates in it. That is enough to

* see which delivery months silver holds differently since the last close,
* name the calendar months whose fact rows can have changed: those that the
  replaced or the new delivery has dates in, and
* list all members of the dimensions without reading silver again.

Only silver of those calendar months is read. Its fact rows are compared with
the stored ones, and only months with a difference are written. ``_members`` is
written last, so a close that stopped midway is repeated as a whole, and one
without news writes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.parsing import month_start
from storelens.operators import conform, gold
from storelens.operators.feeds import DOMAINS, FEEDS, Feed
from storelens.plans.lake import SilverLake
from storelens.plans.pipelines import build_gold, load_feeds, run_concurrently
from storelens.session import checkpoint_root, fresh_work_dir
from storelens.sources.tables import ReportTables

MEMBERS_SCHEMA = (
    "kind string, delivery_id bigint, held_rows bigint, source_system string, report_type string, app_id string, app_name string, "
    "country_code string, product_id string, product_name string, period_date date, feed string, delivery_month string"
)

#: Each fact's domain, how its union and rows are made, and its measures; its other columns are its grain.
FACTS = {
    "fact_revenue": ("revenue", conform.stack_revenue, gold.fact_revenue, ("units", "gross_amount", "net_amount")),
    "fact_app_performance": ("app_performance", conform.stack_performance, gold.fact_app_performance, ("installs", "crash_rate", "anr_rate")),
    "fact_subscriptions": (
        "subscriptions", conform.stack_subscriptions, gold.fact_subscriptions,
        ("active_subscribers", "new_subscribers", "revenue", "developer_proceeds"),
    ),
}
#: Rates are means of doubles, whose last digits depend on the order of rows.
RATE_TOLERANCE = 1e-9
CHANGES_SCHEMA = "fact_table string, year int, month int, rows_before bigint, rows_after bigint, changed_rows bigint"


def _period(feed: Feed) -> Column:
    """The date that a silver row counts for."""
    if feed.monthly:
        return month_start("report_month")
    return F.col("metric_date" if "metric_date" in feed.silver_columns else "transaction_date")


def _in_months(year: Column, month: Column, months: list[tuple]) -> Column:
    """Whether a row is of one of the calendar months; (None, None) stands for unknown dates."""
    return reduce(lambda a, b: a | b, [year.eqNullSafe(F.lit(y)) & month.eqNullSafe(F.lit(m)) for y, m in months], F.lit(False))


def _members(lake: SilverLake, feed: Feed, months: list[str]) -> DataFrame:
    """Distinct members of each dimension in the given delivery months of a feed."""
    product = next((c for c in ("product_id", "subscription_sku") if c in feed.silver_columns), None)
    name = F.col("product_name") if "product_name" in feed.silver_columns else F.lit(None).cast("string")
    rows = lake.read_with_delivery_month(feed).where(F.col("delivery_month").isin(months)).select(
        "delivery_month", "source_system", "report_type", "app_id", "app_name", "country_code",
        (F.col(product) if product else F.lit(None).cast("string")).alias("product_id"), name.alias("product_name"), _period(feed).alias("period_date"),
    )
    # Names are keys at first: the few distinct ones are found by hashing, while the least of all rows would take a sort.
    always, own = ["delivery_month", "source_system", "report_type"], {"app": ["app_id", "app_name"], "country": ["country_code"], "date": ["period_date"]}
    if product:
        own["product"] = ["app_id", "product_id", "product_name"]
    columns = [*always, "app_id", "app_name", "country_code", "product_id", "product_name", "period_date"]
    kind = F.when(F.grouping("product_id") == 0, "product").when(F.grouping("app_id") == 0, "app").when(F.grouping("country_code") == 0, "country").otherwise("date")
    named = rows.groupingSets([[F.col(c) for c in always + more] for more in own.values()], *columns).agg(kind.alias("kind"), F.count(F.lit(1)).alias("lines")).where("lines > 0")  # see gold.least_names
    return named.groupBy("kind", *[c for c in columns if not c.endswith("_name")]).agg(
        F.min("app_name").alias("app_name"), F.min("product_name").alias("product_name")
    ).withColumn("feed", F.lit(feed.name))


def _dimensions(members: DataFrame) -> dict[str, DataFrame]:
    """The six dimensions from the members of all delivery months."""
    def of(kind: str) -> DataFrame:
        return members.where(F.col("kind") == kind)

    subscribed = F.col("report_type") == "subscriptions"
    return {
        "dim_source_system": gold.dim_source_system(of("date")),
        "dim_report_type": gold.dim_report_type(of("date")),
        "dim_country": gold.dim_country(of("country")),
        "dim_app": gold.dim_app(of("app")),
        "dim_product": gold.dim_product(of("product").where(~subscribed), of("product").where(subscribed).withColumnRenamed("product_id", "subscription_sku")),
        "dim_date": gold.dim_date(of("date")),
    }


class GoldStore:
    """The gold tables of a database, stored under one folder."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark, self.root, self.database = spark, root.rstrip("/"), database

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def members(self) -> DataFrame:
        return self.spark.read.schema(MEMBERS_SCHEMA).parquet(f"{self.root}/_members")

    def remember(self, members: DataFrame) -> None:
        """Replace the members of the delivery months in the frame; each has a row of kind ``held``."""
        ordered = members.select(*[c.split(" ")[0] for c in MEMBERS_SCHEMA.split(", ")])
        ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("feed", "delivery_month").parquet(f"{self.root}/_members")

    def replace_months(self, name: str, rows: DataFrame, months: list[tuple], emptied: list[tuple]) -> None:
        """Write these months of a fact anew, in one job; months without rows get an empty file."""
        if months:
            keyed = gold.with_fact_keys(rows.where(_in_months(F.col("year"), F.col("month"), months)), name)
            keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(f"{self.root}/{name}")
        for year, month in emptied:
            parts = [f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in (("year", year), ("month", month))]
            gold.with_fact_keys(rows, name).drop("year", "month").limit(0).write.mode("overwrite").parquet("/".join([self.root, name, *parts]))
        if months or emptied:
            self.spark.catalog.recoverPartitions(f"{self.database}.{name}")
            self.spark.catalog.refreshTable(f"{self.database}.{name}")


def _held(lake: SilverLake) -> DataFrame:
    return lake.outcomes().where("current").select("feed", F.col("report_month").alias("delivery_month"), "delivery_id", F.col("rows").alias("held_rows"))


def _news(lake: SilverLake, known: DataFrame) -> DataFrame:
    """Members of all delivery months that silver holds differently than ``known`` says."""
    now, before = _held(lake), known.where("kind = 'held'").select("feed", "delivery_month", F.col("delivery_id").alias("old_id"), F.col("held_rows").alias("old_rows"))
    same = F.col("delivery_id").eqNullSafe(F.col("old_id")) & F.col("held_rows").eqNullSafe(F.col("old_rows"))
    changed = now.join(before, ["feed", "delivery_month"], "full").where(~same).select("feed", "delivery_month", "delivery_id", "held_rows").collect()  # a row for each feed and month at most
    parts = [lake.spark.createDataFrame([(r.feed, r.delivery_month, r.delivery_id, r.held_rows, "held") for r in changed], "feed string, delivery_month string, delivery_id bigint, held_rows bigint, kind string")]
    for name in sorted({r.feed for r in changed}):
        parts.append(_members(lake, FEEDS[name], [r.delivery_month for r in changed if r.feed == name]))
    empty = lake.spark.createDataFrame([], MEMBERS_SCHEMA)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, empty).checkpoint(eager=True)


def _compared(name: str, stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Rows before and after, and grain keys that differ, for each month of a fact."""
    measures = FACTS[name][3]
    grain = [c for c in fresh.columns if c not in measures]

    def side(rows: DataFrame, after: bool) -> DataFrame:
        return rows.select(*grain, F.struct(*measures).alias("measures"), F.lit(after).alias("after"))

    both = side(stored, False).unionByName(side(fresh, True)).groupBy(*grain).agg(
        F.max(F.when(~F.col("after"), F.col("measures"))).alias("old"), F.max(F.when(F.col("after"), F.col("measures"))).alias("new"))

    def equal(measure: str) -> Column:
        old, new = F.col(f"old.{measure}"), F.col(f"new.{measure}")
        if measure.endswith("_rate"):
            return old.eqNullSafe(new) | F.coalesce(F.abs(old - new) <= RATE_TOLERANCE * F.greatest(F.abs(old), F.abs(new)), F.lit(False))
        return old.eqNullSafe(new)

    kept = F.col("old").isNotNull() & F.col("new").isNotNull() & reduce(lambda a, b: a & b, map(equal, measures))
    return both.groupBy("year", "month").agg(F.count("old").alias("rows_before"), F.count("new").alias("rows_after"), F.count_if(~kept).alias("changed_rows"))


def open_gold(lake: SilverLake, root: str, database: str) -> GoldStore:
    """Build all gold tables once and remember what they were made of, as a start for later closes."""
    checkpoint_root(lake.spark)
    build_gold(lake.spark, lake, root, database)
    store = GoldStore(lake.spark, root, database)
    store.remember(_news(lake, lake.spark.createDataFrame([], MEMBERS_SCHEMA)))
    return store


def refresh_gold(lake: SilverLake, store: GoldStore) -> DataFrame:
    """Bring gold up to date with silver; one row per fact and month with its rows before, after and changed.

    Surrogate keys follow from natural keys, so members that stay keep theirs.
    """
    spark = lake.spark
    checkpoint_root(spark)
    known = store.members()
    news = _news(lake, known)
    replaced = news.where("kind = 'held'").select("feed", "delivery_month")
    old = known.join(F.broadcast(replaced), ["feed", "delivery_month"], "left_semi")  # a row for each feed and month at most
    dates = old.unionByName(news).where("kind = 'date'").select("feed", F.year("period_date").alias("year"), F.month("period_date").alias("month")).distinct().collect()

    def refresh(name: str) -> list[tuple]:
        domain, stack, build, _ = FACTS[name]
        months = sorted({(d.year, d.month) for d in dates if d.feed in DOMAINS[domain]}, key=str)
        stored = store.table(name)
        counts = {(r.year, r.month): r.n for r in stored.groupBy("year", "month").agg(F.count("*").alias("n")).collect()}
        changes = {}
        if months:
            silver = {}
            for feed in (FEEDS[f] for f in DOMAINS[domain]):
                rows = lake.read_with_delivery_month(feed)
                year, month = (F.year(_period(feed)), F.month(_period(feed))) if feed.monthly else (F.col("year"), F.col("month"))
                silver[feed.name] = rows.where(_in_months(year, month, months)).select(*feed.silver_columns)
            fresh = build(stack(silver)).checkpoint(eager=True)
            compared = _compared(name, stored.where(_in_months(F.col("year"), F.col("month"), months)), fresh).collect()  # a row for each month
            changes = {(r.year, r.month): (r.rows_before, r.rows_after, r.changed_rows) for r in compared}
            differ = [m for m, (_, _, changed) in changes.items() if changed]
            store.replace_months(name, fresh, [m for m in differ if changes[m][1]], [m for m in differ if not changes[m][1]])
        return [(name, *m, *changes.get(m, (counts.get(m, 0), counts.get(m, 0), 0))) for m in counts.keys() | changes.keys()]

    report = [row for rows in run_concurrently(refresh, FACTS) for row in rows]
    if not replaced.isEmpty():
        members = known.join(F.broadcast(replaced), ["feed", "delivery_month"], "left_anti").unionByName(news).checkpoint(eager=True)

        def rewrite(item: tuple[str, DataFrame]) -> None:
            name, rows = item[0], gold.with_surrogate_key(item[1], item[0])
            stored = store.table(name)
            if rows.exceptAll(stored).isEmpty() and stored.exceptAll(rows).isEmpty():
                return
            rows.write.mode("overwrite").option("path", f"{store.root}/{name}").saveAsTable(f"{store.database}.{name}")
            gold.require_unique_keys(store.table(name), name)

        run_concurrently(rewrite, _dimensions(members).items())
        store.remember(news)
    return spark.createDataFrame(report, CHANGES_SCHEMA)


def open_before(tables: ReportTables, month: str, finance_month: str) -> tuple[SilverLake, GoldStore]:
    """A lake and gold made of all deliveries but one month's.

    Apple's finance reports come a month later than the others, so their closing month is named apart.
    """
    root = fresh_work_dir(tables.spark, "monthly-close")
    lake = SilverLake(tables.spark, f"{root}/lake")
    closing = F.when(F.col("feed") == "apple_finance", finance_month).otherwise(month)
    load_feeds(tables, lake, FEEDS, known_files=tables.report_files().where(F.col("report_month") != closing))
    return lake, open_gold(lake, f"{root}/gold", f"storelens_gold_{uuid.uuid4().hex[:12]}")


def monthly_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close April 2026 on top of all earlier history: fact rows of every month before, after and changed."""
    tables = ReportTables(spark, tables_dir)
    lake, store = open_before(tables, "202604", "2026-03")
    load_feeds(tables, lake, FEEDS)
    return refresh_gold(lake, store)
