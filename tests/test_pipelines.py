"""Registered load jobs store exactly the normaliser output, and gold keeps its invariants."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from storelens.operators import checks
from storelens.operators.deliveries import Deliveries
from storelens.operators.feeds import DOMAINS, FEEDS
from storelens.plans import model_queries, pipelines
from storelens.sources.tables import ReportTables


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_domain_loads_report_every_delivery(spark, odd_dir):
    tables = ReportTables(spark, odd_dir)
    for domain, job in (
        ("revenue", pipelines.revenue_raw_to_silver),
        ("app_performance", pipelines.app_performance_raw_to_silver),
        ("subscriptions", pipelines.subscriptions_raw_to_silver),
    ):
        got = job(spark, odd_dir)
        expected = Deliveries(tables, DOMAINS[domain]).outcomes().select(*got.columns)
        assert rows_of(got) == rows_of(expected), domain


def test_silver_writes_read_back_the_normaliser_output(spark, odd_dir):
    assert rows_of(pipelines.silver_write_daily(spark, odd_dir)) == rows_of(
        model_queries.normalize_google_earnings(spark, odd_dir))
    assert rows_of(pipelines.silver_write_monthly(spark, odd_dir)) == rows_of(
        model_queries.normalize_apple_finance(spark, odd_dir))


def test_silver_scan_returns_only_the_requested_months(spark, odd_dir):
    got = pipelines.silver_scan(spark, odd_dir)
    expected = model_queries.normalize_google_installs(spark, odd_dir).where(
        (F.col("year") == 2025) & F.col("month").isin(10, 11, 12)
    )
    assert rows_of(got) == rows_of(expected)


def test_restated_months_hold_only_the_restatement(spark, odd_dir):
    got = pipelines.restated_month_reload(spark, odd_dir)
    tables = ReportTables(spark, odd_dir)
    files = tables.report_files().where(F.col("feed") == "google_estimated_sales")
    restated = files.groupBy("report_month").agg(F.count_distinct("delivery_id").alias("n")).where("n >= 2")
    history = files.join(restated, "report_month", "left_semi")
    current = Deliveries(tables, ["google_estimated_sales"], known_files=history)
    expected = current.silver("google_estimated_sales", keep=("delivery_month",))
    expected = expected.select(F.col("delivery_month").alias("report_month"), *FEEDS["google_estimated_sales"].silver_columns)
    assert rows_of(got) == rows_of(expected)


def test_backfill_summary(spark, small_dir):
    got = {r.feed: r for r in pipelines.full_history_backfill(spark, small_dir).collect()}
    outcomes = Deliveries(ReportTables(spark, small_dir)).outcomes()
    for feed in FEEDS:
        mine = outcomes.where(F.col("feed") == feed)
        row = got[feed]
        assert row.deliveries == mine.count()
        assert row.loaded == mine.where("status = 'loaded'").count()
        assert row.failed == row.deliveries - row.loaded
        assert row.current_months == mine.where("current").count()
        assert row.silver_rows == getattr(model_queries, f"normalize_{feed}")(spark, small_dir).count()


def test_gold_tables_keep_their_invariants(spark, small_dir):
    counts = {r.table_name: r.rows for r in pipelines.gold_star_build(spark, small_dir).collect()}
    for name in pipelines.GOLD_TABLES:
        assert counts[name] == getattr(model_queries, name)(spark, small_dir).count(), name
    database = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("storelens_gold_")][-1]

    def table(name):
        return spark.table(f"{database}.{name}")

    for dim, key in (("dim_source_system", "source_system_key"), ("dim_report_type", "report_type_key"),
                     ("dim_country", "country_key"), ("dim_app", "app_key"), ("dim_product", "product_key"),
                     ("dim_date", "date_key")):
        assert table(dim).select(key).distinct().count() == table(dim).count(), dim
    for fact, keys in (
        ("fact_revenue", {"source_system_key": "dim_source_system", "app_key": "dim_app", "product_key": "dim_product",
                          "country_key": "dim_country", "report_type_key": "dim_report_type", "date_key": "dim_date"}),
        ("fact_app_performance", {"app_key": "dim_app", "country_key": "dim_country", "date_key": "dim_date"}),
        ("fact_subscriptions", {"app_key": "dim_app", "product_key": "dim_product", "date_key": "dim_date"}),
    ):
        for key, dim in keys.items():
            orphans = table(fact).join(table(dim), key, "left_anti").count()
            assert orphans == 0, (fact, key)
    units = table("fact_revenue").agg(F.sum("units")).first()[0]
    assert units == model_queries.revenue_union(spark, small_dir).agg(F.sum("units")).first()[0]


def test_catalog_tables_count_what_silver_holds(spark, small_dir):
    from storelens.plans.catalog import catalog_tables

    got = {r.table_name: r.rows for r in catalog_tables(spark, small_dir).collect()}
    for feed in FEEDS:
        assert got[f"silver_{feed}"] == getattr(model_queries, f"normalize_{feed}")(spark, small_dir).count(), feed


def test_validation_of_a_stored_lake(spark, small_dir, tmp_path):
    from storelens.plans.lake import SilverLake

    root = str(tmp_path / "lake")
    pipelines.load_feeds(ReportTables(spark, small_dir), SilverLake(spark, root), FEEDS)
    rows = pipelines.validate_lake(spark, small_dir, root).collect()
    assert rows and all(r.raw_rows == r.silver_rows for r in rows)

    # A month that lost its rows after the load shows up with what is missing.
    lake = SilverLake(spark, root)
    victim = next(r for r in rows if r.feed == "google_installs" and r.raw_rows > 1)
    kept = lake.read_with_delivery_month("google_installs").where(F.col("delivery_month") != victim.report_month)
    stored = {f: kept if f == "google_installs" else lake.read_with_delivery_month(f) for f in FEEDS}
    after = checks.silver_validation(Deliveries(ReportTables(spark, small_dir)), stored)
    wrong = [(r.feed, r.report_month, r.raw_rows, r.silver_rows) for r in after.where("raw_rows != silver_rows").collect()]
    assert wrong == [("google_installs", victim.report_month, victim.raw_rows, 0)]


def test_gold_rerun_writes_identical_tables(spark, small_dir, tmp_path):
    from storelens.plans.lake import SilverLake

    lake = SilverLake(spark, str(tmp_path / "lake"))
    pipelines.load_feeds(ReportTables(spark, small_dir), lake, FEEDS)
    pipelines.build_gold(spark, lake, str(tmp_path / "gold_a"), "rerun_gold_a")
    pipelines.build_gold(spark, lake, str(tmp_path / "gold_b"), "rerun_gold_b")
    for name in pipelines.GOLD_TABLES:
        assert rows_of(spark.table(f"rerun_gold_a.{name}")) == rows_of(spark.table(f"rerun_gold_b.{name}")), name


def test_one_pass_load_equals_arrival_order_replay(spark, odd_dir, tmp_path):
    from storelens.plans.lake import SilverLake

    tables = ReportTables(spark, odd_dir)
    once, replayed = SilverLake(spark, str(tmp_path / "once")), SilverLake(spark, str(tmp_path / "replayed"))
    for domain in DOMAINS:
        pipelines.load_feeds(tables, once, DOMAINS[domain])
    pipelines.load_in_waves(tables, replayed, FEEDS)
    again = rows_of(replayed.read("google_estimated_sales"))
    pipelines.load_in_waves(tables, replayed, FEEDS)
    assert rows_of(replayed.read("google_estimated_sales")) == again
    for feed in FEEDS:
        assert rows_of(once.read(feed)) == rows_of(replayed.read(feed)), feed
    assert rows_of(once.outcomes()) == rows_of(replayed.outcomes())


def test_monthly_silver_keeps_report_month_as_text(spark, small_dir):
    from pyspark.sql.types import StringType

    stored = pipelines.silver_write_monthly(spark, small_dir)
    assert stored.schema["report_month"].dataType == StringType()
    assert all(len(r.report_month) == 7 and r.report_month[4] == "-" for r in stored.select("report_month").distinct().collect())
