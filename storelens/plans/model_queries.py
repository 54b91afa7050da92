"""Report queries over the store model: normalisers, unions, gold tables and KPIs.

Every function takes ``(spark, tables_dir)``, reads the report tables stored
in ``tables_dir`` and returns a lazy DataFrame with the query's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.parsing import month_text
from storelens.operators import conform, gold, kpis, linking
from storelens.operators.deliveries import CURRENT_FILES_CTES_SQL, Deliveries
from storelens.operators.feeds import SILVER_CTES_SQL
from storelens.plans.model import StoreModel
from storelens.session import checkpoint_root
from storelens.sources.tables import ReportTables


def _model(spark: SparkSession, tables_dir: str, *domains: str) -> StoreModel:
    return StoreModel(spark, tables_dir, domains) if domains else StoreModel(spark, tables_dir)


# Normalisers: silver rows of each feed's current deliveries.

def _silver(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """One feed's silver; only its own table is read."""
    return Deliveries(ReportTables(spark, tables_dir), [feed]).silver(feed)


def normalize_google_estimated_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Google order lines as daily revenue silver: one unit per line, dated by the charge time's date part."""
    return _silver(spark, tables_dir, "google_estimated_sales")


def normalize_google_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Google earnings lines as daily revenue silver: every line one unit, fees and refunds included."""
    return _silver(spark, tables_dir, "google_earnings")


def normalize_apple_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apple daily sales as revenue silver with units and proceeds and no gross amount."""
    return _silver(spark, tables_dir, "apple_sales")


def normalize_apple_finance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apple monthly finance lines as monthly revenue silver, filed under the finance app and the delivery month."""
    return _silver(spark, tables_dir, "apple_finance")


def normalize_google_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Google daily installs as installs silver per package, country and day."""
    return _silver(spark, tables_dir, "google_installs")


def normalize_apple_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apple daily app units as installs silver per app name, country and day."""
    return _silver(spark, tables_dir, "apple_installs")


def normalize_google_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Google daily crash and not-responding rates as crash silver."""
    return _silver(spark, tables_dir, "google_crashes")


def normalize_apple_crashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apple daily crash rates as crash silver (no not-responding rate)."""
    return _silver(spark, tables_dir, "apple_crashes")


def normalize_google_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Google monthly subscribers and revenue as subscription silver."""
    return _silver(spark, tables_dir, "google_subscriptions")


def normalize_apple_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apple monthly subscribers and proceeds as subscription silver."""
    return _silver(spark, tables_dir, "apple_subscriptions")


# Domain unions.

def revenue_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four revenue feeds on one period date and grain (day or month)."""
    return _model(spark, tables_dir, "revenue").revenue_union


def app_performance_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installs and crash feeds of both stores on one period date."""
    return _model(spark, tables_dir, "app_performance").performance_union


def subscriptions_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both subscription feeds on a monthly period date, Google revenue and Apple proceeds kept apart."""
    return _model(spark, tables_dir, "subscriptions").subscriptions_union


# Dimensions and facts.

def dim_source_system(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per store seen, with its display name."""
    return _model(spark, tables_dir).dimension("dim_source_system")


def dim_report_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per report type seen, with its business domain."""
    return _model(spark, tables_dir).dimension("dim_report_type")


def dim_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per country text seen, flagged when it is a clean two-letter code."""
    return _model(spark, tables_dir).dimension("dim_country")


def dim_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per store and app id, with the least app name."""
    return _model(spark, tables_dir).dimension("dim_app")


def dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product or subscription SKU of a store app."""
    return _model(spark, tables_dir).dimension("dim_product")


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per period date seen with calendar attributes, plus the unknown-date row."""
    return _model(spark, tables_dir).dimension("dim_date")


def fact_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, gross and net per store, app, product, country, report type, period and currency."""
    return _model(spark, tables_dir, "revenue").fact_revenue


def fact_app_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installs and mean crash and not-responding rates per store, app, country, report type and day."""
    return _model(spark, tables_dir, "app_performance").fact_app_performance


def fact_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscribers, revenue and proceeds per store, app, SKU, country, report type and month."""
    return _model(spark, tables_dir, "subscriptions").fact_subscriptions


# Star query and KPIs.

def star_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue fact joined to the store, report-type and date dimensions of all reports.

    The three dimensions come from one pass over the feeds that keeps their few distinct keys.
    """
    model = _model(spark, tables_dir)
    keys = gold.store_type_and_date_keys(*model.unions)
    checkpoint_root(spark)
    keys = keys.checkpoint(eager=True)
    return kpis.star_query(model.fact_revenue, gold.dim_source_system(keys), gold.dim_report_type(keys), gold.dim_date(keys))


def kpi_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly units, gross, net and net per unit by store, country, report type and currency."""
    return kpis.kpi_revenue(_model(spark, tables_dir, "revenue").fact_revenue)


def kpi_app_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly installs and mean and worst daily rates per store, app and country."""
    return kpis.kpi_app_performance(_model(spark, tables_dir, "app_performance").fact_app_performance)


def kpi_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly subscribers, new per active and amount per active by store, SKU and country."""
    return kpis.kpi_subscriptions(_model(spark, tables_dir, "subscriptions").fact_subscriptions)


# Cross-store identity.

def suggest_app_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Google and Apple apps that no alias links yet and that seem to be one, with a confidence from 0 to 1."""
    model = StoreModel(spark, tables_dir)
    columns = ("source_system", "app_id", "country_code")
    revenue, performance, subscriptions = (u.select(*columns) for u in model.unions)
    return linking.suggest_app_links(revenue.unionByName(performance).unionByName(subscriptions), model.aliases())


def app_alias_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each aliased app id resolved through its chain of links to a final id (cycles resolve to nothing)."""
    return conform.app_alias_closure(_model(spark, tables_dir).aliases())


def conform_with_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue rows with canonical cross-store app and product ids attached."""
    m = _model(spark, tables_dir, "revenue")
    return conform.conform_with_aliases(m.revenue_union, m.aliases())


def cross_store_app_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly installs and paid units of each canonical app on both stores."""
    m = _model(spark, tables_dir, "revenue", "app_performance")
    zero = F.lit(0).cast("bigint")
    installs = m.performance_union.select(
        "source_system", "app_id", "period_date",
        F.when(F.col("source_system") == "google", F.col("installs")).alias("google_installs"),
        F.when(F.col("source_system") == "apple", F.col("installs")).alias("apple_installs"),
        zero.alias("google_units"), zero.alias("apple_units"),
    )
    units = m.revenue_union.where(
        ((F.col("source_system") == "google") & (F.col("report_type") == "estimated_sales"))
        | ((F.col("source_system") == "apple") & (F.col("report_type") == "sales"))
    ).select(
        "source_system", "app_id", "period_date",
        zero.alias("google_installs"), zero.alias("apple_installs"),
        F.when(F.col("source_system") == "google", F.col("units")).alias("google_units"),
        F.when(F.col("source_system") == "apple", F.col("units")).alias("apple_units"),
    )
    rows = conform.canonical_apps(installs.unionByName(units).where(F.col("period_date").isNotNull()), m.aliases())
    measures = ["google_installs", "apple_installs", "google_units", "apple_units"]
    return rows.groupBy(
        "canonical_source_system", "canonical_app_id", month_text("period_date").alias("report_month")
    ).agg(*[F.coalesce(F.sum(c), zero).cast("bigint").alias(c) for c in measures])


def cross_store_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly active and new subscribers of each canonical app on both stores, after alias resolution."""
    m = _model(spark, tables_dir, "subscriptions")
    zero = F.lit(0).cast("bigint")
    rows = conform.canonical_apps(m.subscriptions_union.where(F.col("period_date").isNotNull()), m.aliases())
    google, apple = F.col("source_system") == "google", F.col("source_system") == "apple"
    return rows.groupBy(
        "canonical_source_system", "canonical_app_id", month_text("period_date").alias("report_month")
    ).agg(
        F.coalesce(F.sum(F.when(google, F.col("active_subscribers"))), zero).cast("bigint").alias("google_active"),
        F.coalesce(F.sum(F.when(apple, F.col("active_subscribers"))), zero).cast("bigint").alias("apple_active"),
        F.coalesce(F.sum(F.when(google, F.col("new_subscribers"))), zero).cast("bigint").alias("google_new"),
        F.coalesce(F.sum(F.when(apple, F.col("new_subscribers"))), zero).cast("bigint").alias("apple_new"),
    )


# Check SQL (DuckDB dialect) of the queries above, over the report tables
# registered as views under their names. Used by the tests to check the Spark
# plans against an independent statement of the same rules.

def _sql_month_start(m: str) -> str:
    t = f"replace({m}, '-', '')"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}(0[1-9]|1[0-2])') "
            f"THEN make_date(CAST(substr({t}, 1, 4) AS INTEGER), CAST(substr({t}, 5, 2) AS INTEGER), 1) END")


def _sql_money(c: str) -> str:
    return f"CAST(round(CAST({c} AS DECIMAL(30,10)), 4) AS DECIMAL(18,4))"


_REVENUE_COLUMNS = ("source_system, report_type, app_id, app_name, product_id, product_name, "
                    "country_code, currency_code")

MODEL_CTES_SQL = "WITH " + CURRENT_FILES_CTES_SQL + ",\n    " + ",\n    ".join(SILVER_CTES_SQL.values()) + f""",
    revenue_union AS (
        SELECT {_REVENUE_COLUMNS}, transaction_date AS period_date, 'day' AS period_grain, units, gross_amount, net_amount
        FROM silver_google_estimated_sales
        UNION ALL
        SELECT {_REVENUE_COLUMNS}, transaction_date, 'day', units, gross_amount, net_amount FROM silver_google_earnings
        UNION ALL
        SELECT {_REVENUE_COLUMNS}, transaction_date, 'day', units, gross_amount, net_amount FROM silver_apple_sales
        UNION ALL
        SELECT {_REVENUE_COLUMNS}, {_sql_month_start('report_month')}, 'month', units, gross_amount, net_amount
        FROM silver_apple_finance
    ),
    app_performance_union AS (
        SELECT source_system, report_type, app_id, app_name, country_code, transaction_date AS period_date,
               installs, CAST(NULL AS DOUBLE) AS crash_rate, CAST(NULL AS DOUBLE) AS anr_rate
        FROM silver_google_installs
        UNION ALL
        SELECT source_system, report_type, app_id, app_name, country_code, transaction_date, installs, NULL, NULL
        FROM silver_apple_installs
        UNION ALL
        SELECT source_system, report_type, app_id, app_name, country_code, metric_date, NULL, crash_rate, anr_rate
        FROM silver_google_crashes
        UNION ALL
        SELECT source_system, report_type, app_id, app_name, country_code, metric_date, NULL, crash_rate, NULL
        FROM silver_apple_crashes
    ),
    subscriptions_union AS (
        SELECT source_system, report_type, app_id, app_name, subscription_sku, country_code,
               {_sql_month_start('report_month')} AS period_date, active_subscribers, new_subscribers,
               revenue, CAST(NULL AS DOUBLE) AS developer_proceeds
        FROM silver_google_subscriptions
        UNION ALL
        SELECT source_system, report_type, app_id, app_name, subscription_sku, country_code,
               {_sql_month_start('report_month')}, active_subscribers, new_subscribers, NULL, developer_proceeds
        FROM silver_apple_subscriptions
    ),
    all_union_rows AS (
        SELECT source_system, report_type, app_id, app_name, country_code, period_date FROM revenue_union
        UNION ALL
        SELECT source_system, report_type, app_id, app_name, country_code, period_date FROM app_performance_union
        UNION ALL
        SELECT source_system, report_type, app_id, app_name, country_code, period_date FROM subscriptions_union
    ),
    fact_revenue AS (
        SELECT source_system, app_id, product_id, country_code, report_type, period_date, period_grain, currency_code,
               CAST(sum(units) AS BIGINT) AS units,
               CAST(sum({_sql_money("CASE WHEN report_type = 'finance' THEN gross_amount * units ELSE gross_amount END")}) AS DECIMAL(18,4)) AS gross_amount,
               CAST(sum({_sql_money('net_amount')}) AS DECIMAL(18,4)) AS net_amount,
               CAST(year(period_date) AS INTEGER) AS year, CAST(month(period_date) AS INTEGER) AS month
        FROM revenue_union GROUP BY ALL
    ),
    fact_app_performance AS (
        SELECT source_system, app_id, country_code, report_type, period_date,
               CAST(sum(installs) AS BIGINT) AS installs,
               CAST(avg(round(CAST(crash_rate AS DECIMAL(30,10)), 6)) AS DOUBLE) AS crash_rate,
               CAST(avg(round(CAST(anr_rate AS DECIMAL(30,10)), 6)) AS DOUBLE) AS anr_rate,
               CAST(year(period_date) AS INTEGER) AS year, CAST(month(period_date) AS INTEGER) AS month
        FROM app_performance_union GROUP BY ALL
    ),
    fact_subscriptions AS (
        SELECT source_system, app_id, subscription_sku, country_code, report_type, period_date,
               CAST(sum(active_subscribers) AS BIGINT) AS active_subscribers,
               CAST(sum(new_subscribers) AS BIGINT) AS new_subscribers,
               CAST(sum({_sql_money('revenue')}) AS DECIMAL(18,4)) AS revenue,
               CAST(sum({_sql_money('developer_proceeds')}) AS DECIMAL(18,4)) AS developer_proceeds,
               CAST(year(period_date) AS INTEGER) AS year, CAST(month(period_date) AS INTEGER) AS month
        FROM subscriptions_union GROUP BY ALL
    ),
    dim_source_system AS (
        SELECT source_system, CASE source_system WHEN 'google' THEN 'Google Play'
                                                 WHEN 'apple' THEN 'Apple App Store' END AS store_name
        FROM (SELECT DISTINCT source_system FROM all_union_rows)
    ),
    dim_report_type AS (
        SELECT report_type, CASE WHEN report_type IN ('estimated_sales', 'earnings', 'sales', 'finance') THEN 'revenue'
                                 WHEN report_type IN ('installs', 'crashes') THEN 'app_performance'
                                 WHEN report_type = 'subscriptions' THEN 'subscriptions' END AS domain
        FROM (SELECT DISTINCT report_type FROM all_union_rows)
    ),
    dim_date AS (
        SELECT CAST(coalesce(year(period_date) * 10000 + month(period_date) * 100 + day(period_date), -1) AS INTEGER) AS date_key,
               period_date AS calendar_date, CAST(year(period_date) AS INTEGER) AS year,
               CAST(quarter(period_date) AS INTEGER) AS quarter, CAST(month(period_date) AS INTEGER) AS month,
               CAST(day(period_date) AS INTEGER) AS day, strftime(period_date, '%Y%m') AS report_month
        FROM (SELECT DISTINCT period_date FROM all_union_rows)
    )
"""

NORMALIZED_FEED_SQL = {name: MODEL_CTES_SQL + f"SELECT * FROM silver_{name}" for name in SILVER_CTES_SQL}
REVENUE_UNION_SQL = MODEL_CTES_SQL + "SELECT * FROM revenue_union"
APP_PERFORMANCE_UNION_SQL = MODEL_CTES_SQL + "SELECT * FROM app_performance_union"
SUBSCRIPTIONS_UNION_SQL = MODEL_CTES_SQL + "SELECT * FROM subscriptions_union"
FACT_REVENUE_SQL = MODEL_CTES_SQL + "SELECT * FROM fact_revenue"
FACT_APP_PERFORMANCE_SQL = MODEL_CTES_SQL + "SELECT * FROM fact_app_performance"
FACT_SUBSCRIPTIONS_SQL = MODEL_CTES_SQL + "SELECT * FROM fact_subscriptions"
DIM_SOURCE_SYSTEM_SQL = MODEL_CTES_SQL + "SELECT * FROM dim_source_system"
DIM_REPORT_TYPE_SQL = MODEL_CTES_SQL + "SELECT * FROM dim_report_type"
DIM_DATE_SQL = MODEL_CTES_SQL + "SELECT * FROM dim_date"
DIM_COUNTRY_SQL = MODEL_CTES_SQL + """
SELECT country_code, coalesce(regexp_full_match(country_code, '[A-Z]{2}'), false) AS is_iso_shape
FROM (SELECT DISTINCT country_code FROM all_union_rows)"""
DIM_APP_SQL = MODEL_CTES_SQL + """
SELECT source_system, app_id, min(app_name) AS app_name FROM all_union_rows GROUP BY source_system, app_id"""
DIM_PRODUCT_SQL = MODEL_CTES_SQL + """
SELECT source_system, app_id, product_id,
       CASE WHEN bool_or(in_revenue) THEN min(product_name) ELSE product_id END AS product_name
FROM (SELECT source_system, app_id, product_id, product_name, true AS in_revenue FROM revenue_union
      UNION ALL
      SELECT source_system, app_id, subscription_sku, NULL, false FROM subscriptions_union)
GROUP BY source_system, app_id, product_id"""
STAR_QUERY_SQL = MODEL_CTES_SQL + """
SELECT s.store_name, t.domain, f.report_type, d.year, d.quarter, f.currency_code,
       CAST(sum(f.units) AS BIGINT) AS units, CAST(sum(f.net_amount) AS DECIMAL(18,4)) AS net_amount,
       count(*) AS fact_rows
FROM fact_revenue f
LEFT JOIN dim_source_system s ON f.source_system = s.source_system
LEFT JOIN dim_report_type t ON f.report_type = t.report_type
LEFT JOIN dim_date d ON CAST(coalesce(year(f.period_date) * 10000 + month(f.period_date) * 100 + day(f.period_date), -1) AS INTEGER) = d.date_key
GROUP BY ALL"""
KPI_REVENUE_SQL = MODEL_CTES_SQL + """
SELECT strftime(period_date, '%Y%m') AS report_month, source_system, country_code, report_type, currency_code,
       CAST(sum(units) AS BIGINT) AS units, CAST(sum(gross_amount) AS DECIMAL(18,4)) AS gross_amount,
       CAST(sum(net_amount) AS DECIMAL(18,4)) AS net_amount,
       CAST(sum(net_amount) AS DOUBLE) / CAST(nullif(sum(units), 0) AS DOUBLE) AS net_per_unit
FROM fact_revenue GROUP BY ALL"""
KPI_APP_PERFORMANCE_SQL = MODEL_CTES_SQL + """
SELECT strftime(period_date, '%Y%m') AS report_month, source_system, app_id, country_code,
       CAST(sum(installs) AS BIGINT) AS installs, avg(crash_rate) AS mean_crash_rate, max(crash_rate) AS max_crash_rate,
       avg(anr_rate) AS mean_anr_rate, max(anr_rate) AS max_anr_rate
FROM fact_app_performance GROUP BY ALL"""
KPI_SUBSCRIPTIONS_SQL = MODEL_CTES_SQL + """
SELECT report_month, source_system, subscription_sku, country_code, active_subscribers, new_subscribers, amount,
       CAST(new_subscribers AS DOUBLE) / CAST(nullif(active_subscribers, 0) AS DOUBLE) AS new_per_active,
       CAST(amount AS DOUBLE) / CAST(nullif(active_subscribers, 0) AS DOUBLE) AS amount_per_active
FROM (SELECT strftime(period_date, '%Y%m') AS report_month, source_system, subscription_sku, country_code,
             CAST(sum(active_subscribers) AS BIGINT) AS active_subscribers,
             CAST(sum(new_subscribers) AS BIGINT) AS new_subscribers,
             CAST(sum(CASE WHEN source_system = 'google' THEN revenue ELSE developer_proceeds END) AS DECIMAL(18,4)) AS amount
      FROM fact_subscriptions GROUP BY ALL)"""

# Alias resolution, stated as a recursive walk that stops at an id with no
# outgoing link or at the first id visited twice.
ALIAS_CLOSURE_CTES_SQL = """
    app_links AS (
        SELECT source_system AS s_sys, from_id AS s_id, target_source_system AS t_sys, to_id AS t_id FROM (
            SELECT *, row_number() OVER (PARTITION BY source_system, from_id ORDER BY alias_id) AS rn
            FROM id_aliases WHERE kind = 'app') WHERE rn = 1
    ),
    walk(start_sys, start_id, cur_sys, cur_id, hops, path, cyclic) AS (
        SELECT s_sys, s_id, t_sys, t_id, 1, [s_sys || chr(31) || s_id, t_sys || chr(31) || t_id],
               s_sys = t_sys AND s_id = t_id
        FROM app_links
        UNION ALL
        SELECT w.start_sys, w.start_id, l.t_sys, l.t_id, w.hops + 1,
               list_append(w.path, l.t_sys || chr(31) || l.t_id), list_contains(w.path, l.t_sys || chr(31) || l.t_id)
        FROM walk w JOIN app_links l ON l.s_sys = w.cur_sys AND l.s_id = w.cur_id
        WHERE NOT w.cyclic
    ),
    app_alias_closure AS (
        SELECT start_sys AS source_system, start_id AS from_id,
               CASE WHEN NOT cyclic THEN cur_sys END AS canonical_source_system,
               CASE WHEN NOT cyclic THEN cur_id END AS canonical_app_id,
               CASE WHEN NOT cyclic THEN hops END AS hops
        FROM walk w
        WHERE cyclic OR NOT EXISTS (SELECT 1 FROM app_links l WHERE l.s_sys = w.cur_sys AND l.s_id = w.cur_id)
    )"""

APP_ALIAS_CLOSURE_SQL = "WITH RECURSIVE " + ALIAS_CLOSURE_CTES_SQL + """
SELECT source_system, from_id, canonical_source_system, canonical_app_id, CAST(hops AS INTEGER) AS hops
FROM app_alias_closure"""

_ALIASED_MODEL_SQL = MODEL_CTES_SQL.replace("WITH ", "WITH RECURSIVE ", 1).rstrip() + "," + ALIAS_CLOSURE_CTES_SQL + """,
    resolved AS (SELECT source_system, from_id, canonical_source_system, canonical_app_id
                 FROM app_alias_closure WHERE canonical_app_id IS NOT NULL)
"""

CONFORM_WITH_ALIASES_SQL = _ALIASED_MODEL_SQL + """
SELECT u.source_system, u.report_type, u.app_id, u.product_id,
       coalesce(r.canonical_source_system, u.source_system) AS canonical_source_system,
       CASE WHEN r.from_id IS NOT NULL THEN r.canonical_app_id ELSE u.app_id END AS canonical_app_id,
       coalesce((SELECT p.to_id FROM id_aliases p
                 WHERE p.kind = 'product' AND p.source_system = u.source_system
                   AND p.app_id = CASE WHEN r.from_id IS NOT NULL THEN r.canonical_app_id ELSE u.app_id END
                   AND p.from_id = u.product_id
                 ORDER BY p.alias_id LIMIT 1), u.product_id) AS canonical_product_id,
       u.country_code, u.currency_code, u.period_date, u.units, u.net_amount
FROM revenue_union u LEFT JOIN resolved r ON r.source_system = u.source_system AND r.from_id = u.app_id"""

CROSS_STORE_APP_SUMMARY_SQL = _ALIASED_MODEL_SQL + """
SELECT canonical_source_system, canonical_app_id, report_month,
       CAST(coalesce(sum(gi), 0) AS BIGINT) AS google_installs, CAST(coalesce(sum(ai), 0) AS BIGINT) AS apple_installs,
       CAST(coalesce(sum(gu), 0) AS BIGINT) AS google_units, CAST(coalesce(sum(au), 0) AS BIGINT) AS apple_units
FROM (
    SELECT coalesce(r.canonical_source_system, x.source_system) AS canonical_source_system,
           CASE WHEN r.from_id IS NOT NULL THEN r.canonical_app_id ELSE x.app_id END AS canonical_app_id,
           strftime(x.period_date, '%Y%m') AS report_month, gi, ai, gu, au
    FROM (
        SELECT source_system, app_id, period_date,
               CASE WHEN source_system = 'google' THEN installs END AS gi,
               CASE WHEN source_system = 'apple' THEN installs END AS ai, 0 AS gu, 0 AS au
        FROM app_performance_union
        UNION ALL
        SELECT source_system, app_id, period_date, 0, 0,
               CASE WHEN source_system = 'google' THEN units END, CASE WHEN source_system = 'apple' THEN units END
        FROM revenue_union
        WHERE (source_system = 'google' AND report_type = 'estimated_sales') OR (source_system = 'apple' AND report_type = 'sales')
    ) x LEFT JOIN resolved r ON r.source_system = x.source_system AND r.from_id = x.app_id
    WHERE x.period_date IS NOT NULL)
GROUP BY ALL"""

CROSS_STORE_SUBSCRIPTIONS_SQL = _ALIASED_MODEL_SQL + """
SELECT coalesce(r.canonical_source_system, x.source_system) AS canonical_source_system,
       CASE WHEN r.from_id IS NOT NULL THEN r.canonical_app_id ELSE x.app_id END AS canonical_app_id,
       strftime(x.period_date, '%Y%m') AS report_month,
       CAST(coalesce(sum(CASE WHEN x.source_system = 'google' THEN x.active_subscribers END), 0) AS BIGINT) AS google_active,
       CAST(coalesce(sum(CASE WHEN x.source_system = 'apple' THEN x.active_subscribers END), 0) AS BIGINT) AS apple_active,
       CAST(coalesce(sum(CASE WHEN x.source_system = 'google' THEN x.new_subscribers END), 0) AS BIGINT) AS google_new,
       CAST(coalesce(sum(CASE WHEN x.source_system = 'apple' THEN x.new_subscribers END), 0) AS BIGINT) AS apple_new
FROM subscriptions_union x LEFT JOIN resolved r ON r.source_system = x.source_system AND r.from_id = x.app_id
WHERE x.period_date IS NOT NULL
GROUP BY ALL"""
