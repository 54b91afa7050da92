"""Report queries over a data directory: checks, audits, parse maps and analytics.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
Queries over raw text use the current deliveries (the last loaded delivery of
each feed month), except where a report is about delivery history itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions import parsing
from storelens.operators import analytics, audits, checks
from storelens.operators.deliveries import CURRENT_RAW_CTES_SQL, Deliveries
from storelens.operators.feeds import COUNTRY_COLUMN, DAILY_FEEDS, FEEDS, SQL_PARSERS, TYPED_COLUMNS
from storelens.plans.model import StoreModel
from storelens.plans.model_queries import MODEL_CTES_SQL
from storelens.sources.tables import ReportTables


def _tables(spark: SparkSession, tables_dir: str) -> ReportTables:
    return ReportTables(spark, tables_dir)


def _current_rows(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return Deliveries(_tables(spark, tables_dir), [feed]).current_rows(feed)


# Delivery checks.

def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required headers each delivered file's header line lacks."""
    return checks.check_required_columns(_tables(spark, tables_dir).report_files())


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and rows of every delivery, flagging empty ones."""
    return checks.check_not_empty(Deliveries(_tables(spark, tables_dir)))


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered header variants per feed: failures, reordering, byte-order marks, extra columns."""
    return checks.header_drift_report(_tables(spark, tables_dir).report_files())


def delivery_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed months of the reporting span without a loaded delivery."""
    return checks.delivery_completeness(Deliveries(_tables(spark, tables_dir)))


def raw_delivery_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current raw rows of google_installs as text, tagged with file and delivery month."""
    rows = _current_rows(spark, tables_dir, "google_installs")
    return rows.select(
        "file_id", F.col("delivery_month").alias("report_month"),
        "report_date", "package_name", "country", "installs",
    )


# Value parsing maps.

def parse_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw count text and the integer silver stores for it."""
    return audits.distinct_value_map(_tables(spark, tables_dir), audits.typed_columns_of("count"), parsing.parse_count)


def parse_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw money or rate text and the double silver stores for it."""
    return audits.distinct_value_map(_tables(spark, tables_dir), audits.typed_columns_of("amount"), parsing.parse_amount)


def parse_report_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw date text of the daily feeds and the date silver stores for it."""
    return audits.distinct_value_map(
        _tables(spark, tables_dir), audits.typed_columns_of("date", DAILY_FEEDS), parsing.parse_report_date
    )


def timestamp_prefix_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct Google charge timestamp and the date taken from its first ten characters."""
    return audits.distinct_value_map(
        _tables(spark, tables_dir), audits.typed_columns_of("timestamp_date"), parsing.timestamp_prefix_date
    )



# Audits.

def late_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows dated before, after or outside the month their delivery was for, per daily feed and month."""
    return audits.late_rows_report(Deliveries(_tables(spark, tables_dir), DAILY_FEEDS))


def restatement_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a restating delivery removed, added and kept against the delivery it replaced."""
    return audits.restatement_diff(_tables(spark, tables_dir))


def restatement_revenue_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and net of the replaced and replacing revenue deliveries, and the change, per currency."""
    return audits.restatement_revenue_impact(_tables(spark, tables_dir))


def repeated_lines_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files containing some line more than once."""
    return audits.repeated_lines_audit(_tables(spark, tables_dir))


def duplicate_grain_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Install keys reported twice in one delivery with different counts."""
    return audits.duplicate_grain_keys(
        Deliveries(_tables(spark, tables_dir), ["google_installs", "apple_installs"])
    )


def country_code_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country texts that are not clean two-letter codes, with a suggested fix."""
    return audits.country_code_audit(Deliveries(_tables(spark, tables_dir)))


def unparseable_values_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and column, raw values silver stores as NULL, with an example."""
    return audits.unparseable_values_audit(Deliveries(_tables(spark, tables_dir)))


def currency_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Google earnings lines whose merchant currency differs from the buyer currency they are labelled with."""
    return audits.currency_mismatch_report(Deliveries(_tables(spark, tables_dir), ["google_earnings"]))


def unmatched_app_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store app ids no alias link touches, with how many rows they carry."""
    m = StoreModel(spark, tables_dir)
    return audits.unmatched_app_ids(*m.unions, m.aliases())


# Revenue analytics.

def distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Google order lines, distinct orders and renewal orders per app and month."""
    return analytics.distinct_orders(_current_rows(spark, tables_dir, "google_estimated_sales"))


def approx_distinct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct Google orders per app and month."""
    return analytics.approx_distinct_orders(_current_rows(spark, tables_dir, "google_estimated_sales"))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products holding at least one percent of all Google order lines, with their counts."""
    return analytics.approx_top_products(_current_rows(spark, tables_dir, "google_estimated_sales"))


def sales_earnings_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Google estimated sales against earnings charges per app, product, country, currency and day."""
    d = Deliveries(_tables(spark, tables_dir), ["google_estimated_sales", "google_earnings"])
    return analytics.sales_earnings_reconciliation(
        d.current_rows("google_estimated_sales"), d.current_rows("google_earnings")
    )


def earnings_payout_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly Google payout per app and merchant currency split into charges, fees and refunds."""
    return analytics.earnings_payout_breakdown(_current_rows(spark, tables_dir, "google_earnings"))


def refund_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of Google charge lines refunded, per app."""
    return analytics.refund_rate(_current_rows(spark, tables_dir, "google_earnings"))


def product_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of subscription lines among Google order lines, per app."""
    return analytics.product_type_mix(_current_rows(spark, tables_dir, "google_estimated_sales"))


def apple_finance_vs_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apple monthly finance units against daily sales units per SKU, country, currency and month."""
    d = Deliveries(_tables(spark, tables_dir), ["apple_finance", "apple_sales"])
    return analytics.apple_finance_vs_sales(d.current_rows("apple_finance"), d.current_rows("apple_sales"))


def revenue_mom_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month change of net revenue per store, app and currency."""
    return analytics.revenue_mom_growth(StoreModel(spark, tables_dir, ("revenue",)).fact_revenue)


def revenue_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of monthly net revenue per store, app and currency."""
    return analytics.revenue_trend_fit(StoreModel(spark, tables_dir, ("revenue",)).fact_revenue)


def top_apps_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three apps with most paid units in each country."""
    return analytics.top_apps_by_country(StoreModel(spark, tables_dir, ("revenue",)).fact_revenue)


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Google earnings units and net rolled up country, year and currency in one result."""
    return analytics.revenue_rollup(StoreModel(spark, tables_dir, ("revenue",)).fact_revenue)


def country_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of monthly Google earnings net within its currency."""
    return analytics.country_revenue_share(StoreModel(spark, tables_dir, ("revenue",)).fact_revenue)


def daily_units_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily paid units per store app with a trailing seven-day total."""
    return analytics.daily_units_rolling_7d(StoreModel(spark, tables_dir, ("revenue",)).fact_revenue)


def app_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reported day, report types and rows of every store app."""
    return analytics.app_activity_span(*StoreModel(spark, tables_dir).unions)


# App performance analytics.

def installs_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily installs per store app and country with a trailing seven-day total and mean."""
    return analytics.installs_rolling_7d(StoreModel(spark, tables_dir, ("app_performance",)).fact_app_performance)


def installs_dense_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily installs per store app, zero on unreported days."""
    return analytics.installs_dense_daily(StoreModel(spark, tables_dir, ("app_performance",)).fact_app_performance)


def crash_rate_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose crash rate reached three times the previous four weeks' mean."""
    return analytics.crash_rate_spikes(StoreModel(spark, tables_dir, ("app_performance",)).fact_app_performance)


def crash_spike_install_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installs in the week before and the week after each crash spike."""
    return analytics.crash_spike_install_impact(StoreModel(spark, tables_dir, ("app_performance",)).fact_app_performance)


def vitals_threshold_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Google days per app, country and month above the store's crash or not-responding thresholds."""
    return analytics.vitals_threshold_breaches(StoreModel(spark, tables_dir, ("app_performance",)).fact_app_performance)


def worst_crash_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five worst crash-rate days of each store app."""
    return analytics.worst_crash_days(StoreModel(spark, tables_dir, ("app_performance",)).fact_app_performance)


def approx_crash_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile daily crash rate per store app."""
    return analytics.approx_crash_rate_quantiles(StoreModel(spark, tables_dir, ("app_performance",)).fact_app_performance)


def installs_country_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of a store app's monthly installs."""
    return analytics.installs_country_share(StoreModel(spark, tables_dir, ("app_performance",)).fact_app_performance)


def installs_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installs over every combination of store, country and year."""
    return analytics.installs_cube(StoreModel(spark, tables_dir, ("app_performance",)).fact_app_performance)


def units_per_install(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid units per install per store app, country and month."""
    m = StoreModel(spark, tables_dir, ("revenue", "app_performance"))
    return analytics.units_per_install(m.fact_revenue, m.fact_app_performance)


# Subscription analytics.

def subscription_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly subscribers lost per store app, SKU and country."""
    return analytics.subscription_churn(StoreModel(spark, tables_dir, ("subscriptions",)).fact_subscriptions)


def subscription_sku_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each SKU's share of a store app's monthly active subscribers."""
    return analytics.subscription_sku_mix(StoreModel(spark, tables_dir, ("subscriptions",)).fact_subscriptions)



# Check SQL (DuckDB dialect) of the queries above, over the report tables
# registered as views under their names. The tests compare each query with it.

def _parse_sql(kind: str, column: str) -> str:
    return SQL_PARSERS[kind](column)


REPORT_CTES_SQL = MODEL_CTES_SQL.rstrip() + ",\n    " + CURRENT_RAW_CTES_SQL + "\n"

CHECK_REQUIRED_COLUMNS_SQL = REPORT_CTES_SQL + "SELECT file_id, feed, missing, passed FROM file_status"

CHECK_NOT_EMPTY_SQL = REPORT_CTES_SQL + """
SELECT delivery_id, feed, report_month, files, rows_found AS rows, rows_found = 0 AS empty FROM delivery_totals"""

HEADER_DRIFT_REPORT_SQL = REPORT_CTES_SQL + """
SELECT feed, header_line, count(*) AS files, starts_with(header_line, chr(65279)) AS has_bom,
       bool_and(passed) AS passed,
       bool_and(passed) AND any_value(list_filter(names, lambda n: list_contains(headers, n))) <> any_value(headers)
           AS reordered,
       any_value(list_sort(list_distinct(list_filter(names, lambda n: NOT list_contains(headers, n))))) AS extras
FROM file_status JOIN required_headers USING (feed)
GROUP BY feed, header_line"""

RAW_DELIVERY_SCAN_SQL = REPORT_CTES_SQL + """
SELECT file_id, delivery_month AS report_month, report_date, package_name, country, installs
FROM current_raw_google_installs"""


def _value_map_sql(kind: str, feeds=None) -> str:
    texts = " UNION ".join(
        f"SELECT {c} AS raw_text FROM {FEEDS[feed].table} WHERE {c} IS NOT NULL"
        for feed, cols in TYPED_COLUMNS.items() if feeds is None or feed in feeds
        for c, k in cols.items() if k == kind
    )
    return f"SELECT raw_text, {_parse_sql(kind, 'raw_text')} AS value FROM (SELECT DISTINCT raw_text FROM ({texts}))"


PARSE_COUNT_SQL = _value_map_sql("count")
PARSE_AMOUNT_SQL = _value_map_sql("amount")
PARSE_REPORT_DATE_SQL = _value_map_sql("date", DAILY_FEEDS)
TIMESTAMP_PREFIX_DATE_SQL = _value_map_sql("timestamp_date")


def _row_date_sql(feed: str) -> str:
    column = FEEDS[feed].date_column
    return _parse_sql(TYPED_COLUMNS[feed][column], column)


LATE_ROWS_REPORT_SQL = REPORT_CTES_SQL + " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, delivery_month AS report_month, count(*) AS rows,
           count(*) FILTER (WHERE strftime({_row_date_sql(feed)}, '%Y%m') < delivery_month) AS late_rows,
           count(*) FILTER (WHERE strftime({_row_date_sql(feed)}, '%Y%m') > delivery_month) AS early_rows,
           count(*) FILTER (WHERE {_row_date_sql(feed)} IS NULL) AS null_date_rows
    FROM current_raw_{feed} GROUP BY delivery_month"""
    for feed in DAILY_FEEDS
)


def _restatement_part(feed: str) -> str:
    cols = ", ".join(f"r.{c}" for c in FEEDS[feed].raw_columns)
    return f"""SELECT '{feed}' AS feed, d_month AS report_month,
           sum(greatest(old_n - new_n, 0)) AS removed_rows, sum(greatest(new_n - old_n, 0)) AS added_rows,
           sum(least(old_n, new_n)) AS kept_rows
    FROM (SELECT s.d_month, {cols}, count(*) FILTER (WHERE s.pos = 2) AS old_n,
                 count(*) FILTER (WHERE s.pos = 1) AS new_n
          FROM {FEEDS[feed].table} r JOIN sides s USING (file_id) WHERE s.feed = '{feed}' GROUP BY ALL)
    GROUP BY d_month"""


RESTATEMENT_DIFF_SQL = f"""
WITH deliveries AS (
    SELECT delivery_id, min(feed) AS feed, min(report_month) AS report_month, min(delivered_at) AS first_at
    FROM report_files GROUP BY delivery_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed, report_month ORDER BY first_at DESC, delivery_id DESC) AS pos
    FROM deliveries
), pairs AS (
    SELECT feed, report_month, max(CASE WHEN pos = 2 THEN delivery_id END) AS old_delivery_id,
           max(CASE WHEN pos = 1 THEN delivery_id END) AS new_delivery_id
    FROM ranked WHERE pos <= 2 GROUP BY feed, report_month HAVING max(CASE WHEN pos = 2 THEN delivery_id END) IS NOT NULL
), sides AS (
    SELECT f.file_id, r.feed, r.report_month AS d_month, r.pos FROM report_files f JOIN ranked r USING (delivery_id)
    WHERE r.pos <= 2
), diffs AS (
    {" UNION ALL ".join(_restatement_part(feed) for feed in FEEDS)}
)
SELECT p.feed, p.report_month, p.old_delivery_id, p.new_delivery_id,
       CAST(coalesce(d.removed_rows, 0) AS BIGINT) AS removed_rows, CAST(coalesce(d.added_rows, 0) AS BIGINT) AS added_rows,
       CAST(coalesce(d.kept_rows, 0) AS BIGINT) AS kept_rows
FROM pairs p LEFT JOIN diffs d USING (feed, report_month)"""

REPEATED_LINES_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, file_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
           CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
    FROM (SELECT file_id, {", ".join(f.raw_columns)}, count(*) AS n FROM {f.table} GROUP BY ALL)
    GROUP BY file_id HAVING sum(n) > count(*)"""
    for feed, f in FEEDS.items()
)

DUPLICATE_GRAIN_KEYS_SQL = REPORT_CTES_SQL + " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, delivery_month AS report_month, {app} AS app_id, {country} AS country_code, report_date,
           count(*) AS copies, list_sort(list_distinct(list({count}))) AS counts
    FROM current_raw_{feed} GROUP BY ALL
    HAVING count(*) > 1 AND count(DISTINCT {count}) + max(CASE WHEN {count} IS NULL THEN 1 ELSE 0 END) > 1"""
    for feed, (app, country, count) in {
        "google_installs": ("package_name", "country", "installs"),
        "apple_installs": ("app_name", "country_code", "app_units"),
    }.items()
)

COUNTRY_CODE_AUDIT_SQL = REPORT_CTES_SQL + " UNION ALL ".join(
    f"""SELECT '{feed}' AS feed, {col} AS country_text, count(*) AS rows,
           CASE WHEN regexp_full_match(trim({col}), '[A-Za-z]{{2}}') THEN upper(trim({col})) END AS fixed
    FROM current_raw_{feed} WHERE {col} IS NULL OR NOT regexp_full_match({col}, '[A-Z]{{2}}') GROUP BY ALL"""
    for feed, col in COUNTRY_COLUMN.items()
)

UNPARSEABLE_VALUES_AUDIT_SQL = REPORT_CTES_SQL + """
SELECT feed, column_name, count(*) AS bad_values, count(DISTINCT text) AS distinct_bad, min(text) AS example
FROM (""" + " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, '{c}' AS column_name, {c} AS text FROM current_raw_{feed} "
    f"WHERE {c} IS NOT NULL AND {_parse_sql(kind, c)} IS NULL"
    for feed, cols in TYPED_COLUMNS.items() for c, kind in cols.items()
) + ") GROUP BY feed, column_name"


def _money_sql(c: str) -> str:
    return f"CAST(sum(CAST(round(CAST({c} AS DECIMAL(30,10)), 4) AS DECIMAL(18,4))) AS DECIMAL(18,4))"


CURRENCY_MISMATCH_REPORT_SQL = REPORT_CTES_SQL + f"""
SELECT package_name AS app_id, buyer_currency, merchant_currency, count(*) AS lines,
       {_money_sql(_parse_sql('amount', 'buyer_amount'))} AS buyer_amount,
       {_money_sql(_parse_sql('amount', 'merchant_amount'))} AS merchant_amount
FROM current_raw_google_earnings
WHERE buyer_currency IS NOT NULL AND merchant_currency IS NOT NULL AND buyer_currency <> merchant_currency
GROUP BY ALL"""

UNMATCHED_APP_IDS_SQL = REPORT_CTES_SQL + """
SELECT source_system, app_id, count(*) AS rows FROM all_union_rows u
WHERE app_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM id_aliases a WHERE a.kind = 'app'
      AND ((a.source_system = u.source_system AND a.from_id = u.app_id)
        OR (a.target_source_system = u.source_system AND a.to_id = u.app_id)))
GROUP BY source_system, app_id"""

_CHARGE_MONTH = f"strftime({_parse_sql('timestamp_date', 'order_charged_date')}, '%Y%m')"
_EARNINGS_MONTH = f"strftime({_parse_sql('date', 'transaction_date')}, '%Y%m')"

DISTINCT_ORDERS_SQL = REPORT_CTES_SQL + f"""
SELECT package_name AS app_id, {_CHARGE_MONTH} AS report_month, count(*) AS lines,
       count(DISTINCT order_number) AS orders,
       count(DISTINCT CASE WHEN contains(order_number, '..') THEN order_number END) AS renewal_orders
FROM current_raw_google_estimated_sales GROUP BY ALL"""

SALES_EARNINGS_RECONCILIATION_SQL = REPORT_CTES_SQL + f"""
SELECT app_id, product_id, country_code, currency_code, day,
       CAST(sum(is_sale) AS BIGINT) AS sales_lines, CAST(sum(1 - is_sale) AS BIGINT) AS charge_lines,
       {_money_sql('sale_amount')} AS sales_amount, {_money_sql('charge_amount')} AS charge_amount,
       CAST(coalesce({_money_sql('sale_amount')}, 0) - coalesce({_money_sql('charge_amount')}, 0) AS DECIMAL(18,4)) AS amount_gap
FROM (
    SELECT package_name AS app_id, product_title AS product_id, country_of_buyer AS country_code,
           currency_of_sale AS currency_code, {_parse_sql('timestamp_date', 'order_charged_date')} AS day, 1 AS is_sale,
           {_parse_sql('amount', 'amount_buyer_currency')} AS sale_amount, CAST(NULL AS DOUBLE) AS charge_amount
    FROM current_raw_google_estimated_sales
    UNION ALL
    SELECT package_name, description, country_of_sale, buyer_currency, {_parse_sql('date', 'transaction_date')}, 0,
           NULL, {_parse_sql('amount', 'buyer_amount')}
    FROM current_raw_google_earnings WHERE transaction_type = 'Charge')
GROUP BY ALL"""

_MERCHANT = _parse_sql("amount", "merchant_amount")

EARNINGS_PAYOUT_BREAKDOWN_SQL = REPORT_CTES_SQL + f"""
SELECT *, CAST(-fees AS DOUBLE) / CAST(nullif(charges, 0) AS DOUBLE) AS fee_share FROM (
SELECT package_name AS app_id, {_EARNINGS_MONTH} AS report_month, merchant_currency,
       {_money_sql(f"CASE WHEN transaction_type = 'Charge' THEN {_MERCHANT} END")} AS charges,
       {_money_sql(f"CASE WHEN transaction_type = 'Google fee' THEN {_MERCHANT} END")} AS fees,
       {_money_sql(f"CASE WHEN transaction_type = 'Charge refund' THEN {_MERCHANT} END")} AS refunds,
       {_money_sql(f"CASE WHEN transaction_type = 'Google fee refund' THEN {_MERCHANT} END")} AS fee_refunds,
       {_money_sql(_MERCHANT)} AS payout
FROM current_raw_google_earnings GROUP BY ALL)"""

REFUND_RATE_SQL = REPORT_CTES_SQL + f"""
SELECT *, CAST(refund_lines AS DOUBLE) / CAST(nullif(charge_lines, 0) AS DOUBLE) AS refund_rate FROM (
SELECT package_name AS app_id, {_EARNINGS_MONTH} AS report_month,
       count(*) FILTER (WHERE transaction_type = 'Charge') AS charge_lines,
       count(*) FILTER (WHERE transaction_type = 'Charge refund') AS refund_lines
FROM current_raw_google_earnings WHERE transaction_type IN ('Charge', 'Charge refund') GROUP BY ALL)"""

PRODUCT_TYPE_MIX_SQL = REPORT_CTES_SQL + f"""
SELECT *, CAST(subscription_lines AS DOUBLE) / CAST(subscription_lines + inapp_lines AS DOUBLE) AS subscription_share FROM (
SELECT package_name AS app_id, {_CHARGE_MONTH} AS report_month,
       count(*) FILTER (WHERE lower(trim(product_type)) = 'subscription') AS subscription_lines,
       count(*) FILTER (WHERE lower(trim(product_type)) = 'inapp') AS inapp_lines
FROM current_raw_google_estimated_sales WHERE lower(trim(product_type)) IN ('subscription', 'inapp') GROUP BY ALL)"""

_MONTH_OF_TEXT = "strftime(make_date(CAST(substr(replace(delivery_month, '-', ''), 1, 4) AS INTEGER), CAST(substr(replace(delivery_month, '-', ''), 5, 2) AS INTEGER), 1), '%Y%m')"

APPLE_FINANCE_VS_SALES_SQL = REPORT_CTES_SQL + f"""
SELECT sku, country_code, currency_code, report_month,
       CAST(sum(f_units) AS BIGINT) AS finance_units, CAST(sum(s_units) AS BIGINT) AS sales_units,
       CAST(coalesce(sum(f_units), 0) - coalesce(sum(s_units), 0) AS BIGINT) AS unit_gap
FROM (
    SELECT sku, country_code, currency AS currency_code, {_MONTH_OF_TEXT} AS report_month,
           {_parse_sql('count', 'units')} AS f_units, CAST(NULL AS INTEGER) AS s_units
    FROM current_raw_apple_finance
    UNION ALL
    SELECT sku, country_code, currency_of_proceeds, strftime({_parse_sql('date', 'begin_date')}, '%Y%m'),
           NULL, {_parse_sql('count', 'units')}
    FROM current_raw_apple_sales WHERE {_parse_sql('date', 'begin_date')} IS NOT NULL)
GROUP BY ALL"""

_MONTHLY_NET = """monthly_net AS (
    SELECT source_system, app_id, currency_code, year(period_date) * 12 + month(period_date) - 1 AS m,
           CAST(sum(net_amount) AS DECIMAL(18,4)) AS net_amount
    FROM fact_revenue WHERE report_type IN ('earnings', 'sales') AND period_date IS NOT NULL GROUP BY ALL)"""

REVENUE_MOM_GROWTH_SQL = REPORT_CTES_SQL.rstrip() + ",\n    " + _MONTHLY_NET + """
SELECT c.source_system, c.app_id, c.currency_code,
       printf('%04d%02d', c.m // 12, c.m % 12 + 1) AS report_month, c.net_amount, p.net_amount AS prev_net_amount,
       CAST(c.net_amount - p.net_amount AS DOUBLE) / CAST(nullif(abs(p.net_amount), 0) AS DOUBLE) AS growth
FROM monthly_net c LEFT JOIN monthly_net p
  ON p.source_system IS NOT DISTINCT FROM c.source_system AND p.app_id IS NOT DISTINCT FROM c.app_id
 AND p.currency_code IS NOT DISTINCT FROM c.currency_code AND p.m = c.m - 1"""

REVENUE_TREND_FIT_SQL = REPORT_CTES_SQL.rstrip() + ",\n    " + _MONTHLY_NET + """
SELECT source_system, app_id, currency_code, CAST(count(*) AS INTEGER) AS months,
       regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, t) END AS r2
FROM (SELECT *, CAST(m - 2025 * 12 AS DOUBLE) AS t, CAST(net_amount AS DOUBLE) AS y FROM monthly_net WHERE net_amount IS NOT NULL)
GROUP BY ALL HAVING count(*) >= 3"""

TOP_APPS_BY_COUNTRY_SQL = REPORT_CTES_SQL + """
SELECT country_code, CAST(rank AS INTEGER) AS rank, source_system, app_id, units FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY units DESC, source_system ASC NULLS LAST,
                                 app_id ASC NULLS LAST) AS rank
    FROM (SELECT country_code, source_system, app_id, CAST(sum(coalesce(units, 0)) AS BIGINT) AS units
          FROM fact_revenue WHERE report_type IN ('estimated_sales', 'sales') AND country_code IS NOT NULL GROUP BY ALL))
WHERE rank <= 3"""

REVENUE_ROLLUP_SQL = REPORT_CTES_SQL + """
SELECT CASE grouping_id(currency_code, year, country_code) WHEN 0 THEN 'country' WHEN 1 THEN 'year' ELSE 'currency' END AS level,
       currency_code, year, country_code, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(net_amount) AS DECIMAL(18,4)) AS net_amount
FROM fact_revenue WHERE report_type = 'earnings'
GROUP BY ROLLUP (currency_code, year, country_code)
HAVING grouping_id(currency_code, year, country_code) <> 7"""

COUNTRY_REVENUE_SHARE_SQL = REPORT_CTES_SQL + """
SELECT *, CAST(net_amount AS DOUBLE) / CAST(nullif(sum(net_amount) OVER (PARTITION BY report_month, currency_code), 0) AS DOUBLE) AS share
FROM (SELECT strftime(period_date, '%Y%m') AS report_month, currency_code, country_code,
             CAST(sum(net_amount) AS DECIMAL(18,4)) AS net_amount
      FROM fact_revenue WHERE report_type = 'earnings' AND period_date IS NOT NULL GROUP BY ALL)"""

DAILY_UNITS_ROLLING_7D_SQL = REPORT_CTES_SQL + """
SELECT *, CAST(sum(units) OVER (PARTITION BY source_system, app_id ORDER BY day
                                RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS units_7d
FROM (SELECT source_system, app_id, period_date AS day, CAST(sum(coalesce(units, 0)) AS BIGINT) AS units
      FROM fact_revenue WHERE report_type IN ('estimated_sales', 'sales') AND period_date IS NOT NULL GROUP BY ALL)"""

APP_ACTIVITY_SPAN_SQL = REPORT_CTES_SQL + """
SELECT source_system, app_id, min(period_date) AS first_date, max(period_date) AS last_date,
       CAST(count(DISTINCT report_type) AS INTEGER) AS report_types, count(*) AS rows
FROM all_union_rows GROUP BY source_system, app_id"""

_INSTALL_FACTS = "SELECT * FROM fact_app_performance WHERE report_type = 'installs' AND period_date IS NOT NULL"
_CRASH_FACTS = ("SELECT * FROM fact_app_performance WHERE report_type = 'crashes' AND period_date IS NOT NULL "
                "AND crash_rate IS NOT NULL")

INSTALLS_ROLLING_7D_SQL = REPORT_CTES_SQL + f"""
SELECT *, installs_7d / 7.0 AS avg_7d FROM (
SELECT source_system, app_id, country_code, period_date AS day, CAST(coalesce(installs, 0) AS BIGINT) AS installs,
       CAST(sum(coalesce(installs, 0)) OVER (PARTITION BY source_system, app_id, country_code ORDER BY period_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS installs_7d
FROM ({_INSTALL_FACTS}))"""

INSTALLS_DENSE_DAILY_SQL = REPORT_CTES_SQL + f"""
SELECT s.source_system, s.app_id, s.day, CAST(coalesce(d.installs, 0) AS BIGINT) AS installs, d.day IS NOT NULL AS reported
FROM (SELECT source_system, app_id, CAST(unnest(generate_series(min(period_date), max(period_date), INTERVAL 1 DAY)) AS DATE) AS day
      FROM ({_INSTALL_FACTS}) GROUP BY source_system, app_id) s
LEFT JOIN (SELECT source_system, app_id, period_date AS day, sum(coalesce(installs, 0)) AS installs
           FROM ({_INSTALL_FACTS}) GROUP BY ALL) d
  ON d.source_system = s.source_system AND d.app_id IS NOT DISTINCT FROM s.app_id AND d.day = s.day"""

CRASH_RATE_SPIKES_SQL = REPORT_CTES_SQL + f"""
SELECT source_system, app_id, country_code, day, crash_rate, baseline, crash_rate / baseline AS ratio FROM (
SELECT source_system, app_id, country_code, period_date AS day, crash_rate,
       avg(crash_rate) OVER w AS baseline, count(crash_rate) OVER w AS n
FROM ({_CRASH_FACTS})
WINDOW w AS (PARTITION BY source_system, app_id, country_code ORDER BY period_date
             RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
WHERE n >= 7 AND baseline > 0 AND crash_rate >= 3 * baseline"""

VITALS_THRESHOLD_BREACHES_SQL = REPORT_CTES_SQL + """
SELECT app_id, country_code, report_month, days, crash_breach_days, anr_breach_days,
       CAST(either AS DOUBLE) / CAST(days AS DOUBLE) AS breach_share FROM (
SELECT app_id, country_code, strftime(period_date, '%Y%m') AS report_month, count(*) AS days,
       count(*) FILTER (WHERE crash_rate > 0.0109) AS crash_breach_days,
       count(*) FILTER (WHERE anr_rate > 0.0047) AS anr_breach_days,
       count(*) FILTER (WHERE crash_rate > 0.0109 OR anr_rate > 0.0047) AS either
FROM fact_app_performance
WHERE source_system = 'google' AND report_type = 'crashes' AND period_date IS NOT NULL GROUP BY ALL)"""

WORST_CRASH_DAYS_SQL = REPORT_CTES_SQL + f"""
SELECT source_system, app_id, CAST(rank AS INTEGER) AS rank, country_code, day, crash_rate FROM (
SELECT source_system, app_id, country_code, period_date AS day, crash_rate,
       row_number() OVER (PARTITION BY source_system, app_id
                          ORDER BY crash_rate DESC, period_date ASC, country_code ASC NULLS LAST) AS rank
FROM ({_CRASH_FACTS})) WHERE rank <= 5"""

INSTALLS_COUNTRY_SHARE_SQL = REPORT_CTES_SQL + f"""
SELECT *, CAST(installs AS DOUBLE) / CAST(nullif(sum(installs) OVER (PARTITION BY source_system, app_id, report_month), 0) AS DOUBLE) AS share
FROM (SELECT source_system, app_id, strftime(period_date, '%Y%m') AS report_month, country_code,
             CAST(sum(coalesce(installs, 0)) AS BIGINT) AS installs
      FROM ({_INSTALL_FACTS}) GROUP BY ALL)"""

INSTALLS_CUBE_SQL = REPORT_CTES_SQL + """
SELECT CAST(grouping_id(source_system, country_code, year) AS INTEGER) AS rolled, source_system, country_code, year,
       CAST(sum(coalesce(installs, 0)) AS BIGINT) AS installs
FROM fact_app_performance WHERE report_type = 'installs'
GROUP BY CUBE (source_system, country_code, year)"""

UNITS_PER_INSTALL_SQL = REPORT_CTES_SQL + f"""
SELECT *, CAST(paid_units AS DOUBLE) / CAST(nullif(installs, 0) AS DOUBLE) AS units_per_install FROM (
SELECT source_system, app_id, country_code, report_month, CAST(sum(i) AS BIGINT) AS installs, CAST(sum(u) AS BIGINT) AS paid_units
FROM (SELECT source_system, app_id, country_code, strftime(period_date, '%Y%m') AS report_month,
             coalesce(installs, 0) AS i, 0 AS u FROM ({_INSTALL_FACTS})
      UNION ALL
      SELECT source_system, app_id, country_code, strftime(period_date, '%Y%m'), 0, coalesce(units, 0)
      FROM fact_revenue WHERE report_type IN ('estimated_sales', 'sales') AND period_date IS NOT NULL)
GROUP BY ALL)"""

SUBSCRIPTION_CHURN_SQL = REPORT_CTES_SQL + """
SELECT c.source_system, c.app_id, c.subscription_sku, c.country_code, strftime(c.period_date, '%Y%m') AS report_month,
       c.active_subscribers, c.new_subscribers, p.active_subscribers AS prev_active,
       p.active_subscribers + c.new_subscribers - c.active_subscribers AS lost,
       CAST(p.active_subscribers + c.new_subscribers - c.active_subscribers AS DOUBLE)
           / CAST(nullif(p.active_subscribers, 0) AS DOUBLE) AS churn_rate
FROM fact_subscriptions c LEFT JOIN fact_subscriptions p
  ON p.source_system IS NOT DISTINCT FROM c.source_system AND p.app_id IS NOT DISTINCT FROM c.app_id
 AND p.subscription_sku IS NOT DISTINCT FROM c.subscription_sku AND p.country_code IS NOT DISTINCT FROM c.country_code
 AND p.period_date = c.period_date - INTERVAL 1 MONTH
WHERE c.period_date IS NOT NULL"""

SUBSCRIPTION_SKU_MIX_SQL = REPORT_CTES_SQL + """
SELECT *, CAST(active_subscribers AS DOUBLE) / CAST(nullif(sum(active_subscribers) OVER (PARTITION BY source_system, app_id, report_month), 0) AS DOUBLE) AS share
FROM (SELECT source_system, app_id, strftime(period_date, '%Y%m') AS report_month, subscription_sku,
             CAST(sum(coalesce(active_subscribers, 0)) AS BIGINT) AS active_subscribers
      FROM fact_subscriptions WHERE period_date IS NOT NULL GROUP BY ALL)"""

_APP_COLUMN = {
    "google_estimated_sales": "package_name", "google_earnings": "package_name", "apple_sales": "title",
    "apple_finance": None, "google_installs": "package_name", "apple_installs": "app_name",
    "google_crashes": "package_name", "apple_crashes": "app_name", "google_subscriptions": "package_name",
    "apple_subscriptions": "app_name",
}


def _validation_part(feed: str) -> str:
    typed = TYPED_COLUMNS[feed]
    failed = " + ".join(f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_parse_sql(k, c)} IS NULL)" for c, k in typed.items())
    app = _APP_COLUMN[feed]
    null_app = f"count(*) FILTER (WHERE {app} IS NULL)" if app else "0"
    if FEEDS[feed].monthly:
        date_cols = "0 AS null_date_rows, CAST(NULL AS DATE) AS first_date, CAST(NULL AS DATE) AS last_date"
    else:
        d = _row_date_sql(feed)
        date_cols = f"count(*) FILTER (WHERE {d} IS NULL) AS null_date_rows, min({d}) AS first_date, max({d}) AS last_date"
    return f"""SELECT '{feed}' AS feed, delivery_month AS report_month, count(*) AS raw_rows, count(*) AS silver_rows,
           {null_app} AS null_app_rows, count(*) FILTER (WHERE {COUNTRY_COLUMN[feed]} IS NULL) AS null_country_rows,
           {date_cols}, {failed} AS failed_casts
    FROM current_raw_{feed} GROUP BY delivery_month"""


SILVER_VALIDATION_SQL = REPORT_CTES_SQL + """
SELECT feed, report_month, raw_rows, silver_rows, CAST(null_app_rows AS BIGINT) AS null_app_rows,
       null_country_rows, CAST(null_date_rows AS BIGINT) AS null_date_rows, CAST(failed_casts AS BIGINT) AS failed_casts,
       first_date, last_date
FROM (""" + " UNION ALL ".join(_validation_part(feed) for feed in FEEDS) + ")"

_MONTH_OF_DELIVERY = ("make_date(CAST(substr(replace(report_month, '-', ''), 1, 4) AS INTEGER), "
                      "CAST(substr(replace(report_month, '-', ''), 5, 2) AS INTEGER), 1)")

DELIVERY_COMPLETENESS_SQL = REPORT_CTES_SQL.rstrip() + f""",
    per_month AS (
        SELECT feed, {_MONTH_OF_DELIVERY} AS month, count(*) AS deliveries,
               count(*) FILTER (WHERE status = 'loaded') AS loaded
        FROM delivery_status GROUP BY ALL
    ),
    calendar AS (
        SELECT f.feed, CAST(m.month AS DATE) AS month
        FROM (SELECT DISTINCT feed FROM required_headers) f,
             (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM per_month) m
    )
SELECT c.feed, strftime(c.month, '%Y%m') AS report_month, CAST(coalesce(p.deliveries, 0) AS BIGINT) AS deliveries,
       CASE WHEN p.deliveries IS NULL THEN 'missing' ELSE 'failed' END AS status
FROM calendar c LEFT JOIN per_month p ON p.feed = c.feed AND p.month = c.month
WHERE coalesce(p.loaded, 0) = 0"""


def _impact_part(feed: str, units: str, net: str, currency: str) -> str:
    return f"""SELECT '{feed}' AS feed, s.d_month AS report_month, r.{currency} AS currency_code,
           sum(CASE WHEN s.pos = 2 THEN {units} END) AS old_units, sum(CASE WHEN s.pos = 1 THEN {units} END) AS new_units,
           {_money_sql(f"CASE WHEN s.pos = 2 THEN {net} END")} AS old_net,
           {_money_sql(f"CASE WHEN s.pos = 1 THEN {net} END")} AS new_net
    FROM {FEEDS[feed].table} r JOIN sides s USING (file_id) WHERE s.feed = '{feed}' GROUP BY ALL"""


RESTATEMENT_REVENUE_IMPACT_SQL = RESTATEMENT_DIFF_SQL.split("), diffs AS (")[0] + """), impact AS (
    """ + " UNION ALL ".join([
    _impact_part("google_estimated_sales", "1", _parse_sql("amount", "r.amount_merchant_currency"), "currency_of_sale"),
    _impact_part("google_earnings", "1", _parse_sql("amount", "r.merchant_amount"), "buyer_currency"),
    _impact_part("apple_sales", _parse_sql("count", "r.units"), _parse_sql("amount", "r.developer_proceeds"), "currency_of_proceeds"),
    _impact_part("apple_finance", _parse_sql("count", "r.units"), _parse_sql("amount", "r.developer_proceeds"), "currency"),
]) + """
)
SELECT i.feed, i.report_month, i.currency_code, CAST(i.old_units AS BIGINT) AS old_units,
       CAST(i.new_units AS BIGINT) AS new_units,
       CAST(coalesce(i.new_units, 0) - coalesce(i.old_units, 0) AS BIGINT) AS unit_change,
       i.old_net, i.new_net, CAST(coalesce(i.new_net, 0) - coalesce(i.old_net, 0) AS DECIMAL(18,4)) AS net_change
FROM impact i WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.feed = i.feed AND p.report_month = i.report_month)"""
