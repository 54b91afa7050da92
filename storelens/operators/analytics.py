"""Analytical reports on the facts and on current raw rows.

Time windows use calendar days or months as numbers (``unix_date`` or a month
index) with range frames, so gaps in the data count as missing days rather
than shifting the window. Windows are partitioned by app (and country or SKU)
on already aggregated facts, so a partition holds at most one row per day or
month of the calendar span, however many raw rows a hot app has. Per-group
shares divide by window totals over a handful of countries or SKUs; a share
of an overall total uses a scalar subquery, never a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.parsing import (
    month_start,
    month_text,
    parse_amount,
    parse_count,
    parse_report_date,
    ratio,
    sum_money,
    timestamp_prefix_date,
)

DAY = F.unix_date


def month_index(d: Column | str) -> Column:
    c = F.col(d) if isinstance(d, str) else d
    return F.year(c) * 12 + F.month(c) - 1


def _zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


# Revenue.

def distinct_orders(estimated_sales_rows: DataFrame) -> DataFrame:
    """Order lines, distinct orders and renewal orders per app and charge month."""
    order = F.col("order_number")
    return estimated_sales_rows.groupBy(
        F.col("package_name").alias("app_id"),
        month_text(timestamp_prefix_date("order_charged_date")).alias("report_month"),
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(order).alias("orders"),
        F.count_distinct(F.when(order.contains(".."), order)).alias("renewal_orders"),
    )


def approx_distinct_orders(estimated_sales_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct orders per app and charge month."""
    return estimated_sales_rows.groupBy(
        F.col("package_name").alias("app_id"),
        month_text(timestamp_prefix_date("order_charged_date")).alias("report_month"),
    ).agg(F.approx_count_distinct("order_number", rsd).cast("double").alias("approx_orders"))


def sales_earnings_reconciliation(estimated_sales_rows: DataFrame, earnings_rows: DataFrame) -> DataFrame:
    """Estimated sales against earnings charges per app, product, country, currency and day.

    Both sides are stacked and grouped on the shared key, which matches NULL to
    NULL and needs one shuffle instead of a full outer join.
    """
    null_amount = F.lit(None).cast("double")
    sales = estimated_sales_rows.select(
        F.col("package_name").alias("app_id"), F.col("product_title").alias("product_id"),
        F.col("country_of_buyer").alias("country_code"), F.col("currency_of_sale").alias("currency_code"),
        timestamp_prefix_date("order_charged_date").alias("day"),
        F.lit(1).alias("is_sale"), parse_amount("amount_buyer_currency").alias("sale_amount"),
        null_amount.alias("charge_amount_raw"),
    )
    charges = earnings_rows.where(F.col("transaction_type") == "Charge").select(
        F.col("package_name").alias("app_id"), F.col("description").alias("product_id"),
        F.col("country_of_sale").alias("country_code"), F.col("buyer_currency").alias("currency_code"),
        parse_report_date("transaction_date").alias("day"),
        F.lit(0).alias("is_sale"), null_amount.alias("sale_amount"),
        parse_amount("buyer_amount").alias("charge_amount_raw"),
    )
    grouped = sales.unionByName(charges).groupBy(
        "app_id", "product_id", "country_code", "currency_code", "day"
    ).agg(
        F.sum("is_sale").cast("bigint").alias("sales_lines"),
        F.sum(1 - F.col("is_sale")).cast("bigint").alias("charge_lines"),
        sum_money("sale_amount").alias("sales_amount"),
        sum_money("charge_amount_raw").alias("charge_amount"),
    )
    zero = F.lit(0).cast("decimal(18,4)")
    return grouped.withColumn(
        "amount_gap",
        (F.coalesce("sales_amount", zero) - F.coalesce("charge_amount", zero)).cast("decimal(18,4)"),
    )


def earnings_payout_breakdown(earnings_rows: DataFrame) -> DataFrame:
    """Monthly Google payout per app and merchant currency split by transaction type."""
    kind = F.col("transaction_type")
    amount = parse_amount("merchant_amount")
    grouped = earnings_rows.groupBy(
        F.col("package_name").alias("app_id"),
        month_text(parse_report_date("transaction_date")).alias("report_month"),
        "merchant_currency",
    ).agg(
        sum_money(F.when(kind == "Charge", amount)).alias("charges"),
        sum_money(F.when(kind == "Google fee", amount)).alias("fees"),
        sum_money(F.when(kind == "Charge refund", amount)).alias("refunds"),
        sum_money(F.when(kind == "Google fee refund", amount)).alias("fee_refunds"),
        sum_money(amount).alias("payout"),
    )
    return grouped.withColumn("fee_share", ratio(-F.col("fees"), F.col("charges")))


def refund_rate(earnings_rows: DataFrame) -> DataFrame:
    """Monthly share of Google charge lines that were refunded, per app."""
    kind = F.col("transaction_type")
    grouped = earnings_rows.where(kind.isin("Charge", "Charge refund")).groupBy(
        F.col("package_name").alias("app_id"),
        month_text(parse_report_date("transaction_date")).alias("report_month"),
    ).agg(
        F.count_if(kind == "Charge").alias("charge_lines"),
        F.count_if(kind == "Charge refund").alias("refund_lines"),
    )
    return grouped.withColumn("refund_rate", ratio(F.col("refund_lines"), F.col("charge_lines")))


def product_type_mix(estimated_sales_rows: DataFrame) -> DataFrame:
    """Monthly share of subscription lines among Google order lines per app."""
    kind = F.lower(F.trim(F.col("product_type")))
    grouped = estimated_sales_rows.where(kind.isin("subscription", "inapp")).groupBy(
        F.col("package_name").alias("app_id"),
        month_text(timestamp_prefix_date("order_charged_date")).alias("report_month"),
    ).agg(
        F.count_if(kind == "subscription").alias("subscription_lines"),
        F.count_if(kind == "inapp").alias("inapp_lines"),
    )
    return grouped.withColumn(
        "subscription_share",
        ratio(F.col("subscription_lines"), F.col("subscription_lines") + F.col("inapp_lines")),
    )


def apple_finance_vs_sales(finance_rows: DataFrame, sales_rows: DataFrame) -> DataFrame:
    """Monthly Apple finance units against daily sales units per SKU, country and currency."""
    null_units = F.lit(None).cast("int")
    finance = finance_rows.select(
        "sku", "country_code", F.col("currency").alias("currency_code"),
        month_text(month_start("delivery_month")).alias("report_month"),
        F.lit(1).alias("from_finance"), parse_count("units").alias("f_units"), null_units.alias("s_units"),
    )
    sales = sales_rows.select(
        "sku", "country_code", F.col("currency_of_proceeds").alias("currency_code"),
        month_text(parse_report_date("begin_date")).alias("report_month"),
        F.lit(0).alias("from_finance"), null_units.alias("f_units"), parse_count("units").alias("s_units"),
    ).where(F.col("report_month").isNotNull())
    grouped = finance.unionByName(sales).groupBy("sku", "country_code", "currency_code", "report_month").agg(
        F.sum("f_units").cast("bigint").alias("finance_units"),
        F.sum("s_units").cast("bigint").alias("sales_units"),
    )
    return grouped.withColumn(
        "unit_gap", (_zero_if_null("finance_units") - _zero_if_null("sales_units")).cast("bigint")
    )


def monthly_net(fact_revenue: DataFrame) -> DataFrame:
    """Net per store, app, currency and month from Google earnings and Apple daily sales."""
    return fact_revenue.where(
        F.col("report_type").isin("earnings", "sales") & F.col("period_date").isNotNull()
    ).groupBy(
        "source_system", "app_id", "currency_code", month_index("period_date").alias("month_index")
    ).agg(F.sum("net_amount").cast("decimal(18,4)").alias("net_amount"))


def revenue_mom_growth(fact_revenue: DataFrame) -> DataFrame:
    """Month-over-month change of net revenue per store, app and currency (gaps not filled)."""
    monthly = monthly_net(fact_revenue)
    w = Window.partitionBy("source_system", "app_id", "currency_code").orderBy("month_index")
    prev_index = F.lag("month_index").over(w)
    prev_net = F.lag("net_amount").over(w)
    with_prev = monthly.select(
        "*",
        F.when(prev_index == F.col("month_index") - 1, prev_net).alias("prev_net_amount"),
    )
    growth = F.try_divide(
        (F.col("net_amount") - F.col("prev_net_amount")).cast("double"),
        F.when(F.col("prev_net_amount") != 0, F.abs(F.col("prev_net_amount"))).cast("double"),
    )
    return with_prev.select(
        "source_system", "app_id", "currency_code",
        F.format_string("%04d%02d", F.floor(F.col("month_index") / 12), F.col("month_index") % 12 + 1).alias("report_month"),
        "net_amount", "prev_net_amount", growth.alias("growth"),
    )


def revenue_trend_fit(fact_revenue: DataFrame, base_year: int = 2025) -> DataFrame:
    """Least-squares line of monthly net per store, app and currency (at least three months)."""
    monthly = monthly_net(fact_revenue).where(F.col("net_amount").isNotNull()).select(
        "source_system", "app_id", "currency_code",
        (F.col("month_index") - base_year * 12).cast("double").alias("t"),
        F.col("net_amount").cast("double").alias("y"),
    )
    fitted = monthly.groupBy("source_system", "app_id", "currency_code").agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("intercept"),
        F.regr_r2("y", "t").alias("r2_raw"),
        F.var_pop("y").alias("var_y"),
    )
    return fitted.where(F.col("months") >= 3).select(
        "source_system", "app_id", "currency_code", "months", "slope", "intercept",
        F.when(F.col("var_y") > 0, F.col("r2_raw")).alias("r2"),
    )


def top_apps_by_country(fact_revenue: DataFrame, top: int = 3) -> DataFrame:
    """The apps with most paid units in each country, across order-level and daily sales reports."""
    per_app = fact_revenue.where(
        F.col("report_type").isin("estimated_sales", "sales") & F.col("country_code").isNotNull()
    ).groupBy("country_code", "source_system", "app_id").agg(
        F.sum(_zero_if_null("units")).cast("bigint").alias("units")
    )
    w = Window.partitionBy("country_code").orderBy(
        F.col("units").desc(), F.col("source_system").asc_nulls_last(), F.col("app_id").asc_nulls_last()
    )
    return per_app.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "country_code", "rank", "source_system", "app_id", "units"
    )


def revenue_rollup(fact_revenue: DataFrame) -> DataFrame:
    """Google earnings net and lines rolled up country -> year -> currency (no grand total)."""
    rolled = fact_revenue.where(F.col("report_type") == "earnings").rollup(
        "currency_code", "year", "country_code"
    ).agg(
        F.grouping_id().alias("gid"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("net_amount").cast("decimal(18,4)").alias("net_amount"),
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("country"))
        .when(F.col("gid") == 1, F.lit("year"))
        .when(F.col("gid") == 3, F.lit("currency"))
    )
    return rolled.where(F.col("gid") != 7).select(
        level.alias("level"), "currency_code", "year", "country_code", "units", "net_amount"
    )


def country_revenue_share(fact_revenue: DataFrame) -> DataFrame:
    """Each country's share of monthly Google earnings net within its currency."""
    per_country = fact_revenue.where(
        (F.col("report_type") == "earnings") & F.col("period_date").isNotNull()
    ).groupBy(
        month_text("period_date").alias("report_month"), "currency_code", "country_code"
    ).agg(F.sum("net_amount").cast("decimal(18,4)").alias("net_amount"))
    total = F.sum("net_amount").over(Window.partitionBy("report_month", "currency_code"))
    return per_country.withColumn("share", ratio(F.col("net_amount"), total))


def daily_units_rolling_7d(fact_revenue: DataFrame) -> DataFrame:
    """Daily paid units per store and app with a trailing seven-calendar-day total."""
    daily = fact_revenue.where(
        F.col("report_type").isin("estimated_sales", "sales") & F.col("period_date").isNotNull()
    ).groupBy("source_system", "app_id", F.col("period_date").alias("day")).agg(
        F.sum(_zero_if_null("units")).cast("bigint").alias("units")
    )
    w = Window.partitionBy("source_system", "app_id").orderBy(DAY("day")).rangeBetween(-6, 0)
    return daily.withColumn("units_7d", F.sum("units").over(w).cast("bigint"))


def app_activity_span(revenue: DataFrame, performance: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """First and last reported day of each store app, with its report types and rows."""
    rows = revenue.select("source_system", "app_id", "period_date", "report_type").unionByName(
        performance.select("source_system", "app_id", "period_date", "report_type")
    ).unionByName(subscriptions.select("source_system", "app_id", "period_date", "report_type"))
    return rows.groupBy("source_system", "app_id").agg(
        F.min("period_date").alias("first_date"),
        F.max("period_date").alias("last_date"),
        F.count_distinct("report_type").cast("int").alias("report_types"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_top_products(estimated_sales_rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of all Google order lines, with their line counts.

    The per-product counts are a map-side combined aggregate (one partial row
    per product and task), so the summary is exact and its shuffle is bounded
    by the number of products; the overall line count is a scalar subquery.
    """
    counts = estimated_sales_rows.groupBy(
        F.col("package_name").alias("app_id"), F.col("product_title").alias("product_id")
    ).agg(F.count(F.lit(1)).alias("approx_lines"))
    total = estimated_sales_rows.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("approx_lines") >= total * F.lit(min_share))


# App performance.

def _installs_facts(fact_app_performance: DataFrame) -> DataFrame:
    return fact_app_performance.where(
        (F.col("report_type") == "installs") & F.col("period_date").isNotNull()
    )


def _crash_facts(fact_app_performance: DataFrame) -> DataFrame:
    return fact_app_performance.where(
        (F.col("report_type") == "crashes") & F.col("period_date").isNotNull() & F.col("crash_rate").isNotNull()
    )


def installs_rolling_7d(fact_app_performance: DataFrame) -> DataFrame:
    """Daily installs per store, app and country with a trailing seven-day total and mean."""
    w = Window.partitionBy("source_system", "app_id", "country_code").orderBy(DAY("day")).rangeBetween(-6, 0)
    daily = _installs_facts(fact_app_performance).select(
        "source_system", "app_id", "country_code", F.col("period_date").alias("day"),
        _zero_if_null("installs").cast("bigint").alias("installs"),
    )
    return daily.withColumn("installs_7d", F.sum("installs").over(w).cast("bigint")).withColumn(
        "avg_7d", F.col("installs_7d") / F.lit(7.0)
    )


def installs_dense_daily(fact_app_performance: DataFrame) -> DataFrame:
    """Gap-free daily installs per store and app, zero on days without rows."""
    daily = _installs_facts(fact_app_performance).groupBy(
        "source_system", "app_id", F.col("period_date").alias("day")
    ).agg(F.sum(_zero_if_null("installs")).cast("bigint").alias("day_installs"))
    span = daily.groupBy("source_system", "app_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select(
        F.col("source_system").alias("c_sys"), F.col("app_id").alias("c_app"),
        F.explode(F.sequence("first", "last")).alias("c_day"),
    )
    joined = calendar.join(
        daily,
        (F.col("c_sys") == F.col("source_system")) & F.col("c_app").eqNullSafe(F.col("app_id"))
        & (F.col("c_day") == F.col("day")),
        "left",
    )
    return joined.select(
        F.col("c_sys").alias("source_system"), F.col("c_app").alias("app_id"), F.col("c_day").alias("day"),
        F.coalesce(F.col("day_installs"), F.lit(0)).cast("bigint").alias("installs"),
        F.col("day").isNotNull().alias("reported"),
    )


def crash_rate_spikes(fact_app_performance: DataFrame, factor: float = 3.0, lookback_days: int = 28,
                      min_days: int = 7) -> DataFrame:
    """Days whose crash rate is at least ``factor`` times the mean of the previous four weeks."""
    w = Window.partitionBy("source_system", "app_id", "country_code").orderBy(DAY("period_date")).rangeBetween(
        -lookback_days, -1
    )
    rows = _crash_facts(fact_app_performance).select(
        "source_system", "app_id", "country_code", F.col("period_date").alias("day"), "crash_rate",
        F.avg("crash_rate").over(w).alias("baseline"),
        F.count("crash_rate").over(w).alias("baseline_days"),
    )
    return rows.where(
        (F.col("baseline_days") >= min_days) & (F.col("baseline") > 0)
        & (F.col("crash_rate") >= F.lit(factor) * F.col("baseline"))
    ).select(
        "source_system", "app_id", "country_code", "day", "crash_rate", "baseline",
        (F.col("crash_rate") / F.col("baseline")).alias("ratio"),
    )


def crash_spike_install_impact(fact_app_performance: DataFrame, days: int = 7) -> DataFrame:
    """Mean daily installs in the week before and the week after each crash spike of the same app and country.

    Days without reported installs count neither as zero nor at all. Every spike asks for its own days by key, so
    the installs are matched by an ordinary equality join.
    """
    key = ["source_system", "app_id", "country_code"]
    offsets = F.array(*[F.lit(d) for d in range(-days, days + 1) if d])
    asked = crash_rate_spikes(fact_app_performance).select(*key, "day", "crash_rate", F.explode(offsets).alias("offset"))
    installs = _installs_facts(fact_app_performance).where(F.col("installs").isNotNull()).select(
        *[F.col(c).alias(f"i_{c}") for c in key], F.col("period_date").alias("i_day"), "installs"
    )
    same = F.date_add("day", F.col("offset")) == F.col("i_day")
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"i_{c}"))
    before, after = (F.when(side, F.col("installs")) for side in (F.col("offset") < 0, F.col("offset") > 0))
    weeks = asked.join(installs, same, "left").groupBy(*key, "day", "crash_rate").agg(
        F.count(before).cast("int").alias("days_before"), F.count(after).cast("int").alias("days_after"),
        F.avg(before).alias("avg_before"), F.avg(after).alias("avg_after"),
    )
    return weeks.withColumn("change", ratio(F.col("avg_after"), F.col("avg_before")) - 1)


def vitals_threshold_breaches(fact_app_performance: DataFrame, crash_threshold: float = 0.0109,
                              anr_threshold: float = 0.0047) -> DataFrame:
    """Google days per app, country and month above the store's crash or not-responding thresholds."""
    rows = fact_app_performance.where(
        (F.col("source_system") == "google") & (F.col("report_type") == "crashes")
        & F.col("period_date").isNotNull()
    )
    crash = F.coalesce(F.col("crash_rate") > crash_threshold, F.lit(False))
    anr = F.coalesce(F.col("anr_rate") > anr_threshold, F.lit(False))
    grouped = rows.groupBy("app_id", "country_code", month_text("period_date").alias("report_month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(crash).alias("crash_breach_days"),
        F.count_if(anr).alias("anr_breach_days"),
        F.count_if(crash | anr).alias("either"),
    )
    return grouped.select(
        "app_id", "country_code", "report_month", "days", "crash_breach_days", "anr_breach_days",
        ratio(F.col("either"), F.col("days")).alias("breach_share"),
    )


def worst_crash_days(fact_app_performance: DataFrame, top: int = 5) -> DataFrame:
    """The worst crash-rate days of every store app across its countries.

    Ranked first within each country, then across countries, so no single
    window partition holds more than one app-country's days.
    """
    order = [F.col("crash_rate").desc(), F.col("day").asc(), F.col("country_code").asc_nulls_last()]
    rows = _crash_facts(fact_app_performance).select(
        "source_system", "app_id", "country_code", F.col("period_date").alias("day"), "crash_rate"
    )
    per_country = rows.withColumn(
        "r", F.row_number().over(Window.partitionBy("source_system", "app_id", "country_code").orderBy(*order))
    ).where(F.col("r") <= top)
    ranked = per_country.withColumn(
        "rank", F.row_number().over(Window.partitionBy("source_system", "app_id").orderBy(*order))
    ).where(F.col("rank") <= top)
    return ranked.select("source_system", "app_id", F.col("rank").cast("int"), "country_code", "day", "crash_rate")


def approx_crash_rate_quantiles(fact_app_performance: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of daily crash rates per store app (any date).

    ``percentile_approx`` keeps a bounded sketch per group, so an app with many
    rows still aggregates map-side; with ``accuracy`` 10000 the rank error is
    at most n / 10000.
    """
    q = F.percentile_approx("crash_rate", [0.5, 0.9, 0.99], accuracy)
    rows = fact_app_performance.where((F.col("report_type") == "crashes") & F.col("crash_rate").isNotNull())
    grouped = rows.groupBy("source_system", "app_id").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    )
    return grouped.select(
        "source_system", "app_id", "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def installs_country_share(fact_app_performance: DataFrame) -> DataFrame:
    """Each country's share of a store app's monthly installs."""
    per_country = _installs_facts(fact_app_performance).groupBy(
        "source_system", "app_id", month_text("period_date").alias("report_month"), "country_code"
    ).agg(F.sum(_zero_if_null("installs")).cast("bigint").alias("installs"))
    total = F.sum("installs").over(Window.partitionBy("source_system", "app_id", "report_month"))
    return per_country.withColumn("share", ratio(F.col("installs"), total))


def installs_cube(fact_app_performance: DataFrame) -> DataFrame:
    """Installs over every combination of store, country and year; ``rolled`` marks totalled columns."""
    rows = fact_app_performance.where(F.col("report_type") == "installs")
    return rows.cube("source_system", "country_code", "year").agg(
        F.grouping_id().cast("int").alias("rolled"),
        F.sum(_zero_if_null("installs")).cast("bigint").alias("installs"),
    ).select("rolled", "source_system", "country_code", "year", "installs")


def units_per_install(fact_revenue: DataFrame, fact_app_performance: DataFrame) -> DataFrame:
    """Paid units per install per store app, country and month, across both domains."""
    installs = _installs_facts(fact_app_performance).select(
        "source_system", "app_id", "country_code", month_text("period_date").alias("report_month"),
        _zero_if_null("installs").cast("bigint").alias("installs"), F.lit(0).cast("bigint").alias("paid_units"),
    )
    units = fact_revenue.where(
        F.col("report_type").isin("estimated_sales", "sales") & F.col("period_date").isNotNull()
    ).select(
        "source_system", "app_id", "country_code", month_text("period_date").alias("report_month"),
        F.lit(0).cast("bigint").alias("installs"), _zero_if_null("units").cast("bigint").alias("paid_units"),
    )
    grouped = installs.unionByName(units).groupBy("source_system", "app_id", "country_code", "report_month").agg(
        F.sum("installs").cast("bigint").alias("installs"), F.sum("paid_units").cast("bigint").alias("paid_units")
    )
    return grouped.withColumn("units_per_install", ratio(F.col("paid_units"), F.col("installs")))


# Subscriptions.

def subscription_churn(fact_subscriptions: DataFrame) -> DataFrame:
    """Monthly subscribers lost per store app, SKU and country."""
    rows = fact_subscriptions.where(F.col("period_date").isNotNull()).select(
        "source_system", "app_id", "subscription_sku", "country_code", "period_date",
        "active_subscribers", "new_subscribers", month_index("period_date").alias("m"),
    )
    w = Window.partitionBy("source_system", "app_id", "subscription_sku", "country_code").orderBy("m")
    prev = F.when(F.lag("m").over(w) == F.col("m") - 1, F.lag("active_subscribers").over(w))
    with_prev = rows.withColumn("prev_active", prev.cast("bigint"))
    lost = F.col("prev_active") + F.col("new_subscribers") - F.col("active_subscribers")
    return with_prev.select(
        "source_system", "app_id", "subscription_sku", "country_code",
        month_text("period_date").alias("report_month"),
        "active_subscribers", "new_subscribers", "prev_active",
        lost.cast("bigint").alias("lost"),
        ratio(lost, F.col("prev_active")).alias("churn_rate"),
    )


def subscription_sku_mix(fact_subscriptions: DataFrame) -> DataFrame:
    """Each SKU's share of a store app's monthly active subscribers."""
    per_sku = fact_subscriptions.where(F.col("period_date").isNotNull()).groupBy(
        "source_system", "app_id", month_text("period_date").alias("report_month"), "subscription_sku"
    ).agg(F.sum(_zero_if_null("active_subscribers")).cast("bigint").alias("active_subscribers"))
    total = F.sum("active_subscribers").over(Window.partitionBy("source_system", "app_id", "report_month"))
    return per_sku.withColumn("share", ratio(F.col("active_subscribers"), total))
