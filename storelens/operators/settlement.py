"""What developers are really paid: revenue in dollars, per cross-store app, and Apple's settlements per app.

All three reports work on silver rows that also carry the currency an amount is paid in, and shrink them to monthly
totals before any join, so a hot app reaches a join as a few rows. Exchange rates and alias links have a fixed size
and are broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.parsing import exact_money, month_start, month_text, parse_amount, parse_count, parse_report_date
from storelens.operators.conform import canonical_apps
from storelens.operators.deliveries import Deliveries

REVENUE_MONTH = ["source_system", "report_type", "app_id", "report_month"]


def latest_rates(exchange_rates: DataFrame) -> DataFrame:
    """One rate per currency and month: the last one published that isn't NULL."""
    return exchange_rates.where(F.col("usd_per_unit").isNotNull()).groupBy("currency_code", "rate_month").agg(
        F.round(F.max_by("usd_per_unit", "rate_id"), 10).cast("decimal(13,10)").alias("usd_per_unit")
    )


def _paid(rows: DataFrame, month: Column, gross: Column | None, net: Column | None, net_currency: str) -> DataFrame:
    none = F.lit(None).cast("double")
    return rows.select(
        "source_system", "report_type", "app_id", month_text(month).alias("report_month"),
        F.col("currency_code").alias("gross_currency"), exact_money(none if gross is None else gross).alias("gross"),
        F.col(net_currency).alias("net_currency"), exact_money(none if net is None else net).alias("net"),
    )


def fx_normalized_revenue(deliveries: Deliveries, exchange_rates: DataFrame) -> DataFrame:
    """Monthly gross and net of every app and revenue report in US dollars, and how many amounts had no rate.

    Amounts of one currency and month share a rate, so their exact total is converted once. Google's net is in the
    merchant's currency; estimated sales don't name that currency and have no net here. A rate of 1,000 dollars or
    more for one unit, or a monthly total of 20 digits, doesn't fit the exact types and is an error.
    """
    day = F.col("transaction_date")
    lines = reduce(DataFrame.unionByName, [
        _paid(deliveries.silver("google_estimated_sales"), day, F.col("gross_amount"), None, "currency_code"),
        _paid(deliveries.silver("google_earnings", keep=["merchant_currency"]), day,
              F.col("gross_amount"), F.col("net_amount"), "merchant_currency"),
        _paid(deliveries.silver("apple_sales"), day, None, F.col("net_amount"), "currency_code"),
        _paid(deliveries.silver("apple_finance"), month_start("report_month"),
              F.col("gross_amount") * F.col("units"), F.col("net_amount"), "currency_code"),
    ])
    totals = lines.groupBy(*REVENUE_MONTH, "gross_currency", "net_currency").agg(
        F.sum("gross").cast("decimal(24,4)").alias("gross"), F.count("gross").alias("gross_lines"),
        F.sum("net").cast("decimal(24,4)").alias("net"), F.count("net").alias("net_lines"),
    )
    rates = latest_rates(exchange_rates)
    for side in ("gross", "net"):
        rate = F.broadcast(rates.select(
            F.col("currency_code").alias(f"{side}_currency"), F.col("rate_month").alias("report_month"),
            F.col("usd_per_unit").alias(f"{side}_rate"),
        ))
        totals = totals.join(rate, [f"{side}_currency", "report_month"], "left")

    def unconverted(side: str) -> Column:
        return F.when(F.col(f"{side}_rate").isNull(), F.col(f"{side}_lines")).otherwise(0)

    return totals.groupBy(*REVENUE_MONTH).agg(
        F.round(F.sum(F.col("gross") * F.col("gross_rate")), 4).cast("decimal(38,4)").alias("gross_usd"),
        F.round(F.sum(F.col("net") * F.col("net_rate")), 4).cast("decimal(38,4)").alias("net_usd"),
        F.sum(unconverted("gross") + unconverted("net")).cast("bigint").alias("unconverted"),
    )


def revenue_by_canonical_app(deliveries: Deliveries, aliases: DataFrame) -> DataFrame:
    """Monthly developer revenue of each cross-store app, Google and Apple side by side, per currency paid in.

    Google pays in the merchant's currency, over charges, fees and refunds; Apple's proceeds are line totals.
    """
    google = deliveries.silver("google_earnings", keep=["merchant_currency"]).withColumn(
        "currency_code", F.col("merchant_currency"))
    apple = deliveries.silver("apple_sales")
    columns = ["source_system", "app_id", month_text("transaction_date").alias("report_month"), "currency_code",
               exact_money("net_amount").alias("net")]
    monthly = google.select(*columns).unionByName(apple.select(*columns)).groupBy(
        "source_system", "app_id", "report_month", "currency_code"
    ).agg(F.sum("net").alias("net"))

    def store_total(store: str) -> Column:
        return F.sum(F.when(F.col("source_system") == store, F.col("net"))).cast("decimal(38,4)")

    return canonical_apps(monthly, aliases).groupBy(
        "canonical_source_system", "canonical_app_id", "report_month", "currency_code"
    ).agg(store_total("google").alias("google_net"), store_total("apple").alias("apple_net"))


def apple_finance_by_app(finance_rows: DataFrame, sales_rows: DataFrame) -> DataFrame:
    """Apple's settled monthly units and proceeds per app, split in proportion to the app's daily sales.

    Finance reports name no app. Each total of a SKU, country, currency and month is divided among the apps that sold
    that SKU there; a total without such sales stays whole under a NULL app, so the settlement always adds up.
    """
    place = ["sku", "country_code", "currency_code", "report_month"]
    totals = finance_rows.select(
        "sku", "country_code", F.col("currency").alias("currency_code"),
        month_text(month_start("delivery_month")).alias("report_month"),
        parse_count("units").alias("units"), parse_amount("developer_proceeds").alias("proceeds"),
    ).groupBy(*place).agg(F.sum("units").alias("units"), F.sum("proceeds").alias("proceeds"))
    weights = sales_rows.where(F.col("title").isNotNull()).select(
        "sku", "country_code", F.col("currency_of_proceeds").alias("currency_code"),
        month_text(parse_report_date("begin_date")).alias("report_month"), "title", parse_count("units").alias("sold"),
    ).groupBy(*place, "title").agg(F.sum("sold").alias("sold")).where("sold > 0")
    shares = weights.select(
        *[F.col(c).alias(f"sales_{c}") for c in place], F.col("title").alias("app_id"),
        (F.col("sold") / F.sum("sold").over(Window.partitionBy(*place))).alias("share"),
    )
    same_place = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"sales_{c}")) for c in place])
    share = F.coalesce("share", F.lit(1.0))
    return totals.join(shares, same_place, "left").groupBy("app_id", "report_month", "currency_code").agg(
        F.sum(F.col("units") * share).alias("units"), F.sum(F.col("proceeds") * share).alias("proceeds"),
    )
