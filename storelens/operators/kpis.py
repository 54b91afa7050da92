"""KPI queries on the star schema.

All KPIs read the facts, never silver, and keep apart what must not be added:
report types (sales and earnings describe the same purchases), currencies
(no conversion is made) and months (active subscribers are a month-end level).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.parsing import month_text, ratio
from storelens.operators.gold import date_key


def money_total(c: str):
    return F.sum(c).cast("decimal(18,4)")


def star_join(fact: DataFrame, dimensions: list[tuple[DataFrame, Column, bool]], by: list[Column | str],
              measures: list[Column], where: Column | None = None) -> DataFrame:
    """Join a fact to the dimensions a query needs, filter on their attributes, group and aggregate.

    ``dimensions`` holds ``(dimension, join condition, broadcast)`` triples;
    joins are left joins, so no fact row is lost, and ``broadcast`` marks a
    dimension whose size is bounded by construction (its keys are literals of
    the feed specs). Other dimensions are left to adaptive execution, which
    broadcasts them once their measured size allows.
    """
    joined = fact
    for dim, condition, small in dimensions:
        joined = joined.join(F.broadcast(dim) if small else dim, condition, "left")
    if where is not None:
        joined = joined.where(where)
    return joined.groupBy(*by).agg(*measures)


def star_query(fact: DataFrame, dim_source_system: DataFrame, dim_report_type: DataFrame,
               dim_date: DataFrame) -> DataFrame:
    """Revenue fact joined to its store, report-type and date dimensions.

    Units, net and fact rows by store name, domain, report type, year, quarter
    and currency. The joins are left joins on the natural keys (unknown dates
    meet the ``date_key = -1`` row), so no fact row is lost. The store and
    report-type dimensions hold one row per literal of the feed specs (two
    and seven at most), so they are broadcast; the date dimension is bounded
    by the calendar span and left to adaptive execution.
    """
    stores = dim_source_system.select(F.col("source_system").alias("d_sys"), "store_name")
    types = dim_report_type.select(F.col("report_type").alias("d_type"), "domain")
    dates = dim_date.select(F.col("date_key").alias("d_key"), F.col("year").alias("d_year"), "quarter")
    fact = fact.withColumn("f_date_key", date_key("period_date"))
    return star_join(
        fact,
        [
            (stores, F.col("source_system") == F.col("d_sys"), True),
            (types, F.col("report_type") == F.col("d_type"), True),
            (dates, F.col("f_date_key") == F.col("d_key"), False),
        ],
        by=["store_name", "domain", "report_type", F.col("d_year").alias("year"), "quarter", "currency_code"],
        measures=[
            F.sum("units").cast("bigint").alias("units"),
            money_total("net_amount").alias("net_amount"),
            F.count(F.lit(1)).alias("fact_rows"),
        ],
    )


def kpi_revenue(fact_revenue: DataFrame) -> DataFrame:
    """Monthly units, gross, net and net per unit by store, country, report type and currency."""
    grouped = fact_revenue.groupBy(
        month_text("period_date").alias("report_month"), "source_system", "country_code",
        "report_type", "currency_code",
    ).agg(
        F.sum("units").cast("bigint").alias("units"),
        money_total("gross_amount").alias("gross_amount"),
        money_total("net_amount").alias("net_amount"),
    )
    return grouped.withColumn("net_per_unit", ratio(F.col("net_amount"), F.col("units")))


def kpi_app_performance(fact_app_performance: DataFrame) -> DataFrame:
    """Monthly installs and mean and worst daily crash and not-responding rates per store, app and country."""
    return fact_app_performance.groupBy(
        month_text("period_date").alias("report_month"), "source_system", "app_id", "country_code"
    ).agg(
        F.sum("installs").cast("bigint").alias("installs"),
        F.avg("crash_rate").alias("mean_crash_rate"),
        F.max("crash_rate").alias("max_crash_rate"),
        F.avg("anr_rate").alias("mean_anr_rate"),
        F.max("anr_rate").alias("max_anr_rate"),
    )


def kpi_subscriptions(fact_subscriptions: DataFrame) -> DataFrame:
    """Monthly subscribers, new per active and amount per active by store, SKU and country (apps added)."""
    amount = F.when(F.col("source_system") == "google", F.col("revenue")).otherwise(F.col("developer_proceeds"))
    grouped = fact_subscriptions.groupBy(
        month_text("period_date").alias("report_month"), "source_system", "subscription_sku", "country_code"
    ).agg(
        F.sum("active_subscribers").cast("bigint").alias("active_subscribers"),
        F.sum("new_subscribers").cast("bigint").alias("new_subscribers"),
        F.sum(amount).cast("decimal(18,4)").alias("amount"),
    )
    return grouped.withColumn(
        "new_per_active", ratio(F.col("new_subscribers"), F.col("active_subscribers"))
    ).withColumn(
        "amount_per_active", ratio(F.col("amount"), F.col("active_subscribers"))
    )


def app_scorecard(stored: Mapping[str, DataFrame]) -> DataFrame:
    """Monthly paid units, installs, crash rate and subscribers per store and app, from the stored gold tables.

    Facts meet dimensions on surrogate keys only. Each fact shrinks to one row per store, app and day before the
    joins. Only estimated and daily sales count as paid units: other revenue reports repeat the same purchases.
    """
    keys = ["source_system_key", "app_key", "date_key"]
    types = F.broadcast(stored["dim_report_type"].select("report_type_key", F.col("report_type").alias("kind")))
    paid = F.when(F.col("kind").isin("estimated_sales", "sales"), F.col("units"))
    facts = [
        stored["fact_revenue"].join(types, "report_type_key", "left").groupBy(*keys).agg(F.sum(paid).alias("paid_units")),
        stored["fact_app_performance"].groupBy(*keys).agg(
            F.sum("installs").alias("installs"), F.sum("crash_rate").alias("rates"), F.count("crash_rate").alias("rated")),
        stored["fact_subscriptions"].groupBy(*keys).agg(
            F.sum("active_subscribers").alias("active_subscribers"), F.sum("new_subscribers").alias("new_subscribers")),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts)
    return (
        stacked.join(F.broadcast(stored["dim_source_system"].select("source_system_key", "store_name")), "source_system_key", "left")
        .join(stored["dim_app"].select("app_key", "app_id"), "app_key", "left")
        .join(stored["dim_date"].select("date_key", "report_month"), "date_key", "left")
        .groupBy("store_name", "app_id", "report_month")
        .agg(
            F.sum("paid_units").alias("paid_units"),
            F.sum("installs").alias("installs"),
            ratio(F.sum("rates"), F.sum("rated")).alias("mean_crash_rate"),
            F.sum("active_subscribers").alias("active_subscribers"),
            F.sum("new_subscribers").alias("new_subscribers"),
        )
    )
