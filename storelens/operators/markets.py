"""Compare country markets between quarters, from the stored star schema."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.parsing import ratio

#: Report types that count each purchase once; the other revenue reports repeat the same purchases.
PURCHASE_REPORTS = ("estimated_sales", "sales")


def market(country_code: str) -> Column:
    """The country text without outer spaces and in capitals, so that ``' us '`` and ``'US'`` are one market."""
    return F.translate(F.trim(country_code), string.ascii_lowercase, string.ascii_uppercase)


def market_quarters(tables: Mapping[str, DataFrame], year: int, quarter: int) -> DataFrame:
    """Installs and paid units of each store and market in a quarter and in the same quarter a year before.

    ``tables`` are the stored gold tables by name. The quarters are chosen in
    ``dim_date``. Joining its year and month next to the key lets Spark skip the
    folders of all other months of a fact.
    """
    quarters = tables["dim_date"].where((F.col("quarter") == quarter) & F.col("year").isin(year, year - 1))
    dates = F.broadcast(quarters.select("date_key", "year", "month"))  # a row for each day of two quarters at most
    stores = tables["dim_source_system"].select("source_system_key", "store_name")
    countries = tables["dim_country"].select("country_key", market("country_code").alias("market"))

    def measured(fact: str, report_types: tuple[str, ...], measure: str) -> DataFrame:
        types = tables["dim_report_type"].where(F.col("report_type").isin(*report_types)).select("report_type_key")
        rows = tables[fact].select("source_system_key", "report_type_key", "country_key", "date_key", "year", "month", measure)
        rows = rows.join(dates, ["date_key", "year", "month"]).join(types, "report_type_key").join(stores, "source_system_key").join(countries, "country_key")
        return rows.select("store_name", "market", (F.col("year") == year).alias("is_now"), measure)

    installs = measured("fact_app_performance", ("installs",), "installs")
    both = installs.unionByName(measured("fact_revenue", PURCHASE_REPORTS, "units"), allowMissingColumns=True)

    def total(measure: str, now: bool) -> Column:
        return F.sum(F.when(F.col("is_now") == now, F.col(measure))).cast("bigint")

    def growth(now: str, before: str) -> Column:
        return ratio(F.col(now) - F.col(before), F.when(F.col(before) > 0, F.col(before)))

    totals = both.groupBy("store_name", "market").agg(
        total("installs", True).alias("installs"), total("installs", False).alias("installs_before"),
        total("units", True).alias("paid_units"), total("units", False).alias("paid_units_before"),
    )
    return totals.select(
        "store_name", "market", "installs", "installs_before", growth("installs", "installs_before").alias("installs_growth"),
        "paid_units", "paid_units_before", growth("paid_units", "paid_units_before").alias("units_growth"),
    )
