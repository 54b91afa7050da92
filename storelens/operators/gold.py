"""Gold star schema: six dimensions and three facts built from the domain unions.

Dimension builders take any number of frames carrying the needed columns
(the three unions, or the much smaller key table of ``dimension_keys``).

Dimensions list every key value seen in the data (NULL included as a value of
its own), so no fact row is orphaned. Facts aggregate the unions to their
grain; every aggregate is decomposable, so Spark combines map-side and a hot
app only adds rows to its own grain keys, never to one task's whole input.

Money is summed as ``decimal(18,4)`` after rounding each value to 4 decimals,
which makes totals exact and independent of row order; a sum over only NULL
values stays NULL. Rates are averaged unweighted, since the stores publish no
denominator.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.keys import surrogate_key
from storelens.functions.parsing import month_text, sum_money

STORE_NAMES = {"google": "Google Play", "apple": "Apple App Store"}

REPORT_DOMAINS = {
    "estimated_sales": "revenue",
    "earnings": "revenue",
    "sales": "revenue",
    "finance": "revenue",
    "installs": "app_performance",
    "crashes": "app_performance",
    "subscriptions": "subscriptions",
}


def _map_literal(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def _all_rows(frames: tuple[DataFrame, ...], *cols: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [df.select(*cols) for df in frames])


def least_names(rows: DataFrame, keys: list[str], name: str, *others: Column) -> DataFrame:
    """The least name of every key, and other aggregates that may be taken twice, such as a maximum.

    Spark sorts all rows to find the least text, so the few distinct names of each key are found by hashing first. The
    count, which is never 0, keeps it from merging both steps into one.
    """
    distinct = rows.groupBy(*keys, name).agg(F.count(F.lit(1)).alias("lines"), *others).where("lines > 0")
    return distinct.groupBy(*keys).agg(F.min(name).alias(name), *others)


def dimension_keys(revenue: DataFrame, performance: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Distinct members of all union rows, each kind for itself; the columns of other kinds are NULL.

    The ``kind`` tells which: ``app`` (store, app, each of its names), ``country``, or ``date`` (store, report type,
    period). Together they are a few rows per app and day, whatever the data volume.
    """
    rows = _all_rows((revenue, performance, subscriptions),
                     "source_system", "report_type", "app_id", "app_name", "country_code", "period_date")
    members = {"app": ["source_system", "app_id", "app_name"], "country": ["country_code"], "date": ["source_system", "report_type", "period_date"]}
    kind = F.when(F.grouping("app_id") == 0, "app").when(F.grouping("country_code") == 0, "country").otherwise("date")
    return rows.groupingSets([[F.col(c) for c in own] for own in members.values()], *rows.columns).agg(kind.alias("kind"))


def store_type_and_date_keys(*frames: DataFrame) -> DataFrame:
    """Distinct (store, report type, period) of all rows: a few per day, whatever the data volume."""
    return _all_rows(frames, "source_system", "report_type", "period_date").distinct()


def dim_source_system(*frames: DataFrame) -> DataFrame:
    stores = _all_rows(frames, "source_system").distinct()
    return stores.select("source_system", F.try_element_at(_map_literal(STORE_NAMES), F.col("source_system")).alias("store_name"))


def dim_report_type(*frames: DataFrame) -> DataFrame:
    types = _all_rows(frames, "report_type").distinct()
    return types.select("report_type", F.try_element_at(_map_literal(REPORT_DOMAINS), F.col("report_type")).alias("domain"))


def dim_country(*frames: DataFrame) -> DataFrame:
    codes = _all_rows(frames, "country_code").distinct()
    return codes.select(
        "country_code",
        F.coalesce(F.col("country_code").rlike(r"^[A-Z]{2}\z"), F.lit(False)).alias("is_iso_shape"),
    )


def dim_app(*frames: DataFrame) -> DataFrame:
    rows = _all_rows(frames, "source_system", "app_id", "app_name")
    return least_names(rows, ["source_system", "app_id"], "app_name")


def dim_product(revenue: DataFrame, subscriptions: DataFrame) -> DataFrame:
    products = revenue.select(
        "source_system", "app_id", "product_id", "product_name", F.lit(True).alias("in_revenue")
    ).unionByName(
        subscriptions.select(
            "source_system", "app_id", F.col("subscription_sku").alias("product_id"),
            F.lit(None).cast("string").alias("product_name"), F.lit(False).alias("in_revenue"),
        )
    )
    grouped = least_names(
        products, ["source_system", "app_id", "product_id"], "product_name", F.max("in_revenue").alias("in_revenue")
    )
    return grouped.select(
        "source_system", "app_id", "product_id",
        F.when(F.col("in_revenue"), F.col("product_name")).otherwise(F.col("product_id")).alias("product_name"),
    )


def date_key(d: Column | str) -> Column:
    """yyyyMMdd as an int, -1 for an unknown date."""
    c = F.col(d) if isinstance(d, str) else d
    return F.coalesce((F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int"), F.lit(-1))


def dim_date(*frames: DataFrame) -> DataFrame:
    """One row per period date seen; a NULL date becomes the unknown row (date_key -1, NULL attributes)."""
    dates = _all_rows(frames, "period_date").distinct()
    d = F.col("period_date")
    return dates.select(
        date_key(d).alias("date_key"),
        d.alias("calendar_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        month_text(d).alias("report_month"),
    )


def fact_revenue(revenue: DataFrame) -> DataFrame:
    """Units and amounts per store, app, product, country, report type, period and currency."""
    line_gross = F.when(
        F.col("report_type") == "finance", F.col("gross_amount") * F.col("units")
    ).otherwise(F.col("gross_amount"))
    grain = ["source_system", "app_id", "product_id", "country_code", "report_type",
             "period_date", "period_grain", "currency_code"]
    return (
        revenue.groupBy(*grain)
        .agg(
            F.sum("units").cast("bigint").alias("units"),
            sum_money(line_gross).alias("gross_amount"),
            sum_money("net_amount").alias("net_amount"),
        )
        .withColumn("year", F.year("period_date"))
        .withColumn("month", F.month("period_date"))
    )


def _mean_rate(c: str) -> Column:
    return F.avg(F.round(F.col(c).try_cast("decimal(30,10)"), 6)).cast("double")


def fact_app_performance(performance: DataFrame) -> DataFrame:
    """Installs and unweighted mean rates per store, app, country, report type and day."""
    grain = ["source_system", "app_id", "country_code", "report_type", "period_date"]
    return (
        performance.groupBy(*grain)
        .agg(
            F.sum("installs").cast("bigint").alias("installs"),
            _mean_rate("crash_rate").alias("crash_rate"),
            _mean_rate("anr_rate").alias("anr_rate"),
        )
        .withColumn("year", F.year("period_date"))
        .withColumn("month", F.month("period_date"))
    )


def fact_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Subscribers and amounts per store, app, SKU, country, report type and month."""
    grain = ["source_system", "app_id", "subscription_sku", "country_code", "report_type", "period_date"]
    return (
        subscriptions.groupBy(*grain)
        .agg(
            F.sum("active_subscribers").cast("bigint").alias("active_subscribers"),
            F.sum("new_subscribers").cast("bigint").alias("new_subscribers"),
            sum_money("revenue").alias("revenue"),
            sum_money("developer_proceeds").alias("developer_proceeds"),
        )
        .withColumn("year", F.year("period_date"))
        .withColumn("month", F.month("period_date"))
    )


# Natural keys of each dimension; the surrogate key is derived from them alone.
DIMENSION_KEYS = {
    "dim_source_system": ("source_system_key", ("source_system",)),
    "dim_report_type": ("report_type_key", ("report_type",)),
    "dim_country": ("country_key", ("country_code",)),
    "dim_app": ("app_key", ("source_system", "app_id")),
    "dim_product": ("product_key", ("source_system", "app_id", "product_id")),
}


def with_surrogate_key(dim: DataFrame, name: str) -> DataFrame:
    """Prepend the dimension's surrogate key column (dim_date keeps its date_key)."""
    if name == "dim_date":
        return dim
    key, natural = DIMENSION_KEYS[name]
    return dim.select(surrogate_key(*natural).alias(key), *dim.columns)


class KeyClash(RuntimeError):
    """Two members of a dimension share a surrogate key, so facts can't tell them apart."""


def require_unique_keys(dim: DataFrame, name: str) -> None:
    """Raise KeyClash if a surrogate key of the dimension names more than one row."""
    if name == "dim_date":
        return
    key, _ = DIMENSION_KEYS[name]
    clash = dim.groupBy(key).agg(F.count(F.lit(1)).alias("members")).where("members > 1").first()
    if clash is not None:
        raise KeyClash(f"{name}: {clash.members} members share {key} {clash[key]}")


def _key_of_few(column: str, usual: Iterable[str]) -> Column:
    """Surrogate key of a column that nearly always holds one of the usual values, whose keys are computed once, not for each row."""
    keys = reduce(lambda known, v: known.when(F.col(column) == v, surrogate_key(F.lit(v))), usual, F)
    return keys.otherwise(surrogate_key(column))


def with_fact_keys(fact: DataFrame, name: str) -> DataFrame:
    """Add the dimension keys a fact row points at, computed from its natural key columns."""
    product = "product_id" if name == "fact_revenue" else "subscription_sku"
    keys = [
        _key_of_few("source_system", STORE_NAMES).alias("source_system_key"),
        _key_of_few("report_type", REPORT_DOMAINS).alias("report_type_key"),
        surrogate_key("country_code").alias("country_key"),
        surrogate_key("source_system", "app_id").alias("app_key"),
        date_key("period_date").alias("date_key"),
    ]
    if name != "fact_app_performance":
        keys.insert(4, surrogate_key("source_system", "app_id", product).alias("product_key"))
    return fact.select(*keys, *fact.columns)
