"""The ten report feeds and their normalisers.

A feed is a ``(source_system, report_type)`` pair of one business domain.
Each feed has a fixed list of required report headers and one normaliser, a
pure projection from raw text rows to the feed's typed silver schema. One raw
row always gives exactly one silver row: nothing is filtered, deduplicated or
reconciled here, text columns are copied unchanged, and values that do not
parse become NULL (see ``storelens.functions.parsing``).

Raw rows are addressed by snake-case column names (``column_name`` of each
header), which is how both the raw feed tables and ``sources.csv_reports``
present them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.headers import column_name
from storelens.functions.parsing import (
    parse_amount,
    parse_count,
    parse_report_date,
    timestamp_prefix_date,
)

# Silver schemas, columns in output order.
REVENUE_DAILY_SCHEMA = (
    "report_type string, app_id string, app_name string, product_id string, product_name string, "
    "transaction_date date, country_code string, currency_code string, units int, "
    "gross_amount double, net_amount double, source_system string, year int, month int"
)
REVENUE_MONTHLY_SCHEMA = (
    "report_type string, report_month string, app_id string, app_name string, product_id string, "
    "product_name string, country_code string, currency_code string, units int, "
    "gross_amount double, net_amount double, source_system string"
)
INSTALLS_SCHEMA = (
    "report_type string, app_id string, app_name string, transaction_date date, country_code string, "
    "installs int, source_system string, year int, month int"
)
GOOGLE_CRASHES_SCHEMA = (
    "report_type string, app_id string, app_name string, metric_date date, country_code string, "
    "crash_rate double, anr_rate double, source_system string, year int, month int"
)
APPLE_CRASHES_SCHEMA = (
    "report_type string, app_id string, app_name string, metric_date date, country_code string, "
    "crash_rate double, source_system string, year int, month int"
)
GOOGLE_SUBSCRIPTIONS_SCHEMA = (
    "report_type string, report_month string, app_id string, app_name string, subscription_sku string, "
    "country_code string, active_subscribers int, new_subscribers int, revenue double, source_system string"
)
APPLE_SUBSCRIPTIONS_SCHEMA = (
    "report_type string, report_month string, app_id string, app_name string, subscription_sku string, "
    "country_code string, active_subscribers int, new_subscribers int, developer_proceeds double, "
    "source_system string"
)

# Apple finance reports name no app; every finance row is filed under this app.
FINANCE_APP_ID = "example_app"
FINANCE_APP_NAME = "Example App"


@dataclass(frozen=True)
class Feed:
    """One report feed: where it lives, what it must contain and how it is stored."""

    name: str
    domain: str
    source_system: str
    report_type: str
    headers: tuple[str, ...]
    schema: str
    monthly: bool
    # Raw column holding the row's own date, and how it is parsed (daily feeds).
    date_column: str | None = None

    @property
    def table(self) -> str:
        """Name of the raw feed table."""
        return f"raw_{self.name}"

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return tuple(column_name(h) for h in self.headers)

    @property
    def partition_columns(self) -> tuple[str, ...]:
        if self.monthly:
            return ("source_system", "report_month")
        return ("source_system", "year", "month")

    @property
    def silver_columns(self) -> tuple[str, ...]:
        return tuple(part.strip().split(" ")[0] for part in self.schema.split(","))

    def raw_path(self, root: str, report_month: str) -> str:
        """Directory of one delivery month in a raw CSV lake."""
        return (
            f"{root.rstrip('/')}/raw/{self.domain}/{self.source_system}/{self.report_type}/"
            f"report_month={report_month}"
        )


# Required headers per feed, in file order, as the stores deliver them.
FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        Feed(
            "google_estimated_sales", "revenue", "google", "estimated_sales",
            ("Order Number", "Order Charged Date", "Package Name", "Product Title", "Product Type",
             "Country of Buyer", "Currency of Sale", "Amount (Buyer Currency)", "Amount (Merchant Currency)"),
            REVENUE_DAILY_SCHEMA, False, "order_charged_date",
        ),
        Feed(
            "google_earnings", "revenue", "google", "earnings",
            ("Transaction Date", "Package Name", "Description", "Transaction Type", "Country of Sale",
             "Buyer Currency", "Buyer Amount", "Merchant Currency", "Merchant Amount"),
            REVENUE_DAILY_SCHEMA, False, "transaction_date",
        ),
        Feed(
            "apple_sales", "revenue", "apple", "sales",
            ("Provider", "Provider Country", "SKU", "Developer", "Title", "Version", "Product Type Identifier",
             "Units", "Developer Proceeds", "Begin Date", "End Date", "Country Code", "Currency of Proceeds"),
            REVENUE_DAILY_SCHEMA, False, "begin_date",
        ),
        Feed(
            "apple_finance", "revenue", "apple", "finance",
            ("Start Date", "End Date", "SKU", "Country Code", "Currency", "Units", "Customer Price",
             "Developer Proceeds"),
            REVENUE_MONTHLY_SCHEMA, True,
        ),
        Feed(
            "google_installs", "app_performance", "google", "installs",
            ("Report Date", "Package Name", "Country", "Installs"),
            INSTALLS_SCHEMA, False, "report_date",
        ),
        Feed(
            "apple_installs", "app_performance", "apple", "installs",
            ("Report Date", "App Name", "Country Code", "App Units"),
            INSTALLS_SCHEMA, False, "report_date",
        ),
        Feed(
            "google_crashes", "app_performance", "google", "crashes",
            ("Report Date", "Package Name", "Country", "Crash Rate", "ANR Rate"),
            GOOGLE_CRASHES_SCHEMA, False, "report_date",
        ),
        Feed(
            "apple_crashes", "app_performance", "apple", "crashes",
            ("Report Date", "App Name", "Country Code", "Crash Rate"),
            APPLE_CRASHES_SCHEMA, False, "report_date",
        ),
        Feed(
            "google_subscriptions", "subscriptions", "google", "subscriptions",
            ("Report Month", "Package Name", "Subscription SKU", "Country", "Active Subscribers",
             "New Subscribers", "Revenue"),
            GOOGLE_SUBSCRIPTIONS_SCHEMA, True,
        ),
        Feed(
            "apple_subscriptions", "subscriptions", "apple", "subscriptions",
            ("Report Month", "App Name", "Subscription SKU", "Country Code", "Active Subscribers",
             "New Subscribers", "Developer Proceeds"),
            APPLE_SUBSCRIPTIONS_SCHEMA, True,
        ),
    )
}

DOMAINS: dict[str, tuple[str, ...]] = {
    "revenue": ("google_estimated_sales", "google_earnings", "apple_sales", "apple_finance"),
    "app_performance": ("google_installs", "apple_installs", "google_crashes", "apple_crashes"),
    "subscriptions": ("google_subscriptions", "apple_subscriptions"),
}

DAILY_FEEDS = tuple(name for name, f in FEEDS.items() if not f.monthly)

# Raw column holding each feed's country text.
COUNTRY_COLUMN = {
    "google_estimated_sales": "country_of_buyer",
    "google_earnings": "country_of_sale",
    "apple_sales": "country_code",
    "apple_finance": "country_code",
    "google_installs": "country",
    "apple_installs": "country_code",
    "google_crashes": "country",
    "apple_crashes": "country_code",
    "google_subscriptions": "country",
    "apple_subscriptions": "country_code",
}

# Raw columns that silver converts, by parser kind, per feed.
TYPED_COLUMNS: dict[str, dict[str, str]] = {
    "google_estimated_sales": {
        "order_charged_date": "timestamp_date",
        "amount_buyer_currency": "amount",
        "amount_merchant_currency": "amount",
    },
    "google_earnings": {"transaction_date": "date", "buyer_amount": "amount", "merchant_amount": "amount"},
    "apple_sales": {"units": "count", "developer_proceeds": "amount", "begin_date": "date"},
    "apple_finance": {"units": "count", "customer_price": "amount", "developer_proceeds": "amount"},
    "google_installs": {"report_date": "date", "installs": "count"},
    "apple_installs": {"report_date": "date", "app_units": "count"},
    "google_crashes": {"report_date": "date", "crash_rate": "amount", "anr_rate": "amount"},
    "apple_crashes": {"report_date": "date", "crash_rate": "amount"},
    "google_subscriptions": {"active_subscribers": "count", "new_subscribers": "count", "revenue": "amount"},
    "apple_subscriptions": {"active_subscribers": "count", "new_subscribers": "count", "developer_proceeds": "amount"},
}

PARSERS: dict[str, Callable[[Column | str], Column]] = {
    "count": parse_count,
    "amount": parse_amount,
    "date": parse_report_date,
    "timestamp_date": timestamp_prefix_date,
}


def row_date(feed: Feed) -> Column:
    """The row's own date as its normaliser parses it (daily feeds only)."""
    if feed.date_column is None:
        raise ValueError(f"{feed.name} is a monthly feed and has no row date")
    return PARSERS[TYPED_COLUMNS[feed.name][feed.date_column]](feed.date_column)


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def _daily_revenue(feed: Feed, app: str, product: str, date: Column, country: str, currency: str,
                   units: Column, gross: Column, net: Column) -> list[Column]:
    return [
        F.lit(feed.report_type).alias("report_type"),
        _text(app).alias("app_id"),
        _text(app).alias("app_name"),
        _text(product).alias("product_id"),
        _text(product).alias("product_name"),
        date.alias("transaction_date"),
        _text(country).alias("country_code"),
        _text(currency).alias("currency_code"),
        units.cast("int").alias("units"),
        gross.cast("double").alias("gross_amount"),
        net.cast("double").alias("net_amount"),
        F.lit(feed.source_system).alias("source_system"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
    ]


def _installs(feed: Feed, app: str, country: str, count: str) -> list[Column]:
    date = parse_report_date("report_date")
    return [
        F.lit(feed.report_type).alias("report_type"),
        _text(app).alias("app_id"),
        _text(app).alias("app_name"),
        date.alias("transaction_date"),
        _text(country).alias("country_code"),
        parse_count(count).alias("installs"),
        F.lit(feed.source_system).alias("source_system"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
    ]


def _crashes(feed: Feed, app: str, country: str, with_anr: bool) -> list[Column]:
    date = parse_report_date("report_date")
    cols = [
        F.lit(feed.report_type).alias("report_type"),
        _text(app).alias("app_id"),
        _text(app).alias("app_name"),
        date.alias("metric_date"),
        _text(country).alias("country_code"),
        parse_amount("crash_rate").alias("crash_rate"),
    ]
    if with_anr:
        cols.append(parse_amount("anr_rate").alias("anr_rate"))
    return cols + [
        F.lit(feed.source_system).alias("source_system"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
    ]


def _subscriptions(feed: Feed, app: str, country: str, amount: str) -> list[Column]:
    return [
        F.lit(feed.report_type).alias("report_type"),
        _text("report_month").alias("report_month"),
        _text(app).alias("app_id"),
        _text(app).alias("app_name"),
        _text("subscription_sku").alias("subscription_sku"),
        _text(country).alias("country_code"),
        parse_count("active_subscribers").alias("active_subscribers"),
        parse_count("new_subscribers").alias("new_subscribers"),
        parse_amount(amount).alias(amount),
        F.lit(feed.source_system).alias("source_system"),
    ]


def silver_columns(feed: Feed, report_month: Column | str | None = None,
                   finance_app: tuple[str, str] = (FINANCE_APP_ID, FINANCE_APP_NAME)) -> list[Column]:
    """Silver column expressions of a feed over its raw columns.

    ``report_month`` is the delivery's month; only Apple finance uses it, as
    its rows carry no date of their own. ``finance_app`` is the (id, name)
    finance rows are filed under, since finance reports name no app.
    """
    n = feed.name
    if n == "google_estimated_sales":
        date = timestamp_prefix_date("order_charged_date")
        return _daily_revenue(feed, "package_name", "product_title", date, "country_of_buyer",
                              "currency_of_sale", F.lit(1), parse_amount("amount_buyer_currency"),
                              parse_amount("amount_merchant_currency"))
    if n == "google_earnings":
        date = parse_report_date("transaction_date")
        return _daily_revenue(feed, "package_name", "description", date, "country_of_sale",
                              "buyer_currency", F.lit(1), parse_amount("buyer_amount"),
                              parse_amount("merchant_amount"))
    if n == "apple_sales":
        date = parse_report_date("begin_date")
        return _daily_revenue(feed, "title", "sku", date, "country_code", "currency_of_proceeds",
                              parse_count("units"), F.lit(None), parse_amount("developer_proceeds"))
    if n == "apple_finance":
        if report_month is None:
            raise ValueError("apple_finance needs the delivery's report_month")
        month = F.lit(report_month) if isinstance(report_month, str) else report_month
        return [
            F.lit(feed.report_type).alias("report_type"),
            month.cast("string").alias("report_month"),
            F.lit(finance_app[0]).alias("app_id"),
            F.lit(finance_app[1]).alias("app_name"),
            _text("sku").alias("product_id"),
            _text("sku").alias("product_name"),
            _text("country_code").alias("country_code"),
            _text("currency").alias("currency_code"),
            parse_count("units").alias("units"),
            parse_amount("customer_price").alias("gross_amount"),
            parse_amount("developer_proceeds").alias("net_amount"),
            F.lit(feed.source_system).alias("source_system"),
        ]
    if n == "google_installs":
        return _installs(feed, "package_name", "country", "installs")
    if n == "apple_installs":
        return _installs(feed, "app_name", "country_code", "app_units")
    if n == "google_crashes":
        return _crashes(feed, "package_name", "country", with_anr=True)
    if n == "apple_crashes":
        return _crashes(feed, "app_name", "country_code", with_anr=False)
    if n == "google_subscriptions":
        return _subscriptions(feed, "package_name", "country", "revenue")
    if n == "apple_subscriptions":
        return _subscriptions(feed, "app_name", "country_code", "developer_proceeds")
    raise KeyError(n)


def normalize(feed: Feed | str, raw: DataFrame, report_month: Column | str | None = None,
              keep: Sequence[str] = (), finance_app: tuple[str, str] = (FINANCE_APP_ID, FINANCE_APP_NAME)) -> DataFrame:
    """Raw text rows of one feed -> silver rows (one per raw row).

    ``keep`` names extra raw columns (such as the delivery month) carried
    through after the silver columns.
    """
    f = FEEDS[feed] if isinstance(feed, str) else feed
    if report_month is None and "delivery_month" in raw.columns:
        report_month = F.col("delivery_month")
    return raw.select(*silver_columns(f, report_month, finance_app), *[F.col(k) for k in keep])


# Check SQL (DuckDB dialect) of the normalisers, used to test the Spark plans.
def _sql_count(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+([.][0-9]*)?') "
            f"THEN TRY_CAST(regexp_extract({t}, '^[+-]?[0-9]+') AS INTEGER) END")


def _sql_amount(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def _sql_date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"


SQL_PARSERS = {
    "count": _sql_count,
    "amount": _sql_amount,
    "date": _sql_date,
    "timestamp_date": lambda c: _sql_date(f"substr({c}, 1, 10)"),
}


def silver_select_sql(feed: Feed, cte_name: str | None = None, extra_columns: Sequence[str] = ()) -> str:
    """A CTE selecting the feed's silver columns (plus ``extra_columns``) over current_files, in DuckDB SQL."""
    body = _sql_silver(feed)
    if extra_columns:
        body = body.replace("\n        FROM ", ",\n               " + ", ".join(extra_columns) + "\n        FROM ", 1)
    if cte_name:
        body = cte_name + body[body.index(" AS ("):]
    return body


def _sql_silver(feed: Feed) -> str:
    typed = {c: SQL_PARSERS[kind](f"r.{c}") for c, kind in TYPED_COLUMNS[feed.name].items()}
    text = {c: f"r.{c}" for c in feed.raw_columns}
    n = feed.name
    if feed.domain == "revenue" and not feed.monthly:
        app, product, country, currency = {
            "google_estimated_sales": ("package_name", "product_title", "country_of_buyer", "currency_of_sale"),
            "google_earnings": ("package_name", "description", "country_of_sale", "buyer_currency"),
            "apple_sales": ("title", "sku", "country_code", "currency_of_proceeds"),
        }[n]
        date = typed[feed.date_column]
        units = "1" if n.startswith("google") else typed["units"]
        gross = {"google_estimated_sales": typed.get("amount_buyer_currency"),
                 "google_earnings": typed.get("buyer_amount"), "apple_sales": "NULL"}[n]
        net = {"google_estimated_sales": typed.get("amount_merchant_currency"),
               "google_earnings": typed.get("merchant_amount"), "apple_sales": typed.get("developer_proceeds")}[n]
        cols = [f"'{feed.report_type}' AS report_type", f"{text[app]} AS app_id", f"{text[app]} AS app_name",
                f"{text[product]} AS product_id", f"{text[product]} AS product_name",
                f"{date} AS transaction_date", f"{text[country]} AS country_code",
                f"{text[currency]} AS currency_code", f"CAST({units} AS INTEGER) AS units",
                f"CAST({gross} AS DOUBLE) AS gross_amount", f"CAST({net} AS DOUBLE) AS net_amount",
                f"'{feed.source_system}' AS source_system",
                f"CAST(year({date}) AS INTEGER) AS year", f"CAST(month({date}) AS INTEGER) AS month"]
    elif n == "apple_finance":
        cols = [f"'{feed.report_type}' AS report_type", "c.delivery_month AS report_month",
                f"'{FINANCE_APP_ID}' AS app_id", f"'{FINANCE_APP_NAME}' AS app_name",
                "r.sku AS product_id", "r.sku AS product_name", "r.country_code AS country_code",
                "r.currency AS currency_code", f"{typed['units']} AS units",
                f"{typed['customer_price']} AS gross_amount", f"{typed['developer_proceeds']} AS net_amount",
                f"'{feed.source_system}' AS source_system"]
    elif feed.report_type == "installs":
        app, country, count = ("package_name", "country", "installs") if feed.source_system == "google" \
            else ("app_name", "country_code", "app_units")
        date = typed["report_date"]
        cols = [f"'{feed.report_type}' AS report_type", f"r.{app} AS app_id", f"r.{app} AS app_name",
                f"{date} AS transaction_date", f"r.{country} AS country_code", f"{typed[count]} AS installs",
                f"'{feed.source_system}' AS source_system",
                f"CAST(year({date}) AS INTEGER) AS year", f"CAST(month({date}) AS INTEGER) AS month"]
    elif feed.report_type == "crashes":
        app, country = ("package_name", "country") if feed.source_system == "google" else ("app_name", "country_code")
        date = typed["report_date"]
        cols = [f"'{feed.report_type}' AS report_type", f"r.{app} AS app_id", f"r.{app} AS app_name",
                f"{date} AS metric_date", f"r.{country} AS country_code", f"{typed['crash_rate']} AS crash_rate"]
        if "anr_rate" in typed:
            cols.append(f"{typed['anr_rate']} AS anr_rate")
        cols += [f"'{feed.source_system}' AS source_system",
                 f"CAST(year({date}) AS INTEGER) AS year", f"CAST(month({date}) AS INTEGER) AS month"]
    else:
        app, country, amount = ("package_name", "country", "revenue") if feed.source_system == "google" \
            else ("app_name", "country_code", "developer_proceeds")
        cols = [f"'{feed.report_type}' AS report_type", "r.report_month AS report_month",
                f"r.{app} AS app_id", f"r.{app} AS app_name", "r.subscription_sku AS subscription_sku",
                f"r.{country} AS country_code", f"{typed['active_subscribers']} AS active_subscribers",
                f"{typed['new_subscribers']} AS new_subscribers", f"{typed[amount]} AS {amount}",
                f"'{feed.source_system}' AS source_system"]
    return (f"silver_{n} AS (\n        SELECT " + ",\n               ".join(cols)
            + f"\n        FROM {feed.table} r JOIN current_files c USING (file_id)\n    )")


# One CTE per feed, named silver_<feed>, over the current_files CTE.
SILVER_CTES_SQL = {name: _sql_silver(feed) for name, feed in FEEDS.items()}
