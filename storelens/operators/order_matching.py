"""Pair Google orders with the earnings charges that paid them.

The two reports share no order number, and may date a purchase some days apart.
Lines that agree in app, product, country, currency and amount are alike, so
pairing them takes counts by day, not single lines: as many pairs as both days
have lines left. However many lines a product sells, a group of alike lines has
one row for each day, and all steps run over the same sorted groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.parsing import parse_amount, parse_report_date, timestamp_prefix_date

ALIKE = ("app_id", "product_id", "country_code", "currency_code", "amount")
#: Days from an order to its charge, likeliest first.
DAYS_APART = (0, -1, 1, -2, 2, -3, 3)


def _amount(c: str) -> Column:
    return F.round(parse_amount(c), 4).try_cast("decimal(38,4)")


def match_orders_to_payouts(estimated_sales_rows: DataFrame, earnings_rows: DataFrame, days_apart: tuple[int, ...] = DAYS_APART) -> DataFrame:
    """Pairs and unpaired lines, counted by what makes lines alike and by their dates.

    ``days_apart`` are tried one after the other, each among the lines that the
    earlier ones left. Every line counts once: in a pair (``paired``), as an order
    without charge (``order_only``) or a charge without order (``charge_only``).
    Lines without a readable date or amount stay unpaired. NULL texts equal NULL.
    """
    orders = estimated_sales_rows.select(
        F.col("package_name").alias("app_id"), F.col("product_title").alias("product_id"), F.col("country_of_buyer").alias("country_code"),
        F.col("currency_of_sale").alias("currency_code"), _amount("amount_buyer_currency").alias("amount"),
        timestamp_prefix_date("order_charged_date").alias("day"), F.lit(True).alias("is_order"),
    )
    charges = earnings_rows.where(F.col("transaction_type") == "Charge").select(
        F.col("package_name").alias("app_id"), F.col("description").alias("product_id"), F.col("country_of_sale").alias("country_code"),
        F.col("buyer_currency").alias("currency_code"), _amount("buyer_amount").alias("amount"),
        parse_report_date("transaction_date").alias("day"), F.lit(False).alias("is_order"),
    )
    days = orders.unionByName(charges).groupBy(*ALIKE, "day").agg(F.count_if("is_order").alias("orders"), F.count_if(~F.col("is_order")).alias("charges"))
    days = days.withColumn("readable", F.col("day").isNotNull() & F.col("amount").isNotNull()).withColumn("day_number", F.unix_date("day"))
    alike = Window.partitionBy(*ALIKE, "readable").orderBy("day_number")

    def on_day(count: str, later: int) -> Column:
        """The count of the day that is so many days later; 0 if no line has that day."""
        return F.coalesce(F.sum(count).over(alike.rangeBetween(later, later)), F.lit(0))

    for i, apart in enumerate(days_apart):
        days = days.withColumn("charges_then", on_day("charges", apart))
        days = days.withColumn(f"pairs_{i}", F.when(F.col("readable"), F.least("orders", "charges_then")).otherwise(F.lit(0)))
        days = days.withColumn("paired_charges", on_day(f"pairs_{i}", -apart))
        days = days.withColumn("orders", F.col("orders") - F.col(f"pairs_{i}")).withColumn("charges", F.col("charges") - F.col("paired_charges"))

    def counted(order_date: Column, charge_date: Column, status: str, lines: str) -> Column:
        return F.struct(order_date.alias("order_date"), charge_date.alias("charge_date"), F.lit(status).alias("status"), F.col(lines).alias("lines"))

    day, unknown = F.col("day"), F.lit(None).cast("date")
    found = [counted(day, F.date_add(day, apart), "paired", f"pairs_{i}") for i, apart in enumerate(days_apart)]
    found += [counted(day, unknown, "order_only", "orders"), counted(unknown, day, "charge_only", "charges")]
    return days.select(*ALIKE, F.inline(F.filter(F.array(*found), lambda f: f["lines"] > 0)))
