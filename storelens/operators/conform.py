"""Conformed views across feeds: the three domain unions and alias resolution.

The unions stack the silver of a domain's feeds on one ``period_date`` so that
daily and monthly reports can be queried together; measures a feed lacks are
NULL and nothing is deduplicated. Alias resolution maps store app ids to a
canonical cross-store id using the ``id_aliases`` links.

``id_aliases`` is a hand-maintained link list of fixed size, so it is always
joined by broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.parsing import month_start
from storelens.session import checkpoint_root

REVENUE_UNION_COLUMNS = (
    "source_system", "report_type", "app_id", "app_name", "product_id", "product_name",
    "country_code", "currency_code", "period_date", "period_grain", "units", "gross_amount", "net_amount",
)
PERFORMANCE_UNION_COLUMNS = (
    "source_system", "report_type", "app_id", "app_name", "country_code", "period_date",
    "installs", "crash_rate", "anr_rate",
)
SUBSCRIPTIONS_UNION_COLUMNS = (
    "source_system", "report_type", "app_id", "app_name", "subscription_sku", "country_code",
    "period_date", "active_subscribers", "new_subscribers", "revenue", "developer_proceeds",
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def stack_revenue(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Revenue union: daily feeds keep their transaction date, finance gets its month's first day."""
    parts = []
    for feed in ("google_estimated_sales", "google_earnings", "apple_sales"):
        parts.append(
            silver[feed]
            .withColumn("period_date", F.col("transaction_date"))
            .withColumn("period_grain", F.lit("day"))
            .select(*REVENUE_UNION_COLUMNS)
        )
    parts.append(
        silver["apple_finance"]
        .withColumn("period_date", month_start("report_month"))
        .withColumn("period_grain", F.lit("month"))
        .select(*REVENUE_UNION_COLUMNS)
    )
    return _union(parts)


def stack_performance(silver: Mapping[str, DataFrame]) -> DataFrame:
    """App performance union: installs and crash rows on one period date."""
    null_int, null_double = F.lit(None).cast("int"), F.lit(None).cast("double")
    parts = [
        silver[feed].select(
            "source_system", "report_type", "app_id", "app_name", "country_code",
            F.col("transaction_date").alias("period_date"), "installs",
            null_double.alias("crash_rate"), null_double.alias("anr_rate"),
        )
        for feed in ("google_installs", "apple_installs")
    ]
    for feed in ("google_crashes", "apple_crashes"):
        s = silver[feed]
        anr = F.col("anr_rate") if "anr_rate" in s.columns else null_double
        parts.append(
            s.select(
                "source_system", "report_type", "app_id", "app_name", "country_code",
                F.col("metric_date").alias("period_date"), null_int.alias("installs"),
                "crash_rate", anr.alias("anr_rate"),
            )
        )
    return _union(parts)


def stack_subscriptions(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Subscriptions union: both stores on the month named by each row's own report month."""
    null_double = F.lit(None).cast("double")
    google = silver["google_subscriptions"].select(
        "source_system", "report_type", "app_id", "app_name", "subscription_sku", "country_code",
        month_start("report_month").alias("period_date"), "active_subscribers", "new_subscribers",
        "revenue", null_double.alias("developer_proceeds"),
    )
    apple = silver["apple_subscriptions"].select(
        "source_system", "report_type", "app_id", "app_name", "subscription_sku", "country_code",
        month_start("report_month").alias("period_date"), "active_subscribers", "new_subscribers",
        null_double.alias("revenue"), "developer_proceeds",
    )
    return google.unionByName(apple)


def _first_link(aliases: DataFrame, kind: str, key: list[str]) -> DataFrame:
    """Per link start, the link with the least alias_id."""
    w = Window.partitionBy(*key).orderBy("alias_id")
    return (
        aliases.where(F.col("kind") == kind)
        .withColumn("_rank", F.row_number().over(w))
        .where("_rank = 1")
        .drop("_rank")
    )


def app_alias_closure(aliases: DataFrame) -> DataFrame:
    """Resolve app alias chains to the final id each link start stands for.

    Every start follows its least-alias_id link until it reaches an id with no
    outgoing link. The walk uses pointer doubling: each round composes the
    current mapping with itself, so ``ceil(log2(starts + 1)) + 1`` rounds
    cover any chain; a start still pointing at a start after that is on or
    leads into a cycle and resolves to NULL.
    """
    links = _first_link(aliases, "app", ["source_system", "from_id"]).select(
        F.col("source_system").alias("s_sys"), F.col("from_id").alias("s_id"),
        F.col("target_source_system").alias("t_sys"), F.col("to_id").alias("t_id"),
        F.lit(1).alias("hops"),
    )
    starts = links.select("s_sys", "s_id")
    # The link list has a fixed, small size, so counting it is cheap and bounds the rounds.
    rounds = math.ceil(math.log2(links.count() + 1)) + 1

    checkpoint_root(links.sparkSession)
    walk = links
    for _ in range(rounds):
        step = F.broadcast(walk.select(
            F.col("s_sys").alias("n_sys"), F.col("s_id").alias("n_id"),
            F.col("t_sys").alias("n_t_sys"), F.col("t_id").alias("n_t_id"), F.col("hops").alias("n_hops"),
        ))
        walk = (
            walk.join(step, (F.col("t_sys") == F.col("n_sys")) & (F.col("t_id") == F.col("n_id")), "left")
            .select(
                "s_sys", "s_id",
                F.coalesce(F.col("n_t_sys"), F.col("t_sys")).alias("t_sys"),
                F.when(F.col("n_id").isNotNull(), F.col("n_t_id")).otherwise(F.col("t_id")).alias("t_id"),
                (F.col("hops") + F.coalesce(F.col("n_hops"), F.lit(0))).alias("hops"),
            )
        )
        # Each round reads the previous one twice; a reliable checkpoint keeps the plan flat.
        walk = walk.checkpoint(eager=True)

    unresolved = F.broadcast(starts.select(F.col("s_sys").alias("u_sys"), F.col("s_id").alias("u_id"), F.lit(True).alias("cyclic")))
    resolved = walk.join(
        unresolved, (F.col("t_sys") == F.col("u_sys")) & (F.col("t_id") == F.col("u_id")), "left"
    )
    cyclic = F.coalesce(F.col("cyclic"), F.lit(False))
    return resolved.select(
        F.col("s_sys").alias("source_system"),
        F.col("s_id").alias("from_id"),
        F.when(~cyclic, F.col("t_sys")).alias("canonical_source_system"),
        F.when(~cyclic, F.col("t_id")).alias("canonical_app_id"),
        F.when(~cyclic, F.col("hops")).cast("int").alias("hops"),
    )


def conform_with_aliases(revenue: DataFrame, aliases: DataFrame) -> DataFrame:
    """Attach canonical app and product ids to revenue union rows (unknown ids kept as they are)."""
    products = F.broadcast(
        _first_link(aliases, "product", ["source_system", "app_id", "from_id"]).select(
            F.col("source_system").alias("p_sys"), F.col("app_id").alias("p_app"),
            F.col("from_id").alias("p_from"), F.col("to_id").alias("p_to"),
        )
    )
    joined = canonical_apps(revenue, aliases).join(
        products,
        (F.col("source_system") == F.col("p_sys"))
        & (F.col("canonical_app_id") == F.col("p_app"))
        & (F.col("product_id") == F.col("p_from")),
        "left",
    )
    return joined.select(
        "source_system", "report_type", "app_id", "product_id",
        "canonical_source_system", "canonical_app_id",
        F.when(F.col("p_from").isNotNull(), F.col("p_to")).otherwise(F.col("product_id")).alias("canonical_product_id"),
        "country_code", "currency_code", "period_date", "units", "net_amount",
    )


def canonical_apps(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add canonical_source_system and canonical_app_id to rows with source_system and app_id."""
    closure = F.broadcast(
        app_alias_closure(aliases)
        .where(F.col("canonical_app_id").isNotNull())
        .select(
            F.col("source_system").alias("c_sys"), F.col("from_id").alias("c_from"),
            F.col("canonical_source_system").alias("c_canon_sys"), F.col("canonical_app_id").alias("c_canon_app"),
        )
    )
    joined = rows.join(
        closure, (F.col("source_system") == F.col("c_sys")) & (F.col("app_id") == F.col("c_from")), "left"
    )
    found = F.col("c_from").isNotNull()
    return joined.withColumn(
        "canonical_source_system", F.when(found, F.col("c_canon_sys")).otherwise(F.col("source_system"))
    ).withColumn(
        "canonical_app_id", F.when(found, F.col("c_canon_app")).otherwise(F.col("app_id"))
    ).drop("c_sys", "c_from", "c_canon_sys", "c_canon_app")
