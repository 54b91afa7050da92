"""The store model over one data directory: current silver, unions, dimensions and facts.

``StoreModel`` wires the operators together lazily. Every method returns a
DataFrame plan; nothing runs until an action, so Catalyst sees the whole query
(from the raw scans to the final aggregate) and prunes columns and pushes
filters into the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import conform, gold
from storelens.operators.deliveries import Deliveries
from storelens.operators.feeds import DOMAINS
from storelens.sources.tables import ReportTables


class StoreModel:
    """Lazy silver, unions, dimensions and facts over the report tables of one directory.

    ``domains`` limits the model to the domains a query needs, so the delivery
    index counts rows only in those feeds' tables.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, domains: tuple[str, ...] = tuple(DOMAINS)):
        self.spark = spark
        self.tables = ReportTables(spark, tables_dir)
        self.domains = domains
        # One delivery index for the chosen feeds: the per-file row counts are
        # one aggregation over their file_id columns, and every feed scan joins
        # the same materialised list of current files.
        self.deliveries = Deliveries(self.tables, [f for d in domains for f in DOMAINS[d]])

    def silver(self, feed: str) -> DataFrame:
        """Normaliser output over the current deliveries of a feed."""
        return self.deliveries.silver(feed)

    def _domain_silver(self, domain: str) -> dict[str, DataFrame]:
        return {f: self.silver(f) for f in DOMAINS[domain]}

    @cached_property
    def revenue_union(self) -> DataFrame:
        return conform.stack_revenue(self._domain_silver("revenue"))

    @cached_property
    def performance_union(self) -> DataFrame:
        return conform.stack_performance(self._domain_silver("app_performance"))

    @cached_property
    def subscriptions_union(self) -> DataFrame:
        return conform.stack_subscriptions(self._domain_silver("subscriptions"))

    @property
    def unions(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.revenue_union, self.performance_union, self.subscriptions_union

    @cached_property
    def fact_revenue(self) -> DataFrame:
        return gold.fact_revenue(self.revenue_union)

    @cached_property
    def fact_app_performance(self) -> DataFrame:
        return gold.fact_app_performance(self.performance_union)

    @cached_property
    def fact_subscriptions(self) -> DataFrame:
        return gold.fact_subscriptions(self.subscriptions_union)

    def dimension(self, name: str) -> DataFrame:
        if name == "dim_product":
            return gold.dim_product(self.revenue_union, self.subscriptions_union)
        builder = getattr(gold, name)
        return builder(*self.unions)

    def aliases(self) -> DataFrame:
        return self.tables.id_aliases()
