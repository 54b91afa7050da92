"""Silver and gold outputs have exactly their declared columns, order and types, and facts a unique grain."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from storelens.operators.feeds import FEEDS
from storelens.plans import model_queries

FACT_GRAINS = {
    "fact_revenue": ["source_system", "app_id", "product_id", "country_code", "report_type", "period_date",
                     "period_grain", "currency_code"],
    "fact_app_performance": ["source_system", "app_id", "country_code", "report_type", "period_date"],
    "fact_subscriptions": ["source_system", "app_id", "subscription_sku", "country_code", "report_type", "period_date"],
}


@pytest.mark.parametrize("feed", sorted(FEEDS))
def test_normaliser_schema(spark, small_dir, feed):
    df = getattr(model_queries, f"normalize_{feed}")(spark, small_dir)
    declared = StructType.fromDDL(FEEDS[feed].schema)
    assert [(f.name, f.dataType) for f in df.schema.fields] == [(f.name, f.dataType) for f in declared.fields]


@pytest.mark.parametrize("fact", sorted(FACT_GRAINS))
def test_fact_grain_is_unique(spark, odd_dir, fact):
    df = getattr(model_queries, fact)(spark, odd_dir)
    grain = FACT_GRAINS[fact]
    assert df.select(*grain).distinct().count() == df.count()
    assert df.columns[: len(grain)] == grain
