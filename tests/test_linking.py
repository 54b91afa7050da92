"""Suggested links between stores: known links that are hidden have to be found again."""

from __future__ import annotations

from pyspark.sql import functions as F

from storelens.operators.linking import suggest_app_links
from storelens.plans.model import StoreModel
from storelens.sources.tables import ID_ALIASES_SCHEMA


def test_hidden_links_are_found_again(spark, small_dir):
    model = StoreModel(spark, small_dir, ("app_performance",))
    rows, aliases = model.performance_union, model.aliases()
    known = {(r.to_id, r.from_id) for r in aliases.where("kind = 'app' and source_system = 'apple' and target_source_system = 'google'").collect()}
    present = {r.app_id for r in rows.select("app_id").distinct().collect()}
    known = {pair for pair in known if present.issuperset(pair)}
    found = {(r.google_app_id, r.apple_app_id) for r in suggest_app_links(rows, aliases.limit(0)).collect()}
    assert known and known <= found

    suggested = suggest_app_links(rows, aliases).collect()
    assert not {r.google_app_id for r in suggested} & {google for google, _ in known}


def test_each_app_is_suggested_once_and_countries_decide_between_equal_names(spark):
    lines = [
        ("google", "com.a.wordgarden", "US"), ("google", "com.b.wordgarden", "JP"), ("apple", "Word Garden!", " jp "), ("apple", "My Word Garden", "US"),
        ("google", "com.c.run", "US"), ("apple", "Run", "US"), ("google", None, "US"), ("apple", None, None), ("apple", "...", None), ("google", "com.d.сад", None),
    ]
    rows = spark.createDataFrame(lines, "source_system string, app_id string, country_code string")
    none = spark.createDataFrame([], ID_ALIASES_SCHEMA)
    found = {(r.google_app_id, r.apple_app_id) for r in suggest_app_links(rows, none).collect()}
    assert ("com.b.wordgarden", "Word Garden!") in found
    assert found <= {("com.b.wordgarden", "Word Garden!"), ("com.a.wordgarden", "My Word Garden")}
    assert suggest_app_links(rows.where(F.lit(False)), none).count() == 0
