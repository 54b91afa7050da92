"""Least names are found without sorting all rows."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from storelens.operators import gold


def test_least_names_of_all_keys_without_a_sort_of_the_rows(spark):
    rows = [("a", "y", 1), ("a", "x", 3), ("a", None, 2), (None, "z", 5), ("b", None, 4), ("a", "x", 3)]
    frame = spark.createDataFrame(rows, "key string, name string, rank int")
    found = gold.least_names(frame, ["key"], "name", F.max("rank").alias("rank"))
    assert {tuple(r) for r in found.collect()} == {("a", "x", 3), (None, "z", 5), ("b", None, 4)}

    plan = gold.least_names(frame, ["key"], "name")._jdf.queryExecution().executedPlan().toString()
    # Read from the bottom: the first aggregation, over all rows, hashes them.
    assert [line for line in plan.splitlines() if "Aggregate" in line][-1].strip(" :+-").startswith("HashAggregate")


def test_dimension_keys_grow_with_members_not_with_their_combinations(spark):
    days = [datetime.date(2025, 1, day) for day in range(1, 11)]
    rows = [("google", "sales", app, f"name of {app}", country, day) for app in ("a", "b", None) for country in ("US", "GB", None) for day in [*days, None]]
    columns = "source_system string, report_type string, app_id string, app_name string, country_code string, period_date date"
    union = spark.createDataFrame(rows, columns)
    keys = gold.dimension_keys(union, union, union).collect()
    assert {r.app_id for r in keys if r.kind == "app"} == {"a", "b", None}
    assert {r.country_code for r in keys if r.kind == "country"} == {"US", "GB", None}
    assert {r.period_date for r in keys if r.kind == "date"} == {*days, None}
    assert len(keys) == 3 + 3 + 11
