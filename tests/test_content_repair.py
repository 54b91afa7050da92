"""Stored rows are compared by content, and only months that differ are written again."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from builders import installs_history
from pyspark.sql import functions as F

from storelens.operators.content import group_checksums, row_differences
from storelens.plans.content_repair import repair_silver
from storelens.plans.lake import SilverLake
from storelens.plans.pipelines import load_feeds
from storelens.session import fresh_work_dir
from storelens.sources.tables import ReportTables

SCHEMA = "part string, a string, b string, n double"


def test_bags_of_rows(spark):
    expected = [("same", "x", "y", 1.0), ("same", None, "y", None), ("swapped", "x", "1", 1.0), ("swapped", "y", "2", 1.0),
                ("moved", None, "x", 1.0), ("often", "x", "x", 1.0), ("often", "x", "x", 1.0), ("often", "y", "x", 1.0), ("lost", "x", "x", 1.0)]
    stored = [("same", None, "y", None), ("same", "x", "y", 1.0), ("swapped", "y", "1", 1.0), ("swapped", "x", "2", 1.0),
              ("moved", "x", None, 1.0), ("often", "x", "x", 1.0), ("often", "y", "x", 1.0), ("often", "y", "x", 1.0), ("new", "x", "x", 1.0)]
    sides = spark.createDataFrame(expected, SCHEMA), spark.createDataFrame(stored, SCHEMA)
    sums = {r.part: (r.stored_rows, r.expected_rows, r.same) for r in group_checksums(*sides, "part").collect()}
    assert sums == {"same": (2, 2, True), "swapped": (2, 2, False), "moved": (1, 1, False), "often": (3, 3, False), "lost": (0, 1, False), "new": (1, 0, False)}
    found = {r.part: (r.wrong_rows, r.missing_rows) for r in row_differences(*sides, "part").collect()}
    assert found == {"same": (0, 0), "swapped": (2, 2), "moved": (1, 1), "often": (1, 1), "lost": (0, 1), "new": (1, 0)}


def files_of(lake: SilverLake, feed: str) -> dict[str, set[str]]:
    """Data files by delivery month."""
    top = urlparse(lake.feed_path(feed)).path + "/source_system=google"
    return {m: {f for _, _, names in os.walk(f"{top}/{m}") for f in names if f.endswith(".parquet")} for m in os.listdir(top) if "=" in m}


def test_only_damaged_months_are_loaded_again(spark, tmp_path):
    feed = "google_installs"
    tables = ReportTables(spark, installs_history(spark, str(tmp_path / "tables")))
    lake = SilverLake(spark, fresh_work_dir(spark, "lake"))
    load_feeds(tables, lake, [feed])
    sound = sorted(map(str, lake.read_with_delivery_month(feed).collect()))
    # Two installs counts of April change places; May, of 2 rows, is stored with one of them twice.
    rows = lake.read_with_delivery_month(feed).checkpoint()
    april = rows.where("delivery_month = '202504'").withColumn("installs", F.when(F.col("installs") == 5, 10).when(F.col("country_code") == "US", 5).otherwise(F.col("installs")))
    may = rows.where("delivery_month = '202505' and country_code is not null")
    for month, damaged in (("202504", april), ("202505", may.unionByName(may))):
        damaged.drop("source_system", "delivery_month").write.mode("overwrite").partitionBy("year", "month").parquet(f"{lake.feed_path(feed)}/source_system=google/delivery_month={month}")
    before = files_of(lake, feed)
    found = {r.report_month: (r.stored_rows, r.wrong_rows, r.missing_rows, r.repaired) for r in repair_silver(tables, lake, (feed,)).collect()}
    assert found == {"202504": (4, 3, 3, True), "202505": (2, 1, 1, True), "202507": (2, 0, 0, False), "202508": (1, 0, 0, False)}
    after = files_of(lake, feed)
    assert {m for m in after if after[m] != before[m]} == {"delivery_month=202504", "delivery_month=202505"}
    assert sorted(map(str, lake.read_with_delivery_month(feed).collect())) == sound
    assert not any(r.repaired for r in repair_silver(tables, lake, (feed,)).collect())
    assert files_of(lake, feed) == after


def test_a_damaged_month_is_loaded_from_its_own_files(spark, tmp_path, monkeypatch):
    feed = "google_installs"
    tables = ReportTables(spark, installs_history(spark, str(tmp_path / "tables")))
    lake = SilverLake(spark, fresh_work_dir(spark, "lake"))
    load_feeds(tables, lake, [feed])
    sound = sorted(map(str, lake.read_with_delivery_month(feed).collect()))
    # April, of file 1 with repeated rows, and July, of files 6 and 7, lose all rows but those of GB.
    rows = lake.read_with_delivery_month(feed).checkpoint()
    for month in ("202504", "202507"):
        rows.where((F.col("delivery_month") == month) & (F.col("country_code") == "GB")).drop("source_system", "delivery_month").write.mode("overwrite").partitionBy("year", "month").parquet(f"{lake.feed_path(feed)}/source_system=google/delivery_month={month}")
    scans, write = {}, SilverLake.write_delivery_months

    def noted(self, feed, rows, months, first_load):
        scans[tuple(months)] = rows._jdf.queryExecution().executedPlan().toString()
        write(self, feed, rows, months, first_load)

    monkeypatch.setattr(SilverLake, "write_delivery_months", noted)
    found = {r.report_month: (r.stored_rows, r.wrong_rows, r.missing_rows) for r in repair_silver(tables, lake, (feed,)).collect() if r.repaired}
    assert found == {"202504": (1, 0, 3), "202507": (0, 0, 2)}
    assert scans.keys() == {("202504",), ("202507",)}
    for month, first, last in (("202504", 1, 1), ("202507", 6, 7)):
        assert f"GreaterThanOrEqual(file_id,{first}), LessThanOrEqual(file_id,{last})" in scans[month,]
    assert sorted(map(str, lake.read_with_delivery_month(feed).collect())) == sound


def test_rows_are_compared_without_holding_their_values(spark):
    sides = [spark.createDataFrame([("a", "a long value")], "part string, words string")] * 2
    plan = row_differences(*sides, "part")._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("words" in line for line in grouped)
