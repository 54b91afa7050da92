"""CSV files that land in a raw lake are loaded once, over stops and restarts."""

from __future__ import annotations

from builders import INSTALLS_HEADER, at
from pyspark.sql import functions as F

from storelens.operators.feeds import FEEDS
from storelens.plans.lake import SilverLake
from storelens.sources.tables import REPORT_FILES_SCHEMA
from storelens.streaming import csv_arrivals
from storelens.streaming.csv_arrivals import LandedReports, file_report, held_months, start_csv_loading

FEED = FEEDS["google_installs"]


def test_files_are_loaded_once_their_delivery_is_complete(spark, tmp_path):
    listed = [(1, 10, "202504"), (2, 10, "202504"), (3, 20, "202505"), (4, 30, "202504"), (5, 40, "202506")]
    paths = {i: f"{FEED.raw_path('', month)}/f{i}.csv".lstrip("/") for i, _, month in listed}
    manifest = spark.createDataFrame([(i, d, FEED.name, m, paths[i], None, at("2025-07-01", d)) for i, d, m in listed], REPORT_FILES_SCHEMA)

    def land(file_id: int, text: str) -> None:
        target = tmp_path / paths[file_id]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(text, newline="")

    def load() -> dict:
        start_csv_loading(spark, str(tmp_path), manifest, str(tmp_path / "lake"), str(tmp_path / "checkpoint"), max_files_per_trigger=2).awaitTermination()
        return {r.report_month: (r.delivery_id, r.silver_rows) for r in held_months(SilverLake(spark, str(tmp_path / "lake"))).collect()}

    # Values with commas, quotes, line breaks and outer spaces, and lines with a field too few or too many.
    land(1, INSTALLS_HEADER + '\n2025-04-01,"Pack ""Gold"",\nbig", US ,5\n2025-04-01,com.a,US\n2025-04-02,com.a,,1,x\n')
    land(3, "﻿Installs,Country,Notes,Package Name,Report Date\n7,GB,,com.b,2025-05-01\n7,GB,,com.b,2025-05-01\n")
    assert load() == {"202505": (20, 2)}
    land(2, INSTALLS_HEADER + "\n2025-04-03,com.c,DE,2\n")
    land(5, "Report Date,Package Name\n2025-06-01,com.a\n")
    assert load() == {"202504": (10, 2), "202505": (20, 2)}
    lake, landed = SilverLake(spark, str(tmp_path / "lake")), LandedReports(spark, str(tmp_path / "lake/_landed"), manifest)
    silver = {(r.app_id, r.country_code, r.installs) for r in lake.read(FEED).collect()}
    assert silver == {('Pack "Gold",\nbig', " US ", 5), ("com.c", "DE", 2), ("com.b", "GB", 7)}
    assert sorted((r.file_id, r.file_path, r.reason) for r in landed.broken_lines().collect()) == [(1, paths[1], "too few fields"), (1, paths[1], "too many fields")]
    log = lake.read_log().count()

    assert load() == {"202504": (10, 2), "202505": (20, 2)}
    assert lake.read_log().count() == log
    land(4, INSTALLS_HEADER + "\n2025-04-03,com.d,DE,3\n")
    assert load() == {"202504": (30, 1), "202505": (20, 2)}
    report = {r.file_id: (r.status, r.whole_lines, r.short_lines, r.long_lines, r.silver_rows) for r in file_report(landed, lake).collect()}
    assert report == {1: ("loaded", 1, 1, 1, 0), 2: ("loaded", 1, 0, 0, 0), 3: ("loaded", 2, 0, 0, 2), 4: ("loaded", 1, 0, 0, 1), 5: ("missing_columns", 1, 0, 0, 0)}


def test_stored_files_hold_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_arrivals, "ROWS_PER_FILE", 2)
    rows = [(1, "com.a"), (1, "com.a"), (1, "com.a"), (2, None), (None, "")]
    LandedReports(spark, str(tmp_path), None).store(spark.createDataFrame(rows, "file_id bigint, app string").coalesce(1), "rows", 0)
    stored = spark.read.parquet(str(tmp_path / "rows" / "batch-0000000000"))
    assert sorted(r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()) == [1, 2, 2]
    assert sorted(map(str, stored.collect())) == sorted(f"Row(file_id={i}, app={app!r})" for i, app in rows)


def test_broken_lines_are_told_apart_in_files_of_few_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_arrivals, "ROWS_PER_FILE", 1)
    path = f"{FEED.raw_path('', '202504')}/f1.csv".lstrip("/")
    manifest = spark.createDataFrame([(1, 10, FEED.name, "202504", path, None, at("2025-05-02"))], REPORT_FILES_SCHEMA)
    target = tmp_path / path
    target.parent.mkdir(parents=True)
    # Made up for the test: a whole line twice, one without values, and lines with a field too few or too many.
    target.write_text(INSTALLS_HEADER + "\n2025-04-01,com.a,US,5\n2025-04-01,com.a,US\n2025-04-01,com.a,US,5\n,,,\n2025-04-02,com.a,US,1,x\n")
    landed = LandedReports(spark, str(tmp_path / "landed"), manifest)
    landed.store(spark.createDataFrame([(path, f"file:{target}")], "file_path string, path string"), "_arrived", 0)
    landed.land(0)
    stored = spark.read.parquet(str(tmp_path / "landed" / FEED.table / "batch-0000000000"))
    assert [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()] == [1] * 5
    assert sorted(map(tuple, landed.feed(FEED).fillna("").collect())) == [(1, "", "", "", ""), *[(1, "2025-04-01", "com.a", "US", "5")] * 2]
    assert sorted((r.file_path, r.reason) for r in landed.broken_lines().collect()) == [(path, "too few fields"), (path, "too many fields")]
