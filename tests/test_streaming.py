"""Streaming jobs stopped and restarted between arrivals end where the batch jobs end."""

from __future__ import annotations

import datetime
import shutil
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.functions.parsing import parse_amount, sum_money
from storelens.operators.deliveries import Deliveries
from storelens.operators.feeds import FEEDS
from storelens.plans.lake import SilverLake
from storelens.plans.pipelines import load_feeds
from storelens.sources.tables import REPORT_FILES_SCHEMA, ReportTables
from storelens.streaming.ingest import start_ingestion
from storelens.streaming.payouts import payout_totals, start_payout_totals
from storelens.streaming.watch import late_delivery_watch, read_watch, start_delivery_watch

CHUNKS = 3


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def arrivals(spark, small_dir, tmp_path):
    """report_files split into chunks in arrival order, to be dropped into a source folder one by one."""
    files = ReportTables(spark, small_dir).report_files()
    ordered = files.withColumn("chunk", F.ntile(CHUNKS).over(Window.orderBy("delivered_at", "file_id")))
    staged = str(tmp_path / "staged")
    ordered.write.partitionBy("chunk").parquet(staged)
    source = tmp_path / "source"
    source.mkdir()

    def drop(chunk: int) -> None:
        single = tmp_path / f"single-{chunk}"
        spark.read.parquet(f"{staged}/chunk={chunk}").coalesce(1).write.parquet(str(single))
        part = next(single.glob("part-*.parquet"))
        shutil.copy(part, source / f"arrival-{chunk}.parquet")

    return str(source), drop


def _run_in_chunks(drop, start):
    for chunk in range(1, CHUNKS + 1):
        drop(chunk)
        query = start()
        query.awaitTermination()


def test_ingestion_survives_restarts(spark, small_dir, arrivals, tmp_path):
    source, drop = arrivals
    lake_root = str(tmp_path / "lake")
    _run_in_chunks(drop, lambda: start_ingestion(
        spark, small_dir, source, lake_root, str(tmp_path / "ck"), max_files_per_trigger=1
    ))
    streamed = SilverLake(spark, lake_root)

    batch = SilverLake(spark, str(tmp_path / "batch"))
    expected = load_feeds(ReportTables(spark, small_dir), batch, FEEDS)
    assert rows_of(streamed.outcomes()) == rows_of(expected)
    for feed in FEEDS:
        assert rows_of(streamed.read(feed)) == rows_of(batch.read(feed)), feed


def test_payout_totals_retract_restatements(spark, small_dir, arrivals, tmp_path):
    source, drop = arrivals
    state = str(tmp_path / "state")
    _run_in_chunks(drop, lambda: start_payout_totals(
        spark, small_dir, source, state, str(tmp_path / "ck"), max_files_per_trigger=1
    ))
    rows = Deliveries(ReportTables(spark, small_dir), ["google_earnings"]).current_rows("google_earnings")
    expected = rows.groupBy(F.col("package_name").alias("app_id"), "merchant_currency").agg(
        F.count(F.lit(1)).alias("lines"), sum_money(parse_amount("merchant_amount")).alias("payout")
    )
    assert rows_of(payout_totals(state, spark)) == rows_of(expected)


def test_delivery_watch_matches_batch(spark, small_dir, arrivals, tmp_path):
    source, drop = arrivals
    result = str(tmp_path / "watch")
    _run_in_chunks(drop, lambda: start_delivery_watch(spark, source, result, str(tmp_path / "ck")))
    got = {(r.feed, r.report_month): r for r in read_watch(spark, result).collect()}
    files = ReportTables(spark, small_dir).report_files()
    expected = files.groupBy("feed", "report_month").agg(
        F.min("delivered_at").alias("first"), F.max("delivered_at").alias("last"),
        F.count_distinct("delivery_id").alias("n"),
    ).collect()
    assert len(got) == len(expected)
    for e in expected:
        g = got[(e.feed, e.report_month)]
        assert (g.first_delivered_at, g.last_delivered_at, g.deliveries) == (e.first, e.last, e.n)
        year, month = int(e.report_month[:4]), int(e.report_month.replace("-", "")[4:6])
        end = (year + month // 12, month % 12 + 1)
        hours = (e.first - datetime.datetime(end[0], end[1], 1)).total_seconds() / 3600
        assert abs(g.hours_late - hours) < 1e-6
        assert g.late == (hours > 96)


@pytest.mark.parametrize("in_parts", [False, True])
def test_arrivals_listed_in_a_file_or_in_a_folder_of_parts(spark, tmp_path, in_parts):
    days = {1: datetime.datetime(2025, 5, 2), 2: datetime.datetime(2025, 5, 20)}
    files = spark.createDataFrame(
        [(i, i, "google_installs", "202504", f"f{i}.csv", "", day) for i, day in days.items()], REPORT_FILES_SCHEMA
    )
    files.repartition(2, "file_id").write.parquet(str(tmp_path / "parts"))
    target = tmp_path / "tables" / "report_files.parquet"
    target.parent.mkdir()
    if in_parts:
        shutil.copytree(tmp_path / "parts", target)
    else:
        files.coalesce(1).write.parquet(str(tmp_path / "whole"))
        shutil.copy(next((tmp_path / "whole").glob("part-*.parquet")), target)
    (row,) = late_delivery_watch(spark, str(target.parent)).collect()
    assert (row.first_delivered_at, row.last_delivered_at, row.deliveries) == (days[1], days[2], 2)


def test_late_bad_file_withdraws_its_delivery(spark, tmp_path):
    from builders import INSTALLS_HEADER, at, write_tables

    feed = "google_installs"

    def f(file_id, delivery_id, month, header, when):
        return (file_id, delivery_id, feed, month, f"f{file_id}.csv", header, when)

    files = [
        f(1, 10, "202504", INSTALLS_HEADER, at("2025-05-02")),
        f(2, 20, "202504", INSTALLS_HEADER, at("2025-05-20")),
        f(3, 20, "202504", "Report Date,Package Name", at("2025-05-21")),
    ]
    rows = {feed: [(1, "2025-04-01", "com.a", "US", "5"), (2, "2025-04-01", "com.a", "US", "7"),
                   (3, "2025-04-02", "com.a", None, None)]}
    tables_dir = write_tables(spark, str(tmp_path / "tables"), files, rows)
    report_files = ReportTables(spark, tables_dir).report_files()
    source = tmp_path / "source"
    source.mkdir()
    lake_root, checkpoint = str(tmp_path / "lake"), str(tmp_path / "ck")
    for step, ids in enumerate(([1, 2], [3])):
        single = tmp_path / f"single-{step}"
        report_files.where(F.col("file_id").isin(ids)).coalesce(1).write.parquet(str(single))
        shutil.copy(next(single.glob("part-*.parquet")), source / f"arrival-{step}.parquet")
        start_ingestion(spark, tables_dir, str(source), lake_root, checkpoint).awaitTermination()
        installs = {r.installs for r in SilverLake(spark, lake_root).read(feed).collect()}
        # After the first arrival the restatement (7) is held; once its bad second file
        # arrives, the month falls back to the first delivery (5).
        assert installs == ({7} if step == 0 else {5})
    outcomes = {r.delivery_id: (r.status, r.current) for r in SilverLake(spark, lake_root).outcomes().collect()}
    assert outcomes == {10: ("loaded", True), 20: ("missing_columns", False)}
