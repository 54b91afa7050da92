"""Delivery outcomes, month-safe silver replacement, reruns and the CSV path on hand-built histories."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest
from builders import INSTALLS_HEADER, at, installs_history, write_tables
from pyspark.sql import functions as F

from storelens.operators.deliveries import Deliveries
from storelens.plans.lake import SilverLake
from storelens.plans.pipelines import load_csv_month, load_feeds, load_in_waves
from storelens.sources.csv_reports import EmptyDelivery, MissingColumns, read_csv_text
from storelens.sources.tables import ReportTables

FEED = "google_installs"


@pytest.fixture()
def history(spark, tmp_path):
    return ReportTables(spark, installs_history(spark, str(tmp_path / "tables")))


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def test_outcomes(history):
    got = {r.delivery_id: (r.status, r.rows, r.current, r.files)
           for r in Deliveries(history, [FEED]).outcomes().collect()}
    assert got == {
        10: ("loaded", 4, True, 1),
        20: ("loaded", 2, False, 1),
        30: ("loaded", 2, True, 1),
        40: ("missing_columns", 0, False, 1),
        50: ("empty", 0, False, 1),
        60: ("loaded", 2, True, 2),
        70: ("loaded", 1, True, 1),
        80: ("missing_columns", 0, False, 1),
    }


def test_waves_replace_months_in_place(spark, history, tmp_path):
    lake = SilverLake(spark, str(tmp_path / "lake"))
    expected = Deliveries(history, [FEED]).silver(FEED)

    first_wave = history.report_files().where(F.col("delivery_id").isin(10, 20, 40, 60, 70))
    load_feeds(history, lake, [FEED], known_files=first_wave)
    after_first = lake.read(FEED)
    # The late April row of May's first delivery is stored, April's own rows survive.
    assert after_first.where(F.col("transaction_date") == datetime.date(2025, 4, 30)).count() == 1
    assert after_first.where(F.col("transaction_date") == datetime.date(2025, 4, 1)).count() == 2

    load_in_waves(history, lake, [FEED])
    final = lake.read(FEED)
    assert rows_of(final) == rows_of(expected)
    # The restatement dropped the late row; April itself is intact; the NULL date is kept.
    assert final.where(F.col("transaction_date") == datetime.date(2025, 4, 30)).count() == 0
    assert final.where(F.col("transaction_date") == datetime.date(2025, 4, 1)).count() == 2
    assert final.where(F.col("transaction_date").isNull()).count() == 1


def test_rerun_changes_nothing(spark, history, tmp_path):
    lake = SilverLake(spark, str(tmp_path / "lake"))
    first = load_feeds(history, lake, [FEED])
    stored = rows_of(lake.read(FEED))
    second = load_feeds(history, lake, [FEED])
    assert rows_of(lake.read(FEED)) == stored
    assert rows_of(first) == rows_of(second)
    assert {r.delivery_id for r in second.where("current").collect()} == {10, 30, 60, 70}


def test_read_month_range_uses_partitions(spark, history, tmp_path):
    lake = SilverLake(spark, str(tmp_path / "lake"))
    load_feeds(history, lake, [FEED])
    april = lake.read(FEED, months=("202504", "202504"))
    assert {r.transaction_date for r in april.collect()} == {datetime.date(2025, 4, 1)}
    plan = april._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert "delivery_month" not in april.columns


CSV_HEADER = "Report Date,Package Name,Country,Installs"


def _write_csv(root, month, name, text, encoding="utf-8"):
    folder = root / "raw" / "app_performance" / "google" / "installs" / f"report_month={month}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(text.encode(encoding))


def test_csv_month_load_and_checks(spark, tmp_path):
    raw, lake_root = tmp_path / "rawlake", str(tmp_path / "lake")
    _write_csv(raw, "202604", "a.csv", "\ufeff" + CSV_HEADER + ",Notes\r\n2026-04-01,com.a,NA,12.7,x\r\n"
               '2026-04-02,"com.a,b",US,abc,y\r\n2026-03-31,com.a,US,5,z\r\n')
    assert load_csv_month(spark, str(raw), lake_root, FEED, "202604") == 3
    stored = {(r.transaction_date, r.app_id, r.country_code, r.installs) for r in SilverLake(spark, lake_root).read(FEED).collect()}
    assert stored == {
        (datetime.date(2026, 4, 1), "com.a", "NA", 12),
        (datetime.date(2026, 4, 2), "com.a,b", "US", None),
        (datetime.date(2026, 3, 31), "com.a", "US", 5),
    }

    _write_csv(raw, "202605", "a.csv", "Report Date,package name,Country\n2026-05-01,com.a,US\n")
    with pytest.raises(MissingColumns) as err:
        load_csv_month(spark, str(raw), lake_root, FEED, "202605")
    assert err.value.missing == ["Package Name", "Installs"]

    _write_csv(raw, "202604", "a.csv", CSV_HEADER + "\n")
    with pytest.raises(EmptyDelivery):
        load_csv_month(spark, str(raw), lake_root, FEED, "202604")
    # The failed reload left April as it was.
    assert SilverLake(spark, lake_root).read(FEED).count() == 3


def test_csv_files_with_different_column_orders_fail(spark, tmp_path):
    raw = tmp_path / "rawlake"
    _write_csv(raw, "202604", "a.csv", CSV_HEADER + "\n2026-04-01,com.a,US,1\n")
    _write_csv(raw, "202604", "b.csv", "Installs,Package Name,Country,Report Date\n2,com.b,GB,2026-04-02\n")
    with pytest.raises(Exception):
        load_csv_month(spark, str(raw), str(tmp_path / "lake"), FEED, "202604")


def test_silver_tables_are_queryable_with_sql(spark, history, tmp_path):
    from storelens.plans.catalog import register_silver_tables

    lake = SilverLake(spark, str(tmp_path / "lake"))
    load_feeds(history, lake, [FEED])
    tables = register_silver_tables(spark, lake, "silver_test_db")
    assert "silver_test_db.silver_google_installs" in tables
    got = spark.sql(
        "SELECT year, month, count(*) AS n FROM silver_test_db.silver_google_installs GROUP BY year, month"
    ).collect()
    assert sum(r.n for r in got) == lake.read(FEED).count()


def test_table_load_after_csv_load_keeps_csv_months(spark, history, tmp_path):
    raw, lake_root = tmp_path / "rawlake", str(tmp_path / "lake")
    _write_csv(raw, "202412", "a.csv", CSV_HEADER + "\n2024-12-01,com.z,US,9\n")
    load_csv_month(spark, str(raw), lake_root, FEED, "202412")
    load_feeds(history, SilverLake(spark, lake_root), [FEED])
    stored = SilverLake(spark, lake_root).read(FEED)
    assert stored.where(F.col("app_id") == "com.z").count() == 1
    assert stored.count() == 1 + Deliveries(history, [FEED]).silver(FEED).count()


def test_domain_csv_run_tries_every_feed_and_reports_failures(spark, tmp_path):
    from storelens.plans.pipelines import LoadFailed, run_domain_csv

    raw, lake_root = tmp_path / "rawlake", tmp_path / "lake"

    def write(store, month, text):
        folder = raw / "raw" / "subscriptions" / store / "subscriptions" / f"report_month={month}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / "part.csv").write_text(text)

    write("google", "202604", "Report Month,Package Name,Subscription SKU,Country,Active Subscribers,New Subscribers\n"
          "202604,com.a,plus_monthly,US,10,2\n")
    write("apple", "202604", "Report Month,App Name,Subscription SKU,Country Code,Active Subscribers,New Subscribers,"
          "Developer Proceeds\n2026-04,App A,plus_monthly,US,7,1,9.99\n")
    months = {"google_subscriptions": "202604", "apple_subscriptions": "202604"}
    with pytest.raises(LoadFailed) as err:
        run_domain_csv(spark, str(raw), str(lake_root), "subscriptions", months)
    assert "google_subscriptions" in str(err.value) and "Revenue" in str(err.value)
    assert SilverLake(spark, str(lake_root)).read("apple_subscriptions").count() == 1

    report = {r.feed: r for r in run_domain_csv(spark, str(raw), str(tmp_path / "lake2"), "subscriptions", months,
                                                raise_on_failure=False).collect()}
    assert report["google_subscriptions"].status == "MissingColumns"
    assert (report["apple_subscriptions"].status, report["apple_subscriptions"].rows_written) == ("loaded", 1)


def test_completeness_names_missing_and_failed_months(spark, tmp_path):
    from builders import INSTALLS_HEADER, at, write_tables

    from storelens.operators.checks import delivery_completeness

    def f(file_id, delivery_id, month, header):
        return (file_id, delivery_id, FEED, month, f"f{file_id}.csv", header, at(f"{month[:4]}-{month[4:]}-28"))

    files = [f(1, 1, "202501", INSTALLS_HEADER), f(2, 2, "202503", "Report Date,Country"), f(3, 3, "202504", INSTALLS_HEADER)]
    rows = {FEED: [(1, "2025-01-01", "com.a", "US", "1"), (2, "2025-03-01", "com.a", "US", "1"),
                   (3, "2025-04-01", "com.a", "US", "1")]}
    tables = ReportTables(spark, write_tables(spark, str(tmp_path / "t"), files, rows))
    got = {(r.report_month, r.status, r.deliveries) for r in delivery_completeness(Deliveries(tables, [FEED])).collect()}
    assert got == {("202502", "missing", 0), ("202503", "failed", 1)}


def test_rebalanced_write_stores_the_same_rows(spark, history, tmp_path):
    lake = SilverLake(spark, str(tmp_path / "lake"))
    d = Deliveries(history, [FEED])
    lake.write_delivery_months(FEED, d.current_rows(FEED), [], first_load=True, rebalance=True)
    assert rows_of(lake.read(FEED)) == rows_of(d.silver(FEED))


def test_a_run_knowing_only_a_failing_delivery_leaves_the_month(spark, history, tmp_path):
    lake = SilverLake(spark, str(tmp_path / "lake"))
    load_feeds(history, lake, [FEED])
    before = rows_of(lake.read(FEED))
    only_failure = history.report_files().where(F.col("delivery_id") == 80)
    outcomes = {r.delivery_id: (r.status, r.current) for r in load_feeds(history, lake, [FEED], known_files=only_failure).collect()}
    assert rows_of(lake.read(FEED)) == before
    assert outcomes[70] == ("loaded", True) and outcomes[80] == ("missing_columns", False)


def test_quotes_and_commas_in_a_title_keep_columns_in_place(spark, tmp_path):
    (tmp_path / "report.csv").write_text('Product Title,Amount\n"Pack ""Gold"", big",4.99\nPlain,"1,204"\n')
    rows = {tuple(r) for r in read_csv_text(spark, str(tmp_path)).collect()}
    assert rows == {('Pack "Gold", big', "4.99"), ("Plain", "1,204")}


def test_a_new_month_is_loaded_without_reading_older_files(spark, tmp_path):
    def deliver(root: str, months: range, rows_of: range) -> ReportTables:
        files = [(m, m, FEED, f"20250{m}", f"f{m}.csv", INSTALLS_HEADER, at(f"2025-0{m + 1}-02")) for m in months]
        rows = [(m, f"2025-0{m}-01", "com.a", "US", str(m)) for m in rows_of]
        return ReportTables(spark, write_tables(spark, str(tmp_path / root), files, {FEED: rows}))

    lake = SilverLake(spark, str(tmp_path / "lake"))
    load_feeds(deliver("before", range(1, 4), range(1, 4)), lake, [FEED])
    # Rows of the first three months are gone from the raw table: a load that counted them again would find none.
    outcomes = load_feeds(deliver("after", range(1, 6), range(4, 6)), lake, [FEED])
    assert {(r.report_month, r.status, r.rows, r.current) for r in outcomes.collect()} == {
        (f"20250{m}", "loaded", 1, True) for m in range(1, 6)}
    assert sorted(r.installs for r in lake.read(FEED).collect()) == [1, 2, 3, 4, 5]
    # The second run logged its two new deliveries only.
    assert lake.read_log().count() == 5
