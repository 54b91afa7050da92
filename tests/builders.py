"""Write small report tables (report_files plus feed tables) for tests."""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from storelens.operators.feeds import FEEDS
from storelens.sources.tables import ID_ALIASES_SCHEMA, REPORT_FILES_SCHEMA, raw_table_schema


def at(day: str, hour: int = 0) -> datetime.datetime:
    return datetime.datetime.fromisoformat(day) + datetime.timedelta(hours=hour)


def write_tables(spark: SparkSession, root: str, report_files: list[tuple], feeds: dict[str, list[tuple]],
                 aliases: list[tuple] | None = None) -> str:
    spark.createDataFrame(report_files, REPORT_FILES_SCHEMA).write.parquet(f"{root}/report_files.parquet")
    for name, feed in FEEDS.items():
        rows = feeds.get(name, [])
        spark.createDataFrame(rows, raw_table_schema(feed)).write.parquet(f"{root}/{feed.table}.parquet")
    spark.createDataFrame(aliases or [], ID_ALIASES_SCHEMA).write.parquet(f"{root}/id_aliases.parquet")
    return root


INSTALLS_HEADER = "Report Date,Package Name,Country,Installs"


def installs_history(spark: SparkSession, root: str) -> str:
    """A google_installs history with late rows, a restatement, failures and repeated lines."""
    def f(file_id, delivery_id, month, header, when):
        return (file_id, delivery_id, "google_installs", month, f"raw/app_performance/google/installs/report_month={month}/f{file_id}.csv", header, when)

    report_files = [
        f(1, 10, "202504", INSTALLS_HEADER, at("2025-05-02")),
        f(2, 20, "202505", INSTALLS_HEADER, at("2025-06-02")),
        f(3, 30, "202505", INSTALLS_HEADER, at("2025-06-20")),
        f(4, 40, "202506", "Report Date,Package Name,Country", at("2025-07-02")),
        f(5, 50, "202506", INSTALLS_HEADER, at("2025-07-03")),
        f(6, 60, "202507", "\ufeff" + INSTALLS_HEADER + ",Notes", at("2025-08-02")),
        f(7, 60, "202507", "Installs,Country,Package Name,Report Date", at("2025-08-02", 1)),
        f(8, 70, "202508", INSTALLS_HEADER, at("2025-09-02")),
        f(9, 80, "202508", "Report Date,Package name,Country,Installs", at("2025-09-20")),
    ]
    rows = [
        (1, "2025-04-01", "com.a", "US", "10"),
        (1, "2025-04-01", "com.a", "US", "10"),
        (1, "2025-03-31", "com.a", "GB", "5"),
        (1, "2025-02-30", "com.b", "us", "1,204"),
        (2, "2025-05-01", "com.a", "US", "7"),
        (2, "2025-04-30", "com.a", "US", "3"),
        (3, "2025-05-01", "com.a", "US", "8"),
        (3, "2025-05-02", None, None, "abc"),
        (4, "2025-06-01", "com.a", "US", None),
        (6, "2025-07-01", "com.a", " US ", "12.7"),
        (7, "2025-07-02", "com.b", "NA", "-3"),
        (8, "2025-08-01", "com.a", "US", "4"),
        (9, "2025-08-01", "com.a", "US", "999"),
    ]
    return write_tables(spark, root, report_files, {"google_installs": rows})
