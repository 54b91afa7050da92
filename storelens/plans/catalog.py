"""Expose stored silver datasets as catalog tables so they can be queried with SQL.

Each feed's silver folder becomes an external Parquet table of the given
database, declared with the feed's silver schema plus its partition columns
(store, the ``delivery_month`` bookkeeping level and the date or month level).
Partitions already on storage are registered with ``recoverPartitions``;
without it a freshly declared partitioned table reads as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storelens.operators.feeds import FEEDS
from storelens.plans.lake import SilverLake, stored_schema
from storelens.plans.report_queries import REPORT_CTES_SQL


def register_silver_tables(spark: SparkSession, lake: SilverLake, database: str) -> list[str]:
    """Declare one table per feed over ``lake``'s silver folders; returns the table names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    names = []
    for feed_name, feed in FEEDS.items():
        schema: StructType = stored_schema(feed)
        partitions = ["source_system", "delivery_month"] + [c for c in feed.partition_columns if c != "source_system"]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        table = f"{database}.silver_{feed_name}"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet "
            f"PARTITIONED BY ({', '.join(partitions)}) LOCATION '{lake.feed_path(feed)}'"
        )
        try:
            spark.catalog.recoverPartitions(table)
        except Exception as err:
            # A feed with nothing stored yet has no folder: its table is empty.
            if "does not exist" not in str(err) and "PATH_NOT_FOUND" not in str(err):
                raise
        names.append(table)
    return names


def catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every feed into a fresh lake, register its silver as SQL tables, and count each table through SQL.

    Table names are reported without their database, which is new for each call.
    """
    import uuid

    from storelens.plans.pipelines import load_feeds
    from storelens.session import fresh_work_dir
    from storelens.sources.tables import ReportTables

    lake = SilverLake(spark, fresh_work_dir(spark, "catalog"))
    load_feeds(ReportTables(spark, tables_dir), lake, FEEDS)
    database = f"storelens_silver_{uuid.uuid4().hex[:12]}"
    names = register_silver_tables(spark, lake, database)
    counts = " UNION ALL ".join(
        f"SELECT '{n.split('.')[-1]}' AS table_name, count(*) AS rows FROM {n}" for n in names
    )
    return spark.sql(counts)


# Check SQL (DuckDB dialect): one table per feed holding its current silver rows.
CATALOG_TABLES_SQL = REPORT_CTES_SQL + " UNION ALL ".join(
    f"SELECT 'silver_{feed}' AS table_name, count(*) AS rows FROM silver_{feed}" for feed in FEEDS
)
