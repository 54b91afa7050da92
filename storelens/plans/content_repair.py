"""Find delivery months whose stored silver isn't what was delivered, and load only these anew.

Row counts miss much: a job that writes one column's values into other rows, or
a file restored from the wrong backup, can leave every count as it was. Here
each delivery month's stored rows are compared with what its current delivery
gives today. Sound months are read once and never written.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.content import group_checksums, row_differences
from storelens.operators.deliveries import Deliveries
from storelens.operators.feeds import FEEDS, normalize
from storelens.plans.lake import SilverLake
from storelens.plans.pipelines import run_concurrently
from storelens.sources.tables import ReportTables

REPAIR_SCHEMA = "feed string, report_month string, stored_rows bigint, wrong_rows bigint, missing_rows bigint, repaired boolean"


def repair_silver(tables: ReportTables, lake: SilverLake, feeds: tuple[str, ...] = tuple(FEEDS)) -> DataFrame:
    """Compare silver with the current deliveries and reload what differs; one row per feed and delivery month.

    ``wrong_rows`` are stored rows that the delivery doesn't have (as often),
    ``missing_rows`` its rows that silver lacked. ``repaired`` tells whether the
    month was written anew. Months without a current delivery are left alone.
    """
    deliveries = Deliveries(tables, feeds)
    current = deliveries.materialize().where("current").select("feed", "report_month", "delivery_id", "first_file", "last_file").collect()  # a row for each feed and month
    deliveries.current_files()

    def repair(feed: str) -> list[tuple]:
        held = {r.report_month: r for r in current if r.feed == feed}
        stored = lake.read_with_delivery_month(feed).where(F.col("delivery_month").isin(list(held)))
        expected = deliveries.silver(feed, keep=("delivery_month",))
        sums = {r.delivery_month: r for r in group_checksums(expected, stored, "delivery_month").collect()}
        suspects = [m for m, r in sums.items() if not r.same]
        differences = {}

        def delivered(months: list[str]) -> DataFrame:
            """Raw rows of the months' deliveries; the ranges of their file ids keep the row groups of other months unread."""
            in_files = reduce(or_, [F.col("file_id").between(held[m].first_file, held[m].last_file) for m in months])
            return deliveries.current_rows(feed).where(in_files & F.col("delivery_month").isin(months))

        if suspects:
            compared = row_differences(normalize(feed, delivered(suspects), keep=("delivery_month",)), stored.where(F.col("delivery_month").isin(suspects)), "delivery_month")
            differences = {r.delivery_month: (r.wrong_rows, r.missing_rows) for r in compared.collect() if r.wrong_rows or r.missing_rows}
            for month in sorted(differences):
                lake.write_delivery_months(feed, delivered([month]), [month], first_load=False)
        return [(feed, m, sums[m].stored_rows, *differences.get(m, (0, 0)), m in differences) for m in held]

    found = [row for rows in run_concurrently(repair, [f for f in feeds if any(r.feed == f for r in current)]) for row in rows]
    return tables.spark.createDataFrame(found, REPAIR_SCHEMA)
