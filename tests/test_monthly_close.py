"""A monthly close leaves the gold tables of a full build, and writes only months that changed."""

from __future__ import annotations

import os
from urllib.parse import urlparse

import pytest

from storelens.operators.feeds import FEEDS
from storelens.plans.monthly_close import FACTS, open_before, refresh_gold
from storelens.plans.pipelines import GOLD_TABLES, build_gold, load_feeds
from storelens.sources.tables import ReportTables


def files_of(folder: str) -> dict[str, set[str]]:
    """Data files by partition folder."""
    found: dict[str, set[str]] = {}
    for top, _, names in os.walk(urlparse(folder).path):
        if data := {n for n in names if n.endswith(".parquet")}:
            found[os.path.relpath(top, urlparse(folder).path)] = data
    return found


def rows_of(table) -> list[tuple]:
    """Sorted rows as text; means of doubles to nine digits."""
    return sorted(tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in row) for row in table.select(*sorted(table.columns)).collect())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_close_equals_a_full_build_and_writes_only_changed_months(spark, folder, request):
    tables = ReportTables(spark, request.getfixturevalue(folder))
    lake, store = open_before(tables, "202604", "2026-03")
    before = files_of(store.root)
    load_feeds(tables, lake, FEEDS)
    report = {(r.fact_table, r.year, r.month): r for r in refresh_gold(lake, store).collect()}
    after = files_of(store.root)

    full = f"{store.database}_full"
    build_gold(spark, lake, f"{store.root}-full", full)
    for name in GOLD_TABLES:
        assert rows_of(store.table(name)) == rows_of(spark.table(f"{full}.{name}")), name
    for name in FACTS:
        counts = {(r.year, r.month): r["count"] for r in store.table(name).groupBy("year", "month").count().collect()}
        assert counts == {(y, m): r.rows_after for (f, y, m), r in report.items() if f == name and r.rows_after}
    for (name, year, month), row in report.items():
        part = "/".join([name, *(f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in (("year", year), ("month", month)))])
        assert (before.get(part) == after.get(part)) == (row.changed_rows == 0), part
    assert any(r.changed_rows == 0 for r in report.values()) and report["fact_revenue", 2026, 4].changed_rows

    again = refresh_gold(lake, store).collect()
    assert files_of(store.root) == after
    assert all(r.changed_rows == 0 and r.rows_before == r.rows_after for r in again)
