"""The market report matches its check SQL, and reads only the months of its two quarters."""

from __future__ import annotations

import re
from urllib.parse import unquote, urlparse

import pytest
from rowcompare import compare

from storelens.operators.markets import market_quarters
from storelens.plans import pipelines


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quarters_of_markets(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    database, _ = pipelines._load_and_build_gold(spark, tables_dir)
    tables = {name: spark.table(f"{database}.{name}") for name in pipelines.GOLD_TABLES}
    other = [f for name in ("fact_revenue", "fact_app_performance") for f in tables[name].inputFiles() if not re.search(r"/year=202[56]/month=[123]/", f)]
    assert other
    for file in other:
        # Reading this file from now on is an error.
        with open(unquote(urlparse(file).path), "w") as f:
            f.write("no Parquet")
    ok, message = compare(market_quarters(tables, 2026, 1), tables_dir, pipelines.MARKET_QUARTER_REPORT_SQL)
    assert ok, message
