"""Orders and charges are paired as a person would pair single lines, and spans of months count each order once."""

from __future__ import annotations

import datetime
import random
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from storelens.operators.feeds import FEEDS
from storelens.operators.order_matching import match_orders_to_payouts
from storelens.operators.order_sketches import distinct_orders_by_span, monthly_order_sketches, read_sketches, store_sketches
from storelens.plans import order_queries
from storelens.plans.report_queries import REPORT_CTES_SQL
from storelens.session import fresh_work_dir
from storelens.sources.tables import raw_table_schema


def day_of(text: str | None) -> datetime.date | None:
    try:
        return datetime.date.fromisoformat(text or "")
    except ValueError:
        return None


def amount_of(text: str | None) -> Decimal | None:
    try:
        return round(Decimal(text), 4)
    except (TypeError, ArithmeticError):
        return None


def paired_by_line(orders: list[tuple], charges: list[tuple]) -> Counter:
    """Take the days apart in turn, and give each order the first charge left that fits. Lines: what must agree, then the day."""
    found, left = Counter(), list(charges)
    for apart in (0, -1, 1, -2, 2, -3, 3):
        unpaired = []
        for *alike, day in orders:
            wanted = (*alike, day + datetime.timedelta(apart)) if day and alike[-1] is not None else None
            if wanted in left:
                left.remove(wanted)
                found[(*alike, day, wanted[-1], "paired")] += 1
            else:
                unpaired.append((*alike, day))
        orders = unpaired
    found.update((*line, None, "order_only") for line in orders)
    found.update((*alike, None, day, "charge_only") for *alike, day in left)
    return found


def counted(df) -> dict[tuple, int]:
    rows = [tuple(r) for r in df.collect()]
    assert len({r[:-1] for r in rows}) == len(rows)
    return {r[:-1]: r[-1] for r in rows}


def test_pairs_equal_pairing_line_by_line(spark):
    pick = random.Random(5)
    days = [f"2025-03-{d:02d}" for d in range(1, 13)] + ["2025-02-30", None]

    def line() -> tuple:
        return pick.choice(["com.a", None]), pick.choice(["Gem", None]), "US", "EUR", pick.choice(["1.00", "1", "2.5", "n/a", None]), pick.choice(days)

    sold, paid = [line() for _ in range(400)], [line() for _ in range(350)]
    sales = spark.createDataFrame([(1, "GPA.1", day and f"{day} 10:00:00 UTC", a, p, "inapp", c, u, n, n) for a, p, c, u, n, day in sold], raw_table_schema(FEEDS["google_estimated_sales"]))
    earnings = [(1, day, a, p, "Charge", c, u, n, u, n) for a, p, c, u, n, day in paid] + [(1, "2025-03-01", "com.a", "Gem", "Google fee", "US", "EUR", "1", "EUR", "1")]
    found = counted(match_orders_to_payouts(sales, spark.createDataFrame(earnings, raw_table_schema(FEEDS["google_earnings"]))))
    assert found == paired_by_line(*[[(a, p, c, u, amount_of(n), day_of(d)) for a, p, c, u, n, d in lines] for lines in (sold, paid)])


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("report_files", "id_aliases", *(f.table for f in FEEDS.values())):
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return connection


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_all_lines_are_counted_once(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    columns = "app_id, product_id, country_code, currency_code, CAST(round(gross_amount, 4) AS DECIMAL(38,4)), transaction_date"
    connection = connect(tables_dir)
    orders = connection.execute(REPORT_CTES_SQL + f"SELECT {columns} FROM silver_google_estimated_sales").fetchall()
    charges = REPORT_CTES_SQL.replace("FROM raw_google_earnings r JOIN", "FROM (FROM raw_google_earnings WHERE transaction_type = 'Charge') r JOIN")
    assert counted(order_queries.match_orders_to_payouts(spark, tables_dir)) == paired_by_line(orders, connection.execute(f"{charges} SELECT {columns} FROM silver_google_earnings").fetchall())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_spans_are_within_the_error(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    true = {(a, f, l): n for a, f, l, n in connect(tables_dir).execute(REPORT_CTES_SQL + """, orders AS (
        SELECT DISTINCT package_name AS app, regexp_replace(order_number, '[.][.][0-9]+$', '') AS o, strftime(TRY_CAST(order_charged_date[:10] AS DATE), '%Y%m') AS m
        FROM current_raw_google_estimated_sales WHERE order_number IS NOT NULL AND regexp_full_match(order_charged_date[:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
        months AS (SELECT DISTINCT app, m FROM orders WHERE m IS NOT NULL)
        SELECT a.app, a.m, b.m, count(DISTINCT o) FROM months a JOIN months b ON a.app IS NOT DISTINCT FROM b.app AND a.m <= b.m
        JOIN orders ON orders.app IS NOT DISTINCT FROM a.app AND orders.m BETWEEN a.m AND b.m GROUP BY ALL""").fetchall()}
    rows = order_queries.distinct_orders_any_span(spark, tables_dir).collect()
    found = {tuple(r)[:3]: r.approx_orders for r in rows}
    assert len(rows) == len(found) and found.keys() == true.keys()
    assert all(abs(found[k] - n) <= (0.05 * n if n >= 100 else 5) for k, n in true.items())


def test_new_months_join_stored_summaries(spark):
    def sales(month: str, numbers) -> object:
        lines = [(1, number, f"{month}-02 10:00:00 UTC", "com.a", "Gem", "inapp", "US", "EUR", "1", "1") for number in numbers]
        return monthly_order_sketches(spark.createDataFrame(lines, raw_table_schema(FEEDS["google_estimated_sales"])))

    path = fresh_work_dir(spark, "sketches")
    store_sketches(sales("2025-01", [f"GPA.{i}" for i in range(3000)]), path)
    store_sketches(sales("2025-02", ["GPA.1"]), path)
    # February is delivered again: 2,000 renewals and 1,000 new orders.
    store_sketches(sales("2025-02", [f"GPA.{i}..7" for i in range(1000, 4000)]), path)
    found = {(r.first_month, r.last_month): r.approx_orders for r in distinct_orders_by_span(read_sketches(spark, path)).collect()}
    assert found == {("202501", "202501"): pytest.approx(3000, rel=0.05), ("202501", "202502"): pytest.approx(4000, rel=0.05), ("202502", "202502"): pytest.approx(3000, rel=0.05)}
