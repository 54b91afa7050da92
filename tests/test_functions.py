"""Value parsers, header parsing and surrogate keys on hand-built odd values."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storelens.functions import (
    column_name,
    header_names,
    missing_headers,
    month_start,
    parse_amount,
    parse_count,
    parse_report_date,
    sum_money,
    surrogate_key,
    timestamp_prefix_date,
)
from storelens.functions.headers import string_array


def _map(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return dict(df.select("t", fn(F.col("t")).alias("v")).collect())


def test_parse_count(spark):
    got = _map(spark, ["12", " 42 ", "12.7", "-3.9", "7.", "+5", "abc", "1e3", "3000000000", "1,204", ".5", "+", "", "-0.5", "12\n", None], parse_count)
    assert got == {
        "12": 12, " 42 ": 42, "12.7": 12, "-3.9": -3, "7.": 7, "+5": 5, "abc": None, "1e3": None,
        "3000000000": None, "1,204": None, ".5": None, "+": None, "": None, "-0.5": 0, "12\n": None, None: None,
    }


def test_parse_amount(spark):
    got = _map(spark, ["4.99", "-0.75", "1e3", ".5", " 2.5 ", "$4.99", "€3.49", "1,234.50", "N/A", "2.1%", "0,021", "", "5.", "1E-2"], parse_amount)
    assert got == {
        "4.99": 4.99, "-0.75": -0.75, "1e3": 1000.0, ".5": 0.5, " 2.5 ": 2.5, "$4.99": None, "€3.49": None,
        "1,234.50": None, "N/A": None, "2.1%": None, "0,021": None, "": None, "5.": 5.0, "1E-2": 0.01,
    }


def test_parse_report_date(spark):
    got = _map(spark, ["2025-02-28", "2025-02-30", "2025-2-3", "02/03/2025", " 2025-01-01", "2025-01-01 10:00", "2024-02-29"], parse_report_date)
    assert got == {
        "2025-02-28": datetime.date(2025, 2, 28), "2025-02-30": None, "2025-2-3": None, "02/03/2025": None,
        " 2025-01-01": None, "2025-01-01 10:00": None, "2024-02-29": datetime.date(2024, 2, 29),
    }


def test_timestamp_prefix_date_ignores_time_and_zone(spark):
    got = _map(spark, ["2025-03-04 23:59:59 UTC", "2025-03-04 01:00:00 PST", "2025/03/04 10:00", "2025-3-4 0:00", "2025-02-30 00:00", "2025"], timestamp_prefix_date)
    assert got == {
        "2025-03-04 23:59:59 UTC": datetime.date(2025, 3, 4), "2025-03-04 01:00:00 PST": datetime.date(2025, 3, 4),
        "2025/03/04 10:00": None, "2025-3-4 0:00": None, "2025-02-30 00:00": None, "2025": None,
    }


def test_month_start_accepts_both_month_formats(spark):
    got = _map(spark, ["202604", "2026-04", "2026-4", "202613", "abc", "2026-04-01"], month_start)
    assert got == {
        "202604": datetime.date(2026, 4, 1), "2026-04": datetime.date(2026, 4, 1), "2026-4": None,
        "202613": None, "abc": None, "2026-04-01": None,
    }


def test_column_name_rule():
    assert column_name("Amount (Buyer Currency)") == "amount_buyer_currency"
    assert column_name("Order Number") == "order_number"
    assert column_name("ANR Rate") == "anr_rate"
    assert column_name("\ufeffReport Date") == "report_date"


def test_header_parsing_and_missing(spark):
    required = ["Report Date", "Package Name", "Country", "Installs"]
    lines = [
        "Report Date,Package Name,Country,Installs",
        "\ufeffReport Date,Package Name,Country,Installs,Notes",
        'Installs,"Package Name",Country,Report Date',
        "Report Date,package name,Country",
        '"Report Date,Package Name",Country,Installs',
        "",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "h string")
    names = header_names("h")
    rows = df.select("h", missing_headers(names, string_array(required)).alias("m")).collect()
    got = {r.h: r.m for r in rows}
    assert got[lines[0]] == []
    assert got[lines[1]] == []
    assert got[lines[2]] == []
    assert got[lines[3]] == ["Package Name", "Installs"]
    assert got[lines[4]] == ["Report Date", "Package Name"]
    assert got[lines[5]] == required


def test_surrogate_key_is_stable_and_null_aware(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None), ("a", "b")], "x string, y string")
    keys = [r.k for r in df.select(surrogate_key("x", "y").alias("k")).collect()]
    assert keys[0] == keys[2]
    assert len({keys[0], keys[1], keys[3]}) == 3
    assert all(k is not None and k >= 0 for k in keys)


def test_finance_rows_can_be_filed_under_another_app(spark):
    from storelens.operators.feeds import normalize

    raw = spark.createDataFrame(
        [(1, "2026-03-01", "2026-03-31", "coins_100", "US", "USD", "40", "9.99", "279.60")],
        "file_id bigint, start_date string, end_date string, sku string, country_code string, currency string, "
        "units string, customer_price string, developer_proceeds string",
    )
    default = normalize("apple_finance", raw, report_month="2026-03").first()
    assert (default.app_id, default.app_name, default.report_month, default.units) == ("example_app", "Example App", "2026-03", 40)
    other = normalize("apple_finance", raw, report_month="2026-03", finance_app=("com.x", "X")).first()
    assert (other.app_id, other.app_name, other.gross_amount, other.net_amount) == ("com.x", "X", 9.99, 279.6)


def test_command_line_runner_writes_a_query_result(spark, small_dir, tmp_path):
    from storelens.__main__ import main, resolve
    from storelens.plans import model_queries

    assert resolve("model_queries.kpi_revenue") is model_queries.kpi_revenue
    out = str(tmp_path / "kpi")
    main(["model_queries.kpi_revenue", small_dir, out])
    assert spark.read.parquet(out).count() == model_queries.kpi_revenue(spark, small_dir).count()


def test_concurrent_jobs_report_a_failure_after_all_ran(spark):
    import pytest

    from storelens.plans.pipelines import run_concurrently

    done = []

    def job(n):
        count = spark.range(n).count()
        done.append(count)
        if n == 2:
            raise ValueError("job 2 failed")
        return count

    with pytest.raises(ValueError):
        run_concurrently(job, [1, 2, 3])
    assert sorted(done) == [1, 2, 3]
    assert run_concurrently(job, [4, 5]) == [4, 5]


def _money(spark, *amounts):
    return spark.createDataFrame([(a,) for a in amounts], "a double").agg(sum_money("a")).first()[0]


def test_money_sums_keep_large_amounts(spark):
    assert _money(spark, 6e13, 3e13, 5.0, None) == Decimal("90000000000005.0000")
    assert _money(spark, 1e15, -1e15, 5.0) == Decimal("5.0000")
    assert _money(spark, 0.00005, 1.0, float("nan")) == Decimal("1.0001")
    assert _money(spark, None, None) is None


@pytest.mark.parametrize("amounts", [(1e15, 5.0), (6e13, 6e13)])
def test_a_money_total_that_does_not_fit_is_an_error(spark, amounts):
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        _money(spark, *amounts)


def test_usual_stores_and_reports_have_the_same_keys_as_any_value(spark):
    from storelens.functions.keys import surrogate_key
    from storelens.operators.gold import REPORT_DOMAINS, STORE_NAMES, _key_of_few

    rows = spark.createDataFrame([(v,) for v in [*STORE_NAMES, *REPORT_DOMAINS, "other", "", None]], "value string")
    assert rows.where(~_key_of_few("value", [*STORE_NAMES, *REPORT_DOMAINS]).eqNullSafe(surrogate_key("value"))).count() == 0
