"""Column expressions shared by every job."""

from storelens.functions.headers import column_name, header_names, missing_headers
from storelens.functions.keys import surrogate_key
from storelens.functions.parsing import (
    month_start,
    month_text,
    parse_amount,
    parse_count,
    parse_report_date,
    ratio,
    sum_money,
    timestamp_prefix_date,
)

__all__ = [
    "column_name",
    "header_names",
    "missing_headers",
    "month_start",
    "month_text",
    "parse_amount",
    "parse_count",
    "parse_report_date",
    "ratio",
    "sum_money",
    "surrogate_key",
    "timestamp_prefix_date",
]
