"""Report header handling: column naming and header-line parsing.

A CSV header becomes a column name by lower-casing it and turning each run of
characters other than a-z and 0-9 into ``_`` (``Amount (Buyer Currency)`` ->
``amount_buyer_currency``). Header lines delivered with a file are parsed the
way a CSV reader sees them: a leading byte-order mark is dropped, the line is
split at commas outside double quotes and each part loses one pair of
surrounding quotes. Names are compared exactly, as the feed checks require.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# Split at a comma followed by an even number of double quotes up to the end.
_SPLIT_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def column_name(header: str) -> str:
    """Snake-case column name of a report header."""
    return re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")


def header_names(header_line: Column | str) -> Column:
    """Array of header names as parsed from a delivered header line."""
    line = F.col(header_line) if isinstance(header_line, str) else header_line
    no_bom = F.regexp_replace(line, "^" + BOM, "")
    parts = F.split(no_bom, _SPLIT_OUTSIDE_QUOTES, -1)
    return F.transform(parts, lambda p: F.regexp_replace(p, r'^"(.*)"$', "$1"))


def missing_headers(names: Column, required: Column) -> Column:
    """Required headers (in their order) that are absent from ``names``."""
    return F.filter(required, lambda r: ~F.array_contains(names, r))


def string_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])
