"""Value parsers that turn raw report text into typed silver values.

Every parser is a pure Column expression built from Spark built-ins, so it
stays inside whole-stage code generation and never raises under ANSI mode:
text that does not have the expected shape becomes NULL instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A count is an optionally signed run of ASCII digits, optionally followed by a
# dot and more digits; the integer part is kept (truncation toward zero).
COUNT_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"

# A decimal number with optional sign, optional fraction and optional exponent,
# possibly surrounded by white space.
AMOUNT_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# A calendar date written exactly as yyyy-MM-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A month written as yyyyMM once any '-' is removed.
MONTH_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c: Column | str) -> Column:
    """Raw count text to int.

    Leading and trailing spaces are removed; ``'12.7'`` gives 12, ``'-3.9'``
    gives -3 and ``'7.'`` gives 7. Values outside the int range and any other
    text (``'1e3'``, ``'1,204'``, ``'.5'``, ``'abc'``, empty) give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(COUNT_PATTERN), F.regexp_extract(t, COUNT_PATTERN, 1).try_cast("int"))


def parse_amount(c: Column | str) -> Column:
    """Raw money or rate text to double.

    Surrounding white space is removed. Plain decimals with an optional sign,
    fraction and exponent parse (``'1e3'`` is 1000.0, ``'.5'`` is 0.5);
    currency signs, thousands separators, percent signs, decimal commas and
    words such as ``'N/A'`` give NULL.
    """
    t = _col(c)
    # The pattern admits only plain decimals; the cast itself drops the white space.
    return F.when(t.rlike(AMOUNT_PATTERN), t.try_cast("double"))


def parse_report_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; anything else, or an impossible date, gives NULL.

    A cast takes other shapes too, so a pattern goes first; together they take
    half the time of a parser with a format.
    """
    t = _col(c)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def timestamp_prefix_date(c: Column | str) -> Column:
    """Date from the first ten characters of a timestamp text; time and zone are ignored."""
    return parse_report_date(F.substring(_col(c), 1, 10))


def month_start(month_text: Column | str) -> Column:
    """First day of the month named by ``yyyyMM`` or ``yyyy-MM`` text.

    Any '-' is removed first; the rest must be exactly six digits with a month
    of 01 to 12, otherwise the result is NULL. This lets ``'202604'`` and
    ``'2026-04'`` name the same period.
    """
    t = F.regexp_replace(_col(month_text), "-", "")
    return F.when(t.rlike(MONTH_PATTERN), F.try_to_date(F.concat(t, F.lit("01")), "yyyyMMdd"))


def month_text(d: Column | str) -> Column:
    """``yyyyMM`` text of a date (NULL for a NULL date)."""
    return F.date_format(_col(d), "yyyyMM")


def exact_money(c: Column | str) -> Column:
    """An amount rounded to 4 decimals, exact up to 24 digits; NaN and infinite values are no amounts and give NULL."""
    amount = _col(c).cast("double")
    return F.when(F.abs(amount) < float("inf"), F.round(amount, 4)).cast("decimal(28,4)")


def sum_money(c: Column | str) -> Column:
    """Exact decimal(18,4) sum of amounts rounded to 4 decimals; NULL when every value is NULL.

    The sum runs in a type wide enough for any amount up to 24 digits. A total
    that doesn't fit the result type is an error, never NULL.
    """
    return F.sum(exact_money(c)).cast("decimal(18,4)")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or either side NULL."""
    return F.try_divide(numerator.cast("double"), F.when(denominator != 0, denominator).cast("double"))
