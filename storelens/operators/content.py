"""Compare the rows of two tables as bags, group by group: order is irrelevant, repeated rows count, NULL equals NULL.

Most groups are usually the same on both sides. A checksum for each group, which
needs no shuffle of rows, tells these apart; only rows of the others are
compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_checksum(columns: list[str]) -> Column:
    """A checksum of a row's values and of which of them are NULL, as a hash alone passes over NULLs."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")


def _stacked(expected: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    return stored.select(*columns, F.lit(True).alias("is_stored")).unionByName(expected.select(*columns, F.lit(False).alias("is_stored")))


def group_checksums(expected: DataFrame, stored: DataFrame, group: str) -> DataFrame:
    """For each group its rows on both sides, and whether their checksums agree.

    A group's checksum is the sum of its rows' checksums, so values exchanged
    between two rows change it. Both sides need the same columns and types.
    """
    columns, is_stored = expected.columns, F.col("is_stored")
    rows = _stacked(expected, stored, columns).select(group, "is_stored", row_checksum(columns).alias("checksum"))
    sums = rows.groupBy(group).agg(
        F.count_if(is_stored).alias("stored_rows"), F.count_if(~is_stored).alias("expected_rows"),
        F.sum(F.when(is_stored, F.col("checksum")).otherwise(-F.col("checksum"))).alias("difference"),
    )
    return sums.select(group, "stored_rows", "expected_rows", ((F.col("stored_rows") == F.col("expected_rows")) & (F.col("difference") == 0)).alias("same"))


def row_differences(expected: DataFrame, stored: DataFrame, group: str) -> DataFrame:
    """For each group, stored rows beyond their number in ``expected`` (wrong_rows) and the reverse (missing_rows).

    Rows are told apart by 128 bits of hashes, so that a task holds two numbers for each row and not all its values.
    """
    columns = expected.columns
    nulls = [F.col(c).isNull() for c in columns]
    hashes = [F.xxhash64(*columns, *nulls).alias("one"), F.xxhash64(F.lit("other"), *reversed(columns), *nulls).alias("other")]
    surplus = _stacked(expected, stored, columns).select(group, *hashes, "is_stored").groupBy(group, "one", "other").agg(F.sum(F.when(F.col("is_stored"), 1).otherwise(-1)).alias("surplus"))
    return surplus.groupBy(group).agg(
        F.sum(F.greatest("surplus", F.lit(0))).cast("bigint").alias("wrong_rows"),
        F.sum(F.greatest(-F.col("surplus"), F.lit(0))).cast("bigint").alias("missing_rows"),
    )
