"""Stable surrogate keys for gold dimensions.

A key is computed from the natural key alone, so facts derive the same key
without joining the dimension and a rerun on the same data gives the same
keys. The parts are joined with the unit separator (U+001F) and a NULL part is
written as the record separator (U+001E), so ``('a', NULL)`` and
``(NULL, 'a')`` differ. The first 15 hex digits of the MD5 digest give a
non-negative bigint.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SEPARATOR = "\u001f"
NULL_MARK = "\u001e"


def surrogate_key(*parts: Column | str) -> Column:
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    text = F.concat_ws(UNIT_SEPARATOR, *[F.coalesce(c.cast("string"), F.lit(NULL_MARK)) for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
