"""Intermediate tables in the cluster's shared checkpoint folder, and filters that keep rows out of shuffles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import fresh_work_dir


def stored(frame: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write a frame once as Parquet, with the writer's options, and read it back: ends its lineage, and survives the loss of any executor.

    The folder is new for every call and stays until the checkpoint folder is cleaned, as lazy results still read it.
    """
    path = fresh_work_dir(frame.sparkSession, purpose)
    frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class KeyFilter:
    """A bitmap of bounded size that tells which keys may be in a set: never wrong about those it holds.

    Rows that it rules out needn't be shuffled. It has 16 bits for every key, up to ``most_bits``; beyond that it rules
    out fewer rows, which costs time but changes no result.
    """

    _PAGE = 1 << 15  # bits in one bitmap of Spark's bitmap functions

    def __init__(self, keys: DataFrame, most_bits: int = 1 << 29):
        """``keys`` has one column of whole numbers and is read twice."""
        column = F.col(keys.columns[0])
        self.keys = keys.where(column.isNotNull()).count()
        self.bits = min(most_bits, max(self._PAGE, 1 << (16 * self.keys).bit_length()))
        bit = F.pmod(column, F.lit(self.bits)) + 1
        pages = keys.where(column.isNotNull()).groupBy(F.bitmap_bucket_number(bit).alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bitmap")).toArrow()
        self.bytes = np.zeros(self.bits // 8, np.uint8)
        for page, bitmap in zip(pages["page"].to_pylist(), pages["bitmap"].to_pylist(), strict=True):
            self.bytes[(page - 1) * self._PAGE // 8 : page * self._PAGE // 8] = np.frombuffer(bitmap, np.uint8)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        bit = keys.astype(np.int64) & (self.bits - 1)
        return (self.bytes[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
