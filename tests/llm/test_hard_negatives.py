"""Hard negatives against a version that scores every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm.hard_negatives import mine_hard_negatives


def by_every_pair(rows: list[tuple], positives: int = 5, negatives: int = 10) -> list[tuple]:
    usable: dict[int, tuple] = {}
    for key, vector, label in rows:
        if key is None or label is None or not vector or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        usable[key] = min(usable.get(key, row), row)
    result = []
    for anchor, (label, vector) in usable.items():
        if anchor % 100:
            continue
        others = [(-sum(a * b for a, b in zip(vector, v, strict=True)), key, kind) for key, (kind, v) in usable.items() if key != anchor and len(v) == len(vector)]
        others.sort()
        for near, positive, _ in [o for o in others if o[2] == label][:positives]:
            hard = [o for o in others if o[2] != label and 30 * -near <= 100 * -o[0] <= 90 * -near][:negatives]
            result += [(anchor, positive, rank, o[1], -near, -o[0]) for rank, o in enumerate(hard, 1)]
    return sorted(result)


@pytest.mark.parametrize("block_rows", [1 << 15, 300])
def test_hard_negatives_equal_a_search_of_every_pair(spark, block_rows):
    draw = np.random.default_rng(2)
    rows = [(i, [float(np.float32(x)) for x in draw.normal(size=6) * 0.3], int(draw.integers(0, 3))) for i in range(1500)]
    rows += [(5000 + i, rows[i][1], (rows[i][2] + 1) % 3) for i in range(200)]  # equal vectors of another label
    rows += [
        (2000, None, 1), (2100, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (2200, [float("nan")] * 6, 1), (2300, [1.0] * 6, None),
        (2400, [0.0] * 6, 1), (2500, [1.0, 2.0], 1), (2501, [1.0, 2.0], 1), (2502, [0.5, 0.6], 2), (2600, [float("inf")] * 6, 2),
        (2700, [], 2), (2800, [-0.5] * 6, 0), (None, [0.1] * 6, 0), rows[0], rows[7], (100, [0.1] * 6, 0),
    ]
    vectors = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, block int")
    found = mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0, block_rows=block_rows)
    assert sorted(map(tuple, found.collect())) == by_every_pair(rows)
    assert mine_hard_negatives(vectors.limit(0), F.col("vec_id") % 100 == 0).count() == 0
