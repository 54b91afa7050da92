"""Nearest neighbours through a few random projections: a kd-tree orders candidates, and a chi-square test ends the search.

Every vector is projected to a few dimensions with normally distributed weights. For two vectors at distance d, the squared
projected distance divided by d^2 follows a chi-square distribution. A search visits leaves by projected distance and
measures the original vectors in them. It stops once a vector as near as the worst of the best found so far would have
appeared before the next leaf with the wanted chance.

Candidates and queries are dealt into blocks, and each pair of blocks is one task's work, so memory is bounded for any size.
"""

from __future__ import annotations

from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 8  # even, for the closed form of the distribution
BLOCK = 8192
QUERY_BLOCK = 2048
_LEAF = 64


def chi_square_limit(chance: float, freedom: int = PROJECTIONS) -> float:
    """The value that a chi-square variable of an even number of degrees stays below with the given chance."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        above = exp(-x / 2) * sum((x / 2) ** i / factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if 1 - above < chance else (low, x)
    return high


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Rows of every kd-tree leaf: halves by the widest dimension until a leaf is small."""
    waiting, leaves = [np.arange(len(points))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= _LEAF:
            leaves.append(rows)
            continue
        values = points[rows]
        widest = np.ptp(values, axis=0).argmax()
        order = np.argpartition(values[:, widest], len(rows) // 2)
        waiting += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, neighbours: int, chance: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and distances of its nearest candidates in a block, nearest first, ties by id."""
    weights = np.random.default_rng(5).normal(size=(vectors.shape[1], PROJECTIONS))
    points, targets = vectors @ weights, queries @ weights
    leaves = _leaves(points)
    low, high = (np.stack([f(points[rows], axis=0) for rows in leaves]) for f in (np.min, np.max))
    grouped = [(ids[rows], vectors[rows]) for rows in leaves]
    limit, found = chi_square_limit(chance), []
    for query_id, query, target in zip(query_ids, queries, targets, strict=True):
        bounds = (np.maximum(np.maximum(low - target, target - high), 0) ** 2).sum(axis=1)
        near_ids, near = np.zeros(0, np.int64), np.zeros(0)
        for leaf in np.argsort(bounds):
            if len(near) == neighbours and bounds[leaf] > limit * near[-1] * (1 + 1e-9):
                break
            leaf_ids, leaf_vectors = grouped[leaf]
            squares = ((leaf_vectors - query) ** 2).sum(axis=1)
            close = leaf_ids != query_id
            if len(near) == neighbours:
                close &= squares <= near[-1]
            if close.any():
                near_ids, near = np.concatenate((near_ids, leaf_ids[close])), np.concatenate((near, squares[close]))
                order = np.lexsort((near_ids, near))[:neighbours]
                near_ids, near = near_ids[order], near[order]
        found.append((near_ids, np.sqrt(near)))
    return found


def _search_blocks(neighbours: int, chance: float):
    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        (ids, vectors), (query_ids, targets) = (
            (t.column("id").to_numpy(), np.stack(t.column("vector").to_numpy()).astype(float)) if t.num_rows else (np.zeros(0, np.int64), None) for t in (candidates, queries)
        )
        found = search(ids, vectors, query_ids, targets, neighbours, chance) if len(ids) and len(query_ids) else []
        counts = [len(near) for near, _ in found]
        joined = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0)]
        return pa.table({"query_id": pa.array(np.repeat(query_ids[: len(found)], counts), pa.int64()), "vec_id": pa.array(joined[0], pa.int64()), "score": pa.array(joined[1])})

    return run


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 10, chance: float = 0.97, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The nearest ``vectors`` of every query by Euclidean distance: query_id, rank (from 1), vec_id and score (the distance).

    Both frames have a key and an array. A query isn't its own neighbour, and ties go to the smaller key. NULL and zero
    vectors, vectors with a NULL or non-finite component, and NULL keys take no part; vectors are compared with those of
    the same length. Repeated rows count once. Of identical vectors only those that can appear in a result, the ones
    with the smallest keys, are searched.
    """

    def usable(frame: DataFrame) -> DataFrame:
        rows = frame.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where("id is not null and vector is not null")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return rows.where(finite & F.exists("vector", lambda x: x != 0))

    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = usable(vectors).distinct().withColumn("copy", copy).where(F.col("copy") <= neighbours + 1).drop("copy")
    asked = usable(queries).dropDuplicates(["id"])
    blocks, query_blocks = usable(vectors).count() // BLOCK + 1, asked.count() // QUERY_BLOCK + 1
    size = F.size("vector").alias("size")
    block, query_block = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (blocks, query_blocks))
    candidates = candidates.select("id", "vector", size, block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    asked = asked.select("id", "vector", size, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), query_block.alias("query_block"))
    pair = ["size", "block", "query_block"]
    found = candidates.groupBy(*pair).cogroup(asked.groupBy(*pair)).applyInArrow(_search_blocks(neighbours, chance), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
