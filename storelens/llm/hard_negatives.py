"""Hard negatives for embeddings, found by the threshold algorithm over lists sorted by each dimension.

Vectors become whole numbers, so that scores are exact. They are dealt into blocks, and every anchor visits every block.
There it reads each dimension's list from the end that suits the sign of its own component. Rows met in any list are
scored at once. What the next unread row of every list would add up to is the most that a row unseen so far can score.
The search ends when this lies strictly below the last wanted score of every window, or below the window itself.

A first round finds the best rows of an anchor's own label, its positives. Their scores set the windows of the second
round, which finds the best rows of other labels within each window.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.staging import stored

#: Vectors in a block: what a task holds of the table.
BLOCK_ROWS = 1 << 15
#: Rows that an anchor reads from each list before it first checks whether it may stop.
FIRST_DEPTH = 64


class SortedLists:
    """Whole-number vectors of a block with their ids and labels, and one list of rows for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # rows of equal score then stand by id
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable")
        self.ordered = np.take_along_axis(self.vectors, self.lists, axis=0)
        self.largest = int(np.abs(self.vectors).max(initial=0))
        self.floats = self.vectors.astype(float)

    def score(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Exact inner products; numbers that doubles hold exactly are multiplied as such, which is faster."""
        if self.largest * int(np.abs(anchor).max(initial=0)) * len(anchor) < 2**53:
            return (self.floats[rows] @ anchor.astype(float)).astype(np.int64)
        return self.vectors[rows] @ anchor

    def search(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores the rows, and their scores, of the first ``count`` rows that are wanted.

        ``wanted`` marks the rows that may be returned. A window holds its own bounds.
        """
        used = np.flatnonzero(anchor)
        size, depth = len(self.ids), 0
        seen = np.zeros(size, bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        while True:
            before, depth = depth, min(size, max(FIRST_DEPTH, 2 * depth))
            if len(used) and depth < size and depth * len(used) < 4 * size:
                rising = anchor[used] < 0
                met = np.concatenate((self.lists[before:depth, used[rising]].ravel(), self.lists[size - depth : size - before, used[~rising]].ravel()))
                frontier = np.where(rising, self.ordered[depth, used], self.ordered[size - depth - 1, used])
                most = int(frontier @ anchor[used])
            else:  # the lists would name nearly every row
                met, depth, most = np.arange(size), size, None
            new = np.zeros(size, bool)
            new[met] = True
            new &= ~seen
            seen |= new
            fresh = np.flatnonzero(new & wanted)
            rows, scores = np.concatenate((rows, fresh)), np.concatenate((scores, self.score(fresh, anchor)))
            found, over = [], True
            for low, high in windows:
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                if len(inside) > count:
                    inside = inside[scores[inside] >= np.partition(scores[inside], -count)[-count]]
                best = inside[np.lexsort((rows[inside], -scores[inside]))[:count]]
                found.append((rows[best], scores[best]))
                last = scores[best[-1]] if len(best) == count else low
                over &= most is None or most < last or high < low
            if over:
                return found


def _whole(vector: Column) -> Column:
    """The vector's components in steps of 1/256, rounded down."""
    return F.transform(vector, lambda x: F.floor(256 * x.cast("double")))


def _usable(vector: Column) -> Column:
    """Whether there is a vector and each of its components is a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1)


def _in_blocks(anchors: DataFrame, vectors: DataFrame, search: Callable, schema: str) -> DataFrame:
    """Let every anchor search every block of vectors as long as its own."""
    blocks = vectors.select(F.col("block").alias("visited")).distinct()
    visits = anchors.join(F.broadcast(blocks), F.col("visited")["length"] == F.size("vector"))
    return visits.groupBy("visited").cogroup(vectors.groupBy("block")).applyInArrow(search, schema)


def _first(rows: DataFrame, count: int, keys: list[str], score: str, row: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
    key: str = "vec_id", vector: str = "embedding", label: str = "label", block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    Scores are inner products of the vectors in steps of 1/256. An anchor's positives are its ``positives`` best other
    rows of the same label. For each, the best ``negatives`` rows of other labels whose score is between ``least`` and
    ``most`` percent of the positive's are returned: anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Equal scores stand by id.

    Rows take no part if their key, label or vector is NULL, or a component is NULL, infinite or not a number. Vectors
    of different lengths aren't compared. Of rows that share a key, the one with the smallest label, then vector, counts.
    Scores have to fit 64 bits.
    """
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & _usable(F.col(vector)))
    rows = usable.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), _whole(F.col(vector)).alias("vector"), anchors.alias("anchor"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    rows = stored(rows, "vectors")
    count = -(-rows.count() // block_rows)
    dealt = rows.withColumn("block", F.struct(F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(max(1, count))).alias("part")))
    asking = stored(rows.where("anchor").drop("anchor"), "anchors")

    def best_of_label(key: tuple, visits: pa.Table, block: pa.Table) -> pa.Table:
        lists = SortedLists(block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"], len(block)))
        every = [(np.iinfo(np.int64).min, np.iinfo(np.int64).max)]
        found = []
        for anchor, kind, own in zip(visits["id"].to_pylist(), visits["label"].to_pylist(), _matrix(visits["vector"], len(visits)) if len(visits) else (), strict=True):
            ((at, scores),) = lists.search(own, (lists.labels == kind) & (lists.ids != anchor), every, positives)
            found.append((np.full(len(at), anchor), lists.ids[at], scores))
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3, ["anchor_id", "positive_id", "positive_score"])

    def best_in_windows(key: tuple, visits: pa.Table, block: pa.Table) -> pa.Table:
        lists = SortedLists(block["id"].to_numpy(), block["label"].to_numpy(), _matrix(block["vector"], len(block)))
        found = []
        for visit, own in zip(visits.drop(["vector"]).to_pylist(), _matrix(visits["vector"], len(visits)) if len(visits) else (), strict=True):
            windows = [(-(-least * p["positive_score"] // 100), most * p["positive_score"] // 100) for p in visit["positives"]]
            for p, (at, scores) in zip(visit["positives"], lists.search(own, lists.labels != visit["label"], windows, negatives), strict=True):
                found.append((np.full(len(at), visit["id"]), np.full(len(at), p["positive_id"]), np.full(len(at), p["positive_score"]), lists.ids[at], scores))
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 5, names)

    near = _in_blocks(asking, dealt, best_of_label, "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = _first(near, positives, ["anchor_id"], "positive_score", "positive_id")
    listed = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = stored(asking.join(listed, "id"), "anchors")
    found = _in_blocks(asking, dealt, best_in_windows, "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    found = _first(found, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id")
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
