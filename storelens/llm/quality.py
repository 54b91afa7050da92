"""Text quality by a factorisation machine over hashed words, structure and length.

Every pair of features interacts through short vectors, so that "many capitals" can mean one thing next to short words and
another next to long ones. The sum over all pairs is computed from sums and sums of squares, in time linear in the
number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm import textarrays

WORD_BINS = 1 << 12
#: Shares of bytes: capitals, digits, line breaks, sentence ends, other ASCII signs, and each of the signs that tables and markup repeat.
_SIGNS = [np.isin(np.arange(256), [ord(c) for c in chars]) for chars in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\n", ".?", "!", "|", "#$%&*+<=>@\\^_`~{}[]", ",;:")]
STATISTICS = len(_SIGNS) + 4


@dataclass(frozen=True)
class QualityModel:
    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        x = features.copy()
        x[:, WORD_BINS:] = np.clip((x[:, WORD_BINS:] - self.centre) / self.scale, -4, 4)
        return 1 / (1 + np.exp(-np.clip(_machine(x, self.bias, self.weights, self.factors)[0], -30, 30)))


def _machine(x: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The machine's value for each row, and its sums by factor: pairs add (sum^2 - sum of squares) / 2."""
    sums = x @ factors
    return bias + x @ weights + 0.5 * ((sums**2).sum(axis=1) - (x**2) @ (factors**2).sum(axis=1)), sums


def features(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each row's word bins, scaled to length 1, and its structure statistics."""
    starts, ends, bounds = textarrays.word_bounds(content, offsets)
    hashes = textarrays.word_hashes(content, starts, ends)
    bins = (hashes >> np.uint64(52)).astype(np.int64)
    size, words = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(bounds), 1)
    x = np.zeros((len(size), WORD_BINS + STATISTICS), np.float32)
    for row, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
        if b > a:
            counts = np.bincount(bins[a:b], minlength=WORD_BINS)
            x[row, :WORD_BINS] = counts / np.sqrt((counts.astype(float) ** 2).sum())
            x[row, -1] = len(np.unique(hashes[a:b])) / (b - a)
    for k, sign in enumerate(_SIGNS):
        x[:, WORD_BINS + k] = np.diff(np.concatenate(([0], np.cumsum(sign[content])))[offsets]) / size
    x[:, -4], x[:, -3], x[:, -2] = np.log1p(np.diff(offsets)), np.log1p(np.diff(bounds)), size / words
    return x


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, content, offsets in textarrays.chunks(batch):
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array([row.tobytes() for row in features(content, offsets)], pa.binary())], ["label", "features"])


def fit(docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text", rows_per_label: int = 2500, rank: int = 8, epochs: int = 25, seed: int = 0) -> QualityModel | None:
    """Learn from the documents whose key has a label of 0 or 1 in ``labels``; None if there is none.

    The machine learns from a random sample of about ``rows_per_label`` rows of each label, weighted so that the labels
    keep their shares. That bounds what is broadcast to find their texts, and what reaches the driver.
    """
    rows = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(F.col(key), F.col(label).cast("int").alias("label"))
    counts = dict(rows.groupBy("label").count().collect())
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for name, n in sorted(counts.items()) for x in (name, min(1.0, rows_per_label / n))])
    draw = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.where(draw < share[F.col("label")])
    labelled = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(drawn), key)
    sample = labelled.select("text", "label").mapInArrow(_rows, "label int, features binary").toArrow()
    if not sample.num_rows:
        return None
    y = sample.column(0).to_numpy().astype(float)
    x = np.frombuffer(b"".join(sample.column(1).to_pylist()), np.float32).reshape(len(y), -1).copy()
    centre, scale = x[:, WORD_BINS:].mean(axis=0), x[:, WORD_BINS:].std(axis=0) + 1e-3
    x[:, WORD_BINS:] = np.clip((x[:, WORD_BINS:] - centre) / scale, -4, 4)
    total = sum(counts.values())
    importance = np.where(y == 1, counts.get(1, 0) / total / max(1, (y == 1).sum()), counts.get(0, 0) / total / max(1, (y == 0).sum())) * len(y)
    return _train(x, y, importance, rank, epochs, centre, scale)


def _train(x, y, importance, rank, epochs, centre, scale) -> QualityModel:
    """Logistic loss with an adaptive step for each parameter."""
    random = np.random.default_rng(0)
    parameters = np.concatenate((np.zeros((x.shape[1], 1)), random.normal(0, 0.01, (x.shape[1], rank))), axis=1).astype(np.float32)
    squares, bias, bias_squares = np.full_like(parameters, 1e-6), 0.0, 1e-6
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(y)), max(1, len(y) // 100)):
            drawn = x[rows]
            value, sums = _machine(drawn, bias, parameters[:, 0], parameters[:, 1:])
            slope = importance[rows] * (1 / (1 + np.exp(-np.clip(value, -30, 30))) - y[rows]) / len(rows)
            pairs = drawn.T @ (slope[:, None] * sums) - parameters[:, 1:] * ((drawn**2).T @ slope)[:, None]
            change = np.concatenate(((drawn.T @ slope)[:, None], pairs), axis=1) + 1e-4 * parameters
            squares += change**2
            parameters -= (0.05 * change / np.sqrt(squares)).astype(np.float32)
            bias_squares += slope.sum() ** 2
            bias -= 0.05 * slope.sum() / np.sqrt(bias_squares)
    return QualityModel(float(bias), parameters[:, 0], parameters[:, 1:], centre, scale)


def score_quality(docs: DataFrame, model: QualityModel | None, text: str = "text") -> DataFrame:
    """The documents with ``score``, the probability (0 to 1) of label 1 given the whole text, replacing any such column.

    A NULL text counts as empty. Without a model every score is 0.5.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content, offsets in textarrays.chunks(batch, text):
                scores = np.concatenate([shared.value.scores(features(content[a[0] : a[-1]], a - a[0])) for a in _runs(offsets)])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores.astype(float))], [*names, "score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def _runs(offsets: np.ndarray, rows: int = 500) -> Iterator[np.ndarray]:
    """Offsets of at most so many rows at a time: bounds the feature matrix when texts are short."""
    for first in range(0, len(offsets) - 1, rows):
        yield offsets[first : first + rows + 1]
