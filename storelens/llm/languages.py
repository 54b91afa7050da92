"""Language identification in two steps: the family first, then the language within it.

Texts become frequencies of letter runs of one to three bytes, hashed into a fixed number of bins. Linear support vector
machines, one for every pair, vote for a family; the machines of that family's pairs then vote for a language. Machines
for closely related languages thus never see unrelated ones, and few machines run for each text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm import textarrays

#: Families of common languages; a language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no"),
    "romance": ("es", "fr", "it", "pt", "ro", "ca"),
    "slavic": ("ru", "uk", "pl", "cs", "bg", "sr"),
}
UNKNOWN = "und"

BINS = 1 << 13
RUNS = (1, 2, 3)


@dataclass(frozen=True)
class Machine:
    """Separates two classes: a positive margin speaks for ``first``."""

    first: str
    second: str
    weights: np.ndarray
    bias: float


@dataclass(frozen=True)
class LanguageModel:
    """Machines between families, and for each family the machines between its languages."""

    members: dict[str, tuple[str, ...]]
    machines: tuple[Machine, ...]

    def stacked(self) -> tuple[np.ndarray, np.ndarray]:
        return np.stack([m.weights for m in self.machines], axis=1).astype(float), np.array([m.bias for m in self.machines])


def letter_bins(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bins of the letter runs in lower-case texts, and where each row's begin. Other characters count as one space."""
    letters = np.where(textarrays.NOT_ALPHANUMERIC[content] | ((content >= 48) & (content <= 57)), 32, content).astype(np.uint32)
    keep = letters != 32
    if len(keep):
        keep[1:] |= letters[:-1] != 32  # the first space after a word stays
    bounds = np.concatenate(([0], np.cumsum(keep)))[offsets]
    letters = letters[keep]
    codes, bins = np.zeros(len(letters), np.uint32), np.empty((len(letters), len(RUNS)), np.uint16)
    for k in range(len(RUNS)):  # runs that reach into the row before are few and do no harm to its mean
        codes[k:] = codes[k:] * np.uint32(257) + letters[: len(letters) - k]
        bins[:, k] = (codes * np.uint32(2654435761)) >> np.uint32(32 - BINS.bit_length() + 1)
    return bins.ravel(), bounds * len(RUNS)


def _frequencies(docs: DataFrame, label: str) -> DataFrame:
    """Label of every text that has a letter, with the bins that occur in it and their shares."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content, offsets in textarrays.chunks(batch):
                bins, bounds = letter_bins(content, offsets)
                full = np.flatnonzero(np.diff(bounds))
                used = [np.unique(bins[bounds[i] : bounds[i + 1]], return_counts=True) for i in full]
                shares = [(n / n.sum()).astype(np.float32).tobytes() for _, n in used]
                yield pa.RecordBatch.from_arrays([part.column(1).take(pa.array(full)), pa.array([b.tobytes() for b, _ in used], pa.binary()), pa.array(shares, pa.binary())], ["label", "bins", "shares"])

    return docs.select(F.lower("text").alias("text"), F.col(label)).mapInArrow(count, "label string, bins binary, shares binary")


def _train(features: np.ndarray, chosen: np.ndarray, signs: np.ndarray, steps: int = 1500, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """A linear support vector machine for the chosen rows, by averaged stochastic subgradients (hinge loss, classes weighted equally)."""
    random = np.random.default_rng(0)
    weights, total = np.zeros(features.shape[1] + 1), np.zeros(features.shape[1] + 1)  # the bias comes last
    sides = [np.flatnonzero(signs > 0), np.flatnonzero(signs < 0)]
    for step in range(1, steps + 1):
        rows = np.concatenate([random.choice(side, 16) for side in sides])
        drawn = np.hstack([features[chosen[rows]], np.ones((len(rows), 1), np.float32)])
        missed = np.where(signs[rows] * (drawn @ weights) < 1, signs[rows], 0.0)
        weights *= 1 - 1 / (step + 10)
        weights += missed @ drawn / (penalty * (step + 10) * len(rows))
        size = np.linalg.norm(weights) * np.sqrt(penalty)
        weights /= max(1.0, size)
        if step > steps // 2:
            total += weights
    total /= steps - steps // 2
    return total[:-1], float(total[-1])


def _sample(labelled: DataFrame, rows_per_language: int, seed: int) -> DataFrame:
    """About so many of each language's distinct texts (text, lang), drawn by a hash, so that copies count once."""
    counts = dict(labelled.groupBy("lang").agg(F.countDistinct(F.xxhash64("text"))).collect())
    if not counts:
        return labelled.limit(0)
    share = F.create_map(*[F.lit(x) for name, n in sorted(counts.items()) for x in (name, min(1.0, rows_per_language / n))])
    draw = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return labelled.where(draw < share[F.col("lang")]).distinct()


def fit(docs: DataFrame, families: Mapping[str, tuple[str, ...]] = FAMILIES, text: str = "text", lang: str = "lang", rows_per_language: int = 600, seed: int = 0) -> LanguageModel | None:
    """Learn from documents with a language; None if there is no such text.

    The machines learn from a random sample of about ``rows_per_language`` distinct texts of each language: the bound on
    what reaches the driver. A language with fewer texts gives them all.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = _frequencies(_sample(labelled, rows_per_language, seed), "lang").toArrow()
    if not sample.num_rows:
        return None
    names = np.array(sample.column("label").to_pylist())
    rows = np.zeros((len(names), BINS), np.float32)
    for row, bins, shares in zip(rows, sample.column("bins"), sample.column("shares"), strict=True):
        row[np.frombuffer(bins.as_buffer(), np.uint16)] = np.frombuffer(shares.as_buffer(), np.float32)
    del sample
    groups = {str(name): np.flatnonzero(names == name)[: 2 * rows_per_language] for name in np.unique(names)}
    family_of = {name: family for family, names in families.items() for name in names}
    members: dict[str, tuple[str, ...]] = {}
    for name in groups:
        members[family_of.get(name, name)] = (*members.get(family_of.get(name, name), ()), name)
    scale = 1 / np.sqrt(np.mean([rows[g].mean(axis=0) for g in groups.values()], axis=0) + 1e-4).astype(np.float32)
    rows *= scale

    def machine(first: str, second: str, one: list[str], other: list[str]) -> Machine:
        weights, bias = _train(rows, np.concatenate([groups[name] for name in (*one, *other)]), np.repeat([1.0, -1.0], [sum(len(groups[n]) for n in side) for side in (one, other)]))
        return Machine(first, second, weights * scale, bias)

    machines = [machine(a, b, members[a], members[b]) for a, b in combinations(members, 2)]
    machines += [machine(a, b, [a], [b]) for names in members.values() for a, b in combinations(names, 2)]
    return LanguageModel(members, tuple(machines))


def _vote(classes: tuple[str, ...], machines: list[tuple[int, Machine]], margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the class with most votes (then the widest margin) and its least confidence against another."""
    rank = {name: i for i, name in enumerate(classes)}
    votes, sure = np.zeros((len(margins), len(classes))), np.ones((len(margins), len(classes)))
    for i, m in machines:
        chance = 1 / (1 + np.exp(-np.clip(3 * margins[:, i], -30, 30)))
        for name, p in ((m.first, chance), (m.second, 1 - chance)):
            votes[:, rank[name]] += (p > 0.5) + p / (2 * len(classes))
            sure[:, rank[name]] = np.minimum(sure[:, rank[name]], p)
    best = votes.argmax(axis=1)
    return best, sure[np.arange(len(best)), best]


def predict_arrays(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language and confidence for rows of margins, one column for each of the model's machines."""
    numbered = list(enumerate(model.machines))
    families = tuple(model.members)
    among = len(families) * (len(families) - 1) // 2
    family, score = _vote(families, numbered[:among], margins)
    names, score = np.empty(len(margins), object), score.copy()
    for i, members in enumerate(model.members.values()):
        rows = np.flatnonzero(family == i)
        best, sure = _vote(members, [(k, m) for k, m in numbered[among:] if m.first in members and m.second in members], margins[rows])
        names[rows] = np.array(members, object)[best]
        score[rows] = np.minimum(score[rows], sure)
    return names, score


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score`` (0 to 1), predicted from the whole text alone.

    A text that is NULL or has no letter gets ``und`` and 0, and so does every text if there is no model. Columns of
    these names that the documents already have are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    if model is None or not model.machines:
        only = next(iter(model.members.values()))[0] if model else UNKNOWN
        lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & F.lit(model is not None)
        return docs.withColumns({"lang_pred": F.when(lettered, only).otherwise(UNKNOWN), "score": F.when(lettered, 1.0).otherwise(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    lowered, has_letter = (textarrays.unused_name(docs.columns, name) for name in ("lowered_text", "has_letter"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, biases = shared.value.stacked()
        for batch in batches:
            for part, content, offsets in textarrays.chunks(batch, lowered):
                bins, bounds = letter_bins(content, offsets)
                margins = np.stack([np.bincount(bins[a:b], minlength=BINS).astype(float) @ weights / max(1, b - a) for a, b in zip(bounds, bounds[1:], strict=False)]) + biases
                names, scores = predict_arrays(shared.value, margins)
                lettered = np.array(part.column(has_letter).to_pylist(), bool)
                columns = [part.column(i) for i in range(part.num_columns - 2)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(np.where(lettered, names, UNKNOWN), pa.string()), pa.array(np.where(lettered, scores, 0.0))],
                    [*part.schema.names[:-2], "lang_pred", "score"],
                )

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    ready = docs.withColumns({lowered: F.lower(text), has_letter: F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))})
    return ready.mapInArrow(score, schema)
