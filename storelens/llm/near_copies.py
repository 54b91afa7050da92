"""Groups of near-copies: MinHash with banding, signature and full-set verification, and connected components.

A document's set holds the hashes of its distinct runs of five words. Documents with the same set are one class, and only
one of each class is compared further. Universal hash minima in bands bring similar classes into shared buckets. A bucket
never yields all its pairs:

1. Every member is compared with the bucket's most connected member. In a group of edited copies that is the original or
   close to it, so this finds most links with about one comparison each.
2. Members that are still apart from it are compared with the rest, where bounds allow a link at all: one bit of every
   minimum estimates the similarity, and shingles that occur in no other candidate limit it from above.

Pairs that pass are confirmed on their full sets. Components then come from alternating large-star and small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, exp, lgamma, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm import textarrays
from storelens.llm.staging import KeyFilter, stored

SHINGLE_WORDS = 5
#: Minima of a document at most, unless a low limit needs more bands of a single row.
MOST_MINIMA = 400


@dataclass(frozen=True)
class Signature:
    """Bands of ``rows`` minima each, and how many of all the minima's bits may differ in a pair that is compared."""

    bands: int
    rows: int
    differing: int

    @property
    def minima(self) -> int:
        return self.bands * self.rows

    @property
    def words(self) -> int:
        """64-bit words that hold one bit of every minimum."""
        return ceil(self.minima / 64)


def signature(percent: int) -> Signature:
    """The signature for a limit: a pair right at it shares no band with a chance of 3 in a million at most, and differs in
    more bits than allowed with a chance below 1 in 100,000. More rows to a band bring fewer unlike documents together.
    """
    similarity = min(max(percent, 1), 99) / 100  # equal sets are one class and need no bands

    def bands(rows: int) -> int:
        return ceil(log(3e-6) / log1p(-(similarity**rows)))

    rows = max((r for r in range(1, 33) if r * bands(r) <= MOST_MINIMA), default=1)
    minima, apart = bands(rows) * rows, (1 - similarity) / 2
    differing, beyond = -1, 1.0
    while beyond >= 1e-5:
        differing += 1
        ways = lgamma(minima + 1) - lgamma(differing + 1) - lgamma(minima - differing + 1)
        beyond -= exp(ways + differing * log(apart) + (minima - differing) * log(1 - apart))
    return Signature(bands(rows), rows, differing)


def _sets(content: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every row; a row of fewer words has its whole sequence as one."""
    starts, ends, bounds = textarrays.word_bounds(content, offsets)
    hashes = textarrays.word_hashes(content, starts, ends)
    rows = []
    for a, b in zip(bounds, bounds[1:], strict=False):
        width = min(SHINGLE_WORDS, int(b - a))
        rows.append(np.unique(textarrays.shingles(hashes[a:b], np.array([0, b - a]), width)[0]) if width else hashes[:0])
    return rows


def _minima(rows: list[np.ndarray], count: int) -> np.ndarray:
    """For each row that isn't empty, the minimum of each of ``count`` universal hash functions."""
    random = np.random.default_rng(11)
    factors = random.integers(0, 2**31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    terms = random.integers(0, 2**32, count, dtype=np.uint32)
    lengths = np.array([len(r) for r in rows])
    starts = np.cumsum(lengths) - lengths
    values = (np.concatenate(rows) >> np.uint64(32)).astype(np.uint32)
    minima = np.empty((len(rows), len(factors)), np.uint32)
    hashed = np.empty_like(values)
    for k, (factor, term) in enumerate(zip(factors, terms, strict=True)):
        np.multiply(values, factor, out=hashed)
        hashed += term
        minima[:, k] = np.minimum.reduceat(hashed, starts)
    return minima


def _names(rows: list[np.ndarray]) -> np.ndarray:
    """A name for every set, from its size and two checksums: equal sets have equal names, whatever document holds them."""
    sums = np.array([[len(row), row.sum(dtype=np.uint64), textarrays.mix(row).sum(dtype=np.uint64)] for row in rows], np.uint64).reshape(-1, 3)
    return textarrays.mix(textarrays.mix(textarrays.mix(sums[:, 0]) + sums[:, 1]) + sums[:, 2]).view(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32), pa.array(values.ravel().view(np.int64)))


def _sketch(form: Signature):
    """Size, name, signature bits and band hashes of every document's set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content, offsets in textarrays.chunks(batch):
                rows = _sets(content, offsets)
                full = [i for i, row in enumerate(rows) if len(row)]
                minima = _minima([rows[i] for i in full], form.minima) if full else np.zeros((0, form.minima), np.uint32)
                keys = np.zeros((len(full), form.bands), np.uint64)
                for k in range(form.rows):
                    keys = textarrays.mix(keys + minima[:, k :: form.rows] + np.arange(form.bands, dtype=np.uint64))
                odd = np.zeros((len(full), 64 * form.words), bool)
                odd[:, : form.minima] = textarrays.mix(minima.astype(np.uint64)) & np.uint64(1) != 0
                bands, signs = np.zeros((len(rows), form.bands), np.uint64), np.zeros((len(rows), form.words), np.uint64)
                bands[full], signs[full] = keys, np.packbits(odd, axis=1).view(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(r) for r in rows], pa.int64()), pa.array(_names(rows)), _lists(signs), _lists(bands)],
                    ["doc_id", "version", "n_shingles", "node", "bits", "bands"],
                )

    return sketch


def _sets_of(wanted: KeyFilter):
    """Names and sets of the documents in the filter; texts of all others go no further."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content, offsets in textarrays.chunks(batch.filter(pa.array(wanted.may_hold(batch.column("version").to_numpy())))):
                rows = _sets(content, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(_names(rows)), pa.array([r.tobytes() for r in rows], pa.large_binary())], ["node", "shingles"])

    return make


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            values = np.frombuffer(row, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), node)), pa.array(values)], ["node", "shingle"])


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = ([np.frombuffer(row, np.uint64) for row in batch.column(i).to_pylist()] for i in (4, 5))
        common = [len(np.intersect1d(one, other, assume_unique=True)) for one, other in zip(*sets, strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(common, pa.int64())], ["node", "partner", "size", "partner_size", "common"])


def _similar(common: Column, size: Column, other: Column, percent: int) -> Column:
    return 100 * common >= percent * (size + other - common)


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (node, partner) pairs with what their full sets have in common, and whether that links them."""
    sized = sets.select("node", "shingles", (F.octet_length("shingles") / 8).cast("bigint").alias("size"))
    others = sized.select(F.col("node").alias("partner"), F.col("shingles").alias("others"), F.col("size").alias("partner_size"))
    both = pairs.distinct().join(sized, "node").join(others, "partner").select("node", "partner", "size", "partner_size", "shingles", "others")
    compared = both.mapInArrow(_overlap, "node bigint, partner bigint, size bigint, partner_size bigint, common bigint")
    return compared.select("node", "partner", "common", _similar(F.col("common"), F.col("size"), F.col("partner_size"), percent).alias("linked"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of (node, partner) links; a component is named by its smallest node.

    Alternates two steps until nothing changes. Large-star ties each node's larger neighbours to its smallest one;
    small-star ties a node and its smaller neighbours to the smallest of them. Minima are combined before shuffling, so
    that a node with very many links needs no more memory than another.
    """
    edges = links.select(F.greatest("node", "partner").alias("u"), F.least("node", "partner").alias("v")).where("u != v").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
        edges = stored(small.distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = now


def _may_link(a: str, b: str, common: Column, percent: int) -> Column:
    """Whether two signatures, and the most that the two sets can have in common, leave room for a link."""
    form = signature(percent)
    differing = sum((F.bit_count(F.col(f"{a}.bits")[k].bitwiseXOR(F.col(f"{b}.bits")[k])) for k in range(form.words)), F.lit(0))
    return (differing <= form.differing) & _similar(common, F.col(f"{a}.size"), F.col(f"{b}.size"), percent)


def _grouped(docs: DataFrame, percent: int, key: str, text: str) -> DataFrame:
    """Near-copies by document and version, a hash of its key and text."""
    texts = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.xxhash64(F.col(key).cast("bigint"), text).alias("version"), F.col(text).alias("text"))
    sketches = stored(texts.mapInArrow(_sketch(signature(percent)), "doc_id bigint, version bigint, n_shingles bigint, node bigint, bits array<bigint>, bands array<bigint>"), "sketches")
    classes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("first"), F.min_by("version", F.struct("doc_id", "version")).alias("version"))
    firsts = sketches.join(classes.select("node", "version"), ["node", "version"]).dropDuplicates(["node"])
    members = firsts.select("node", F.explode("bands").alias("band"))
    crowds = members.groupBy("band").agg(F.count("*").alias("crowd")).where("crowd > 1")
    crowded = stored(members.join(crowds, "band"), "buckets")
    ties = crowded.groupBy("node").agg(F.sum("crowd").alias("ties"))
    pivots = crowded.join(ties, "node").groupBy("band").agg(F.max(F.struct("ties", "node"))["node"].alias("pivot"))

    wanted = docs.sparkSession.sparkContext.broadcast(KeyFilter(stored(classes.join(ties, "node").select("version"), "candidates")))

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sets_of(wanted.value)(batches)

    sets = texts.select("version", "text").mapInArrow(sets_of, "node bigint, shingles binary").dropDuplicates(["node"])
    sets = stored(sets.join(ties.select("node"), "node", "left_semi"), "sets")
    holders = sets.mapInArrow(_shingle_rows, "node bigint, shingle bigint").groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node"))
    alone = holders.where("n = 1").groupBy("node").agg(F.count("*").alias("alone"))
    traits = firsts.select("node", F.col("n_shingles").alias("size"), "bits").join(ties.select("node"), "node").join(alone, "node", "left")
    traits = stored(traits.select("node", "size", "bits", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("shared")), "traits")
    met = stored(crowded.join(pivots, "band").select("node", "pivot").distinct().join(traits, "node"), "met")

    first = met.alias("a").join(traits.alias("b"), F.col("a.pivot") == F.col("b.node")).where(F.col("a.node") != F.col("b.node"))
    first = first.where(_may_link("a", "b", F.least("a.shared", "b.shared"), percent))
    compared = stored(_compared(first.select("a.node", F.col("b.node").alias("partner")), sets, percent), "compared")
    links = compared.where("linked").select("node", "partner")
    labels = connected_components(links)

    # With a pivot, two sets share what both have in common with it, and of the rest only what other candidates hold too.
    placed = (
        met.join(compared.select("node", F.col("partner").alias("pivot"), "common"), ["node", "pivot"], "left")
        .join(labels, "node", "left")
        .select("*", F.coalesce("component", "node").alias("part"), F.when(F.col("node") == F.col("pivot"), F.col("shared")).otherwise(F.col("common")).alias("central"))
    )
    main = labels.select(F.col("node").alias("pivot"), F.col("component").alias("main"))
    placed = placed.join(main, "pivot", "left").withColumn("apart", F.col("part") != F.coalesce("main", "pivot"))
    one, other = placed.where("apart").alias("a"), placed.where("node != pivot").alias("b")
    beside = F.least(F.col("a.shared") - F.col("a.central"), F.col("b.shared") - F.col("b.central"))
    most = F.least(F.least("a.shared", "b.shared"), F.least("a.central", "b.central") + beside)
    most = F.when(F.col("a.central").isNull() | F.col("b.central").isNull(), F.least("a.shared", "b.shared")).otherwise(most)
    once = ~F.col("b.apart") | (F.col("a.node") < F.col("b.node"))
    second = one.join(other, F.col("a.pivot") == F.col("b.pivot")).where((F.col("a.part") != F.col("b.part")) & once & _may_link("a", "b", most, percent))
    pairs = second.select(F.least("a.node", "b.node").alias("node"), F.greatest("a.node", "b.node").alias("partner"))
    more = stored(_compared(pairs, sets, percent).where("linked").select("node", "partner"), "links")
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))

    groups = classes.join(labels, "node", "left").select("node", "first", F.coalesce("component", "node").alias("component"))
    groups = groups.join(groups.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("node", "component_id")
    found = sketches.select("doc_id", "version", "n_shingles", "node").join(groups, "node", "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "version", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def group_near_copies(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key as ``doc_id``, n_shingles (size of its set), component_id and kept.

    Documents are linked when their sets' intersection is at least ``percent`` of the union. A component is named by its
    smallest key, which is the one that is kept. Documents without words are linked with nothing and kept. Rows that
    share a key but not their text are judged each by its own text. Rows with a NULL key are kept and have no component.
    """
    return _grouped(docs, percent, key, text).drop("version")


def drop_near_copies(docs: DataFrame, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that are near-copies of one with a smaller key; repeated rows stay once."""
    version = F.xxhash64(F.col(key).cast("bigint"), text)
    dropped = _grouped(docs, percent, key, text).where("not kept").select(F.col("version").alias("_version")).distinct()
    kept = docs.join(dropped, version == F.col("_version"), "left_anti")
    turn = F.row_number().over(Window.partitionBy(key, F.xxhash64(text)).orderBy(F.lit(1)))
    return kept.withColumn("_turn", turn).where("_turn = 1").drop("_turn")
