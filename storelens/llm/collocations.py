"""Phrases that occur together more often than their parts would by chance, mined by set-oriented relations (SETM).

The occurrences of all phrases of one length are a relation of places and phrases, stored in order of place. Places count
on within a piece of text and skip one between pieces, so phrases that follow each other have places that do.

For each length, occurrences of frequent phrases are merge-joined with those at the next place, which gives phrases that
are one word longer. Nearly all of these are rare, so groups of phrases are counted first, which takes few bytes a phrase.
Occurrences in groups that are frequent make the next relation, and only they are counted phrase by phrase.
Bitmaps of bounded size keep out the others, as rare phrases that slip through are counted, and dropped, again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm import textarrays
from storelens.llm.packing import pack, pack_sorted, unpack, unpack_sorted
from storelens.llm.staging import KeyFilter, stored

#: Signs and line ends that no phrase crosses, and what else parts words.
PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
SEPARATORS = PIECE_ENDS | np.isin(np.arange(256), list(b" \t"))
UNKNOWN = "und"
#: Occurrences that a task counts at once, and those that it joins: the former are the more, as counts then are fewer.
COUNTED, JOINED = 1 << 20, 1 << 18
#: Occurrences whose counts are added up together, at most.
ADDED = 1 << 20
#: Different phrases whose counts a task holds before it passes them on. The frequent ones of a whole task are seldom more.
HELD = 1 << 19

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Phrases whose hashes agree but for so many low bits are one group. There are 2**32 groups, so few rare phrases share one with others.
_GROUP_BITS = 32


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of rows with their text, each word's start and end, the words before each row, and each word's phrase hash.

    The hash holds the row's language, so that phrases of two languages differ.
    """
    for batch in batches:
        for part, content, offsets in textarrays.chunks(batch):
            starts, ends, bounds = textarrays.word_bounds(content, offsets, SEPARATORS)
            language = np.repeat(part.column("key").to_numpy().view(np.uint64), np.diff(bounds))
            yield part, content, starts, ends, bounds, textarrays.mix(textarrays.word_hashes(content, starts, ends) + language)


def _gaps(places: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Distance of every place from the one before, in a byte: only whether it is 1 matters. The first of a row follows none."""
    gaps = np.diff(places, prepend=-2)
    firsts = bounds[:-1][np.diff(bounds) > 0]
    gaps[firsts] = np.maximum(gaps[firsts], 2)
    return np.minimum(gaps, 255).astype(np.uint8)


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * values.itemsize).astype(np.int64)), pa.py_buffer(values)]).cast(pa.binary())


def _word_relation(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text: its language, number of words, and their places and hashes."""
    for part, content, starts, ends, bounds, hashes in _words(batches):
        passed = np.cumsum(PIECE_ENDS[content]) if len(content) else np.zeros(0, np.int64)
        broken = np.zeros(len(starts), bool)
        broken[1:] = passed[starts[1:]] != passed[ends[:-1] - 1]
        places = np.arange(len(starts)) + np.cumsum(broken)
        yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(np.diff(bounds)), _lists(_gaps(places, bounds), bounds), _lists(hashes, bounds)], ["lang", "words", "gaps", "phrases"])


def _flat(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of bytes, without copying them, and how many come before each row."""
    width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64) // np.dtype(kind).itemsize
    return bounds - bounds[0], np.frombuffer(data, kind, bounds[-1])[bounds[0] :] if bounds[-1] else np.zeros(0, kind)


def _slices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of a relation's rows with about ``size`` occurrences: those before each row, their places and their phrases."""
    for batch in batches:
        if not batch.num_rows:
            continue
        bounds, phrases = _flat(batch.column("phrases"), np.uint64)
        gaps = _flat(batch.column("gaps"), np.uint8)[1]
        first = 0
        while first < batch.num_rows and len(phrases):
            last = min(batch.num_rows, max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1))
            rows = bounds[first : last + 1]
            yield rows - rows[0], np.cumsum(gaps[rows[0] : rows[-1]], dtype=np.int64), phrases[rows[0] : rows[-1]]
            first = last


def _longer(bounds: np.ndarray, places: np.ndarray, phrases: np.ndarray, frequent: KeyFilter) -> tuple[np.ndarray, ...]:
    """Occurrences of phrases one word longer, with the two phrases that each is made of."""
    kept = np.flatnonzero(frequent.may_hold(phrases))
    places, phrases, bounds = places[kept], phrases[kept], np.searchsorted(kept, bounds)
    first = np.flatnonzero(np.diff(places) == 1)
    left, right = phrases[first], phrases[first + 1]
    return np.searchsorted(first, bounds), places[first], textarrays.mix(left * _STEP + right), left, right


def _counted(slices: Iterator[np.ndarray], owners: int) -> Iterator[pa.RecordBatch]:
    """Counts of a task's phrases, which are added up while they are few."""
    values, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for phrases in slices:
        more, times = np.unique(phrases, return_counts=True)
        values, at = np.unique(np.concatenate((values, more)), return_inverse=True)
        counts = np.bincount(at, np.concatenate((counts, times)), len(values)).astype(np.int64)
        if len(values) >= HELD:
            yield _blocks(values, counts, owners)
            values, counts = values[:0], counts[:0]
    if len(values):
        yield _blocks(values, counts, owners)


def _blocks(values: np.ndarray, counts: np.ndarray, owners: int) -> pa.RecordBatch:
    """Phrases and their counts, in a packed block for each owner: nearly all are of rare ones, so it is these that take space."""
    owner = ((values >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)  # ascends with the values
    cuts = np.flatnonzero(np.diff(owner, prepend=-1))
    blocks = list(zip(cuts, [*cuts[1:], len(owner)], strict=False))
    columns = [pa.array(owner[cuts]), *(pa.array([packed(x[a:b]) for a, b in blocks], pa.binary()) for packed, x in ((pack_sorted, values), (pack, counts)))]
    return pa.RecordBatch.from_arrays(columns, ["owner", "phrases", "counts"])


def _frequent(counted: DataFrame, least: int) -> DataFrame:
    """Add up the blocks of counts: phrases that occur ``least`` times, and how often."""

    def add(blocks: pa.Table) -> pa.Table:
        phrases, at = np.unique(np.concatenate([unpack_sorted(x.as_py()) for x in blocks.column("phrases")]), return_inverse=True)
        sums = np.bincount(at, np.concatenate([unpack(x.as_py()) for x in blocks.column("counts")])).astype(np.int64)
        kept = sums >= least
        return pa.table({"phrase": phrases[kept].view(np.int64), "a": sums[kept]})

    return counted.groupBy("owner").applyInArrow(add, "phrase bigint, a bigint")


def _count_phrases(owners: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _counted((phrases for _, _, phrases in _slices(batches, COUNTED)), owners)

    return run


def _over(relation: DataFrame, filters: tuple[KeyFilter, ...], made: Callable, schema: str, size: int = COUNTED) -> DataFrame:
    """Apply a function of all slices' longer phrases (and the filters after the first) to each part of a relation."""
    shared = relation.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shorter, *rest = shared.value
        yield from made((_longer(*part, shorter) for part in _slices(batches, size)), *rest)

    return relation.mapInArrow(run, schema)


def _count_groups(owners: int) -> Callable:
    """Counts of groups of phrases. The low bits of a group's number are 0, and packed to nearly nothing."""

    def count(slices: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        yield from _counted((phrases >> np.uint64(_GROUP_BITS) << np.uint64(_GROUP_BITS) for _, _, phrases, _, _ in slices), owners)

    return count


def _keep(slices: Iterator[tuple[np.ndarray, ...]], groups: KeyFilter) -> Iterator[pa.RecordBatch]:
    """Occurrences of the phrases in frequent groups."""
    for bounds, places, phrases, _, _ in slices:
        kept = np.flatnonzero(groups.may_hold(phrases >> np.uint64(_GROUP_BITS)))
        bounds = np.searchsorted(kept, bounds)
        yield pa.RecordBatch.from_arrays([_lists(_gaps(places[kept], bounds), bounds), _lists(phrases[kept], bounds)], ["gaps", "phrases"])


def _parts(slices: Iterator[tuple[np.ndarray, ...]], frequent: KeyFilter) -> Iterator[pa.RecordBatch]:
    """The two phrases that each frequent one is made of; a task tells them once."""
    told = np.zeros(0, np.uint64)
    for _, _, phrases, left, right in slices:
        once = np.unique(phrases, return_index=True)[1]
        once = once[frequent.may_hold(phrases[once])]
        once = once[~np.isin(phrases[once], told)]
        told = np.concatenate((told, phrases[once]))
        yield pa.RecordBatch.from_arrays([pa.array(x[once].view(np.int64)) for x in (phrases, left, right)], ["phrase", "left", "right"])


def _named_words(frequent: KeyFilter) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, content, starts, ends, bounds, hashes in _words(batches):
            once = np.unique(hashes, return_index=True)[1]
            once = once[frequent.may_hold(hashes[once])]
            row = np.searchsorted(bounds, once, "right") - 1
            texts = [content[a:b].tobytes().decode() for a, b in zip(starts[once], ends[once], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(hashes[once].view(np.int64)), part.column("lang").take(pa.array(row)), pa.array(texts, pa.string())], ["phrase", "lang", "text"])

    return run


def _exact_quotient(dividend: str, divisor: str) -> F.Column:
    """Whole quotient of two products that may pass 64 bits."""
    return F.expr(f"cast(({dividend}) div ({divisor}) as bigint)")


def mine_phrases(
    docs: DataFrame, least: int = 100, longest: int = 5, first: int = 2000, covered: int = 100,
    text: str = "text", lang: str = "lang",
) -> DataFrame:
    """The strongest phrases of every language: lang, rank, phrase, a, l, r, n and score.

    A phrase is 2 to ``longest`` words that stand together in a piece of text at least ``least`` times (``a``). Cut in
    two, its parts occur ``l`` and ``r`` times, and its score is 1000 * a * n / (l * r), rounded down, with ``n`` words in
    the language. The cut that scores lowest counts; of equal ones, that after the fewest words. A phrase is left out if
    one that holds it occurs ``covered`` percent as often. The ``first`` phrases of each language are returned, by score,
    then count, then text.

    A-Z are lower-cased. A NULL language is ``und``, and a NULL text is empty. Repeated rows count each time. Other
    columns are ignored. Phrases are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("lang"))
    # Words come again and again, which Zstandard makes much of: these relations are most of what is stored.
    relation = stored(texts.mapInArrow(_word_relation, "lang string, words bigint, gaps binary, phrases binary"), "words", compression="zstd")
    totals = relation.groupBy("lang").agg(F.sum("words").alias("n"))

    owners = (relation.agg(F.sum("words")).first()[0] or 0) // ADDED + 1
    blocks = "owner bigint, phrases binary, counts binary"
    before, shorter, known = None, None, []
    for size in range(1, longest + 1):
        if size > 1:
            groups = stored(_frequent(_over(relation, (shorter,), _count_groups(owners), blocks), least), "groups")
            groups = KeyFilter(groups.select(F.shiftrightunsigned("phrase", _GROUP_BITS)))
            before, relation = relation, stored(_over(relation, (shorter, groups), _keep, "gaps binary, phrases binary", JOINED), "occurrences", compression="zstd")
        counts = stored(_frequent(relation.mapInArrow(_count_phrases(owners), blocks), least), "counts")
        frequent = KeyFilter(counts.select("phrase"))
        if size == 1:
            named = texts.mapInArrow(_named_words(frequent), "phrase bigint, lang string, text string").groupBy("phrase").agg(F.min("lang").alias("lang"), F.min(F.translate("text", ascii_uppercase, ascii_lowercase)).alias("text"))
        else:
            made = _over(before, (shorter, frequent), _parts, "phrase bigint, left bigint, right bigint").groupBy("phrase").agg(F.min("left").alias("left"), F.min("right").alias("right"))
            heads, lasts = known[-1].select(F.col("phrase").alias("left"), "lang", "text"), known[-1].select(F.col("phrase").alias("right"), F.substring_index("text", " ", -1).alias("last"))
            named = made.join(heads, "left").join(lasts, "right").select("phrase", "lang", F.concat_ws(" ", "text", "last").alias("text"))
        known.append(stored(counts.join(named, "phrase").select("phrase", "lang", "text", "a", F.lit(size).alias("size")), "phrases"))
        if not frequent.keys:
            break
        shorter = frequent

    every = known[0]
    for more in known[1:]:
        every = every.unionByName(more)
    every = every.drop("phrase")
    phrases = every.where("size > 1")
    holders = phrases.where("size > 2").select("lang", "a", F.explode(F.array(F.expr("substring_index(text, ' ', size - 1)"), F.expr("substring_index(text, ' ', 1 - size)"))).alias("text"))
    holders = holders.groupBy("lang", "text").agg(F.max("a").alias("most"))
    open_phrases = phrases.join(holders, ["lang", "text"], "left").where(F.coalesce(100 * F.col("most") < covered * F.col("a"), F.lit(True)))
    cuts = open_phrases.select("lang", "text", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "text", "a", "k", F.expr("substring_index(text, ' ', k)").alias("head"), F.expr("substring_index(text, ' ', k - size)").alias("tail"))
    heads, tails = every.select("lang", F.col("text").alias("head"), F.col("a").alias("l")), every.select("lang", F.col("text").alias("tail"), F.col("a").alias("r"))
    cuts = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(totals, "lang")
    score = _exact_quotient("1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))", "cast(l as decimal(19, 0)) * cast(r as decimal(19, 0))")
    scored = cuts.groupBy("lang", "text", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "text")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first)
    return ranked.select("lang", "rank", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
