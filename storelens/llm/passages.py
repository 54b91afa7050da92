"""Removal of passages that an earlier document holds as well, found by suffix arrays over the places where texts can agree.

Every 50-byte string has an anchor: of its 20-byte strings, the one with the least hash. Equal strings thus have equal
anchors, and strings whose anchor no other document holds can't be repeated.

1. Anchors are counted by document. Only stretches of text around recurring anchors go further, grouped by anchor.
2. Each task sorts the suffixes of its stretches in two stages. Neighbours that share 50 bytes are one string, and its
   smallest document keeps it.
3. The repeated strings of a document become byte spans, and what lies outside them is kept.

Copies of one text, and stretches around anchors that very many documents share, would meet in one task. The former are
told by the checksum of the whole text. Of the latter, equal ones are first combined into one with its smallest document,
before they are shuffled; only what is left is sorted, and each document then looks up the spans of its stretches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm import textarrays
from storelens.llm.staging import KeyFilter, stored
from storelens.llm.suffixes import common_prefixes, suffix_array

WIDTH = 50
ANCHOR = 20
#: For anchors in more documents than this, equal stretches are combined first.
CROWD = 5_000
#: Crowded anchors with more different stretches than this are handled string by string.
VARIED = 50_000
#: Texts that make up more than one in so many rows are told by checksum; there can't be more of them than this.
COPIED_TEXTS = 1_000_000
#: Bytes of text whose suffixes are sorted at once, unless one anchor has more.
SORTED_BYTES = 1 << 22
#: Bytes of text searched for anchors at once: few enough for a processor's cache.
CACHED_BYTES = 1 << 17

_BASE = 0x9E3779B97F4A7C15 | 5
_LETTERS = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_FILTERED = (1 << 40) - 1  # anchors are counted by so many bits, which is enough to rule most of them out


def _rolling(content: np.ndarray, *widths: int) -> list[np.ndarray]:
    """For every width a 64-bit hash of so many bytes from every position on, made of those of the powers of two in it."""
    part, span = _LETTERS[content], 1
    found: dict[int, tuple[np.ndarray, int]] = {}
    while True:
        for width in widths:
            if width & span:
                whole, done = found.get(width, (part, 0))
                if done:
                    count = max(0, len(whole) - span)
                    whole = whole[:count] * np.uint64(pow(_BASE, span, 1 << 64))
                    whole += part[done : done + count]
                found[width] = whole, done + span
        if 2 * span > max(widths):
            return [found[width][0] for width in widths]
        later = part[span:]
        part = part[: len(later)] * np.uint64(pow(_BASE, span, 1 << 64))
        part += later
        span *= 2


def _stretches(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of strings with one anchor: row, anchor hash, and the first position of the first and last string."""
    least = hashes * np.uint64(0x94D049BB133111EB)
    least &= np.uint64(0xFFFFFFFF00000000)
    least |= np.arange(len(hashes), dtype=np.uint64)
    choices, span = WIDTH - ANCHOR + 1, 1
    while span < choices:
        step = min(span, choices - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    lengths = np.diff(offsets)
    whole = np.repeat(offsets[1:], lengths)[: len(least)] - np.arange(len(least)) >= WIDTH
    starts = np.flatnonzero(whole)
    anchors = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.append(True, anchors[1:] != anchors[:-1])[: len(anchors)]
    firsts = np.flatnonzero(new)
    lasts = np.append(firsts[1:], len(starts))[: len(firsts)] - 1
    rows = np.searchsorted(offsets, starts[firsts], "right") - 1
    return rows, textarrays.mix(hashes[anchors[firsts]]), starts[firsts], starts[lasts]


def _each_chunk(made: Callable) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content, offsets in textarrays.chunks(batch, size=CACHED_BYTES):
                if len(content) >= WIDTH:
                    yield from made(part, content, offsets)

    return run


def _anchors(part: pa.RecordBatch, content: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The anchors of every row, each once."""
    rows, hashes, _, _ = _stretches(_rolling(content, ANCHOR)[0], offsets)
    once = np.unique(hashes + textarrays.mix(rows.astype(np.uint64)), return_index=True)[1]
    yield pa.RecordBatch.from_arrays([pa.array((hashes[once] & np.uint64(_FILTERED)).view(np.int64))], ["anchor"])


def _grouped(keys: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The first index of every distinct key, and the list of starts that have it."""
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])[: len(keys)])
    return order[new], pa.ListArray.from_arrays(np.append(new, len(keys)).astype(np.int32), pa.array(starts[order].astype(np.int32)))


def _gathered(content: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all these pieces, one after the other, and their offsets."""
    offsets = np.append(0, np.cumsum(lengths))
    return content[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])], offsets


def _text_around(chosen: Callable[[np.ndarray], np.ndarray], combined: bool) -> Callable:
    """Text around chosen anchors, once for each row that holds it, with all places where it starts there.

    With ``combined``, a hash of the text comes along, by which equal ones of different rows can be combined.
    """

    def made(part: pa.RecordBatch, content: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        anchors, strings = _rolling(content, ANCHOR, WIDTH)
        rows, hashes, firsts, lasts = _stretches(anchors, offsets)
        kept = np.flatnonzero(chosen(hashes & np.uint64(_FILTERED)))
        rows, hashes, firsts, lasts = rows[kept], hashes[kept], firsts[kept], lasts[kept]
        # The first and the last string cover the whole stretch.
        same = textarrays.mix(strings[firsts] + textarrays.mix(strings[lasts] + textarrays.mix((lasts - firsts).astype(np.uint64))))
        once, starts = _grouped(textarrays.mix(same + textarrays.mix(rows.astype(np.uint64))), firsts - offsets[rows])
        text, bounds = _gathered(content, firsts[once], lasts[once] - firsts[once] + WIDTH)
        texts = pa.Array.from_buffers(pa.binary(), len(once), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(text)])
        keys = part.select(["doc_id", "version"]).take(pa.array(rows[once]))
        columns = {"anchor": pa.array(hashes[once].view(np.int64)), "doc_id": keys.column(0), "version": keys.column(1), "starts": starts, "text": texts}
        if combined:
            columns["same"] = pa.array(same[once].view(np.int64))
        yield pa.RecordBatch.from_pydict(columns)

    return _each_chunk(made)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the stretches: its hash and where it begins."""
    for batch in batches:
        texts = batch.column("text")
        lengths = pc.binary_length(texts).to_numpy()
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
        hashes, counts = _rolling(np.frombuffer(b"".join(texts.to_pylist()), np.uint8), WIDTH)[0], lengths - WIDTH + 1
        begin = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        of = np.repeat(np.arange(len(texts)), counts)
        keys = batch.select(["anchor", "same", "doc_id"]).take(pa.array(of))
        yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(hashes[offsets[of] + begin].view(np.int64)), pa.array(begin.astype(np.int32))], ["anchor", "same", "doc_id", "string", "begin"])


def _spans_of_crowds(held: DataFrame, varied: int) -> DataFrame:
    """Repeated spans of the rows' stretches, found once for all rows with an equal stretch."""
    alike = ["anchor", "same"]
    firsts = stored(held.groupBy(*alike, "text").agg(F.min("doc_id").alias("doc_id")), "stretches")
    many = F.broadcast(firsts.groupBy("anchor").count().where(F.col("count") > varied).select("anchor"))  # one for so many stretches at most
    sorted_spans = (
        firsts.join(many, "anchor", "left_anti").withColumn("starts", F.array(F.lit(0)))
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_sort_suffixes(*alike), "anchor bigint, same bigint, begin int, end int")
    )
    strings = firsts.join(many, "anchor", "left_semi").mapInArrow(_strings, "anchor bigint, same bigint, doc_id bigint, string bigint, begin int")
    earliest = strings.groupBy("anchor", "string").agg(F.min("doc_id").alias("first"))
    later = strings.join(earliest, ["anchor", "string"]).where(F.col("doc_id") > F.col("first")).select(*alike, "begin", (F.col("begin") + WIDTH).alias("end"))
    spans = sorted_spans.unionByName(later).groupBy(*alike).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    known = firsts.select(*alike, F.col("doc_id").alias("first")).join(spans, alike, "left")
    # Rows after the first with a stretch repeat all of it.
    whole = F.array(F.struct(F.lit(0).alias("begin"), F.col("length").alias("end")))
    rows = held.select(*alike, "doc_id", "version", "starts", F.octet_length("text").alias("length")).join(known, alike)
    rows = rows.select("doc_id", "version", "starts", F.explode(F.when(F.col("doc_id") > F.col("first"), whole).otherwise(F.col("spans"))).alias("span"))
    return rows.select("doc_id", "version", F.explode("starts").alias("start"), "span").select(
        "doc_id", "version", (F.col("start") + F.col("span.begin")).alias("begin"), (F.col("start") + F.col("span.end")).alias("end"))


def _repeated_spans(group: pa.Table, names: tuple[str, ...]) -> pa.RecordBatch:
    """Spans of the rows' texts that repeat a string of a smaller document in the group, with the named columns of the row."""
    texts = group["text"].combine_chunks().dictionary_encode()
    which, docs = texts.indices.to_numpy(), group["doc_id"].to_numpy()
    holder = np.full(len(texts.dictionary), np.iinfo(np.int64).max)  # the smallest document with just this text
    np.minimum.at(holder, which, docs)
    bounds = np.frombuffer(texts.dictionary.buffers()[1], np.int32)[: len(holder) + 1].astype(np.int64)
    content = np.frombuffer(texts.dictionary.buffers()[2], np.uint8)[: bounds[-1]]
    lengths = np.diff(bounds)
    # A byte between two texts ends runs of one letter, which would cost a scan for each letter.
    joined = np.zeros(bounds[-1] + len(holder), np.uint8)
    begins = bounds[:-1] + np.arange(len(holder))
    joined[np.arange(bounds[-1]) + np.repeat(np.arange(len(holder)), lengths)] = content
    joined[begins + lengths] = content[bounds[1:] - 1] == 0
    owner = np.full(len(joined), -1)
    strings = lengths - WIDTH + 1
    places = np.repeat(begins - np.append(0, np.cumsum(strings))[:-1], strings) + np.arange(strings.sum())
    owner[places] = np.repeat(np.arange(len(holder)), strings)

    order = suffix_array(joined, WIDTH)
    order = order[owner[order] >= 0]
    new = np.flatnonzero(common_prefixes(joined, order, WIDTH) < WIDTH)
    first = np.minimum.reduceat(holder[owner[order]], new)
    repeated = np.zeros(len(joined) + 1, bool)
    repeated[order] = np.repeat(first, np.diff(np.append(new, len(order)))) < holder[owner[order]]
    edges = np.diff(repeated.astype(np.int8), prepend=0)
    runs, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    begin, end, of = runs - begins[owner[runs]], ends - begins[owner[runs]] + WIDTH - 1, owner[runs]

    # A row whose document isn't the smallest with its text repeats all of it; the others repeat the runs found above.
    later = np.flatnonzero(docs > holder[which])
    earliest = np.flatnonzero(docs == holder[which])
    low, high = np.searchsorted(of, which[earliest]), np.searchsorted(of, which[earliest], "right")
    run = np.repeat(low - np.append(0, np.cumsum(high - low))[:-1], high - low) + np.arange((high - low).sum())
    rows = np.concatenate((later, np.repeat(earliest, high - low)))
    begin, end = np.concatenate((np.zeros(len(later), np.int64), begin[run])), np.concatenate((lengths[which[later]], end[run]))
    found = group.select([*names, "starts"]).take(pa.array(rows)).combine_chunks()
    starts = found["starts"].combine_chunks()
    times = pc.list_value_length(starts).to_numpy(zero_copy_only=False)
    each, start = pa.array(np.repeat(np.arange(len(rows)), times)), starts.flatten().to_numpy()
    keys = [found[name].combine_chunks().take(each) for name in names]
    return pa.RecordBatch.from_arrays([*keys, pa.array((start + np.repeat(begin, times)).astype(np.int32)), pa.array((start + np.repeat(end, times)).astype(np.int32))], [*names, "begin", "end"])


def _sort_suffixes(*names: str) -> Callable:
    """Judge whole anchors together, some megabytes at a time; rows come sorted by anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        held = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            held += batch.column("text").nbytes
            if held >= SORTED_BYTES:
                table = pa.Table.from_batches(waiting)
                anchors = table["anchor"].to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))
                if cut:
                    yield _repeated_spans(table.slice(0, cut), names)
                waiting = table.slice(cut).combine_chunks().to_batches()
                held = sum(b.column("text").nbytes for b in waiting)
        if waiting:
            yield _repeated_spans(pa.Table.from_batches(waiting), names)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the spans of every row and take them out of its text."""
    for batch in batches:
        for part, content, offsets in textarrays.chunks(batch):
            spans = part.column("spans")
            rows = np.repeat(np.arange(part.num_rows), pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False))
            flat = spans.flatten()
            change = np.bincount(flat.field("begin").to_numpy() + offsets[rows], minlength=len(content) + 1)
            change -= np.bincount(flat.field("end").to_numpy() + offsets[rows], minlength=len(content) + 1)
            removed = np.cumsum(change)[:-1] > 0
            copied = np.flatnonzero(np.array(part.column("copied").to_pylist(), bool))
            for row in copied:
                removed[offsets[row] : offsets[row + 1]] = True
            edge = np.zeros(len(content) + 1, bool)
            edge[offsets] = True
            before, after = np.append(False, removed), np.append(removed, False)
            begins, ends = np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))
            row = np.searchsorted(offsets, begins, "right") - 1
            lists = pa.ListArray.from_arrays(
                np.searchsorted(begins, offsets).astype(np.int32),
                pa.StructArray.from_arrays([pa.array(begins - offsets[row]), pa.array(ends - offsets[row])], ["start", "end"]),
            )
            bounds = np.append(0, np.cumsum(~removed))[offsets]
            kept = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(bounds), pa.py_buffer(content[~removed])])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(offsets)), lists, kept.cast(pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", crowd: int = CROWD, varied: int = VARIED) -> DataFrame:
    """Take every byte out of a text that is part of a 50-byte string which also starts in a document with a smaller key.

    Returns a row per document: its key as ``doc_id``, ``n_bytes`` (of its text in UTF-8), ``removed`` (spans of bytes,
    their end excluded) and ``kept`` (the other bytes; a span may cut a character). Matches are judged on the texts as
    given. A NULL text is empty. Rows that share a key are versions of one document and take nothing from each other. A
    row with a NULL key stays whole and takes nothing from others. Other columns are ignored.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumns({"version": F.hash("text"), "sum_a": F.xxhash64("text"), "sum_b": F.xxhash64("text", F.lit(1))})
    ordered = texts.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= WIDTH))
    same = ordered.groupBy("sum_a", "sum_b").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first")).where("copies > 1")
    copied = F.broadcast(stored(same.where(F.col("copies") * COPIED_TEXTS > docs.count()).select("sum_a", "sum_b", "first"), "copies"))
    texts = texts.join(copied, ["sum_a", "sum_b"], "left").select("doc_id", "version", "text", F.coalesce(F.col("first") < F.col("doc_id"), F.lit(False)).alias("copied"))
    searched = texts.where("doc_id is not null and not copied").select("doc_id", "version", "text")

    counts = searched.select("text").mapInArrow(_each_chunk(_anchors), "anchor bigint").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    counts = stored(counts, "anchors")
    recurring, crowded = KeyFilter(counts.select("anchor")), KeyFilter(counts.where(F.col("n") > crowd).select("anchor"))
    filters = docs.sparkSession.sparkContext.broadcast((recurring, crowded))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recurring, crowded = filters.value
        return _text_around(lambda anchors: recurring.may_hold(anchors) & ~crowded.may_hold(anchors), combined=False)(batches)

    def around_crowded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _text_around(filters.value[1].may_hold, combined=True)(batches)

    row = "doc_id bigint, version int"
    stretch = f"anchor bigint, {row}, starts array<int>, text binary"
    spans = (
        searched.mapInArrow(around, stretch)
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_sort_suffixes("doc_id", "version"), f"{row}, begin int, end int")
    )
    if crowded.keys:
        held = stored(searched.mapInArrow(around_crowded, f"{stretch}, same bigint"), "crowded")
        spans = spans.unionByName(_spans_of_crowds(held, varied))
    spans = spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return texts.join(spans, ["doc_id", "version"], "left").mapInArrow(_cut, "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary")
