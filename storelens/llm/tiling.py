"""Benchmark leaks by greedy string tiling: how much of a test item a document covers, in whatever order.

Words of documents and items (letters and digits, in any case) are hashed, and runs of ``width`` words that both hold are
the seeds. They tell which documents may hold which items, and where. There, matches of ``LEAST_MATCH`` words or more are
tiled: the longest is marked, then the longest of what is left unmarked in both texts, until none remains. The marked share
of the item's words is its coverage, so a passage counts in full if its sentences, even short ones, were put in another order.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm import textarrays

LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("coverage", T.DoubleType())]))

#: Benchmark text that is sent to the executors at once; a larger benchmark takes several passes.
BLOCK_BYTES = 32 << 20

#: Words of the shortest match that counts once seeds have shown where to look.
LEAST_MATCH = 2

#: Scripts written without spaces, as ranges of code points: Thai and Lao, Burmese, Khmer, Japanese syllables, Chinese characters.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF))
#: Dashes, quotation marks and dots; marks of Chinese and Japanese; full-width marks.
PUNCTUATION = ((0x2010, 0x2027), (0x3000, 0x303F), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20))

_PREFIX_BITS = 20


@dataclass(frozen=True)
class SeedIndex:
    """Where each run of ``width`` words occurs in a block of test items."""

    width: int
    seeds: np.ndarray  # sorted, one entry per occurrence
    items: np.ndarray  # the item of each occurrence
    places: np.ndarray  # the word at which it begins there
    sizes: np.ndarray  # words of each item
    ids: np.ndarray
    prefixes: np.ndarray  # which leading bits any seed has: rules out most words of a text at once
    short: list[tuple[np.ndarray, np.ndarray]]  # the sorted runs of ``LEAST_MATCH`` words of each item, and their places


def build_index(rows: pa.RecordBatch, width: int) -> SeedIndex:
    """Index a batch of (item_id, lower-case text)."""
    bounds, hashes = _words(rows)
    seeds, places = textarrays.shingles(hashes, bounds, width)
    items = np.searchsorted(bounds, places, "right") - 1
    order = np.argsort(seeds, kind="stable")
    prefixes = np.zeros(1 << _PREFIX_BITS, bool)
    prefixes[seeds >> np.uint64(64 - _PREFIX_BITS)] = True
    short = []
    for a, b in zip(bounds, bounds[1:], strict=False):
        runs, at = textarrays.shingles(hashes[a:b], np.array([0, b - a]), LEAST_MATCH)
        by_run = np.argsort(runs, kind="stable")
        short.append((runs[by_run], at[by_run]))
    return SeedIndex(width, seeds[order], items[order], (places - bounds[items])[order], np.diff(bounds), rows.column(0).to_numpy(zero_copy_only=False), prefixes, short)


def _occurrences(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place of each wanted value in sorted keys: the position among the wanted, and that among the keys."""
    low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
    counts = high - low
    return np.repeat(np.arange(len(wanted)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - low, counts)


def _word_bounds(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of runs of letters and digits; each character of a script without spaces is a word of its own."""
    leads = np.flatnonzero((content >= 0xE0) & (content < 0xF0))  # characters of three bytes
    if not len(leads):
        return textarrays.word_bounds(content, offsets, textarrays.NOT_ALPHANUMERIC)
    first, second, third = (content[leads + k].astype(np.int32) for k in range(3))
    points = (first & 15) << 12 | (second & 63) << 6 | third & 63

    def within(ranges: tuple[tuple[int, int], ...]) -> np.ndarray:
        return leads[np.any([(points >= low) & (points <= high) for low, high in ranges], axis=0)]

    alone, marks = within(UNSPACED), within(PUNCTUATION)
    spaced = content.copy()
    for k in range(3):
        spaced[marks + k] = 32
    return textarrays.word_bounds(spaced, offsets, textarrays.NOT_ALPHANUMERIC, np.concatenate((alone, alone + 3)))


def _words(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Words before each row, and the hash of every word."""
    parts, total, bounds = [], 0, [np.zeros(1, np.int64)]
    for _, content, offsets in textarrays.chunks(rows):
        starts, ends, of_rows = _word_bounds(content, offsets)
        parts.append(textarrays.word_hashes(content, starts, ends))
        bounds.append(of_rows[1:] + total)
        total += len(starts)
    return np.concatenate(bounds), np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def covered_words(here: np.ndarray, there: np.ndarray, width: int, size: int) -> int:
    """Item words that greedy tiling marks, from the seeds' positions in the document and in the item."""
    order = np.lexsort((here, here - there))
    here, there = here[order], there[order]
    follows = (np.diff(here) == 1) & (np.diff(there) == 1)
    first = np.flatnonzero(np.concatenate(([True], ~follows)))
    lengths = np.diff(np.append(first, len(here))) + width - 1
    matches = [(-int(n), int(i), int(j)) for n, i, j in zip(lengths, here[first], there[first], strict=True)]
    heapq.heapify(matches)
    marked_here: set[int] = set()
    marked_there = np.zeros(size, bool)
    while matches and not marked_there.all():
        length, i, j = heapq.heappop(matches)
        free = [not marked_there[j + k] and i + k not in marked_here for k in range(-length)]
        if all(free):
            marked_here.update(range(i, i - length))
            marked_there[j : j - length] = True
            continue
        run = 0
        for k, is_free in enumerate([*free, False]):  # what is left of the match may still be long enough
            if is_free:
                run += 1
            else:
                if run >= width:
                    heapq.heappush(matches, (-run, i + k - run, j + k - run))
                run = 0
    return int(marked_there.sum())


def _stretches(places: np.ndarray, reach: int, start: int, end: int) -> np.ndarray:
    """All positions from ``start`` to before ``end`` that are at most ``reach`` from one of the ascending places."""
    low, high = np.maximum(places - reach, start), np.minimum(places + reach + 1, end)
    low[1:] = np.maximum(low[1:], high[:-1])
    sizes = high - low
    return np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)


def _leaks(index: SeedIndex, hashes: np.ndarray, bounds: np.ndarray, coverage: float) -> dict[int, list[dict]]:
    """By row: the items covered far enough."""
    seeds, places = textarrays.shingles(hashes, bounds, index.width)
    likely = index.prefixes[seeds >> np.uint64(64 - _PREFIX_BITS)]
    seeds, places = seeds[likely], places[likely]
    of, at = _occurrences(index.seeds, seeds)
    if not len(at):
        return {}
    places = places[of]
    rows, items = np.searchsorted(bounds, places, "right") - 1, index.items[at]
    order = np.lexsort((items, rows))
    rows, items, places, at = rows[order], items[order], places[order], at[order]
    runs = textarrays.shingles(hashes, np.array([0, len(hashes)]), LEAST_MATCH)[0]
    found: dict[int, list[dict]] = {}
    cuts = np.flatnonzero(np.diff(rows) | np.diff(items)) + 1
    for first, last in zip((0, *cuts), (*cuts, len(rows)), strict=True):
        row, item = int(rows[first]), int(items[first])
        size = int(index.sizes[item])
        # A passage as long as the item that holds a seed lies within the item's length of it.
        near = _stretches(places[first:last], size, int(bounds[row]), int(bounds[row + 1]) - LEAST_MATCH + 1)
        keys, there = index.short[item]
        of, at = _occurrences(keys, runs[near])
        here, there = near[of], there[at]
        reach = np.zeros(size, bool)
        for k in range(LEAST_MATCH):
            reach[there + k] = True
        if reach.mean() < coverage:  # tiling can't mark more than the matches touch
            continue
        share = covered_words(here, there, LEAST_MATCH, size) / size
        if share >= coverage:
            found.setdefault(row, []).append({"item_id": int(index.ids[item]), "coverage": share})
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", width: int = 5, coverage: float = 0.8, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents with a column ``leaks``: the (item_id, coverage) of every test item covered to ``coverage`` or more.

    ``benchmark`` has columns ``item_id`` and ``text``. It is read in blocks of about ``block_bytes``, each sent to the
    executors whole; documents are never shuffled. Each character of a script without spaces counts as a word. Items of fewer than ``width`` words can't be told from chance and are
    never reported. A NULL or empty text has no leaks. A column ``leaks`` that the documents already have is replaced.
    """
    docs = docs.drop("leaks")
    lowered = textarrays.unused_name(docs.columns, "lowered_text")
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", F.lower("text").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    kept = docs.withColumns({"leaks": F.array().cast(LEAKS), lowered: F.lower(text)})
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).sort("item_id").toArrow().combine_chunks()
        if rows.num_rows:
            index = docs.sparkSession.sparkContext.broadcast(build_index(rows.to_batches()[0], width))
            kept = kept.mapInArrow(_search(index, coverage, lowered), kept.schema)
    return kept.drop(lowered)


def _search(index, coverage: float, lowered: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content, offsets in textarrays.chunks(batch, lowered):
                starts, ends, bounds = _word_bounds(content, offsets)
                found = _leaks(index.value, textarrays.word_hashes(content, starts, ends), bounds, coverage)
                if found:
                    at = part.schema.get_field_index("leaks")
                    leaks = part.column(at).to_pylist()
                    for row, items in found.items():
                        leaks[row] = leaks[row] + items
                    part = part.set_column(at, part.schema.field(at), pa.array(leaks, part.schema.field(at).type))
                yield part

    return search
