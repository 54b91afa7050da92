"""Whole texts of an Arrow batch as byte arrays: word bounds, word hashes and shingle hashes without a Python loop per word.

A word is a run of bytes outside a set of separators, so multi-byte characters stay whole. Hashes are 64 bits wide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: ASCII white space: tab to carriage return, and the space.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Bytes hashed at once: bounds the working memory for texts of any length.
SLICE = 1 << 20
#: Bytes of text that operators take from a batch at a time.
CHUNK = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 5


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte (A-Z as a-z), and the powers of the base and of its inverse."""
    letters = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    letters[65:91] = letters[97:123]
    powers = [np.cumprod(np.full(SLICE, base, np.uint64)) for base in (_BASE, pow(_BASE, -1, 2**64))]
    return letters, *powers


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Split a batch into runs of rows with about ``size`` bytes of text, each with its bytes and row offsets; NULL is empty."""
    texts = batch.column(column).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield batch.slice(first, last - first), content[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def unused_name(columns: Iterable[str], name: str) -> str:
    """The name, or the name with underscores added, whichever none of the columns has in any case of letters."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def word_bounds(content: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of words before each row (one more entry than rows).

    ``cuts`` are further bytes at which a word ends and the next begins.
    """
    if not len(content):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~separators[content]
    edge = np.zeros(len(content) + 1, bool)
    edge[offsets] = True
    if cuts is not None:
        edge[cuts] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, the same for A-Z and a-z."""
    letters, powers, inverses = _tables()
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = int(np.searchsorted(ends, at + SLICE - 1, "right"))
        if last == first:  # one word longer than a slice
            word = content[at : ends[first]].tobytes().lower()
            hashes[first] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            first += 1
            continue
        span = letters[content[at : ends[last - 1]]]
        span *= powers[: len(span)]
        sums = np.zeros(len(span) + 1, np.uint64)
        np.cumsum(span, out=sums[1:])
        begin = starts[first:last] - at
        hashes[first:last] = (sums[ends[first:last] - at] - sums[begin]) * inverses[begin]
        first = last
    return mix(hashes)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive words that lie in one row, and the position of each one's first word."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    count = len(hashes) - width + 1
    joined = np.zeros(count, np.uint64)
    for k in range(width):
        joined = joined * np.uint64(_BASE) + hashes[k : k + count]
    whole = np.ones(count, bool)
    for k in range(1, width):  # a row that begins after a shingle's first word cuts it
        cut = bounds[1:-1] - k
        whole[cut[(cut >= 0) & (cut < count)]] = False
    places = np.flatnonzero(whole)
    return mix(joined[places]), places


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each row's values along the first axis; rows without values get 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]))
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        sums[filled] = np.add.reduceat(values, bounds[filled], axis=0, dtype=np.float64)
    return sums
