"""SentencePiece encoding with sampled segmentations that a row's key reproduces, and lossless decoding.

The pieces that could make up a word form a lattice. Forward filtering sums the weight of all ways to reach each
position; backward sampling then draws a segmentation from the end, each in proportion to its weight. The lattices of a
batch's distinct words are built together, and walked together for all of its words. The random numbers come from the
row's key and the word's position, so a row gets the same pieces in any partitioning, on any retry.

Characters without a piece are written as their UTF-8 bytes, as are literal U+2581 characters (which pieces use for a
space), so every text comes back exactly.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count
from math import exp, log

import numpy as np
import pyarrow as pa
import pyarrow.compute
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.llm import textarrays

#: A word with the space before it, further spaces, or a line break. No piece joins a word with what follows it. Runs
#: without a space are cut after 48 characters, so a lattice has a bounded length.
_WORD = re.compile(r" ?[^ \n]{1,48}| {1,16}(?= )| |\n")
_BASE = 0x9E3779B97F4A7C15
#: Rows decoded at once, which bounds the working memory beside the batch itself.
_DECODED_ROWS = 500
#: Letters of distinct words whose lattices are built together. Edges are most of what a task holds, and this bounds them.
_LETTERS = 1 << 17
#: Weight of writing a character as bytes, where no piece ends with it.
_BYTES_WEIGHT = 1e-5


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by text (with plain spaces) with their weights, the id of each byte, and every id's bytes."""

    weights: tuple[tuple[str, int, float], ...]
    byte_ids: tuple[int, ...]
    contents: tuple[bytes, ...]


def load_vocabulary(path: str, smoothing: float = 1.0) -> Vocabulary:
    """Read a SentencePiece model file that has byte pieces.

    Unigram models give log probabilities. Models of merges give ranks instead, which stand for probabilities by Zipf's
    law: one over the rank. A higher ``smoothing`` favours likely segmentations, 0 makes all equally likely.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    byte_ids = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no piece for every byte, so it can't encode every text")
    special = {i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
    scores = {i: model.get_score(i) for i in ids if i not in special}
    ranked = all(score == int(score) for score in scores.values())
    texts = {i: model.id_to_piece(i).replace("▁", " ") for i in scores}
    contents = [texts.get(i, "").encode() for i in ids]
    for byte, i in byte_ids.items():
        contents[i] = bytes([byte])
    weights = tuple((texts[i], i, exp(smoothing * (-log(2 - score) if ranked else score))) for i, score in scores.items())
    return Vocabulary(weights, tuple(byte_ids[b] for b in range(256)), tuple(contents))


class Lattices:
    """Builds the lattices of many words at once and draws segmentations from them."""

    def __init__(self, vocabulary: Vocabulary):
        self.longest = max(len(text) for text, _, _ in vocabulary.weights)
        hashes = np.array([self._hash(text) for text, _, _ in vocabulary.weights])
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.array([i for _, i, _ in vocabulary.weights], np.int32)[order]
        self.weights = np.array([w for _, _, w in vocabulary.weights])[order]
        in_bucket = np.bincount(self._bucket(self.hashes), minlength=1 << 20)
        self.known, self.firsts, self.fullest = in_bucket > 0, (np.cumsum(in_bucket) - in_bucket).astype(np.int32), in_bucket.max()
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)

    @staticmethod
    def _bucket(hashes: np.ndarray) -> np.ndarray:
        """The first 20 bits of each hash."""
        return (hashes >> np.uint64(44)).astype(np.int64)

    def _hash(self, text: str) -> np.uint64:
        value = np.zeros(1, np.uint64)
        for letter in text:
            value = value * np.uint64(_BASE) + textarrays.mix(np.array([ord(letter)], np.uint64))
        return textarrays.mix(value)[0]

    def _edges(self, letters: np.ndarray, left: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Node before, node after, piece and weight of every edge. ``left``: letters from each one to its word's end."""
        found, values, scrambled = [], np.zeros(len(letters), np.uint64), textarrays.mix(letters.astype(np.uint64))
        at = np.arange(len(letters), dtype=np.int32)
        for length in range(1, self.longest + 1):
            at = at[left[at] >= length]
            values[at] = values[at] * np.uint64(_BASE) + scrambled[at + length - 1]
            hashes = textarrays.mix(values[at])
            buckets = self._bucket(hashes)
            likely = np.flatnonzero(self.known[buckets])
            begins, hashes, piece = at[likely], hashes[likely], self.firsts[buckets[likely]]
            for _ in range(1, self.fullest):  # the pieces of a bucket are in the order of their hashes
                piece = np.minimum(piece + (self.hashes[piece] < hashes), len(self.hashes) - 1)
            same = self.hashes[piece] == hashes
            begins, piece = begins[same], piece[same]
            found.append((nodes[begins], nodes[begins] + length, self.ids[piece], self.weights[piece]))
        reached = np.zeros(nodes[-1] + 2, bool)
        for _, after, _, _ in found:
            reached[after] = True
        bare = np.flatnonzero(~reached[nodes + 1])
        found.reverse()  # longest pieces first
        found.append((nodes[bare], nodes[bare] + 1, -1 - letters[bare].astype(np.int32), np.full(len(bare), _BYTES_WEIGHT)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def encode(self, texts: list[str | None], seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and where each text's begin."""
        numbers = defaultdict(count().__next__)  # a new word gets the next number
        words, bounds = array("i"), [0]
        for text in texts:
            if text:
                words.extend(map(numbers.__getitem__, _WORD.findall(" " + text)))
            bounds.append(len(words))
        if not words:
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        position = np.arange(len(words)) - np.repeat(bounds[:-1], np.diff(bounds))
        keys = textarrays.mix(np.repeat(seeds.astype(np.uint64), np.diff(bounds)) + position.astype(np.uint64))
        drawn, lengths = self._draw(list(numbers), np.frombuffer(words, np.int32), keys)
        starts = np.concatenate(([0], np.cumsum(lengths)))[bounds]
        return self._with_bytes(drawn, starts)

    def _draw(self, distinct: list[str], words: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A segmentation for every word: its pieces in reading order, and how many there are."""
        sizes = np.fromiter(map(len, distinct), np.int32, len(distinct))
        lengths, steps = np.zeros(len(words), np.int64), []
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _LETTERS, prepend=-1))
        for first, last in zip(cuts, [*cuts[1:], len(distinct)], strict=True):
            walking = np.flatnonzero((words >= first) & (words < last)).astype(np.int32)
            for step, (where, chosen) in enumerate(self._walk(distinct[first:last], sizes[first:last], words[walking] - first, keys[walking])):
                lengths[walking[where]] += 1
                steps.append((step, walking[where], chosen))
        lasts = np.cumsum(lengths) - 1
        drawn = np.empty(lengths.sum(), np.int32)
        for step, where, chosen in steps:
            drawn[lasts[where] - step] = chosen
        return drawn, lengths

    def _walk(self, distinct: list[str], sizes: np.ndarray, words: np.ndarray, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The last pieces of all words, then those before them, and so on: which words still have one, and its id."""
        letters = np.frombuffer("".join(distinct).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(sizes, dtype=np.int32)
        of_word = np.repeat(np.arange(len(distinct), dtype=np.int32), sizes)
        at = np.arange(len(letters), dtype=np.int32)
        before, after, ids, weights = self._edges(letters, ends[of_word] - at, at + of_word)
        order = np.argsort(after, kind="stable").astype(np.int32)
        before, after, ids, weights = before[order], after[order], ids[order], weights[order]

        first_nodes = ends - sizes + np.arange(len(distinct), dtype=np.int32)
        place = after - np.repeat(first_nodes, sizes + 1)[after]
        total = np.zeros(len(letters) + len(distinct))
        total[first_nodes] = 1.0
        by_place = np.argsort(place, kind="stable").astype(np.int32)
        cuts = np.searchsorted(place[by_place], np.arange(1, sizes.max() + 2))
        for a, b in zip(cuts, cuts[1:], strict=False):  # forward filtering: one letter further in every word
            edges = by_place[a:b]
            weights[edges] *= total[before[edges]]
            heads = np.flatnonzero(np.diff(after[edges], prepend=-1))
            total[after[edges[heads]]] = np.add.reduceat(weights[edges], heads)

        lows = np.searchsorted(after, np.arange(len(total) + 1))
        ranks = np.cumsum(np.diff(lows) > 0) - 1  # an edge's share is added to the number of nodes before its own
        shares = np.append(np.cumsum(weights / total[after]), np.inf)
        starts = np.zeros(len(total), bool)
        starts[first_nodes] = True
        step = 0
        walking, nodes = np.arange(len(words), dtype=np.int32), (first_nodes + sizes)[words]
        while len(walking):  # backward sampling: one piece further back in every word
            draw = (textarrays.mix(keys[walking] ^ np.uint64((step + 1) << 32)) >> np.uint64(11)) * 2.0**-53
            edges, aims = lows[nodes], ranks[nodes] + draw
            on = np.flatnonzero(shares[edges] <= aims)
            while len(on):  # a node's longest piece comes first and is mostly the likeliest, so few go on
                edges[on] += 1
                on = on[shares[edges[on]] <= aims[on]]
            edges = np.minimum(edges, lows[nodes + 1] - 1)
            yield walking, ids[edges]
            step += 1
            nodes = before[edges]
            more = ~starts[nodes]
            walking, nodes = walking[more], nodes[more]

    def _with_bytes(self, drawn: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each letter without a piece by its bytes' pieces."""
        bare = np.flatnonzero(drawn < 0)
        codes = [chr(-1 - code).encode() for code in drawn[bare].tolist()]
        repeats = np.ones(len(drawn), np.int64)
        repeats[bare] = [len(code) for code in codes]
        offsets = np.concatenate(([0], np.cumsum(repeats)))
        ids = np.repeat(drawn, repeats)
        ids[ids < 0] = self.byte_ids[np.frombuffer(b"".join(codes), np.uint8)]
        return ids, offsets[starts]


@lru_cache(maxsize=2)
def _lattices(vocabulary: Vocabulary) -> Lattices:
    """Kept between the tasks of a worker."""
    return Lattices(vocabulary)


def encode(docs: DataFrame, vocabulary: Vocabulary, key: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """The documents with ``pieces``, the piece ids of the whole text; NULL for NULL and empty for an empty text.

    The segmentation is drawn from ``seed`` and the row's key: repeated rows get the same one. A column ``pieces`` that
    the documents already have is replaced.
    """
    docs = docs.drop("pieces")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = _lattices(shared.value)
        at = len(docs_names)
        for batch in batches:
            for part, _, _ in textarrays.chunks(batch, text):
                texts = part.column(text)
                ids, bounds = lattices.encode(texts.to_pylist(), part.column(at).to_numpy())
                pieces = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32), mask=np.append(texts.is_null().to_numpy(zero_copy_only=False), False)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*part.columns[:at], pieces], [*docs_names, "pieces"])

    docs_names = docs.columns
    schema = T.StructType([*docs.schema.fields, T.StructField("pieces", T.ArrayType(T.IntegerType()))])
    return docs.select("*", F.xxhash64(F.lit(seed), F.col(key)).alias("row_seed")).mapInArrow(draw, schema)


def _texts(pieces: pa.ListArray, contents: pa.BinaryArray) -> pa.StringArray:
    """The text of each row's pieces, without the space that encoding put in front."""
    joined = contents.take(pieces.flatten())  # the bytes of all rows lie in one buffer, so a row's text is a range of it
    ends = np.cumsum(pyarrow.compute.fill_null(pyarrow.compute.list_value_length(pieces), 0).to_numpy())
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, np.int32)[np.concatenate(([0], ends)) + joined.offset]
    texts = pa.BinaryArray.from_buffers(pa.binary(), len(pieces), [None, pa.py_buffer(bounds), data]).cast(pa.string())
    return pyarrow.compute.if_else(pieces.is_valid(), pyarrow.compute.utf8_slice_codeunits(texts, 1), pa.scalar(None, pa.string()))


def decode(encoded: DataFrame, vocabulary: Vocabulary, into: str = "decoded") -> DataFrame:
    """The rows with the text that their ``pieces`` stand for, in a column ``into`` (replaced if it exists)."""
    encoded = encoded.drop(into)
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents = pa.array(shared.value.contents, pa.binary())
        for batch in batches:
            for first in range(0, len(batch), _DECODED_ROWS):
                part = batch.slice(first, _DECODED_ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns, _texts(part.column("pieces"), contents)], [*part.schema.names, into])

    return encoded.mapInArrow(join, T.StructType([*encoded.schema.fields, T.StructField(into, T.StringType())]))
