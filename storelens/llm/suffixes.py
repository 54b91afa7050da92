"""Suffix arrays by two-stage sorting: order the suffixes of a text, and find what neighbours in that order share.

Only suffixes that are smaller than their successors are sorted by comparing text. Every other suffix follows from its
successor, which comes before it: one scan over the buckets of first letters, from the smallest on, puts it in place.
"""

from __future__ import annotations

import numpy as np

_WORD = 8


def _words(text: np.ndarray, beyond: int) -> np.ndarray:
    """The eight bytes from every position on as one number that sorts like them; zeros follow the text."""
    padded = np.concatenate((text, np.zeros(beyond + _WORD, np.uint8))).astype(np.uint64)
    for span in (1, 2, 4):
        padded = (padded[:-span] << np.uint64(8 * span)) | padded[span:]
    return padded


def _sorted_directly(places: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes at these places by their first ``depth`` bytes; only ties are compared further."""
    first = words[places]
    order = np.argsort(first, kind="stable")
    places, first = places[order], first[order]
    new = np.ones(len(places) + 1, bool)
    new[1:-1] = first[1:] != first[:-1]
    for done in range(_WORD, depth, _WORD):
        tied = np.flatnonzero(~(new[:-1] & new[1:]))
        if not len(tied):
            break
        group, word = np.cumsum(new[:-1])[tied], words[places[tied] + done]
        order = np.lexsort((word, group))
        places[tied], word = places[tied][order], word[order]
        new[tied[1:]] |= word[1:] != word[:-1]
    return places


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start of every suffix of the bytes, sorted by the first ``depth`` bytes of each; zeros count as following the text."""
    if not len(text):
        return np.zeros(0, np.int64)
    # Equal neighbours share their successor's kind, so the next change decides. The last suffix precedes nothing.
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    falls = np.append(text[change[:-1]] > text[change[:-1] + 1], True)
    larger = np.repeat(falls, np.diff(change, prepend=-1))
    direct = _sorted_directly(np.flatnonzero(~larger), _words(text, depth), depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([len(text) - 1]))
    result = []

    def induce(scanned: np.ndarray) -> None:
        result.append(scanned)
        before = scanned[scanned > 0] - 1
        before = before[larger[before]]
        letters = text[before]
        order = np.argsort(letters, kind="stable")
        before, letters = before[order], letters[order]
        cuts = np.flatnonzero(np.diff(letters)) + 1
        for part in np.split(before, cuts) if len(before) else ():
            waiting[text[part[0]]].append(part)

    for letter in range(256):
        while waiting[letter]:
            induce(waiting[letter].pop(0))
        if bounds[letter] < bounds[letter + 1]:
            induce(direct[bounds[letter] : bounds[letter + 1]])
    return np.concatenate(result)


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many leading bytes each suffix of the order shares with the one before it, up to ``most``; 0 for the first."""
    words, shared = _words(text, most), np.zeros(len(order), np.int64)
    pairs = np.arange(1, len(order))
    for done in range(0, most, _WORD):
        apart = words[order[pairs] + done] ^ words[order[pairs - 1] + done]
        shared[pairs] += _WORD - np.searchsorted(np.uint64(256) ** np.arange(_WORD, dtype=np.uint64), apart, "right")
        pairs = pairs[apart == 0]
    return np.minimum(shared, most)
