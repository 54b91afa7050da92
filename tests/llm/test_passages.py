"""Removal of repeated passages and its suffix sorting, against versions that look at every string."""

from __future__ import annotations

import random

import numpy as np
import pytest

from storelens.llm import passages
from storelens.llm.suffixes import common_prefixes, suffix_array


def test_suffix_array_sorts_suffixes_and_measures_common_prefixes():
    draw = np.random.default_rng(1)
    for _ in range(200):
        text = draw.integers(0, draw.integers(1, 5) + 1, draw.integers(0, 60)).astype(np.uint8)
        depth = int(draw.integers(1, 70))
        padded = text.tobytes() + bytes(depth)
        order = suffix_array(text, depth)
        assert sorted(order) == list(range(len(text)))
        found = [padded[i : i + depth] for i in order]
        assert found == sorted(found)
        for shared, one, other in zip(common_prefixes(text, order, depth)[1:], found, found[1:], strict=False):
            assert one[:shared] == other[:shared]
            assert shared == depth or one[shared] != other[shared]


def by_every_string(rows: list[tuple], width: int = passages.WIDTH) -> list[tuple]:
    first: dict[bytes, int] = {}
    for key, text in rows:
        content = (text or "").encode()
        for i in range(len(content) - width + 1 if key is not None else 0):
            first[content[i : i + width]] = min(first.get(content[i : i + width], key), key)
    result = []
    for key, text in rows:
        content = (text or "").encode()
        gone = [False] * (len(content) + 1)
        for i in range(len(content) - width + 1 if key is not None else 0):
            if first[content[i : i + width]] < key:
                gone[i : i + width] = [True] * width
        spans = []
        for i, removed in enumerate(gone):
            if removed and not (i and gone[i - 1]):
                spans.append([i, i])
            if removed:
                spans[-1][1] = i + 1
        result.append((key, len(content), [tuple(s) for s in spans], bytes(c for c, g in zip(content, gone, strict=False) if not g)))
    return sorted(result, key=str)


@pytest.mark.parametrize(("crowd", "varied"), [(passages.CROWD, passages.VARIED), (3, passages.VARIED), (3, 2)])
def test_repeated_passages_equal_a_search_for_every_string(spark, crowd, varied):
    draw = random.Random(3)
    words = ["alpha", "beta", "gämma", "x", "of", "\n", "日本語", "epsilon"]
    shared = [" ".join(draw.choice(words) for _ in range(60)) for _ in range(5)]
    rows: list[tuple] = []
    for key in range(90):
        text = " ".join(draw.choice(words) for _ in range(draw.randrange(30)))
        for _ in range(draw.randrange(3)):
            passage = draw.choice(shared)
            begin = draw.randrange(len(passage))
            text += passage[begin : begin + draw.randrange(150)] + draw.choice(words)
        rows.append((key, draw.choice([text, text, text, draw.choice(shared), "-" * draw.randrange(300), "ab c " * 40, None])))
    # Repeated rows, two texts under one key, and rows without a key.
    rows += [rows[3], (5, "other text " + shared[0]), (None, shared[1]), (None, None), (7, shared[2])]
    docs = spark.createDataFrame([(*r, "made up") for r in rows], "doc_id long, text string, version string").repartition(4)
    found = passages.remove_repeated_passages(docs, crowd=crowd, varied=varied).collect()
    assert sorted([(r.doc_id, r.n_bytes, [tuple(s) for s in r.removed], bytes(r.kept)) for r in found], key=str) == by_every_string(rows)


def test_no_documents_have_no_passages(spark):
    assert passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_passage_of_many_documents_is_not_stored_string_by_string(spark, monkeypatch):
    written, keep = [], passages.stored

    def noted(frame, purpose):
        written.append(keep(frame, purpose))
        return written[-1]

    monkeypatch.setattr(passages, "stored", noted)
    passage = "".join(chr(97 + i * i * i % 101 % 26) for i in range(400))
    docs = spark.createDataFrame([(i, f"{i:05d} {passage} {i:05d}") for i in range(200)], "doc_id long, text string")
    found = {r.doc_id: bytes(r.kept) for r in passages.remove_repeated_passages(docs, crowd=50).collect()}
    assert len(found[0]) == 412 and found[7] == b"000077"
    # Each document has over 100 different strings, but few stretches around one anchor.
    assert sum(frame.count() for frame in written) < 200 * 50
