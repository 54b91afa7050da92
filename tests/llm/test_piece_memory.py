"""Working memory of drawing segmentations."""

from __future__ import annotations

import random
import tracemalloc
from string import ascii_lowercase

import numpy as np

from storelens.llm import pieces
from storelens.llm.queries import default_piece_model


def test_memory_stays_small_where_every_word_is_new():
    draw = random.Random(5)
    text = " ".join("".join(draw.choices(ascii_lowercase, k=9)) for _ in range(100_000))
    vocabulary = pieces.load_vocabulary(default_piece_model())
    lattices = pieces.Lattices(vocabulary)
    tracemalloc.start()
    ids, bounds = lattices.encode([text], np.array([1]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert b"".join(vocabulary.contents[i] for i in ids).decode() == " " + text and bounds.tolist() == [0, len(ids)]
    assert peak < 100 << 20, peak >> 20
