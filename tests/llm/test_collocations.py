"""Phrase mining against a version that counts every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from storelens.llm import collocations
from storelens.llm.collocations import mine_phrases
from storelens.llm.packing import unpack, unpack_sorted

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def by_counting_all(rows: list[tuple], least: int, first: int, longest: int = 5) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {p[i:j] for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= count[p[i:j]]}
        scored = []
        for phrase, a in phrases.items():
            if phrase not in covered:
                score, k = min((1000 * a * totals[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase), count[phrase[:k]], count[phrase[k:]]))
        result += [(lang, i, p, -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:first], 1)]
    return sorted(result)


@pytest.mark.parametrize(("least", "first"), [(5, 2000), (15, 7), (100_000, 5)])
def test_phrases_equal_those_of_a_full_count(spark, least, first):
    draw = random.Random(1)
    words = ["The", "cat", "ÉTÉ", "été", "of", "a b", "x\x0by", " z", "日本", "new", "york", "New York City", "in the USA today"]
    parts = [" ", " ", " ", "  ", "\t", ", ", ".\n", "!", ""]
    rows = [(draw.choice(["en", "en", "de", None]), "".join(draw.choice(words) + draw.choice(parts) for _ in range(draw.randrange(60)))) for _ in range(300)]
    rows += [("en", None), (None, None), ("fr", ""), ("en", "x" * 5000 + " y"), ("q", "a " * 3000), rows[0]]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, key int").repartition(4)
    assert sorted(map(tuple, mine_phrases(docs, least=least, first=first).collect())) == by_counting_all(rows, least, first)


def test_no_documents_have_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_a_task_tells_the_parts_of_a_phrase_once():
    class Every:
        def may_hold(self, keys):
            return np.ones(len(keys), bool)

    phrases = np.array([7, 8, 7, 9], np.uint64)
    found = [(None, None, phrases, phrases + np.uint64(10), phrases + np.uint64(20))] * 3
    rows = [row for batch in collocations._parts(iter(found), Every()) for row in batch.to_pylist()]
    assert sorted(row["phrase"] for row in rows) == [7, 8, 9] and all(row["left"] == row["phrase"] + 10 for row in rows)


def test_counts_of_rare_phrases_take_few_bytes():
    """Nearly all phrases are rare, and their counts are what is exchanged between tasks."""
    phrases = np.random.default_rng(3).integers(0, 2**64, 1 << 20, dtype=np.uint64)
    (counted,) = collocations._count_groups(9)(iter([(None, None, phrases, None, None)]))
    assert counted.nbytes < 2.5 * len(phrases)


def test_a_task_adds_up_the_counts_of_frequent_phrases():
    phrases = np.arange(1000, dtype=np.uint64) << np.uint64(50)
    (counted,) = collocations._counted(iter([phrases] * 5), 1)
    assert unpack_sorted(counted["phrases"][0].as_py()).tolist() == phrases.tolist() and set(unpack(counted["counts"][0].as_py())) == {5}
