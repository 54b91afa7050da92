"""The language model against one that counts and learns on everything at once."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import interpolation
from storelens.llm.packing import pack, pack_sorted, unpack, unpack_sorted


def counts_of(texts: list[list[str]]) -> Counter:
    return Counter(k for words in texts for pair in zip(["", *words], [*words, ""], strict=True) for k in (pair, pair[1]))


def test_weights_are_learned_from_every_training_text(spark):
    draw = random.Random(3)
    common, rare = [f"w{i}" for i in range(30)], [f"r{i}" for i in range(3000)]
    texts = [" ".join(draw.choice(common if draw.random() < 0.8 else rare) for _ in range(draw.randrange(60))) for _ in range(300)]
    texts += [" ".join(common)] * 700  # copies tell nothing about new texts, so they are deleted together
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in interpolation.score_documents(docs, F.col("doc_id") % 10 != 0).collect()}

    folds = [r.fold for r in docs.orderBy("doc_id").select(F.pmod(F.xxhash64("text"), F.lit(interpolation.FOLDS)).alias("fold")).collect()]
    split = [t.split() for t in texts]
    training = [i for i in range(len(texts)) if i % 10]
    every = counts_of([split[i] for i in training])
    tokens, words = sum(len(split[i]) + 1 for i in training), sum(isinstance(k, str) for k in every)

    def entries(which: list[int], counts: Counter) -> np.ndarray:
        return np.array([(counts[a, b], counts[a], counts[b]) for i in which for a, b in zip(["", *split[i]], [*split[i], ""], strict=True)]).T

    deleted, elsewhere = [], []
    for fold in set(folds):
        own = [i for i in training if folds[i] == fold]
        if own:
            others = [i for i in training if folds[i] != fold]
            deleted.append(entries(own, counts_of([split[i] for i in others])))
            elsewhere.append(np.full(deleted[-1].shape[1], sum(len(split[i]) + 1 for i in others)))
    exact, elsewhere = np.concatenate(deleted, axis=1), np.concatenate(elsewhere)
    rounded = interpolation._counts_of(interpolation._kinds(*exact))
    for counts, tolerance in ((rounded, 1e-9), (exact, 0.02)):
        model = interpolation.Mixture(interpolation.learn_weights(*counts, words, elsewhere), words, tokens)
        for i in range(0, len(texts), 7):
            assert found[i].score == pytest.approx(np.log10(model.probabilities(*entries([i], every))).sum(), rel=tolerance)
            assert found[i].train_tokens == tokens


def test_packed_numbers_come_back():
    for values in ([], [0], [0, 0, 7], [1, 255, 256, 2**40, 2**63 + 5]):
        values = np.array(values, np.uint64)
        assert unpack(pack(values)).tolist() == unpack_sorted(pack_sorted(values)).tolist() == values.tolist()
