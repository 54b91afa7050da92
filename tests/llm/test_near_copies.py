"""Near-copies where one id names two texts, against a comparison of all pairs."""

from __future__ import annotations

import random

from storelens.llm import near_copies


def test_texts_that_share_an_id_are_judged_each_by_its_own(spark):
    draw = random.Random(4)
    texts = [[f"w{draw.randrange(3000)}" for _ in range(150)] for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100 + i, [*t[:-1], "end"]) for i, t in enumerate(texts[:20])]  # near-copies
    rows += [(100, texts[25][1:]), (3, [f"x{i}" for i in range(50)]), (4, texts[4]), (200, texts[29])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")

    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for _, t in rows]
    part = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and part[a] != part[b]:
                part = [part[b] if p == part[a] else p for p in part]
    least = {p: min(i for (i, _), q in zip(rows, part, strict=True) if q == p) for p in part}
    expected = sorted((i, len(s), least[p], least[p] == i) for (i, _), s, p in zip(rows, sets, part, strict=True))
    assert sorted(map(tuple, near_copies.group_near_copies(docs).collect())) == expected

    kept = sorted((r.doc_id, r.text) for r in near_copies.drop_near_copies(docs).collect())
    assert kept == sorted({(i, " ".join(t)) for (i, t), p in zip(rows, part, strict=True) if least[p] == i})
