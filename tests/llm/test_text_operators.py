"""Operators on documents, against brute force, exact round trips and rows with nothing in them. All texts are made up."""

from __future__ import annotations

import base64
import json
import math
import os
import time
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storelens.llm import interpolation, languages, near_copies, pieces, quality, secrets, tiling

DOCS = "doc_id bigint, text string"


def words(seed: int, count: int, vocabulary: int = 4000) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(count)]


def shingle_set(text: str | None) -> set:
    found = (text or "").lower().split()
    width = min(5, len(found))
    return {tuple(found[i : i + width]) for i in range(len(found) - width + 1)} if found else set()


def test_near_copies_match_all_pairs(spark):
    base, texts = words(1, 120), [None, "", "  ", "one two", "ONE two", "one three"]
    for k in range(60):  # copies with up to eight words changed, so that many pairs lie near the limit
        copy, draw = list(base), random.Random(k)
        for _ in range(k % 9):
            copy[draw.randrange(120)] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(k, 80)) for k in range(100, 110)] + [" ".join(base)] * 5
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("node", F.lit("clash"))
    rows = {r.doc_id: r for r in near_copies.group_near_copies(docs).collect()}
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert all(rows[i].n_shingles == len(sets[i]) and rows[i].kept == (group[i] == i) for i in rows)
    kept = near_copies.drop_near_copies(docs.unionByName(docs.limit(3)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_signatures_fit_the_limit():
    assert near_copies.signature(85) == near_copies.Signature(bands=40, rows=8, differing=46)
    for percent in (1, 30, 50, 80, 95, 100):
        form, similarity = near_copies.signature(percent), min(percent, 99) / 100
        assert (1 - similarity**form.rows) ** form.bands <= 3e-6
        assert form.differing > form.minima * (1 - similarity) / 2


def test_near_copies_at_a_lower_limit(spark):
    texts = []
    for k in range(0, 400, 2):  # pairs that share 80 % to 85 %: 4 or 5 changed words far apart, each in five of 236 shingles
        base = words(1000 + k, 240)
        copy = list(base)
        for n in range(4 + k % 4 // 2):
            copy[20 + 40 * n] = f"x{n}"
        one, other = shingle_set(" ".join(base)), shingle_set(" ".join(copy))
        assert 80 <= 100 * len(one & other) / len(one | other) < 85
        texts += [" ".join(base), " ".join(copy)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    assert sorted(r.doc_id for r in near_copies.drop_near_copies(docs, percent=80).collect()) == list(range(0, 400, 2))
    assert near_copies.drop_near_copies(docs).count() == 400


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 40)] + [(50, 51)], "node bigint, partner bigint")
    found = {r.node: r.component for r in near_copies.connected_components(links).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {50: 50, 51: 50}


def test_leaks_in_any_order_and_in_long_texts(spark):
    item = words(3, 40)
    shuffled = item[25:] + item[10:25] + item[:10]
    texts = {1: " ".join(item).upper(), 2: ", ".join(words(4, 3000) + shuffled + words(5, 3000)), 3: " ".join(item[:20]), 4: " ".join(words(6, 500)), 5: None, 6: ""}
    docs = spark.createDataFrame(list(texts.items()), DOCS).withColumn("leaks", F.lit(1))
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (10, " ".join(words(9, 30)))], "item_id bigint, text string")
    for block_bytes in (1 << 20, 100):  # one pass, and several
        found = {r.doc_id: r.leaks for r in tiling.find_leaks(docs, benchmark, block_bytes=block_bytes).collect()}
        assert {k: [(x.item_id, x.coverage) for x in v] for k, v in found.items()} == {1: [(7, 1.0)], 2: [(7, 1.0)], 3: [], 4: [], 5: [], 6: []}


def test_leaks_with_short_sentences_in_another_order(spark):
    item, sizes = words(3, 60), [3, 4, 6, 3, 4, 7, 3, 4, 3, 8, 4, 3, 5, 3]
    sentences = [item[sum(sizes[:k]) : sum(sizes[: k + 1])] for k in range(len(sizes))]
    backwards = [w for sentence in reversed(sentences) for w in sentence]
    scrambled = random.Random(1).sample(item, 60)
    texts = {
        1: words(4, 900) + backwards + words(5, 900),
        2: words(6, 900) + item[13:20] + scrambled + words(7, 900),  # one passage, and all words in no order
        3: words(8, 900) + item[13:20] + words(9, 900) + [w for sentence in sentences if len(sentence) < 5 for w in sentence[:2]],
    }
    docs = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()], DOCS)
    found = tiling.find_leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id bigint, text string"))
    assert {r.doc_id: [(x.item_id, x.coverage) for x in r.leaks] for r in found.collect()} == {1: [(7, 1.0)], 2: [], 3: []}


def _der(tag: int, content: bytes) -> bytes:
    size = bytes([len(content)]) if len(content) < 128 else bytes([0x82]) + len(content).to_bytes(2, "big")
    return bytes([tag]) + size + content


def test_secrets_are_confirmed_by_structure():
    # Made-up numbers in the form of an RSA key, and a made-up token.
    key = _der(0x30, b"".join(_der(2, bytes([n]) * size) for n, size in enumerate((1, 64, 3, 64, 32, 32, 32, 32, 32))))
    encoded = base64.b64encode(key).decode()

    def part(value: dict) -> str:
        return base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")

    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'x'})}.c2lnbmF0dXJl"
    assert secrets.secret_spans(f"a {encoded} b") == [("key", 2, 2 + len(encoded))]
    assert secrets.secret_spans(f"é {key.hex()}")[-1] == ("key", 2, 2 + 2 * len(key))
    assert secrets.secret_spans(f"a {encoded[:-8]} b") == []  # lengths no longer fit
    assert secrets.secret_spans(f"see {token}.") == [("jwt", 4, 4 + len(token))]
    assert secrets.secret_spans(token.replace(part({"alg": "HS256"}), part({"typ": "x1"}))) == []
    assert secrets.secret_spans('Password: "hunter22" token=abc AKIA' + "A" * 16) == [("assign", 0, 19), ("access", 31, 51)]
    assert secrets.secret_spans(None) == secrets.secret_spans("") == []
    assert secrets.mask("x secret=abcdef0123456789abcdef0123 y", "#") == "x # y"


def test_keys_over_indented_and_escaped_lines():
    # Made-up bytes in the form of an RSA key and of an OpenSSH key.
    der = _der(0x30, b"".join(_der(2, bytes([n]) * size) for n, size in enumerate((1, 64, 3, 64, 32, 32, 32, 32, 32))))
    fields = [b"none", b"none", b"", None, b"\7" * 51, b"\5" * 136]
    openssh = b"openssh-key-v1\0" + b"".join((1).to_bytes(4, "big") if f is None else len(f).to_bytes(4, "big") + f for f in fields)
    for key in (der, openssh):
        encoded = base64.b64encode(key).decode()
        lines = [encoded[i : i + 64] for i in range(0, len(encoded), 64)]
        for gap in ("\n", "\r\n", "\n    ", " \r\n\t", r"\n", r"\r\n", r"\\n"):
            before, body = f"key: |{gap}-----BEGIN PRIVATE KEY-----{gap}", gap.join(lines)
            text = f"{before}{body}{gap}-----END PRIVATE KEY-----{gap}more words"
            assert secrets.secret_spans(text) == [("key", len(before), len(before) + len(body))], gap
            assert secrets.secret_spans(f"{before}{body[:-8]}{gap}-----END") == []
        assert secrets.secret_spans(f"MAINTENANCEANDMORE \n {encoded}") == [("key", 21, 21 + len(encoded))]
        assert secrets.secret_spans(f"n{encoded}") == []


def test_repetitive_texts_are_searched_in_linear_time():
    # Made-up text: parts of tokens, and base64 lines that each could begin a key.
    line = "MIIB" + "AgEA" * 15
    started = time.monotonic()
    assert secrets.secret_spans("ey" * 1_000_000) == secrets.secret_spans(f"{line}\n" * 30_000) == []
    assert time.monotonic() - started < 20


def test_leaks_in_scripts_without_spaces(spark):
    item = "水在标准大气压下的沸点是多少摄氏度？请选择正确的答案。"
    texts = [f"今天的新闻：{item}明天再见。", f"序言 {item[17:]} 然后 {item[:17]}", "水在标准的容器里。请选择正确的容器，然后告诉我们今天的答案是什么。", "ไทย"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    found = tiling.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found} == {0: [7], 1: [7], 2: [], 3: []}


def test_columns_named_like_helpers_stay(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en", "a", True), (2, "der Hund und die Katze", "de", "b", False)], "doc_id long, text string, lang string, Lowered_Text string, has_letter boolean")
    items = spark.createDataFrame([(7, "the cat and the dog")], "item_id long, text string")
    for result in (languages.identify(docs, languages.fit(docs)), tiling.find_leaks(docs, items)):
        assert result.columns[:5] == docs.columns
        assert sorted(result.select(docs.columns).collect()) == sorted(docs.collect())


def test_pieces_come_back_exactly_and_in_proportion(spark):
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["", None, " ", "  two  spaces ", "▁x▁ 漢字\n\n\U0001f600 ünï\t\r\n", "y" * 5000, "The cat sat."]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("pieces", F.lit("clash"))
    encoded = pieces.encode(docs, vocabulary)
    decoded = {r.doc_id: r for r in pieces.decode(encoded, vocabulary).collect()}
    assert [decoded[i].decoded for i in range(len(texts))] == texts
    again = {r.doc_id: r.pieces for r in pieces.encode(docs.repartition(5), vocabulary).collect()}
    assert again == {i: r.pieces for i, r in decoded.items()}

    weight = {text: w for text, _, w in vocabulary.weights}
    text_of = {i: text for text, i, _ in vocabulary.weights}

    def ways(rest: str):
        if not rest:
            yield (), 1.0
        for k in range(1, len(rest) + 1):
            if rest[:k] in weight:
                yield from (((rest[:k], *tail), weight[rest[:k]] * w) for tail, w in ways(rest[k:]))

    exact = dict(ways(" ander"))
    rows = pieces.encode(spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("ander").alias("text")), vocabulary).collect()
    drawn = Counter(tuple(text_of[i] for i in r.pieces) for r in rows)
    assert all(abs(drawn[way] / 20000 - w / sum(exact.values())) < 0.015 for way, w in exact.items())


def test_language_model_scores_match_plain_counts(spark):
    texts = ["a b a b C", "a b", None, "", "x\ty A", "a b a"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("group", F.lit("clash"))
    rows = {r.doc_id: r for r in interpolation.score_documents(docs, F.col("doc_id") < 5).collect()}
    tokens = [(t or "").lower().split() + [None] for t in texts]
    counts = Counter(w for t in tokens[:5] for w in t)
    total = sum(counts.values())
    for i, found in enumerate(tokens):
        expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in found)
        assert rows[i].base_score == pytest.approx(expected)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(found), sum(w in counts for w in found), total)
        assert rows[i].held_out == (i == 5) and rows[i].score < 0


def test_mixture_weights_follow_the_better_estimate():
    import numpy as np

    many = np.full(500, 100)
    weights = interpolation.learn_weights(many // 2, many, np.full(500, 1), 1000, 100000)
    assert weights[interpolation.frequency_range(many[:1])][0].argmax() == 0
    assert weights[0][0] == 0


def test_held_out_languages_and_quality(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = languages.identify(docs.where(held), languages.fit(docs.where(~held)))
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    model = quality.fit(docs, labels.where(~held), "quality")
    scored = quality.score_quality(docs.join(labels.where(held), "doc_id"), model)
    assert scored.agg(F.avg(((F.col("score") >= 0.3).cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.95


def test_copies_count_once_in_the_language_sample(spark):
    labelled = spark.range(3000).select(F.concat(F.lit("text "), F.greatest(F.col("id") - 2990, F.lit(0))).alias("text"), F.lit("en").alias("lang"))
    assert languages._sample(labelled, 600, 0).count() == 10  # a text with 2,991 copies, and nine others


def test_texts_without_letters_and_missing_models(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "ok")], DOCS)
    for model in (None, languages.fit(docs.withColumn("lang", F.lit("en")))):
        found = {r.doc_id: r.lang_pred for r in languages.identify(docs, model).collect()}
        assert [found[i] for i in (1, 2, 3)] == ["und"] * 3 and found[4] == ("und" if model is None else "en")
    assert {r.score for r in quality.score_quality(docs, None).collect()} == {0.5}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert languages.fit(docs.withColumn("lang", F.lit("en"))) is None
    assert near_copies.group_near_copies(docs).count() == 0
    assert tiling.find_leaks(docs, items).count() == secrets.find_secrets(docs).count() == secrets.mask_secrets(docs).count() == 0
    assert interpolation.score_documents(docs, F.lit(True)).count() == 0
