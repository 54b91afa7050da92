"""The corpus pipeline on a data folder with added rows that its stages must drop, change or leave alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storelens.llm import pieces
from storelens.llm.queries import default_piece_model

COPY, NO_TEXT, EMPTY, DIGITS, LEAK, SECRET = range(10**9, 10**9 + 6)


def test_stages_take_effect(spark, data_root, tmp_path):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    benchmark = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    source = docs.where("lang = 'en' and n_chars > 1000").orderBy("doc_id").first()
    item = benchmark.orderBy(F.length("text").desc(), "item_id").first().text
    backwards = " ".join(reversed(source.text.split()))  # the same words in no known order
    # Made up: the password guards nothing.
    texts = {COPY: source.text, NO_TEXT: None, EMPTY: "", DIGITS: "12 34 !?", LEAK: item, SECRET: f"{backwards} password: hunter2222"}
    added = spark.createDataFrame([(i, t, None, None, None) for i, t in texts.items()], docs.schema)
    docs.unionByName(added).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "pieces"]
    rows = {r.doc_id: r for r in pieces.decode(result, pieces.load_vocabulary(default_piece_model())).collect()}
    assert set(texts) & set(rows) == {SECRET}
    assert rows[SECRET].text == f"{backwards} <secret>" and rows[SECRET].lang == "en" and rows[SECRET].n_chars == len(rows[SECRET].text)
    assert all(r.decoded == r.text for r in rows.values())
    assert len(rows) > 0.5 * docs.count()


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, small_dir, stage):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("false")
    assert stage(spark, docs, small_dir).count() == 0


def test_near_copies_go_from_four_fifths_on(spark, small_dir):
    words = [f"w{i}" for i in range(100)]
    edited = [f"x{i}" if i in (20, 50) else w for i, w in enumerate(words)]  # 86 of 106 shingles in common: 81 %
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited))], "doc_id bigint, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, small_dir).collect()] == [1]
