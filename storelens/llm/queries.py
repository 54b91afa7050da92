"""The operators applied to the corpus tables of a data folder: ``documents``, ``pages``, ``labels``, ``benchmark`` and ``embeddings``.

Every function takes a session and the folder, and returns its result over whole tables. Where a model is learned, rows
are held out by a checksum of their key, so that results can be judged on rows the model never saw.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import collocations, hard_negatives, hosts, interpolation, languages, near_copies, neighbours, passages, pieces, quality, secrets, tiling

URL_RULES = (
    hosts.Rule("allow", "org"),
    hosts.Rule("block", "example.org", "/es/"),
    hosts.Rule("block", "example.org", "/en/1"),
    hosts.Rule("allow", "com", "/fr/"),
    hosts.Rule("block", "com", "/de/"),
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def fold(key: str, folds: int) -> Column:
    """A row's fold: the CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them: doc_id, held_out, lang_pred, score."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = languages.fit(docs.where(fold("doc_id", 4) != 2))
    return languages.identify(docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "text"), model).drop("text")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rules and host reputation: page_id, host, path, rule, verdict, share, lower_bound.

    A page's URL ends in the id of the document it holds; the document's quality and toxicity labels are its outcome.
    """
    pages = _read(spark, folder, "pages").select("page_id", "url", F.regexp_extract("url", r"/(\d{1,18})(?:[^/\d]|/?$)", 1).try_cast("bigint").alias("doc_id"))
    labels = _read(spark, folder, "labels")
    outcome = (F.col("quality") == 0) | (F.col("toxic") == 1)
    outcomes = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.bool_or(outcome).alias("bad"))
    return hosts.judge_urls(pages.join(outcomes, "doc_id", "left"), URL_RULES)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the pattern kinds, a digest of their spans, and all spans as text."""
    found = secrets.find_secrets(_read(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    plain = F.filter("secrets", lambda s: s["kind"].isin(*secrets.PATTERN_KINDS))
    return found.select("doc_id", *map(count, secrets.PATTERN_KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that each document holds: doc_id, leaked, coverage (the highest) and the (item_id, coverage) list."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = tiling.find_leaks(docs, _read(spark, folder, "benchmark"))
    highest = F.coalesce(F.array_max("leaks.coverage"), F.lit(0.0))
    return found.select("doc_id", (F.size("leaks") > 0).alias("leaked"), highest.alias("coverage"), "leaks")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copies among the documents: doc_id, n_shingles, component_id and kept (one document of each group)."""
    return near_copies.group_near_copies(_read(spark, folder, "documents"))


def sampled_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back: doc_id, n_pieces, restored, pieces."""
    vocabulary = pieces.load_vocabulary(model_file or default_piece_model())
    encoded = pieces.encode(_read(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    decoded = pieces.decode(encoded, vocabulary)
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("restored"), "pieces")


def default_piece_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, by a model of nine tenths of them and by plain word counts."""
    return interpolation.score_documents(_read(spark, folder, "documents"), fold("doc_id", 10) != 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones: doc_id, held_out, score, predicted."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    labels = _read(spark, folder, "labels").where(fold("doc_id", 5) != 0).select("doc_id", "quality")
    model = quality.fit(docs, labels, "quality")
    scored = quality.score_quality(docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one: query_id, rank, vec_id, score (Euclidean distance)."""
    vectors = _read(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    found = passages.remove_repeated_passages(_read(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def hard_negatives_of_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector: anchor_id, positive_id, rank, negative_id and both scores.

    Every seventh row gets the label after its own first, so that near vectors of another label exist.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _read(spark, folder, "embeddings").withColumn("label", label)
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents: lang, rank, phrase, a, l, r, n, score."""
    found = collocations.mine_phrases(_read(spark, folder, "documents"))
    return found.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
