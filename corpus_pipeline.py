"""Prepare a corpus for training: known languages, one of each group of copies, no benchmark text, no secrets, in pieces.

Every stage takes the session, the documents that its predecessor kept and the data folder. All but the last return the
columns of ``documents``. ``run`` writes each stage's result to the shared checkpoint folder and reads it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import languages, near_copies, pieces, secrets, tiling
from storelens.llm.queries import default_piece_model
from storelens.llm.staging import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no language beats all others; ``lang`` becomes the one found.

    The model learns from the documents that name their language. If none does, nothing can be judged and all stay.
    """
    model = languages.fit(docs)
    if model is None:
        return docs
    found = languages.identify(docs, model).where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= 0.5))
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group that shares 80 % of its five-word shingles."""
    return near_copies.drop_near_copies(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold four fifths or more of a benchmark item, in whatever order."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return tiling.find_leaks(docs, benchmark).where(F.size("leaks") == 0).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts; no document is dropped."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``pieces``, the sampled piece ids of every text."""
    return pieces.encode(docs, pieces.load_vocabulary(default_piece_model()))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
