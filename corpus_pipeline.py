"""Prepare a document table for training: filter, de-duplicate, decontaminate and tokenise it.

``STAGES`` lists the steps in order.  Each takes the documents that the one before kept, and
``run`` writes every step's result to the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlytics.llm import bpe, decontamination, exact_dedup, quality, simhash
from reachlytics.llm.queries import quality_model, vocabulary_path
from reachlytics.sources.workspace import run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality model scores below 0.5."""
    score = _free(docs, "score")
    return quality.score_quality(docs, quality_model(spark, data_dir), score=score).where(F.col(score) >= 0.5).drop(score)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of texts; drop documents that mostly consist of them."""
    return decontamination.remove_overlaps(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``token_ids``, the byte-level BPE tokens of each text."""
    return bpe.encode(docs, bpe.share(spark, bpe.Vocabulary.from_file(vocabulary_path())))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_duplicates),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _free(docs: DataFrame, name: str) -> str:
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name
