"""The corpus pipeline: from raw documents to token ids in five stages.

Each stage is a function of (spark, docs, tables folder) that works on all its predecessor kept.
``run`` writes each stage's result as Parquet and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import (decontaminate, near_duplicates, piece_tokenizer, quality,
                            secret_scan)
from campusflow.llm.queries import tokenizer_model
from campusflow.llm.storage import store


def _counted(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as it is after a change of texts."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.judge(docs, out="_quality").where("_quality.kept").drop("_quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of benchmark items, and drop documents that are mostly such passages."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return _counted(decontaminate.remove_benchmark(docs, benchmark))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    forest = secret_scan.train_forest(secret_scan.made_findings(spark))
    return _counted(secret_scan.redact_secrets(docs, forest))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of each text."""
    return piece_tokenizer.encode(docs, tokenizer_model())


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate join", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark),
    ("secret scan", redact_secrets),
    ("token encoding", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, root))
    return docs
