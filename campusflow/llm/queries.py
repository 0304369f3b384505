"""Ready-to-run corpus jobs of (spark, tables folder) over the tables ``documents``, ``pages``
and ``benchmark``. Each returns the results of one operator in a compact form that can be
compared between runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.llm import (byte_tokenizer, decontaminate, language_model, licenses, main_text,
                            near_duplicates, personal_data, phrases, piece_tokenizer, quality,
                            repeats, secret_scan, target_sampling)

TOKENIZER = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_multi_50k.tiktoken"


def tokenizer_model(folder: str | None = None) -> bytes:
    """The tokenizer model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return piece_tokenizer.read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"],
                                                   TOKENIZER))


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per document, where licence notices stand and which licences it names."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = F.col("license")
    words = F.transform(found["places"], lambda p: p["word"])
    return licenses.scan_licenses(docs).select(
        "doc_id", found["n_words"].alias("n_words"),
        F.size(words).cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(
            F.transform(found["places"], lambda p: p["label"]))), ",").alias("base_labels"),
        F.array_join(found["labels"], ",").alias("labels"), found["score"].alias("score"),
        found["restriction"].alias("restriction"))


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document, digests of its token ids and of the text they decode to."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = tokenizer_model()
    coded = piece_tokenizer.decode(piece_tokenizer.encode(docs, model), model)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words repeat benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    found = F.col("benchmark_hits")
    hit = decontaminate.n_hit(found)
    return decontaminate.scan_benchmark(docs, benchmark).select(
        "doc_id", found["n_words"].alias("n_words"), hit.alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the counts behind the quality rules and whether it is kept."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return quality.judge(docs).select("doc_id", *[f"quality.{n}" for n in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "good")])


def repeat_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words repeat passages of earlier documents, and a digest of the
    rest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many e-mail addresses, network addresses, card and phone numbers it
    holds, and all spans of personal data in it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    weights = personal_data.train(personal_data.training_texts(docs))
    found = personal_data.find_personal_data(docs, weights)
    spans = F.col("personal_data")
    sure = F.filter(spans, lambda s: s["sure"])

    def listed(some):
        return F.array_join(F.transform(some, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in personal_data.KINDS],
                        F.sha2(listed(sure), 256).alias("base_sha256"),
                        listed(spans).alias("spans"))


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the class of near-duplicates it belongs to and how many texts it links
    with."""
    return near_duplicates.near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per web page, its main text and the text's length."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def secret_findings(spark: SparkSession, root: str) -> DataFrame:
    """What looks like a secret in the documents, with the probability that it is one. Values
    are shown by their digest."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "source")
    forest = secret_scan.train_forest(secret_scan.made_findings(spark))
    return secret_scan.scan_secrets(docs, forest).select(
        "doc_id", "name", F.length("value").alias("length"),
        F.sha2("value", 256).alias("value_sha256"), "probability", "is_secret")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how well the rest of the corpus predicts its words."""
    return language_model.score_documents(spark.read.parquet(f"{root}/documents.parquet"))


def byte_digests(spark: SparkSession, root: str) -> DataFrame:
    """Per document, digests of its byte-level token ids and of the bytes they decode to."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER), "rb") as file:
        ranks = file.read()
    coded = byte_tokenizer.encode(docs, ranks)
    coded = byte_tokenizer.pack(byte_tokenizer.decode(coded, ranks))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2("packed", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def target_sample(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how much it looks like the benchmark, and its rank if it is drawn."""
    return target_sampling.resample(spark.read.parquet(f"{root}/documents.parquet"),
                                    spark.read.parquet(f"{root}/benchmark.parquet"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Per language, the two- and three-word phrases whose words belong together most."""
    return phrases.collocations(spark.read.parquet(f"{root}/documents.parquet"))
