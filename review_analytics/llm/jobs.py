"""Runnable jobs over a folder of text tables; each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from review_analytics.llm import (
    alignment,
    decontaminate,
    language_model,
    licenses,
    line_dedup,
    minhash,
    mixing,
    phrases,
    quality,
    secret_scan,
    simhash,
    token_counts,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark text, with the text's id."""
    return decontaminate.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log probability under a language model of the other folds' documents."""
    return language_model.score_held_out(_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document declares."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens by the vocabulary ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), vocabulary)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality figures, and whether the rules keep it."""
    return quality.quality_report(_table(spark, tables_dir, "documents"))


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document should be in a mix with the default language weights."""
    return mixing.document_rates(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's lines, how many of them other documents share, and a digest of what stays."""
    return line_dedup.line_dedup_digest(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document, in plain sight or encoded."""
    return secret_scan.scan_secrets(_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of documents that share four fifths of their word pairs."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document's tokens by two vocabularies in the folder that TOKENIZER_DIR names lie on each other."""
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    return alignment.alignment_digest(_table(spark, tables_dir, "documents"), *files)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words stick together most."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))
