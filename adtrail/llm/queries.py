"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (exact_dedup, html_extraction, language_id, lexical_search, lm_scoring, mixing, packing, personal_data, quality_rules,
               repeated_passages, secret_scan, simhash, source_divergence)
from .common import read


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify every document's language from its text, label and source."""
    return language_id.identify(language_id.document_evidence(read(spark, tables_dir, "documents")))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify every web page's language from its text, markup, address suffix and host."""
    found = language_id.identify(language_id.page_evidence(read(spark, tables_dir, "pages")))
    return found.withColumnRenamed("doc_id", "page_id")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents with equal text and choose the one that stays."""
    return exact_dedup.content_groups(read(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose fingerprints differ in few bits."""
    return simhash.near_groups(read(spark, tables_dir, "documents")).select(
        "doc_id", simhash.fingerprint_hex(F.col("fp")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan the order in which documents are read so that sources follow their target weights."""
    return mixing.schedule(mixing.draw(read(spark, tables_dir, "documents")))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packing.pack(read(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count repetition and symbols in every document and say which to keep."""
    return quality_rules.judge(read(spark, tables_dir, "documents"))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find passwords, keys and other secrets in every document."""
    found = secret_scan.scan(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a word-pair model of all documents."""
    return lm_scoring.score(read(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    found = html_extraction.extract(read(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages that repeat earlier text from every document."""
    found = repeated_passages.remove_repeats(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find e-mail and IP addresses, payment cards and phone numbers in every document."""
    found = personal_data.scan(read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the words that the sources of each language use."""
    return source_divergence.compare(read(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all documents for each benchmark item by the words they share."""
    return lexical_search.search(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
