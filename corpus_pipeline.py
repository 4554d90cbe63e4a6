"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)``. Its result is written as Parquet and
read again as the next stage's documents. The first four return the columns of the
``documents`` table, the last one the pieces of each sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtrail.llm import exact_dedup, language_id, mixing, packing, simhash
from adtrail.session import remove_own_folder, work_path


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language can be told."""
    return language_id.drop_unidentified(docs)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with equal text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with near-equal fingerprints."""
    return simhash.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that the sources follow their target weights."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into sequences."""
    return packing.pack(docs)


STAGES = [
    ("language", known_languages),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder of tables."""
    docs, before = spark.read.parquet(f"{tables_dir}/documents.parquet"), None
    for name, stage in STAGES:
        out = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(out)
        docs = spark.read.parquet(out)
        if before:
            remove_own_folder(spark, before)
        before = out
    return docs
