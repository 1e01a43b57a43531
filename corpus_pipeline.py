"""Prepares a corpus of documents for training: from raw documents to packed sequences.

Each stage takes the Spark session, the documents that the stage before has kept
and the folder of the input tables. ``run`` writes every stage's result as Parquet
before the next one reads it, so a lost executor never costs more than one stage.
Tables that a stage writes on its way are deleted when it ends, and the documents
between stages at the end of the run; only the last result stays.
Null texts, null ids, empty tables and extra columns are treated as each stage's
operator describes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.llm import exact_copies, language, mixing, near_copies, packing
from forumlens.sources.shared import fresh_folder, intermediate_tables


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are in none of the languages that labelled documents teach."""
    return language.keep_known_languages(docs, language.fit_languages(docs))


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares four of five runs of five words."""
    return near_copies.drop_near_copies(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents as often as the target weights of their sources ask for."""
    return mixing.take_mix(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, laid out in training sequences."""
    return packing.pack(docs, packing.byte_vocabulary())


STAGES = [
    ("known_languages", known_languages),
    ("without_copies", without_copies),
    ("without_near_copies", without_near_copies),
    ("mixed_sources", mixed_sources),
    ("packed", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    result = fresh_folder(spark, "prepared")
    with intermediate_tables(spark):
        for name, stage in STAGES:
            path = result if (name, stage) == STAGES[-1] else fresh_folder(spark, name)
            with intermediate_tables(spark):
                made = stage(spark, docs, root)
                made.write.parquet(path)
            docs = spark.read.schema(made.schema).parquet(path)
    return docs
