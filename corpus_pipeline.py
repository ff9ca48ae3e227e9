"""From raw documents to packed training sequences, in four stages.

Each stage takes the documents that the one before kept, as a table of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listing_analytics.llm import near_duplicates, quality_model, quality_rules, sequence_packing
from listing_analytics.llm.corpus import documents, find_package, new_shared_dir


def drop_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    return quality_rules.keep_good(spark, docs, tables_dir)


def drop_by_score(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model finds more likely good than bad."""
    return quality_model.keep_likely_good(spark, docs, tables_dir)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's tokens, packed into sequences of 1024."""
    return sequence_packing.pack_texts(docs)


STAGES = [
    ("quality rules", drop_by_rules),
    ("quality model", drop_by_score),
    ("near duplicates", drop_near_duplicates),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to the shared folder."""
    find_package(spark)
    folder = new_shared_dir(spark, "corpus-pipeline")
    docs = documents(spark, tables_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
