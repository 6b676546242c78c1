"""Turn the raw documents into a training mix: filter, deduplicate, decontaminate, mix.

Each stage reads what the one before it kept, as a Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonlens.llm.decontaminate import drop_contaminated
from lessonlens.llm.quality import keep_good_documents
from lessonlens.llm.repeated_passages import drop_repeated_passages
from lessonlens.llm.simhash import drop_near_copies
from lessonlens.llm.source_mix import mixed_documents
from lessonlens.session import fresh_location
from lessonlens.sources.tables import table_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on all labels, accepts."""
    return keep_good_documents(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def single_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_copies(docs)


def single_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that an earlier document has."""
    return drop_repeated_passages(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    return mixed_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", single_documents),
    ("repeated_passages", single_passages),
    ("benchmark_overlap", unseen_documents),
    ("source_mix", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir`` and return the mix."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = fresh_location(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
