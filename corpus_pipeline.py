"""Preparing a corpus of documents for training, stage by stage.

Every stage takes the documents that its predecessor kept.  Tables between stages
are Parquet, so a stage can be rerun alone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from typestats.llm.exact import drop_exact_copies
from typestats.llm.mixing import in_mixed_order
from typestats.llm.neardup import drop_near_copies
from typestats.llm.packing import pack
from typestats.llm.quality import drop_low_quality
from typestats.llm.tables import documents, written

# (source, weight) of the mixture to aim at; without rows every source weighs as much as its texts.
SOURCE_WEIGHTS: list[tuple[str | None, float]] = []


def target_weights(spark: SparkSession) -> DataFrame | None:
    """The weights that both the order of documents and the packed sequences keep."""
    return spark.createDataFrame(SOURCE_WEIGHTS, "source string, weight double") if SOURCE_WEIGHTS else None


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the table of quality rules."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: five-word shingles, similarity of 0.8 or more."""
    return drop_near_copies(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents in an order in which every stretch holds all sources at their weights."""
    return in_mixed_order(docs, target_weights(spark))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), target_weights(spark))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
