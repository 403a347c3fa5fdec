"""Clean a document table for training and pack it into sequences.

Each stage takes (spark, docs, data_dir), works on all documents its predecessor kept and
returns what it keeps. ``run`` writes every stage's result in the shared folder and hands
the files to the next one, so a failure never costs more than the stage it hits. All but the
last stage return the columns of ``documents``; the last returns one row per packed piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinscore.llm import decontamination, near_dedup, packing, substring_dedup, toxicity
from clinscore.storage import written


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without toxic passages, by a model of the labelled documents."""
    return toxicity.drop_toxic(docs, toxicity.trained(spark, data_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return substring_dedup.drop_repeated_passages(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not give away benchmark passages."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus_pipeline")
    return docs
