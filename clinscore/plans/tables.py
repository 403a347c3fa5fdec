"""The workload's tables, read from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinscore.schema import RecordSpec, read_spec
from clinscore.storage import table_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def patient_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled measurements, as stored (repeated rows included)."""
    return table(spark, data_dir, "patient_records")


def csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "csv_uploads")


def topic_messages_path(data_dir: str) -> str:
    return table_path(data_dir, "topic_messages")


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "topic_messages")


def consumer_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "consumer_commits")


def model_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "model_candidates")


def spec(spark: SparkSession, data_dir: str) -> RecordSpec:
    """The record schema from the feature_spec table (nine rows)."""
    return read_spec(spark, table_path(data_dir, "feature_spec"))
