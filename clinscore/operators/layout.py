"""Partition layout helpers.

A table stored as one large file with one row group is read by a single task; work
that is heavy per row (JSON parsing, iterative model fitting) then runs on one core
however large the cluster. ``spread`` redistributes such an input round-robin, and
leaves inputs that already have enough partitions alone, so a large table pays no
extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def parallelism(spark: SparkSession) -> int:
    return int(spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` partitions (default: the cluster's cores)."""
    want = min_partitions or parallelism(df.sparkSession)
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
