"""Exploring and training on a CSV file, with a default file in place of a missing choice.

The file may have more columns than the standard record: every numeric one is profiled, and the
model uses the standard features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinscore.operators import models, profile
from clinscore.plans.training import train_and_select
from clinscore.schema import FEATURES, LABEL, usable
from clinscore.sources.files import read_csv

NUMBERS = ("tinyint", "smallint", "int", "bigint", "float", "double")


def explore_table(records: DataFrame) -> dict[str, DataFrame]:
    """Column summary, rows per label value and correlations of every numeric column."""
    numeric = [c for c, kind in records.dtypes if kind in NUMBERS or kind.startswith("decimal")]
    if LABEL not in numeric:
        raise ValueError(f"the table lacks a numeric column {LABEL!r}")
    return {
        "summary": profile.describe(records, numeric),
        "classes": profile.class_counts(records, LABEL),
        "correlations": profile.correlation_pairs(records, numeric),
    }


def explore_file(spark: SparkSession, path: str | None, default: str | None = None) -> dict[str, DataFrame]:
    """``explore_table`` of the given CSV file, else of the default one."""
    return explore_table(read_csv(spark, path, default))


def train_table(records: DataFrame, model_path: str, candidates=models.DEFAULT_CANDIDATES) -> DataFrame:
    """Fit the candidates on a table without a key, save the best one and return the ranking.

    Rows are split by a hash of their values, so equal rows stay on one side and the split does not
    depend on where a row is read.
    """
    missing = [c for c in (*FEATURES, LABEL) if c not in records.columns]
    if missing:
        raise ValueError(f"the table lacks {', '.join(missing)}")
    rows = records.select(*[F.col(c).cast("double").alias(c) for c in (*FEATURES, LABEL)]).where(usable(FEATURES, LABEL))
    board, fitted = train_and_select(records.sparkSession, rows, candidates, key=F.to_json(F.struct(*FEATURES, LABEL)))
    try:
        best = board.where("is_best").first()["candidate_id"]
        models.save_model(fitted.models[best], model_path)
    finally:
        fitted.release()
    return board


def train_file(spark: SparkSession, path: str | None, model_path: str, default: str | None = None, candidates=models.DEFAULT_CANDIDATES) -> DataFrame:
    """``train_table`` on the given CSV file, else on the default one."""
    return train_table(read_csv(spark, path, default), model_path, candidates)
