"""Batch scoring jobs with the saved winner of train_select_save.

The saved pipeline repairs zeros itself, so every job hands it raw measurements.
Scoring is a narrow map inside the JVM (no Python UDF); per-record jobs deduplicate on
record_id first, a shuffle on a near-unique key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from clinscore.functions.text import class_name, confidence, console_line, page_text
from clinscore.operators import evaluation, models, prepare
from clinscore.plans.tables import csv_uploads, spec
from clinscore.plans.training import ensure_model, train_and_select, usable_records
from clinscore.schema import CLASS_NAMES, FEATURES, LABEL
from clinscore.sources import uploads
from clinscore.storage import job_dir, model_dir
from clinscore.streaming.monitors import utc_day


def _scored_records(spark: SparkSession, data_dir: str, distinct: bool = True, keep=("record_id",)) -> DataFrame:
    model = ensure_model(spark, data_dir)
    rows = usable_records(spark, data_dir, with_label=False)
    if distinct:
        rows = prepare.dedupe(rows, "record_id")
    return models.score(rows, model, FEATURES, keep=list(keep))


def positive_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and class-1 probability per distinct usable record."""
    return _scored_records(spark, data_dir)


def confidence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, class-1 probability and the probability of the predicted class."""
    return _scored_records(spark, data_dir).withColumn("confidence", confidence())


def label_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and its display name from the spec's class names."""
    names = spec(spark, data_dir).class_names
    return _scored_records(spark, data_dir).select(
        "record_id", "prediction", class_name("prediction", names).alias("verdict")
    )


def prediction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows (repeats counted), predicted positives and negatives."""
    s = _scored_records(spark, data_dir, distinct=False)
    pos = F.count(F.when(F.col("prediction") == 1, 1))
    return s.agg(F.count(F.lit(1)).alias("total"), pos.alias("positive")).select(
        "total", "positive", (F.col("total") - F.col("positive")).alias("negative")
    )


def format_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live page's text (class-1 probability, 2 decimals) and the consumer's line (4)."""
    s = _scored_records(spark, data_dir).withColumn("confidence", confidence())
    return s.select(
        "record_id",
        "prediction",
        "p_positive",
        "confidence",
        page_text().alias("page_text"),
        console_line().alias("console_text"),
    )


def score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out records scored with the saved winner."""
    model = ensure_model(spark, data_dir)
    rows = usable_records(spark, data_dir).where(~prepare.split_flag(F.col("record_id"), 42))
    scored = models.score(prepare.dedupe(rows, "record_id"), model, FEATURES, keep=["record_id"])
    return scored.withColumn("confidence", confidence())


def threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each decision threshold catches and misses on the held-out records."""
    model = ensure_model(spark, data_dir)
    rows = usable_records(spark, data_dir).where(~prepare.split_flag(F.col("record_id"), 42))
    scored = models.score(prepare.dedupe(rows, "record_id"), model, FEATURES, keep=[LABEL])
    return evaluation.threshold_counts(scored, "p_positive", LABEL)


def score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every upload with its verdict, or why it has none.

    The result replaces the table of an earlier run. Lines that cannot be scored pass the
    model with zeros in the place of their features, so that one scan serves all lines; what it
    says about them is dropped.
    """
    model = ensure_model(spark, data_dir)
    lines = uploads.readings(csv_uploads(spark, data_dir))
    scored = models.score(lines.na.fill(0.0, list(FEATURES)), model, FEATURES, keep=["upload_id", "line_no", "status"])
    ok = F.col("status") == uploads.SCORED
    out = scored.select(
        "upload_id",
        "line_no",
        "status",
        F.when(ok, F.col("prediction")).alias("prediction"),
        F.when(ok, F.col("p_positive")).alias("p_positive"),
        F.when(ok, class_name("prediction", CLASS_NAMES)).alias("verdict"),
    )
    path = f"{model_dir(spark, data_dir)}/scored_uploads"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def batch_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct usable record scored, written as a table (replacing an earlier run)."""
    names = spec(spark, data_dir).class_names
    s = _scored_records(spark, data_dir, keep=("record_id", "site_code"))
    out = s.select(
        "record_id",
        "site_code",
        "prediction",
        "p_positive",
        confidence().alias("confidence"),
        class_name("prediction", names).alias("verdict"),
    )
    path = f"{model_dir(spark, data_dir)}/scored_records"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and select as the training job does, save the winner, and score with it and its saved copy.

    Returns both models' class and probability per distinct usable record; they must be equal.
    """
    board, fitted = train_and_select(spark, usable_records(spark, data_dir), models.DEFAULT_CANDIDATES)
    fitted.release()
    model = fitted.models[board.where("is_best").first()["candidate_id"]]
    path = f"{job_dir(spark, 'save_model')}/pipeline"
    models.save_model(model, path)
    rows = prepare.dedupe(usable_records(spark, data_dir, with_label=False), "record_id")
    keep = ["record_id"]
    for name, m in (("memory", model), ("loaded", models.load_model(spark, path))):
        added = {"prediction": f"prediction_{name}", "p_positive": f"p_{name}"}
        rows = models.score(rows, m, FEATURES, keep=[*keep, *FEATURES]).withColumnsRenamed(added)
        keep += added.values()
    return rows.select("record_id", "prediction_memory", "prediction_loaded", "p_memory", "p_loaded")


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved pipeline (training it first when none is saved) and score with it.

    One row per distinct usable record, as a check that the loaded pipeline is complete.
    """
    return _scored_records(spark, data_dir)


def score_drift_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting site and UTC day of recording: scored records, predicted positives,
    the mean class-1 probability, and how far that mean lies from the same day's mean
    over all sites.

    A site whose readings drift (a miscalibrated device, a changed intake) shows as a
    run of days with a large ``drift``. Distinct usable records are scored with the
    saved pipeline; the per-(site, day) sums combine map-side, so a site holding most
    of the rows never lands whole in one task, and the day mean is a window over that
    small aggregate.
    """
    scored = _scored_records(spark, data_dir, keep=("record_id", "site_code", "recorded_at"))
    per = scored.groupBy("site_code", utc_day("recorded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("prediction") == 1, 1)).alias("positives"),
        F.sum("p_positive").alias("_sum_p"),
    )
    day = Window.partitionBy("day")
    day_mean = F.sum("_sum_p").over(day) / F.sum("records").over(day)
    mean = F.col("_sum_p") / F.col("records")
    return per.select(
        "site_code",
        "day",
        "records",
        "positives",
        mean.alias("mean_p_positive"),
        day_mean.alias("day_mean_p_positive"),
        (mean - day_mean).alias("drift"),
    )
