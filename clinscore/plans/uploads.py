"""Jobs over uploaded CSV files: ingestion, rejects, per-file status and profiles."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from clinscore.operators import prepare, profile
from clinscore.plans.tables import csv_uploads
from clinscore.schema import FEATURES, LABEL
from clinscore.sources import uploads
from clinscore.storage import job_dir, model_dir
from clinscore.versions import KeyedTable

PROFILE_COLUMNS = (*FEATURES, LABEL)


def records_table(spark: SparkSession, data_dir: str) -> KeyedTable:
    """The records table that ingestion adds to, one per input folder."""
    return KeyedTable(spark, f"{model_dir(spark, data_dir)}/ingested_records", ("upload_id",))


def upload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows of every upload, added to the records table; rejects quarantined.

    Returns this run's accepted rows. An upload that the records table already has is
    replaced, so the job can be repeated.
    """
    lines = csv_uploads(spark, data_dir)
    out = job_dir(spark, "upload_ingest")
    # Both outputs come from one parse of the lines.
    parsed = uploads.parse_uploads(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        uploads.accepted_rows(parsed).write.parquet(f"{out}/accepted")
        uploads.rejected_rows(lines, parsed).write.parquet(f"{out}/quarantine")
    finally:
        parsed.unpersist()
    accepted = spark.read.parquet(f"{out}/accepted")
    records_table(spark, data_dir).replace(accepted, lines.select(F.col("upload_id").cast("bigint")))
    return accepted


def upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.rejects(csv_uploads(spark, data_dir))


def upload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.summary(csv_uploads(spark, data_dir))


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded file with its own header and column types, one row per cell."""
    return uploads.read_cells(csv_uploads(spark, data_dir))


def open_upload(spark: SparkSession, data_dir: str, upload_id: int | None = None) -> DataFrame:
    """One uploaded file as a table with its header's columns: the given one, else the first.

    It is an error if there is no such upload.
    """
    lines = csv_uploads(spark, data_dir)
    chosen = lines.agg(F.min("upload_id")).first()[0] if upload_id is None else upload_id
    if chosen is None:
        raise ValueError("there are no uploads")
    return uploads.read_upload(lines, int(chosen))


def explore_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column summary per accepted upload, also for an accepted upload with no rows."""
    lines = csv_uploads(spark, data_dir)
    rows = uploads.ingest(lines)
    stats = profile.describe(rows, PROFILE_COLUMNS, group_by=["upload_id"])
    accepted = uploads.headers(lines, PROFILE_COLUMNS).where("accepted").select(F.col("upload_id").cast("bigint"))
    # Every accepted upload gets one row per profiled column.
    frame = accepted.select("upload_id", F.explode(F.array(*[F.lit(c) for c in PROFILE_COLUMNS])).alias("column_name"))
    return frame.join(stats, ["upload_id", "column_name"], "left").select(
        "upload_id",
        "column_name",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "mean",
        "std",
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def upload_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that accepted upload lines would add more than once.

    Lines are compared by the values they bind to (features and label), so the same
    reading written with columns in another order, other spacing or another number
    format still counts as a repeat. One row per repeated record: its values, how many
    lines hold it, in how many uploads, and the first upload and line holding it. Run
    before ingestion, it shows what a dedupe on the records table would remove.
    """
    rows = uploads.ingest(csv_uploads(spark, data_dir))
    return prepare.repeats(rows, PROFILE_COLUMNS, "upload_id", "line_no").withColumnRenamed("sources", "uploads")
