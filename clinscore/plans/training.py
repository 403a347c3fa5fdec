"""Training jobs: split, repair, fit, evaluate, select and save.

The usable rows (eight finite features, label 0 or 1) are split by a hash of the
record key, so the split is the same on any cluster layout. Zero repair uses training
means and is saved as the pipeline's first stage. Shared stages are fitted once; the
scaled training rows are persisted once and every candidate trains on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clinscore.operators import evaluation, models, prepare
from clinscore.plans.tables import csv_uploads, model_candidates, patient_records
from clinscore.schema import FEATURES, LABEL, ZERO_MISSING, usable
from clinscore.sources import uploads
from clinscore.storage import job_dir, model_dir

BEST = "best"


def usable_records(spark: SparkSession, data_dir: str, with_label: bool = True) -> DataFrame:
    """Rows with all eight features non-null and finite (and the label 0 or 1)."""
    return patient_records(spark, data_dir).where(usable(FEATURES, LABEL if with_label else None))


def model_path(spark: SparkSession, data_dir: str, name: str = BEST) -> str:
    return f"{model_dir(spark, data_dir)}/{name}"


def _leader_rows(board: DataFrame) -> DataFrame:
    return board.select(F.col("family").alias("model"), "auc", "is_best")


def train_and_select(
    spark: SparkSession,
    df: DataFrame,
    candidates,
    key="record_id",
    impute_scope: str = "train",
    seed: int = 42,
):
    """Split, repair, fit every candidate, rank them by test ROC-AUC.

    ``impute_scope='all'`` takes the fill values over all rows before the split (the
    original order, where test rows shape the fills); 'train' uses training rows only.
    Returns (leaderboard, fitted set); the caller releases the fitted set's cache.
    """
    k = F.col(key) if isinstance(key, str) else key
    flag = prepare.split_flag(k, seed)
    train, test = df.where(flag), df.where(~flag)
    if train.isEmpty():
        raise ValueError("no usable training rows: every feature must be finite and the label 0 or 1")
    fills = prepare.fill_values(df if impute_scope == "all" else train, ZERO_MISSING, include_zeros=True)
    fitted = models.fit_candidates(train, test, candidates, fills, FEATURES, LABEL, key=k)
    board = models.leaderboard(spark, fitted, LABEL)
    return board, fitted


def _train_save(spark: SparkSession, data_dir: str, df: DataFrame, key, impute_scope: str, name: str) -> DataFrame:
    board, fitted = train_and_select(spark, df, models.DEFAULT_CANDIDATES, key=key, impute_scope=impute_scope)
    try:
        best = board.where("is_best").first()["candidate_id"]
        models.save_model(fitted.models[best], model_path(spark, data_dir, name))
        board.write.mode("overwrite").parquet(f"{model_dir(spark, data_dir)}/{name}_leaderboard")
    finally:
        fitted.release()
    return _leader_rows(board)


def train_select_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression and the 100-tree forest, keep and save the better one."""
    return _train_save(spark, data_dir, usable_records(spark, data_dir), "record_id", "train", BEST)


def train_select_reference_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """As train_select_save, but with fill values over all usable rows, before the split."""
    return _train_save(spark, data_dir, usable_records(spark, data_dir), "record_id", "all", "reference_order")


def train_on_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and select on the rows ingested from uploaded CSV files.

    A row's key is 'upload_id-line_no'; repeated lines are kept as separate rows.
    """
    rows = uploads.ingest(csv_uploads(spark, data_dir)).where(usable(FEATURES, LABEL))
    key = F.concat_ws("-", F.col("upload_id").cast("string"), F.col("line_no").cast("string"))
    return _train_save(spark, data_dir, rows, key, "train", "upload")


def ensure_model(spark: SparkSession, data_dir: str):
    """The saved winner for these tables: loaded from disk, trained and saved when absent."""
    path = model_path(spark, data_dir)
    try:
        return models.load_model(spark, path)
    except FileNotFoundError:
        train_select_save(spark, data_dir)
        return models.load_model(spark, path)


def select_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the default candidates of the candidates table by test ROC-AUC."""
    cands = models.read_candidates(model_candidates(spark, data_dir), defaults_only=True)
    board, fitted = train_and_select(spark, usable_records(spark, data_dir), cands)
    fitted.release()
    return board.select("candidate_id", "name", "auc", "rank", "is_best")


def candidate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every candidate configuration on one split; save the best and the leaderboard."""
    cands = models.read_candidates(model_candidates(spark, data_dir))
    board, fitted = train_and_select(spark, usable_records(spark, data_dir), cands)
    try:
        best = board.where("is_best").first()["candidate_id"]
        models.save_model(fitted.models[best], model_path(spark, data_dir, "sweep_best"))
        board.write.mode("overwrite").parquet(f"{model_dir(spark, data_dir)}/sweep_leaderboard")
    finally:
        fitted.release()
    return board.select("candidate_id", "name", "family", "auc", "rank", "is_best")


def _fit_one(spark: SparkSession, data_dir: str, candidate):
    df = usable_records(spark, data_dir)
    flag = prepare.split_flag(F.col("record_id"), 42)
    train, test = df.where(flag), df.where(~flag)
    fills = prepare.fill_values(train, ZERO_MISSING, include_zeros=True)
    fitted = models.fit_candidates(train, None, [candidate], fills, FEATURES, LABEL)
    fitted.release()
    return fitted.models[candidate.candidate_id], test


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the unregularised logistic model on scaled features."""
    model, _ = _fit_one(spark, data_dir, models.DEFAULT_CANDIDATES[0])
    return spark.createDataFrame(models.coefficients(model, FEATURES), "term string, coefficient double")


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probabilities of the 100-tree forest for each distinct test record."""
    model, test = _fit_one(spark, data_dir, models.DEFAULT_CANDIDATES[1])
    scored = models.score(prepare.dedupe(test), model, FEATURES, keep=["record_id"])
    return scored.select("record_id", "prediction", "p_positive")


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """is_train per distinct record_id: hash('42', record_id) mod 100 < 80."""
    ids = patient_records(spark, data_dir).select("record_id").distinct()
    return ids.select("record_id", prepare.split_flag(F.col("record_id"), 42).alias("is_train"))


def assemble_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered feature vector of each usable row, as array<double>."""
    return prepare.assemble(usable_records(spark, data_dir), FEATURES, keep=("record_id",))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features divided by their training sample standard deviation, without centring."""
    df = usable_records(spark, data_dir)
    train = df.where(prepare.split_flag(F.col("record_id"), 42))
    return prepare.scale(train, df, FEATURES, keep=("record_id",))


def _feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    df = patient_records(spark, data_dir).where(F.col(LABEL).isin(0, 1))
    from clinscore.schema import finite

    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), finite(c).alias("score")) for c in FEATURES])
    return df.select(F.col(LABEL).alias("label"), F.inline(pairs)).where(F.col("score").isNotNull())


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of each raw feature as a score for the label, ties half."""
    return evaluation.roc_auc(_feature_scores(spark, data_dir), "score", "label", group="column_name")


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC of each feature from at most 1000 ordered score bins."""
    return evaluation.roc_auc_binned(_feature_scores(spark, data_dir), "score", "label", group="column_name")


def calibration_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Calibration of the saved winner on its held-out rows.

    The distinct test records (the ones the split kept out of training) are scored with
    the saved pipeline; per tenth of the class-1 probability the table gives the rows,
    the mean predicted probability and the observed positive rate. A well-calibrated
    model has the two close in every bin.
    """
    model = ensure_model(spark, data_dir)
    test = usable_records(spark, data_dir).where(~prepare.split_flag(F.col("record_id"), 42))
    scored = models.score(prepare.dedupe(test), model, FEATURES, keep=["record_id", LABEL])
    return evaluation.calibration_bins(scored, "p_positive", LABEL, bins)
