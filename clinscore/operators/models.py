"""Model fitting, scoring, comparison and persistence with MLlib pipelines.

A fitted pipeline is: zero repair (fill values as literals) -> assembler -> scaler ->
classifier. The first three stages are shared by every candidate, so they are fitted
once and the scaled training rows are persisted once; each classifier then trains on
that cached input. Test rows are likewise prepared once and scored by every candidate,
and all candidates are evaluated in one grouped AUC job.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from clinscore.operators.evaluation import roc_auc
from clinscore.operators.layout import spread
from clinscore.operators.prepare import assembler, model_inputs, scaler, zero_fill_stage
from clinscore.schema import FEATURES, LABEL
from clinscore.storage import path_exists
from clinscore.versions import Replaceable

LOGISTIC = "logistic_regression"
FOREST = "random_forest"

TRAIN_PARTITIONS = 32
"""Partitions of the training rows, whatever the number of cores; raise it for larger tables."""


@dataclass(frozen=True)
class Candidate:
    """One model configuration; settings of the other family are ignored."""

    candidate_id: int
    name: str
    family: str
    preference: int
    max_iter: int = 100
    reg_param: float = 0.0
    elastic_net: float = 0.0
    tol: float = 1e-6
    num_trees: int = 100
    max_depth: int = 5
    max_bins: int = 32
    seed: int = 42

    @staticmethod
    def from_row(r: Any) -> "Candidate":
        def pick(name, default):
            v = r[name]
            return default if v is None or v != v else v

        return Candidate(
            candidate_id=int(r["candidate_id"]),
            name=r["name"],
            family=r["family"],
            preference=int(r["preference"]),
            max_iter=int(pick("max_iter", 100)),
            reg_param=float(pick("reg_param", 0.0)),
            elastic_net=float(pick("elastic_net", 0.0)),
            tol=float(pick("tol", 1e-6)),
            num_trees=int(pick("num_trees", 100)),
            max_depth=int(pick("max_depth", 5)),
            max_bins=int(pick("max_bins", 32)),
            seed=int(pick("seed", 42)),
        )


# The two standard models: unregularised logistic regression and a 100-tree forest.
DEFAULT_CANDIDATES = (
    Candidate(1, LOGISTIC, LOGISTIC, 1),
    Candidate(2, FOREST, FOREST, 2),
)


def read_candidates(df: DataFrame, defaults_only: bool = False) -> list[Candidate]:
    """Candidate configurations from a model_candidates table (a small fixed table)."""
    if defaults_only:
        df = df.where(F.col("is_default"))
    return sorted((Candidate.from_row(r) for r in df.collect()), key=lambda c: c.candidate_id)


def classifier(c: Candidate, label: str):
    if c.family == LOGISTIC:
        return LogisticRegression(
            featuresCol="scaledFeatures",
            labelCol=label,
            maxIter=c.max_iter,
            regParam=c.reg_param,
            elasticNetParam=c.elastic_net,
            tol=c.tol,
            threshold=0.5,
            fitIntercept=True,
        )
    if c.family == FOREST:
        return RandomForestClassifier(
            featuresCol="scaledFeatures",
            labelCol=label,
            numTrees=c.num_trees,
            maxDepth=c.max_depth,
            maxBins=c.max_bins,
            impurity="gini",
            bootstrap=True,
            subsamplingRate=1.0,
            featureSubsetStrategy="auto",
            minInstancesPerNode=1,
            seed=c.seed,
        )
    raise ValueError(f"unknown model family: {c.family}")


@dataclass
class FittedSet:
    """Candidates fitted on one shared split, with their test scores."""

    models: dict[int, PipelineModel]
    candidates: list[Candidate]
    test_scores: DataFrame | None  # candidate_id, key, label, p_positive
    prefix: PipelineModel
    cached: list[DataFrame]

    def release(self) -> None:
        for d in self.cached:
            d.unpersist()


def _prepared(d: DataFrame, key, feats: list[str], label: str) -> DataFrame:
    k = F.col(key) if isinstance(key, str) else key
    return d.select(k.alias("_key"), *[F.col(c).cast("double").alias(c) for c in feats], F.col(label).cast("double").alias(label))


def fit_candidates(
    train: DataFrame,
    test: DataFrame | None,
    candidates,
    fills: dict[str, float | None],
    features=FEATURES,
    label: str = LABEL,
    key="record_id",
    spreads: dict[str, float] | None = None,
) -> FittedSet:
    """Fit every candidate on ``train``, sharing one repair/assemble/scale prefix.

    ``spreads`` are the repaired features' standard deviations, if they are known already.

    ``fills`` are the zero-repair values; they become the pipeline's first stage. The
    scaled training rows are persisted once and reused by every classifier; test rows
    are prepared once and scored by each model.
    """
    feats = list(features)
    fill = zero_fill_stage(fills)
    asm = assembler(model_inputs(feats, fills))
    train_in = _prepared(train, key, feats, label)
    if spreads is None:
        scaler_model = scaler().fit(asm.transform(fill.transform(train_in)))
    else:
        factors = [1 / spreads[c] if spreads[c] > 0 else 0.0 for c in feats]
        scaler_model = ElementwiseProduct(scalingVec=Vectors.dense(factors), inputCol="features", outputCol="scaledFeatures")
    prefix = PipelineModel([fill, asm, scaler_model])
    train_ready = prefix.transform(train_in).select("_key", label, "scaledFeatures")
    # A forest draws its samples partition by partition: with rows dealt and sorted by key, the
    # same data and seed give the same forest on any cluster.
    train_ready = train_ready.repartition(TRAIN_PARTITIONS, "_key").sortWithinPartitions("_key").persist(StorageLevel.MEMORY_AND_DISK)
    cached = [train_ready]
    models: dict[int, PipelineModel] = {}
    for c in candidates:
        m = classifier(c, label).fit(train_ready)
        models[c.candidate_id] = PipelineModel([fill, asm, scaler_model, m])
    scores = None
    if test is not None:
        test_ready = prefix.transform(_prepared(test, key, feats, label)).select("_key", label, "scaledFeatures")
        test_ready = spread(test_ready).persist(StorageLevel.MEMORY_AND_DISK)
        cached.append(test_ready)
        parts = [
            models[c.candidate_id]
            .stages[-1]
            .transform(test_ready)
            .select(
                F.lit(c.candidate_id).alias("candidate_id"),
                "_key",
                label,
                vector_to_array("probability").getItem(1).alias("p_positive"),
            )
            for c in candidates
        ]
        scores = parts[0]
        for p in parts[1:]:
            scores = scores.unionByName(p)
    return FittedSet(models, list(candidates), scores, prefix, cached)


def leaderboard(spark: SparkSession, fitted: FittedSet, label: str = LABEL) -> DataFrame:
    """Test ROC-AUC per candidate, ranked; ties go to the lower preference.

    The board is a handful of rows, one per candidate. It is an error when the test
    rows hold a single class, since the AUC is then undefined.
    """
    aucs = roc_auc(fitted.test_scores, "p_positive", label, group="candidate_id")
    meta = spark.createDataFrame(
        [(c.candidate_id, c.name, c.family, c.preference) for c in fitted.candidates],
        "candidate_id int, name string, family string, preference int",
    )
    board = meta.join(aucs, "candidate_id", "left")
    order = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("preference"), F.col("candidate_id"))
    board = board.withColumn("rank", F.row_number().over(order).cast("int"))
    board = board.withColumn("is_best", F.col("rank") == 1)
    # One row per candidate: small by construction. Collecting it once fixes the
    # ranking, so later readers never re-run the AUC job.
    rows = board.collect()
    for r in rows:
        if not r["positives"] or not r["negatives"]:
            raise ValueError("the test rows hold a single class; ROC-AUC is undefined")
    return spark.createDataFrame(rows, board.schema)


def score(df: DataFrame, model: PipelineModel, features=FEATURES, keep=None) -> DataFrame:
    """Apply a fitted pipeline: the kept columns plus ``prediction`` and ``p_positive``.

    The pipeline repairs zeros itself and leaves the kept columns as they were. Rows
    must have every feature non-null and finite; filter them first (``schema.usable``).
    """
    keep = list(keep if keep is not None else df.columns)
    feats = list(features)
    base = df.select(
        *[F.col(c) for c in keep if c not in feats],
        *[F.col(c).cast("double").alias(c) for c in feats],
    )
    out = model.transform(base)
    return out.select(
        *keep,
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability").getItem(1).alias("p_positive"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Write the pipeline to ``path`` and put it in the place of any earlier one in one step.

    ``load_model`` finds a complete pipeline at any time, also while another is being saved and
    after a save was cut short.
    """
    store = Replaceable(SparkSession.active(), path)
    after = store.current().switched([0])
    model.write().overwrite().save(store.folder(after))
    store.switch(after)


def load_model(spark: SparkSession, path: str | None, fallback: PipelineModel | None = None) -> PipelineModel:
    """The pipeline last saved at ``path``; else ``fallback``; else a clear error.

    ``path`` may also be a plain pipeline folder that was not written by ``save_model``.
    """
    if path:
        store = Replaceable(spark, path)
        version = store.current()
        if version.exists:
            return PipelineModel.load(store.folder(version))
        if path_exists(spark, f"{store.path}/metadata"):
            return PipelineModel.load(store.path)
    if fallback is not None:
        return fallback
    raise FileNotFoundError(f"no saved model at {path!r} and none in memory; train one first")


def coefficients(model: PipelineModel, features=FEATURES) -> list[tuple[str, float]]:
    """(term, coefficient) of a fitted logistic pipeline, the intercept first."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [
        (c, float(v)) for c, v in zip(features, lr.coefficients.toArray())
    ]
