"""Preparing a labelled table for training: feature choice, zero repair, split, vectors."""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from clinscore.functions.hashing import hash32
from clinscore.schema import FEATURES, LABEL, RECORD_META, ZERO_MISSING, finite


def select_features(df: DataFrame, label: str = LABEL, exclude=RECORD_META) -> list[str]:
    """Every column but the label and the exclusions, in table order (names exact)."""
    skip = {label, *exclude}
    return [c for c in df.columns if c not in skip]


def feature_list(spark: SparkSession, df: DataFrame, label: str = LABEL, exclude=RECORD_META) -> DataFrame:
    """select_features as a (position, column_name) table."""
    names = select_features(df, label, exclude)
    return spark.createDataFrame(list(enumerate(names, start=1)), "position int, column_name string")


def fill_values(df: DataFrame, cols=ZERO_MISSING, include_zeros: bool = True) -> dict[str, float | None]:
    """Per-column mean used to replace zeros; one aggregation, a handful of numbers back.

    With ``include_zeros`` the zeros count in the mean (the standard repair); otherwise
    only non-zero values do. Null and NaN are always skipped.
    """
    aggs = []
    for c in cols:
        v = finite(c, skip_infinite=False)
        if not include_zeros:
            v = F.when(v != 0, v)
        aggs.append(F.avg(v).alias(c))
    row = df.agg(*aggs).first()
    return {c: row[c] for c in cols}


def impute_zeros(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace 0 with the column's fill value; NaN becomes null, other values stay.

    Repaired columns become doubles. A column whose fill value is null keeps its zeros.
    """
    out = []
    for c in df.columns:
        if c in fills:
            v = finite(c, skip_infinite=False)
            fill = fills[c]
            if fill is not None:
                v = F.when(v == 0, F.lit(float(fill))).otherwise(v)
            out.append(v.alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


FILLED_SUFFIX = "__filled"


def filled_name(c: str) -> str:
    return f"{c}{FILLED_SUFFIX}"


def model_inputs(features, fills: dict[str, float | None]) -> list[str]:
    """Assembler inputs after the repair stage: the repaired copy where a fill exists."""
    return [filled_name(c) if fills.get(c) is not None else c for c in features]


def zero_fill_stage(fills: dict[str, float | None]) -> SQLTransformer:
    """The repair as a pipeline stage, its fill values written as full-precision literals.

    It adds a repaired copy of each column next to the original, so scored output can
    still show the values as received. Saved with the model, it makes scoring repair
    zeros by itself, and it runs unchanged on streams.
    """
    exprs = []
    for c, fill in fills.items():
        if fill is None:
            continue
        exprs.append(
            f"CASE WHEN `{c}` = 0 THEN CAST({float(fill)!r} AS DOUBLE) "
            f"ELSE CAST(`{c}` AS DOUBLE) END AS `{filled_name(c)}`"
        )
    return SQLTransformer(statement=f"SELECT {', '.join(['*', *exprs])} FROM __THIS__")


def split_flag(key, seed: int = 42, train_share: int = 80):
    """True for training rows: hash32(seed, key) mod 100 < train_share."""
    return F.pmod(hash32(str(seed), key), F.lit(100).cast("bigint")) < train_share


def split(df: DataFrame, key: str = "record_id", seed: int = 42, train_share: int = 80):
    """Layout-independent (train, test) split on a key; equal keys share a side."""
    flag = split_flag(key, seed, train_share)
    return df.where(flag), df.where(~flag)


def assembler(features=FEATURES, output: str = "features") -> VectorAssembler:
    """Packs features into a vector and fails on a null or NaN value."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error")


def assemble(df: DataFrame, features=FEATURES, keep=("record_id",)) -> DataFrame:
    """The ordered feature vector of each row, as array<double>."""
    vec = assembler(features).transform(df.select(*keep, *[F.col(c).cast("double") for c in features]))
    return vec.select(*keep, vector_to_array("features").alias("features"))


def scaler(input_col: str = "features", output: str = "scaledFeatures") -> StandardScaler:
    """Divide by the sample standard deviation, without centring; zero spread gives 0."""
    return StandardScaler(inputCol=input_col, outputCol=output, withStd=True, withMean=False)


def scale(train: DataFrame, rows: DataFrame, features=FEATURES, keep=("record_id",)) -> DataFrame:
    """Scale every row by standard deviations fitted on ``train``; one column per feature."""
    asm = assembler(features)

    def cast(d: DataFrame) -> DataFrame:
        return d.select(*keep, *[F.col(c).cast("double") for c in features])

    model = scaler().fit(asm.transform(cast(train)))
    scaled = model.transform(asm.transform(cast(rows)))
    arr = vector_to_array("scaledFeatures")
    return scaled.select(*keep, *[arr.getItem(i).alias(c) for i, c in enumerate(features)])


def dedupe(df: DataFrame, key: str = "record_id") -> DataFrame:
    """One row per key; for tables whose repeated keys are identical copies."""
    return df.dropDuplicates([key])


def repeats(df: DataFrame, cols, source: str, position: str) -> DataFrame:
    """Value combinations of ``cols`` that occur more than once, within or across sources.

    One row per repeated combination: the values, ``occurrences``, the number of
    distinct ``sources`` they occur in and the first (source, position) holding them.
    Nulls compare equal. Counting is two-level (per combination and source, then per
    combination), both with map-side partial aggregation, so a combination repeated in
    a third of all rows still spreads over many tasks until its final single row.
    """
    cols = list(cols)
    per_source = df.groupBy(*cols, source).agg(
        F.count(F.lit(1)).alias("_n"), F.min(position).alias("_first")
    )
    out = per_source.groupBy(*cols).agg(
        F.sum("_n").alias("occurrences"),
        F.count(F.lit(1)).alias("sources"),
        F.min(F.struct(F.col(source).alias("s"), F.col("_first").alias("p"))).alias("_at"),
    )
    return out.where(F.col("occurrences") > 1).select(
        *cols,
        F.col("occurrences").cast("bigint"),
        F.col("sources").cast("bigint"),
        F.col("_at.s").alias(f"first_{source}"),
        F.col("_at.p").alias(f"first_{position}"),
    )
