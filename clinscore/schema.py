"""Record layout of the patient-risk workload.

The defaults below describe the standard eight-measurement record. Every operator takes
its columns as parameters, so another numeric table with a 0/1 label works the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

# The eight measurements, in table order.
FEATURES: tuple[str, ...] = (
    "Pregnancies",
    "Glucose",
    "BloodPressure",
    "SkinThickness",
    "Insulin",
    "BMI",
    "DiabetesPedigreeFunction",
    "Age",
)
LABEL = "Outcome"
# Measurements where a stored 0 means "not measured".
ZERO_MISSING: tuple[str, ...] = ("Glucose", "BloodPressure", "SkinThickness", "Insulin", "BMI")
# Display names of class 0 and class 1, as the consumer prints them.
CLASS_NAMES: tuple[str, str] = ("Non-diabetic", "Diabetic")
# Display names of class 0 and class 1, as the live board labels its counts.
BOARD_NAMES: tuple[str, str] = ("No Diabetes", "Diabetes")
# Columns of the stored labelled table that are neither features nor the label.
RECORD_META: tuple[str, ...] = ("record_id", "site_code", "recorded_at", "loaded_at")
# Position columns of a message log.
MESSAGE_KEY: tuple[str, ...] = ("topic", "partition", "offset")

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def feature_struct(features=FEATURES) -> T.StructType:
    """All features as nullable doubles: the canonical decoded-record schema."""
    return T.StructType([T.StructField(c, T.DoubleType()) for c in features])


@dataclass(frozen=True)
class FeatureColumn:
    name: str
    position: int
    json_type: str
    feed_low: float
    feed_high: float
    decimals: int
    zero_is_missing: bool


@dataclass(frozen=True)
class RecordSpec:
    """Label, features (in order), zero-means-missing columns and class names of a table."""

    features: tuple[str, ...] = FEATURES
    label: str = LABEL
    zero_missing: tuple[str, ...] = ZERO_MISSING
    class_names: tuple[str, str] = CLASS_NAMES
    columns: tuple[FeatureColumn, ...] = field(default=())

    @staticmethod
    def from_table(spec_df: DataFrame) -> "RecordSpec":
        """Build a spec from a feature_spec table (one small row per column; collected)."""
        rows = sorted(spec_df.collect(), key=lambda r: r["position"])
        feats = [r for r in rows if r["role"] == "feature"]
        labels = [r for r in rows if r["role"] == "label"]
        names = CLASS_NAMES
        if labels and labels[0]["class_names"]:
            names = tuple(labels[0]["class_names"])
        cols = tuple(
            FeatureColumn(
                r["column_name"],
                int(r["position"]),
                r["json_type"],
                float(r["feed_low"]),
                float(r["feed_high"]),
                int(r["decimals"]),
                bool(r["zero_is_missing"]),
            )
            for r in feats
        )
        return RecordSpec(
            features=tuple(c.name for c in cols),
            label=labels[0]["column_name"] if labels else LABEL,
            zero_missing=tuple(c.name for c in cols if c.zero_is_missing),
            class_names=names,
            columns=cols,
        )


def read_spec(spark: SparkSession, path: str) -> RecordSpec:
    return RecordSpec.from_table(spark.read.parquet(path))


def finite(col, skip_infinite: bool = True):
    """The column as a double, or null when it is null, NaN (or infinite)."""
    x = F.col(col).cast("double") if isinstance(col, str) else col.cast("double")
    ok = ~F.isnan(x)
    if skip_infinite:
        ok = ok & (F.abs(x) != F.lit(float("inf")))
    return F.when(ok, x)


def usable(features=FEATURES, label: str | None = LABEL):
    """Predicate: every feature non-null and finite (and the label 0 or 1 when given)."""
    cond = F.lit(True)
    for c in features:
        cond = cond & finite(c).isNotNull()
    if label is not None:
        cond = cond & F.col(label).isin(0, 1)
    return cond
