"""Synthetic patient readings, reproducible from a seed on any cluster layout.

Every value is a pure function of (seed, column, id): a hash of that text picks a point
on the column's grid, so the table does not depend on partitioning, task order or the
number of executors, and a larger table keeps the rows of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from clinscore.functions.hashing import hash32
from clinscore.functions.payloads import encode_json
from clinscore.schema import RecordSpec


def _draw(seed: int, name: str, low: float, high: float, decimals: int, integer: bool) -> Column:
    scale = 1 if integer else 10**decimals
    lo, hi = round(low * scale), round(high * scale)
    steps = hi - lo + 1
    k = F.pmod(hash32(f"{seed}:{name}", F.col("id")), F.lit(steps).cast("bigint")) + F.lit(lo)
    if integer:
        return k.cast("double")
    return F.round(k.cast("double") / F.lit(float(scale)), decimals)


def generate_records(spark: SparkSession, spec: RecordSpec, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """Rows id 0..n-1 with each feature uniform over [feed_low, feed_high], ends included.

    Integer features take whole numbers; others are on the grid of their decimals.
    """
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(0, n)
    cols = [
        _draw(seed, c.name, c.feed_low, c.feed_high, c.decimals, c.json_type == "integer").alias(c.name)
        for c in spec.columns
    ]
    return ids.select(F.col("id"), *cols)


def feed_messages(spark: SparkSession, spec: RecordSpec, n: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """generate_records as keyless JSON messages: id, key (null), value (UTF-8 JSON).

    Integer features are written as JSON integers, the others as JSON numbers, keys in
    the spec's order; no label.
    """
    rows = generate_records(spark, spec, n, seed, partitions)
    typed = rows.select(
        "id",
        *[
            (F.col(c.name).cast("bigint") if c.json_type == "integer" else F.col(c.name)).alias(c.name)
            for c in spec.columns
        ],
    )
    return typed.select(
        "id", F.lit(None).cast("binary").alias("key"), encode_json(typed, [c.name for c in spec.columns]).alias("value")
    )
