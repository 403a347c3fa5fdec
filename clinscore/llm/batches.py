"""How much text a Python worker gets at a time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession, size: int = BATCH_BYTES) -> Iterator[None]:
    """Within this block, jobs send rows to Python in batches of about ``size`` bytes.

    Spark otherwise bounds a batch by its number of rows alone, and ten thousand long texts are held
    several times over, outside the heap. The session's own setting returns at the end.
    """
    before = spark.conf.get(_SETTING, None)
    spark.conf.set(_SETTING, str(size))
    try:
        yield
    finally:
        spark.conf.unset(_SETTING) if before is None else spark.conf.set(_SETTING, before)
