"""Scoring a message stream: validate, score, and write results, rejects and text lines.

Validation runs before the model, so a bad message becomes a quarantine row instead of
failing its micro-batch. Scoring is the saved pipeline applied to the stream: a
stateless map that stays inside the JVM. Sinks are exactly once:

* the Parquet file sink commits each batch in its own log, so a restart neither loses
  nor repeats rows;
* ``foreachBatch`` sinks write each batch to its own ``batch_id=N`` folder in overwrite
  mode, so a retried batch replaces its earlier attempt instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from clinscore.functions.payloads import rejected, sorted_out, valid, with_validation
from clinscore.functions.text import confidence, console_line
from clinscore.operators.models import score
from clinscore.schema import CLASS_NAMES, FEATURES

POSITION = ("topic", "partition", "offset")


def score_messages(messages: DataFrame, model: PipelineModel, features=FEATURES, with_time: bool = False) -> DataFrame:
    """Valid messages scored: position, (timestamp,) features, prediction, p_positive."""
    keep = [*POSITION, *(["timestamp"] if with_time else []), *features]
    v = valid(with_validation(messages.select(*POSITION, "timestamp", "value"), features))
    return score(v, model, features, keep=keep)


def start(
    df: DataFrame,
    checkpoint: str,
    *,
    sink: str | None = None,
    batch: Callable[[DataFrame, int], None] | None = None,
    mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a streaming query with its own checkpoint, into a Parquet sink or foreachBatch."""
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if name:
        w = w.queryName(name)
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    if batch is not None:
        return w.foreachBatch(batch).start()
    return w.format("parquet").option("path", sink).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for every query; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def overwrite_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch to ``path/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches written by ``overwrite_batch`` (without the batch id), or an empty table."""
    from clinscore.storage import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def consumer_batch(scored_path: str, quarantine_path: str, lines_path: str, model: PipelineModel, features=FEATURES, names=CLASS_NAMES):
    """foreachBatch body of the headless consumer.

    One batch is validated once (persisted), then: valid rows are scored and written
    with their verdict, rejects go to the quarantine folder with payload and reason,
    and one text line per scored record is written for the console log.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        checked = sorted_out(batch, features)
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            scored = score(valid(checked), model, features, keep=[*POSITION, *features])
            scored = scored.withColumn("confidence", confidence()).withColumn(
                "verdict", F.when(F.col("prediction") == 1, F.lit(names[1])).otherwise(F.lit(names[0]))
            )
            scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
            overwrite_batch(scored, scored_path, batch_id)
            overwrite_batch(rejected(checked), quarantine_path, batch_id)
            lines = scored.select(console_line("prediction", "confidence", names).alias("value"))
            overwrite_batch(lines, lines_path, batch_id, fmt="text")
            scored.unpersist()
        finally:
            checked.unpersist()

    return run
