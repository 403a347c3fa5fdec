"""Message logs as batch tables and as streams.

A message log has the columns of a Kafka record: topic, partition, offset, timestamp,
key and value. The transport is a thin layer that yields those columns, either from
Kafka (``format("kafka")``, needs the connector on the classpath) or from a Parquet
log folder that grows by appended files. Everything downstream sees only the columns,
so scoring, validation and monitoring are the same for both.

Delivery: Structured Streaming records the source position of every micro-batch in
the query's checkpoint before running it, so a restarted query resumes after the last
committed batch and a retried batch reads exactly the same messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clinscore.storage import job_dir, path_exists
from clinscore.schema import MESSAGE_SCHEMA

KAFKA_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")


def _stream_path(path: str) -> str:
    """A file-source path: a single-file table is read through a glob on its own name."""
    p = path.rstrip("/")
    if p.endswith(".parquet") and not p.endswith("]"):
        return f"{p[:-1]}[{p[-1]}]"
    return p


def read_log(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """The message log at ``path`` as a batch table, optionally one topic only."""
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return df.where(F.col("topic") == topic) if topic else df


def log_stream(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
    schema=MESSAGE_SCHEMA,
) -> DataFrame:
    """A Parquet message log as a stream, from its first file; new files are picked up.

    Each file is read once per query: the source position is the set of files seen,
    kept in the checkpoint. ``min_partitions`` spreads each micro-batch round-robin,
    for logs kept in a few large files that the scan cannot split.
    """
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = r.parquet(_stream_path(path))
    if topic:
        df = df.where(F.col("topic") == topic)
    if min_partitions:
        df = df.repartition(min_partitions)
    return df


def split_hint(spark: SparkSession, path: str) -> int | None:
    """Partitions to spread a log over when it is a single file (which one task would read)."""
    from clinscore.storage import is_directory

    if is_directory(spark, path):
        return None
    return int(spark.sparkContext.defaultParallelism)


def kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """A Kafka topic as a stream with the message-log columns.

    ``starting`` is 'earliest' (the whole retained topic) or 'latest' (only messages that
    arrive after the query first starts); it applies only to a new checkpoint, after which
    the query resumes from its own recorded offsets.
    """
    r = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load().select(*KAFKA_COLUMNS)


def log_end(log: DataFrame) -> DataFrame:
    """Next offset per (topic, partition): one more than the largest offset."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end"))


def stream_latest(spark: SparkSession, path: str, topic: str | None = None, ends_path: str | None = None) -> DataFrame:
    """Only messages that arrive after the first start, the backlog ignored.

    The end of every partition is measured once (a small aggregate, one row per
    partition), and the stream keeps messages at or past it; a partition that did not
    exist yet starts at its beginning. The ends are stored at ``ends_path``, kept beside
    the query's checkpoint; a restart reads them there, so messages that arrived while the
    query was stopped are delivered. On Kafka use ``kafka_stream(..., starting='latest')``.
    """
    ends_path = ends_path or job_dir(spark, "stream_latest")
    if not path_exists(spark, f"{ends_path}/_SUCCESS"):
        log_end(read_log(spark, path, topic)).write.mode("overwrite").parquet(ends_path)
    ends = spark.read.parquet(ends_path)
    stream = log_stream(spark, path, topic)
    # One row per log partition: its size follows the topic layout, not the messages.
    j = stream.join(F.broadcast(ends), ["topic", "partition"], "left")
    return j.where(F.col("log_end").isNull() | (F.col("offset") >= F.col("log_end"))).select(*KAFKA_COLUMNS)


def stream_replay(spark: SparkSession, path: str, topic: str | None = "intake.readings", min_partitions: int | None = None) -> DataFrame:
    """Every message of a topic from the earliest offset; a checkpoint makes it resumable."""
    return log_stream(spark, path, topic, min_partitions=min_partitions).select(*KAFKA_COLUMNS)


def publish(messages: DataFrame, sink: str, kafka_servers: str | None = None, topic: str | None = None) -> None:
    """Write key/value messages to a Kafka topic, or to a Parquet folder sink.

    Kafka delivery is at least once; the folder sink is written in one job.
    """
    if kafka_servers:
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", topic or sink)
            .save()
        )
    else:
        messages.write.mode("overwrite").parquet(sink)
