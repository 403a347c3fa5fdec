"""Streaming jobs over the record topic: the headless consumer and the live board.

Each job reads the message log as a stream, validates every message before scoring,
scores valid ones with the saved pipeline and writes exactly-once sinks with one
checkpoint per query. Run as functions of ``(spark, data_dir)`` they process the log's
current content (``availableNow``) and return the final sink; ``processing_time``
keeps them running for a live feed. A restart with the same ``run`` folder resumes from
the checkpoints. ``messages`` may be any message stream, such as a Kafka topic, in the log's place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from clinscore.functions.text import console_line
from clinscore.plans.tables import topic_messages_path
from clinscore.plans.training import ensure_model
from clinscore.schema import BOARD_NAMES, CLASS_NAMES, FEATURES
from clinscore.sources.messages import split_hint, stream_replay
from clinscore.storage import job_dir
from clinscore.streaming import monitors
from clinscore.streaming.scoring import POSITION, await_all, consumer_batch, read_batches, score_messages, start
from clinscore.versions import KeyedTable

RECORD_TOPIC = "intake.readings"

_FEATURE_FIELDS = [T.StructField(c, T.DoubleType()) for c in FEATURES]
_POSITION_FIELDS = [
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
]
SCORED_SCHEMA = T.StructType(
    _POSITION_FIELDS
    + _FEATURE_FIELDS
    + [T.StructField("prediction", T.IntegerType()), T.StructField("p_positive", T.DoubleType())]
)
TIMED_SCORED_SCHEMA = T.StructType(
    _POSITION_FIELDS
    + [T.StructField("timestamp", T.TimestampType())]
    + _FEATURE_FIELDS
    + [T.StructField("prediction", T.IntegerType()), T.StructField("p_positive", T.DoubleType())]
)
CONSUMER_SCHEMA = T.StructType(
    SCORED_SCHEMA.fields
    + [T.StructField("confidence", T.DoubleType()), T.StructField("verdict", T.StringType())]
)
QUARANTINE_SCHEMA = T.StructType(
    _POSITION_FIELDS + [T.StructField("payload", T.StringType()), T.StructField("reason", T.StringType())]
)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    from clinscore.storage import path_exists

    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def message_stream(spark: SparkSession, data_dir: str, messages: DataFrame | None = None, topic: str | None = None) -> DataFrame:
    """The message log from its earliest offset, or ``messages``; one topic only if given."""
    if messages is not None:
        return messages.where(F.col("topic") == topic) if topic else messages
    path = topic_messages_path(data_dir)
    return stream_replay(spark, path, topic, min_partitions=split_hint(spark, path))


def run_consumer(
    spark: SparkSession,
    data_dir: str,
    topic: str | None = RECORD_TOPIC,
    run: str | None = None,
    processing_time: str | None = None,
    messages: DataFrame | None = None,
):
    """The headless consumer: from the earliest offset, validate, score, write results,
    quarantine and result lines. Returns (query, output folder)."""
    model = ensure_model(spark, data_dir)
    out = job_dir(spark, "stream_score_consumer", run)
    stream = message_stream(spark, data_dir, messages, topic)
    body = consumer_batch(f"{out}/scored", f"{out}/quarantine", f"{out}/lines", model, FEATURES, CLASS_NAMES)
    q = start(stream, f"{out}/checkpoint", batch=body, processing_time=processing_time, name=None)
    return q, out


def stream_score_consumer(spark: SparkSession, data_dir: str, run: str | None = None, messages: DataFrame | None = None) -> DataFrame:
    q, out = run_consumer(spark, data_dir, run=run, messages=messages)
    await_all(q)
    return read_batches(spark, f"{out}/scored", CONSUMER_SCHEMA)


def emit_results(spark: SparkSession, data_dir: str, run: str | None = None, messages: DataFrame | None = None) -> DataFrame:
    """Result lines of the consumer over every topic: verdict and confidence to 4 decimals.

    The lines are written to a text sink and the rejects to the quarantine beside them.
    """
    q, out = run_consumer(spark, data_dir, topic=None, run=run, messages=messages)
    await_all(q)
    scored = read_batches(spark, f"{out}/scored", CONSUMER_SCHEMA)
    return scored.select(*POSITION, "prediction", "confidence", console_line().alias("line"))


def _scored_stream(spark: SparkSession, data_dir: str, messages: DataFrame | None, with_time: bool = False) -> DataFrame:
    stream = message_stream(spark, data_dir, messages)
    return score_messages(stream, ensure_model(spark, data_dir), FEATURES, with_time=with_time)


def score_stream(spark: SparkSession, data_dir: str, run: str | None = None, messages: DataFrame | None = None) -> DataFrame:
    """Every valid message of every topic scored once: a stateless append stream."""
    out = job_dir(spark, "score_stream", run)
    q = start(_scored_stream(spark, data_dir, messages), f"{out}/checkpoint", sink=f"{out}/scored")
    await_all(q)
    return _read(spark, f"{out}/scored", SCORED_SCHEMA.simpleString())


def scored_history(spark: SparkSession, data_dir: str, run: str | None = None, messages: DataFrame | None = None) -> DataFrame:
    """Append-only Parquet history of scored messages; exactly once across restarts."""
    out = job_dir(spark, "scored_history", run)
    q = start(_scored_stream(spark, data_dir, messages), f"{out}/checkpoint", sink=f"{out}/history")
    await_all(q)
    return _read(spark, f"{out}/history", SCORED_SCHEMA.simpleString())


def running_counts(spark: SparkSession, data_dir: str, run: str | None = None, messages: DataFrame | None = None) -> DataFrame:
    """Complete count per predicted class after every batch."""
    out = job_dir(spark, "running_counts", run)
    counts = monitors.class_counts(_scored_stream(spark, data_dir, messages))
    q = start(counts, f"{out}/checkpoint", batch=monitors.counts_writer(f"{out}/counts"), mode="complete")
    await_all(q)
    return _read(spark, f"{out}/counts", "prediction int, n bigint")


def running_distribution(spark: SparkSession, data_dir: str, run: str | None = None, messages: DataFrame | None = None) -> DataFrame:
    """Histogram over the observed probability range and density at bin centres,
    recomputed over the whole scored history after every batch."""
    out = job_dir(spark, "running_distribution", run)
    scored = _scored_stream(spark, data_dir, messages)
    body = monitors.distribution_writer(f"{out}/history", f"{out}/distribution")
    q = start(scored, f"{out}/checkpoint", batch=body)
    await_all(q)
    return _read(spark, f"{out}/distribution", "bin int, lo double, hi double, n bigint, density double")


def running_distribution_fixed_bins(spark: SparkSession, data_dir: str, run: str | None = None, messages: DataFrame | None = None) -> DataFrame:
    """Twenty fixed probability bins over [0, 1]; state is twenty counters."""
    out = job_dir(spark, "running_distribution_fixed_bins", run)
    counts = monitors.fixed_bin_counts(_scored_stream(spark, data_dir, messages))
    q = start(counts, f"{out}/checkpoint", batch=monitors.fixed_bins_writer(f"{out}/bins"), mode="complete")
    await_all(q)
    return _read(spark, f"{out}/bins", "bin int, lo double, hi double, n bigint")


def latest_record(spark: SparkSession, data_dir: str, run: str | None = None, messages: DataFrame | None = None) -> DataFrame:
    """The valid message with the greatest (timestamp, topic, partition, offset), scored."""
    out = job_dir(spark, "latest_record", run)
    agg = monitors.latest(_scored_stream(spark, data_dir, messages, with_time=True), FEATURES)
    q = start(agg, f"{out}/checkpoint", batch=monitors.latest_writer(f"{out}/latest"), mode="complete")
    await_all(q)
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, "
        + ", ".join(f"{c} double" for c in FEATURES)
        + ", prediction int, p_positive double, verdict string, page_text string"
    )
    return _read(spark, f"{out}/latest", schema).drop("page_text")


def daily_prediction_rates(spark: SparkSession, data_dir: str, run: str | None = None, messages: DataFrame | None = None) -> DataFrame:
    """Per UTC day of message time: scored messages, positives and rates; late messages
    revise their own day."""
    out = job_dir(spark, "daily_prediction_rates", run)
    agg = monitors.daily_rates(_scored_stream(spark, data_dir, messages, with_time=True))
    q = start(agg, f"{out}/checkpoint", batch=monitors.daily_writer(f"{out}/daily"), mode="complete")
    await_all(q)
    return _read(
        spark, f"{out}/daily", "day date, messages bigint, positives bigint, positive_rate double, mean_p_positive double"
    )


def live_predict_board(
    spark: SparkSession, data_dir: str, processing_time: str | None = None, run: str | None = None, messages: DataFrame | None = None
) -> DataFrame:
    """The live page: class counts with totals, plus its side panels.

    Messages are validated and scored once, by the query that appends them to the
    scored history (an exactly-once Parquet sink). The board, the probability
    distribution and the latest verdict are streams over that history, so the JSON
    parse and the model run once per message however many panels there are. With
    ``processing_time`` the queries keep running side by side; otherwise the history is
    brought up to date first and the panels then catch up with it.
    """
    out = job_dir(spark, "live_predict_board", run)
    history = f"{out}/history"
    scorer = start(
        _scored_stream(spark, data_dir, messages, with_time=True), f"{out}/cp_history", sink=history, processing_time=processing_time
    )
    if processing_time is None:
        await_all(scorer)
    scored = spark.readStream.schema(TIMED_SCORED_SCHEMA).parquet(history)
    panels = [
        start(
            monitors.class_counts(scored), f"{out}/cp_board", batch=monitors.board_writer(f"{out}/board", BOARD_NAMES),
            mode="complete", processing_time=processing_time,
        ),
        start(
            scored.select("p_positive"), f"{out}/cp_distribution",
            batch=monitors.distribution_writer(f"{out}/dist_history", f"{out}/distribution"), processing_time=processing_time,
        ),
        start(
            monitors.latest(scored, FEATURES), f"{out}/cp_latest", batch=monitors.latest_writer(f"{out}/latest"),
            mode="complete", processing_time=processing_time,
        ),
    ]
    await_all(*panels)
    return _read(
        spark, f"{out}/board", "prediction int, label string, n bigint, total bigint, positive bigint, negative bigint"
    )


def upsert_scored_history(spark: SparkSession, data_dir: str, run: str | None = None, messages: DataFrame | None = None) -> DataFrame:
    """Scored messages merged by (topic, partition, offset) into a stored history.

    The history belongs to the ``run``. Messages that arrive again, also after a lost checkpoint,
    replace their own row.
    """
    out = job_dir(spark, "upsert_scored_history", run)
    history = KeyedTable(spark, f"{out}/history", POSITION)
    await_all(start(_scored_stream(spark, data_dir, messages), f"{out}/checkpoint", batch=monitors.upsert_writer(history)))
    found = history.read()
    return found if found is not None else spark.createDataFrame([], f"{SCORED_SCHEMA.simpleString()[7:-1]}, scored_at: timestamp")


def stream_replay_messages(
    spark: SparkSession, data_dir: str, topic: str = RECORD_TOPIC, run: str | None = None, messages: DataFrame | None = None
) -> DataFrame:
    """Every message of one topic from the earliest offset, copied once to a Parquet sink."""
    out = job_dir(spark, "stream_replay_messages", run)
    q = start(message_stream(spark, data_dir, messages, topic), f"{out}/checkpoint", sink=f"{out}/messages")
    await_all(q)
    return _read(
        spark, f"{out}/messages",
        "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary",
    )


def latest_messages(spark: SparkSession, stream: DataFrame) -> DataFrame:
    """Run a stream from ``sources.messages.stream_latest`` into a Parquet sink and return it.

    The stream was created when the backlog was measured; only messages appended to the
    log after that point reach the sink.
    """
    out = job_dir(spark, "stream_latest_messages")
    q = start(stream, f"{out}/checkpoint", sink=f"{out}/messages")
    await_all(q)
    return _read(
        spark, f"{out}/messages",
        "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary",
    )
