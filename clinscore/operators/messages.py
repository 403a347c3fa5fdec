"""Bookkeeping over a message log: consumer positions, lag, re-sends and feed quality.

Every operator aggregates before it joins: the log collapses to one row per partition
(or per partition segment) with map-side partial aggregation, so a hot partition or a
hot device never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clinscore.functions.payloads import with_validation
from clinscore.schema import FEATURES

_PART = ["topic", "partition"]


def latest_commits(commits: DataFrame) -> DataFrame:
    """Committed offset per (group, topic, partition): the latest commit by time, a tie
    going to the larger offset. A later reset to an earlier offset counts."""
    order = F.struct("committed_at", "committed_offset")
    return commits.groupBy("group_id", *_PART).agg(
        F.max_by("committed_offset", order).alias("committed")
    )


def partition_stats(log: DataFrame) -> DataFrame:
    """Per (topic, partition): smallest offset, log end (largest + 1) and message count."""
    return log.groupBy(*_PART).agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + 1).alias("log_end"),
        F.count(F.lit(1)).alias("messages"),
    )


def consumer_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """How far each group's committed position trails the end of each committed partition."""
    c = latest_commits(commits)
    ends = partition_stats(log).select(*_PART, "log_end")
    j = c.join(ends, _PART, "left")
    end = F.coalesce(F.col("log_end"), F.lit(0)).cast("bigint")
    return j.select(
        "group_id", *_PART, F.col("committed").cast("bigint").alias("committed"), end.alias("log_end"),
        (end - F.col("committed")).alias("lag"),
    )


def resume_positions(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Where every group resumes in every partition of the log, and how many messages remain.

    A partition the group never committed resumes at its smallest offset. ``pending``
    counts messages at or past the position. The groups' positions cut each partition
    into segments; every message is counted once, in its segment, and a group's pending
    is the sum of the segments from its position on. The log is never multiplied by the
    number of groups.
    """
    stats = partition_stats(log)
    # Consumer groups are few (they are services, not data): their names enter the plan
    # as literals and every partition row is expanded to one row per group.
    groups = sorted(r["group_id"] for r in commits.select("group_id").distinct().collect())
    if not groups:
        return log.sparkSession.createDataFrame(
            [], "group_id string, topic string, partition int, position bigint, pending bigint"
        )
    pairs = stats.select(*_PART, "first_offset", F.explode(F.array(*[F.lit(g) for g in groups])).alias("group_id"))
    committed = latest_commits(commits)
    pos = pairs.join(committed, ["group_id", *_PART], "left").select(
        "group_id", *_PART, F.coalesce("committed", "first_offset").cast("bigint").alias("position")
    )
    cuts = pos.groupBy(*_PART).agg(F.array_sort(F.collect_set("position")).alias("cuts"))
    seg = F.size(F.filter(F.col("cuts"), lambda c: c <= F.col("offset")))
    # cuts has one row per log partition holding at most one position per group, a size
    # fixed by the topic layout and the group count, so it is broadcast to the log scan.
    counted = (
        log.select(*_PART, "offset")
        .join(F.broadcast(cuts), _PART)
        .groupBy(*_PART, seg.alias("segment"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Segment s holds offsets in [cuts[s-1], cuts[s]); a position equal to cuts[k-1]
    # has pending = messages in segments >= k.
    withk = pos.join(cuts, _PART).select(
        "group_id", *_PART, "position", (F.array_position("cuts", F.col("position")).cast("int")).alias("k")
    )
    j = withk.join(counted, _PART, "left")
    return j.groupBy("group_id", *_PART, "position").agg(
        F.coalesce(F.sum(F.when(F.col("segment") >= F.col("k"), F.col("n"))), F.lit(0)).cast("bigint").alias("pending")
    )


def dedupe_messages(log: DataFrame) -> DataFrame:
    """One message per (key, value) group, the earliest by (timestamp, topic, partition,
    offset), with the group's size in ``copies``; null key or value stands alone.

    The grouping is a partial aggregate: each task first reduces its own rows, so a
    device sending a third of all messages still spreads over every task.
    """
    grouped = log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
    first = F.min(F.struct("timestamp", "topic", "partition", "offset"))
    kept = grouped.groupBy("key", "value").agg(first.alias("m"), F.count(F.lit(1)).alias("copies"))
    kept = kept.select("m.topic", "m.partition", "m.offset", "m.timestamp", "copies")
    alone = log.where(F.col("key").isNull() | F.col("value").isNull()).select(
        "topic", "partition", "offset", "timestamp", F.lit(1).cast("bigint").alias("copies")
    )
    return kept.unionByName(alone)


def validity_report(log: DataFrame, features=FEATURES) -> DataFrame:
    """Messages per topic and reason ('ok' when valid), with the share of the topic."""
    v = with_validation(log.select("topic", "value"), features)
    counts = v.groupBy("topic", F.coalesce("reason", F.lit("ok")).alias("reason")).agg(
        F.count(F.lit(1)).alias("n")
    )
    per_topic = Window.partitionBy("topic")
    return counts.select("topic", "reason", "n", (F.col("n") / F.sum("n").over(per_topic)).alias("share"))


def device_health(log: DataFrame, features=FEATURES) -> DataFrame:
    """Per sending device: messages, rejected and re-sent ones, and how long it was silent.

    A device is a non-null key. Equal payloads of a device are counted before they are validated.
    Silences, in seconds, are sought within each hour of a device first and then between its hours,
    so a device that sends a third of all messages is never sorted as a whole.
    """
    sent = log.where(F.col("key").isNotNull()).select("key", "value", "timestamp", F.unix_micros("timestamp").alias("at"))
    payloads = sent.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")
    )
    none = F.lit(0).cast("bigint")
    counts = with_validation(payloads, features).groupBy("key").agg(
        F.sum("n").alias("messages"),
        F.sum(F.when(F.col("reason").isNotNull(), F.col("n")).otherwise(none)).alias("rejected"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n") - 1).otherwise(none)).alias("resent"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )

    hour = F.floor(F.col("at") / F.lit(3_600_000_000))
    within = Window.partitionBy("key", "hour").orderBy("at")
    gaps = sent.select("key", "at", hour.alias("hour")).withColumn("gap", F.col("at") - F.lag("at").over(within))
    hours = gaps.groupBy("key", "hour").agg(F.min("at").alias("begin"), F.max("at").alias("end"), F.max("gap").alias("gap"))
    between = F.col("begin") - F.lag("end").over(Window.partitionBy("key").orderBy("hour"))
    silences = hours.withColumn("gap", F.greatest("gap", between)).groupBy("key").agg(F.max("gap").alias("gap"))

    latest = log.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    return counts.join(silences, "key").select(
        F.col("key").alias("device"),
        "messages",
        "rejected",
        "resent",
        "first_at",
        "last_at",
        (F.col("gap") / 1e6).alias("longest_silence"),
        ((F.lit(latest) - F.unix_micros("last_at")) / 1e6).alias("silent_for"),
    )


def undiagnosed_messages(log: DataFrame, reports: DataFrame) -> DataFrame:
    """Messages that no report gives a diagnosis of 0 or 1, re-sent copies taken as one.

    Each group of copies is shown by the message that ``dedupe_messages`` keeps, and a diagnosis of
    any copy settles the group. ``inconclusive`` counts the reports without a diagnosis.
    """
    place = [*_PART, "offset"]
    diagnosed = F.coalesce(F.col("Outcome").isin(0, 1), F.lit(False))
    reported = reports.groupBy(*place).agg(F.max(diagnosed).alias("diagnosed"), F.countDistinct("report_id").alias("reports"))
    alone = F.when(F.col("key").isNull() | F.col("value").isNull(), F.struct(*place))
    groups = (
        log.join(reported, place, "left")
        .groupBy("key", "value", alone.alias("alone"))
        .agg(
            F.min(F.struct("timestamp", *place)).alias("first"),
            F.coalesce(F.max("diagnosed"), F.lit(False)).alias("diagnosed"),
            F.coalesce(F.sum("reports"), F.lit(0)).cast("bigint").alias("inconclusive"),
        )
    )
    return groups.where(~F.col("diagnosed")).select("first.*", "key", "value", "inconclusive")
