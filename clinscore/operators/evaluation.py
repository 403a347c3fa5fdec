"""Area under the ROC curve, exact and binned, as distributed aggregations.

AUC is the rank statistic: the share of (positive, negative) pairs where the positive
scores higher, ties counting half. Per distinct score s it needs the negatives scored
below s, a running total over sorted scores (see ``ranking``), which no single task computes
for a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clinscore.operators.ranking import with_below


def _class_counts(df: DataFrame, group: list[str], score: str, label: str, key: str) -> DataFrame:
    y = F.col(label)
    return df.where(F.col(score).isNotNull() & y.isin(0, 1)).groupBy(*group, F.col(score).alias(key)).agg(
        F.count(F.when(y == 1, 1)).alias("pos"), F.count(F.when(y == 0, 1)).alias("neg")
    )


def _bucketed(rows: DataFrame, group: list[str], value: str, probs: list[float], accuracy: int) -> DataFrame:
    """rows with ``bucket``: how many of the per-group approximate quantiles lie below the value.

    Without groups the boundaries are one short list, read back and written into the
    plan as literals; with groups they are joined by group, and adaptive execution picks
    the join from their measured size.
    """
    bounds = rows.groupBy(*group).agg(F.percentile_approx(value, probs, accuracy).alias("_qs"))
    if group:
        joined = rows.join(bounds, group)
        qs = F.col("_qs")
    else:
        first = bounds.first()
        joined = rows
        qs = F.array(*[F.lit(float(q)) for q in (first["_qs"] or [])]) if first and first["_qs"] else F.array().cast("array<double>")
    bucket = F.size(F.filter(qs, lambda q: q < F.col(value)))
    return joined.withColumn("bucket", bucket).drop("_qs")


def _auc_from(j: DataFrame, group: list[str]) -> DataFrame:
    p, n = F.sum("pos"), F.sum("neg")
    u = F.sum(F.col("pos").cast("double") * (F.col("below") + F.col("neg") / 2.0))
    out = j.groupBy(*group).agg(p.cast("bigint").alias("positives"), n.cast("bigint").alias("negatives"), u.alias("_u"))
    ratio = F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))
    # greatest/least skip nulls, so the clamp sits inside the two-class condition.
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), ratio)),
    )
    return out.select(*group, "positives", "negatives", auc.alias("auc"))


def roc_auc(df: DataFrame, score: str, label: str, group: str | None = None) -> DataFrame:
    """Exact ROC-AUC of ``score`` for a 0/1 ``label`` (per ``group`` if given).

    Rows with a null score or a label other than 0/1 are left out. Returns
    ``positives, negatives, auc``; auc is null when a class is absent.
    """
    g = [group] if group else []
    counts = _class_counts(df, g, score, label, "_s")
    return _auc_from(with_below(counts, g, "_s", "neg"), g)


def roc_auc_binned(df: DataFrame, score: str, label: str, group: str | None = None, bins: int = 1000) -> DataFrame:
    """ROC-AUC from at most ``bins`` ordered score bins at approximate quantiles.

    Pairs within a bin count as ties, so memory is bounded by the bin count; counts of
    positives and negatives stay exact.
    """
    g = [group] if group else []
    y = F.col(label)
    rows = df.where(F.col(score).isNotNull() & y.isin(0, 1)).select(*g, F.col(score).alias("_s"), y.alias("_y"))
    probs = [i / bins for i in range(1, bins)]
    joined = _bucketed(rows, g, "_s", probs, 100000)
    per_bin = joined.groupBy(*g, "bucket").agg(
        F.count(F.when(F.col("_y") == 1, 1)).alias("pos"), F.count(F.when(F.col("_y") == 0, 1)).alias("neg")
    )
    before = Window.partitionBy(*g).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    j = per_bin.withColumn("below", F.coalesce(F.sum("neg").over(before), F.lit(0)).cast("double"))
    return _auc_from(j, g)


def threshold_counts(df: DataFrame, prob: str, label: str) -> DataFrame:
    """What every threshold from 0 to 100 percent catches and misses.

    A row is flagged where its probability exceeds threshold_pct / 100. Rows are first
    counted by how many thresholds they exceed, at most 101 keys; the rest is arithmetic on
    those counts. Ratios are null where their divisor is 0.
    """
    p = F.col(prob)
    low = F.greatest(F.floor(p * 100) - 1, F.lit(0))
    # Rounding may put p * 100 on either side of a whole number: the next three are compared.
    exceeded = low + sum(((low + k) / F.lit(100.0) < p).cast("int") for k in range(3))
    counts = df.groupBy(exceeded.alias("exceeded")).agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    grid = df.sparkSession.range(102).withColumnRenamed("id", "exceeded").join(counts, "exceeded", "left").na.fill(0)
    everything = Window.partitionBy()
    above = Window.orderBy(F.desc("exceeded"))
    rows = grid.select(
        (F.col("exceeded") - 1).cast("int").alias("threshold_pct"),
        F.sum("pos").over(everything).alias("positives"),
        F.sum("neg").over(everything).alias("negatives"),
        F.sum("pos").over(above).alias("true_positives"),
        F.sum("neg").over(above).alias("false_positives"),
    )
    return rows.where("threshold_pct >= 0").select(
        "*",
        F.try_divide("true_positives", "positives").alias("sensitivity"),
        F.try_divide(F.col("negatives") - F.col("false_positives"), F.col("negatives")).alias("specificity"),
        F.try_divide(F.col("true_positives"), F.col("true_positives") + F.col("false_positives")).alias("precision"),
    )


def calibration_bins(df: DataFrame, prob: str, label: str, bins: int = 10) -> DataFrame:
    """Reliability table: per equal-width probability bin over [0, 1], the rows, the
    mean predicted probability and the observed share of label 1.

    Bin i holds ``i/bins <= p < (i+1)/bins``; p = 1 falls in the last bin. Every bin is
    listed, empty ones with n = 0 and null means. Rows with a null probability or a
    label other than 0/1 are left out. The aggregation is a fixed number of keys, so it
    combines map-side and the shuffle carries at most ``bins`` rows per task.
    """
    p, y = F.col(prob), F.col(label)
    b = F.least(F.floor(p * bins).cast("int"), F.lit(bins - 1))
    per_bin = (
        df.where(p.isNotNull() & y.isin(0, 1))
        .groupBy(b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(y == 1, 1)).alias("positives"),
            F.avg(p).alias("mean_predicted"),
        )
    )
    # The bin grid: a fixed number of rows, independent of the data.
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(F.broadcast(per_bin), "bin", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select(
        "bin",
        (F.col("bin") / bins).alias("lo"),
        ((F.col("bin") + 1) / bins).alias("hi"),
        n.alias("n"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        "mean_predicted",
        F.when(n > 0, F.col("positives") / n).alias("observed_rate"),
    ).orderBy("bin")
