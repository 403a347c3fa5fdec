"""Comparing the distribution of live readings with that of stored records."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clinscore.operators.ranking import with_below
from clinscore.schema import FEATURES, ZERO_MISSING, finite


def value_counts(df: DataFrame, features=FEATURES, zero_missing=ZERO_MISSING, by=()) -> DataFrame:
    """Rows per distinct value of every feature: *by, column_name, value, n.

    Values that were not measured (null, not finite, or 0 where that means missing) are
    counted under a null value.
    """

    def measured(c: str):
        return F.when(F.col(c) != 0, finite(c)) if c in zero_missing else finite(c)

    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), measured(c).alias("value")) for c in features])
    return df.select(*by, F.inline(pairs)).groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _shares(counts: DataFrame, keys: list[str], measured: str, missing: str) -> DataFrame:
    known = F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0))
    return counts.groupBy(*keys).agg(known.alias(measured), (1 - known / F.sum("n")).alias(missing))


def compare(live: DataFrame, stored: DataFrame, by: str) -> DataFrame:
    """Per ``by`` and feature: missing shares and the distance to the stored distribution.

    Takes ``value_counts`` of both sides. ``distance`` is the largest difference between the
    two cumulative shares (the two-sample Kolmogorov-Smirnov statistic), null if either side
    has no measured value. Between two live values only the stored share moves, and only
    upwards, so the largest difference is found just before or at a live value.
    """
    keys = [by, "column_name"]
    live_shares = _shares(live, keys, "measured", "missing_share")
    stored_shares = _shares(stored, ["column_name"], "stored_measured", "stored_missing_share")
    known = F.col("value").isNotNull()
    values = (
        live.where(known).select("column_name", "value", F.lit(0).cast("bigint").alias("n"))
        .unionByName(stored.where(known))
        .groupBy("column_name", "value")
        .agg(F.sum("n").alias("stored_n"))
    )
    values = with_below(values, ["column_name"], "value", "stored_n").withColumnRenamed("below", "stored_below")
    placed = (
        with_below(live.where(known), keys, "value", "n")
        .join(values, ["column_name", "value"])
        .join(live_shares, keys)
        .join(stored_shares, "column_name")
    )

    def gap(live_rows, stored_rows):
        return F.abs(F.try_divide(live_rows, F.col("measured")) - F.try_divide(stored_rows, F.col("stored_measured")))

    before = gap(F.col("below"), F.col("stored_below"))
    at = gap(F.col("below") + F.col("n"), F.col("stored_below") + F.col("stored_n"))
    distances = placed.groupBy(*keys).agg(F.max(F.greatest(before, at)).alias("distance"))
    return (
        live_shares.join(stored_shares, "column_name", "left")
        .join(distances, keys, "left")
        .select(*keys, "measured", "missing_share", "stored_missing_share", "distance")
    )
