"""Running totals over sorted values, without ever sorting a group in one task.

Rows are dealt into ranges of (group, value). A range is one task's share however few groups
there are. The ranges' own totals, of which there are about as many as tasks, say where each begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinscore.storage import written


def in_ranges(rows: DataFrame, group: list[str], value: str, amount: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` with the ``part`` they fall in, and what each part of a group holds.

    The second table has one row per group and part: the sum of ``amount`` in it (``inside``), in the
    group's earlier parts (``earlier``) and in the whole group (``total``). Ranges follow the order
    of ``value``, equal values share one, and their number follows the amount of data.
    """
    placed = written(rows.repartitionByRange(*group, value).withColumn("part", F.spark_partition_id()), "ranking")
    whole = Window.partitionBy(*group)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*group, "part").agg(F.sum(amount).alias("inside"))
    earlier = F.coalesce(F.sum("inside").over(before), F.lit(0)).alias("earlier")
    return placed, parts.select(*group, "part", "inside", earlier, F.sum("inside").over(whole).alias("total"))


def with_below(rows: DataFrame, group: list[str], value: str, amount: str) -> DataFrame:
    """rows with ``below``: the sum of ``amount`` over the group's smaller values.

    Each value occurs once per group.
    """
    placed, parts = in_ranges(rows, group, value, amount)
    within = Window.partitionBy(*group, "part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("earlier") + F.coalesce(F.sum(amount).over(within), F.lit(0))
    joined = placed.join(parts.select(*group, "part", "earlier"), [*group, "part"])
    return joined.withColumn("below", below.cast("double")).drop("part", "earlier")


def at_shares(counts: DataFrame, group: list[str], value: str, count: str, shares: list[float]) -> DataFrame:
    """Per group, the values at these shares of its rows, with linear interpolation: q0, q1, ...

    For share q of n rows, with h = (n - 1) q, that is x[floor h] + (h - floor h)(x[floor h + 1] - x[floor h])
    over the sorted values. ``counts`` has each value once, with how often it occurs. Only the parts that
    hold a wanted place are sorted.
    """
    placed, parts = in_ranges(counts, group, value, count)
    places = [(F.col("total") - 1).cast("double") * F.lit(float(q)) for q in shares]
    lows = [F.floor(h) for h in places]
    highs = [F.least(low + 1, F.col("total") - 1) for low in lows]
    wanted = F.lit(False)
    for place in (*lows, *highs):
        wanted = wanted | ((F.col("earlier") <= place) & (place < F.col("earlier") + F.col("inside")))
    near = placed.join(parts.where(wanted), [*group, "part"])
    within = Window.partitionBy(*group, "part").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = near.withColumn("end", F.col("earlier") + F.sum(count).over(within)).withColumn("begin", F.col("end") - F.col(count))
    picked = []
    for i, (h, low, high) in enumerate(zip(places, lows, highs, strict=True)):
        for name, place in (("low", low), ("high", high)):
            picked.append(F.max(F.when((F.col("begin") <= place) & (place < F.col("end")), F.col(value))).alias(f"{name}{i}"))
        picked.append(F.max(h - low).alias(f"rest{i}"))
    found = ranked.groupBy(*group).agg(*picked)
    between = [F.col(f"low{i}") + F.col(f"rest{i}") * (F.col(f"high{i}") - F.col(f"low{i}")) for i in range(len(shares))]
    return found.select(*group, *[q.alias(f"q{i}") for i, q in enumerate(between)])
