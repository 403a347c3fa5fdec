"""Running totals and quantiles over many range partitions, against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinscore.operators import ranking


@pytest.fixture
def many_parts(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_ranks_across_parts(spark, many_parts):
    rng = np.random.default_rng(4)
    # One group holds most values, one a single value, and counts differ.
    groups = {"hot": rng.normal(size=3000), "two": np.array([1.0, 5.0]), "one": np.array([7.0]), "some": rng.integers(0, 9, 200)}
    rows = []
    for name, values in groups.items():
        for v in np.unique(values):
            rows.append((name, float(v), int(rng.integers(1, 5))))
    counts = spark.createDataFrame(rows, "g string, v double, n long")
    placed, parts = ranking.in_ranges(counts, ["g"], "v", "n")
    assert placed.select("part").distinct().count() == 8
    assert parts.where("g = 'hot'").count() > 3
    below = {(r.g, r.v): r.below for r in ranking.with_below(counts, ["g"], "v", "n").collect()}
    shares = [0.0, 0.25, 0.5, 0.99, 1.0]
    quantiles = {r.g: r for r in ranking.at_shares(counts, ["g"], "v", "n", shares).collect()}
    for name in groups:
        own = [(v, n) for g, v, n in rows if g == name]
        for v, _ in own:
            assert below[name, v] == sum(n for w, n in own if w < v)
        want = np.quantile(np.repeat([v for v, _ in own], [n for _, n in own]), shares)
        assert [quantiles[name][f"q{i}"] for i in range(len(shares))] == pytest.approx(want.tolist())


def test_without_groups_or_rows(spark):
    counts = spark.range(100).select(F.col("id").cast("double").alias("v"), F.lit(1).alias("n"))
    assert ranking.at_shares(counts, [], "v", "n", [0.5]).collect()[0].q0 == 49.5
    assert ranking.at_shares(counts.where("false"), ["v"], "v", "n", [0.5]).count() == 0
    assert ranking.with_below(counts.where("false"), ["v"], "v", "n").count() == 0
