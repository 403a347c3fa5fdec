"""Profiling and repair operators on small hand-built tables, plus NumPy cross-checks."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinscore.operators import evaluation, prepare, profile


def col_df(spark, values, name="x", dtype="double"):
    return spark.createDataFrame([(None if v is None else float(v),) for v in values], f"{name} {dtype}")


def test_impute_zeros_counts_zeros_in_the_mean(spark):
    df = col_df(spark, [0.0, 2.0, 4.0, 10.0])
    fills = prepare.fill_values(df, ["x"], include_zeros=True)
    assert fills["x"] == pytest.approx(4.0)
    got = [r.x for r in prepare.impute_zeros(df, fills).collect()]
    assert got == [4.0, 2.0, 4.0, 10.0]


def test_impute_zeros_nonzero_mean(spark):
    df = col_df(spark, [0.0, 2.0, 4.0, 10.0])
    fills = prepare.fill_values(df, ["x"], include_zeros=False)
    assert fills["x"] == pytest.approx(16 / 3)


def test_impute_keeps_nulls_and_turns_nan_into_null(spark):
    df = col_df(spark, [0.0, None, 6.0, float("nan")])
    fills = prepare.fill_values(df, ["x"])
    assert fills["x"] == pytest.approx(3.0)
    got = [r.x for r in prepare.impute_zeros(df, fills).collect()]
    assert got == [3.0, None, 6.0, None]


def test_impute_column_without_values_keeps_zeros(spark):
    df = col_df(spark, [0.0, 0.0])
    fills = prepare.fill_values(df, ["x"], include_zeros=False)
    assert fills["x"] is None
    assert [r.x for r in prepare.impute_zeros(df, fills).collect()] == [0.0, 0.0]


def test_describe_linear_quartiles_and_sample_std(spark):
    r = profile.describe(col_df(spark, [0.0, 2.0, 4.0, 10.0]), ["x"]).first()
    assert (r.n, r.mean, r.min, r.max) == (4, 4.0, 0.0, 10.0)
    assert r.std == pytest.approx(4.320494, abs=1e-6)
    assert (r.p25, r.p50, r.p75) == (1.5, 3.0, 5.5)


def test_describe_empty_and_single_value(spark):
    df = spark.createDataFrame([(None, 5.0), (float("nan"), None)], "a double, b double")
    rows = {r.column_name: r for r in profile.describe(df, ["a", "b"]).collect()}
    assert rows["a"].n == 0 and rows["a"].mean is None and rows["a"].p50 is None
    assert rows["b"].n == 1 and rows["b"].std is None and rows["b"].p75 == 5.0


def test_describe_approx_stays_within_rank_error(spark):
    values = [float(v) for v in np.random.default_rng(1).integers(0, 1000, 5000)]
    r = profile.describe(col_df(spark, values), ["x"], exact=False, accuracy=1000).first()
    s = np.sort(values)
    for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
        lo = np.searchsorted(s, got, "left")
        hi = np.searchsorted(s, got, "right") - 1
        target = (len(s) - 1) * q
        assert lo - 0.01 * len(s) <= target <= hi + 0.01 * len(s)


def test_correlation_pairwise_deletion(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0), (2.0, None), (3.0, 9.0), (None, 4.0), (7.0, 8.0)], "a double, b double"
    )
    rows = {(r.col_a, r.col_b): r.r for r in profile.correlation_pairs(df, ["a", "b"]).collect()}
    assert rows[("a", "b")] == pytest.approx(0.662849, abs=1e-6)
    assert rows[("b", "a")] == rows[("a", "b")]
    assert rows[("a", "a")] == 1.0


def test_correlation_constant_column_is_null_without_error(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 3.0), (3.0, 3.0)], "a double, c double")
    rows = {(r.col_a, r.col_b): r.r for r in profile.correlation_pairs(df, ["a", "c"]).collect()}
    assert rows[("a", "c")] is None and rows[("c", "c")] is None


def test_histogram_examples(spark):
    got = {r.bin: r.n for r in profile.histogram(col_df(spark, [0.0, 0.25, 0.5, 1.0]), "x").collect()}
    assert {b: n for b, n in got.items() if n} == {0: 1, 5: 1, 10: 1, 19: 1}
    assert len(got) == 20
    rows = profile.histogram(col_df(spark, [0.3]), "x").orderBy("bin").collect()
    assert rows[0].lo == pytest.approx(-0.2) and rows[-1].hi == pytest.approx(0.8)
    assert [r.bin for r in rows if r.n] == [10]


def test_histogram_equals_numpy(spark):
    rng = np.random.default_rng(7)
    values = list(np.round(rng.normal(50, 20, 3000), 1)) + [None, float("nan")]
    df = col_df(spark, [None if v is None else float(v) for v in values])
    rows = profile.histogram(df, "x").orderBy("bin").collect()
    finite = np.array([v for v in values if v is not None and not math.isnan(v)])
    counts, edges = np.histogram(finite, bins=20)
    assert [r.n for r in rows] == list(counts)
    assert [r.lo for r in rows] == pytest.approx(list(edges[:-1]), rel=0, abs=0)
    assert sum(r.n for r in rows) == len(finite)


def test_feature_histograms_edges_chain(spark):
    df = spark.createDataFrame([(float(i), float(i % 7)) for i in range(100)], "a double, b double")
    rows = profile.feature_histograms(df, ["a", "b"]).collect()
    for c in ("a", "b"):
        rs = sorted((r for r in rows if r.column_name == c), key=lambda r: r.bin)
        assert len(rs) == 20 and sum(r.n for r in rs) == 100
        assert all(rs[i].hi == rs[i + 1].lo for i in range(19))


def test_density_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(40, 200, 500).astype(float)
    rows = profile.density_curve(col_df(spark, list(values)), "x").orderBy("point").collect()
    n = len(values)
    h = values.std(ddof=1) * n ** (-0.2)
    grid = values.min() + np.arange(200) * (values.max() - values.min()) / 199
    want = np.exp(-0.5 * ((grid[:, None] - values[None, :]) / h) ** 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
    assert [r.density for r in rows] == pytest.approx(list(want), rel=1e-9)
    width = (values.max() - values.min()) / 20
    assert rows[5].scaled == pytest.approx(want[5] * n * width, rel=1e-9)


def test_density_of_spread_out_values_equals_the_direct_sum(spark):
    rng = np.random.default_rng(5)
    values = np.r_[rng.normal(1e6, 2.5, 900), rng.exponential(1, 300) + 1e6, 1e6 + 4000]
    rows = profile.density_curve(col_df(spark, values.tolist()), "x", points=500).orderBy("point").collect()
    h = values.std(ddof=1) * len(values) ** (-0.2)
    grid = np.array([r.x for r in rows])
    want = np.exp(-0.5 * ((grid[:, None] - values[None, :]) / h) ** 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
    assert np.abs(np.array([r.density for r in rows]) - want).max() < 1e-12 * want.max()


def test_density_needs_two_distinct_values(spark):
    assert profile.density_curve(col_df(spark, [4.0, 4.0]), "x").count() == 0


def test_scale_without_centring(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([0.0, 2.0, 4.0, 10.0])], "record_id int, x double")
    got = [r.x for r in prepare.scale(df, df, ["x"]).orderBy("record_id").collect()]
    assert got == pytest.approx([0.0, 0.4629, 0.9258, 2.3146], abs=1e-4)


def test_auc_example_and_brute_force(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "s double, y int")
    assert evaluation.roc_auc(df, "s", "y").first().auc == pytest.approx(0.875)
    rng = np.random.default_rng(11)
    s = rng.integers(0, 50, 2000).astype(float)
    y = (rng.random(2000) < 0.3 + s / 100).astype(int)
    pos, neg = s[y == 1], s[y == 0]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    big = spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "s double, y int")
    assert evaluation.roc_auc(big, "s", "y").first().auc == pytest.approx(want, abs=1e-12)
    assert evaluation.roc_auc_binned(big, "s", "y").first().auc == pytest.approx(want, abs=0.002)
    flipped = big.withColumn("s", -F.col("s"))
    assert evaluation.roc_auc(flipped, "s", "y").first().auc == pytest.approx(1 - want, abs=1e-12)


def test_auc_one_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1)], "s double, y int")
    assert evaluation.roc_auc(df, "s", "y").first().auc is None


def test_zero_missing_report(spark):
    df = spark.createDataFrame([(0.0,), (None,), (float("nan"),), (-1.0,), (5.0,)], "x double")
    r = profile.zero_missing_report(df, ["x"], ["x"]).first()
    assert (r.rows, r.nulls, r.nans, r.zeros, r.negatives) == (5, 1, 1, 1, 1)
    assert r.zero_share == pytest.approx(1 / 3) and r.zero_means_missing


def test_head_is_top_k_with_repeats(spark):
    df = spark.createDataFrame([(3,), (1,), (1,), (2,), (9,), (7,), (4,)], "record_id int")
    assert [(r["rank"], r.record_id) for r in profile.head(df, 5).collect()] == [(1, 1), (2, 1), (3, 2), (4, 3), (5, 4)]
