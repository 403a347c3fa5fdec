"""Profiling: summaries, correlations, histograms, densities and counts.

Every operator is one or two Spark aggregations. Global statistics are a single
``agg`` with map-side partial aggregation, so the hot-key skew of a grouping column
never reaches one task; results come back as small long-format DataFrames.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from clinscore.operators.ranking import at_shares
from clinscore.schema import finite

_QUARTILES = (0.25, 0.5, 0.75)

SERIES_TERMS = 16
"""Terms of a density cell's series."""
KERNEL_REACH = 40
"""Bandwidths beyond which a Gaussian kernel is zero in double precision."""


def _moments_struct(name: str, v: Column) -> Column:
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def _long_values(df: DataFrame, cols, group_by: list[str], skip_infinite: bool) -> DataFrame:
    """(group..., column_name, v) for every finite value of every column."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), finite(c, skip_infinite).alias("v")) for c in cols])
    return df.select(*group_by, F.inline(entries)).where(F.col("v").isNotNull())


def exact_quantiles(df: DataFrame, cols, probs=_QUARTILES, group_by: list[str] | None = None, skip_infinite: bool = True) -> DataFrame:
    """Exact quantiles by linear interpolation between order statistics.

    Values are first counted per distinct value (a partial aggregate), then only those near the
    wanted ranks are sorted. Returns group..., column_name, q0, q1, ... .
    """
    g = list(group_by or [])
    # Groups travel as one struct so that a null group value joins like any other.
    key = ["_g", "column_name"] if g else ["column_name"]
    values = _long_values(df, cols, g, skip_infinite)
    if g:
        values = values.select(F.struct(*g).alias("_g"), "column_name", "v")
    counts = values.groupBy(*key, "v").agg(F.count(F.lit(1)).alias("c"))
    found = at_shares(counts, key, "v", "c", list(probs))
    return found.select(*([F.col(f"_g.{c}").alias(c) for c in g]), "column_name", *[f"q{i}" for i in range(len(probs))])


def describe(
    df: DataFrame,
    cols,
    group_by: list[str] | None = None,
    exact: bool = True,
    accuracy: int = 10000,
    skip_infinite: bool = True,
) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column, in long format.

    Null and NaN (and, by default, infinite) values are skipped. Exact quartiles
    interpolate linearly between order statistics and are computed by distributed
    ranking (``exact_quantiles``); ``exact=False`` uses ``percentile_approx``, whose rank
    error is at most n / ``accuracy`` and whose memory is bounded. With ``group_by`` the
    summary is computed per group.
    """
    g = list(group_by or [])
    cols = list(cols)
    if exact:
        structs = [_moments_struct(c, finite(c, skip_infinite)).alias(f"_s{i}") for i, c in enumerate(cols)]
    else:
        structs = []
        for i, c in enumerate(cols):
            v = finite(c, skip_infinite)
            q = F.percentile_approx(v, list(_QUARTILES), accuracy)
            structs.append(
                F.struct(
                    F.lit(c).alias("column_name"), F.count(v).alias("n"), F.avg(v).alias("mean"),
                    F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
                    q.getItem(0).cast("double").alias("p25"), q.getItem(1).cast("double").alias("p50"),
                    q.getItem(2).cast("double").alias("p75"), F.max(v).alias("max"),
                ).alias(f"_s{i}")
            )
    agg = df.groupBy(*g).agg(*structs) if g else df.agg(*structs)
    packed = F.array(*[F.col(f"_s{i}") for i in range(len(cols))])
    moments = agg.select(*g, F.inline(packed))
    out_cols = ["column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max"]
    if not exact:
        return moments.select(*g, *out_cols)
    quants = exact_quantiles(df, cols, _QUARTILES, g, skip_infinite=skip_infinite).select(
        *g, "column_name", F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75")
    )
    # Both sides have one row per (group, column); null group values match each other.
    on = [moments[c].eqNullSafe(quants[c]) for c in [*g, "column_name"]]
    j = moments.join(quants, on, "left")
    return j.select(*[moments[c] for c in g], *[moments[c] if c not in ("p25", "p50", "p75") else quants[c] for c in out_cols])


def column_means(df: DataFrame, cols) -> DataFrame:
    """Count, zero count and mean (zeros included) of each column; NaN is skipped."""
    structs = []
    for c in cols:
        v = finite(c, skip_infinite=False)
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(v).alias("n"),
                F.count(F.when(v == 0, 1)).alias("zeros"),
                F.avg(v).alias("mean"),
            )
        )
    return df.agg(F.array(*structs).alias("_a")).select(F.inline("_a"))


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per label value, null being its own value."""
    return df.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n"))


def correlation_pairs(df: DataFrame, cols) -> DataFrame:
    """Pearson r of every ordered column pair, missing values dropped pair by pair.

    Each row is expanded to one (pair, x, y) entry per unordered pair and the pairs are
    aggregated with the numerically stable ``regr_*`` moments. The expansion happens
    inside each task and is reduced there by partial aggregation, so the shuffle carries
    one small row per pair per task. r is null for fewer than two complete pairs or a
    constant side, and 1 on the diagonal.
    """
    cols = list(cols)
    vals = df.select(*[finite(c).alias(f"_v{i}") for i, c in enumerate(cols)])
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    entries = F.array(
        *[
            F.struct(F.lit(i).alias("a"), F.lit(j).alias("b"), F.col(f"_v{i}").alias("x"), F.col(f"_v{j}").alias("y"))
            for i, j in pairs
        ]
    )
    moments = vals.select(F.inline(entries)).groupBy("a", "b").agg(
        F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy"), F.regr_sxy("y", "x").alias("sxy")
    )
    raw = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    r = F.when(
        F.col("a") == F.col("b"), F.when(F.col("sxx") > 0, F.lit(1.0))
    ).when((F.col("sxx") > 0) & (F.col("syy") > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    names = F.array(*[F.lit(c) for c in cols])
    upper = moments.select("a", "b", r.alias("r"))
    both = upper.unionByName(upper.where(F.col("a") != F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "r"))
    return both.select(F.get(names, F.col("a")).alias("col_a"), F.get(names, F.col("b")).alias("col_b"), "r")


def _edges(lo: float, hi: float) -> tuple[float, float]:
    """Bin range; an empty range is widened by 0.5 each side, as NumPy does."""
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def value_ranges(df: DataFrame, cols) -> dict[str, tuple[float, float] | None]:
    """Min and max of each column's finite values; one aggregation, two numbers per column."""
    cols = list(cols)
    aggs = []
    for i, c in enumerate(cols):
        v = finite(c)
        aggs += [F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
    row = df.agg(*aggs).first()
    out: dict[str, tuple[float, float] | None] = {}
    for i, c in enumerate(cols):
        lo, hi = row[f"_lo{i}"], row[f"_hi{i}"]
        out[c] = None if lo is None else (float(lo), float(hi))
    return out


def bin_edges(first: float, last: float, bins: int) -> list[float]:
    """numpy.histogram's edges: first + b * ((last - first) / bins), the last one exact."""
    step = (last - first) / bins
    return [b * step + first for b in range(bins)] + [last]


def bin_of(x: Column, edges: list[float]) -> Column:
    """Index of the bin holding x: the number of inner edges at or below x.

    Bin b is [edges[b], edges[b+1]) and the last bin also holds its upper edge, which is
    numpy.histogram's rule; comparing with the literal edges gives its exact answer.
    """
    count = F.lit(0)
    for e in edges[1:-1]:
        count = count + F.when(x >= F.lit(e), 1).otherwise(0)
    return F.when(x.isNotNull(), count)


def feature_histograms(df: DataFrame, cols, bins: int = 20) -> DataFrame:
    """Histogram of each column over its own observed range, all in one pass.

    A first aggregation finds every column's range (two numbers per column); the bin
    edges then enter the second pass as literals. Each row is expanded to one
    (column, bin) pair per column and counted with map-side partial aggregation, so the
    shuffle carries at most columns x bins rows per task. Every bin of every column with
    values is returned, empty bins with n = 0.
    """
    cols = list(cols)
    spark = df.sparkSession
    ranges = {c: r for c, r in value_ranges(df, cols).items() if r is not None}
    schema = "column_name string, bin int, lo double, hi double, n bigint"
    if not ranges:
        return spark.createDataFrame([], schema)
    edges = {c: bin_edges(*_edges(*r), bins) for c, r in ranges.items()}
    names = list(edges)
    vals = df.select(*[finite(c).alias(f"_v{i}") for i, c in enumerate(names)])
    pairs = F.array(
        *[
            F.struct(F.lit(i).alias("col"), bin_of(F.col(f"_v{i}"), edges[c]).alias("bin"))
            for i, c in enumerate(names)
        ]
    )
    counts = (
        vals.select(F.inline(pairs))
        .where(F.col("bin").isNotNull())
        .groupBy("col", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    found = {(r["col"], r["bin"]): r["n"] for r in counts}
    rows = [
        (c, b, edges[c][b], edges[c][b + 1], int(found.get((i, b), 0)))
        for i, c in enumerate(names)
        for b in range(bins)
    ]
    return spark.createDataFrame(rows, schema)


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of one column over its observed range, empty bins included."""
    return feature_histograms(df, [col], bins).drop("column_name")


def density_stats(df: DataFrame, col: str):
    """(n, bandwidth, min, max) of the finite values; bandwidth by Scott's rule.

    None when there are fewer than two values or all are equal: no curve then.
    """
    v = finite(col)
    r = df.agg(F.count(v).alias("n"), F.stddev_samp(v).alias("sd"), F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    if r["n"] < 2 or r["hi"] == r["lo"] or not r["sd"]:
        return None
    n = int(r["n"])
    return n, float(r["sd"]) * n ** (-0.2), float(r["lo"]), float(r["hi"])


def kernel_sums(df: DataFrame, col: str, xs: list[float], h: float) -> list[float]:
    """Sum over the finite values v of the Gaussian kernel at each x, one pass.

    Values are gathered in cells half a bandwidth wide. Seen from a cell's centre, at a distance
    of t bandwidths to v and u to x, the kernel is exp(-u^2 / 2) times the sum over k of
    He_k(u) t^k / k!, with the Hermite polynomials He_k. So a cell needs only its sums of t^k, and
    grid points meet cells instead of values. As |t| <= 1/4, the terms left out are below
    1e-16 of the kernel's peak per value.
    """
    if not math.isfinite(h):
        return [math.nan] * len(xs)
    v, origin = finite(col), F.lit(float(xs[0]))
    centre = F.rint((v - origin) / F.lit(h / 2)) * F.lit(h / 2) + origin
    values = df.select(v.alias("v"), centre.alias("centre")).where(F.col("v").isNotNull())
    powers = [F.lit(1.0), (F.col("v") - F.col("centre")) / F.lit(h)]
    for k in range(2, SERIES_TERMS):
        powers.append(powers[k // 2] * powers[k - k // 2])
    terms = F.array(*[F.sum(p) / F.lit(float(math.factorial(k))) for k, p in enumerate(powers)])
    cells = values.groupBy("centre").agg(terms.alias("terms"))

    u = F.col("u")
    start = F.struct(F.lit(0.0).alias("k"), F.lit(0.0).alias("before"), F.lit(1.0).alias("he"), F.lit(0.0).alias("total"))
    step = lambda s, term: F.struct(
        (s["k"] + 1).alias("k"),
        s["he"].alias("before"),
        (u * s["he"] - s["k"] * s["before"]).alias("he"),
        (s["total"] + term * s["he"]).alias("total"),
    )
    found = (
        cells.select("centre", "terms", F.posexplode(F.array(*[F.lit(float(x)) for x in xs])).alias("point", "x"))
        .select("point", "terms", ((F.col("x") - F.col("centre")) / F.lit(h)).alias("u"))
        .where(F.abs("u") < KERNEL_REACH)
        .groupBy("point")
        .agg(F.sum(F.exp(-u * u / 2) * F.aggregate("terms", start, step)["total"]).alias("k"))
        .collect()
    )
    norm = 1.0 / (h * math.sqrt(2.0 * math.pi))
    sums = {r["point"]: r["k"] for r in found}
    return [max(0.0, sums.get(i, 0.0)) * norm for i in range(len(xs))]


def density_curve(df: DataFrame, col: str, points: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max.

    Bandwidth is Scott's rule, h = std * n^(-1/5). ``scaled`` multiplies by n times the
    histogram bin width, to overlay counts. The result has ``points`` rows; the data is
    read in two aggregations.
    """
    spark = df.sparkSession
    schema = "point int, x double, density double, scaled double"
    st = density_stats(df, col)
    if st is None:
        return spark.createDataFrame([], schema)
    n, h, lo, hi = st
    xs = [lo + i * (hi - lo) / (points - 1) for i in range(points)]
    sums = kernel_sums(df, col, xs, h)
    width = (hi - lo) / bins
    rows = [(i, xs[i], sums[i] / n, sums[i] / n * n * width) for i in range(points)]
    return spark.createDataFrame(rows, schema)


def density_at(df: DataFrame, col: str, xs: list[float]) -> list[float | None]:
    """Kernel density of ``col`` at the given points (None everywhere when undefined)."""
    st = density_stats(df, col)
    if st is None:
        return [None] * len(xs)
    n, h, _, _ = st
    return [s / n for s in kernel_sums(df, col, xs, h)]


def head(df: DataFrame, n: int = 5, order_by: str = "record_id") -> DataFrame:
    """The n rows with the smallest ``order_by`` (a top-k, not a sort), ranked from 1."""
    top = df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)
    w = Window.orderBy(F.col(order_by).asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *df.columns)


def zero_missing_report(df: DataFrame, cols, zero_missing=()) -> DataFrame:
    """Rows, nulls, NaNs, zeros and negatives per column, with the share of zeros."""
    zm = set(zero_missing)
    structs = []
    for c in cols:
        x = F.col(c).cast("double")
        nans = F.count(F.when(F.isnan(x), 1))
        nulls = F.count(F.when(x.isNull(), 1))
        zeros = F.count(F.when(x == 0, 1))
        rows = F.count(F.lit(1))
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                rows.alias("rows"),
                nulls.alias("nulls"),
                nans.alias("nans"),
                zeros.alias("zeros"),
                F.count(F.when(x < 0, 1)).alias("negatives"),
                F.try_divide(zeros.cast("double"), (rows - nulls - nans).cast("double")).alias("zero_share"),
                F.lit(c in zm).alias("zero_means_missing"),
            )
        )
    return df.agg(F.array(*structs).alias("_a")).select(F.inline("_a"))


def class_balance(df: DataFrame, group: str, label: str) -> DataFrame:
    """Positives, negatives and unlabelled rows per group value, with the positive rate."""
    y = F.col(label)
    pos = F.count(F.when(y == 1, 1))
    neg = F.count(F.when(y == 0, 1))
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("records"),
        pos.alias("positives"),
        neg.alias("negatives"),
        (F.count(F.lit(1)) - pos - neg).alias("unlabelled"),
        F.try_divide(pos.cast("double"), (pos + neg).cast("double")).alias("positive_rate"),
    )
