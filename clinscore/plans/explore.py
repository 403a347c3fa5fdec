"""Profiling jobs over the labelled records and other large numeric tables.

All of them read the tables as stored and finish in one or two aggregations with
map-side partial aggregation; results are small long-format tables. The SQL constants
state the same results in plain SQL over the same tables (DuckDB dialect) and serve as
test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clinscore.operators import prepare, profile
from clinscore.plans.tables import patient_records, spec, table
from clinscore.schema import FEATURES, LABEL, RECORD_META, ZERO_MISSING
from clinscore.storage import job_dir

PROFILE_COLUMNS = (*FEATURES, LABEL)
# Numeric columns of lineitem used for the large-table summaries.
LINEITEM_COLUMNS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def _finite_sql(c: str) -> str:
    x = f'CAST("{c}" AS DOUBLE)'
    return f"CASE WHEN isnan({x}) OR isinf({x}) THEN NULL ELSE {x} END"


def describe_sql(table_name: str, cols, group: str | None = None) -> str:
    """Count, mean, sample std, min, linear quartiles and max per column, in SQL."""
    parts = []
    for c in cols:
        v = _finite_sql(c)
        g = f'"{group}", ' if group else ""
        parts.append(
            f"SELECT {g}'{c}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, "
            f"min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, "
            f"quantile_cont(v, 0.75) AS p75, max(v) AS max "
            f"FROM (SELECT {g}{v} AS v FROM {table_name}) t" + (f' GROUP BY "{group}"' if group else "")
        )
    return "\nUNION ALL\n".join(parts)


DESCRIBE_RECORDS_SQL = describe_sql("patient_records", PROFILE_COLUMNS)
DESCRIBE_LINEITEM_SQL = describe_sql("lineitem", LINEITEM_COLUMNS)
DESCRIBE_BY_OUTCOME_SQL = describe_sql("patient_records", FEATURES, group=LABEL)

CLASS_COUNTS_SQL = 'SELECT CAST("Outcome" AS INTEGER) AS label, count(*) AS n FROM patient_records GROUP BY 1'

COLUMN_MEANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(v) AS n, count(*) FILTER (WHERE v = 0) AS zeros, avg(v) AS mean "
    f"FROM (SELECT {_finite_sql(c)} AS v FROM patient_records) t"
    for c in ZERO_MISSING
)

HEAD_ROWS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY record_id) AS INTEGER) AS rank, * "
    "FROM (SELECT * FROM patient_records ORDER BY record_id LIMIT 5) t"
)


def _corr_sql(cols) -> str:
    parts = []
    for a in cols:
        for b in cols:
            x, y = _finite_sql(a), _finite_sql(b)
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0 "
                f"THEN greatest(-1.0, least(1.0, regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)))) END AS r "
                f"FROM (SELECT {x} AS x, {y} AS y FROM patient_records) t"
            )
    return "\nUNION ALL\n".join(parts)


CORRELATION_PAIRS_SQL = _corr_sql(PROFILE_COLUMNS)

ZERO_MISSING_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE isnan(CAST(\"{c}\" AS DOUBLE))) AS nans, "
    f"count(*) FILTER (WHERE \"{c}\" = 0) AS zeros, count(*) FILTER (WHERE \"{c}\" < 0) AS negatives, "
    f"CAST(count(*) FILTER (WHERE \"{c}\" = 0) AS DOUBLE) / nullif(count(*) - count(*) FILTER (WHERE \"{c}\" IS NULL) "
    f"- count(*) FILTER (WHERE isnan(CAST(\"{c}\" AS DOUBLE))), 0) AS zero_share, "
    f"(SELECT zero_is_missing FROM feature_spec WHERE column_name = '{c}') AS zero_means_missing "
    f"FROM patient_records"
    for c in PROFILE_COLUMNS
)

CLASS_BALANCE_BY_SITE_SQL = """
SELECT site_code, count(*) AS records,
       count(*) FILTER (WHERE "Outcome" = 1) AS positives,
       count(*) FILTER (WHERE "Outcome" = 0) AS negatives,
       count(*) FILTER (WHERE "Outcome" IS NULL OR "Outcome" NOT IN (0, 1)) AS unlabelled,
       CAST(count(*) FILTER (WHERE "Outcome" = 1) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE "Outcome" IN (0, 1)), 0) AS positive_rate
FROM (SELECT DISTINCT ON (record_id) * FROM patient_records) t
GROUP BY site_code
"""

DEDUPE_RECORDS_SQL = "SELECT DISTINCT ON (record_id) * FROM patient_records"


def _impute_sql(nonzero: bool) -> str:
    cols = []
    fills = []
    for c in FEATURES:
        v = f'CASE WHEN isnan(CAST("{c}" AS DOUBLE)) THEN NULL ELSE CAST("{c}" AS DOUBLE) END'
        if c in ZERO_MISSING:
            cond = f" WHERE {v} <> 0" if nonzero else ""
            fills.append(f'(SELECT avg({v}) FROM patient_records{cond}) AS "f_{c}"')
            cols.append(f'CASE WHEN {v} = 0 THEN coalesce(f."f_{c}", 0.0) ELSE {v} END AS "{c}"')
        else:
            cols.append(f'CAST("{c}" AS DOUBLE) AS "{c}"')
    return (
        f"SELECT record_id, {', '.join(cols)} FROM patient_records CROSS JOIN (SELECT {', '.join(fills)}) f"
    )


IMPUTE_ZEROS_SQL = _impute_sql(False)
IMPUTE_ZEROS_NONZERO_MEAN_SQL = _impute_sql(True)


def _histogram_sql(table_name: str, c: str, bins: int) -> str:
    """numpy.histogram-compatible bins of one column in SQL, empty bins included."""
    v = _finite_sql(c)
    return f"""
WITH v AS (SELECT {v} AS x FROM {table_name}),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS a,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS b
      FROM v HAVING count(x) > 0),
g AS (SELECT CAST(i AS INTEGER) AS bin,
             i * ((b - a) / {bins}.0) + a AS lo,
             CASE WHEN i + 1 >= {bins} THEN b ELSE (i + 1) * ((b - a) / {bins}.0) + a END AS hi
      FROM r, range({bins}) t(i))
SELECT g.bin, g.lo, g.hi,
       CAST((SELECT count(*) FROM v WHERE v.x >= g.lo AND (v.x < g.hi OR (g.bin = {bins - 1} AND v.x <= g.hi))) AS BIGINT) AS n
FROM g
"""


HISTOGRAM_BINS_SQL = _histogram_sql("patient_records", "Glucose", 20)


def _roc_sql() -> str:
    parts = []
    for c in FEATURES:
        parts.append(
            f"""SELECT '{c}' AS column_name, sum(pos) AS positives, sum(neg) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
         sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM (SELECT s, pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM (SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
            FROM (SELECT {_finite_sql(c)} AS s, "Outcome" AS y FROM patient_records WHERE "Outcome" IN (0, 1)) t
            WHERE s IS NOT NULL GROUP BY s) d) w"""
        )
    return "\nUNION ALL\n".join(f"SELECT column_name, CAST(positives AS BIGINT) AS positives, CAST(negatives AS BIGINT) AS negatives, auc FROM ({p})" for p in parts)


ROC_AUC_SQL = _roc_sql()

SPLIT_TRAIN_TEST_SQL = """
SELECT record_id,
       CAST('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 80 AS is_train
FROM (SELECT DISTINCT record_id FROM patient_records) t
"""


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_records(spark, data_dir)


def describe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact column summary of the eight features and the label, raw."""
    return profile.describe(records(spark, data_dir), PROFILE_COLUMNS)


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n rows with the smallest record_id, ranked."""
    return profile.head(records(spark, data_dir), n, "record_id")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_counts(records(spark, data_dir), LABEL)


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_pairs(records(spark, data_dir), PROFILE_COLUMNS)


def explore_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The explore page: column summary returned; first rows, class counts and
    correlations written beside it as tables under the job's folder."""
    out = job_dir(spark, "explore_report")
    head_rows(spark, data_dir).write.mode("overwrite").parquet(f"{out}/head_rows")
    class_counts(spark, data_dir).write.mode("overwrite").parquet(f"{out}/class_counts")
    correlation_pairs(spark, data_dir).write.mode("overwrite").parquet(f"{out}/correlation_pairs")
    return describe_records(spark, data_dir)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact summary of lineitem's numeric columns."""
    return profile.describe(table(spark, data_dir, "lineitem"), LINEITEM_COLUMNS)


def describe_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """As describe_columns with quartiles from bounded-memory sketches (rank error <= n/1000)."""
    return profile.describe(table(spark, data_dir, "lineitem"), LINEITEM_COLUMNS, exact=False, accuracy=1000)


def describe_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column summary of the eight features per label value, in one grouped pass."""
    df = records(spark, data_dir).withColumn(LABEL, F.col(LABEL).cast("int"))
    return profile.describe(df, FEATURES, group_by=[LABEL])


def column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill values of the standard repair: means of the zero-means-missing columns."""
    return profile.column_means(records(spark, data_dir), ZERO_MISSING)


def histogram_bins(spark: SparkSession, data_dir: str, column: str = "Glucose", bins: int = 20) -> DataFrame:
    return profile.histogram(records(spark, data_dir), column, bins)


def density_curve(spark: SparkSession, data_dir: str, column: str = "Glucose", points: int = 200) -> DataFrame:
    return profile.density_curve(records(spark, data_dir), column, points)


def feature_histograms(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return profile.feature_histograms(records(spark, data_dir), PROFILE_COLUMNS, bins)


def zero_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    s = spec(spark, data_dir)
    return profile.zero_missing_report(records(spark, data_dir), PROFILE_COLUMNS, s.zero_missing)


def class_balance_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label balance per site over distinct records (repeats are identical copies)."""
    distinct = prepare.dedupe(records(spark, data_dir), "record_id")
    return profile.class_balance(distinct, "site_code", LABEL)


def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record_id, written as the deduplicated records table."""
    out = f"{job_dir(spark, 'dedupe_records')}/patient_records"
    prepare.dedupe(records(spark, data_dir), "record_id").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.feature_list(spark, records(spark, data_dir), LABEL, RECORD_META)


def _imputed(spark: SparkSession, data_dir: str, include_zeros: bool) -> DataFrame:
    df = records(spark, data_dir)
    fills = prepare.fill_values(df, ZERO_MISSING, include_zeros=include_zeros)
    rows = df.select("record_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])
    return prepare.impute_zeros(rows, fills)


def impute_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zeros in the repaired columns replaced by the column mean, zeros included."""
    return _imputed(spark, data_dir, True)


def impute_zeros_nonzero_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zeros in the repaired columns replaced by the mean of the non-zero values."""
    return _imputed(spark, data_dir, False)


def repair_then_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(impute_zeros(spark, data_dir), FEATURES)
