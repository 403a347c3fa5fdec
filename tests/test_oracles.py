"""Profiling jobs against the same results stated in SQL and run by DuckDB."""

import math
import os

import duckdb
import pytest

from clinscore.plans import explore, training

TABLES = ("patient_records", "lineitem", "feature_spec")

CASES = [
    ("describe_records", explore.describe_records, explore.DESCRIBE_RECORDS_SQL, ["column_name"]),
    ("describe_columns", explore.describe_columns, explore.DESCRIBE_LINEITEM_SQL, ["column_name"]),
    ("describe_by_outcome", explore.describe_by_outcome, explore.DESCRIBE_BY_OUTCOME_SQL, ["Outcome", "column_name"]),
    ("class_counts", explore.class_counts, explore.CLASS_COUNTS_SQL, ["label"]),
    ("column_means", explore.column_means, explore.COLUMN_MEANS_SQL, ["column_name"]),
    ("head_rows", explore.head_rows, explore.HEAD_ROWS_SQL, ["rank"]),
    ("correlation_pairs", explore.correlation_pairs, explore.CORRELATION_PAIRS_SQL, ["col_a", "col_b"]),
    ("zero_missing_report", explore.zero_missing_report, explore.ZERO_MISSING_REPORT_SQL, ["column_name"]),
    ("class_balance_by_site", explore.class_balance_by_site, explore.CLASS_BALANCE_BY_SITE_SQL, ["site_code"]),
    ("dedupe_records", explore.dedupe_records, explore.DEDUPE_RECORDS_SQL, ["record_id"]),
    ("impute_zeros", explore.impute_zeros, explore.IMPUTE_ZEROS_SQL, None),
    ("impute_zeros_nonzero_mean", explore.impute_zeros_nonzero_mean, explore.IMPUTE_ZEROS_NONZERO_MEAN_SQL, None),
    ("histogram_bins", explore.histogram_bins, explore.HISTOGRAM_BINS_SQL, ["bin"]),
    ("roc_auc", training.roc_auc, explore.ROC_AUC_SQL, ["column_name"]),
    ("split_train_test", training.split_train_test, explore.SPLIT_TRAIN_TEST_SQL, ["record_id"]),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows, cols, key):
    out = [tuple(_norm(r[c]) for c in cols) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def duck(data_root):
    def connect(sf):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_root, sf, t)}.parquet')")
        return con

    return connect


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, duck, sf, name, job, sql, key):
    got_df = job(spark, os.path.join(data_root, sf))
    cols = got_df.columns
    got = got_df.collect()
    con = duck(sf)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    want = [dict(zip(names, r)) for r in res.fetchall()]
    assert names == cols or sorted(names) == sorted(cols), (names, cols)
    g = _rows([r.asDict() for r in got], cols, key)
    w = _rows(want, cols, key)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= 1e-6 * max(1.0, abs(y)), (name, a, b)
            else:
                assert x == y, (name, a, b)
