"""Model selection, persistence and stream scoring on small made-up tables."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from clinscore.functions import payloads
from clinscore.operators import models, prepare
from clinscore.sources import generate
from clinscore.sources.messages import log_stream
from clinscore.streaming.scoring import await_all, score_messages, start
from clinscore.schema import FEATURES, FeatureColumn, RecordSpec

SPEC = RecordSpec(
    columns=tuple(
        FeatureColumn(c, i + 1, "integer" if c not in ("BMI", "DiabetesPedigreeFunction") else "number", lo, hi, d, False)
        for i, (c, lo, hi, d) in enumerate(
            [
                ("Pregnancies", 0, 15, 0),
                ("Glucose", 50, 200, 0),
                ("BloodPressure", 40, 120, 0),
                ("SkinThickness", 10, 50, 0),
                ("Insulin", 15, 276, 0),
                ("BMI", 18, 50, 1),
                ("DiabetesPedigreeFunction", 0.1, 2.5, 2),
                ("Age", 21, 80, 0),
            ]
        )
    )
)


@pytest.fixture(scope="module")
def records(spark):
    """Made-up labelled records: glucose and BMI drive the label; a tenth of Insulin is 0."""
    rows = generate.generate_records(spark, SPEC, 1500, seed=5)
    label = ((F.col("Glucose") + 2 * F.col("BMI") + F.pmod(F.col("record_id") * 7919, F.lit(60))) > 190).cast("int")
    return (
        rows.withColumnRenamed("id", "record_id")
        .withColumn("Insulin", F.when(F.col("record_id") % 10 == 0, F.lit(0.0)).otherwise(F.col("Insulin")))
        .withColumn("Outcome", label)
    )


@pytest.fixture(scope="module")
def fitted(spark, records):
    flag = prepare.split_flag(F.col("record_id"), 42)
    train, test = records.where(flag), records.where(~flag)
    fills = prepare.fill_values(train, ["Insulin"])
    fs = models.fit_candidates(train, test, models.DEFAULT_CANDIDATES, fills)
    board = models.leaderboard(spark, fs)
    yield fs, board, fills
    fs.release()


def test_leaderboard_has_one_best(fitted):
    _, board, _ = fitted
    rows = board.collect()
    assert sorted(r["rank"] for r in rows) == [1, 2]
    assert sum(r.is_best for r in rows) == 1
    assert all(0.5 < r.auc <= 1.0 for r in rows)


def test_tie_goes_to_logistic_regression(spark):
    rows = [(i, float(i % 2), i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "record_id bigint, f double, Outcome int")
    flag = prepare.split_flag(F.col("record_id"), 42)
    fs = models.fit_candidates(df.where(flag), df.where(~flag), models.DEFAULT_CANDIDATES, {}, features=("f",))
    board = {r.name: r for r in models.leaderboard(spark, fs).collect()}
    fs.release()
    assert board[models.LOGISTIC].auc == board[models.FOREST].auc == 1.0
    assert board[models.LOGISTIC].is_best and not board[models.FOREST].is_best


def test_saved_pipeline_scores_identically_and_repairs_zeros(spark, fitted, records):
    fs, _, fills = fitted
    model = fs.models[1]
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "pipeline")
    models.save_model(model, path)
    models.save_model(model, path)
    loaded = models.load_model(spark, path)
    a = models.score(records, model, keep=["record_id"]).withColumnRenamed("p_positive", "pa")
    b = models.score(records, loaded, keep=["record_id"]).withColumnRenamed("p_positive", "pb")
    assert a.join(b, "record_id").where(F.col("pa") != F.col("pb")).count() == 0
    zero = records.where(F.col("Insulin") == 0).limit(5)
    filled = zero.withColumn("Insulin", F.lit(fills["Insulin"]))
    pz = {r.record_id: r.p_positive for r in models.score(zero, loaded, keep=["record_id"]).collect()}
    pf = {r.record_id: r.p_positive for r in models.score(filled, loaded, keep=["record_id"]).collect()}
    assert pz == pf


def test_load_without_model_fails_clearly(spark):
    with pytest.raises(FileNotFoundError):
        models.load_model(spark, "/nonexistent/clinscore-model")


def test_prediction_follows_probability(fitted, records):
    fs, _, _ = fitted
    s = models.score(records, fs.models[2], keep=["record_id"])
    assert s.where((F.col("prediction") == 1) != (F.col("p_positive") > 0.5)).count() == 0


def _write_messages(spark, folder, part, ids, extra_bad=False):
    msgs = generate.feed_messages(spark, SPEC, max(ids) + 1, seed=9).where(F.col("id").isin(list(ids)))
    log = msgs.select(
        F.lit("intake.readings").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("id").alias("offset"),
        F.timestamp_seconds(F.col("id") * 3600).alias("timestamp"),
        "key",
        "value",
    )
    if extra_bad:
        # Made-up broken messages that must be quarantined, not scored.
        bad = spark.createDataFrame(
            [("intake.readings", 1, 0, b"{oops"), ("intake.readings", 1, 1, b"")],
            "topic string, partition int, offset bigint, value binary",
        ).select("topic", "partition", "offset", F.timestamp_seconds(F.lit(0)).alias("timestamp"), F.lit(None).cast("binary").alias("key"), "value")
        log = log.unionByName(bad)
    log.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part={part}"))


def test_stream_history_survives_restart_and_equals_batch(spark, fitted):
    fs, _, _ = fitted
    model = fs.models[1]
    root = tempfile.mkdtemp(prefix="stream-")
    src, out, cp = os.path.join(root, "log"), os.path.join(root, "history"), os.path.join(root, "cp")
    _write_messages(spark, src, 0, range(0, 40), extra_bad=True)
    _write_messages(spark, src, 1, range(40, 80))

    def run():
        stream = log_stream(spark, src, max_files_per_trigger=1)
        await_all(start(score_messages(stream, model), cp, sink=out))

    run()
    assert spark.read.parquet(out).count() == 80
    _write_messages(spark, src, 2, range(80, 100))
    run()
    run()
    hist = spark.read.parquet(out)
    assert hist.count() == 100 and hist.select("topic", "partition", "offset").distinct().count() == 100
    batch = score_messages(spark.read.parquet(src).drop("part"), model)
    assert hist.exceptAll(batch.select(*hist.columns)).count() == 0


def test_score_messages_skips_rejects(spark, fitted):
    fs, _, _ = fitted
    df = spark.createDataFrame(
        [("t", 0, 0, b'{"Pregnancies":1}'), ("t", 0, 1, b"[1]")], "topic string, partition int, offset bigint, value binary"
    ).withColumn("timestamp", F.current_timestamp())
    assert score_messages(df, fs.models[1]).count() == 0
    assert payloads.rejected(payloads.with_validation(df, FEATURES)).count() == 2


def test_live_board_matches_scored_batch(spark, sf0001):
    from clinscore.plans import live

    board = live.live_predict_board(spark, sf0001)
    scored = live.score_stream(spark, sf0001)
    expected = {r.prediction: r.n for r in scored.groupBy("prediction").agg(F.count("*").alias("n")).collect()}
    rows = board.collect()
    assert {r.prediction: r.n for r in rows} == expected
    total = sum(expected.values())
    assert all(r.total == total for r in rows)
    assert all(r.positive == expected.get(1, 0) and r.negative == expected.get(0, 0) for r in rows)


def test_calibration_bins_match_brute_force(spark):
    from clinscore.operators.evaluation import calibration_bins

    # Made-up scores: edge probabilities, a null score, a label outside 0/1, empty bins.
    rows = [(0.0, 0), (0.05, 1), (0.1, 0), (0.19, 1), (0.55, 1), (0.55, 0), (0.999, 1), (1.0, 1), (None, 1), (0.3, 2)]
    df = spark.createDataFrame(rows, "p double, y int")
    got = {r.bin: r for r in calibration_bins(df, "p", "y", 10).collect()}
    assert sorted(got) == list(range(10))
    for b in range(10):
        members = [(p, y) for p, y in rows if p is not None and y in (0, 1) and min(int(p * 10), 9) == b]
        r = got[b]
        assert r.n == len(members) and r.positives == sum(y for _, y in members)
        assert r.lo == pytest.approx(b / 10) and r.hi == pytest.approx((b + 1) / 10)
        if members:
            assert r.mean_predicted == pytest.approx(sum(p for p, _ in members) / len(members))
            assert r.observed_rate == pytest.approx(sum(y for _, y in members) / len(members))
        else:
            assert r.mean_predicted is None and r.observed_rate is None


def test_calibration_of_saved_model_covers_test_rows(spark, sf0001):
    from clinscore.plans import training

    cal = training.calibration_bins(spark, sf0001)
    rows = training.usable_records(spark, sf0001)
    held_out = prepare.dedupe(rows.where(~prepare.split_flag(F.col("record_id"), 42)))
    assert cal.count() == 10
    assert cal.agg(F.sum("n")).first()[0] == held_out.count()
    assert cal.agg(F.sum("positives")).first()[0] == held_out.where("Outcome = 1").count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_score_drift_by_site_matches_brute_force(spark, data_root, folder):
    from clinscore.plans import scoring
    from clinscore.plans.tables import patient_records

    tables = os.path.join(data_root, folder)

    got = scoring.score_drift_by_site(spark, tables).toPandas()
    scored = scoring.positive_probability(spark, tables).toPandas()
    meta = patient_records(spark, tables).select("record_id", "site_code", "recorded_at").dropDuplicates(["record_id"]).toPandas()
    df = scored.merge(meta, on="record_id")
    ts = df["recorded_at"]
    df["day"] = (ts.dt.tz_convert("UTC") if ts.dt.tz is not None else ts).dt.date
    exp = df.groupby(["site_code", "day"], dropna=False).agg(
        records=("p_positive", "size"), positives=("prediction", "sum"), mean_p_positive=("p_positive", "mean")
    ).reset_index()
    day = df.groupby("day")["p_positive"].mean()
    exp["drift"] = exp["mean_p_positive"] - exp["day"].map(day)
    assert len(got) == len(exp) and got["records"].sum() == len(df)
    m = exp.merge(got, on=["site_code", "day"], suffixes=("", "_got"))
    assert len(m) == len(exp)
    assert (m["records"] == m["records_got"]).all() and (m["positives"] == m["positives_got"]).all()
    assert m["mean_p_positive"].values == pytest.approx(m["mean_p_positive_got"].values)
    assert m["drift"].values == pytest.approx(m["drift_got"].values)


def test_messages_sent_during_a_stop_arrive_after_the_restart(spark, tmp_path):
    from clinscore.sources.messages import MESSAGE_SCHEMA, stream_latest

    log, ends, out = (str(tmp_path / n) for n in ("log", "ends", "out"))

    def send(first, last):
        rows = [("t", 0, k, None, None, b"x") for k in range(first, last)]
        by_name = [dict(zip(("topic", "partition", "offset", "timestamp", "key", "value"), r, strict=True)) for r in rows]
        spark.createDataFrame([tuple(r.get(f.name) for f in MESSAGE_SCHEMA) for r in by_name], MESSAGE_SCHEMA).write.mode("append").parquet(log)

    def read():
        stream = stream_latest(spark, log, ends_path=ends)
        query = stream.writeStream.option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start(out)
        query.awaitTermination()
        return sorted(r.offset for r in spark.read.schema(MESSAGE_SCHEMA).parquet(out).collect())

    send(0, 5)
    assert read() == []
    send(5, 9)
    assert read() == [5, 6, 7, 8]
