"""Stored content that is replaced in steps: keyed tables, saved models, jobs stopped and restarted."""

import os
import uuid

import pytest

from clinscore.operators import models
from clinscore.plans import live, training, uploads
from clinscore.sources.messages import log_stream
from clinscore.versions import KeyedTable, Replaceable

SCORES = "id int, topic string, score double, at int"


def content(table):
    return sorted(tuple(r) for r in table.read().collect())


def n_files(path):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names)


def test_merging_keeps_the_newest_row_and_replays_change_nothing(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ("topic", "id"), parts=4)
    assert table.read() is None
    first = spark.createDataFrame([(k, "a", 0.5, 1) for k in range(50)] + [(0, "a", 0.9, 0)], SCORES)
    table.merge(first, "at")
    table.merge(first.where("false"), "at")
    want = sorted((k, "a", 0.5, 1) for k in range(50))
    assert content(table) == want
    second = spark.createDataFrame([(3, "a", 0.7, 2), (3, "b", 0.1, 2), (4, "a", 0.2, 0), (None, "a", 0.3, 2)], SCORES)
    for _ in range(4):
        table.merge(second, "at")
    rows = {(r.topic, r.id): (r.score, r.at) for r in table.read().collect()}
    assert len(rows) == 52 and rows["a", 3] == (0.7, 2) and rows["b", 3] == (0.1, 2) and rows["a", 4] == (0.5, 1) and rows["a", None] == (0.3, 2)
    size = n_files(tmp_path)
    for _ in range(3):
        table.merge(second, "at")
    assert n_files(tmp_path) <= max(size, 8)


def test_replacing_removes_all_rows_of_a_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), ("id",), parts=4)
    rows = spark.createDataFrame([(k % 5, "a", float(k), k) for k in range(20)], SCORES)
    for _ in range(2):
        table.replace(rows, rows)
        assert content(table) == sorted(tuple(r) for r in rows.collect())
    table.replace(rows.where("at = 3"), rows.where("id in (2, 3)"))
    assert content(table) == sorted(tuple(r) for r in rows.where("at = 3 or id not in (2, 3)").collect())
    table.replace(rows.where("false"), rows)
    assert table.read() is None
    table.replace(rows, rows)
    assert table.read().count() == 20


def test_a_save_cut_short_leaves_the_earlier_model(spark, sf0001, tmp_path):
    first = training.ensure_model(spark, sf0001)
    path = str(tmp_path / "model")
    models.save_model(first, path)
    store = Replaceable(spark, path)
    after = store.current().switched([0])
    os.makedirs(f"{store.folder(after)}/metadata")  # a save that died after its first folder
    loaded = models.load_model(spark, path)
    assert [s.uid for s in loaded.stages] == [s.uid for s in first.stages]
    for _ in range(3):
        models.save_model(first, path)
        assert models.load_model(spark, path)
    first.write().save(str(tmp_path / "plain"))
    assert models.load_model(spark, str(tmp_path / "plain"))


JOBS = {
    "stream_replay_messages": live.stream_replay_messages,
    "stream_score_consumer": live.stream_score_consumer,
    "emit_results": live.emit_results,
    "score_stream": live.score_stream,
    "running_counts": live.running_counts,
    "running_distribution": live.running_distribution,
    "running_distribution_fixed_bins": live.running_distribution_fixed_bins,
    "latest_record": live.latest_record,
    "daily_prediction_rates": live.daily_prediction_rates,
    "live_predict_board": live.live_predict_board,
    "upsert_scored_history": live.upsert_scored_history,
}


def comparable(df):
    rows = df.drop("scored_at").collect()
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", JOBS)
def test_stream_jobs_go_on_where_they_stopped(spark, sf0001, tmp_path, name):
    log = spark.read.parquet(f"{sf0001}/topic_messages.parquet").where("offset < 120")
    folder, run = str(tmp_path / "log"), uuid.uuid4().hex
    log.where("timestamp < '2025-05-01'").coalesce(1).write.parquet(folder)
    before = comparable(JOBS[name](spark, sf0001, run=run, messages=log_stream(spark, folder)))
    log.where("timestamp >= '2025-05-01'").coalesce(1).write.mode("append").parquet(folder)
    for _ in range(2):
        resumed = comparable(JOBS[name](spark, sf0001, run=run, messages=log_stream(spark, folder)))
    assert resumed == comparable(JOBS[name](spark, sf0001, messages=log_stream(spark, folder)))
    assert resumed != before


def test_ingesting_twice_does_not_double_the_records(spark, data_root):
    folder = f"{data_root}/odd"
    accepted = uploads.upload_ingest(spark, folder)
    uploads.upload_ingest(spark, folder)
    stored = uploads.records_table(spark, folder).read()
    assert stored.count() == accepted.count() > 0
    assert stored.select(accepted.columns).exceptAll(accepted).isEmpty()
