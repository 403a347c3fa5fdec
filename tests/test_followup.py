"""Jobs that follow a model in use, on small made-up tables."""

import datetime
import json
import random
import tempfile

from clinscore.operators import drift, evaluation
from clinscore.operators import messages as log_operators
from clinscore.schema import FEATURES
from clinscore.sources import uploads
from clinscore.streaming.scoring import start


def test_distance_between_live_and_stored_values(spark):
    live = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", None), ("b", 0.0), ("c", 9.0)], "month string, x double")
    stored = spark.createDataFrame([(2.0,), (3.0,), (0.0,), (float("nan"),)], "x double")
    found = drift.compare(drift.value_counts(live, ["x"], ["x"], by=["month"]), drift.value_counts(stored, ["x"], ["x"]), "month")
    rows = {r["month"]: r for r in found.collect()}
    assert rows["a"]["distance"] == 0.5 and rows["a"]["measured"] == 2
    assert abs(rows["a"]["missing_share"] - 1 / 3) < 1e-12 and rows["a"]["stored_missing_share"] == 0.5
    assert rows["b"]["distance"] is None and rows["b"]["missing_share"] == 1
    assert rows["c"]["distance"] == 1.0


def test_threshold_counts_equal_a_plain_loop(spark):
    scored = [(i % 101 / 100, i % 3 % 2) for i in range(300)] + [(0.005, 1), (0.29000000000000004, 0)]
    found = evaluation.threshold_counts(spark.createDataFrame(scored, "p double, y int"), "p", "y").collect()
    assert sorted(r["threshold_pct"] for r in found) == list(range(101))
    for r in found:
        flagged = [y for p, y in scored if p > r["threshold_pct"] / 100]
        assert (r["true_positives"], r["false_positives"]) == (sum(flagged), len(flagged) - sum(flagged))
        assert r["precision"] == (sum(flagged) / len(flagged) if flagged else None)


def test_upload_lines_as_readings(spark):
    head, good = ",".join(FEATURES), "1,2,3,4,5,6.5,.7,8"
    lines = [
        (1, 1, head + ",Note\r"), (1, 2, good + ",any text\r"), (1, 3, good), (1, 4, good.replace("6.5", "six") + ",x"),
        (1, 5, good.replace("6.5", "NA") + ",x"), (1, 6, "# end"), (1, 7, ""), (2, 1, head.replace("Age", "Years")), (2, 2, good),
    ]
    table = spark.createDataFrame([(u, f"{u}.csv", n, t) for u, n, t in lines], "upload_id long, file_name string, line_no int, line string")
    found = {(r["upload_id"], r["line_no"]): r for r in uploads.readings(table).collect()}
    status = {k: r["status"] for k, r in found.items()}
    assert status == {(1, 2): "scored", (1, 3): "cell_count", (1, 4): "not_number", (1, 5): "missing_value", (2, 2): "missing_column"}
    assert found[1, 2]["BMI"] == 6.5 and found[1, 4]["Age"] is None


LOG = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def made_up_log(n=240):
    """Messages of a few made-up devices, with copies, unusable payloads, nulls and long silences."""
    draw = random.Random(4)
    values = [json.dumps(dict.fromkeys(FEATURES, k)).encode() for k in range(12)] + [b"no json", b"", None]
    begin = datetime.datetime(2025, 3, 1)
    later = lambda: begin + datetime.timedelta(seconds=draw.choice([1, 60, 3600, 90_000]) * draw.randrange(20), microseconds=draw.randrange(3))
    return [("t", i % 3, i // 3, later(), draw.choice([b"a", b"a", b"b", b"", None]), draw.choice(values)) for i in range(n)] + [
        ("t", 9, 0, begin, b"once", values[0])
    ]


def test_device_health_equals_a_plain_loop(spark):
    log = made_up_log()
    found = {bytes(r["device"]): r for r in log_operators.device_health(spark.createDataFrame(log, LOG)).collect()}
    assert set(found) == {b"a", b"b", b"", b"once"}
    latest = max(m[3] for m in log)
    for key, r in found.items():
        own = [m for m in log if m[4] == key]
        times, values = sorted(m[3] for m in own), [m[5] for m in own if m[5] is not None]
        gaps = [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        assert r["messages"] == len(own) and r["resent"] == len(values) - len(set(values))
        assert r["rejected"] == sum(m[5] in (None, b"", b"no json") for m in own)
        assert (r["first_at"], r["last_at"]) == (times[0], times[-1])
        assert r["longest_silence"] == (max(gaps) if gaps else None)
        assert r["silent_for"] == (latest - times[-1]).total_seconds()


def test_one_diagnosis_settles_all_copies_of_a_message(spark):
    log, draw = made_up_log(), random.Random(8)
    reports = [(i, *draw.choice(log)[:3], draw.choice([None, None, 0, 1])) for i in range(60)]
    reports += reports[:5] + [(99, "gone", 0, 0, 1)]
    table = spark.createDataFrame(reports, "report_id long, topic string, partition int, offset long, Outcome int")
    found = log_operators.undiagnosed_messages(spark.createDataFrame(log, LOG), table).collect()

    groups = {}
    for m in log:
        groups.setdefault(m[4:] if None not in m[4:] else m[:3], []).append(m)
    want = {}
    for members in groups.values():
        own = {r for r in reports if r[1:4] in {m[:3] for m in members}}
        if all(r[4] is None for r in own):
            want[min(members, key=lambda m: (m[3], *m[:3]))[:3]] = len(own)
    assert {(r["topic"], r["partition"], r["offset"]): r["inconclusive"] for r in found} == want
    assert len(found) == len(want) and any(want.values())
