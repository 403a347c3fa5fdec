"""Message decoding and validation, CSV upload parsing, message-log bookkeeping."""

import pytest
from pyspark.sql import functions as F

from clinscore.functions import payloads, text
from clinscore.operators import messages
from clinscore.sources import generate, uploads
from clinscore.schema import FeatureColumn, RecordSpec

FEATS = ("a", "b")

# Made-up payloads covering each way a message can be malformed.
PAYLOADS = [
    (b'{"a":1,"b":2.5}', "ok", None, (1.0, 2.5)),
    (b'{"a":1,"b":2,"c":3}', "ok", None, (1.0, 2.0)),
    (b'{ "b" : 2 ,\n "a" : 1 }', "ok", None, (1.0, 2.0)),
    (b'{"a":1}', "ok", "missing_field", (1.0, None)),
    (b'{"A":1,"b":1}', "ok", "missing_field", (None, 1.0)),
    (b'{"a":null,"b":1}', "ok", "missing_field", (None, 1.0)),
    (b'{"a":NaN,"b":1}', "ok", "not_finite", None),
    (b'{"a":1e400,"b":1}', "ok", "not_finite", None),
    (b'{"a":"1","b":1}', "corrupt", "corrupt", (None, None)),
    (b'{"a":"x","b":1}', "corrupt", "corrupt", (None, None)),
    (b'{"a":true,"b":1}', "corrupt", "corrupt", (None, None)),
    (b'{"a":[1],"b":1}', "corrupt", "corrupt", (None, None)),
    (b"{oops", "corrupt", "corrupt", (None, None)),
    (b'{"a":1,"b":', "corrupt", "corrupt", (None, None)),
    (b"null", "corrupt", "corrupt", (None, None)),
    (b'[{"a":1,"b":2}]', "corrupt", "corrupt", (None, None)),
    (b'\xff\xfe{"a":1,"b":2}', "corrupt", "corrupt", (None, None)),
    (b'{"a":NaN,"b":1,"prior":{"a":"high"}}', "ok", "not_finite", None),
    (b'{"a":"NaN","b":NaN}', "corrupt", "corrupt", (None, None)),
    (b"", "empty", "empty", (None, None)),
    (None, "empty", "empty", (None, None)),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [("t", 0, i, p) for i, (p, *_rest) in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")


def test_decode_status_and_fields(spark, log):
    got = {r.offset: r for r in payloads.decode_payloads(log, FEATS).collect()}
    for i, (_p, status, _reason, fields) in enumerate(PAYLOADS):
        assert got[i].status == status, (i, _p)
        if fields is not None:
            assert (got[i].a, got[i].b) == fields, (i, _p)


def test_validation_reasons_and_partition(spark, log):
    checked = payloads.with_validation(log, FEATS)
    got = {r.offset: r.reason for r in checked.collect()}
    for i, (_p, _s, reason, _f) in enumerate(PAYLOADS):
        assert got[i] == reason, (i, _p)
    n_valid = payloads.valid(checked).count()
    n_rejected = payloads.rejected(checked).count()
    assert n_valid + n_rejected == len(PAYLOADS)


def test_quarantine_payload_text(spark, log):
    rej = {r.offset: r for r in payloads.rejected(payloads.with_validation(log, FEATS)).collect()}
    bad = next(i for i, p in enumerate(PAYLOADS) if p[0] and p[0].startswith(b"\xff"))
    assert rej[bad].payload == '��{"a":1,"b":2}'
    assert rej[len(PAYLOADS) - 1].payload is None


def test_conform_keeps_good_fields(spark, log):
    got = {r.offset: (r.a, r.b) for r in payloads.conform_messages(log, FEATS).collect()}
    assert got[8] == (None, 1.0)  # a string field is null, the other kept
    assert got[12] == (None, None)  # broken text
    assert got[4] == (None, 1.0)  # field names are case-sensitive


def test_encode_round_trip(spark):
    df = spark.createDataFrame(
        [(1, 33.6, None, "x\"y"), (2, float("nan"), 5, None)], "id int, bmi double, n int, s string"
    )
    out = df.select(F.col("id"), payloads.encode_json(df).alias("value"))
    back = out.select("id", F.from_json(F.col("value").cast("string"), df.schema).alias("r")).orderBy("id").collect()
    assert back[0].r.bmi == 33.6 and back[0].r.n is None and back[0].r.s == 'x"y'
    assert back[1].r.bmi is None
    assert out.orderBy("id").first().value.decode() == '{"id":1,"bmi":33.6,"n":null,"s":"x\\"y"}'


def test_format_rounds_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (0.615,), (0.99996,)], "p double")
    got = [r[0] for r in df.select(text.fixed("p", 2)).collect()]
    assert got[:2] == ["0.12", "0.61"]
    line = df.select(text.console_line(F.lit(1), F.col("p"))).first()[0]
    assert line == "Prediction: Diabetic, Probability: 0.1250"


# Made-up uploads: the first is clean with odd lines, the second lacks a required column.
HEADER = "Pregnancies,Glucose,BloodPressure,SkinThickness,Insulin,BMI,DiabetesPedigreeFunction,Age,Outcome"
UPLOAD_LINES = [
    (1, "f1.csv", 1, HEADER + "\r"),
    (1, "f1.csv", 2, "4,131,68,27,0,31.2,0.418,43,1\r"),
    (1, "f1.csv", 3, "2, 97 ,NA,22,,24.8,0.263,36,0"),
    (1, "f1.csv", 4, "2,97,61,22,0,26,0.263,36"),
    (1, "f1.csv", 5, "2,97,61,22,0,x,0.263,36,0"),
    (1, "f1.csv", 6, ""),
    (1, "f1.csv", 7, "# exported"),
    (1, "f1.csv", 8, "4,131,68,27,0,31.2,0.418,43,1\r"),
    (2, "f2.csv", 1, "Pregnancies,Glucose,BloodPressure,SkinThickness,BMI,DiabetesPedigreeFunction,Age,Outcome"),
    (2, "f2.csv", 2, "1,2,3,4,5,6,7,0"),
    (3, "f3.csv", 1, "Glucose,Pregnancies,BloodPressure,SkinThickness,Insulin,BMI,DiabetesPedigreeFunction,Age,Outcome,FollowUpDays"),
    (3, "f3.csv", 2, "131,4,68,27,0,31.2,0.418,43,1,30"),
]


@pytest.fixture(scope="module")
def upl(spark):
    return spark.createDataFrame(UPLOAD_LINES, "upload_id bigint, file_name string, line_no int, line string")


def test_ingest_binds_by_name(spark, upl):
    rows = {(r.upload_id, r.line_no): r for r in uploads.ingest(upl).collect()}
    assert set(rows) == {(1, 2), (1, 3), (1, 8), (3, 2)}
    assert rows[(1, 3)].Glucose == 97.0 and rows[(1, 3)].BloodPressure is None and rows[(1, 3)].Insulin is None
    assert rows[(3, 2)].Glucose == 131.0 and rows[(3, 2)].Pregnancies == 4.0


def test_rejects_and_summary(spark, upl):
    rej = {(r.upload_id, r.line_no): r.reason for r in uploads.rejects(upl).collect()}
    assert rej == {(1, 4): "cell_count", (1, 5): "not_number", (2, 1): "missing_column"}
    summ = {r.upload_id: r for r in uploads.summary(upl).collect()}
    assert (summ[1].status, summ[1].data_lines, summ[1].accepted_lines, summ[1].rejected_lines) == ("accepted", 5, 3, 2)
    assert (summ[2].status, summ[2].data_lines, summ[2].accepted_lines, summ[2].rejected_lines) == ("rejected", 1, 0, 1)


def test_read_upload_infers_types(spark, upl):
    df = uploads.read_upload(upl, 1)
    types = dict(df.dtypes)
    assert types["Glucose"] == "double" and types["BMI"] == "string"
    assert df.columns[0] == "line_no" and df.count() == 6


def test_consumer_lag_and_resume(spark):
    ts = F.to_timestamp
    commits = spark.createDataFrame(
        [
            ("g", "t", 0, 5, "2025-01-01 00:00:00"),
            ("g", "t", 0, 5, "2025-01-01 00:00:00"),
            ("g", "t", 0, 8, "2025-01-02 00:00:00"),
            ("g", "t", 0, 3, "2025-01-03 00:00:00"),
            ("h", "t", 1, 2, "2025-01-01 00:00:00"),
        ],
        "group_id string, topic string, partition int, committed_offset bigint, committed_at string",
    ).withColumn("committed_at", ts("committed_at"))
    log = spark.createDataFrame(
        [("t", 0, o) for o in range(10)] + [("t", 1, o) for o in range(4)], "topic string, partition int, offset bigint"
    )
    lag = {(r.group_id, r.partition): (r.committed, r.log_end, r.lag) for r in messages.consumer_lag(commits, log).collect()}
    assert lag == {("g", 0): (3, 10, 7), ("h", 1): (2, 4, 2)}
    pos = {(r.group_id, r.partition): (r.position, r.pending) for r in messages.resume_positions(commits, log).collect()}
    assert pos == {("g", 0): (3, 7), ("g", 1): (0, 4), ("h", 0): (0, 10), ("h", 1): (2, 2)}


def test_dedupe_messages(spark):
    rows = [
        ("t", 0, 0, "2025-01-02 00:00:00", b"k", b"v"),
        ("t", 0, 1, "2025-01-01 00:00:00", b"k", b"v"),
        ("t", 1, 0, "2025-01-01 00:00:00", b"k", b"v "),
        ("t", 1, 1, "2025-01-01 00:00:00", None, b"v"),
        ("t", 1, 2, "2025-01-01 00:00:00", None, b"v"),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp string, key binary, value binary")
    df = df.withColumn("timestamp", F.to_timestamp("timestamp"))
    got = {(r.partition, r.offset): r.copies for r in messages.dedupe_messages(df).collect()}
    assert got == {(0, 1): 2, (1, 0): 1, (1, 1): 1, (1, 2): 1}


def _spec():
    return RecordSpec(
        features=("n", "x"),
        columns=(
            FeatureColumn("n", 1, "integer", 0.0, 15.0, 0, False),
            FeatureColumn("x", 2, "number", 0.1, 2.5, 2, False),
        ),
    )


def test_generated_records_are_in_range_and_layout_free(spark):
    a = generate.generate_records(spark, _spec(), 2000, seed=42, partitions=1)
    b = generate.generate_records(spark, _spec(), 3000, seed=42, partitions=7)
    c = generate.generate_records(spark, _spec(), 2000, seed=43, partitions=3)
    assert a.subtract(b).count() == 0
    assert a.subtract(c).count() > 1900
    r = a.agg(F.min("n"), F.max("n"), F.min("x"), F.max("x"), F.countDistinct("n")).first()
    assert (r[0], r[1], r[4]) == (0.0, 15.0, 16) and 0.1 <= r[2] and r[3] <= 2.5
    assert a.where(F.round("x", 2) != F.col("x")).count() == 0


def test_feed_messages_decode_cleanly(spark):
    msgs = generate.feed_messages(spark, _spec(), 500, seed=1)
    first = msgs.orderBy("id").first()
    assert first.key is None and first.value.decode().startswith('{"n":')
    decoded = payloads.with_validation(msgs.withColumn("topic", F.lit("t")), ("n", "x"))
    assert decoded.where(F.col("reason").isNotNull()).count() == 0


def test_read_csv_file_infers_doubles(spark, tmp_path):
    from clinscore.sources.files import read_csv

    # Made-up export: CRLF line ends, no final newline, integers and decimals in one column.
    path = tmp_path / "export.csv"
    path.write_bytes(b"a,b\r\n31,1\r\n2.5,NA")
    df = read_csv(spark, None, default=str(path))
    assert dict(df.dtypes)["a"] == "double"
    assert [tuple(r) for r in df.collect()] == [(31.0, 1), (2.5, None)]
    for missing in (None, str(tmp_path / "missing.csv")):
        with pytest.raises(FileNotFoundError):
            read_csv(spark, missing, default=str(path) if missing else None)


def test_repeated_upload_records_match_brute_force(spark):
    from collections import defaultdict

    from clinscore.operators import prepare
    from clinscore.schema import FEATURES, LABEL

    cols = [*FEATURES, LABEL]
    head = ",".join(cols)
    moved = ",".join([LABEL, *FEATURES])
    # Made-up uploads: the same reading in two column orders, with 1 and 1.0, NA cells,
    # a repeat inside one upload and a rejected line that must not count.
    lines = [
        (1, "a.csv", 1, head),
        (1, "a.csv", 2, "2,97,61,22,0,24.8,0.263,36,0"),
        (1, "a.csv", 3, "2,97,61,22,0,24.8,0.263,36,0"),
        (1, "a.csv", 4, "4,131,68,27,NA,31.2,0.418,43,1"),
        (1, "a.csv", 5, "4,131,68,27,NA,31.2,0.418,43,x"),
        (2, "b.csv", 1, moved),
        (2, "b.csv", 2, "1.0,4,131,68,27,,31.2,0.418,43"),
        (2, "b.csv", 3, "0,1.0,85,66,29,0,24.8,0.263,36"),
        (2, "b.csv", 4, "0,2,90,70,20,0,30.0,0.5,40"),
    ]
    upl = spark.createDataFrame(lines, "upload_id bigint, file_name string, line_no int, line string")
    rows = uploads.ingest(upl)
    got = {tuple(r[c] for c in cols): r for r in prepare.repeats(rows, cols, "upload_id", "line_no").collect()}
    seen = defaultdict(list)
    for r in rows.collect():
        seen[tuple(r[c] for c in cols)].append((r.upload_id, r.line_no))
    want = {k: v for k, v in seen.items() if len(v) > 1}
    assert set(got) == set(want) and len(want) == 2
    for k, at in want.items():
        g = got[k]
        assert g.occurrences == len(at) and g.sources == len({u for u, _ in at})
        assert (g.first_upload_id, g.first_line_no) == min(at)


def test_only_one_whole_json_object_is_accepted(spark):
    """Broken and odd payloads made up for the test."""
    bad = ["{'a':1,'b':2}", '{"a":1,"b":2} x', '{"a":1,"b":2}{"a":1}', '{"a":1,"b":2}]', '{"a":1},0]}', '{"a":"NaN","b":2}', '{"a":1,"b":"Infinity"}', "[1]"]
    good = ['{"a":1,"b":2}', ' {"b":2.5, "a":1, "c":{"x":[1]}} ', '{"a":NaN,"b":2}', '{"a":null,"b":2}']
    df = spark.createDataFrame([(k, t.encode()) for k, t in enumerate(bad + good)], "id long, value binary")
    rows = {r.id: r for r in payloads.decode_payloads(df, ("a", "b"), keep=("id",)).collect()}
    assert [rows[k].status for k in range(len(rows))] == ["corrupt"] * len(bad) + ["ok"] * len(good)
    conformed = {r.id: r for r in payloads.conform_messages(df, ("a", "b"), keep=("id",)).collect()}
    assert all(conformed[k].a is None for k in range(6)) and conformed[5].b == 2.0 and conformed[8].a == 1.0
    rejects = payloads.rejected(payloads.with_validation(df, ("a", "b")), keep=("id",)).collect()
    assert {r.id for r in rejects if r.reason == "corrupt"} == set(range(len(bad)))


def brute_cells(lines):
    """The long form of uploaded files, worked out file by file."""
    import re

    number = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")
    files = {}
    for upload, _, line_no, line in sorted(lines):
        files.setdefault(upload, {})[line_no] = [c.strip(" ") for c in line.removesuffix("\r").split(",")]
    want = set()
    for upload, rows in files.items():
        head = rows.pop(1, [])
        rows = {k: (r + [""] * len(head))[: len(head)] for k, r in rows.items() if r != [""]}
        for i, name in enumerate(head):
            cells = {k: None if r[i] in ("", "NA") else r[i] for k, r in rows.items()}
            double = all(c is None or number.fullmatch(c) for c in cells.values())
            kind = "double" if double else "string"
            want |= {(upload, k, i + 1, name, kind, c, float(c) if double and c else None) for k, c in cells.items()}
    return want


def test_read_cells_types_each_file_on_its_own(spark, upl, data_root):
    # Made up: short, long and comment lines, a repeated and an empty header name, a file without a header.
    more = [
        (4, "f4.csv", 1, "a, b ,a,\r"),
        (4, "f4.csv", 2, "1,.5,+2.,x,9\r"),
        (4, "f4.csv", 3, "-1"),
        (4, "f4.csv", 4, "1.2.3,NA,1e5,"),
        (5, "f5.csv", 1, "a,b"),
        (5, "f5.csv", 2, "1,2"),
        (6, "f6.csv", 1, "only a header"),
        (7, "f7.csv", 2, "1,2"),
    ]
    made = upl.unionByName(spark.createDataFrame(more, upl.schema))
    for table in (made, spark.read.parquet(f"{data_root}/sf0.001/csv_uploads.parquet")):
        lines = [tuple(r[c] for c in ("upload_id", "file_name", "line_no", "line")) for r in table.collect()]
        got = [tuple(r) for r in uploads.read_cells(table).collect()]
        assert set(got) == brute_cells(lines) and len(got) == len(set(got))


def test_explore_and_train_on_a_file(spark, tmp_path):
    from clinscore.operators.models import DEFAULT_CANDIDATES, load_model
    from clinscore.plans import files
    from clinscore.schema import FEATURES, LABEL

    # Made-up records: the label follows glucose, with an extra numeric and an extra text column.
    rows = [[k % 7, 80 + k % 90, 60, 20, 0, 25.5, 0.5, 30 + k % 9, k, "note", int(k % 90 > 50)] for k in range(400)]
    text = [",".join([*FEATURES, "FollowUpDays", "Remark", LABEL]), *(",".join(map(str, r)) for r in rows)]
    path = tmp_path / "upload.csv"
    path.write_text("\r\n".join(text))
    found = files.explore_file(spark, None, default=str(path))
    summary = {r.column_name: r for r in found["summary"].collect()}
    assert set(summary) == {*FEATURES, "FollowUpDays", LABEL} and summary["FollowUpDays"].mean == 199.5
    assert sum(r.n for r in found["classes"].collect()) == 400
    board = files.train_file(spark, str(path), str(tmp_path / "model"), candidates=DEFAULT_CANDIDATES[:1])
    assert board.first().auc > 0.99 and load_model(spark, str(tmp_path / "model"))
    with pytest.raises(FileNotFoundError):
        files.train_file(spark, str(tmp_path / "no.csv"), str(tmp_path / "model"), default=str(path))
    path.write_text("a,b\n1,2")
    for job in (lambda: files.explore_file(spark, str(path)), lambda: files.train_file(spark, str(path), str(tmp_path / "model"))):
        with pytest.raises(ValueError, match="lacks"):
            job()


def test_stored_validation_keeps_the_text_of_rejects_only(spark):
    # Payloads made up for the test.
    texts = ['{"a":1,"b":2}', '{"a":1,"b":{"c":2}}', '{"b":2,"a":1} ', '{"a":1,"b":2}}', '{"a":1,"b":"}', '{"a":1,"b":2,"note":"}"}', '{"a":1}{"b":2}', "{'a':1,'b':2}", '{"a":1,"b":2']
    rows = [("t", 0, k, bytearray(x, "utf8"), "unused") for k, x in enumerate(texts)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary, key string")
    stored = payloads.sorted_out(log, ("a", "b"))
    assert stored.columns == ["topic", "partition", "offset", "value", "a", "b", "reason"]
    found = {r.offset: (r.value, r.reason) for r in stored.collect()}
    assert found == {k: (None, None) if k in (0, 2, 5) else (bytearray(x, "utf8"), "corrupt") for k, x in enumerate(texts)}
