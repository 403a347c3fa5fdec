"""Removal of long word sequences that already stand in an earlier document.

Every run of ``window`` consecutive words is an edge of a De Bruijn graph whose nodes are
the runs one word shorter. An edge is repeated if a document with a smaller doc_id has it
too; consecutive repeated edges of a document join into one path, which is the span of
words to remove.

Documents are dealt into chunks by doc_id ranges of a bounded size. A chunk sends each
distinct edge once, however often it occurs, as hashes packed by hash range ("bucket").
A bucket marks the edges that other chunks have too, and the marks return to their chunk
as bits. For marked edges only, chunks then send a second, independent hash, and an edge
counts as repeated only if both hashes agree with an earlier chunk's: 64 bits alone would
cut words from texts without a copy once there are billions of edges. Last, paths are put
together and cut from the texts. So neither one common passage nor one large group of
copies gathers rows in any task.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinscore.llm.words import run_hashes, word_hashes

WINDOW_WORDS = 13
CHUNK_BYTES = 8 << 20
"""Text per chunk. One task holds one chunk; on larger executors, larger chunks make
fewer and longer messages between chunks and buckets."""

_LAST_ID = (1 << 63) - 1
_BASES = (0xD6E8FEB86659FD93, 0x9FB21C651E98DF25)
"""Of an edge's hash and of its check."""
_PIECE = re.compile(rb"[^ \t-\r]+[ \t-\r]*")
_RESULT = (
    "doc_id long, n_words long, n_removed long, spans array<struct<start: long, n_words: long>>, "
    "text string, kept_sha256 string"
)


def _edges(
    chunk: pa.Table, window: int, bases: tuple[int, ...] = _BASES
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The chunk in doc_id order, its ids and word counts, and each edge's hashes (one row per base) and row."""
    ids = chunk.column("doc_id").combine_chunks().fill_null(_LAST_ID).to_numpy()
    order = np.argsort(ids, kind="stable")
    chunk, ids = chunk.take(pa.array(order)), ids[order]
    counts, hashes, rows = [], [], []
    at = 0
    for part in chunk.column("text").chunks:
        for _, n, words in word_hashes(part):
            of = np.repeat(np.arange(at, at + len(n)), n)
            runs = max(len(of) - window + 1, 0)
            whole = of[:runs] == of[len(of) - runs :]
            hashes.append(np.stack([run_hashes(words, window, base)[whole] for base in bases]))
            rows.append(of[:runs][whole])
            counts.append(n)
            at += len(n)
    return chunk, ids, np.concatenate(counts), np.concatenate(hashes, axis=1), np.concatenate(rows)


def _bucket_ends(edges: np.ndarray, buckets: int) -> np.ndarray:
    """Where every bucket but the last ends in sorted edges."""
    return np.searchsorted(edges, [np.uint64((k << 64) // buckets) for k in range(1, buckets)])


def _bits(marks: bytes, n: int | None = None) -> np.ndarray:
    return np.unpackbits(np.frombuffer(marks, np.uint8), count=n).astype(bool)


def _equal_neighbours(sent: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Of values sent by chunks in order: which a later chunk has too, which an earlier one."""
    values = np.concatenate(sent)
    order = np.argsort(values, kind="stable")
    equal = values[order[1:]] == values[order[:-1]]
    later, earlier = np.zeros(len(values), bool), np.zeros(len(values), bool)
    later[order[:-1][equal]] = True
    earlier[order[1:][equal]] = True
    return later, earlier


def _send(chunk: pa.Table, window: int, buckets: int) -> pa.Table:
    """One row per bucket: the chunk's distinct edges in that hash range, sorted.

    Bytes are stored plane by plane: the leading bytes of sorted hashes hardly change,
    so the shuffle's compression removes them.
    """
    number = chunk.column("chunk")[0].as_py()
    edges = np.unique(_edges(chunk, window, _BASES[:1])[3])
    parts = [x.view(np.uint8).reshape(-1, 8).T.tobytes() for x in np.split(edges, _bucket_ends(edges, buckets))]
    full = [k for k, x in enumerate(parts) if x]
    return pa.table(
        {
            "bucket": pa.array(full, pa.int32()),
            "chunk": pa.array([number] * len(full), pa.int32()),
            "edges": pa.array([parts[k] for k in full], pa.binary()),
        }
    )


def _mark(bucket: pa.Table) -> pa.Table:
    """Bits per chunk: which of its edges another chunk has too, and which an earlier one."""
    bucket = bucket.sort_by("chunk")
    sent = [np.frombuffer(x.as_py(), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for x in bucket.column("edges")]
    later, earlier = _equal_neighbours(sent)
    ends = np.cumsum([len(x) for x in sent])[:-1]
    shared, marks = ([np.packbits(x).tobytes() for x in np.split(bits, ends)] for bits in (later | earlier, earlier))
    return pa.table(
        {
            "chunk": bucket.column("chunk"),
            "bucket": bucket.column("bucket"),
            "shared": pa.array(shared, pa.binary()),
            "marks": pa.array(marks, pa.binary()),
        }
    )


def _send_checks(chunk: pa.Table, marks: pa.Table, window: int, buckets: int) -> pa.Table:
    """The chunk's marks again, with the checks of the edges it shares with others."""
    kinds = [("chunk", pa.int32()), ("bucket", pa.int32()), ("shared", pa.binary()), ("marks", pa.binary()), ("checks", pa.binary())]
    if not len(chunk) or not len(marks):
        return pa.Table.from_pylist([], pa.schema(kinds))
    hashes, checks = _edges(chunk, window)[3]
    edges, first = np.unique(hashes, return_index=True)
    parts = np.split(checks[first], _bucket_ends(edges, buckets))
    sent = []
    for row in marks.to_pylist():
        part = parts[row["bucket"]]
        own = part[_bits(row["shared"], len(part))]
        if len(own):
            sent.append(row | {"checks": own.tobytes()})
    return pa.Table.from_pylist(sent, pa.schema(kinds))


def _confirm(bucket: pa.Table) -> pa.Table:
    """The marks of edges whose check an earlier chunk sent too."""
    bucket = bucket.sort_by("chunk")
    sent = [np.frombuffer(x.as_py(), np.uint64) for x in bucket.column("checks")]
    earlier = np.split(_equal_neighbours(sent)[1], np.cumsum([len(x) for x in sent])[:-1])
    marks = []
    for shared, marked, found in zip(bucket.column("shared"), bucket.column("marks"), earlier, strict=True):
        bits = _bits(shared.as_py())
        bits[bits] = found
        marks.append(np.packbits(bits & _bits(marked.as_py())).tobytes())
    return pa.table(
        {"chunk": bucket.column("chunk"), "bucket": bucket.column("bucket"), "marks": pa.array(marks, pa.binary())}
    )


def _cut(chunk: pa.Table, marks: pa.Table, window: int, buckets: int) -> pa.Table:
    """Join repeated edges into paths and remove their words from the chunk's texts."""
    if not len(chunk):
        return pa.Table.from_pylist([], pa.schema([(n, t) for n, t in _ARROW]))
    chunk, ids, counts, (hashes, checks), rows = _edges(chunk, window)
    edges, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    repeated = np.zeros(len(edges), bool)
    sizes = np.diff(np.r_[0, _bucket_ends(edges, buckets), len(edges)])
    begins = np.cumsum(sizes) - sizes
    for row in marks.to_pylist():
        n, at = sizes[row["bucket"]], begins[row["bucket"]]
        repeated[at : at + n] = _bits(row["marks"], n)
    gone = (repeated[inverse] | (ids[rows] > ids[rows[first]][inverse])) & (checks == checks[first][inverse])

    word_at = np.cumsum(counts) - counts
    edge_rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
    starts = (word_at[rows] + edge_rank)[gone]
    depth = np.zeros(int(counts.sum()) + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, starts + window, -1)
    removed = np.cumsum(depth)[:-1] > 0

    out = {name: [] for name, _ in _ARROW}
    for i, text in enumerate(chunk.column("text").to_pylist()):
        own = removed[word_at[i] : word_at[i] + counts[i]]
        raw = (text or "").encode()
        kept = raw.split()
        spans = []
        if own.any():
            turns = np.flatnonzero(np.diff(np.r_[False, own, False])).reshape(-1, 2)
            spans = [{"start": int(a), "n_words": int(b - a)} for a, b in turns]
            stay = np.flatnonzero(~own)
            pieces = _PIECE.findall(raw)
            kept = [kept[k] for k in stay]
            text = b"".join([pieces[k] for k in stay]).decode()
        out["n_words"].append(int(counts[i]))
        out["n_removed"].append(int(own.sum()))
        out["spans"].append(spans)
        out["text"].append(text)
        out["kept_sha256"].append(hashlib.sha256(b" ".join(kept)).hexdigest())
    out["doc_id"] = chunk.column("doc_id").to_pylist()
    return pa.Table.from_arrays([pa.array(out[name], kind) for name, kind in _ARROW], [name for name, _ in _ARROW])


_ARROW = [
    ("doc_id", pa.int64()),
    ("n_words", pa.int64()),
    ("n_removed", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("n_words", pa.int64())]))),
    ("text", pa.string()),
    ("kept_sha256", pa.string()),
]


def cut_repeated(docs: DataFrame, window: int = WINDOW_WORDS, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per document: words, removed words and their spans, the text left, its digest.

    A word goes if a run of ``window`` words around it also starts in a document with a
    smaller doc_id; runs are judged on the texts as given. A text that loses nothing
    is returned as it is, null included; otherwise the words that stay keep the white
    space after them. A null doc_id counts as larger than any other.
    """
    size, ids = docs.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    chunks = int((size or 0) // chunk_bytes) + 1
    texts = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(_LAST_ID)).cast("double").alias("place"))
    inner = texts.approxQuantile("place", [k / chunks for k in range(1, chunks)], 0.1 / chunks) if chunks > 1 and ids else []
    splits = [float("-inf"), *sorted(set(inner)), float("inf")]
    if len(splits) > 2:
        texts = Bucketizer(splits=splits, inputCol="place", outputCol="chunk").transform(texts)
    else:
        texts = texts.withColumn("chunk", F.lit(0))
    dealt = texts.select("doc_id", "text", F.col("chunk").cast("int").alias("chunk"))
    marks = (
        dealt.groupBy("chunk")
        .applyInArrow(lambda chunk: _send(chunk, window, chunks), "bucket int, chunk int, edges binary")
        .groupBy("bucket")
        .applyInArrow(lambda bucket: _mark(bucket), "chunk int, bucket int, shared binary, marks binary")
    )
    if chunks > 1:
        marks = (
            dealt.groupBy("chunk")
            .cogroup(marks.groupBy("chunk"))
            .applyInArrow(
                lambda chunk, marked: _send_checks(chunk, marked, window, chunks),
                "chunk int, bucket int, shared binary, marks binary, checks binary",
            )
            .groupBy("bucket")
            .applyInArrow(lambda bucket: _confirm(bucket), "chunk int, bucket int, marks binary")
        )
    both = dealt.groupBy("chunk").cogroup(marks.groupBy("chunk"))
    return both.applyInArrow(lambda chunk, marked: _cut(chunk, marked, window, chunks), _RESULT)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each of the ``documents`` loses to earlier documents, and a digest of the rest."""
    found = cut_repeated(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Documents with repeated passages cut; other columns stay, documents left empty go."""
    cut = cut_repeated(docs).where("n_removed > 0").select(F.col("doc_id").alias("id"), F.struct("text").alias("cut"))
    rows = docs.select(F.col("doc_id").alias("id"), F.struct(*docs.columns).alias("row")).join(cut.dropDuplicates(["id"]), "id", "left")
    text = F.when(F.col("cut").isNotNull(), F.col("cut.text")).otherwise(F.col("row.text")).alias("text")
    left = rows.where("cut is null or cut.text <> ''")
    return left.select(*(text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
