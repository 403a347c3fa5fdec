"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks are fitted by rounds of assigning parts and averaging them. Most parts keep their entry
from one round to the next, so each part carries what is needed to see that: the distance to
its entry, its few next nearest entries in order with a lower bound on the distance to each, and one
bound for all others. Bounds shrink by how far entries moved. Only where they do not settle the
matter are distances worked out, in whole numbers, so ties are exact. How many near entries are
carried shrinks to what the last round needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinscore.llm.columns import join_hot
from clinscore.llm.vectors import lists, matrix, on_grid
from clinscore.storage import Scratch, written

GRID = 4096
"""Grid steps per unit of a vector entry."""
PARTS = 8
ENTRIES = 16
ROUNDS = 6

STATE = ["entry", "upper", "near", "lower", "searched"]
_STATE_TYPE = "entry array<int>, upper array<float>, near array<int>, lower array<float>, searched int"


def _exact(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances; ``points`` (n, width) to ``entries`` (k, width) or (n, k, width)."""
    return ((points[:, None] - entries) ** 2).sum(-1)


def _above(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(np.inf))


def _below(x: np.ndarray) -> np.ndarray:
    return np.nextafter(x.astype(np.float32), np.float32(-np.inf))


def nearest(points: np.ndarray, book: np.ndarray, tracked: int) -> tuple[np.ndarray, ...]:
    """Entry of every point, its distance, the next ``tracked`` entries, and bounds, from all distances."""
    squares = _exact(points, book)
    order = np.argsort(squares, axis=1, kind="stable")
    roots = np.sqrt(np.take_along_axis(squares, order, 1).astype(float))
    lower = np.full((len(points), tracked + 1), np.inf, np.float32)
    lower[:, : len(book) - 1] = _below(roots[:, 1 : tracked + 2])
    return order[:, 0], _above(roots[:, 0]), order[:, 1 : tracked + 1], lower


def reassign(
    points: np.ndarray, old: np.ndarray, book: np.ndarray, tracked: int, state: tuple[np.ndarray, ...]
) -> tuple[tuple[np.ndarray, ...], int]:
    """``state`` after the codebook moved from ``old`` to ``book``, and how many near entries that took."""
    entry, upper, near, lower = (x.copy() for x in state)
    moves = _above(np.sqrt(((book - old) ** 2).sum(1).astype(float)))
    upper = _above(upper + moves[entry])
    lower[:, :-1] -= moves[near]
    lower[:, -1] -= moves.max()
    if tracked < near.shape[1]:
        lower[:, tracked] = lower[:, tracked:].min(1)
        near, lower = near[:, :tracked], lower[:, : tracked + 1]
    lower = np.minimum.accumulate(_below(lower)[:, ::-1], axis=1)[:, ::-1].copy()

    open_ = np.flatnonzero(upper >= lower[:, 0])
    own = ((points[open_] - book[entry[open_]]) ** 2).sum(1)
    upper[open_] = _above(np.sqrt(own.astype(float)))
    open_ = open_[upper[open_] >= lower[open_, 0]]
    reach = (lower[open_] <= upper[open_, None]).sum(1)
    beyond, within = open_[reach > tracked], open_[reach <= tracked]
    depth = int(reach[reach <= tracked].max(initial=0))
    if len(within):
        rivals = np.concatenate([entry[within, None], near[within, :depth]], axis=1)
        squares = _exact(points[within], book[rivals])
        order = np.lexsort((rivals, squares), axis=1)
        rivals, roots = np.take_along_axis(rivals, order, 1), np.sqrt(np.take_along_axis(squares, order, 1).astype(float))
        entry[within], upper[within] = rivals[:, 0], _above(roots[:, 0])
        near[within, :depth], lower[within, :depth] = rivals[:, 1:], _below(roots[:, 1:])
        lower[within] = np.minimum.accumulate(lower[within][:, ::-1], axis=1)[:, ::-1]
    if len(beyond):
        entry[beyond], upper[beyond], near[beyond], lower[beyond] = nearest(points[beyond], book, tracked)
        depth = tracked
    return (entry, upper, near, lower), depth


def _assign(batches: Iterator[pa.RecordBatch], old: np.ndarray | None, books: np.ndarray, tracked: int) -> Iterator[pa.RecordBatch]:
    """One round: the batch's other columns, ``point`` and the new state."""
    parts = len(books)
    for batch in batches:
        kept = batch.select([c for c in batch.schema.names if c not in STATE])
        n = batch.num_rows
        points = matrix(batch.column("point")).reshape(n, parts, -1)
        if old is None:
            found, depth = [nearest(points[:, p], books[p], tracked) for p in range(parts)], tracked
        else:
            had = [matrix(batch.column(c)).reshape(n, parts, -1) for c in STATE[:4]]
            found, depth = [], 0
            for p in range(parts):
                state = (had[0][:, p, 0], had[1][:, p, 0], had[2][:, p], had[3][:, p])
                after, used = reassign(points[:, p], old[p], books[p], tracked, state)
                found.append(after)
                depth = max(depth, used)
        columns = [np.stack(x, axis=1).reshape(n, -1) for x in zip(*found, strict=True)]
        types = (np.int32, np.float32, np.int32, np.float32)
        arrays = [lists(c.astype(t)) for c, t in zip(columns, types, strict=True)]
        yield pa.RecordBatch.from_arrays([*kept.columns, *arrays, pa.array([depth] * n, pa.int32())], names=[*kept.schema.names, *STATE])


def _totals(batches: Iterator[pa.RecordBatch], parts: int, entries: int) -> Iterator[pa.RecordBatch]:
    """Sums of all parts at each entry, then their counts, as numbered totals, once per task."""
    sums = None
    for batch in batches:
        points = matrix(batch.column("point")).reshape(batch.num_rows, parts, -1)
        entry = matrix(batch.column("entry"))
        if sums is None:
            sums, counts = np.zeros((parts, entries, points.shape[2]), np.int64), np.zeros((parts, entries), np.int64)
        for p in range(parts):
            np.add.at(sums[p], entry[:, p], points[:, p])
            counts[p] += np.bincount(entry[:, p], minlength=entries)
    if sums is not None:
        totals = np.concatenate([sums.ravel(), counts.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(totals)), pa.int32()), pa.array(totals)], names=["place", "total"])


def _moved(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks with each entry at the mean (rounded down) of its parts; unused entries stay."""
    work = partial(_totals, parts=books.shape[0], entries=books.shape[1])
    rows = state.select("point", "entry").mapInArrow(work, "place int, total long").groupBy("place").agg(F.sum("total").alias("total"))
    totals = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
    for r in rows.collect():
        totals[r.place] = r.total
    sums, counts = totals[: books.size].reshape(books.shape), totals[books.size :].reshape(*books.shape[:2], 1)
    return np.where(counts > 0, sums // np.maximum(counts, 1), books)


def _codes(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The other columns, the code (one byte per part) and the squared distance it leaves."""
    for batch in batches:
        entry = matrix(batch.column("entry"))
        points = matrix(batch.column("point")).reshape(*entry.shape, -1)
        errors = ((points - books[np.arange(len(books)), entry]) ** 2).sum((1, 2))
        codes = pa.array([row.tobytes() for row in entry.astype(np.uint8)], pa.binary())
        others = [c for c in batch.schema.names if c not in ("point", "entry")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), codes, pa.array(errors)], names=[*others, "code", "error"])


def compress(
    table: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    keep: Sequence[str] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, position).

    The result has ``key``, the ``keep`` columns, ``code`` (one byte per part) and ``error``, the
    squared distance in grid steps. Codebooks start with the vectors of the smallest keys, null keys
    last; with fewer than ``entries`` vectors there are fewer entries. Equal distances go to the
    earlier entry. Rows without a usable vector are left out. The length of the vectors must be a
    multiple of ``parts``, and ``entries`` at most 256.
    """
    names = [key, *keep]
    if {"point", "code", "error", *STATE} & set(names):
        raise ValueError(f"rename columns called point, code, error, {', '.join(STATE)} first")
    with Scratch(table.sparkSession, "vector_codes") as scratch:
        state = scratch.write(on_grid(table, vector, GRID, names))
        first = [r.point for r in state.orderBy(F.asc_nulls_last(key), "point").select("point").limit(entries).collect()]
        if first and len(first[0]) % parts:
            raise ValueError(f"vectors of {len(first[0])} entries cannot be cut into {parts} equal parts")
        books = np.array(first, np.int64).reshape(len(first), parts, -1 if first else 1).transpose(1, 0, 2)
        schema = T.StructType([*state.schema.fields, *T.StructType.fromDDL(_STATE_TYPE).fields])
        old, tracked = None, min(max(1, entries // 4), max(0, len(first) - 1))
        for step in range(rounds + 1):
            before = state
            state = scratch.write(state.mapInArrow(partial(_assign, old=old, books=books, tracked=tracked), schema))
            scratch.drop(before)
            if step < rounds:
                needed = state.agg(F.max("searched")).first()[0] or 0
                tracked = min(tracked, max(1, entries // 8, needed))
                old, books = books, _moved(state, books)
        fields = [*state.select(names).schema.fields, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]
        coded = state.select(*names, "point", "entry").mapInArrow(partial(_codes, books=books), T.StructType(fields))
        return written(coded, "vector_codes"), books


def coded_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error of all that share its label."""
    rows, books = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"), keep=["label"])
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_hot(rows, totals, "label").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
