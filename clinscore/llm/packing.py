"""Packing of tokenized documents into as few fixed-size training sequences as possible.

Only the histogram of piece lengths decides how full sequences can get, and it has at
most one entry per length however large the corpus. A configuration linear program over
it (how often to use each way of filling a sequence) is solved by multiplicative weights:
lengths that are still short of cover grow dearer, and a knapsack dynamic program finds
the filling worth most at those prices. Fillings are rounded down to whole sequences and
the few pieces left over are packed best-fit. The plan then gives every piece its place by
its rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinscore.llm.tokens import encoder, tokenizer_text
from clinscore.storage import written

SEQUENCE_TOKENS = 1024
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
STEP = 0.5
"""Share of a filling's scarcest length that one round of the program covers."""
ROUNDS = 256
RANKED_ROWS = 250_000
"""About how many pieces of equal length are ranked in one task."""

Filling = dict[int, int]


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, size: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            rows = []
            for doc_id, ids in zip(part.column(0).to_pylist(), encode([t or "" for t in part.column(1).to_pylist()]), strict=True):
                ids += end
                n = len(ids) // 4
                start, stop = 0, (n - 1) % size + 1
                for piece in range(-(-n // size)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop = stop, stop + size
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32"]
            )


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Each document's ids, an end id included, in pieces of ``size``; only the first may be shorter.

    A null text is empty: one piece that holds the end id.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_pieces, tokenizer=tokenizer, size=size, end_id=end_id),
        "doc_id long, piece int, start long, length long, ids_crc32 long",
    )


def _dearest_filling(lengths: np.ndarray, prices: np.ndarray, counts: np.ndarray, size: int) -> Filling:
    """The filling worth most, by dynamic programming over the room used."""
    worth, last = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        fit = int(np.searchsorted(lengths, room, "right"))
        if fit:
            values = worth[room - lengths[:fit]] + prices[:fit]
            best = int(values.argmax())
            if values[best] > worth[room - 1]:
                worth[room], last[room] = values[best], best + 1
                continue
        worth[room] = worth[room - 1]
    filling: Filling = {}
    room = size
    while room > 0:
        k = last[room] - 1
        if k < 0:
            room -= 1
            continue
        n = filling.get(int(lengths[k]), 0)
        if n < counts[k]:
            filling[int(lengths[k])] = n + 1
        room -= int(lengths[k])
    return filling


def _best_fit(left: dict[int, int], size: int) -> list[tuple[Filling, int]]:
    """Best-fit packing, longest first, of whole groups of equal sequences at a time."""
    by_room: dict[int, list[tuple[Filling, int]]] = {}
    for length in sorted(left, reverse=True):
        n = left[length]
        for room in range(length, size + 1):
            groups = by_room.pop(room, []) if n and room < size else []
            while groups and n:
                filling, copies = groups.pop()
                each = room // length
                used = min(copies, n // each)
                if used:
                    by_room.setdefault(room - each * length, []).append((filling | {length: each}, used))
                    n -= used * each
                if used < copies and 0 < n < each:
                    by_room.setdefault(room - n * length, []).append((filling | {length: n}, 1))
                    used, n = used + 1, 0
                if used < copies:
                    groups.append((filling, copies - used))
                    if not n:
                        break
            if groups:
                by_room.setdefault(room, []).extend(groups)
        each = size // length
        if n >= each:
            by_room.setdefault(size - each * length, []).append(({length: each}, n // each))
        if n % each:
            by_room.setdefault(size - n % each * length, []).append(({length: n % each}, 1))
    return [group for groups in by_room.values() for group in groups]


def fillings(histogram: dict[int, int], size: int = SEQUENCE_TOKENS, rounds: int = ROUNDS) -> list[tuple[Filling, int]]:
    """(pieces per length, number of sequences) so that every piece has exactly one place.

    Only fillings without an empty place are taken from the program; what they do not
    cover is packed best-fit.
    """
    left, plan = dict(histogram), []
    lengths = np.array(sorted(k for k in left if k < size), np.int64)
    if len(lengths):
        counts = np.array([left[k] for k in lengths], float)
        cover, shares = np.zeros(len(lengths)), {}
        for _ in range(rounds):
            prices = lengths * np.exp(-cover / counts)
            prices[cover >= counts] *= 1e-3
            filling = _dearest_filling(lengths, prices, counts, size)
            at = np.searchsorted(lengths, list(filling))
            each = np.array(list(filling.values()))
            amount = STEP * (counts[at] / each).min()
            key = tuple(sorted(filling.items()))
            shares[key] = shares.get(key, 0.0) + amount
            cover[at] += amount * each
            if (cover >= counts).all():
                break
        fullest = sorted((f for f in shares if sum(k * n for k, n in f) == size), key=lambda f: (-shares[f], f))
        for key in fullest:
            copies = int(min(shares[key], *(left[k] // n for k, n in key)))
            if copies:
                plan.append((dict(key), copies))
                for k, n in key:
                    left[k] -= n * copies
    return plan + _best_fit({k: n for k, n in left.items() if n}, size)


def _place(batches: Iterator[pa.RecordBatch], table: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
        row = np.searchsorted(table["first"], (length << 44) + rank, "right") - 1
        rank = rank - (table["first"][row] & ((1 << 44) - 1))
        sequence = table["sequence"][row] + rank // table["each"][row]
        offset = table["offset"][row] + rank % table["each"][row] * length
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=[*batch.schema.names[:-1], "sequence_id", "offset"]
        )


def _ranges(plan: list[tuple[Filling, int]]) -> dict[str, np.ndarray]:
    """For each length and filling: the first rank it serves, and where those pieces go."""
    rows, served, sequence = [], {}, 0
    for filling, copies in plan:
        offset = 0
        for length, each in sorted(filling.items(), reverse=True):
            first = served.get(length, 0)
            rows.append(((length << 44) + first, sequence, each, offset))
            served[length] = first + each * copies
            offset += each * length
        sequence += copies
    columns = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    return dict(zip(("first", "sequence", "each", "offset"), columns, strict=True))


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (doc_id, piece, length and more) with sequence_id and offset added.

    Pieces of one length may be a large share of all rows, so they are ranked in parts
    of a bounded size, and the parts' sizes are added up.
    """
    pieces = written(pieces, "packing")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    parts = sum(histogram.values()) // RANKED_ROWS + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = dealt.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = dealt.withColumn("own", own).join(begins, ["length", "part"])
    ranked = ranked.select(*pieces.columns, (F.col("begin") + F.col("own") - 1).alias("rank"))
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    return ranked.mapInArrow(partial(_place, table=_ranges(fillings(histogram, size))), f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize whole documents and pack their pieces."""
    return pack(token_pieces(docs, tokenizer_text(TOKENIZER, tokenizer_dir)))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
