"""Vector columns as NumPy matrices, and their entries as whole numbers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

LARGEST = 1 << 28
"""Entries beyond this, after scaling, are refused: squared distances would not fit 64 bits."""


def matrix(column: pa.Array, dtype: type | None = None) -> np.ndarray:
    """A column of equally long lists without nulls as a matrix, one row per list."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype or values.dtype, copy=False).reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.ListArray:
    """A matrix as a column of lists."""
    n, width = rows.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * width, np.ascontiguousarray(rows).ravel())


def _usable(column: pa.Array) -> np.ndarray:
    """Which vectors are present, not empty and finite throughout."""
    sizes = np.asarray(column.value_lengths().fill_null(0))
    values = column.flatten().cast(pa.float64())
    bad = ~np.isfinite(values.to_numpy(zero_copy_only=False)) if len(values) else np.zeros(0, bool)
    owners = np.repeat(np.arange(len(column)), sizes)
    good = sizes > 0
    good[owners[bad]] = False
    return good


def _on_grid(batches: Iterator[pa.RecordBatch], grid: int, names: list[str]) -> Iterator[pa.RecordBatch]:
    width = None
    for batch in batches:
        kept = batch.filter(pa.array(_usable(batch.column(0))))
        if not kept.num_rows:
            continue
        sizes = np.unique(np.asarray(kept.column(0).value_lengths()))
        width = width or sizes[0]
        if (sizes != width).any():
            raise ValueError("vectors differ in length")
        scaled = np.floor(matrix(kept.column(0), np.float64) * grid)
        if np.abs(scaled).max() > LARGEST:
            raise ValueError(f"vector entries beyond {LARGEST / grid} are not supported")
        yield pa.RecordBatch.from_arrays([*kept.columns[1:], lists(scaled.astype(np.int64))], names=names)


def on_grid(table: DataFrame, vector: str, grid: int, keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns and ``point``: each vector entry times ``grid``, rounded down.

    Rows whose vector is null, empty, or holds a null or non-finite entry are left out.
    Vectors of different lengths are an error.
    """
    if "point" in keep:
        raise ValueError("'point' names the result; rename that column first")
    chosen = table.select(vector, *keep)
    fields = [*chosen.schema.fields[1:], T.StructField("point", T.ArrayType(T.LongType()))]
    return chosen.mapInArrow(partial(_on_grid, grid=grid, names=[*keep, "point"]), T.StructType(fields))
