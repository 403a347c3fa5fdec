"""Whitening of embeddings: uncorrelated components of unit variance.

Entries are put on a grid of whole numbers, so that sums and the scatter matrix are exact
and do not depend on how rows are spread. Only the scatter matrix reaches the driver.
There a pivoted Cholesky factor of it is made orthogonal, column by column, with one-sided Jacobi
rotations: the column norms are then the roots of the eigenvalues, the columns the components.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinscore.llm.vectors import lists, matrix, on_grid
from clinscore.storage import Scratch

GRID = 64
"""Grid steps per unit of a vector entry."""
COMPONENTS = 16


@dataclass(frozen=True)
class Whitening:
    """Mean (as sums over ``n`` vectors), components by falling eigenvalue, and how exact they are."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float
    identity_error: float


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L with L L' = ``scatter`` and one column per dimension that the data really has."""
    rest, factor = scatter.astype(float), []
    smallest = len(rest) * np.finfo(float).eps * rest.diagonal().max(initial=0)
    for _ in range(len(rest)):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= smallest:
            break
        factor.append(rest[pivot] / np.sqrt(rest[pivot, pivot]))
        rest = rest - np.outer(factor[-1], factor[-1])
        rest[pivot] = rest[:, pivot] = 0
    return np.array(factor).reshape(-1, len(rest)).T


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` after rotations of column pairs that leave all columns orthogonal.

    A tournament pairs every column with every other one once a sweep; the pairs of a turn
    share no column and are rotated together.
    """
    columns = factor.T.copy()
    players = np.arange(len(columns) + len(columns) % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(players) - 1):
            a, b = players[: len(players) // 2], players[: len(players) // 2 - 1 : -1]
            both = np.maximum(a, b) < len(columns)
            a, b = a[both], b[both]
            left, right = columns[a], columns[b]
            p, q, dot = (left**2).sum(1), (right**2).sum(1), (left * right).sum(1)
            angle = np.abs(dot) / np.sqrt(p * q)
            worst = max(worst, angle.max(initial=0))
            half = (q - p) / (2 * np.where(dot == 0, 1, dot))
            tangent = np.where(dot == 0, 0, np.where(half < 0, -1, 1) / (np.abs(half) + np.hypot(1, half)))
            cosine = 1 / np.hypot(1, tangent)
            c, s = cosine[:, None], (cosine * tangent)[:, None]
            columns[a], columns[b] = c * left - s * right, s * left + c * right
            players = np.concatenate([players[:1], players[-1:], players[1:-1]])
        if worst <= 4 * np.finfo(float).eps * np.sqrt(factor.shape[0]):
            break
    return columns.T


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of vectors (place -1) and sum of every entry, once per task."""
    n, total = 0, None
    for batch in batches:
        points = matrix(batch.column(0))
        n += len(points)
        total = points.sum(0) if total is None else total + points.sum(0)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(total)), pa.int32()), pa.array([n, *total.tolist()], pa.int64())], names=["i", "total"])


def _scatter(batches: Iterator[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Lower triangle of the scatter around ``centre``, exact, once per task."""
    total = np.zeros((len(centre), len(centre)), object)
    for batch in batches:
        points = matrix(batch.column(0)) - centre
        step = max(1, int(2**53 // max(1, int(np.abs(points).max(initial=0)) ** 2)))
        for at in range(0, len(points), step):
            part = points[at : at + step].astype(float if step > 1 else object)
            product = part.T @ part
            total += product.astype(np.int64).astype(object) if step > 1 else product
    i, j = np.tril_indices(len(centre))
    values = pa.array([str(x) for x in total[i, j]]).cast(pa.decimal128(38, 0))
    yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], names=["i", "j", "total"])


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn a whitening from the distinct vectors on the grid; None if there are none.

    Directions in which the vectors do not vary are no components, so there may be fewer than
    ``components``: one distinct vector has none.
    """
    with Scratch(vectors.sparkSession, "whitening") as scratch:
        points = scratch.write(on_grid(vectors, vector, GRID).distinct())
        first = points.mapInArrow(_sums, "i int, total long").groupBy("i").agg(F.sum("total").alias("total"))
        found = {r.i: r.total for r in first.collect()}
        if not found:
            return None
        n, sums = found.pop(-1), [found[i] for i in sorted(found)]
        centre = np.array([(2 * s + n) // (2 * n) for s in sums])
        entries = (
            points.mapInArrow(partial(_scatter, centre=centre), "i int, j int, total decimal(38,0)")
            .groupBy("i", "j")
            .agg(F.sum("total").cast("decimal(38,0)").alias("total"))
            .collect()
        )
    off = [s - n * int(c) for s, c in zip(sums, centre, strict=True)]
    covariance = np.zeros((len(sums), len(sums)))
    for r in entries:
        covariance[r.i, r.j] = covariance[r.j, r.i] = (n * int(r.total) - off[r.i] * off[r.j]) / n**2
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    values = (columns**2).sum(0)
    best = np.argsort(-values, kind="stable")[:components]
    units = (columns[:, best] / np.sqrt(values[best])).T
    if len(best):
        units *= np.sign(units[np.arange(len(units)), np.abs(units).argmax(1)])[:, None]
    scaled = units / np.sqrt(values[best])[:, None]
    error = np.abs(scaled @ covariance @ scaled.T - np.eye(len(best))).max(initial=0)
    return Whitening(n, np.array(sums), units, values[best], float(covariance.trace()), float(error))


def _whiten(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    project = (model.components / np.sqrt(model.eigenvalues)[:, None]).T
    for batch in batches:
        points = matrix(batch.column(batch.num_columns - 1))
        wide = (np.abs(points).max(initial=0) + np.abs(model.sums).max() / model.n + 1) * model.n
        off = points.astype(object if wide**2 * points.shape[1] >= 2**63 else np.int64) * model.n - model.sums
        deviation = pa.array((off * off).sum(1).tolist(), pa.int64())
        whitened = (off.astype(float) / model.n) @ project
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], deviation, lists(whitened)], names=[*batch.schema.names[:-1], "deviation", "whitened"]
        )


def whiten(table: DataFrame, model: Whitening, vector: str = "embedding", keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns, each vector's whitened components and its deviation.

    The deviation is the squared distance from the mean, in grid steps times ``n``, and
    exact; one that does not fit a long is an error. Rows without a usable vector are left out.
    """
    points = on_grid(table, vector, GRID, keep)
    added = [T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))]
    return points.mapInArrow(partial(_whiten, model=model), T.StructType([*points.schema.fields[:-1], *added]))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per embedding and component: whitened value, share of variance and exactness."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    model = fit(table) or Whitening(1, np.zeros(1, int), np.zeros((0, 1)), np.zeros(0), 0.0, 0.0)
    shares = F.array(*(F.lit(float(e / model.trace)) for e in model.eigenvalues)).cast("array<double>")
    rows = whiten(table, model, keep=["vec_id"])
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("k")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
