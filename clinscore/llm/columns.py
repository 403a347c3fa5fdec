"""Column expressions for word lists, and a join side's size check."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000
"""Most rows of a join side that is sent to every executor."""


def lower_ascii(text: str | Column) -> Column:
    """A-Z as a-z; other letters stay. Pure ASCII texts take the quick way."""
    changed = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(changed)


def letter_words(text: str | Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; null has none."""
    parts = F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once per row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def up_to(stop: Column) -> Column:
    """0, 1, ... before ``stop``; empty if that is not positive."""
    return F.when(stop > 0, F.sequence(F.lit(0), stop - 1)).otherwise(F.array().cast("array<int>"))


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Marked for broadcast only if it has no more than ``rows`` rows; else joined by shuffle."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def join_hot(rows: DataFrame, table: DataFrame, key: str, salts: int = 64) -> DataFrame:
    """``rows`` with the columns of ``table``, which has each key at most once; null meets null.

    A small table is broadcast. A larger one is repeated per salt, so that a key which very many
    rows share is spread over many tasks.
    """
    other = table.withColumnRenamed(key, "_key")
    if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(other), rows[key].eqNullSafe(other["_key"]), "left").drop("_key")
    spread = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)))
    other = other.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    same = spread[key].eqNullSafe(other["_key"]) & (spread["_salt"] == other["_copy"])
    return spread.join(other, same, "left").drop("_key", "_salt", "_copy")
