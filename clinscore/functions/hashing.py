"""Layout-independent hashing used for splits and synthetic data."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def hash32(tag, key) -> Column:
    """First 32 bits of MD5(tag + ':' + key) as an unsigned integer (a bigint).

    ``tag`` and ``key`` are columns or plain values; the key is written as text first,
    so the value depends on nothing but the pair, never on partitioning or row order.
    """
    t = tag if isinstance(tag, Column) else F.lit(str(tag))
    k = key if isinstance(key, Column) else F.col(key)
    digest = F.md5(F.concat(t, F.lit(":"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_draw(tag, key, m: int) -> Column:
    """hash32(tag, key) mod m: a uniform integer in [0, m)."""
    return F.pmod(hash32(tag, key), F.lit(m).cast("bigint"))
