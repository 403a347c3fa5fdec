"""Word splitting and hashing of whole Arrow text columns with NumPy.

A word is a maximal run of characters that are not separators. All separators used here
are ASCII, so words can be found in the UTF-8 bytes of a column without decoding it.
Every word gets a 64-bit polynomial hash; runs of words get a hash composed from those.
Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLANKS = bytes([0x20, *range(0x09, 0x0E)])
"""Space, tab and the line breaks: separators of plain words."""

SLICE_BYTES = 1 << 20
"""Text is hashed in slices of about this many bytes, so that temporary arrays stay small."""

_BASE = 0x9E3779B97F4A7C13


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finaliser)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=4)
def _byte_values(separators: bytes, lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(separators)] = 0
    return values


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def _hashed(part: np.ndarray, bounds: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word counts of the rows that ``bounds`` mark in some bytes, and the words' hashes."""
    weights = values[part]
    inside = weights != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < len(part)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, bounds))
    if not len(starts):
        return counts, np.zeros(0, np.uint64)
    up, down = _powers(1 << max(20, int(len(part) - 1).bit_length()))
    weights *= up[: len(part)]
    return counts, mix(np.add.reduceat(weights, starts) * down[starts])


def _blocks(text: np.ndarray, values: np.ndarray) -> Iterator[np.ndarray]:
    """One long text in blocks that end between words; only a longer word makes a longer block."""
    begin = 0
    while begin < len(text):
        stop = begin + SLICE_BYTES
        while stop < len(text):
            gaps = np.flatnonzero(values[text[stop : stop + 4096]] == 0)
            if len(gaps):
                stop += int(gaps[0])
                break
            stop += 4096
        yield text[begin:stop]
        begin = stop


def word_hashes(column: pa.Array, separators: bytes = BLANKS, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word counts per row, word hashes) for slices of a text column.

    ``lower`` treats A-Z as a-z. A row is never split over two slices; a text longer than a
    slice is hashed block by block, so only its words' hashes are held whole.
    """
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    values = _byte_values(separators, lower)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE_BYTES, "right")) - 1)
        part = data[ends[row] : ends[stop]]
        if len(part) > SLICE_BYTES:
            words = np.concatenate([_hashed(block, np.array([0, len(block)]), values)[1] for block in _blocks(part, values)])
            yield row, np.array([len(words)]), words
        elif len(part):
            yield row, *_hashed(part, ends[row : stop + 1] - ends[row], values)
        else:
            yield row, np.zeros(stop - row, np.int64), np.zeros(0, np.uint64)
        row = stop


def run_hashes(words: np.ndarray, length: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by doubling; empty if there are fewer."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, done, block, width, factor = np.zeros(n, np.uint64), 0, words, 1, base
    while width <= length:
        if length & width:
            total += block[done : done + n] * np.uint64(pow(base, done, 1 << 64))
            done += width
        if width * 2 <= length:
            block = block[:-width] + block[width:] * np.uint64(factor)
        factor = factor * factor % (1 << 64)
        width *= 2
    return mix(total)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every window of ``width`` consecutive values."""
    block, span = values, 1
    while span * 2 <= width:
        block = np.minimum(block[:-span], block[span:])
        span *= 2
    rest = width - span
    return np.minimum(block[: len(block) - rest], block[rest:]) if rest else block
