"""Adaptive range coder for token ids.

Each id is coded in one interval split between three predictions: the id that last followed
the two ids before it, the one that last followed the id before it, and the frequencies of
all ids so far. How wide each share is follows from how often that prediction has been right
at its present confidence. A block's ids are dealt over many lanes, coded side by side by NumPy
with one common model, which starts afresh in every block.
"""

from __future__ import annotations

import zlib

import numpy as np

ALPHABET = 1 << 16
LANES = 2048
LANE_IDS = 256
"""Short blocks use fewer lanes, of about this many ids."""
_SHARE_BITS, _FREQUENCY_BITS, _SLOTS = 12, 18, 1 << 18
_REFRESH = 32
_U = np.uint64


class _Model:
    def __init__(self, lanes: int):
        self.next1, self.sure1 = np.zeros(ALPHABET, np.int64), np.zeros(ALPHABET, np.int64)
        self.next2, self.sure2 = np.zeros(_SLOTS, np.int64), np.zeros(_SLOTS, np.int64)
        self.right = np.ones((16, 3), np.int64)
        self.counts = np.zeros(ALPHABET, np.int64)
        self.before, self.last = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.seen: list[np.ndarray] = []
        self.steps = 0
        self._refresh()

    def _refresh(self) -> None:
        if self.seen:
            self.counts += np.bincount(np.concatenate(self.seen), minlength=ALPHABET)
            self.seen = []
        room = (1 << _FREQUENCY_BITS) - ALPHABET
        frequency = 1 + self.counts * room // max(1, int(self.counts.sum()))
        frequency[frequency.argmax()] += (1 << _FREQUENCY_BITS) - frequency.sum()
        self.ids = np.repeat(np.arange(ALPHABET), frequency)
        self.frequency, self.begin = frequency.astype(_U), (np.cumsum(frequency) - frequency).astype(_U)
        free = (1 << _SHARE_BITS) - 66
        shares = 1 + self.right[:, :2] * free // self.right.sum(axis=1, keepdims=True)
        self.share2, self.share1 = shares.T.astype(_U)

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The two predicted ids and the widths of their shares, per lane."""
        self.slot = (self.before * 40503 + self.last * 60493 >> 3) & (_SLOTS - 1)
        self.guess2, self.guess1 = self.next2[self.slot], self.next1[self.last]
        self.context = self.sure2[self.slot] * 4 + self.sure1[self.last]
        return self.guess2, self.guess1, self.share2[self.context], self.share1[self.context]

    def learn(self, ids: np.ndarray) -> None:
        hit2, hit1 = ids == self.guess2, ids == self.guess1
        self.right += np.bincount(self.context * 3 + np.where(hit2, 0, np.where(hit1, 1, 2)), minlength=48).reshape(16, 3)
        for hit, table, sure, at in ((hit2, self.next2, self.sure2, self.slot), (hit1, self.next1, self.sure1, self.last)):
            had = sure[at]
            new = ~hit & (had == 0)
            table[at[new]] = ids[new]
            sure[at] = np.clip(had + np.where(hit, 1, -1), 0, 3)
        self.seen.append(ids)
        self.before, self.last = self.last, ids
        self.steps += 1
        if self.steps % _REFRESH == 0 or self.steps & (self.steps - 1) == 0:
            self._refresh()


def _shift(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Lanes whose leading 16 bits are settled; an interval that straddles them is cut short."""
    settled = (low ^ (low + width)) < _U(1 << 48)
    narrow = ~settled & (width < _U(1 << 32))
    if narrow.any():
        width[narrow] = (~low[narrow] + _U(1)) & _U((1 << 32) - 1)
    return np.flatnonzero(settled | narrow)


def encode(ids: np.ndarray) -> bytes:
    """A self-contained block: number of ids, lanes, checksum of the ids, coded lanes."""
    n = len(ids)
    lanes = max(1, min(LANES, n // LANE_IDS))
    steps = -(-n // lanes)
    grid = np.zeros(steps * lanes, np.int64)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model, low, width = _Model(lanes), np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U)
    out, used = np.zeros((lanes, 3 * steps + 8), "<u2"), np.zeros(lanes, np.int64)
    for row in grid:
        guess2, guess1, share2, share1 = model.predict()
        hit2 = row == guess2
        hit1 = ~hit2 & (row == guess1)
        other = np.flatnonzero(~(hit2 | hit1))
        part = width >> _U(_SHARE_BITS)
        low += np.where(hit2, _U(0), np.where(hit1, share2, share2 + share1)) * part
        width = np.where(hit2, share2, np.where(hit1, share1, _U(1 << _SHARE_BITS) - share2 - share1)) * part
        unit = width[other] >> _U(_FREQUENCY_BITS)
        low[other] += model.begin[row[other]] * unit
        width[other] = model.frequency[row[other]] * unit
        while len(go := _shift(low, width)):
            out[go, used[go]] = low[go] >> _U(48)
            used[go] += 1
            low[go] <<= _U(16)
            width[go] <<= _U(16)
        model.learn(row)
    for _ in range(4):
        out[np.arange(lanes), used] = low >> _U(48)
        used += 1
        low <<= _U(16)
    data = out[np.arange(out.shape[1]) < used[:, None]].tobytes()
    head = np.array([n, lanes, zlib.crc32(ids.astype("<u4").tobytes())], "<u4")
    return head.tobytes() + used.astype("<u4").tobytes() + data


def decode(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if they do not match the checksum."""
    n, lanes, checksum = (int(x) for x in np.frombuffer(block, "<u4", 3))
    used = np.frombuffer(block, "<u4", lanes, 12).astype(np.int64)
    words = np.append(np.frombuffer(block, "<u2", offset=12 + 4 * lanes), np.zeros(8, "<u2")).astype(_U)
    steps = -(-n // lanes)
    model, low, width = _Model(lanes), np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U)
    at, code = np.cumsum(used) - used, np.zeros(lanes, _U)
    for _ in range(4):
        code = code << _U(16) | words[at]
        at += 1
    grid = np.zeros((steps, lanes), np.int64)
    for row in grid:
        guess2, guess1, share2, share1 = model.predict()
        part = width >> _U(_SHARE_BITS)
        value, both = (code - low) // part, share2 + share1
        hit2 = value < share2
        hit1 = ~hit2 & (value < both)
        other = np.flatnonzero(~(hit2 | hit1))
        row[:] = np.where(hit2, guess2, guess1)
        low += np.where(hit2, _U(0), np.where(hit1, share2, both)) * part
        width = np.where(hit2, share2, np.where(hit1, share1, _U(1 << _SHARE_BITS) - both)) * part
        unit = width[other] >> _U(_FREQUENCY_BITS)
        place = np.minimum((code[other] - low[other]) // unit, _U((1 << _FREQUENCY_BITS) - 1))
        found = model.ids[place.astype(np.int64)]
        row[other] = found
        low[other] += model.begin[found] * unit
        width[other] = model.frequency[found] * unit
        while len(go := _shift(low, width)):
            code[go] = code[go] << _U(16) | words[at[go]]
            at[go] += 1
            low[go] <<= _U(16)
            width[go] <<= _U(16)
        model.learn(row.copy())
    ids = grid.T.ravel()[:n].astype("<u4")
    if zlib.crc32(ids.tobytes()) != checksum:
        raise ValueError("a token block does not match its checksum")
    return ids
