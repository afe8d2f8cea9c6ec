"""Counts and looks up 64-bit keys in numpy, as the corpus operators do with hashes of words and runs of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_EMPTY = np.int64(np.iinfo(np.int64).min)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def add_up(keys: np.ndarray, *weights: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different keys in order, each with the sums of its weights."""
    if not len(keys):
        return keys, *weights
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[starts], *(np.add.reduceat(w[order], starts) for w in weights)


class Tally:
    """Sums of weights per key within one task. When it holds more than ``limit`` keys, they are handed on and counting
    starts anew, so that its memory does not depend on the data."""

    def __init__(self, names: list[str], limit: int = 1 << 21) -> None:
        self.names, self.limit = names, limit
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.size = self.merged = 0

    def add(self, keys: np.ndarray, *weights: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Adds keys that are different from each other."""
        self.parts.append((keys, *weights))
        self.size += len(keys)
        if self.size > 2 * max(self.merged, self.limit):
            self._merge()
            if self.merged > self.limit:
                yield from self.drain()

    def _merge(self) -> None:
        if self.parts:
            self.parts = [add_up(*(np.concatenate(x) for x in zip(*self.parts)))]
            self.size = self.merged = len(self.parts[0][0])

    def drain(self, rows: int = 1 << 17) -> Iterator[pa.RecordBatch]:
        self._merge()
        for part in self.parts:
            for row in range(0, len(part[0]), rows):
                yield pa.RecordBatch.from_arrays([pa.array(x[row : row + rows]) for x in part], names=self.names)
        self.parts, self.size, self.merged = [], 0, 0


class Lookup:
    """A hash table of keys with values, in two arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        bits = max(4, int(2 * len(keys)).bit_length())
        self.shift = np.uint64(64 - bits)
        self.keys = np.full(1 << bits, _EMPTY)
        self.values = np.zeros(1 << bits, values.dtype)
        at, left = self._slots(keys), np.arange(len(keys))
        while len(left):
            free = self.keys[at] == _EMPTY
            self.keys[at[free]] = keys[left[free]]  # of several keys for one slot the last stays
            placed = self.keys[at] == keys[left]
            self.values[at[placed]] = values[left[placed]]
            left, at = left[~placed], (at[~placed] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _SPREAD) >> self.shift).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, and whether it is in the table; the value of others means nothing."""
        at = self._slots(keys)
        there = self.keys[at]
        found, values = there == keys, self.values[at]
        left = np.flatnonzero(~found & (there != _EMPTY))
        at = at[left]
        while len(left):
            at = (at + 1) & (len(self.keys) - 1)
            there = self.keys[at]
            hit = there == keys[left]
            found[left[hit]] = True
            values[left[hit]] = self.values[at[hit]]
            going = ~hit & (there != _EMPTY)
            left, at = left[going], at[going]
        return values, found
