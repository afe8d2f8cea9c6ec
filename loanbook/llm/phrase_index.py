"""An FM-index over the words of a shard of texts, for counting the phrases in it.

A line of word numbers is indexed from both ends: its suffixes in order with the word before each, and the same for the
line read backwards. All places of a phrase are neighbours in either order, so a phrase is an interval in both. Extending
an interval by a word on one side gives the longer phrase's intervals and its count, without looking at the line. The
suffixes are ordered by as many words as the longest phrase has, no further.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BREAK = 0


def _before(line: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix of ``line``, ordered by its first ``depth`` words, the word before it. The line ends with a break."""
    size = int(line.max(initial=0)) + 1
    rank = line
    for step in range(1, depth):
        keys = line * np.int64(max(size, len(line) + 1)) + np.append(rank[1:], 0)
        if step == depth - 1:
            break
        rank = np.unique(keys, return_inverse=True)[1]
    order = np.argsort(keys if depth > 1 else line)
    order -= 1
    return line[order]  # before the first place comes the last one, a break


@dataclass
class Intervals:
    """Phrases as rows of ``words``, each with where it begins in both orders and how often it occurs."""

    words: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    counts: np.ndarray

    def where(self, keep: np.ndarray) -> Intervals:
        return Intervals(self.words[keep], self.forward[keep], self.backward[keep], self.counts[keep])


class PhraseIndex:
    """Index of a line of numbers from 1 on, with :data:`BREAK` where phrases end, for phrases of up to ``depth`` words."""

    def __init__(self, line: np.ndarray, depth: int) -> None:
        line = np.pad(line.astype(np.int32), 1, constant_values=BREAK)
        self.counts = np.bincount(line)
        self.starts = np.cumsum(self.counts) - self.counts
        self.before, self.after = _before(line, depth), _before(line[::-1].copy(), depth)

    def words(self) -> Intervals:
        numbers = np.flatnonzero(self.counts)
        numbers = numbers[numbers != BREAK]
        return Intervals(numbers[:, None], self.starts[numbers], self.starts[numbers], self.counts[numbers])

    def _extend(self, column: np.ndarray, here: np.ndarray, there: np.ndarray, counts: np.ndarray):
        """Every word that ``column`` has in each interval: whose interval, the word, both new beginnings and the count."""
        ends = np.cumsum(counts)
        rows = np.repeat(here - (ends - counts), counts)
        rows += np.arange(len(rows))
        keys = np.repeat(np.arange(len(counts)) * len(self.counts), counts)
        keys += column[rows]
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        at = np.flatnonzero(np.diff(keys, prepend=-1))
        sizes = np.diff(at, append=len(keys))
        of, added = np.divmod(keys[at], len(self.counts))
        rows = rows[order[at]]
        del keys, order  # as long as the line, like what follows
        ranked = np.empty(len(column), np.int32)  # where a suffix stands once the word before it is put in front
        ranked[np.argsort(column, kind="stable")] = np.arange(len(column), dtype=np.int32)
        there = there[of] + at - (ends - counts)[of]  # smaller words come first in the other order
        kept = added != BREAK
        return of[kept], added[kept], ranked[rows][kept], there[kept], sizes[kept]

    def extend_left(self, found: Intervals) -> Intervals:
        of, word, forward, backward, counts = self._extend(self.before, found.forward, found.backward, found.counts)
        return Intervals(np.column_stack((word, found.words[of])), forward, backward, counts)

    def extend_right(self, found: Intervals) -> Intervals:
        of, word, backward, forward, counts = self._extend(self.after, found.backward, found.forward, found.counts)
        return Intervals(np.column_stack((found.words[of], word)), forward, backward, counts)
