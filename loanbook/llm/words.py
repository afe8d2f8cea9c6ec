"""Word tools over the UTF-8 bytes of whole Arrow string columns.

Tokenising a corpus word by word in Python costs microseconds a word; here a slice of texts is one byte array, and
words, their hashes and windows of words are found with a few numpy passes. ASCII separators never occur inside a
multi-byte UTF-8 character, so working on bytes gives the same words as a regular expression over characters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes; one longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Keeps the first k bytes of eight.
_FIRST = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
#: Longer words are hashed one by one, so that a text without a single space stays cheap.
_LONG_WORD = 256

ASCII_SPACE = bytes([0x20, *range(0x09, 0x0E)])


def word_table(separators: bytes) -> bytes:
    """A translation table that gives 1 for the bytes of words and 0 for ``separators``."""
    return bytes(b not in separators for b in range(256))


#: Words are what stands between ASCII white space.
SPACED = word_table(ASCII_SPACE)
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = word_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), dtype=np.uint8)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return translate(data, _LOWER)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """A slice of a text column: its rows, their bytes one after another, and where each text begins and ends."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cuts a string column into slices of whole texts; a null text is an empty one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right")) - 1)
        last = min(last, len(column))
        yield Texts(row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


@dataclass
class Words:
    """The words of a slice: byte range and text of each, in order; ``bounds[i]:bounds[i + 1]`` are those of text i."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def find_words(texts: Texts, table: bytes) -> Words:
    inside = np.concatenate(([False], translate(texts.data, table).view(bool), [False]))
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = turns[0::2], turns[1::2]
    cuts = np.unique(texts.offsets[1:-1])  # a word never runs from one text into the next
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        starts = np.insert(starts, np.searchsorted(starts, cuts), cuts)
        ends = np.insert(ends, np.searchsorted(ends, cuts), cuts)
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever the span stands."""
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    eights = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    sizes = ends - starts
    hashes = mix((eights[starts] & _FIRST[np.minimum(sizes, 8)]) * _BASE + sizes.astype(np.uint64))
    more, done = np.flatnonzero((sizes > 8) & (sizes <= _LONG_WORD)), 8
    while len(more):
        block = eights[starts[more] + done] & _FIRST[np.minimum(sizes[more] - done, 8)]
        hashes[more] = mix((hashes[more] ^ block) * _BASE)
        done += 8
        more = more[sizes[more] > done]
    for i in np.flatnonzero(sizes > _LONG_WORD):
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def hash_windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive word hashes, runs across texts included; see :func:`whole_windows`."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        out = out * _BASE + hashes[k : k + size]
    return mix(out)


def whole_windows(words: Words, n: int) -> np.ndarray:
    """Marks the runs of ``n`` words that lie within one text."""
    size = max(0, len(words) - n + 1)
    texts = words.texts
    return texts[:size] == texts[n - 1 : n - 1 + size]
