"""Byte-level BPE: encodes texts to token ids by ranked merges, and decodes ids to bytes.

A vocabulary file lists tokens (base64) with their ranks, which are the token ids. A text is split into pieces; within
a piece, the neighbouring tokens whose union has the lowest rank are merged until none is in the vocabulary. Most
pieces of a corpus repeat, so the merges are folded over the distinct pieces only, all of them at once as arrays.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.arrow_map import column

#: The split pattern published with the vocabulary: English contractions, then runs of letters, digits, other signs
#: and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Rows whose token ids are put together at a time.
ROWS = 500
#: Different pieces that are merged at a time.
PIECES = 1 << 15
#: Longer pieces are merged one by one.
LONG_PIECE = 512

_NONE = np.iinfo(np.int64).max


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, in the order of their ids."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[k] for k in range(len(ranks))]


class Merges:
    """Ranked merges over many pieces at a time. Pieces and tokens are flat arrays with the size of each piece."""

    def __init__(self, tokens: list[bytes]) -> None:
        ids = {token: k for k, token in enumerate(tokens)}
        self.bytes = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in ids.items():
            for cut in range(1, len(token)):
                left, right = ids.get(token[:cut]), ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[k] for k in self.pairs.tolist()], dtype=np.int64)
        # a piece that is a token stays whole, even if merges alone would not lead to it
        self.unreached: dict[bytes, int] = {}
        found, sizes = self.encode(pa.array(tokens, pa.binary()))
        reached = (sizes == 1) & (found[np.cumsum(sizes) - 1] == np.arange(len(tokens)))
        self.unreached = {tokens[k]: k for k in np.flatnonzero(~reached)}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], _NONE)

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all pieces, one after another, and how many each has. No piece may be empty."""
        found = [self._encode_some(pieces.slice(k, PIECES)) for k in range(0, max(1, len(pieces)), PIECES)]
        return np.concatenate([ids for ids, _ in found]), np.concatenate([sizes for _, sizes in found])

    def _encode_long(self, ids: np.ndarray) -> list[int]:
        """Merges of one piece from a heap of its ranked pairs, so that its time grows little faster than its length."""
        size = len(ids)
        tokens: list[int] = ids.tolist()
        before, after = list(range(-1, size - 1)), [*range(1, size), -1]
        ranks = self._rank(ids[:-1], ids[1:])
        known = np.flatnonzero(ranks != _NONE)
        heap = list(zip(ranks[known].tolist(), known.tolist(), ids[known].tolist(), ids[known + 1].tolist()))
        heapq.heapify(heap)
        pairs: dict[tuple[int, int], int] = {}

        def offer(left: int, right: int) -> None:
            pair = tokens[left], tokens[right]
            if pair not in pairs:
                pairs[pair] = int(self._rank(*(np.array([x], np.int64) for x in pair))[0])
            if pairs[pair] != _NONE:
                heapq.heappush(heap, (pairs[pair], left, *pair))

        while heap:
            rank, at, left, right = heapq.heappop(heap)
            following = after[at]
            if tokens[at] != left or following < 0 or tokens[following] != right:
                continue  # one of the two was merged in the meantime
            tokens[at], tokens[following] = rank, -1
            after[at] = after[following]
            if after[at] >= 0:
                before[after[at]] = at
                offer(at, after[at])
            if before[at] >= 0:
                offer(before[at], at)
        return [token for token in tokens if token >= 0]

    def _encode_some(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces = pieces.cast(pa.large_binary())
        if not len(pieces):
            return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        offsets = np.frombuffer(pieces.buffers()[1], dtype=np.int64)[pieces.offset : pieces.offset + len(pieces) + 1]
        ids = self.bytes[np.frombuffer(pieces.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]]
        names, sizes = np.arange(len(pieces)), np.diff(offsets)
        done: list[tuple[np.ndarray, np.ndarray]] = []  # tokens of finished pieces, and whose they are
        if self.unreached:
            whole = pc.index_in(pieces, pa.array(list(self.unreached), pa.large_binary()))
            hit = whole.is_valid().to_numpy(zero_copy_only=False)
            done.append((np.array(list(self.unreached.values()))[whole.drop_null().to_numpy()], names[hit]))
            ids, names, sizes = ids[np.repeat(~hit, sizes)], names[~hit], sizes[~hit]
        long = sizes > LONG_PIECE
        if long.any():
            ends = np.cumsum(sizes)
            for k in np.flatnonzero(long):
                merged = np.array(self._encode_long(ids[ends[k] - sizes[k] : ends[k]]), np.int64)
                done.append((merged, np.full(len(merged), names[k])))
            ids, names, sizes = ids[np.repeat(~long, sizes)], names[~long], sizes[~long]
        last = np.zeros(len(ids), dtype=bool)  # marks the last token of each piece, which has no right neighbour
        last[np.cumsum(sizes) - 1] = True
        ranks = np.where(last, _NONE, self._rank(ids, np.append(ids[1:], 0)))
        while len(names):
            starts = np.cumsum(sizes) - sizes
            least = np.minimum.reduceat(ranks, starts)
            going = least != _NONE
            if not going.all():  # pieces without a merge are finished
                keep = np.repeat(going, sizes)
                done.append((ids[~keep], np.repeat(names[~going], sizes[~going])))
                ids, ranks, last = ids[keep], ranks[keep], last[keep]
                names, sizes, least = names[going], sizes[going], least[going]
                if not len(names):
                    break
                starts = np.cumsum(sizes) - sizes
            hits = np.flatnonzero(ranks == np.repeat(least, sizes))
            at = hits[np.searchsorted(hits, starts)]  # the leftmost of each piece
            ids[at] = least
            last[at] = last[at + 1]
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            ids, ranks, last = ids[keep], ranks[keep], last[keep]
            fewer = np.arange(len(at))  # one token fewer in every piece before
            at, starts, sizes = at - fewer, starts - fewer, sizes - 1
            ranks[at] = np.where(last[at], _NONE, self._rank(ids[at], ids[np.minimum(at + 1, len(ids) - 1)]))
            before = at[at > starts] - 1
            ranks[before] = self._rank(ids[before], ids[before + 1])
        ids, owner = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return ids[order].astype(np.int32), np.bincount(owner, minlength=len(pieces))


def encode_texts(
    documents: DataFrame,
    tokens: list[bytes],
    id_column: str = "doc_id",
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Per row: the id and ``tokens``, the ids of the whole text. A null text has none."""
    merges = Merges(tokens)
    text = F.coalesce(column(text_column).cast("string"), F.lit(""))
    # (?U): white space is that of Unicode, as in the published pattern
    pieces = F.regexp_extract_all(text, F.lit("(?U)" + pattern), F.lit(0))
    # characters that Java does not know yet may be letters; texts with any are split in Python
    newer = F.when(text.rlike(r"\p{Cn}"), text)
    source = documents.select(
        column(id_column).alias("id"), F.when(newer.isNull(), pieces).otherwise(F.array()).alias("pieces"), newer.alias("newer")
    )

    def assemble(names: pa.Array, lists: pa.ListArray) -> Iterator[pa.RecordBatch]:
        bounds = lists.offsets.to_numpy()
        distinct = lists.values.dictionary_encode()
        ids, sizes = merges.encode(distinct.dictionary)
        starts = np.cumsum(sizes) - sizes
        used = distinct.indices.to_numpy()
        for row in range(0, len(names), ROWS):
            part = bounds[row : row + ROWS + 1]
            codes = used[part[0] : part[-1]]
            ends = np.concatenate(([0], np.cumsum(sizes[codes])))
            places = np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], sizes[codes])
            found = pa.ListArray.from_arrays(pa.array(ends[part - part[0]].astype(np.int32)), pa.array(ids[places]))
            yield pa.RecordBatch.from_arrays([names.slice(row, ROWS), found], names=["id", "tokens"])
        pa.default_memory_pool().release_unused()  # what a batch needed is not kept for the next

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(pattern).findall
        for batch in batches:
            known = batch.column(2).is_null()
            if batch.column(2).null_count == len(batch):
                yield from assemble(batch.column(0), batch.column(1))
                continue
            rest = batch.filter(known)
            yield from assemble(rest.column(0), rest.column(1))
            rest = batch.filter(pc.invert(known))
            for row in range(0, len(rest), ROWS):
                texts = rest.column(2).slice(row, ROWS).to_pylist()
                lists = pa.array([split(x) for x in texts], pa.list_(pa.string()))
                yield from assemble(rest.column(0).slice(row, ROWS), lists)

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"id {id_type}, tokens array<int>").withColumnRenamed("id", id_column)


def decode_tokens(encoded: DataFrame, tokens: list[bytes], tokens_column: str = "tokens") -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that its token ids stand for, put together. Null stays null."""
    pieces = F.split(F.lit(" ".join(token.hex() for token in tokens)), " ")  # a constant, looked up by id
    joined = F.array_join(F.transform(column(tokens_column), lambda token: F.get(pieces, token)), "")
    return encoded.withColumn("decoded", F.unhex(joined))


def token_digests(encoded: DataFrame) -> DataFrame:
    """Replaces ``tokens`` and ``decoded`` by their number and digests, to compare encodings without moving them."""
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return encoded.withColumns(
        {
            "n_tokens": F.size("tokens").cast("long"),
            "ids_sha256": F.sha2(ids, 256),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    ).drop("tokens", "decoded")
