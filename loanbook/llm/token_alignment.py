"""Aligns the tokens of two tokenizers over the same texts, and counts which token ids go together in a corpus.

One tokenizer is a byte-level BPE of the ``tokenizers`` library (A), the other a ``sentencepiece`` model with byte fallback
(B), which puts a space before each text; so A is given that space too. Wherever a token of A and a token of B end at the
same byte, the text is cut: what lies between two cuts is a group of tokens that stand for the same bytes, and the two
tokens that end a group are linked.

The character offsets that both libraries report are the coarse cuts. Tokens that end within a character of several
bytes are placed by the bytes they decode to.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanbook.llm.arrow_map import column
from loanbook.storage import stored

#: Texts are aligned in slices of about this many characters; a longer text is a slice of its own.
SLICE_CHARACTERS = 1 << 20
#: Different words are tokenized together, in runs of about this many characters.
RUN_CHARACTERS = 1 << 16
#: A task forgets its words when it has met so many different ones.
MOST_WORDS = 300_000

#: Neither tokenizer has tokens that reach over a single space between two other characters, so texts are cut there and
#: each different word is tokenized once.
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACE = re.compile(r"\s(?: |\Z)| \s|\A\s")
_INNER_SPACE = re.compile("[^▁]▁")


@dataclass(frozen=True)
class TokenizerPair:
    """Both tokenizers as text and bytes, so that every task can load them without files of its own."""

    byte_level: str
    pieces: bytes

    def load(self) -> Loaded:
        return Loaded(self)


def read_tokenizers(folder: str, byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model") -> TokenizerPair:
    with open(os.path.join(folder, byte_level), encoding="utf-8") as a, open(os.path.join(folder, pieces), "rb") as b:
        return TokenizerPair(a.read(), b.read())


def link_type(a_size: int, b_size: int) -> type:
    """The smallest integers that hold a pair of ids from vocabularies of these sizes."""
    return np.int32 if a_size * b_size < 1 << 31 else np.int64


def _byte_characters() -> dict[str, int]:
    """The character that a byte-level vocabulary writes for each byte: itself if it can be printed, else one from 256 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + k): b for k, b in enumerate(others)}


class Loaded:
    """Both tokenizers with the bytes of each of their tokens."""

    def __init__(self, pair: TokenizerPair) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.a = Tokenizer.from_str(pair.byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pair.pieces)
        written = _byte_characters()
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, k in self.a.get_vocab().items():
            if all(c in written for c in token):
                self.a_bytes[k] = bytes(written[c] for c in token)
        names = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        if any(map(_INNER_SPACE.search, names)):
            raise ValueError("the sentencepiece model has pieces that reach over a space")
        self.b_bytes = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(k) else name.replace("▁", " ").encode()
            for k, name in enumerate(names)
        ]
        self.link_type = link_type(len(self.a_bytes), len(self.b_bytes))
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes))


def _byte_ends(coarse: np.ndarray, sizes: np.ndarray, character_ends: np.ndarray) -> np.ndarray:
    """Byte at which each token ends. Tokens with the same coarse end share its last character; the last of them ends
    with the character, and the others as many bytes before as the tokens after them decode to."""
    done = np.cumsum(sizes)
    last = np.searchsorted(coarse, coarse, side="right") - 1
    return character_ends[coarse] - (done[last] - done)


def _coarse_ends(offsets: list[tuple[int, int]]) -> np.ndarray:
    """Character at which each token of B ends, counting the space put before the text. Of the bytes of one character only
    the last has a span; those before it belong to the same character."""
    spans = np.fromiter(chain.from_iterable(offsets), np.int64, 2 * len(offsets)).reshape(-1, 2)
    ends = np.where(spans[:, 0] == spans[:, 1], np.iinfo(np.int64).max, spans[:, 1] + 1)
    if spans[0, 1] == 0:
        ends[0] = 1  # the space before the text, where it is a token of its own
    return np.minimum.accumulate(ends[::-1])[::-1]


@dataclass
class Alignment:
    """Tokens of both kinds for a list of words; ``a``, ``b`` and ``groups`` hold where those of each word end."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_cuts: np.ndarray  # marks the tokens that end a group
    b_cuts: np.ndarray
    a: np.ndarray
    b: np.ndarray
    groups: np.ndarray
    whole: np.ndarray  # whether both kinds of tokens spell the word


def align_words(words: list[str], both: Loaded) -> Alignment:
    """Aligns words that stand between single spaces, all in one run of text."""
    text = " ".join(words)
    first, plain = both.a.encode(" " + text, add_special_tokens=False), text.isascii()
    second = {"ids": both.b.encode(text)} if plain else both.b.encode(text, return_type="offset_mapping")
    a_list, b_list, expected = first.ids, second["ids"], (" " + text).encode()
    if b"".join(map(both.a_bytes.__getitem__, a_list)) != expected or (
        b"".join(map(both.b_bytes.__getitem__, b_list)) != expected
    ):
        if len(words) > 1:  # look for the words at fault
            middle = len(words) // 2
            return joined([align_words(words[:middle], both), align_words(words[middle:], both)])
        none, zero = np.zeros(0, np.int64), np.zeros(1, np.int64)
        return Alignment(none, none, none.astype(bool), none.astype(bool), zero, zero, zero, np.array([False]))
    a_ids, b_ids = np.array(a_list, np.int64), np.array(b_list, np.int64)
    word_ends = np.cumsum([len(word) + 1 for word in words])
    if plain:  # every character is a byte, so no token ends within one
        a_ends, b_ends = np.cumsum(both.a_sizes[a_ids]), np.cumsum(both.b_sizes[b_ids])
    else:
        codes = np.frombuffer((" " + text).encode("utf-32-le"), np.uint32)
        widths = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        character_ends = np.concatenate(([0], np.cumsum(widths)))
        a_coarse = np.fromiter(chain.from_iterable(first.offsets), np.int64, 2 * len(a_ids))[1::2]
        a_ends = _byte_ends(a_coarse, both.a_sizes[a_ids], character_ends)
        b_ends = _byte_ends(_coarse_ends(second["offsets"]), both.b_sizes[b_ids], character_ends)
        word_ends = character_ends[word_ends]
    a_cuts, b_cuts = (np.isin(x, y, assume_unique=True) for x, y in ((a_ends, b_ends), (b_ends, a_ends)))
    a, b = np.searchsorted(a_ends, word_ends, side="right"), np.searchsorted(b_ends, word_ends, side="right")
    return Alignment(a_ids, b_ids, a_cuts, b_cuts, a, b, np.cumsum(a_cuts)[a - 1], np.ones(len(words), bool))


def joined(parts: list[Alignment]) -> Alignment:
    """The alignments of several lists of words, one after another."""

    def shifted(name: str, totals: list[int]) -> np.ndarray:
        return np.concatenate([getattr(x, name) + before for x, before in zip(parts, np.cumsum([0, *totals]))])

    flat = {name: np.concatenate([getattr(x, name) for x in parts]) for name in ("a_ids", "b_ids", "a_cuts", "b_cuts", "whole")}
    return Alignment(
        **flat,
        a=shifted("a", [len(x.a_ids) for x in parts]),
        b=shifted("b", [len(x.b_ids) for x in parts]),
        groups=shifted("groups", [int(x.a_cuts.sum()) for x in parts]),
    )


def align_all(words: list[str], both: Loaded) -> Alignment:
    """Aligns any number of words. Those with white space at an end, as at the ends of a text, are tokenized alone."""
    sizes = np.array([len(word) + 1 for word in words])
    odd = np.array([not word or word[0].isspace() or word[-1].isspace() for word in words])
    run = np.cumsum(sizes) // RUN_CHARACTERS
    new = odd | np.concatenate(([True], odd[:-1])) | (run != np.concatenate(([-1], run[:-1])))
    starts = [*np.flatnonzero(new), len(words)]
    return joined([align_words(words[i:j], both) for i, j in zip(starts, starts[1:])])


def _offsets(ends: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], ends))


def _spelled(found: Alignment) -> pa.Array:
    """Per word its groups, as in ``a1,a2|b1;a3|b2,b3``."""

    def listed(ids: np.ndarray, cuts: np.ndarray) -> pa.Array:
        offsets = pa.array(_offsets(np.flatnonzero(cuts) + 1), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, pa.array(ids).cast(pa.string())), ",")

    groups = pc.binary_join_element_wise(listed(found.a_ids, found.a_cuts), listed(found.b_ids, found.b_cuts), "|")
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(_offsets(found.groups), pa.int32()), groups), ";")


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


class WordBook:
    """The alignments of the words that a task has met, in flat arrays."""

    def __init__(self, both: Loaded) -> None:
        self.both = both
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.sizes = np.zeros((3, 0), np.int32)  # tokens of A, tokens of B, groups
        self.spelled = np.zeros(0, bool)
        self.link_ends = np.zeros(0, np.int64)
        self.links = np.zeros(0, self.both.link_type)
        self.written = pa.array([], pa.string())

    def look_up(self, words: list[str]) -> np.ndarray:
        """The place of each of these different words; new ones are aligned first."""
        if len(self.places) > MOST_WORDS:
            self.forget()
        new = [word for word in words if word not in self.places]
        if new:
            new.sort(key=str.isascii)  # words of ASCII characters alone need no offsets
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            found = align_all(new, self.both)
            sizes = np.stack([np.diff(_offsets(ends)) for ends in (found.a, found.b, found.groups)]).astype(np.int32)
            self.sizes = np.concatenate((self.sizes, sizes), axis=1)
            self.spelled = np.concatenate((self.spelled, found.whole))
            self.link_ends = np.concatenate((self.link_ends, len(self.links) + found.groups))
            links = found.a_ids[found.a_cuts] * len(self.both.b_bytes) + found.b_ids[found.b_cuts]
            self.links = np.concatenate((self.links, links.astype(self.both.link_type)))
            self.written = pa.concat_arrays([self.written, _spelled(found)])
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))


def split_words(text: str | None) -> list[str]:
    if not text:
        return []
    return _SINGLE_SPACE.split(text) if _OTHER_SPACE.search(text) else text.split(" ")


def align_texts(texts: list[str | None], book: WordBook) -> dict[str, pa.Array]:
    """Per text: numbers of tokens and groups, ``groups`` (the groups in writing) and ``links``, each a pair of ids packed
    as ``a * size of vocabulary B + b``. A text that either kind of tokens does not spell has none."""
    split = list(map(split_words, texts))
    bounds = np.cumsum([0, *map(len, split)])
    coded = pa.array(chain.from_iterable(split), pa.string(), size=int(bounds[-1])).dictionary_encode()
    codes = book.look_up(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
    unspelled = np.concatenate(([0], np.cumsum(~book.spelled[codes])))[bounds]
    kept = np.repeat(np.diff(unspelled) == 0, np.diff(bounds))
    codes, bounds = codes[kept], np.concatenate(([0], np.cumsum(kept)))[bounds]
    sizes = book.sizes[:, codes].astype(np.int64)
    n_a, n_b, n_groups = (np.diff(np.concatenate(([0], np.cumsum(x)))[bounds]) for x in sizes)
    linked = book.links[_ranges(book.link_ends[codes] - sizes[2], sizes[2])]
    return {
        "n_a": pa.array(n_a),
        "n_b": pa.array(n_b),
        "n_groups": pa.array(n_groups),
        "groups": pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), book.written.take(pa.array(codes))), ";"),
        "links": pa.ListArray.from_arrays(pa.array(_offsets(np.cumsum(n_groups)), pa.int32()), pa.array(linked)),
    }


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """First row and number of rows of each slice."""
    ends = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        size = max(1, int(np.searchsorted(ends, before + SLICE_CHARACTERS, side="right")) - row)
        yield row, size
        row += size


def align_documents(documents: DataFrame, pair: TokenizerPair, id_column: str = "doc_id", text_column: str = "text",
                    digest_groups: bool = False) -> DataFrame:
    """Per row: the id, ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links``; see :func:`align_texts`. With
    ``digest_groups``, ``groups`` is the SHA-256 of the writing instead, empty where there are no tokens. Null and empty
    texts have no tokens. Other columns of ``documents`` do not matter, and repeated rows stay repeated."""
    source = documents.select(column(id_column).alias("id"), column(text_column).cast("string").alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        book = WordBook(pair.load())
        for batch in batches:
            for row, size in _slices(batch.column(1)):
                found = align_texts(batch.column(1).slice(row, size).to_pylist(), book)
                if digest_groups:
                    digests = [hashlib.sha256(x.as_buffer()).hexdigest() if len(x.as_buffer()) else "" for x in found["groups"]]
                    found["groups"] = pa.array(digests, pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, size), *found.values()], names=["id", *found])
            pa.default_memory_pool().release_unused()  # what a batch needed is not kept for the next
        book.forget()

    kind, loaded = source.schema["id"].dataType.simpleString(), pair.load()
    link = "int" if loaded.link_type is np.int32 else "bigint"
    schema = f"id {kind}, n_a bigint, n_b bigint, n_groups bigint, groups string, links array<{link}>"
    return source.mapInArrow(align, schema).withColumnRenamed("id", id_column)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts: ``link`` and ``uses``.

    Of two linked tokens one spells the end of the other. So each token has at most as many partners as it has bytes, or
    as there are longer tokens that end with it: the table is bounded by the total length of both vocabularies.
    """
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("uses"))


def score_links(aligned: DataFrame, counts: DataFrame, vocabulary_b: int, id_column: str = "doc_id") -> DataFrame:
    """``aligned`` with ``n_best``, the links whose pair is the most frequent one of its token of B (ties included), and
    ``count_sum``, the sum of the pairs' counts, in place of ``links``."""
    table = counts.toArrow()  # bounded by the vocabularies, see link_counts
    links, uses = table.column("link").to_numpy(), table.column("uses").to_numpy()
    order = np.argsort(links)
    links, uses = links[order], uses[order]
    highest = np.zeros(vocabulary_b, np.int64)
    np.maximum.at(highest, links % vocabulary_b, uses)
    best = uses == highest[links % vocabulary_b]
    kept = [c for c in aligned.columns if c != "links"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.select(kept).schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(kept))
            bounds = lists.offsets.to_numpy()
            at = np.searchsorted(links, lists.values.to_numpy()[bounds[0] : bounds[-1]]).astype(np.int32)
            sums = [np.concatenate(([0], np.cumsum(x[at], dtype=np.int64)))[bounds - bounds[0]] for x in (best, uses)]
            arrays = [*batch.columns[: len(kept)], *(pa.array(np.diff(x)) for x in sums)]
            yield pa.RecordBatch.from_arrays(arrays, names=[*kept, "n_best", "count_sum"])
            del lists, at, sums
            pa.default_memory_pool().release_unused()

    return aligned.select(*map(column, kept), "links").mapInArrow(score, f"{fields}, n_best bigint, count_sum bigint")


def alignment_statistics(documents: DataFrame, pair: TokenizerPair, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the id, numbers of tokens, groups and links, a digest of the groups, and how usual its links are in the
    whole corpus. Each text is tokenized once; its links are stored in between."""
    aligned = stored(align_documents(documents, pair, id_column, text_column, digest_groups=True), "aligned-tokens")
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=pair.pieces).get_piece_size()
    return score_links(aligned, link_counts(aligned), vocabulary, id_column)
