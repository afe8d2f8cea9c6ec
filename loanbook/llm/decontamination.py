"""Finds benchmark passages in training documents by winnowing.

Of the k-grams in every run of ``window_words`` words, the one with the smallest hash is selected. Equal runs select the same
k-gram, so joining the selected k-grams of documents and items misses no shared run, though only about a third of all
k-grams are selected. Each hit is then extended to the runs around it, which are compared as a whole. Items shorter than a
run are their own single k-gram.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.arrow_map import column, map_texts
from loanbook.storage import stored
from loanbook.llm.words import (
    ALPHANUMERIC, Texts, Words, find_words, hash_spans, hash_windows, lower_ascii, mix, whole_windows,
)

_PRINTS = pa.struct([("at", pa.int64()), ("length", pa.int32()), ("fingerprint", pa.int64()), ("runs", pa.list_(pa.int64()))])
_SCHEMA = "n_words bigint, prints array<struct<at bigint, length int, fingerprint bigint, runs array<bigint>>>"


@dataclass(frozen=True)
class WinnowSettings:
    #: Shared runs of this many words are found.
    window_words: int = 10
    #: Words in a k-gram; ``window_words - gram_words + 1`` k-grams compete in each run.
    gram_words: int = 5
    #: log2 of the size of the filter that documents are tested against before the join.
    filter_bits: int = 22


def _text_words(part: Texts) -> tuple[Words, np.ndarray]:
    part.data = lower_ascii(part.data)
    words = find_words(part, ALPHANUMERIC)
    return words, hash_spans(part.data, words.starts, words.ends)


def select_minima(grams: np.ndarray, starts: np.ndarray, competing: int) -> np.ndarray:
    """Places of the smallest hashes among the ``competing`` ones from each start; of equal ones the last counts."""
    place = starts
    for k in range(1, competing):
        place = np.where(grams[starts + k] <= grams[place], starts + k, place)
    return np.unique(place)


def _whole(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of runs of ``length`` words, different for every length."""
    return mix(hash_windows(hashes, length) + np.uint64(length))


@dataclass
class Prints:
    """Selected k-grams: the place of the first run around each, the words in a run, and the hashes of all runs around it."""

    at: np.ndarray
    length: int
    fingerprints: np.ndarray
    runs: pa.ListArray


def _list_array(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def winnow(
    words: Words, hashes: np.ndarray, settings: WinnowSettings, known: Callable[[np.ndarray], np.ndarray] | None = None
) -> Prints:
    """The selected k-grams of all texts, or those of them that are ``known``, with the runs that hold them."""
    size, spare = settings.window_words, settings.window_words - settings.gram_words
    grams = hash_windows(hashes, settings.gram_words)
    at = select_minima(grams, np.flatnonzero(whole_windows(words, size)), spare + 1)
    if known:
        at = at[known(grams[at])]
    texts = np.searchsorted(words.bounds, at, side="right") - 1
    starts = at[:, None] + np.arange(-spare, 1)
    inside = (starts >= words.bounds[texts, None]) & (starts + size <= words.bounds[texts + 1, None])
    first = at - spare + inside.argmax(axis=1)
    return Prints(first, size, grams[at], _list_array(inside.sum(axis=1), _whole(hashes, size)[starts[inside]]))


def _short(hashes: np.ndarray, at: np.ndarray, length: int) -> Prints:
    """Runs that are shorter than a window; each is its own fingerprint."""
    return Prints(at, length, hashes[at], _list_array(np.ones(len(at), int), hashes[at]))


def _lists(words: Words, found: list[Prints]) -> list:
    """Per text its number of words and its prints, placed by words from the start of the text."""
    at = np.concatenate([x.at for x in found])
    order = np.argsort(at, kind="stable")
    at = at[order]
    bounds = np.searchsorted(at, words.bounds)
    at = at - np.repeat(words.bounds[:-1], np.diff(bounds))
    length = np.concatenate([np.full(len(x.at), x.length, np.int32) for x in found])[order]
    fingerprints = np.concatenate([x.fingerprints for x in found])[order].view(np.int64)
    runs = pa.concat_arrays([x.runs for x in found]).take(pa.array(order))
    prints = pa.StructArray.from_arrays(
        [pa.array(at, pa.int64()), pa.array(length), pa.array(fingerprints), runs], fields=list(_PRINTS)
    )
    return [words.counts.astype(np.int64), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), prints)]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: WinnowSettings = WinnowSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Per document: the id, ``n_words``, ``n_hit`` (words inside a shared run), ``items`` (sorted ids of the items that
    share a run, as strings) and ``contaminated``.

    Case of ASCII letters and everything but letters, digits and characters beyond ASCII are ignored. Null and empty
    texts have no words and no hits. Rows that repeat an id share its hits; an item without an id still marks words as
    hit but is not listed.
    """
    size = settings.window_words

    def item_prints(part: Texts) -> list:
        words, hashes = _text_words(part)
        found = [winnow(words, hashes, settings)]
        for length in range(1, size):
            short = words.bounds[:-1][words.counts == length]
            if len(short):
                found.append(_short(_whole(hashes, length), short, length))
        return _lists(words, found)

    selected = stored(
        map_texts(benchmark, item_column, item_text_column, item_prints, _SCHEMA)
        .select(column(item_column).cast("string").alias("item"), F.inline("prints")),
        "benchmark-prints",
    )
    items = stored(selected.select("item", "length", F.explode("runs").alias("run")).distinct(), "benchmark-runs")
    # A bitmap of fixed size spares the join the k-grams that no item has; beyond that it decides nothing.
    shift = np.uint64(64 - settings.filter_bits)
    slot = F.shiftrightunsigned("fingerprint", int(shift)).cast("int").alias("slot")
    known = np.zeros(1 << settings.filter_bits, dtype=bool)
    known[selected.select(slot).distinct().toArrow().column("slot").to_numpy()] = True
    short_lengths = sorted(r["length"] for r in selected.select("length").distinct().collect() if r["length"] < size)

    def document_prints(part: Texts) -> list:
        words, hashes = _text_words(part)
        found = [winnow(words, hashes, settings, lambda grams: known[grams >> shift])]
        for length in short_lengths:
            runs = _whole(hashes, length)
            found.append(_short(runs, np.flatnonzero(known[runs >> shift] & whole_windows(words, length)), length))
        return _lists(words, found)

    described = stored(
        map_texts(documents, id_column, text_column, document_prints, _SCHEMA).withColumnRenamed(id_column, "id"),
        "document-prints",
    )
    met = described.select("id", F.inline("prints")).join(
        selected.select("fingerprint", "length").distinct(), ["fingerprint", "length"], "left_semi"
    )
    around = met.select("id", "at", "length", F.posexplode("runs").alias("further", "run"))
    key = ["run", "length"]
    hits = stored(
        around.select("id", (F.col("at") + F.col("further")).alias("at"), *key)
        .join(items.select(*key).distinct(), key, "left_semi").distinct(),
        "hits",
    )
    before = Window.partitionBy("id").orderBy("at", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("at") + F.col("length")
    covered = (
        hits.select("id", "at", "length", end.alias("end"), F.max(end).over(before).alias("reached"))
        .groupBy("id")
        .agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("at", F.coalesce("reached", "at")))).alias("hit"))
    )
    matched = (
        hits.select("id", *key).distinct().join(items, key).groupBy("id")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    found = covered.join(matched, "id", "left").withColumnRenamed("id", "found_id")
    return described.join(found, F.col("id") == F.col("found_id"), "left").select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("hit").isNotNull().alias("contaminated"),
    )
