"""Finds collocations: phrases whose words stand together more often than their frequencies explain.

Each task indexes its shard of the texts (see :mod:`loanbook.llm.phrase_index`) and enumerates its phrases with their
counts; Spark adds the counts up over all shards. A phrase can only be frequent if all phrases within it are, so before
each longer length the frequent phrases of the length before go to the tasks as a bit filter of fixed size. The filter
may let a rare phrase pass, which the sum then drops, but never holds a frequent one back.

Words are known by 64-bit hashes of language and word until the best phrases are written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.arrow_map import column
from loanbook.llm.phrase_index import BREAK, PhraseIndex
from loanbook.llm.words import Texts, find_words, hash_spans, lower_ascii, mix, text_slices, translate, word_table
from loanbook.storage import stored

#: Texts of about this many bytes are one shard with an index of its own. A task needs some 50 times as much memory.
SHARD_BYTES = 4 << 20

#: Phrases do not reach over these: . , ; : ! ? and line breaks.
PIECE_ENDS = b".,;:!?" + bytes(range(0x0A, 0x0E))
_WORDS = word_table(PIECE_ENDS + b" \t")
_ENDS = bytes(b in PIECE_ENDS for b in range(256))

_FILTER_BITS = 26


@dataclass(frozen=True)
class PhraseRules:
    longest: int = 3
    #: Phrases and words that occur less often are not considered.
    least_uses: int = 10
    #: A phrase is dropped if a longer one around it has at least this percentage of its occurrences.
    absorbed_from: int = 50
    #: Phrases reported per language.
    top: int = 2000


@dataclass
class Shard:
    """The words of a shard: their bytes, ids, and whether each begins a new piece of text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    ids: np.ndarray
    opens: np.ndarray


def read_shard(part: Texts, languages: np.ndarray) -> Shard:
    data = lower_ascii(part.data)
    words = find_words(part, _WORDS)
    piece, texts = np.searchsorted(np.flatnonzero(translate(part.data, _ENDS)), words.starts), words.texts
    opens = np.ones(len(words), bool)
    opens[1:] = (piece[1:] != piece[:-1]) | (texts[1:] != texts[:-1])
    ids = mix(hash_spans(data, words.starts, words.ends) ^ mix(languages[part.first_row :][texts])).view(np.int64)
    return Shard(data, words.starts, words.ends, texts, ids, opens)


def _source(documents: DataFrame, text_column: str, language_column: str) -> DataFrame:
    language = F.coalesce(column(language_column).cast("string"), F.lit("und"))
    return documents.select(column(text_column).cast("string").alias("text"), language.alias("lang"), F.xxhash64(language).alias("seed"))


def _shards(batch: pa.RecordBatch) -> Iterator[tuple[Texts, Shard]]:
    for part in text_slices(batch.column(0), SHARD_BYTES):
        yield part, read_shard(part, batch.column(2).to_numpy().view(np.uint64))


def count_words(documents: DataFrame, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """``lang``, ``id``, ``word`` and ``uses`` of every word of every language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, shard in _shards(batch):
                ids, first, uses = np.unique(shard.ids, return_index=True, return_counts=True)
                sizes = (shard.ends - shard.starts)[first]
                offsets = np.concatenate(([0], np.cumsum(sizes)))
                letters = shard.data[np.arange(offsets[-1]) + np.repeat(shard.starts[first] - offsets[:-1], sizes)]
                words = pa.StringArray.from_buffers(len(ids), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
                languages = batch.column(1).take(pa.array(part.first_row + shard.texts[first]))
                yield pa.RecordBatch.from_arrays([languages, pa.array(ids), words, pa.array(uses)], names=["lang", "id", "word", "uses"])
                del shard, letters, words, languages  # not kept while the next shard is read

    counted = _source(documents, text_column, language_column).mapInArrow(count, "lang string, id bigint, word string, uses bigint")
    return counted.groupBy("lang", "id", "word").agg(F.sum("uses").alias("uses"))


def _slots(phrases: np.ndarray) -> np.ndarray:
    """Bit of the filter for each row of word ids."""
    out = np.zeros(len(phrases), np.uint64)
    for word in phrases.T:
        out = mix(out + word.view(np.uint64))
    return out >> np.uint64(64 - _FILTER_BITS)


def bit_filter(phrases: DataFrame, length: int) -> np.ndarray:
    """A filter of 8 MB that says of each phrase in ``phrases`` that it is there, and of few others."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << _FILTER_BITS, bool)
        for batch in batches:
            bits[_slots(batch.column(0).flatten().to_numpy().reshape(-1, length))] = True
        packed = np.packbits(bits).view(np.int64)
        used = np.flatnonzero(packed)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(packed[used])], names=["at", "bits"])

    merged = phrases.select("words").mapInArrow(collect, "at bigint, bits bigint").groupBy("at").agg(F.bit_or("bits").alias("bits"))
    table, packed = merged.toArrow(), np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    packed[table.column("at").to_numpy()] = table.column("bits").to_numpy()
    return packed.view(np.uint8)


def _passes(known: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    slots = _slots(phrases)
    return (known[slots >> np.uint64(3)] >> (7 - (slots & np.uint64(7))).astype(np.uint8) & 1).astype(bool)


def shard_phrases(shard: Shard, filters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases one word longer than there are ``filters``, as rows of ids, with their counts in the shard."""
    length = len(filters) + 1
    frequent = _passes(filters[0], shard.ids[:, None])
    kept = np.flatnonzero(frequent)
    if len(kept) < length:
        return np.zeros((0, length), np.int64), np.zeros(0, np.int64)
    ids, numbers = np.unique(shard.ids[kept], return_inverse=True)
    apart = np.diff(np.cumsum(shard.opens)[kept], prepend=-1) + np.diff(kept, prepend=-2) > 1  # a piece ends or a rare word lies between
    at = np.arange(len(kept)) + np.cumsum(apart)
    line = np.full(at[-1] + 1, BREAK)
    line[at] = numbers + 1
    index = PhraseIndex(line, length)
    found = index.words()
    for size in range(2, length + 1):
        found = index.extend_right(found) if size % 2 == 0 else index.extend_left(found)
        names = ids[found.words - 1]
        inner = _passes(filters[size - 2], names[:, 1:]) & _passes(filters[size - 2], names[:, :-1]) if size > 2 else True
        found = found.where(inner & (_passes(filters[size - 1], names) if size < length else np.ones(len(names), bool)))
    return ids[found.words - 1], found.counts


def count_phrases(documents: DataFrame, filters: list[np.ndarray], text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """``words`` (ids) and ``uses`` of all phrases one word longer than there are ``filters`` whose parts pass them."""
    columns = [f"w{k}" for k in range(len(filters) + 1)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, shard in _shards(batch):
                phrases, uses = shard_phrases(shard, filters)
                arrays = [pa.array(np.ascontiguousarray(x)) for x in (*phrases.T, uses)]
                yield pa.RecordBatch.from_arrays(arrays, names=[*columns, "uses"])
                del shard, phrases, uses, arrays  # not kept while the next shard is read

    schema = ", ".join(f"{name} bigint" for name in [*columns, "uses"])
    counted = _source(documents, text_column, language_column).mapInArrow(count, schema)
    return counted.groupBy(*columns).agg(F.sum("uses").alias("uses")).select(F.array(*columns).alias("words"), "uses")


def _scored(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with the counts ``l`` and ``r`` of the two parts of their lowest-scoring cut."""
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    size = F.size("words")
    cuts = phrases.where(size > 1).select(
        "words", F.col("uses").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k")
    ).withColumns({"left": F.expr("slice(words, 1, k)"), "right": F.expr("slice(words, k + 1, size(words) - k)")})
    parts = cuts.join(phrases.select(F.col("words").alias("left"), F.col("uses").alias("l")), "left").join(
        phrases.select(F.col("words").alias("right"), F.col("uses").alias("r")), "right"
    ).withColumns({"squared": exact("a") * exact("a"), "product": exact("l") * exact("r")})
    # decimals keep all digits; the division rounds down
    score = F.expr("cast(squared * 1000000BD div product as bigint)")
    best = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best")
    return parts.groupBy("words", "a").agg(best).select("words", "a", "best.l", "best.r", "best.score")


def _not_absorbed(scored: DataFrame, percent: int) -> DataFrame:
    """Drops phrases that mostly occur within one longer phrase."""
    inner = scored.where(F.size("words") > 2).select(
        "a", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("n"), "words"
    ).select("a", F.explode(F.expr("transform(sequence(1, size(words) - n + 1), i -> slice(words, i, n))")).alias("words"))
    around = inner.groupBy("words").agg(F.max("a").alias("longer"))
    joined = scored.join(around, "words", "left")
    return joined.where(F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a"))).drop("longer")


def find_collocations(documents: DataFrame, rules: PhraseRules = PhraseRules(), text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """Per language its best phrases: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words of the language; ``score`` is a million times
    a * a / (l * r), rounded down, for the cut that gives the least. A null language is ``und``; null and empty texts have no words. Repeated rows
    count as often as they stand there. Ties go to the more frequent phrase, then to the first in byte order.
    """
    words = stored(count_words(documents, text_column, language_column), "words")
    totals = words.groupBy("lang").agg(F.sum("uses").alias("n"))
    frequent = words.where(F.col("uses") >= rules.least_uses)
    levels, filters = [frequent.select(F.array("id").alias("words"), "uses")], []
    for length in range(2, rules.longest + 1):
        filters.append(bit_filter(levels[-1], length - 1))
        counted = count_phrases(documents, filters, text_column, language_column)
        levels.append(stored(counted.where(F.col("uses") >= rules.least_uses), f"phrases-{length}"))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    kept = stored(_not_absorbed(stored(_scored(phrases), "scored-phrases"), rules.absorbed_from), "kept-phrases")
    spelled = (
        kept.select("words", F.posexplode("words").alias("place", "id"))
        .join(frequent.select("id", "lang", "word"), "id")
        .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelled"), F.min("lang").alias("lang"))
        .select("words", "lang", F.array_join(F.col("spelled.word"), " ").alias("phrase"))
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # a language may hold most phrases, so each partition first keeps its own best
    named = kept.join(spelled, "words").withColumn("part", F.spark_partition_id())
    best = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= rules.top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    return ranked.where(F.col("rank") <= rules.top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
