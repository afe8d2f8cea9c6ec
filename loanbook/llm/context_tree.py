"""Scores texts by context-tree weighting: how probable each text is, given the texts a model has learned from.

A text is read as its words, in lower case and with one space between them, and an end mark. Each byte is eight binary
decisions, the highest bit first. A decision depends on the bits before it in its byte and on up to five bytes before:
every number of bytes, from none to five, is a node of a tree with its own counts of zeros and ones and its own
Krichevsky-Trofimov estimate. Context-tree weighting mixes the estimates along a path, each with the weight that the
training texts give to stopping there.

Spark counts the runs of six bytes of all texts. The tree is weighted where the runs lie: those whose last three context
bytes agree form a subtree of their own, and only its root is passed on. What results is one log probability per run, so
a text is scored by looking up its runs. Each task gets the values of the most used runs and words, a table of fixed size; the rest
of them are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.arrow_map import column
from loanbook.llm.tallies import Lookup, Tally, add_up
from loanbook.llm.words import SPACED, Texts, find_words, hash_spans, lower_ascii, text_slices
from loanbook.storage import stored

DEPTH = 5
#: Contexts of up to this many bytes are weighted together, after the subtrees below them.
TOP = 2
END = 10
#: At most this many runs, and this many words, are sent to every task.
TABLE_ROWS = 1 << 20

_WORD = np.int64(np.iinfo(np.int64).min)  # marks the keys of words; runs are not negative
#: The end of a text counts as a word.
END_KEY = np.int64(-1)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


@dataclass
class Stream:
    """Keys of a slice of texts: runs of bytes and words, each with the bounds of every text."""

    runs: np.ndarray
    run_bounds: np.ndarray
    words: np.ndarray
    word_bounds: np.ndarray


def read_stream(part: Texts) -> Stream:
    """A run is packed with the byte it predicts last and the bytes before from the nearest to the farthest. Before the
    first byte of a text stand end marks."""
    data = lower_ascii(part.data)
    words = find_words(part, SPACED)
    sizes, texts = words.ends - words.starts, words.texts
    filled = np.concatenate(([0], np.cumsum(sizes + 1)))[words.bounds]
    lengths = DEPTH + np.maximum(np.diff(filled), 1)
    text_ends = np.cumsum(lengths)
    to = (text_ends - lengths + DEPTH - filled[:-1])[texts] + np.cumsum(sizes + 1) - sizes - 1
    line = np.full(int(text_ends[-1]) + 8, END, np.uint8)
    line[_ranges(to, sizes)] = data[_ranges(words.starts, sizes)]
    line[to + sizes] = 32
    line[text_ends - 1] = END
    eights = np.ndarray((len(line) - 7,), "<u8", line, strides=(1,))[: text_ends[-1] - DEPTH]
    whole = eights & np.uint64((1 << (8 * DEPTH + 8)) - 1)
    runs = ((whole & np.uint64((1 << (8 * DEPTH)) - 1)) << np.uint64(8)) | (whole >> np.uint64(8 * DEPTH))
    starts = text_ends - lengths
    keep = np.ones(len(runs), bool)
    keep[_ranges(starts[1:] - DEPTH, np.full(len(starts) - 1, DEPTH))] = False  # those that predict the marks before a text
    keys = hash_spans(data, words.starts, words.ends).view(np.int64) | _WORD
    return Stream(
        runs[keep].view(np.int64), np.concatenate(([0], np.cumsum(lengths - DEPTH))),
        np.insert(keys, words.bounds[1:], END_KEY), words.bounds + np.arange(len(words.bounds)),
    )


def held_out(id_column: str = "doc_id", parts: int = 10) -> Column:
    """Whether a document is kept from training: by the CRC-32 of its id, one in ``parts``. Without an id it is not."""
    return F.coalesce(F.crc32(column(id_column).cast("string")) % parts == 0, F.lit(False))


def count_keys(documents: DataFrame, trained: Column, text_column: str = "text") -> DataFrame:
    """``key``, ``uses`` in all texts and ``learned``, those in texts to learn from, of every run and word."""
    source = documents.select(column(text_column).cast("string").alias("text"), trained.alias("trained"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally(["key", "uses", "learned"])
        for batch in batches:
            learned = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for part in text_slices(batch.column(0)):
                found, kept = read_stream(part), learned[part.first_row : part.first_row + len(part)]
                for keys, bounds in ((found.runs, found.run_bounds), (found.words, found.word_bounds)):
                    known = np.repeat(kept, np.diff(bounds))
                    for some, weight in ((keys[known], 1), (keys[~known], 0)):
                        different, uses = np.unique(some, return_counts=True)
                        yield from tally.add(different, uses, uses * weight)
        yield from tally.drain()

    counted = source.mapInArrow(count, "key bigint, uses bigint, learned bigint")
    return counted.groupBy("key").agg(F.sum("uses").alias("uses"), F.sum("learned").alias("learned"))


_LOG_GAMMA = np.array([[math.lgamma(n + 0.5), math.lgamma(n + 1.0)] for n in range(256)])


def _log_gamma(n: np.ndarray, half: bool) -> np.ndarray:
    """Logarithm of the gamma function at ``n`` + 1/2 or ``n`` + 1: from a table, and by Stirling's series beyond it."""
    x = np.maximum(n, 255) + (0.5 if half else 1.0)
    series = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3)
    return np.where(n < 256, _LOG_GAMMA[np.minimum(n, 255), 0 if half else 1], series)


@dataclass
class Nodes:
    """The decisions on one bit at one context length. ``node`` is that of each entry; the rest is per node."""

    node: np.ndarray
    ones: np.ndarray
    seen: np.ndarray
    log_estimate: np.ndarray  # of all its zeros and ones together
    log_weighted: np.ndarray
    log_below: np.ndarray  # the same by longer contexts


class Tree:
    """The contexts of ``first`` to ``last`` bytes over sorted entries: runs whose last context is ``last`` bytes long.

    ``below`` has, for each bit, the sums that subtrees of longer contexts pass on for the nodes at ``last``.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, first: int, last: int, below: list[np.ndarray] | None = None) -> None:
        self.first, self.last = first, last
        #: per context length its entries' keys and counts, and for each entry of the longest contexts its place there
        self.entries = {last: (keys, counts, np.arange(len(keys)))}
        for depth in range(last - 1, first - 1, -1):
            short = (keys >> np.int64(8 * (last - depth) + 8) << np.int64(8)) | (keys & np.int64(255))
            different, place = np.unique(short, return_inverse=True)
            self.entries[depth] = different, np.bincount(place, counts, len(different)).astype(np.int64), place
        self.bits = [self._weigh(bit, below[bit] if below else None) for bit in range(8)]

    def _weigh(self, bit: int, below: np.ndarray | None) -> dict[int, Nodes]:
        found: dict[int, Nodes] = {}
        for depth in range(self.last, self.first - 1, -1):
            keys, counts, _ = self.entries[depth]
            path = keys >> np.int64(8 - bit)
            starts = np.ones(len(path), bool)
            starts[1:] = path[1:] != path[:-1]
            node = np.cumsum(starts) - 1
            ones = np.bincount(node, counts * ((keys >> np.int64(7 - bit)) & 1)).astype(np.int64)
            seen = np.bincount(node, counts).astype(np.int64)
            estimate = (
                _log_gamma(ones, True) + _log_gamma(seen - ones, True) - _log_gamma(seen, False) - math.log(math.pi)
            )
            if depth < self.last:
                longer = found[depth + 1]
                _, first = np.unique(longer.node, return_index=True)
                entry = self.entries[depth + 1][0]
                short = (entry >> np.int64(16) << np.int64(8)) | (entry & np.int64(255))
                parent = node[np.searchsorted(keys, short[first])]
                below = np.bincount(parent, longer.log_weighted, len(seen))
            weighted = estimate if below is None else np.logaddexp(estimate, below) - math.log(2)
            found[depth] = Nodes(node, ones, seen, estimate, weighted, below)
        return found

    def root_sums(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per bit: paths with the shortest contexts cut by one byte, and the sums of their weighted log probabilities."""
        keys = self.entries[self.first][0]
        for bit, levels in enumerate(self.bits):
            nodes = levels[self.first]
            _, at = np.unique(nodes.node, return_index=True)
            context, path = keys[at] >> np.int64(16), (keys[at] & np.int64(255)) >> np.int64(8 - bit)
            yield bit, *add_up(context << np.int64(8) | path, nodes.log_weighted)

    def mixture(self, bit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each entry of the longest contexts and this bit of its byte: ``fixed``, ``rest`` and ``last``. The probability
        of the bit is ``fixed + rest * longer``, where ``longer`` is what longer contexts say, or ``last`` if they have
        not been seen."""
        keys = self.entries[self.last][0]
        ones = ((keys >> np.int64(7 - bit)) & 1).astype(bool)
        fixed, rest, last = np.zeros(len(keys)), np.ones(len(keys)), np.full(len(keys), 0.5)
        for depth in range(self.first, self.last + 1):
            nodes = self.bits[bit][depth]
            chance, node = (nodes.ones + 0.5) / (nodes.seen + 1.0), nodes.node[self.entries[depth][2]]
            seen = nodes.seen[node] > 0
            here = np.where(ones, chance[node], 1 - chance[node])
            stop = np.ones(len(nodes.seen)) if nodes.log_below is None else np.exp(
                nodes.log_estimate - math.log(2) - nodes.log_weighted
            )
            share = np.where(seen, stop[node], 0.0)
            fixed += rest * share * here
            rest *= 1 - share
            last = np.where(seen, here, last)
        return fixed, rest, last


def _whole_subtrees(batches: Iterator[pa.RecordBatch], rows: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted runs and their counts in lots of at least ``rows``, never cut within a subtree, which has 256**3 at most."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    cut = np.int64(8 * (DEPTH - TOP - 1) + 8)
    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        if sum(len(keys) for keys, _ in held) >= rows:
            keys, counts = (np.concatenate(x) for x in zip(*held))
            end = int(np.searchsorted(keys >> cut, keys[-1] >> cut))
            if end:
                yield keys[:end], counts[:end]
            held = [(keys[end:], counts[end:])]
    if held and sum(len(keys) for keys, _ in held):
        yield tuple(np.concatenate(x) for x in zip(*held))


def weigh_runs(counts: DataFrame) -> DataFrame:
    """``key`` and ``value``, the base-10 log probability of a run's last byte after those before it, for each row of
    ``counts`` (``key, learned``), also for runs that were not learned."""
    subtree = F.shiftright("key", 8 * (DEPTH - TOP - 1) + 8)
    runs = stored(
        counts.select("key", "learned").repartition(subtree).sortWithinPartitions("key"), "runs"
    ).repartition(subtree).sortWithinPartitions("key")

    def pass_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, learned in _whole_subtrees(batches):
            for bit, paths, sums in Tree(keys, learned, TOP + 1, DEPTH).root_sums():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(paths), bit, np.int32)), pa.array(paths), pa.array(sums)], names=["bit", "path", "below"]
                )

    roots = runs.mapInArrow(pass_on, "bit int, path bigint, below double").groupBy("bit", "path").agg(F.sum("below").alias("below"))
    short = F.shiftright("key", 8 * (DEPTH - TOP) + 8) * 256 + F.col("key") % 256
    top = runs.groupBy(short.alias("key")).agg(F.sum("learned").alias("learned")).toArrow()  # three bytes a row
    keys, order = np.unique(top.column("key").to_numpy(), return_index=True)
    below = roots.toArrow()
    bits, paths, sums = (below.column(k).to_numpy() for k in range(3))
    passed = []
    for bit in range(8):
        some = bits == bit
        passed.append(sums[some][np.argsort(paths[some])])
    tree = Tree(keys, top.column("learned").to_numpy()[order], 0, TOP, passed)
    mixtures = [np.stack(tree.mixture(bit)).astype(np.float32) for bit in range(8)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs, learned in _whole_subtrees(batches):
            subtrees, total = Tree(runs, learned, TOP + 1, DEPTH), np.zeros(len(runs))
            at = np.searchsorted(keys, (runs >> np.int64(8 * (DEPTH - TOP) + 8) << np.int64(8)) | (runs & np.int64(255)))
            for bit in range(8):
                fixed, rest, last = (x[at] for x in mixtures[bit])
                own, open_, known = subtrees.mixture(bit)
                root = subtrees.bits[bit][TOP + 1]
                seen = root.seen[root.node[subtrees.entries[TOP + 1][2]]] > 0
                longer = np.where(seen, own + open_ * known, last)
                total += np.log10(fixed + rest * longer)
            yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(total)], names=["key", "value"])

    return runs.mapInArrow(score, "key bigint, value double")


def most_used(table: DataFrame, rows: int) -> DataFrame:
    """The rows of ``table`` whose ``uses`` reach the least power of two that at most ``rows`` of them reach."""
    sizes = dict(table.groupBy(F.floor(F.log2("uses")).alias("power")).count().collect())  # 64 rows at most
    power = 64
    while power and sum(n for p, n in sizes.items() if p >= power - 1) <= rows:
        power -= 1
    return table.where(F.col("uses") >= F.lit(2.0**power))


def _lookup(table: DataFrame, rows: int, kind: type = np.float64) -> Lookup:
    found = most_used(table, rows).select("key", "value").toArrow()
    return Lookup(found.column("key").to_numpy(), found.column("value").to_numpy().astype(kind))


def score_texts(documents: DataFrame, trained: Column | None = None, id_column: str = "doc_id", text_column: str = "text",
                table_rows: int = TABLE_ROWS) -> DataFrame:
    """Per row: the id, ``n_tokens`` (words and the end), ``n_known`` (those in the texts learned from), ``train_tokens``,
    ``base_score`` (by the frequency of each word alone) and ``score`` (by the context tree), both base-10 logarithms of
    the text's probability, and ``bits_per_byte``, the code length by the tree.

    ``trained`` marks the documents to learn from, all but those :func:`held_out` by default. A null or empty text is an
    end without words. Repeated rows stay, and each is learned from. Words are told apart by 64-bit hashes.
    """
    trained = ~held_out(id_column) if trained is None else trained
    counts = stored(count_keys(documents, trained, text_column), "counts")
    words = counts.where("key < 0")
    total, kinds = words.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0)).first()
    chance = F.log10((F.col("learned") + 0.1) / F.lit(total + 0.1 * (kinds + 1)))
    # the sign tells whether a word is known, as all logarithms are negative
    word_values = words.select("key", "uses", F.when(F.col("learned") > 0, chance).otherwise(-chance).alias("value"))
    run_values = weigh_runs(counts.where("key >= 0")).join(counts.select("key", "uses"), "key")
    values = stored(run_values.select("key", "uses", "value").union(word_values), "values")
    word_table = _lookup(values.where("key < 0"), table_rows)
    run_table = _lookup(values.where("key >= 0"), table_rows, np.float32)
    source = documents.select(
        F.struct(column(id_column).alias("id"), F.monotonically_increasing_id().alias("row")).alias("key"),
        column(text_column).cast("string").alias("text"),
    )
    names = ["key", "n_tokens", "n_bytes", "n_known", "base_score", "score", "others"]

    def sums(x: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate((np.zeros(1, x.dtype), np.cumsum(x)))[bounds])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                found = read_stream(part)
                base, word_found = word_table.find(found.words)
                own, run_found = run_table.find(found.runs)
                rest = [(found.words, found.word_bounds, word_found), (found.runs, found.run_bounds, run_found)]
                missing = [x[~hit] for x, _, hit in rest]
                owner = [np.repeat(np.arange(len(part)), np.diff(bounds))[~hit] for _, bounds, hit in rest]
                order = np.argsort(np.concatenate(owner), kind="stable")
                ends = np.cumsum(np.bincount(np.concatenate(owner), minlength=len(part)))
                others = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(np.concatenate(missing)[order])
                )
                arrays = [
                    np.diff(found.word_bounds), np.diff(found.run_bounds), sums((word_found & (base < 0)).astype(np.int64), found.word_bounds),
                    sums(np.where(word_found, -np.abs(base), 0.0), found.word_bounds), sums(np.where(run_found, own.astype(np.float64), 0.0), found.run_bounds),
                ]
                ids = batch.column(0).slice(part.first_row, len(part))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, arrays), others], names=names)

    kind = documents.select(column(id_column)).schema[0].dataType.simpleString()
    schema = (f"key struct<id:{kind},row:bigint>, n_tokens bigint, n_bytes bigint, n_known bigint, base_score double, "
              "score double, others array<bigint>")
    scored = stored(source.mapInArrow(score, schema), "scores")
    # only keys that are rare in the whole corpus are left here, so none is hot
    others = scored.select("key.row", F.explode("others").alias("key")).join(values, "key").groupBy("row").agg(
        F.count_if((F.col("key") < 0) & (F.col("value") < 0)).alias("known"),
        F.sum(F.when(F.col("key") < 0, -F.abs("value")).otherwise(0.0)).alias("base"),
        F.sum(F.when(F.col("key") >= 0, F.col("value")).otherwise(0.0)).alias("own"),
    )
    score_column = F.col("score") + F.coalesce("own", F.lit(0.0))
    return scored.join(others, scored["key.row"] == others["row"], "left").select(
        F.col("key.id").alias(id_column), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        score_column.alias("score"), (-score_column * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )
