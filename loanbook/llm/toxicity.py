"""Toxicity severity by cumulative-link ordinal regression over sparse word counts.

One weight per word is shared by all severity thresholds: ``P(grade <= k) = sigmoid(threshold_k - weights . counts)``.
The score is the expected grade. Words are kept as 64-bit hashes in a sorted array, so scoring a text is one binary
search per word and needs no dictionary of strings.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.arrow_map import column, map_texts
from loanbook.llm.words import ALPHANUMERIC, Texts, find_words, hash_spans, lower_ascii


@dataclass(frozen=True)
class FitSettings:
    #: At most so many labelled documents are used for fitting, picked by a hash of their id.
    labelled_rows: int = 20_000
    #: A word needs this many toxic documents. A share of them would shut out the words of smaller languages.
    least_documents: int = 3
    #: How many standard errors a word's share in toxic documents must exceed its share in the others.
    least_deviation: float = 4.0
    #: Grades above 0 that flagged documents are split into, by how often they use the words of the model.
    toxic_grades: int = 3
    steps: int = 1500
    learning_rate: float = 0.05
    #: Precision of the normal prior of a weight. It counts once, not per document, so more documents outweigh it.
    ridge: float = 0.2


@dataclass(frozen=True)
class SeverityModel:
    """``words`` are sorted hashes with a weight each; ``thresholds`` rise from grade to grade."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _word_hashes(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    part.data = lower_ascii(part.data)
    words = find_words(part, ALPHANUMERIC)
    return hash_spans(part.data, words.starts, words.ends), words.texts


def _known_words(part: Texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each use of a word of the model: the text it stands in, and its place in the vocabulary."""
    if not len(vocabulary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes, texts = _word_hashes(part)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[at] == hashes
    return texts[known].astype(np.int64), at[known]


@dataclass(frozen=True)
class SparseCounts:
    """A matrix of which only the cells above 0 are kept; it multiplies vectors as an array does."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @property
    def T(self) -> SparseCounts:
        return SparseCounts(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])


def fit_thresholds(
    counts: np.ndarray | SparseCounts, grades: np.ndarray, settings: FitSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds that maximise the likelihood of ``grades`` (0, 1, ...), by Adam."""
    n, size = counts.shape
    top = int(grades.max(initial=0))
    if n == 0 or top == 0:
        return np.zeros(size), np.full(max(top, 1), 20.0)
    share = np.array([(grades <= k).mean() for k in range(top)]).clip(0.5 / n, 1 - 0.5 / n)
    start = np.log(share / (1 - share))
    # thresholds = first, first + e^gap, ...: they can never change places
    params = np.concatenate((np.zeros(size), start[:1], np.log(np.maximum(np.diff(start), 1e-3))))
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, settings.steps + 1):
        weights, gaps = params[:size], np.exp(params[size + 1 :])
        thresholds = params[size] + np.concatenate(([0.0], np.cumsum(gaps)))
        eta = counts @ weights
        below = 1 / (1 + np.exp(np.clip(eta[:, None] - thresholds[None, :], -50, 50)))
        below = np.hstack((np.zeros((n, 1)), below, np.ones((n, 1))))
        slope = below * (1 - below)
        rows = np.arange(n)
        p = np.maximum(below[rows, grades + 1] - below[rows, grades], 1e-12)
        upper, lower = slope[rows, grades + 1] / p, slope[rows, grades] / p
        by_threshold = np.bincount(grades, lower, top + 2)[1 : top + 1] - np.bincount(grades + 1, upper, top + 2)[1 : top + 1]
        later = np.cumsum(by_threshold[::-1])[::-1]  # a gap moves every threshold after it
        gradient = np.concatenate((counts.T @ (upper - lower), later[:1], later[1:] * gaps)) / n
        gradient[:size] += settings.ridge / n * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        params = params - settings.learning_rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return params[:size], params[size] + np.concatenate(([0.0], np.cumsum(np.exp(params[size + 1 :]))))


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    settings: FitSettings = FitSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> SeverityModel:
    """Learns the severity model from documents flagged toxic (label above 0) or not.

    Spark counts in how many flagged and other documents each word stands; words that mark flagged documents become
    the features. Flagged documents are graded 1, 2, ... in equal parts, by how often they use words that mark the flagged
    documents of the other half of the sample: no document has a say in its own grade. Labels that are null are ignored;
    without both flagged and other documents the model rejects nothing.
    """
    picked = (
        labels.where(column(label_column).isNotNull() & column(id_column).isNotNull())
        .select(column(id_column).alias("labelled"), (column(label_column) > 0).cast("int").alias("flag"))
        .orderBy(F.xxhash64("labelled"), "labelled", "flag")
        .limit(settings.labelled_rows)
    )
    texts = documents.select(column(id_column).alias("id"), column(text_column).alias("text"))
    # at most labelled_rows pairs of numbers
    sample = texts.join(F.broadcast(picked), F.col("id") == F.col("labelled")).select(
        F.struct("flag", F.pmod(F.xxhash64("labelled"), F.lit(2)).cast("int").alias("half")).alias("key"), "text"
    )

    def distinct_words(part: Texts) -> list:
        hashes, texts = _word_hashes(part)
        order = np.lexsort((hashes, texts))
        hashes, texts = hashes[order], texts[order]
        first = np.ones(len(hashes), dtype=bool)
        first[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
        bounds = np.searchsorted(texts[first], np.arange(len(part) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(bounds, hashes[first].view(np.int64))]

    totals = {tuple(r["key"]): r["n"] for r in sample.groupBy("key").agg(F.count("*").alias("n")).collect()}
    if not all(any(flag == wanted for flag, _ in totals) for wanted in (0, 1)):
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([20.0]))

    def marks(halves: tuple[int, ...]) -> Column:
        """Whether a word marks flagged documents, judged by those of some halves."""
        toxic, clean = (max(1, sum(totals.get((flag, half), 0) for half in halves)) for flag in (1, 0))
        hits, others = (sum((F.col(f"{name}{half}") for half in halves), F.lit(0)) for name in ("hits", "others"))
        share = (hits + others) / F.lit(toxic + clean)
        error = F.sqrt(share * (1 - share) * F.lit(1 / toxic + 1 / clean) + F.lit(1e-12))
        return (hits >= settings.least_documents) & ((hits / toxic - others / clean) / error >= settings.least_deviation)

    counted = map_texts(sample, "key", "text", distinct_words, "words array<bigint>").select("key.*", F.explode("words").alias("word"))
    chosen = (
        counted.groupBy("word")
        .agg(*(
            F.count_if((F.col("flag") == flag) & (F.col("half") == half)).alias(f"{name}{half}")
            for flag, name in ((1, "hits"), (0, "others")) for half in (0, 1)
        ))
        .where(marks((0, 1)))
        .select("word", marks((1,)).alias("grades0"), marks((0,)).alias("grades1"))
        .toArrow()
    )
    vocabulary = chosen.column("word").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(vocabulary)
    vocabulary = vocabulary[order]
    grading = np.stack([chosen.column(k).to_numpy().astype(bool)[order] for k in ("grades0", "grades1")])

    def features(part: Texts) -> list:
        texts, at = _known_words(part, vocabulary)
        order = np.lexsort((at, texts))
        bounds = np.searchsorted(texts[order], np.arange(len(part) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(bounds, at[order].astype(np.int32))]

    table = map_texts(sample, "key", "text", features, "words array<int>").select("key.*", "words").toArrow()
    # the same sums whatever order the rows came in
    rows = sorted(zip(*(table.column(name).to_pylist() for name in ("flag", "half", "words"))))
    flags = np.array([flag for flag, _, _ in rows])
    # a document is graded by words that other documents have marked
    strength = np.array([grading[half][words].sum() if words else 0 for _, half, words in rows])
    rows = [(flag, words) for flag, _, words in rows]
    uses = np.array([len(words) for _, words in rows])
    cells = np.repeat(np.arange(len(rows)), uses) * len(vocabulary) + np.array([w for _, words in rows for w in words], np.int64)
    cells, values = np.unique(cells, return_counts=True)
    size = max(1, len(vocabulary))
    counts = SparseCounts(cells // size, cells % size, values.astype(np.float64), (len(rows), len(vocabulary)))
    cuts = np.unique(np.quantile(strength[flags == 1], np.arange(1, settings.toxic_grades) / settings.toxic_grades))
    grades = np.where(flags == 1, 1 + np.searchsorted(cuts, strength, side="left"), 0)
    grades = np.unique(grades, return_inverse=True)[1] if 0 in grades else grades
    weights, thresholds = fit_thresholds(counts, grades, settings)
    return SeverityModel(vocabulary, weights, thresholds)


def score_severity(
    documents: DataFrame, model: SeverityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: the id, ``severity`` (expected grade), ``grade`` (most likely one), ``p_toxic`` and ``toxic``.

    ``toxic`` means that a grade above 0 is more likely than grade 0. A null or empty text counts no words.
    """

    def score(part: Texts) -> list:
        texts, at = _known_words(part, model.words)
        eta = np.bincount(texts, model.weights[at], len(part))
        above = 1 / (1 + np.exp(np.clip(model.thresholds[None, :] - eta[:, None], -50, 50)))
        each = -np.diff(np.hstack((np.ones((len(part), 1)), above, np.zeros((len(part), 1)))), axis=1)
        return [above.sum(axis=1), each.argmax(axis=1).astype(np.int32), above[:, 0], above[:, 0] > 0.5]

    return map_texts(
        documents, id_column, text_column, score, "severity double, grade int, p_toxic double, toxic boolean"
    )
