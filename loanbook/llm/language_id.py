"""Language identification with a small bidirectional gated recurrent network over bytes.

The network reads a text in windows, once forwards and once backwards, and gives every byte a probability per language;
a document's probabilities are the mean over its bytes. It is trained here, by backpropagation through time in numpy,
on windows of a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.llm.arrow_map import column, map_texts
from loanbook.llm.words import Texts, translate

UNDETERMINED = "und"


@dataclass(frozen=True)
class TrainingSettings:
    #: Labelled documents used per language, picked by a hash of their id, and windows cut from each.
    documents: int = 500
    windows: int = 4
    #: Bytes in a window: how far the network can look.
    window_bytes: int = 96
    #: Units of each direction.
    units: int = 8
    steps: int = 500
    batch: int = 192
    learning_rate: float = 0.02
    seed: int = 7


@dataclass
class LanguageModel:
    """``inputs`` (byte to gates), ``hidden`` (state to gates) and ``bias`` for each direction, then the output layer."""

    languages: list[str]
    window_bytes: int
    weights: dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place. Beyond the range of floats it is 0 or 1."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _read(x: np.ndarray, w: dict[str, np.ndarray], side: str, keep: list | None = None) -> np.ndarray:
    """States of one direction after each byte: ``x`` is (time, windows), the result (time, units, windows)."""
    inputs, hidden, bias = w["inputs" + side].T.copy(), w["hidden" + side].T.copy(), w["bias" + side][:, None]
    units = hidden.shape[1]
    state = np.zeros((units, x.shape[1]), dtype=hidden.dtype)
    states = np.empty((len(x), *state.shape), dtype=hidden.dtype)
    for t in range(len(x)) if side == "_f" else range(len(x) - 1, -1, -1):
        given, own = np.take(inputs, x[t], axis=1), hidden @ state
        own += bias
        gates, candidate = given[: 2 * units], given[2 * units :]
        gates += own[: 2 * units]
        update, reset = np.split(_sigmoid(gates), 2)
        candidate += reset * own[2 * units :]
        candidate *= 2  # tanh(x) = 2 sigmoid(2 x) - 1
        _sigmoid(candidate)
        candidate *= 2
        candidate -= 1
        if keep is not None:
            keep.append((t, state, update, reset, candidate, own[2 * units :]))
        state = state - candidate
        state *= update
        state += candidate
        states[t] = state
    return states


def _probabilities(x: np.ndarray, w: dict[str, np.ndarray], keep: dict[str, list] | None = None):
    """Per position the probability of each language, (time, languages, windows), and the states of both directions."""
    with np.errstate(over="ignore"):
        forward = _read(x, w, "_f", None if keep is None else keep["_f"])
        backward = _read(x, w, "_b", None if keep is None else keep["_b"])
    scores = w["out_f"].T @ forward + w["out_b"].T @ backward + w["out_bias"][:, None]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores, forward, backward


def gradients(x: np.ndarray, labels: np.ndarray, w: dict[str, np.ndarray]) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy over all positions, and its gradient, by backpropagation through time."""
    keep: dict[str, list] = {"_f": [], "_b": []}
    p, forward, backward = _probabilities(x, w, keep)
    at = np.arange(x.shape[1])
    loss = -float(np.log(np.maximum(p[:, labels, at], 1e-12)).mean())
    p[:, labels, at] -= 1
    p /= x.size
    g = {name: np.zeros_like(value) for name, value in w.items()}
    g["out_bias"] = p.sum(axis=(0, 2))
    for side, states in (("_f", forward), ("_b", backward)):
        g["out" + side] = (states @ p.transpose(0, 2, 1)).sum(axis=0)
        above = w["out" + side] @ p
        later = np.zeros_like(states[0])
        for t, state, update, reset, candidate, own in reversed(keep[side]):
            d = above[t] + later
            d_candidate = d * (1 - update) * (1 - candidate**2)
            d_update = d * (state - candidate) * update * (1 - update)
            d_reset = d_candidate * own * reset * (1 - reset)
            to_own = np.vstack((d_update, d_reset, d_candidate * reset))
            np.add.at(g["inputs" + side], x[t], np.vstack((d_update, d_reset, d_candidate)).T)
            g["hidden" + side] += state @ to_own.T
            g["bias" + side] += to_own.sum(axis=1)
            later = d * update + w["hidden" + side] @ to_own
    return loss, g


def initial_weights(n_languages: int, units: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    w = {"out_bias": np.zeros(n_languages)}
    for side in ("_f", "_b"):
        w["inputs" + side] = rng.normal(0, 0.3, (256, 3 * units))
        w["hidden" + side] = rng.normal(0, 1 / np.sqrt(units), (units, 3 * units))
        w["bias" + side] = np.zeros(3 * units)
        w["out" + side] = rng.normal(0, 0.3, (units, n_languages))
    return {name: value.astype(np.float32) for name, value in w.items()}


def train(windows: np.ndarray, labels: np.ndarray, n_languages: int, settings: TrainingSettings) -> dict[str, np.ndarray]:
    """Weights fitted by Adam to ``windows`` (one row of bytes each) and their ``labels``; every language weighs the same."""
    rng = np.random.default_rng(settings.seed)
    w = initial_weights(n_languages, settings.units, rng)
    mean, square = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2))
    by_language = [np.flatnonzero(labels == k) for k in range(n_languages)]
    for step in range(1, settings.steps + 1):
        wanted = rng.integers(0, n_languages, settings.batch)
        picked = np.array([by_language[k][rng.integers(len(by_language[k]))] for k in wanted])
        _, g = gradients(windows[picked].T, labels[picked], w)
        norm = np.sqrt(sum(float((x**2).sum()) for x in g.values()))
        rate = settings.learning_rate * min(1.0, 2 * (1 - step / (settings.steps + 1)))
        for name in w:
            d = g[name] / max(1.0, norm)
            mean[name] = 0.9 * mean[name] + 0.1 * d
            square[name] = 0.999 * square[name] + 0.001 * d**2
            w[name] -= rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
    return w


def held_out(id_column: str = "doc_id") -> Column:
    """A third of all documents, fixed by their id, that no model learns from."""
    return F.coalesce(F.crc32(column(id_column).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_language_model(
    documents: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Trains on labelled documents that are not held out. Without any, every text is of undetermined language."""
    first = Window.partitionBy("language").orderBy(F.xxhash64("picked"), "picked")
    chosen = (
        documents.where(~held_out(id_column) & column(language_column).isNotNull() & (F.length(column(text_column)) > 0))
        .select(column(id_column).alias("picked"), column(language_column).alias("language"))
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= settings.documents)
        .drop("place")
    )
    texts = documents.select(column(id_column).alias("id"), column(text_column).alias("text"))
    sample = texts.join(chosen, F.col("id") == F.col("picked")).select(F.struct("language", "picked").alias("key"), "text")
    size = settings.window_bytes

    def cut(part: Texts) -> list:
        found = []
        for start, end in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist()):
            last = max(start, end - size)
            places = sorted({start + (last - start) * k // max(1, settings.windows - 1) for k in range(settings.windows)})
            found.append([part.data[a : min(a + size, end)].tobytes().ljust(size, b"\0") for a in places])
        return [pa.array(found, pa.list_(pa.binary()))]

    rows = map_texts(sample, "key", "text", cut, "windows array<binary>").select(
        "key.language", "key.picked", F.explode("windows").alias("window")
    )
    rows = sorted((r["language"], str(r["picked"]), bytes(r["window"])) for r in rows.toLocalIterator())
    languages = sorted({language for language, _, _ in rows})
    if not rows:
        return LanguageModel([], size, {})
    windows = np.frombuffer(b"".join(window for _, _, window in rows), dtype=np.uint8).reshape(-1, size)
    labels = np.searchsorted(languages, [language for language, _, _ in rows])
    return LanguageModel(languages, size, train(windows, labels, len(languages), settings))


_ASCII_LETTER = bytes(chr(b).isalpha() and b < 0x80 for b in range(256))
_LETTER = regex.compile(r"\p{L}")


def document_probabilities(part: Texts, model: LanguageModel) -> np.ndarray:
    """Mean probability of each language over the bytes of each text; zero for an empty text."""
    size = model.window_bytes
    lengths = np.diff(part.offsets)
    counts = -(-lengths // size)
    owner = np.repeat(np.arange(len(part)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = part.offsets[:-1][owner] + place * size
    filled = np.minimum(part.offsets[1:][owner] - starts, size)
    padded = np.concatenate((part.data, np.zeros(size, np.uint8)))
    total = np.zeros((len(part), len(model.languages)))
    inside = np.arange(size)[:, None]
    for k in range(0, len(starts), 1024):
        some = slice(k, k + 1024)
        real = inside < filled[some][None, :]
        x = np.where(real, padded[starts[some][None, :] + inside], 0)
        p, _, _ = _probabilities(x, model.weights)
        np.add.at(total, owner[some], np.einsum("tkb,tb->bk", p, real.astype(np.float32)))
    return total / np.maximum(lengths, 1)[:, None]


def predict_language(
    documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: the id, ``lang_pred`` and ``score``, the pooled probability of that language.

    A null text, or one without a letter, is ``und`` with score 0.
    """

    def predict(part: Texts) -> list:
        letters = np.concatenate(([0], np.cumsum(translate(part.data, _ASCII_LETTER), dtype=np.int64)))
        known = np.diff(letters[part.offsets]) > 0
        for k in np.flatnonzero(~known):
            text = part.data[part.offsets[k] : part.offsets[k + 1]].tobytes().decode()
            known[k] = bool(_LETTER.search(text))
        if not model.languages:
            known[:] = False
            return [pa.array([UNDETERMINED] * len(part)), np.zeros(len(part))]
        p = document_probabilities(part, model)
        best = p.argmax(axis=1)
        names = np.where(known, np.array(model.languages, dtype=object)[best], UNDETERMINED)
        return [pa.array(names, pa.string()), np.where(known, np.clip(p[np.arange(len(part)), best], 0, 1), 0.0)]

    return map_texts(documents, id_column, text_column, predict, "lang_pred string, score double")
