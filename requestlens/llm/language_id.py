"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in windows, forwards and backwards, and
gives every byte a probability for each language; a document's probabilities are
the means over all its bytes. It is trained here, by backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from requestlens.llm.tables import fold

WINDOW = 96
WINDOWS_AT_ONCE = 2048
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class ByteGRU:
    """``inputs`` (2, 3h, 256), ``recur`` (2, 3h, h), ``out`` (languages, 2h) and ``bias``; gates in order update, reset, new."""

    languages: list[str]
    inputs: np.ndarray
    recur: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def initial(cls, languages: list[str], hidden: int, seed: int) -> ByteGRU:
        draw = np.random.default_rng(seed)
        shapes = ((2, 3 * hidden, 256), 0.3), ((2, 3 * hidden, hidden), hidden**-0.5), ((len(languages), 2 * hidden), 0.1)
        weights = [draw.normal(0, scale, shape).astype("f4") for shape, scale in shapes]
        return cls(languages, *weights, np.zeros((len(languages), 1), "f4"))

    def states(self, way: int, steps: np.ndarray, found: np.ndarray, trace: list | None = None) -> None:
        """Fill ``found`` (time, h, rows) with the hidden states of bytes (time, rows); way 1 reads them from the end."""
        table, recur = self.inputs[way], self.recur[way]
        size = recur.shape[1]
        state = np.zeros((size, steps.shape[1]), recur.dtype)
        for t in range(len(steps))[:: -1 if way else 1]:
            given, own = np.take(table, steps[t], axis=1), recur @ state
            gates = _sigmoid(given[: 2 * size] + own[: 2 * size])
            update, reset = gates[:size], gates[size:]
            new = np.tanh(given[2 * size :] + reset * own[2 * size :])
            if trace is not None:
                trace.append((t, state, update, reset, new, own[2 * size :]))
            state = new + update * (state - new)
            found[t] = state

    def probabilities(self, steps: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """For every byte: its probabilities (time, languages, rows), and both ways' states."""
        size = self.recur.shape[2]
        both = np.empty((len(steps), 2 * size, steps.shape[1]), self.recur.dtype)
        for way in (0, 1):
            self.states(way, steps, both[:, way * size : (way + 1) * size], traces and traces[way])
        shares = np.exp(self.out @ both + self.bias)
        shares /= shares.sum(axis=1, keepdims=True)
        return shares, both

    def gradients(self, steps: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Slopes of the mean loss over all bytes that are not padding."""
        traces: tuple[list, list] = ([], [])
        error, both = self.probabilities(steps, traces)
        error[:, labels, np.arange(len(labels))] -= 1
        error *= (steps > 0)[:, None] / max(1, (steps > 0).sum())
        d_out = np.tensordot(error, both, ([0, 2], [0, 2]))
        d_states = self.out.T @ error
        size = self.recur.shape[2]
        d_inputs, d_recur = np.zeros_like(self.inputs), np.zeros_like(self.recur)
        for way in (0, 1):
            carried = np.zeros((size, steps.shape[1]), self.recur.dtype)
            order, slopes = [], []
            for t, state, update, reset, new, own in reversed(traces[way]):
                carried = carried + d_states[t, way * size : (way + 1) * size]
                d_new = carried * (1 - update) * (1 - new**2)
                d_update = carried * (state - new) * update * (1 - update)
                d_reset = d_new * own * reset * (1 - reset)
                d_own = np.concatenate([d_update, d_reset, d_new * reset])
                order.append(t)
                slopes.append(np.concatenate([d_update, d_reset, d_new]))
                d_recur[way] += d_own @ state.T
                carried = carried * update + self.recur[way].T @ d_own
            seen, by_gate = steps[order].ravel(), np.concatenate(slopes, axis=1)
            for gate in range(3 * size):
                d_inputs[way, gate] = np.bincount(seen, by_gate[gate], 256)
        return [d_inputs, d_recur, d_out, error.sum(axis=(0, 2))[:, None]]

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """Each text's mean probabilities over all its bytes."""
        padded = [t.lower() + b"\0" * (-len(t) % WINDOW) for t in texts]
        counts = np.array([len(p) // WINDOW for p in padded])
        windows = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW)
        sums = np.zeros((len(windows) + 1, len(self.languages)))
        for at in range(0, len(windows), WINDOWS_AT_ONCE):
            steps = np.ascontiguousarray(windows[at : at + WINDOWS_AT_ONCE].T)
            shares = self.probabilities(steps)[0]
            sums[at : at + steps.shape[1]] = (shares * (steps > 0)[:, None]).sum(axis=0).T
        running = np.vstack([np.zeros(len(self.languages)), np.cumsum(sums[:-1], axis=0)])
        ends = np.cumsum(counts)
        totals = running[ends] - running[ends - counts]
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def fit(texts: list[str], labels: list[str], hidden: int = 8, steps: int = 300, rows: int = 96, seed: int = 7) -> ByteGRU:
    """Learn from random windows of labelled texts."""
    languages = sorted(set(labels)) or [UNDETERMINED]
    model = ByteGRU.initial(languages, hidden, seed)
    data = [(t.encode("utf-8").lower(), languages.index(y)) for t, y in zip(texts, labels, strict=True) if t]
    if len(languages) < 2 or not data:
        return model
    draw = np.random.default_rng(seed)
    weights = [model.inputs, model.recur, model.out, model.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        batch, known = np.zeros((rows, WINDOW), np.uint8), np.empty(rows, np.int64)
        for row, pick in enumerate(draw.integers(len(data), size=rows)):
            text, known[row] = data[pick]
            start = draw.integers(max(1, len(text) - WINDOW + 1))
            part = text[start : start + WINDOW]
            batch[row, : len(part)] = np.frombuffer(part, np.uint8)
        rate = 0.02 * (1 - step / (steps + 1))
        for weight, slope, (moment, speed) in zip(weights, model.gradients(batch.T, known), moments, strict=True):
            moment += 0.1 * (slope - moment)
            speed += 0.01 * (slope**2 - speed)
            weight -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    return model


def train(documents: DataFrame, rows_per_language: int = 500) -> ByteGRU:
    """Learn from about ``rows_per_language`` documents of each non-null ``lang``, picked by hash of their id."""
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = {r.lang: min(1.0, rows_per_language / r["count"]) for r in known.groupBy("lang").count().collect()}
    if not shares:
        return fit([], [])
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])[F.col("lang")]
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    sample = picked.select("text", "lang").toPandas()
    return fit(sample.text.tolist(), sample.lang.tolist())


def language(text: Column | str, model: ByteGRU) -> Column:
    """``lang_pred`` and ``score``, its probability, of a text column; ``und`` and 0 for a text without a letter."""

    @pandas_udf("lang_pred string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], bool)
        shares = model.pooled([t.encode("utf-8") if ok else b"" for t, ok in zip(texts, lettered, strict=True)])
        best = shares.argmax(axis=1)
        names = np.where(lettered, np.array(model.languages, dtype=object)[best], UNDETERMINED)
        return pd.DataFrame({"lang_pred": names, "score": np.where(lettered, shares.max(axis=1), 0.0)})

    return identified(text)


def identify_languages(documents: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """Predict every document's language, learning only from those outside the held-out fold."""
    outside = fold("doc_id", folds) == held_out
    model = train(documents.where(~outside))
    found = documents.select("doc_id", outside.alias("held_out"), language("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def keep_known_languages(documents: DataFrame, least_score: float = 0.4) -> DataFrame:
    """The documents whose language is told with at least ``least_score``, with all their columns.

    It learns from every document with a language; texts without a letter go.
    """
    return documents.where(language("text", train(documents))["score"] >= least_score)
