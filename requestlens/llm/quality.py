"""Text quality by a generalised additive model with pairwise interactions.

Every feature of a text has a lookup table of its own, and so has each of a few
pairs of features. Boosting goes round the features again and again and adds a
shallow tree over one feature's bins to its table; then it goes round the pairs.
A score is the sum of the entries that a text's bins point at.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from requestlens.llm.tables import fold, labelled_sample

FEATURES = (
    "log_length",
    "word_length",
    "upper_share",
    "symbol_share",
    "digit_share",
    "stop_share",
    "distinct_words",
    "repeated_words",
    "distinct_lines",
)
_UPPER, _SYMBOL, _DIGIT, _STOP = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|<>{}[]\\^~_=+@!", b"0123456789", b".,;:?"


def text_features(text: bytes) -> tuple[float, ...]:
    """The features of one text, in the order of ``FEATURES``."""
    size = len(text)
    if not size:
        return (0.0,) * len(FEATURES)
    words, lines = text.split(), text.split(b"\n")
    shares = [(size - len(text.translate(None, chars))) / size for chars in (_UPPER, _SYMBOL, _DIGIT, _STOP)]
    count = max(1, len(words))
    return (
        float(np.log(size)),
        size / count,
        *shares,
        len(set(words)) / count**0.9,
        sum(map(eq, words, words[1:])) / count,
        len(set(lines)) / len(lines),
    )


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature, and a table over two features' bins per pair."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    bias: float
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, f, side="right") for e, f in zip(self.edges, features.T, strict=True)])

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.bias)
        for table, own in zip(self.tables, bins.T, strict=True):
            total += table[own]
        for (i, j), table in self.pairs.items():
            total += table[bins[:, i], bins[:, j]]
        return total

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(self.bins(features)), -30, 30)))


def _leaf(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return -slope / (weight + 1.0)


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain of the best cut of a row of bins, and the first bin after it."""
    if len(slope) < 2:
        return 0.0, 0
    s, w = np.cumsum(slope), np.cumsum(weight)
    gain = s[:-1] ** 2 / (w[:-1] + 1) + (s[-1] - s[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - s[-1] ** 2 / (w[-1] + 1)
    at = int(np.argmax(gain))
    return float(gain[at]), at + 1


def _tree(slope: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A tree of a few leaves over one feature's bins, as a value per bin."""
    spans = [(0, len(slope))]
    for _ in range(leaves - 1):
        cuts = [(*_best_cut(slope[a:b], weight[a:b]), a, b) for a, b in spans]
        gain, at, a, b = max(cuts)
        if gain <= 0:
            break
        spans.remove((a, b))
        spans += [(a, a + at), (a + at, b)]
    values = np.zeros(len(slope))
    for a, b in spans:
        values[a:b] = _leaf(slope[a:b].sum(), weight[a:b].sum())
    return values


def _quarters(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best pair of cuts over a grid of bins, one per feature: its gain, and a value per cell."""
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)

    def parts(t: np.ndarray) -> np.ndarray:
        low, left, top = t[:-1, :-1], t[:-1, -1:], t[-1:, :-1]
        return np.stack([low, left - low, top - low, t[-1, -1] - left - top + low])

    ps, pw = parts(s), parts(w)
    gain = (ps**2 / (pw + 1)).sum(axis=0)
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    corner = _leaf(ps[:, i, j], pw[:, i, j])
    values = np.empty(slope.shape)
    values[: i + 1, : j + 1], values[: i + 1, j + 1 :], values[i + 1 :, : j + 1], values[i + 1 :, j + 1 :] = corner
    return float(gain[i, j] - s[-1, -1] ** 2 / (w[-1, -1] + 1)), values


def fit(features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 5, rate: float = 0.1) -> AdditiveModel:
    """Learn from one row of features per text; without both classes, every text gets the share of label 1."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(f, quantiles)) if len(f) else np.zeros(0) for f in features.T]
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges], float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    own = model.bins(features)
    margin = model.margin(own)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        return p - labels, p * (1 - p)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            slope, weight = slopes()
            step = rate * _tree(np.bincount(own[:, i], slope, len(table)), np.bincount(own[:, i], weight, len(table)))
            table += step
            margin += step[own[:, i]]

    def grid(i: int, j: int) -> tuple[float, np.ndarray]:
        slope, weight = slopes()
        shape = (len(model.tables[i]), len(model.tables[j]))
        cell = own[:, i] * shape[1] + own[:, j]
        size = shape[0] * shape[1]
        return _quarters(np.bincount(cell, slope, size).reshape(shape), np.bincount(cell, weight, size).reshape(shape))

    able = [i for i, t in enumerate(model.tables) if len(t) > 1]
    strongest = sorted(combinations(able, 2), key=lambda p: -grid(*p)[0])[:pairs]
    model.pairs = {(i, j): np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in strongest}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * grid(i, j)[1]
            table += step
            margin += step[own[:, i], own[:, j]]
    return model


def feature_columns(text: Column | str) -> Column:
    """The features of a text column as an array of doubles; a null text counts as empty."""

    @pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t or b"") for t in texts], dtype=object)

    return measured((F.col(text) if isinstance(text, str) else text).cast("binary"))


def quality(text: Column | str, model: AdditiveModel) -> Column:
    """The model's score of a text column, 0 to 1."""

    @pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        features = np.array([text_features(t or b"") for t in texts], float).reshape(-1, len(FEATURES))
        return pd.Series(model.score(features), dtype="float64")

    return scored((F.col(text) if isinstance(text, str) else text).cast("binary"))


def train(documents: DataFrame, labels: DataFrame, rows: int = 20_000) -> AdditiveModel:
    """Learn from the features of at most ``rows`` labelled documents."""
    sample = labelled_sample(documents, labels, "quality", rows).select(feature_columns("text").alias("f"), "label").toPandas()
    features = np.array(sample.f.tolist(), float).reshape(-1, len(FEATURES))
    return fit(features, sample.label.to_numpy("int64"))


def score_quality(documents: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.3) -> DataFrame:
    """Score every document, learning only from those outside fold 0.

    Null and empty texts have features of zero; repeated rows are scored each.
    """
    model = train(documents, labels.where(fold("doc_id", folds) != 0))
    scored = documents.select("doc_id", (fold("doc_id", folds) == 0).alias("held_out"), quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns, learning from all labels."""
    return documents.where(quality("text", train(documents, labels)) >= threshold)
