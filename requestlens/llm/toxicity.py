"""Toxicity by a linear classifier over character n-grams.

Each n-gram's presence is scaled by its naive Bayes log-count ratio, the log of
how much commoner it is among toxic texts than among others, and a logistic
regression weighs the scaled features. N-grams that the two classes do not tell
apart beyond chance get no weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from requestlens.llm.tables import fold, labelled_sample

ORDERS = (4, 5)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 20


def gram_codes(text: str) -> np.ndarray:
    """The distinct n-grams of a text, as 64-bit codes."""
    points = np.frombuffer(text.lower().encode("utf-32-le"), "<u4").astype(np.uint64)
    codes = points[: 1 - ORDERS[0] or None]
    for i in range(1, ORDERS[0]):
        codes = codes * FACTOR + points[i : i + len(codes)]
    return np.unique(np.concatenate([codes, codes[:-1] * FACTOR + points[ORDERS[0] :]])) if len(points) > ORDERS[0] else codes


@dataclass
class NgramModel:
    """N-gram codes in ascending order, their weights, and the score of a text without any."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.codes >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, text: str) -> np.ndarray:
        """Which of the codes the text holds, by their place."""
        points = np.frombuffer(text.lower().encode("utf-32-le"), "<u4").astype(np.uint64)
        found = []
        codes = points
        for i in range(1, ORDERS[-1]):
            codes = codes[:-1] * FACTOR + points[i:] if len(codes) else codes
            if i + 1 in ORDERS:
                found.append(codes[self.filter[codes >> np.uint64(64 - FILTER_BITS)]])
        close = np.unique(np.concatenate(found))
        at = np.searchsorted(self.codes, close)
        at[at == len(self.codes)] = 0
        return at[self.codes[at] == close] if len(self.codes) else at[:0]

    def score(self, text: str) -> float:
        margin = self.bias + self.weights[self.hits(text)].sum()
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit(texts: list[str], labels: np.ndarray, least_z: float = 4.0, steps: int = 300, penalty: float = 1e-3) -> NgramModel:
    """Learn from labelled texts; without both classes among them, every text gets the share of toxic ones."""
    toxic = int(labels.sum())
    clean = len(labels) - toxic
    share = (toxic + 1) / (len(labels) + 2)
    empty = NgramModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    if not toxic or not clean:
        return empty
    per_class = []
    for label in (1, 0):
        grams = [gram_codes(t) for t, y in zip(texts, labels, strict=True) if y == label]
        per_class.append(np.unique(np.concatenate(grams), return_counts=True))
    codes = np.union1d(per_class[0][0], per_class[1][0])
    in_class = np.zeros((2, len(codes)))
    for row, (own, counts) in zip(in_class, per_class, strict=True):
        row[np.searchsorted(codes, own)] = counts
    p, q = (in_class[0] + 1) / (toxic + 2), (in_class[1] + 1) / (clean + 2)
    pooled = in_class.sum(axis=0) / len(labels)
    spread = np.sqrt(np.maximum(pooled * (1 - pooled), 1e-9) * (1 / toxic + 1 / clean))
    telling = np.abs(in_class[0] / toxic - in_class[1] / clean) / spread >= least_z
    ratio = np.log(p / q)[telling]
    model = NgramModel(codes[telling], ratio, 0.0)
    hits = [model.hits(t) for t in texts]
    column = np.concatenate(hits)
    row = np.repeat(np.arange(len(texts)), [len(h) for h in hits])

    weights, bias = np.zeros(len(ratio)), empty.bias
    moment, speed = np.zeros(len(ratio) + 1), np.zeros(len(ratio) + 1)
    for step in range(1, steps + 1):  # Adam on the logistic loss
        margin = bias + np.bincount(row, (weights * ratio)[column], len(texts))
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.append(np.bincount(column, error[row], len(ratio)) * ratio / len(texts) + penalty * weights, error.mean())
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope**2
        move = 0.05 * moment / (1 - 0.9**step) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - move[:-1], bias - move[-1]
    return NgramModel(model.codes, weights * ratio, float(bias))


def toxicity(text: Column | str, model: NgramModel) -> Column:
    """The model's score of a text column, 0 to 1; a null text counts as empty."""

    @pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t or "") for t in texts], dtype="float64")

    return scored(text)


def train(documents: DataFrame, labels: DataFrame, rows_per_class: int = 2000) -> NgramModel:
    """Learn from at most ``rows_per_class`` toxic and as many other documents.

    The bias is then moved from the classes' odds in the sample to those among
    all labelled documents, so scores don't depend on how many were sampled.
    An id labelled more than once counts as toxic if any label says so.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    found = documents.select("doc_id").join(known, "doc_id").groupBy("toxic").count().collect()
    in_all = {r.toxic: r["count"] for r in found}
    samples = [labelled_sample(documents, known.where(F.col("toxic") == y), "toxic", rows_per_class).toPandas() for y in (1, 0)]
    sample = pd.concat(samples, ignore_index=True)
    model = fit(sample.text.tolist(), sample.label.to_numpy("int64"))
    toxic, clean = map(len, samples)
    if toxic and clean:
        model.bias += float(np.log(in_all[1] / in_all[0]) - np.log(toxic / clean))
    return model


def score_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 5, threshold: float = 0.5) -> DataFrame:
    """Score every document, learning only from those outside fold 0.

    Null and empty texts are scored by the bias alone; repeated rows are scored each.
    """
    model = train(documents, labels.where(fold("doc_id", folds) != 0))
    scored = documents.select(
        "doc_id", (fold("doc_id", folds) == 0).alias("held_out"), toxicity("text", model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
