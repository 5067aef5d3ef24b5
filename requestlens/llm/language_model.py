"""Scoring texts with a log-bilinear neural language model.

The commonest words are units of their own; the others are gathered into units
by their last two bytes. The model predicts the next unit from the ones before:
the context's vectors, each scaled by its position, are summed, and the sum's
products with all units' vectors give normalised probabilities. A word inside a
unit then has its share of the unit's corpus counts, so every text gets a proper
probability. Training is by noise-contrastive estimation over all training
documents: tasks learn side by side and their weights are averaged.

Corpus counts cover every word of every training document. Tasks hold only the
commonest of them; the others are joined to the words that need them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from requestlens.llm.tables import fold, stored

END = b""  # no word is empty, so this stands for the end of a text
OWN_UNITS = 128
FORMS = 128
CONTEXT = 6
HELD_WORDS = 300_000
POSITIONS_AT_ONCE = 4096
SCORED_AT_ONCE = 1024  # the units' products of so many positions stay in the processor's cache
HELD_POSITIONS = 500_000
LEAST_POSITIONS = 6_000_000  # that a task learns from over all rounds


def words_of(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, and the end."""
    return [*(text or b"").lower().split(), END]


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` (binary) and ``n`` over all texts, the ends included. Tasks add up what they read before the shuffle."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def rows() -> Iterator[pa.RecordBatch]:
            if seen:
                table = pa.table([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], schema=schema)
                yield from table.to_batches(max_chunksize=50_000)
            seen.clear()

        for batch in batches:
            for text in batch.column(0):
                seen.update(words_of(text.as_py()))
                if len(seen) > HELD_WORDS:
                    yield from rows()
        yield from rows()

    texts = documents.select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def commonest(counts: DataFrame, rows: int) -> list[Row]:
    """The end and the commonest words, at most ``rows`` others, the commonest first.

    A histogram of the counts gives the least count to take, so that only the
    words taken reach the driver. Words of one class of near-equal counts are
    taken together or not at all.
    """
    step = F.floor(F.log2("n") * 16)
    classes = counts.where(F.col("word") != END).groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words"))
    taken, least = 0, float("inf")
    for row in sorted(classes.collect(), reverse=True):
        taken += row.words
        if taken > rows:
            break
        least = row.step
    found = counts.where((F.col("word") == END) | (step >= F.lit(least))).collect()
    return sorted(found, key=lambda r: (bytes(r.word) != END, -r.n, bytes(r.word)))


@dataclass
class LogBilinear:
    """``vectors`` of units in contexts, ``positions`` that scale them, ``targets`` and ``bias`` of predicted units."""

    vectors: np.ndarray
    positions: np.ndarray
    targets: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.vectors, self.positions, self.targets, self.bias]

    def log_probabilities(self, units: np.ndarray) -> np.ndarray:
        """Natural logs for all units after the first ``CONTEXT``, each given those before it."""
        tables = [(self.vectors * p).astype("f4") for p in self.positions]
        found = np.empty(len(units) - CONTEXT)
        for at in range(0, len(found), SCORED_AT_ONCE):
            size = min(SCORED_AT_ONCE, len(found) - at)
            context = sum(np.take(t, units[at + i : at + i + size], axis=0) for i, t in enumerate(tables))
            logits = context @ self.targets.T + self.bias
            logits -= logits.max(axis=1, keepdims=True)
            chosen = logits[np.arange(size), units[at + CONTEXT : at + CONTEXT + size]]
            found[at : at + size] = chosen - np.log(np.exp(logits, out=logits).sum(axis=1))
        return found


def untrained(shares: np.ndarray, width: int = 16) -> LogBilinear:
    """A model that gives every unit about its share, whatever the context."""
    draw = np.random.default_rng(11)
    return LogBilinear(
        draw.normal(0, 0.3, (len(shares), width)).astype("f4"),
        np.full((CONTEXT, width), 1 / CONTEXT, "f4"),
        draw.normal(0, 0.1, (len(shares), width)).astype("f4"),
        np.log(shares).astype("f4"),
    )


class Trainer:
    """Noise-contrastive estimation by Adam, from the weights of ``model`` on; noise comes from ``shares``."""

    def __init__(self, model: LogBilinear, shares: np.ndarray, rate: float):
        self.model = LogBilinear(*[w.copy() for w in model.weights()])
        self.means = [w.copy() for w in model.weights()]  # over the last hundred steps or so, steadier than the weights
        self.moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights()]
        self.shares, self.rate = shares, rate
        self.draw = np.random.default_rng(11)
        self.steps = self.seen = 0

    def learn(self, texts: list[np.ndarray], passes: int) -> None:
        """Go ``passes`` times over every position of the texts (rows of units), in random order."""
        pad = np.zeros(CONTEXT, np.int64)  # texts begin after ends
        units = np.concatenate([x for t in texts for x in (pad, t)])
        starts = np.flatnonzero(np.concatenate([x for t in texts for x in (pad > 0, t >= 0)]))
        self.seen += len(starts)
        for _ in range(passes):
            order = self.draw.permutation(starts)
            for at in range(0, len(order), POSITIONS_AT_ONCE):
                self.step(units, order[at : at + POSITIONS_AT_ONCE])

    def step(self, units: np.ndarray, at: np.ndarray, noise: int = 64) -> None:
        vectors, positions, targets, bias = self.model.weights()
        size = len(bias)
        before, real = [units[at - CONTEXT + i] for i in range(CONTEXT)], units[at]
        evenly = (np.arange(noise) + self.draw.random()) / noise  # far steadier than independent draws
        false = np.minimum(np.searchsorted(np.cumsum(self.shares), evenly), size - 1)
        above = bias - np.log(noise * self.shares).astype("f4")
        context = sum(np.take(vectors * p, b, axis=0) for p, b in zip(positions, before, strict=True))
        wanted = targets[real]
        real_error = -1 / (1 + np.exp(np.einsum("ij,ij->i", context, wanted) + above[real]))
        false_error = 1 / (1 + np.exp(-(context @ targets[false].T + above[false])))
        pull = real_error[:, None] * wanted + false_error @ targets[false]

        def gather(index: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.stack([np.bincount(index, v, size) for v in values.T.astype("f8", order="C")], axis=1)

        pulls = [gather(b, pull) for b in before]
        to_targets = gather(real, real_error[:, None] * context)
        np.add.at(to_targets, false, false_error.T @ context)
        slopes = [
            sum(p * g for p, g in zip(positions, pulls, strict=True)),
            np.stack([(vectors * g).sum(axis=0) for g in pulls]),
            to_targets,
            np.bincount(real, real_error, size) + np.bincount(false, false_error.sum(axis=0), size),
        ]
        self.steps += 1
        for weight, slope, (moment, speed) in zip(self.model.weights(), slopes, self.moments, strict=True):
            slope = (slope / len(at)).astype("f4")
            moment += 0.1 * (slope - moment)
            speed += 0.01 * (slope**2 - speed)
            weight -= self.rate * (moment / (1 - 0.9**self.steps)) / (np.sqrt(speed / (1 - 0.99**self.steps)) + 1e-7)
        for mean, weight in zip(self.means, self.model.weights(), strict=True):
            mean += max(0.01, 1 / self.steps) * (weight - mean)


class Lexicon(dict):
    """Numbers of words: those of the commonest come first, then one for each form of the others."""

    def __init__(self, common: list[bytes]):
        super().__init__((w, i) for i, w in enumerate(common))
        self.common = len(common)

    def __missing__(self, word: bytes) -> int:
        number = self.common + crc32(word[-2:]) % FORMS
        if len(self) < self.common + HELD_WORDS:
            self[word] = number
        return number

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def units(self) -> np.ndarray:
        """The unit of each number."""
        forms = [OWN_UNITS + crc32(w[-2:]) % FORMS for w in self]
        return np.array([*range(min(OWN_UNITS, self.common)), *forms[OWN_UNITS:], *range(OWN_UNITS, OWN_UNITS + FORMS)])


def train(training: DataFrame, names: list[bytes], unit_of: np.ndarray, shares: np.ndarray, tokens: int, rounds: int = 4) -> LogBilinear:
    """Learn from every text of ``training``, which holds ``tokens`` words and ends.

    Each round takes its part of the texts. Tasks learn from their own texts,
    all from the same weights, and the next round starts from the mean of what
    they found, weighted by the positions seen. Short corpora are gone over
    more than once.
    """
    model = untrained(shares)
    passes = int(np.clip(-(-LEAST_POSITIONS // max(1, tokens)), 1, 200))
    tasks = max(1, tokens // LEAST_POSITIONS)
    schema = pa.schema([("cell", pa.int32()), ("weight", pa.float64()), ("seen", pa.int64())])
    for turn in range(rounds):

        def learnt(batches: Iterator[pa.RecordBatch], model: LogBilinear = model, rate: float = 0.01 / 2**turn) -> Iterator[pa.RecordBatch]:
            known, trainer = Lexicon(names), Trainer(model, shares, rate)
            held, size = [], 0
            for batch in batches:
                for text in batch.column(0):
                    held.append(unit_of[known.numbers(words_of(text.as_py()))])
                    size += len(held[-1])
                    if size >= HELD_POSITIONS:
                        trainer.learn(held, passes)
                        held, size = [], 0
            if held:
                trainer.learn(held, passes)
            if trainer.seen:
                cells = np.concatenate([w.ravel() for w in trainer.means]).astype("f8")
                columns = [np.arange(len(cells), dtype="i4"), cells, np.full(len(cells), trainer.seen)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=schema)

        part = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn)
        found = part.select(F.col("text").cast("binary").alias("text")).coalesce(tasks).mapInArrow(learnt, "cell int, weight double, seen long")
        means = found.groupBy("cell").agg((F.sum(F.col("weight") * F.col("seen")) / F.sum("seen")).alias("weight"))
        cells = np.array([r.weight for r in sorted(means.collect())], "f4")
        if len(cells):
            ends = np.cumsum([w.size for w in model.weights()])[:-1]
            model = LogBilinear(*[c.reshape(w.shape) for c, w in zip(np.split(cells, ends), model.weights(), strict=True)])
    return model


def score_documents(documents: DataFrame, learn: Column, common_words: int = 100_000) -> DataFrame:
    """Score every document with a model learnt from those for which ``learn`` holds.

    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``, ``base_score`` (log10 probability by
    smoothed counts alone) and ``score`` (by the model). Counts and model cover every training document. A null or
    empty text is its end alone.
    """
    training = documents.where(learn)
    counts = stored(count_words(training), "word_counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = commonest(counts, common_words)
    names, numbers = [bytes(r.word) for r in common] or [END], np.array([r.n for r in common] or [0], float)
    own = names[:OWN_UNITS]
    form = F.crc32(F.substring("word", -2, 2)) % FORMS
    others = counts.where(~F.col("word").isin([bytearray(w) for w in own])).groupBy(form.alias("form")).agg(F.sum(F.col("n") + 1).alias("n"))
    in_form = np.ones(FORMS)
    for row in others.collect():
        in_form[row.form] += row.n
    lexicon = Lexicon(names)
    unit_of = lexicon.units()
    masses = np.concatenate([np.pad(numbers[:OWN_UNITS] + 1, (0, OWN_UNITS - len(own)), constant_values=1e-3), in_form])
    model = train(training, names, unit_of, masses / masses.sum(), tokens)
    pad = np.zeros(CONTEXT, np.int64)  # texts begin after ends

    count_logs = np.concatenate([np.log10(numbers + 1), np.zeros(FORMS)])
    in_unit = np.where(unit_of < OWN_UNITS, 0, count_logs - np.log10(in_form)[unit_of - OWN_UNITS])
    schema = pa.schema(
        [("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_common", pa.int64())]
        + [("base", pa.float64()), ("model", pa.float64()), ("rare", pa.list_(pa.binary()))]
    )

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = Lexicon(names), TaskContext.get().partitionId() << 33
        for batch in batches:
            found, units = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = words_of(text.as_py())
                number = known.numbers(words)
                rare = np.flatnonzero(number >= known.common)
                units += [pad, unit_of[number]]
                found.append(
                    [row, doc_id, len(words), len(words) - len(rare), count_logs[number].sum(), in_unit[number].sum(), [words[i] for i in rare]]
                )
                row += 1
            if not found:
                continue
            logs = model.log_probabilities(np.concatenate(units)) / np.log(10)
            ends = np.cumsum([f[2] + CONTEXT for f in found]) - CONTEXT
            running = np.append(0, np.cumsum(logs))
            for f, end in zip(found, ends, strict=True):
                f[5] += running[end] - running[end - f[2]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, s.type) for c, s in zip(zip(*found, strict=True), schema, strict=True)], schema=schema
            )

    texts_of_all = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    parts = stored(
        texts_of_all.mapInArrow(
            scored, "row long, doc_id long, n_tokens long, n_common long, base double, model double, rare array<binary>"
        ),
        "language_scores",
    )
    rare = parts.select("row", F.explode("rare").alias("word")).join(counts, "word")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("logs"), F.count(F.lit(1)).alias("n_rare"))
    logs = F.coalesce("logs", F.lit(0.0))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.when(F.lit(tokens > 0), F.col("n_common")).otherwise(0) + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("model") + logs).alias("score"),
    )


def score_held_out_fold(documents: DataFrame, folds: int = 7, held_out: int = 2) -> DataFrame:
    """Score every document, learning only from those outside the held-out fold."""
    scores = score_documents(documents, fold("doc_id", folds) != held_out)
    return scores.withColumn("held_out", fold("doc_id", folds) == held_out)
