"""Embeddings turned into uncorrelated components of unit variance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.llm.eigenpairs import largest_eigenpairs

STEPS, OFFSET = 64, 1_000_000
LEAST_SHARE = 1e-12  # of all variance: a component with less is rounding


def _steps(vectors: pa.Array, size: int) -> np.ndarray:
    """The entries of a batch of vectors as whole steps, one row each; shorter vectors end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    entries = np.zeros((len(vectors), size))
    entries[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(STEPS * entries).astype(np.int64) + OFFSET


def _sums(vectors: DataFrame, size: int) -> tuple[int, np.ndarray]:
    """Number of vectors and the exact sum of each dimension."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.append(_steps(batch.column("vector"), size).sum(axis=0), batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(range(size + 1), pa.int32()), pa.array(sums)], ["at", "total"])

    rows = vectors.mapInArrow(add, "at int, total long").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
    totals = np.array([r.total for r in rows], np.int64)
    return int(totals[-1]), totals[:-1]


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors times ``turn``; each task adds up its own products first."""
    size = turn.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = (n * _steps(batch.column("vector"), len(sums)) - sums) / n @ turn
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int32()), pa.array(total.ravel())], ["at", "total"])

    rows = vectors.mapInArrow(add, "at int, total double").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
    return np.array([r.total for r in rows]).reshape(size, size) / n


def whiten_embeddings(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """Every vector's coordinates on the components with the most variance, each scaled to unit variance.

    Entries count in steps of 1/64, so that sums are exact. Vectors that are null or
    hold null or non-finite entries are left out; shorter ones end in zeros;
    repeated ones count each. Components without variance are not returned, so
    equal vectors, or none, give no rows. ``deviation`` is null where it
    passes 64 bits. Only sums over dimensions reach the driver, never vectors.
    """
    vector = F.col("embedding")
    unusable = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    vectors = embeddings.where(vector.isNotNull() & ~unusable).select("vec_id", vector.cast("array<double>").alias("vector"))
    size = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    schema = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double".format(
        embeddings.schema["vec_id"].dataType.simpleString()
    )
    if not size:
        return embeddings.sparkSession.createDataFrame([], schema)
    n, sums = _sums(vectors, size)
    covariance = _covariance(vectors, n, sums, np.eye(size))
    values, axes = largest_eigenpairs((covariance + covariance.T) / 2, components)
    kept = values > LEAST_SHARE * np.trace(covariance)
    values, turn = values[kept], axes[:, kept] / np.sqrt(values[kept])
    if not len(values):
        return embeddings.sparkSession.createDataFrame([], schema)
    explained = values / np.trace(covariance)
    error = float(np.abs(_covariance(vectors, n, sums, turn) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            apart = n * _steps(batch.column("vector"), size) - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63
            deviation = pa.array(np.repeat((apart * apart).sum(axis=1), k), mask=np.repeat(~fits, k))
            rows = batch.num_rows
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)), pa.array(np.full(rows * k, n)), deviation,
                pa.array((apart / n @ turn).ravel()), pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error)),
            ], ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)
