"""Small pieces that several operators of this package share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.session import output_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    This cuts the lineage: later passes, and tasks repeated after an executor
    is lost, read the table instead of computing it again.
    """
    path = output_path(df.sparkSession, "llm", name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column | str, folds: int) -> Column:
    """The fold 0 to ``folds`` - 1 of a row: CRC-32 of the key's text, modulo ``folds`` (null: as empty text)."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, column: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` documents that ``labels`` marks 0 or 1 in ``column``.

    The ids with the lowest hashes are picked from the labels alone, so only their
    texts are joined. A threshold on the hash first leaves little more than ``rows``
    of them to sort, however many labels there are. An id labelled more than once
    counts as 1 if any label says so.
    """
    known = labels.where(F.col(column).isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))
    share = (1.1 * rows + 1000) / max(known.count(), 1)
    if share < 1:
        known = known.where(F.xxhash64("doc_id") < int((2 * share - 1) * 2**63))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "doc_id").select("text", "label").limit(rows)


def local_groups(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The lowest place that each of ``size`` places reaches over the pairs."""
    lowest = np.arange(size)
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, i, lowest[j])
        np.minimum.at(lowest, j, lowest[i])
        lowest = lowest[lowest]
        if np.array_equal(before, lowest):
            return lowest
