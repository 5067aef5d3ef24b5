"""Numbering rows in a global order without gathering them into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlens.session import ensure_checkpoint_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which must be a total order).

    The rows are range-partitioned and sorted by Spark, tagged with their
    partition and in-partition index, and the sorted result is checkpointed
    so the tags are fixed. Only one count per partition reaches a single
    task: the running start of each partition, broadcast back.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("__rid", F.monotonically_increasing_id())
    ordered = ordered.checkpoint(eager=True)
    part = F.shiftright(F.col("__rid"), _INDEX_BITS)
    sizes = ordered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    offset = F.col("__rid") - F.shiftleft(F.col("__part"), _INDEX_BITS)
    return (
        ordered.join(F.broadcast(starts), part == F.col("__part"))
        .withColumn(name, (F.col("__start") + offset + 1).cast("int"))
        .drop("__rid", "__part", "__start")
    )
