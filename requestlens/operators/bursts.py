"""Runs of requests that follow each other within hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlens.session import ensure_checkpoint_dir


def complaint_bursts(cleaned: DataFrame, gap_seconds: int = 6 * 3600) -> DataFrame:
    """Bursts of one complaint type in one ZIP code: each request less than the gap after the one before.

    Time is cut into spans as long as the gap. Requests of one span always
    belong together, so only the first and last time of each span are put in
    order; a place with a large share of all requests still has few spans.
    Runs with a single distinct request are no bursts.
    """
    ensure_checkpoint_dir(cleaned.sparkSession)
    place, created = ["complaint_type", "incident_zip"], F.col("creation_timestamp")
    found = cleaned.groupBy(*place, F.floor(created / gap_seconds).alias("span"), "unique_key").agg(
        F.min(created).alias("first"), F.max(created).alias("last")
    ).checkpoint()  # read twice: to find the bursts, and to count their requests
    spans = found.groupBy(*place, "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy(*place).orderBy("span")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= gap_seconds, F.lit(True))
    numbered = spans.withColumn("starts", starts.cast("int")).withColumn("burst", F.sum("starts").over(in_order))
    burst = Window.partitionBy(*place, "burst")
    bounds = numbered.select(
        *place, "span", F.min("first").over(burst).alias("first_creation_timestamp"), F.max("last").over(burst).alias("last_creation_timestamp")
    )
    runs = found.select(*place, "span", "unique_key").join(bounds, [*place, "span"])
    counted = runs.groupBy(*place, "first_creation_timestamp", "last_creation_timestamp").agg(F.count_distinct("unique_key").alias("requests"))
    return counted.where("requests > 1")
