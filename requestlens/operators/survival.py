"""How long requests stay open, counting those that are still open."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestlens.config import DATE_FORMATS
from requestlens.functions.dates import SECONDS_PER_HOUR, epoch_seconds
from requestlens.operators import cleaning
from requestlens.operators.versions import newest_snapshots, newest_values
from requestlens.sources.lookups import Taxonomy, ZipRanges

CURVE_HOURS = (1, 6, 24, 72, 168, 336, 720, 2160)


def request_durations(raw: DataFrame, taxonomy: Taxonomy, formats=DATE_FORMATS) -> DataFrame:
    """``complaint_type``, ``seconds`` and ``closed`` of each listed request's newest snapshot.

    The export ends with its latest creation. A request without a closing date,
    or closed after that end, is open and its time runs to the end. Requests
    with an unreadable date, or closed no later than created, are left out.
    """
    created, closing = epoch_seconds("created_date", formats), epoch_seconds("closed_date", formats)
    end = F.lit(raw.agg(F.max(created)).first()[0]).cast("bigint")
    newest = newest_values(raw, ("created_date", "closed_date", "complaint_type"), formats)
    timed = newest.where(taxonomy.is_listed(F.col("complaint_type"))).select(
        "complaint_type", created.alias("created"), closing.alias("closing"),
        (F.coalesce("closed_date", F.lit("")) == "").alias("unclosed"),
    )
    timed = timed.where("created is not null and (unclosed or closing > created)")
    is_open = F.col("unclosed") | (F.col("closing") > end)
    until = F.when(is_open, end).otherwise(F.col("closing"))
    return timed.select("complaint_type", (until - F.col("created")).alias("seconds"), (~is_open).alias("closed"))


def closing_time_curve(durations: DataFrame, hours: Sequence[int] = CURVE_HOURS) -> DataFrame:
    """Per complaint type, the share of requests still open after each number of hours.

    This is the Kaplan-Meier estimate: at every closing time, the share falls by
    the closings over the requests that lasted that long. Requests are first
    counted per second, then each hour is worked out on its own from the number
    that outlast it, so no task holds a whole complaint type.
    """
    beyond = max(hours) * SECONDS_PER_HOUR + 1
    group = ["complaint_type", "hour"]
    seconds = F.least(F.col("seconds"), F.lit(beyond))
    counts = durations.select(
        "complaint_type", F.ceil(seconds / SECONDS_PER_HOUR).alias("hour"), seconds.alias("seconds"), F.col("closed").cast("bigint").alias("closed")
    ).groupBy(*group, "seconds").agg(F.count(F.lit(1)).alias("ended"), F.sum("closed").alias("closed"))

    later = Window.partitionBy("complaint_type").orderBy("hour").rowsBetween(1, Window.unboundedFollowing)
    outlasting = counts.groupBy(*group).agg(F.sum("ended").alias("n")).select(
        *group, F.coalesce(F.sum("n").over(later), F.lit(0)).alias("outlast")
    )
    from_here = Window.partitionBy(*group).orderBy("seconds").rowsBetween(0, Window.unboundedFollowing)
    at_risk = F.col("outlast") + F.sum("ended").over(from_here)
    steps = counts.join(outlasting, group).select(*group, "ended", "closed", (1 - F.col("closed") / at_risk).alias("stay"))
    hourly = steps.groupBy(*group).agg(F.sum("ended").alias("ended"), F.sum("closed").alias("closed"), F.product("stay").alias("stay"))

    within = F.col("hour") <= F.col("hours")
    return hourly.withColumn("hours", F.explode(F.array(*[F.lit(int(h)) for h in hours]))).groupBy("complaint_type", "hours").agg(
        F.sum("ended").alias("requests"),
        F.sum(F.when(within, F.col("closed")).otherwise(0)).alias("closed"),
        F.product(F.when(within, F.col("stay")).otherwise(1.0)).alias("open_share"),
    )


def late_closures(raw: DataFrame, taxonomy: Taxonomy, ranges: ZipRanges, hours: int = 168) -> DataFrame:
    """Each request's newest snapshot as cleaning reads it, open ones included, with ``late``: not closed within ``hours``.

    Requests created less than ``hours`` before the export's latest creation are
    left out, since nobody knows yet how they will turn out.
    """
    end = F.lit(raw.agg(F.max(epoch_seconds("created_date"))).first()[0]).cast("bigint")
    newest = newest_snapshots(raw).select("unique_key", "snapshot.*")
    complete = cleaning.complete_listed_requests(newest, taxonomy, ranges, open_too=True)
    timed = cleaning.add_calendar_parts(cleaning.add_resolution_hours(cleaning.add_timestamps(complete)))
    is_open = F.coalesce("closed_date", F.lit("")) == ""
    known = timed.where((is_open | (F.col("time_to_resolve_in_hrs") > 0)) & (end - F.col("creation_timestamp") >= hours * SECONDS_PER_HOUR))
    return known.withColumn("late", is_open | (F.col("time_to_resolve_in_hrs") > hours))
