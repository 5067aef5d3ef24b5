"""Small daily summaries that answer questions about any period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.functions import dates

QUANTILE_SIZE = 800  # a rank is off by about 0.4% of the rows
DISTINCT_SIZE = 14  # base-2 logarithm of the buckets: about 0.8% off


def daily_summaries(cleaned: DataFrame) -> DataFrame:
    """One row per day of creation and complaint type: row count, and mergeable sketches of hours and ZIP codes."""
    return cleaned.groupBy(dates.civil_date("creation_timestamp").alias("day"), "complaint_type").agg(
        F.count(F.lit(1)).alias("requests"),
        F.kll_sketch_agg_double("time_to_resolve_in_hrs", QUANTILE_SIZE).alias("hours"),
        F.hll_sketch_agg("incident_zip", DISTINCT_SIZE).alias("zips"),
    )


def calendar_periods(summaries: DataFrame) -> DataFrame:
    """First and last day of every calendar month and year that has requests."""
    day = F.col("day")
    year = F.year(day)
    spans = F.array(
        F.struct(F.trunc(day, "month").alias("first_day"), F.last_day(day).alias("last_day")),
        F.struct(F.make_date(year, F.lit(1), F.lit(1)).alias("first_day"), F.make_date(year, F.lit(12), F.lit(31)).alias("last_day")),
    )
    return summaries.select("day").distinct().select(F.inline(spans)).distinct()


def period_report(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Requests, median and 90th percentile of hours, and ZIP codes per period and complaint type.

    ``periods`` holds a first and a last day, both included; periods may overlap.
    Only summaries are read, never requests.
    """
    period = ["first_day", "last_day"]
    days = periods.select(*period).where("first_day <= last_day").distinct().withColumn("day", F.explode(F.sequence(*period)))
    merged = summaries.join(days, "day").groupBy(*period, "complaint_type").agg(
        F.sum("requests").alias("requests"),
        F.kll_merge_agg_double("hours", QUANTILE_SIZE).alias("hours"),
        F.hll_union_agg("zips").alias("zips"),
    )
    return merged.select(
        *period, "complaint_type", "requests",
        F.kll_sketch_get_quantile_double("hours", F.lit(0.5)).alias("p50_hours"),
        F.kll_sketch_get_quantile_double("hours", F.lit(0.9)).alias("p90_hours"),
        F.hll_sketch_estimate("zips").alias("zip_codes"),
    )
