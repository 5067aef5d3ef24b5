"""Patterns in time and space over a folder's requests: curves, bursts, hotspots, forecasts, summaries and buildings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.functions import dates
from requestlens.operators import addresses, bursts, forecast, hotspots, summaries, survival
from requestlens.plans import inputs
from requestlens.session import output_path


def closing_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of requests still open after a number of hours, per complaint type."""
    durations = survival.request_durations(inputs.raw_requests(spark, folder), inputs.taxonomy(spark, folder))
    return survival.closing_time_curve(durations)


def request_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Dense spots of each complaint type on the map."""
    return hotspots.request_hotspots(inputs.cleaned_requests(spark, folder))


def complaint_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of requests of one complaint type in one ZIP code with gaps under six hours."""
    return bursts.complaint_bursts(inputs.cleaned_requests(spark, folder))


def volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily requests per issue category with forecasts of past four-week blocks and of the next one."""
    return forecast.volume_forecast(inputs.cleaned_requests(spark, folder))


def address_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each address as exported with the commonest spelling of its building."""
    return addresses.address_matches(inputs.raw_requests(spark, folder))


def _write_summaries(cleaned: DataFrame, path: str, mode: str) -> None:
    days = summaries.daily_summaries(cleaned).withColumn("month", F.trunc("day", "month"))
    days.repartition("month").write.mode(mode).partitionBy("month").parquet(path)


def store_summaries(cleaned: DataFrame, path: str) -> None:
    """Write the daily summaries of ``cleaned`` as a new table at ``path``."""
    _write_summaries(cleaned, path, "error")


def add_days(cleaned: DataFrame, path: str) -> None:
    """Add the days of ``cleaned`` that the table at ``path`` lacks; stored days are neither read again nor changed.

    A day must come whole. Adding the same requests again changes nothing.
    """
    stored = stored_summaries(cleaned.sparkSession, path).select(F.col("day").alias("stored_day")).distinct()
    day = dates.civil_date("creation_timestamp")
    _write_summaries(cleaned.join(stored, day == F.col("stored_day"), "left_anti"), path, "append")


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`store_summaries` writes."""
    schema = "day date, complaint_type string, requests bigint, hours binary, zips binary, month date"
    return spark.read.schema(schema).parquet(path)


def period_sketches(spark: SparkSession, folder: str, periods: DataFrame | None = None) -> DataFrame:
    """Store daily summaries, then answer ``periods`` from them, by default every month and year with requests."""
    path = output_path(spark, "daily_summaries", fresh=True)
    store_summaries(inputs.cleaned_requests(spark, folder), path)
    stored = stored_summaries(spark, path)
    return summaries.period_report(stored, summaries.calendar_periods(stored) if periods is None else periods)
