"""Trend queries over a folder's cleaned requests, and the report tables they write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.functions import dates
from requestlens.operators import cleaning, repeats, trends
from requestlens.plans import inputs
from requestlens.session import output_path
from requestlens.sources import tables


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = output_path(spark, "reports", name, fresh=True)
    tables.write_table(df, path, "overwrite")
    return spark.read.parquet(path)


def type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned requests per complaint type, city-wide."""
    return trends.type_counts(inputs.cleaned_requests(spark, folder))


def major_boroughs(spark: SparkSession, folder: str, min_count: int = trends.MAJOR_BOROUGH_MIN) -> DataFrame:
    """Boroughs with more than ``min_count`` cleaned requests."""
    return trends.major_boroughs(inputs.cleaned_requests(spark, folder), min_count)


def borough_type_counts(spark: SparkSession, folder: str, min_count: int = trends.MAJOR_BOROUGH_MIN) -> DataFrame:
    """Cleaned requests per complaint type inside each major borough."""
    return trends.borough_type_counts(inputs.cleaned_requests(spark, folder), min_count)


def complaint_type_report(spark: SparkSession, folder: str, min_count: int = trends.MAJOR_BOROUGH_MIN) -> DataFrame:
    """Write and return requests per type city-wide and in each major borough."""
    report = trends.complaint_type_report(inputs.cleaned_requests(spark, folder), min_count)
    return _written(spark, report.drop("scope_kind"), "complaint_type_report")


def calendar_volume_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return requests per category by creation hour, day and month."""
    report = trends.calendar_volume_report(inputs.cleaned_requests(spark, folder))
    return _written(spark, report, "calendar_volume_report")


def resolution_time_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return mean hours per type city-wide and inside each agency."""
    report = trends.resolution_time_report(inputs.cleaned_requests(spark, folder))
    return _written(spark, report.drop("scope_kind"), "resolution_time_report")


def hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned requests per issue category and creation hour."""
    return trends.hourly_volume(inputs.cleaned_requests(spark, folder))


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned requests per issue category and creation day of month."""
    return trends.daily_volume(inputs.cleaned_requests(spark, folder))


def monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned requests per issue category and creation month, labelled."""
    return trends.monthly_volume(inputs.cleaned_requests(spark, folder))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct agencies, boroughs, types, channels and ZIP codes of cleaned requests."""
    return trends.distinct_values(inputs.cleaned_requests(spark, folder))


def resolution_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hours to resolve per complaint type."""
    return trends.resolution_by_type(inputs.cleaned_requests(spark, folder))


def resolution_by_agency_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hours each agency takes per complaint type."""
    return trends.resolution_by_agency_type(inputs.cleaned_requests(spark, folder))


def grouped_series(
    spark: SparkSession, folder: str, x: str = "borough", measure: str = "count", y: str = "time_to_resolve_in_hrs"
) -> DataFrame:
    """Count or mean by one column, numbered by ascending key: one bar chart's data."""
    return trends.grouped_series(inputs.cleaned_requests(spark, folder), x, measure, y)


def year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each type's volume and mean hours per year beside the previous year's."""
    return trends.year_over_year(inputs.cleaned_requests(spark, folder))


def popular_types(spark: SparkSession, folder: str, top_n: int = 13) -> DataFrame:
    """The most requested raw complaint types and how many distinct types exist."""
    return trends.popular_types(inputs.raw_requests(spark, folder), top_n)


def peaks_per_group(spark: SparkSession, folder: str, top_n: int = 3) -> DataFrame:
    """Busiest hours and months per category, commonest types per borough."""
    return trends.peaks_per_group(inputs.cleaned_requests(spark, folder), top_n)


def resolution_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of hours per type."""
    return trends.resolution_quantiles(inputs.cleaned_requests(spark, folder))


def distinct_zips_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ZIP codes reporting each type."""
    return trends.distinct_zips_per_type(inputs.cleaned_requests(spark, folder))


def union_years(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned 2018 and 2019 extracts stacked by column name, duplicates kept."""
    cleaned = inputs.cleaned_requests(spark, folder).withColumn(
        "__year", dates.year_of("creation_timestamp")
    )
    columns = ["unique_key", "creation_timestamp", "complaint_type", "issue_category", "borough", "time_to_resolve_in_hrs"]
    first = cleaned.where(F.col("__year") == 2018).select(*columns)
    second = cleaned.where(F.col("__year") == 2019).select(*reversed(columns))
    return trends.union_requests(first, second)


def resolution_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Mean hours to resolve per submission channel and complaint type."""
    return trends.resolution_by_channel(inputs.cleaned_requests(spark, folder))


def monthly_resolution_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and mean hours per category and calendar month, with the change from the month before."""
    return trends.monthly_resolution_trend(inputs.cleaned_requests(spark, folder))


def daily_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's requests per issue category against the four weeks before it."""
    return trends.daily_surges(inputs.cleaned_requests(spark, folder))


def meridiem_effect_report(spark: SparkSession, folder: str) -> DataFrame:
    """How counts and mean hours change when dates are read without AM/PM."""
    complete = cleaning.complete_listed_requests(
        inputs.raw_requests(spark, folder), inputs.taxonomy(spark, folder), inputs.zip_ranges(spark, folder)
    )
    return trends.meridiem_effect(complete)


def repeat_problem_rate(spark: SparkSession, folder: str, days: int = 30, metres: float = 50.0) -> DataFrame:
    """How often a closed request is followed by a new one of its type at the same spot."""
    return repeats.repeat_problem_rate(inputs.cleaned_requests(spark, folder), days, metres)


def volume_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for every combination of borough, issue category and year, with all subtotals."""
    return trends.volume_cube(inputs.cleaned_requests(spark, folder))
