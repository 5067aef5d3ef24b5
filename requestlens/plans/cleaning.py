"""Cleaning jobs and the per-rule views of the raw export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from requestlens.config import CLEANED_COLUMNS, CLEANING_SOURCE_COLUMNS, RAW_COLUMNS, UNUSED_COLUMNS, CleaningRules
from requestlens.functions import dates
from requestlens.functions.names import normalized_names
from requestlens.functions.zips import normalize_zip, zip_label
from requestlens.operators import cleaning, profiling
from requestlens.plans import inputs
from requestlens.session import output_path
from requestlens.sources import tables
from requestlens.sources.lookups import Taxonomy, ZipRanges
from requestlens.sources.raw import read_raw_requests


@dataclass(frozen=True)
class CleaningResult:
    """What a cleaning run wrote and what its profile found."""

    path: str
    fmt: str
    dropped_sparse: tuple[str, ...]
    kept_despite_sparse: tuple[str, ...]
    raw_rows: int


def run_cleaning(
    spark: SparkSession,
    raw: DataFrame,
    taxonomy: Taxonomy,
    ranges: ZipRanges,
    out_path: str,
    mode: str = "error",
    fmt: str = "parquet",
    rules: CleaningRules = cleaning.DEFAULT_RULES,
) -> CleaningResult:
    """Clean a raw export and write the cleaned table, partitioned by creation year.

    The sparse-column profile is measured on all raw rows, before any row
    filter, in the same pass as the write: an observation counts missing
    values of the kept columns while the rows stream through. Columns the
    cleaned table is built from are never dropped; the others, all outside
    the output, are reported as dropped.
    """
    kept = cleaning.drop_columns(raw, rules.unused_columns)
    columns = kept.columns
    observation = Observation("raw_profile")
    profile = [
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(c).isNull() | (F.col(c) == "")).alias(c) for c in columns],
    ]
    observed = kept.observe(observation, *profile)
    cleaned = cleaning.clean_requests(observed, taxonomy, ranges, rules)
    if fmt == "parquet":
        tables.write_cleaned_table(cleaned, out_path, mode, fmt)
        # Spark drops the observation from a plan it finds to be empty.
        empty = tables.read_partitioned_cleaned(spark, out_path).isEmpty()
    else:
        tables.write_table(cleaned, out_path, mode, fmt)
        empty = False
    metrics = kept.agg(*profile).first().asDict() if empty else observation.get
    total = int(metrics.get("__total", 0))
    sparse = [
        c for c in columns
        if total > 0 and int(metrics.get(c, 0)) / total >= rules.sparse_threshold
    ]
    protected = set(CLEANING_SOURCE_COLUMNS)
    return CleaningResult(
        path=out_path,
        fmt=fmt,
        dropped_sparse=tuple(c for c in sparse if c not in protected),
        kept_despite_sparse=tuple(c for c in sparse if c in protected),
        raw_rows=total,
    )


def read_cleaned(spark: SparkSession, result: CleaningResult) -> DataFrame:
    """Read back the cleaned table a run wrote, with its 25 typed columns."""
    if result.fmt == "parquet":
        return tables.read_partitioned_cleaned(spark, result.path).select(*CLEANED_COLUMNS)
    return tables.load_cleaned_requests(spark, result.path, result.fmt)


def clean_folder(spark: SparkSession, folder: str, fmt: str = "parquet") -> CleaningResult:
    """Clean the export of a folder into a fresh table under the shared folder."""
    return run_cleaning(
        spark,
        inputs.raw_requests(spark, folder),
        inputs.taxonomy(spark, folder),
        inputs.zip_ranges(spark, folder),
        output_path(spark, "cleaned", fresh=True),
        mode="error",
        fmt=fmt,
    )


# ---------------------------------------------------------------- queries


def clean_service_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the export, write the cleaned table, and return it as written."""
    return read_cleaned(spark, clean_folder(spark, folder))


def load_cleaned_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned table as text with a header, then load it back typed."""
    result = clean_folder(spark, folder, fmt="csv")
    return tables.load_cleaned_requests(spark, result.path, "csv")


def read_raw_requests_query(spark: SparkSession, folder: str) -> DataFrame:
    """The raw export, all 41 columns as nullable text, values unchanged."""
    return read_raw_requests(spark, inputs.table_path(folder, "service_requests"))


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each column name of the export and its canonical lower snake-case name."""
    names = spark.read.parquet(inputs.table_path(folder, "service_requests")).columns
    rows = list(zip(range(1, len(names) + 1), names, normalized_names(names)))
    return spark.createDataFrame(rows, "position int, original_name string, normalized_name string")


def drop_unused_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The export without the 27 location and detail columns."""
    return cleaning.drop_columns(inputs.raw_requests(spark, folder), UNUSED_COLUMNS)


def missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing (null or empty) and present values of every raw column."""
    return profiling.missing_counts(inputs.raw_requests(spark, folder), list(RAW_COLUMNS))


def sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the kept columns are missing in at least a quarter of raw rows."""
    kept = cleaning.drop_columns(inputs.raw_requests(spark, folder), UNUSED_COLUMNS)
    return profiling.sparse_column_report(kept, 0.25)


def categorized_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of listed complaint types with their issue category."""
    df = cleaning.categorize_requests(inputs.raw_requests(spark, folder), inputs.taxonomy(spark, folder))
    return df.select("unique_key", "complaint_type", "issue_category")


def complete_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, as stored, that have a city, a closing date, a ZIP and a latitude."""
    df = cleaning.drop_incomplete(inputs.raw_requests(spark, folder))
    return df.select("unique_key", "city", "closed_date", "incident_zip", "latitude", "borough")


def _timed(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.add_resolution_hours(cleaning.add_timestamps(inputs.raw_requests(spark, folder)))


def positive_duration_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose computed time to resolve is above zero hours."""
    df = cleaning.keep_positive_duration(_timed(spark, folder))
    return df.select("unique_key", "creation_timestamp", "closing_timestamp", "time_to_resolve_in_hrs")


def canonical_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows carrying extra working columns, projected onto the 25 canonical ones."""
    df = inputs.cleaned_requests(spark, folder).withColumn("creation_year", dates.year_of("creation_timestamp"))
    return cleaning.select_canonical(df)


def sliced_requests(spark: SparkSession, folder: str, column: str = "borough", value: str = "BROOKLYN") -> DataFrame:
    """Cleaned rows of one borough, issue category or agency (exact match)."""
    if column not in ("borough", "issue_category", "agency"):
        raise ValueError("slice by borough, issue_category or agency")
    df = inputs.cleaned_requests(spark, folder).where(F.col(column) == F.lit(value))
    return df.select("unique_key", "borough", "issue_category", "agency", "complaint_type", "time_to_resolve_in_hrs")


def text_round_trip_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows written as text, read back as text and cast to numbers."""
    path = output_path(spark, "cleaned_text", fresh=True)
    tables.write_table(inputs.cleaned_requests(spark, folder), path, "error", "csv")
    return cleaning.cast_columns(tables.read_text_table(spark, path)).select(
        "unique_key", "creation_timestamp", "closing_timestamp", "time_to_resolve_in_hrs",
        "creation_month", "creation_day", "creation_hour",
        "closing_month", "closing_day", "closing_hour", "latitude", "longitude",
    )


def uppercased_areas(spark: SparkSession, folder: str) -> DataFrame:
    """City and borough of every raw row, upper-cased."""
    df = cleaning.uppercase_columns(inputs.raw_requests(spark, folder), ("city", "borough"))
    return df.select("unique_key", "city", "borough")


def normalized_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ZIP text and its five-digit code."""
    raw = inputs.raw_requests(spark, folder)
    return raw.select("unique_key", F.col("incident_zip").alias("raw_zip"), normalize_zip("incident_zip").alias("incident_zip"))


def imputed_areas(spark: SparkSession, folder: str) -> DataFrame:
    """City and borough filled from the ZIP ranges where null."""
    df = cleaning.uppercase_columns(inputs.raw_requests(spark, folder))
    df = cleaning.normalize_zip_column(df)
    df = cleaning.impute_area_from_zip(df, inputs.zip_ranges(spark, folder))
    return df.select("unique_key", "incident_zip", "city", "borough")


def parsed_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Creation and closing dates of every raw row as zone-free epoch seconds."""
    df = cleaning.add_timestamps(inputs.raw_requests(spark, folder))
    return df.select("unique_key", "created_date", "closed_date", "creation_timestamp", "closing_timestamp")


def resolution_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours between creation and closing of every raw row, before any filter."""
    return _timed(spark, folder).select("unique_key", "time_to_resolve_in_hrs")


def months_and_days(spark: SparkSession, folder: str) -> DataFrame:
    """Month and day of month of creation and closing of every raw row."""
    df = cleaning.add_timestamps(inputs.raw_requests(spark, folder))
    return df.select(
        "unique_key",
        dates.month_of("creation_timestamp").alias("creation_month"),
        dates.day_of_month("creation_timestamp").alias("creation_day"),
        dates.month_of("closing_timestamp").alias("closing_month"),
        dates.day_of_month("closing_timestamp").alias("closing_day"),
    )


def times_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """The time-of-day text cut out of each raw creation and closing date."""
    raw = inputs.raw_requests(spark, folder)
    return raw.select(
        "unique_key",
        dates.time_of_day_text("created_date").alias("creation_time"),
        dates.time_of_day_text("closed_date").alias("closing_time"),
    )


def hours_of_day(spark: SparkSession, folder: str) -> DataFrame:
    """24-hour clock hour of creation and closing of every raw row."""
    df = cleaning.add_timestamps(inputs.raw_requests(spark, folder))
    return df.select(
        "unique_key",
        dates.hour_of_day("creation_timestamp").alias("creation_hour"),
        dates.hour_of_day("closing_timestamp").alias("closing_hour"),
    )


def creation_years(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned request with its own year of creation."""
    df = inputs.cleaned_requests(spark, folder)
    return df.select("unique_key", "creation_timestamp", dates.year_of("creation_timestamp").alias("creation_year"))


def month_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned request's creation month and its three-letter label."""
    df = inputs.cleaned_requests(spark, folder)
    return df.select("unique_key", "creation_month", dates.month_label("creation_month").alias("month_label"))


def zip_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ZIP values rendered as five-digit text when they read as whole numbers."""
    raw = inputs.raw_requests(spark, folder)
    return raw.select("unique_key", F.col("incident_zip").alias("raw_zip"), zip_label("incident_zip").alias("zip_label"))


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before cleaning and after each cleaning filter."""
    return profiling.row_counts(
        inputs.raw_requests(spark, folder), inputs.taxonomy(spark, folder), inputs.zip_ranges(spark, folder)
    )


def quarantine_rejected_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Write every raw row cleaning drops, with the first rule it fails, and return them."""
    rejected = profiling.rejected_requests(
        inputs.raw_requests(spark, folder), inputs.taxonomy(spark, folder), inputs.zip_ranges(spark, folder)
    )
    path = output_path(spark, "quarantine", fresh=True)
    tables.write_table(rejected, path, "error", "parquet", ("reason",))
    return spark.read.schema(rejected.schema).parquet(path).select(
        "unique_key", "reason", "created_date", "closed_date", "complaint_type", "incident_zip"
    )


def write_cleaned_table(spark: SparkSession, folder: str, mode: str = "overwrite") -> DataFrame:
    """Write cleaned rows partitioned by creation year and read them back."""
    path = output_path(spark, "cleaned_by_year", fresh=True)
    tables.write_cleaned_table(inputs.cleaned_requests(spark, folder), path, mode)
    return tables.read_partitioned_cleaned(spark, path).select(
        "unique_key", "time_to_resolve_in_hrs", "creation_timestamp", "closing_timestamp",
        "complaint_type", "issue_category", "agency", "borough", "incident_zip", "city",
        F.col("creation_year").cast("int"),
    )
