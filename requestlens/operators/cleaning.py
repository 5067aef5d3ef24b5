"""Cleaning: raw export rows to the typed table every analysis reads.

The chain, in order: keep listed complaint types and tag their category;
upper-case city and borough; reduce the ZIP to five digits; fill a missing
city or borough from the ZIP ranges; drop incomplete rows; parse both dates
to zone-free epoch seconds; keep positive durations; derive calendar parts;
project the 25 canonical columns. Everything is one narrow projection over
one scan: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlens.config import CLEANED_SCHEMA, CLEANING_SOURCE_COLUMNS, UNUSED_COLUMNS, CleaningRules
from requestlens.functions import dates
from requestlens.functions.zips import normalize_zip
from requestlens.sources.lookups import Taxonomy, ZipRanges
from requestlens.sources.raw import MissingColumnsError, require_columns

DEFAULT_RULES = CleaningRules()


def drop_columns(df: DataFrame, columns: Sequence[str] = UNUSED_COLUMNS) -> DataFrame:
    """Drop the listed columns, ignoring any that are absent."""
    present = [c for c in columns if c in df.columns]
    return df.drop(*present)


def _listed(taxonomy: Taxonomy) -> Column:
    return F.coalesce(taxonomy.is_listed(F.col("complaint_type")), F.lit(False))


def categorize_requests(df: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Keep rows whose complaint_type exactly equals a listed type and tag
    each with its issue category. Case, spaces, tabs and dashes matter."""
    return df.where(taxonomy.is_listed(F.col("complaint_type"))).withColumn(
        "issue_category", taxonomy.category(F.col("complaint_type"))
    )


def uppercase_columns(df: DataFrame, columns: Sequence[str] = ("city", "borough")) -> DataFrame:
    """Upper-case text columns by Unicode case mapping; nothing is trimmed."""
    return df.withColumns({c: F.upper(F.col(c)) for c in columns})


def normalize_zip_column(df: DataFrame, column: str = "incident_zip") -> DataFrame:
    """Replace a ZIP text with its five-digit code, or null when it has none."""
    return df.withColumn(column, normalize_zip(F.col(column)))


def _range_borough(ranges: ZipRanges, zip_column: str = "incident_zip") -> Column:
    return ranges.borough(F.col(zip_column).try_cast("int"))


def impute_area_from_zip(
    df: DataFrame, ranges: ZipRanges, columns: Sequence[str] = ("city", "borough")
) -> DataFrame:
    """Fill a null city and a null borough, separately, with the borough whose
    ZIP range holds the (already normalized) ZIP. Empty text stays."""
    area = _range_borough(ranges)
    return df.withColumns({c: F.coalesce(F.col(c), area) for c in columns})


def _complete(open_too: bool = False) -> Column:
    city, closed = F.col("city"), F.col("closed_date")
    return (
        city.isNotNull()
        & (city != "")
        & (F.lit(open_too) | (closed.isNotNull() & (closed != "")))
        & F.col("incident_zip").isNotNull()
        & F.col("latitude").isNotNull()
    )


def drop_incomplete(df: DataFrame, open_too: bool = False) -> DataFrame:
    """Keep rows with a non-empty city, a ZIP, a latitude and, unless ``open_too``, a non-empty closed_date.
    Borough and longitude are not checked; white space is not empty."""
    return df.where(_complete(open_too))


MERIDIEM_FREE_FORMATS = ("MM/dd/yyyy HH:mm:ss", "dd/MM/yyyy HH:mm:ss")


def add_timestamps(
    df: DataFrame, formats: Sequence[str] = DEFAULT_RULES.date_formats, ignore_meridiem: bool = False
) -> DataFrame:
    """Add creation_timestamp and closing_timestamp as zone-free epoch seconds.

    With ``ignore_meridiem`` the timestamps read only the first 19 characters
    as 24-hour time (02:30:00 PM counts as 02:30); the full readings are kept
    in creation_clock and closing_clock for the calendar parts.
    """
    if not ignore_meridiem:
        return df.withColumns(
            {
                "creation_timestamp": dates.epoch_seconds("created_date", formats),
                "closing_timestamp": dates.epoch_seconds("closed_date", formats),
            }
        )
    head = {c: F.substring(F.col(c), 1, 19) for c in ("created_date", "closed_date")}
    return df.withColumns(
        {
            "creation_clock": dates.epoch_seconds("created_date", formats),
            "closing_clock": dates.epoch_seconds("closed_date", formats),
            "creation_timestamp": dates.epoch_seconds(head["created_date"], MERIDIEM_FREE_FORMATS),
            "closing_timestamp": dates.epoch_seconds(head["closed_date"], MERIDIEM_FREE_FORMATS),
        }
    )


def _hours() -> Column:
    return (F.col("closing_timestamp") - F.col("creation_timestamp")).cast("double") / F.lit(3600.0)


def add_resolution_hours(df: DataFrame) -> DataFrame:
    """Hours between creation and closing; null when either is null."""
    return df.withColumn("time_to_resolve_in_hrs", _hours())


def keep_positive_duration(df: DataFrame) -> DataFrame:
    """Keep rows whose time to resolve is above zero; null is dropped."""
    return df.where(F.col("time_to_resolve_in_hrs") > 0)


def add_calendar_parts(df: DataFrame) -> DataFrame:
    """Month, day and hour of creation and closing, and the time-of-day text.

    Parts come from the full date readings (creation_clock and closing_clock
    when the timestamps ignore AM/PM).
    """
    created = F.col("creation_clock") if "creation_clock" in df.columns else F.col("creation_timestamp")
    closed = F.col("closing_clock") if "closing_clock" in df.columns else F.col("closing_timestamp")
    return df.withColumns(
        {
            "creation_month": dates.month_of(created),
            "creation_day": dates.day_of_month(created),
            "creation_hour": dates.hour_of_day(created),
            "closing_month": dates.month_of(closed),
            "closing_day": dates.day_of_month(closed),
            "closing_hour": dates.hour_of_day(closed),
            "creation_time": dates.time_of_day_text("created_date"),
            "closing_time": dates.time_of_day_text("closed_date"),
        }
    )


def select_canonical(df: DataFrame) -> DataFrame:
    """Project the 25 cleaned columns in their fixed order, with their types."""
    missing = [c for c, _ in CLEANED_SCHEMA if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"cleaned table lacks columns: {', '.join(missing)}")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in CLEANED_SCHEMA])


def _numeric_coordinates(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "latitude": F.col("latitude").try_cast("double"),
            "longitude": F.col("longitude").try_cast("double"),
        }
    )


def complete_listed_requests(
    raw: DataFrame, taxonomy: Taxonomy, ranges: ZipRanges, rules: CleaningRules = DEFAULT_RULES, open_too: bool = False
) -> DataFrame:
    """Complete rows of listed types, categorized and with their areas filled in; dates are still text.

    With ``open_too``, requests without a closing date count as complete.
    """
    require_columns(raw, CLEANING_SOURCE_COLUMNS, "raw export")
    df = raw.select(*CLEANING_SOURCE_COLUMNS)
    df = categorize_requests(df, taxonomy)
    df = uppercase_columns(df, rules.uppercase_columns)
    df = normalize_zip_column(df)
    df = impute_area_from_zip(df, ranges)
    return drop_incomplete(df, open_too)


def clean_requests(
    raw: DataFrame,
    taxonomy: Taxonomy,
    ranges: ZipRanges,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """The whole cleaning chain; one output row per surviving raw row.

    Repeated rows and keys all survive: nothing is de-duplicated here.
    """
    df = complete_listed_requests(raw, taxonomy, ranges, rules)
    df = add_timestamps(df, rules.date_formats, rules.ignore_meridiem)
    df = add_resolution_hours(df)
    df = keep_positive_duration(df)
    df = add_calendar_parts(df)
    df = _numeric_coordinates(df)
    return select_canonical(df)


def annotate_rejections(
    raw: DataFrame,
    taxonomy: Taxonomy,
    ranges: ZipRanges,
    rules: CleaningRules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Every raw row with the first cleaning rule it fails, or null if it survives.

    Rules, in order: 'type' (not a listed type), 'incomplete' (after
    upper-casing, ZIP normalization and imputation), 'duration' (a date
    unparseable or hours not above zero). Raw texts are kept in raw_* columns,
    and so are the columns named in ``keep``.
    """
    df = raw.select(
        *CLEANING_SOURCE_COLUMNS, *keep,
        F.col("incident_zip").alias("raw_incident_zip"),
        F.col("city").alias("raw_city"),
        F.col("borough").alias("raw_borough"),
    )
    df = uppercase_columns(df, rules.uppercase_columns)
    df = normalize_zip_column(df)
    df = impute_area_from_zip(df, ranges)
    df = add_timestamps(df, rules.date_formats, rules.ignore_meridiem)
    df = add_resolution_hours(df)
    reason = (
        F.when(~_listed(taxonomy), F.lit("type"))
        .when(~_complete(), F.lit("incomplete"))
        .when(~F.coalesce(F.col("time_to_resolve_in_hrs") > 0, F.lit(False)), F.lit("duration"))
    )
    return df.withColumn("reject_reason", reason)


def cleaned_or_null(
    raw: DataFrame, taxonomy: Taxonomy, ranges: ZipRanges, keep: Sequence[str] = (), rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Every raw row's ``unique_key``, ``keep`` columns and its cleaned columns as the struct ``cleaned``, null if it fails a cleaning rule."""
    df = annotate_rejections(raw, taxonomy, ranges, rules, keep)
    df = df.withColumn("issue_category", taxonomy.category(F.col("complaint_type")))
    df = _numeric_coordinates(add_calendar_parts(df))
    cleaned = F.struct(*[F.col(c).cast(t).alias(c) for c, t in CLEANED_SCHEMA])
    return df.select("unique_key", *keep, F.when(F.col("reject_reason").isNull(), cleaned).alias("cleaned"))


def cast_columns(df: DataFrame) -> DataFrame:
    """Restore numeric types to a cleaned table read as text.

    Calendar parts become int, timestamps bigint, hours and coordinates
    double. Text that is not a valid number of the target type, empty text
    included, becomes null instead of failing; surrounding white space is
    ignored. Other columns stay text.
    """
    types = dict(CLEANED_SCHEMA)
    casts = {}
    for c in df.columns:
        target = types.get(c)
        if target in ("int", "bigint", "double"):
            text = F.trim(F.col(c).cast("string"))
            casts[c] = text.try_cast(target)
    return df.withColumns(casts)
