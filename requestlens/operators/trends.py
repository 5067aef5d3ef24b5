"""Trend reports over cleaned requests: volumes and resolution times by type,
area, agency and calendar period.

Reports take optional ``by`` columns (for example creation_year from
``sources.tables.with_creation_year``) so extracts of several years are
reported per year instead of pooled.

Every report is one scan and one aggregation. Reports with several scopes
(city-wide and per borough, or hour, day and month) emit one row per scope
for each request and aggregate once; partial aggregation before the shuffle
keeps a hot key (one ZIP or borough holding a third of the rows) from
landing on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlens.functions import dates
from requestlens.operators.cleaning import add_timestamps
from requestlens.operators.ordering import number_rows
from requestlens.session import ensure_checkpoint_dir

MAJOR_BOROUGH_MIN = 5000


def _count() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def type_counts(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Requests per complaint type, city-wide (and per ``by`` group, such as creation_year)."""
    return cleaned.groupBy(*by, "complaint_type").agg(_count().alias("requests"))


def major_boroughs(cleaned: DataFrame, min_count: int = MAJOR_BOROUGH_MIN, by: Sequence[str] = ()) -> DataFrame:
    """Non-null boroughs with strictly more than ``min_count`` requests (per ``by`` group)."""
    counts = cleaned.where(F.col("borough").isNotNull()).groupBy(*by, "borough").agg(_count().alias("requests"))
    return counts.where(F.col("requests") > F.lit(min_count))


def borough_type_counts(cleaned: DataFrame, min_count: int = MAJOR_BOROUGH_MIN, by: Sequence[str] = ()) -> DataFrame:
    """Requests per complaint type inside each major borough."""
    report = complaint_type_report(cleaned, min_count, by)
    return report.where(F.col("scope_kind") == "borough").select(
        *by, F.col("scope").alias("borough"), "complaint_type", "requests"
    )


def complaint_type_report(cleaned: DataFrame, min_count: int = MAJOR_BOROUGH_MIN, by: Sequence[str] = ()) -> DataFrame:
    """Requests per type city-wide (scope 'ALL') and in each major borough.

    Each row counts once city-wide and once for its borough; one aggregation
    gives both, and the borough totals that decide which boroughs are major
    come from the aggregated rows (a window over each borough's few types).
    """
    scopes = F.array(
        F.struct(F.lit("all").alias("kind"), F.lit("ALL").alias("scope")),
        F.struct(F.lit("borough").alias("kind"), F.col("borough").alias("scope")),
    )
    exploded = cleaned.select(*by, "complaint_type", F.inline(scopes)).where(F.col("scope").isNotNull())
    counts = exploded.groupBy(*by, "kind", "scope", "complaint_type").agg(_count().alias("requests"))
    total = F.sum("requests").over(Window.partitionBy(*by, "kind", "scope"))
    kept = counts.withColumn("__total", total).where(
        (F.col("kind") == "all") | (F.col("__total") > F.lit(min_count))
    )
    return kept.select(*by, F.col("kind").alias("scope_kind"), "scope", "complaint_type", "requests")


def calendar_volume_report(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Requests per issue category by creation hour, day of month and month, in one pass."""
    periods = F.array(
        F.struct(F.lit("hour").alias("period"), F.col("creation_hour").alias("value")),
        F.struct(F.lit("day").alias("period"), F.col("creation_day").alias("value")),
        F.struct(F.lit("month").alias("period"), F.col("creation_month").alias("value")),
    )
    exploded = cleaned.select(*by, "issue_category", F.inline(periods))
    counts = exploded.groupBy(*by, "issue_category", "period", "value").agg(_count().alias("requests"))
    label = F.when(F.col("period") == "month", dates.month_label("value"))
    return counts.select(
        *by, "issue_category", "period", F.col("value").cast("int"), label.alias("month_label"), "requests"
    )


def hourly_volume(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Requests per issue category and creation hour 0 to 23."""
    return cleaned.groupBy(*by, "issue_category", "creation_hour").agg(_count().alias("requests"))


def daily_volume(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Requests per issue category and creation day of month, pooled over months."""
    return cleaned.groupBy(*by, "issue_category", "creation_day").agg(_count().alias("requests"))


def monthly_volume(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Requests per issue category and creation month, with month labels."""
    counts = cleaned.groupBy(*by, "issue_category", "creation_month").agg(_count().alias("requests"))
    return counts.select(
        *by, "issue_category", "creation_month", dates.month_label("creation_month").alias("month_label"), "requests"
    )


DISTINCT_COLUMNS = ("agency", "borough", "complaint_type", "open_data_channel_type", "incident_zip")


def distinct_values(cleaned: DataFrame, columns=DISTINCT_COLUMNS) -> DataFrame:
    """Distinct non-null values of several columns, as (column_name, value) rows."""
    long = cleaned.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value"
    )
    return long.where(F.col("value").isNotNull()).distinct()


def resolution_by_type(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean hours to resolve per complaint type (double precision)."""
    return cleaned.groupBy(*by, "complaint_type").agg(
        F.avg("time_to_resolve_in_hrs").alias("mean_hours"), _count().alias("requests")
    )


def resolution_by_agency_type(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean hours each agency takes per complaint type."""
    return cleaned.groupBy(*by, "agency", "complaint_type").agg(
        F.avg("time_to_resolve_in_hrs").alias("mean_hours"), _count().alias("requests")
    )


def resolution_time_report(cleaned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean hours per type city-wide (scope 'ALL') and inside each agency, in one pass."""
    scopes = F.array(
        F.struct(F.lit("all").alias("kind"), F.lit("ALL").alias("scope")),
        F.struct(F.lit("agency").alias("kind"), F.col("agency").alias("scope")),
    )
    exploded = cleaned.select(*by, "complaint_type", "time_to_resolve_in_hrs", F.inline(scopes)).where(
        F.col("scope").isNotNull()
    )
    agg = exploded.groupBy(*by, "kind", "scope", "complaint_type").agg(
        F.avg("time_to_resolve_in_hrs").alias("mean_hours"), _count().alias("requests")
    )
    return agg.select(*by, F.col("kind").alias("scope_kind"), "scope", "complaint_type", "mean_hours", "requests")


def grouped_series(
    cleaned: DataFrame, x: str = "borough", measure: str = "count", y: str = "time_to_resolve_in_hrs"
) -> DataFrame:
    """Count, or mean of ``y``, by any one column, numbered by ascending key.

    Numeric keys order by number, text by code point, null first. The data
    behind a bar chart; the numbering never gathers the groups in one task.
    """
    if measure not in ("count", "mean"):
        raise ValueError("measure is 'count' or 'mean'")
    value = _count().cast("double") if measure == "count" else F.avg(F.col(y).cast("double"))
    agg = cleaned.groupBy(F.col(x).alias("__x")).agg(value.alias("value"))
    numbered = number_rows(agg, [F.col("__x").asc_nulls_first()])
    return numbered.select("position", F.col("__x").cast("string").alias("key"), "value")


def year_over_year(cleaned: DataFrame) -> DataFrame:
    """Volume and mean hours per type and creation year, beside the year before."""
    yearly = cleaned.groupBy("complaint_type", dates.year_of("creation_timestamp").alias("creation_year")).agg(
        _count().alias("requests"), F.avg("time_to_resolve_in_hrs").alias("mean_hours")
    )
    previous = Window.partitionBy("complaint_type").orderBy("creation_year").rangeBetween(-1, -1)
    out = yearly.withColumns(
        {
            "prev_requests": F.first("requests").over(previous),
            "prev_mean_hours": F.first("mean_hours").over(previous),
        }
    )
    return out.select(
        "complaint_type", "creation_year", "requests", "mean_hours", "prev_requests", "prev_mean_hours",
        (F.col("requests") / F.col("prev_requests") - 1).cast("double").alias("requests_change"),
    )


def popular_types(raw: DataFrame, top_n: int = 13) -> DataFrame:
    """The ``top_n`` raw complaint types by requests, and the number of distinct types.

    Types compare as exported text; null is left out. The per-type counts
    (one row per distinct type) are checkpointed, so the export is scanned
    once; the distinct count and the take-ordered top rows both read them.
    """
    counts = raw.where(F.col("complaint_type").isNotNull()).groupBy("complaint_type").agg(
        _count().alias("requests")
    )
    ensure_checkpoint_dir(raw.sparkSession)
    counts = counts.checkpoint(eager=True)
    distinct_types = counts.count()
    top = counts.orderBy(F.col("requests").desc(), F.col("complaint_type").asc()).limit(top_n)
    rank = F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("complaint_type").asc()))
    return top.select(
        rank.cast("int").alias("rank"), "complaint_type", "requests",
        F.lit(distinct_types).cast("bigint").alias("distinct_types"),
    )


def peaks_per_group(cleaned: DataFrame, top_n: int = 3) -> DataFrame:
    """Busiest hours and months per category, and commonest types per borough.

    One pass emits the three kinds of (group, item) per request; counts are
    ranked inside each group, highest first, ties to the smaller item.
    """
    kinds = F.array(
        F.struct(F.lit("category_hour").alias("group_kind"), F.col("issue_category").alias("group_value"),
                 F.col("creation_hour").cast("string").alias("item"), F.col("creation_hour").alias("item_number")),
        F.struct(F.lit("category_month").alias("group_kind"), F.col("issue_category").alias("group_value"),
                 F.col("creation_month").cast("string").alias("item"), F.col("creation_month").alias("item_number")),
        F.struct(F.lit("borough_type").alias("group_kind"), F.col("borough").alias("group_value"),
                 F.col("complaint_type").alias("item"), F.lit(None).cast("int").alias("item_number")),
    )
    exploded = cleaned.select(F.inline(kinds)).where(F.col("group_value").isNotNull() & F.col("item").isNotNull())
    counts = exploded.groupBy("group_kind", "group_value", "item", "item_number").agg(_count().alias("requests"))
    order = Window.partitionBy("group_kind", "group_value").orderBy(
        F.col("requests").desc(), F.col("item_number").asc(), F.col("item").asc()
    )
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= top_n).select("group_kind", "group_value", "item", "requests", "rank")


def resolution_quantiles(cleaned: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of hours per type (mergeable sketches)."""
    q = F.percentile_approx("time_to_resolve_in_hrs", [0.5, 0.9], accuracy)
    agg = cleaned.groupBy("complaint_type").agg(_count().alias("requests"), q.alias("__q"))
    return agg.select(
        "complaint_type", "requests", F.col("__q")[0].alias("p50_hours"), F.col("__q")[1].alias("p90_hours")
    )


def distinct_zips_per_type(cleaned: DataFrame, method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """Distinct ZIP codes reporting each type, and the type's row count.

    ``exact`` plans a two-stage distinct aggregation (map-side de-duplication
    of (type, ZIP) pairs, so a hot ZIP never piles up); ``sketch`` uses a
    HyperLogLog++ estimate with relative error ``rsd`` for very wide keys.
    """
    if method == "exact":
        zips = F.count_distinct("incident_zip")
    elif method == "sketch":
        zips = F.approx_count_distinct("incident_zip", rsd)
    else:
        raise ValueError("method is 'exact' or 'sketch'")
    return cleaned.groupBy("complaint_type").agg(zips.cast("bigint").alias("zip_codes"), _count().alias("requests"))


def slice_requests(cleaned: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; null never matches."""
    return cleaned.where(F.col(column) == F.lit(value))


def union_requests(first: DataFrame, second: DataFrame) -> DataFrame:
    """Stack two extracts by column name, keeping duplicates; the column sets must agree."""
    if set(first.columns) != set(second.columns):
        raise ValueError(
            f"extracts differ in columns: {sorted(set(first.columns) ^ set(second.columns))}"
        )
    return first.unionByName(second)


def resolution_by_channel(cleaned: DataFrame) -> DataFrame:
    """Mean hours to resolve per submission channel and complaint type.

    Shows whether requests sent by phone, online or by mobile app close at
    different speeds for the same kind of complaint.
    """
    return cleaned.groupBy("open_data_channel_type", "complaint_type").agg(
        F.avg("time_to_resolve_in_hrs").alias("mean_hours"), _count().alias("requests")
    )


def monthly_resolution_trend(cleaned: DataFrame) -> DataFrame:
    """Requests and mean hours per issue category and calendar month of creation.

    Unlike the pooled month-of-year counts, each (year, month) is its own
    point, so a change between years stays visible; the month-over-month
    change of the mean comes from a window over each category's few months.
    """
    monthly = cleaned.groupBy(
        "issue_category",
        dates.year_of("creation_timestamp").alias("creation_year"),
        F.col("creation_month"),
    ).agg(_count().alias("requests"), F.avg("time_to_resolve_in_hrs").alias("mean_hours"))
    index = F.col("creation_year") * 12 + F.col("creation_month")
    previous = Window.partitionBy("issue_category").orderBy(index).rangeBetween(-1, -1)
    return monthly.withColumn("prev_mean_hours", F.first("mean_hours").over(previous)).select(
        "issue_category", "creation_year", "creation_month", "requests", "mean_hours",
        (F.col("mean_hours") - F.col("prev_mean_hours")).alias("mean_hours_change"),
    )


def daily_surges(cleaned: DataFrame, window_days: int = 28) -> DataFrame:
    """Requests per issue category and calendar day, against the mean of the days before.

    ``usual_requests`` counts days without requests as zero and is null until
    ``window_days`` days have passed since the first request of any category.
    The windows run over the daily counts, at most one row per category and day.
    """
    days = cleaned.groupBy("issue_category", dates.civil_date("creation_timestamp").alias("day")).agg(_count().alias("requests"))
    number = F.unix_date("day")
    before = Window.partitionBy("issue_category").orderBy(number).rangeBetween(-window_days, -1)
    first = F.min(number).over(Window.partitionBy(F.lit(0)))
    usual = F.coalesce(F.sum("requests").over(before), F.lit(0)) / F.lit(float(window_days))
    found = days.withColumn("usual_requests", F.when(number - first >= window_days, usual))
    return found.withColumn("surge_ratio", F.try_divide(F.col("requests").cast("double"), F.col("usual_requests")))


def meridiem_effect(complete: DataFrame) -> DataFrame:
    """Requests and mean hours per complaint type, with dates read fully and without their AM/PM marker.

    Takes complete rows whose dates are still text; both readings come from one pass.
    """
    timed = add_timestamps(complete, ignore_meridiem=True)
    full = (F.col("closing_clock") - F.col("creation_clock")) / F.lit(3600.0)
    unmarked = (F.col("closing_timestamp") - F.col("creation_timestamp")) / F.lit(3600.0)
    hours = timed.select("complaint_type", F.when(full > 0, full).alias("full"), F.when(unmarked > 0, unmarked).alias("unmarked"))
    return hours.where("full is not null or unmarked is not null").groupBy("complaint_type").agg(
        F.count("full").alias("requests"), F.avg("full").alias("mean_hours"),
        F.count("unmarked").alias("unmarked_requests"), F.avg("unmarked").alias("unmarked_mean_hours"),
    )


def volume_cube(cleaned: DataFrame) -> DataFrame:
    """Requests by borough, issue category and year of creation, with all subtotals and the grand total.

    ``summed_over`` names the columns that a row sums over, so that requests
    without a borough stay apart from totals over all boroughs. Rows are counted
    before they are repeated for each combination.
    """
    columns = ["borough", "issue_category", "creation_year"]
    years = cleaned.withColumn("creation_year", dates.year_of("creation_timestamp"))
    counts = years.groupBy(*columns).agg(_count().alias("requests"))
    summed = F.concat_ws(",", *[F.when(F.grouping(c) == 1, F.lit(c)) for c in columns])
    return counts.cube(*columns).agg(summed.alias("summed_over"), F.sum("requests").alias("requests")).select("summed_over", *columns, "requests")
