"""Queries compared with independent DuckDB statements over the same tables."""

import pytest

from requestlens.plans import (
    cleaning, cleaning_sql, clusters, clusters_sql, feed, feed_sql, models, patterns, patterns_sql, trends, trends_sql,
)
from tests.compare import assert_same_rows

CASES = [
    (cleaning.clean_service_requests, cleaning_sql.CLEANED_REQUESTS_SQL),
    (cleaning.load_cleaned_requests, cleaning_sql.LOAD_CLEANED_REQUESTS_SQL),
    (cleaning.parsed_timestamps, cleaning_sql.PARSED_TIMESTAMPS_SQL),
    (cleaning.read_raw_requests_query, cleaning_sql.READ_RAW_REQUESTS_SQL),
    (cleaning.normalize_names, cleaning_sql.NORMALIZE_NAMES_SQL),
    (cleaning.drop_unused_columns, cleaning_sql.DROP_COLUMNS_SQL),
    (cleaning.missing_counts, cleaning_sql.MISSING_COUNTS_SQL),
    (cleaning.sparse_columns, cleaning_sql.DROP_SPARSE_COLUMNS_SQL),
    (cleaning.categorized_requests, cleaning_sql.CATEGORIZE_REQUESTS_SQL),
    (cleaning.complete_requests, cleaning_sql.DROP_INCOMPLETE_SQL),
    (cleaning.positive_duration_requests, cleaning_sql.KEEP_POSITIVE_DURATION_SQL),
    (cleaning.resolution_hours, cleaning_sql.RESOLUTION_HOURS_SQL),
    (cleaning.months_and_days, cleaning_sql.MONTH_AND_DAY_SQL),
    (cleaning.hours_of_day, cleaning_sql.HOUR_OF_DAY_SQL),
    (cleaning.times_of_day, cleaning_sql.TIME_OF_DAY_TEXT_SQL),
    (cleaning.uppercased_areas, cleaning_sql.UPPERCASE_COLUMNS_SQL),
    (cleaning.normalized_zips, cleaning_sql.NORMALIZE_ZIP_SQL),
    (cleaning.imputed_areas, cleaning_sql.IMPUTE_AREA_FROM_ZIP_SQL),
    (cleaning.zip_labels, cleaning_sql.ZIP_LABELS_SQL),
    (cleaning.canonical_requests, cleaning_sql.SELECT_CANONICAL_SQL),
    (cleaning.sliced_requests, cleaning_sql.SLICE_REQUESTS_SQL),
    (cleaning.text_round_trip_casts, cleaning_sql.CAST_COLUMNS_SQL),
    (cleaning.creation_years, cleaning_sql.CREATION_YEAR_SQL),
    (cleaning.month_labels, cleaning_sql.MONTH_LABELS_SQL),
    (cleaning.write_cleaned_table, cleaning_sql.WRITE_CLEANED_TABLE_SQL),
    (cleaning.stage_row_counts, cleaning_sql.ROW_COUNTS_SQL),
    (cleaning.quarantine_rejected_requests, cleaning_sql.QUARANTINE_REJECTED_REQUESTS_SQL),
    (trends.type_counts, trends_sql.TYPE_COUNTS_SQL),
    (lambda s, f: trends.major_boroughs(s, f, 60), trends_sql.major_boroughs_sql(60)),
    (lambda s, f: trends.borough_type_counts(s, f, 60), trends_sql.borough_type_counts_sql(60)),
    (lambda s, f: trends.complaint_type_report(s, f, 60), trends_sql.complaint_type_report_sql(60)),
    (trends.calendar_volume_report, trends_sql.CALENDAR_VOLUME_REPORT_SQL),
    (trends.hourly_volume, trends_sql.HOURLY_VOLUME_SQL),
    (trends.daily_volume, trends_sql.DAILY_VOLUME_SQL),
    (trends.monthly_volume, trends_sql.MONTHLY_VOLUME_SQL),
    (trends.distinct_values, trends_sql.DISTINCT_VALUES_SQL),
    (trends.resolution_by_type, trends_sql.RESOLUTION_BY_TYPE_SQL),
    (trends.resolution_by_agency_type, trends_sql.RESOLUTION_BY_AGENCY_TYPE_SQL),
    (trends.resolution_time_report, trends_sql.RESOLUTION_TIME_REPORT_SQL),
    (trends.grouped_series, trends_sql.GROUPED_SERIES_BY_BOROUGH_SQL),
    (trends.year_over_year, trends_sql.YEAR_OVER_YEAR_SQL),
    (trends.popular_types, trends_sql.popular_types_sql(13)),
    (trends.peaks_per_group, trends_sql.peaks_per_group_sql(3)),
    (trends.distinct_zips_per_type, trends_sql.DISTINCT_ZIPS_PER_TYPE_SQL),
    (trends.union_years, trends_sql.UNION_YEARS_SQL),
    (trends.resolution_by_channel, trends_sql.RESOLUTION_BY_CHANNEL_SQL),
    (trends.monthly_resolution_trend, trends_sql.MONTHLY_RESOLUTION_TREND_SQL),
    (trends.repeat_problem_rate, trends_sql.REPEAT_PROBLEM_RATE_SQL),
    (models.train_test_split, trends_sql.TRAIN_TEST_SPLIT_SQL),
    (models.one_hot_encode, trends_sql.ONE_HOT_ENCODE_SQL),
    (models.read_feature_table, trends_sql.READ_FEATURE_TABLE_SQL),
    (clusters.zip_type_counts, clusters_sql.ZIP_TYPE_COUNTS_SQL),
    (clusters.zip_type_grid, clusters_sql.ZIP_TYPE_GRID_SQL),
    (clusters.dense_zip_type_counts, clusters_sql.DENSE_ZIP_TYPE_COUNTS_SQL),
    (clusters.zip_profiles, clusters_sql.ZIP_PROFILES_SQL),
    (clusters.zip_count_maps, clusters_sql.ZIP_COUNT_MAPS_SQL),
    (clusters.largest_zip_type_count, clusters_sql.LARGEST_ZIP_TYPE_COUNT_SQL),
    (clusters.profile_vectors, clusters_sql.PROFILE_VECTORS_SQL),
    (clusters.scale_profiles, clusters_sql.SCALE_PROFILES_SQL),
    (clusters.sample_rows, clusters_sql.SAMPLE_ROWS_SQL),
    (feed.latest_request_versions, feed_sql.LATEST_REQUEST_VERSIONS_SQL),
    (feed.upsert_status_updates, feed_sql.UPSERT_STATUS_UPDATES_SQL),
    (feed.stream_status_updates, feed_sql.STREAM_STATUS_UPDATES_SQL),
    (feed.stream_hourly_closures, feed_sql.STREAM_HOURLY_CLOSURES_SQL),
    (feed.open_request_backlog, feed_sql.OPEN_REQUEST_BACKLOG_SQL),
    (feed.status_at_month_end, feed_sql.STATUS_AT_MONTH_END_SQL),
    (feed.status_transitions, feed_sql.STATUS_TRANSITIONS_SQL),
    (feed.reconcile_feed_with_export, feed_sql.RECONCILE_FEED_SQL),
    (trends.volume_cube, patterns_sql.VOLUME_CUBE_SQL),
    (patterns.closing_time_curve, patterns_sql.CLOSING_TIME_CURVE_SQL),
    (patterns.request_hotspots, patterns_sql.REQUEST_HOTSPOTS_SQL),
    (patterns.complaint_bursts, patterns_sql.COMPLAINT_BURSTS_SQL),
    (patterns.volume_forecast, patterns_sql.VOLUME_FORECAST_SQL),
    (patterns.address_matches, patterns_sql.ADDRESS_MATCHES_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("query, sql", CASES, ids=[f"case{i}" for i in range(len(CASES))])
def test_query_matches_sql(spark, data_root, scale, query, sql):
    folder = f"{data_root}/{scale}"
    assert_same_rows(query(spark, folder), folder, sql)


def test_dense_counts_for_one_month(spark, small):
    sql = clusters_sql.DENSE_ZIP_TYPE_COUNTS_SQL.replace(
        "WITH cleaned AS (", "WITH cleaned0 AS ("
    ).replace(
        "),\n listed AS", "), cleaned AS (SELECT * FROM cleaned0 WHERE creation_month = 3),\n listed AS", 1
    )
    assert_same_rows(clusters.dense_zip_type_counts(spark, small, month=3), small, sql)


def test_grouped_series_mean_by_type(spark, small):
    sql = f"""WITH cleaned AS ({cleaning_sql.CLEANED_REQUESTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY complaint_type COLLATE C ASC NULLS FIRST) AS INTEGER) AS position,
       complaint_type AS key, avg(time_to_resolve_in_hrs) AS value
FROM cleaned GROUP BY complaint_type"""
    df = trends.grouped_series(spark, small, x="complaint_type", measure="mean")
    assert_same_rows(df, small, sql)
