"""The cleaning rules on made-up rows, one rule per case."""

import pytest
from pyspark.sql import functions as F

from requestlens.config import CLEANED_COLUMNS, CleaningRules
from requestlens.functions.names import normalize_name, normalized_names
from requestlens.operators import cleaning, profiling
from requestlens.sources.lookups import Taxonomy, ZipRanges
from tests.conftest import raw_frame

TAXONOMY = Taxonomy.default()
RANGES = ZipRanges.default()


def clean(spark, rows):
    out = cleaning.clean_requests(raw_frame(spark, rows), TAXONOMY, RANGES).orderBy(F.col("unique_key").cast("int"))
    return out.collect()


def test_base_row(spark):
    (row,) = clean(spark, [{}])
    assert row.time_to_resolve_in_hrs == 2.5
    assert (row.creation_month, row.creation_day, row.creation_hour) == (3, 4, 9)
    assert (row.closing_hour, row.borough, row.city) == (11, "BROOKLYN", "BROOKLYN")
    assert row.issue_category == "NOISE_ISSUES"
    assert (row.creation_time, row.closing_time) == ("09:00:00 AM", "11:30:00 AM")
    assert row.latitude == 40.69 and row.longitude == -73.99


@pytest.mark.parametrize(
    "change, hours, hour",
    [
        ({"closed_date": "03/04/2019 02:00:00 PM"}, 5.0, 9),
        ({"created_date": "03/04/2019 12:30:00 AM"}, 11.0, 0),
        ({"created_date": "03/03/2019 12:30:00 PM"}, 23.0, 12),
        ({"created_date": "25/02/2019 11:30:00 AM"}, 168.0, 11),
        ({"created_date": "03/03/2019 14:00:00"}, 21.5, 14),
    ],
)
def test_meridiem_and_layouts(spark, change, hours, hour):
    (row,) = clean(spark, [change])
    assert row.time_to_resolve_in_hrs == hours
    assert row.creation_hour == hour


def test_day_first_gives_true_month_and_day(spark):
    (row,) = clean(spark, [{"created_date": "25/02/2019 11:30:00 AM"}])
    assert (row.creation_month, row.creation_day) == (2, 25)


@pytest.mark.parametrize(
    "change",
    [
        {"closed_date": "03/04/2019 09:00:00 AM"},
        {"closed_date": None},
        {"closed_date": ""},
        {"closed_date": "soon"},
        {"incident_zip": "N/A"},
        {"incident_zip": None},
        {"incident_zip": "83"},
        {"latitude": None},
        {"complaint_type": "noise"},
        {"complaint_type": "Noise "},
        {"complaint_type": "Graffiti"},
        {"city": None, "incident_zip": "10450"},
        {"city": None, "incident_zip": "10475"},
        {"city": ""},
        {"created_date": "2019-03-04T09:00:00.000"},
    ],
)
def test_dropped_rows(spark, change):
    assert clean(spark, [change]) == []


def test_zip_rules(spark):
    rows = clean(spark, [{"incident_zip": "11201-1234"}, {"incident_zip": "00083"}])
    assert [r.incident_zip for r in rows] == ["11201", "00083"]


def test_imputation(spark):
    rows = clean(
        spark,
        [
            {"city": None, "borough": None, "incident_zip": "10451"},
            {"borough": "Unspecified"},
            {"borough": None, "incident_zip": "11101"},
            {"longitude": None},
        ],
    )
    assert (rows[0].city, rows[0].borough) == ("BRONX", "BRONX")
    assert rows[1].borough == "UNSPECIFIED"
    assert rows[2].borough is None
    assert rows[3].longitude is None


def test_duplicates_survive_and_columns_fixed(spark):
    rows = cleaning.clean_requests(raw_frame(spark, [{}, {}]), TAXONOMY, RANGES)
    assert rows.columns == list(CLEANED_COLUMNS)
    assert rows.count() == 2


def test_session_zone_does_not_matter(spark):
    # 01:00 to 04:00 on a daylight-saving morning is three wall-clock hours.
    change = {"created_date": "03/10/2019 01:00:00 AM", "closed_date": "03/10/2019 04:00:00 AM"}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        (row,) = clean(spark, [change])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.time_to_resolve_in_hrs == 3.0
    assert row.creation_hour == 1


def test_overlapping_ranges_fail():
    with pytest.raises(ValueError):
        ZipRanges((("A", 100, 200), ("B", 150, 300)))
    ZipRanges((("A", 100, 200), ("B", 199, 300)))


def test_type_with_two_categories_fails():
    with pytest.raises(ValueError):
        Taxonomy.from_pairs([("Noise", "A"), ("Noise", "B")])


def test_name_normalization():
    assert normalize_name("X Coordinate (State Plane)") == "x_coordinate_state_plane"
    assert normalize_name("Incident Zip") == "incident_zip"
    assert normalize_name(normalize_name("Incident Zip")) == "incident_zip"
    with pytest.raises(ValueError):
        normalized_names(["Incident Zip", "incident_zip"])


def test_sparse_columns(spark):
    df = spark.createDataFrame([("a", None), ("b", "x"), ("c", "y"), ("d", "z")], "k string, v string")
    report = {r.column_name: r.dropped for r in profiling.sparse_column_report(df, 0.25).collect()}
    assert report == {"k": False, "v": True}
    five = spark.createDataFrame([("a", None), ("b", "x"), ("c", "y"), ("d", "z"), ("e", "w")], "k string, v string")
    assert not any(r.dropped for r in profiling.sparse_column_report(five, 0.25).collect())
    empty = spark.createDataFrame([], "k string, v string")
    pruned, dropped = profiling.drop_sparse_columns(empty)
    assert dropped == [] and pruned.columns == ["k", "v"]


def test_blank_and_na_are_not_missing(spark):
    df = spark.createDataFrame([(" ",), ("N/A",), ("",), (None,)], "v string")
    (row,) = profiling.missing_counts(df).collect()
    assert (row.missing, row.present) == (2, 2)


def test_rejections_cover_every_dropped_row(spark):
    rows = [{}, {"complaint_type": "Graffiti"}, {"latitude": None}, {"closed_date": "03/04/2019 08:00:00 AM"}]
    raw = raw_frame(spark, rows)
    reasons = {r.unique_key: r.reason for r in profiling.rejected_requests(raw, TAXONOMY, RANGES).collect()}
    assert reasons == {"2": "type", "3": "incomplete", "4": "duration"}
    counts = [r.rows for r in profiling.row_counts(raw, TAXONOMY, RANGES).orderBy("stage_order").collect()]
    assert counts == [4, 3, 2, 1]


@pytest.mark.parametrize(
    "change, kept_hours",
    [
        ({}, 2.5),
        ({"closed_date": "03/04/2019 02:00:00 PM"}, None),
        ({"created_date": "03/04/2019 12:30:00 AM"}, None),
        ({"created_date": "03/03/2019 12:30:00 PM"}, 23.0),
    ],
)
def test_ignoring_meridiem_reads_the_clock_face(spark, change, kept_hours):
    rules = CleaningRules(ignore_meridiem=True)
    rows = cleaning.clean_requests(raw_frame(spark, [change]), TAXONOMY, RANGES, rules).collect()
    if kept_hours is None:
        assert rows == []
    else:
        (row,) = rows
        assert row.time_to_resolve_in_hrs == kept_hours


def test_ignoring_meridiem_keeps_true_hours_of_day(spark):
    rules = CleaningRules(ignore_meridiem=True)
    change = {"created_date": "03/04/2019 01:00:00 PM", "closed_date": "03/04/2019 03:00:00 PM"}
    (row,) = cleaning.clean_requests(raw_frame(spark, [change]), TAXONOMY, RANGES, rules).collect()
    assert (row.time_to_resolve_in_hrs, row.creation_hour, row.closing_hour) == (2.0, 13, 15)
    assert "creation_clock" not in row.asDict()


def test_reports_split_by_year_sum_to_the_pooled_report(spark, small):
    from requestlens.operators import trends
    from requestlens.plans import inputs
    from requestlens.sources.tables import with_creation_year

    cleaned = with_creation_year(inputs.cleaned_requests(spark, small))
    pooled = {(r.issue_category, r.period, r.value): r.requests for r in trends.calendar_volume_report(cleaned).collect()}
    per_year = {}
    for r in trends.calendar_volume_report(cleaned, by=["creation_year"]).collect():
        key = (r.issue_category, r.period, r.value)
        per_year[key] = per_year.get(key, 0) + r.requests
    assert per_year == pooled
    yearly = trends.resolution_time_report(cleaned, by=["creation_year"])
    assert yearly.columns[0] == "creation_year"
    assert yearly.where("scope = 'ALL'").groupBy().sum("requests").first()[0] == cleaned.count()


def test_borough_exactly_at_threshold_is_not_major(spark):
    from requestlens.operators import trends

    rows = [{"borough": "Bronx", "incident_zip": "10451"}] * 3 + [{}] * 2
    cleaned = cleaning.clean_requests(raw_frame(spark, rows), TAXONOMY, RANGES)
    majors = {r.borough: r.requests for r in trends.major_boroughs(cleaned, min_count=2).collect()}
    assert majors == {"BRONX": 3}
    report = {(r.scope, r.complaint_type) for r in trends.complaint_type_report(cleaned, 2).collect()}
    assert report == {("ALL", "Noise"), ("BRONX", "Noise")}
