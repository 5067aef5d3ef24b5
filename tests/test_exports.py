"""Jobs over CSV files and successive deliveries, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from requestlens.config import RAW_COLUMNS
from requestlens.operators import cleaning, trends
from requestlens.sources.lookups import Taxonomy, ZipRanges
from requestlens.sources.raw import text_schema

REQUEST = {
    "created_date": "03/04/2019 09:00:00 AM", "closed_date": "03/04/2019 02:00:00 PM", "agency": "AAA",
    "complaint_type": "PLUMBING", "incident_zip": "11226", "city": "Brooklyn", "borough": "BROOKLYN",
    "status": "Closed", "latitude": "40.65", "longitude": "-73.95",
}


def raw_rows(spark, *changes):
    """One raw row per dict of changes to the made-up request."""
    rows = [[{**REQUEST, **c}.get(name) for name in RAW_COLUMNS] for c in changes]
    return spark.createDataFrame(rows, text_schema(RAW_COLUMNS))


def write_csv(df, path, names):
    df.toDF(*names).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return path


def cleaned(raw):
    return cleaning.clean_requests(raw, Taxonomy.default(), ZipRanges.default())


def test_afternoon_closing_counts_only_in_the_full_reading(spark):
    rows = raw_rows(spark, {"unique_key": "1"}, {"unique_key": "2", "closed_date": "03/05/2019 02:00:00 PM"})
    complete = cleaning.complete_listed_requests(rows, Taxonomy.default(), ZipRanges.default())
    (row,) = trends.meridiem_effect(complete).collect()
    assert tuple(row) == ("PLUMBING", 2, 17.0, 1, 17.0)


def test_surges_compare_with_the_days_before(spark):
    day = 86_400
    rows = [("A", 0)] * 14 + [("A", 27 * day)] * 2 + [("A", 28 * day)] * 3 + [("B", 28 * day + 5)] + [("A", 29 * day)]
    table = spark.createDataFrame(rows, "issue_category string, creation_timestamp long")
    found = {
        (r.issue_category, r.n): (r.requests, r.usual_requests, r.surge_ratio)
        for r in trends.daily_surges(table).withColumn("n", F.unix_date("day")).collect()
    }
    assert found == {
        ("A", 0): (14, None, None), ("A", 27): (2, None, None), ("A", 28): (3, 16 / 28, 3 / (16 / 28)),
        ("B", 28): (1, 0.0, None), ("A", 29): (1, 5 / 28, 1 / (5 / 28)),
    }
