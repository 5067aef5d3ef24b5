"""Readers, writers and the shape of the cleaning plan."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from requestlens.config import RAW_COLUMNS
from requestlens.operators import cleaning
from requestlens.plans import inputs
from requestlens.sources import tables
from requestlens.sources.lookups import Taxonomy, ZipRanges
from requestlens.sources.raw import MissingColumnsError, read_raw_requests
from tests.conftest import raw_frame


def _write_csv(path, header, rows):
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def test_csv_export_reads_as_text(spark, scratch):
    # A made-up two-row export with export-style headers, a quoted comma and doubled quotes.
    header = ["Unique Key", "Created Date", "Closed Date", "Agency", "Complaint Type", "Incident Zip",
              "City", "Borough", "Latitude", "Descriptor"]
    rows = [
        ["1", "03/04/2019 09:00:00 AM", "", "NYPD", "Noise", "00083", " Brooklyn ", "BROOKLYN", "40.69",
         '"Loud ""music"", late"'],
        ["2", "03/04/2019 09:00:00 AM", "03/04/2019 10:00:00 AM", "NYPD", "Noise", "11201-1234", "", "", "", "x"],
    ]
    path = f"{scratch}/export.csv"
    _write_csv(path, header, rows)
    df = read_raw_requests(spark, path, fmt="csv")
    assert df.columns == list(RAW_COLUMNS)
    got = {r.unique_key: r for r in df.collect()}
    assert got["1"].descriptor == 'Loud "music", late'
    assert got["1"].incident_zip == "00083" and got["1"].city == " Brooklyn "
    assert got["1"].closed_date is None and got["2"].latitude is None
    assert got["1"].street_name is None


def test_missing_required_column_fails(spark, scratch):
    path = f"{scratch}/partial.csv"
    _write_csv(path, ["Unique Key", "Created Date"], [["1", "03/04/2019 09:00:00 AM"]])
    with pytest.raises(MissingColumnsError):
        read_raw_requests(spark, path, fmt="csv")


def test_cleaned_text_round_trip_keeps_values(spark, scratch):
    cleaned = cleaning.clean_requests(
        raw_frame(spark, [{"incident_zip": "00083", "agency_name": "Police "}, {}]), Taxonomy.default(), ZipRanges.default()
    )
    path = f"{scratch}/cleaned_csv"
    tables.write_table(cleaned, path, "error", "csv")
    back = tables.load_cleaned_requests(spark, path, "csv")
    assert back.dtypes == cleaned.dtypes
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cleaned.collect()))


def test_zip_written_as_number_reads_as_five_digits(spark, scratch):
    cleaned = cleaning.clean_requests(raw_frame(spark, [{}]), Taxonomy.default(), ZipRanges.default())
    as_float = cleaned.withColumn("incident_zip", F.lit("11201.0"))
    path = f"{scratch}/float_zip"
    tables.write_table(as_float, path, "error", "csv")
    (row,) = tables.load_cleaned_requests(spark, path, "csv").collect()
    assert row.incident_zip == "11201"


def test_write_modes(spark, small, scratch):
    cleaned = inputs.cleaned_requests(spark, small)
    n = cleaned.count()
    path = f"{scratch}/by_year"
    tables.write_cleaned_table(cleaned, path, "overwrite")
    tables.write_cleaned_table(cleaned, path, "overwrite")
    assert spark.read.parquet(path).count() == n
    tables.write_cleaned_table(cleaned, path, "append")
    assert spark.read.parquet(path).count() == 2 * n
    with pytest.raises(Exception):
        tables.write_cleaned_table(cleaned, path, "error")
    years = {r.creation_year for r in spark.read.parquet(path).select("creation_year").distinct().collect()}
    assert years <= {2018, 2019}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_cleaning_is_one_scan_with_pushed_type_filter(spark, small):
    plan = _plan(inputs.cleaned_requests(spark, small))
    assert plan.count("FileScan parquet") == 1
    assert "PushedFilters: [In(complaint_type" in plan
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def _combines_before_shuffle(plan: str) -> bool:
    """The operator just below the exchange nearest the scan is a partial aggregate."""
    below = plan.rsplit("Exchange", 1)[1]
    return "partial_" in below.split("\n")[1] or "partial_" in below.split("\n")[2]


def test_zip_profiles_combine_before_the_shuffle(spark, small):
    from requestlens.plans import clusters

    assert _combines_before_shuffle(_plan(clusters.zip_profiles(spark, small)))


def test_latest_versions_combine_before_the_shuffle(spark, small):
    from requestlens.operators import versions

    latest = versions.latest_request_versions(inputs.raw_requests(spark, small))
    assert _combines_before_shuffle(_plan(latest))


def test_report_scopes_combine_before_the_shuffle(spark, small):
    from requestlens.operators import trends

    report = trends.complaint_type_report(inputs.cleaned_requests(spark, small))
    assert _combines_before_shuffle(_plan(report))


def test_command_line_runs_a_job(spark, small, capsys):
    from requestlens import cli

    cli.main(["row_counts", small, "--show", "4"])
    out = capsys.readouterr().out
    assert "positive_duration" in out and "listed_type" in out
