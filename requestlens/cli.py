"""Command line: run one job over a folder of request tables.

    spark-submit requestlens/cli.py full_analysis s3://bucket/requests/2019
    python -m requestlens.cli resolution_time_report /data/requests --show 20
    python -m requestlens.cli analyze_csv_export /data/export_2019.csv --ignore-meridiem

The session comes from spark-submit (or the local default); results are
written under ``spark.checkpoint.dir`` by the jobs that write tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from requestlens.config import CleaningRules
from requestlens.plans import analysis, cleaning, clusters, exports, feed, models, trends

JOBS = {
    "clean_service_requests": cleaning.clean_service_requests,
    "quarantine_rejected_requests": cleaning.quarantine_rejected_requests,
    "row_counts": cleaning.stage_row_counts,
    "missing_counts": cleaning.missing_counts,
    "complaint_type_report": trends.complaint_type_report,
    "calendar_volume_report": trends.calendar_volume_report,
    "resolution_time_report": trends.resolution_time_report,
    "year_over_year": trends.year_over_year,
    "resolution_quantiles": trends.resolution_quantiles,
    "zip_clustering": clusters.zip_clustering,
    "resolution_time_models": models.resolution_time_models,
    "score_open_requests": models.score_open_requests,
    "latest_request_versions": feed.latest_request_versions,
    "upsert_status_updates": feed.upsert_status_updates,
    "stream_status_updates": feed.stream_status_updates,
    "full_analysis": analysis.full_analysis,
    "restart_analysis_run": analysis.restart_analysis_run,
    "clean_csv_export": exports.clean_csv_export,
    "analyze_csv_export": exports.analyze_csv_export,
    "analyze_cleaned_csv": exports.analyze_cleaned_csv,
}
# Jobs that can read dates without their AM/PM marker.
WITH_RULES = ("full_analysis", "clean_csv_export", "analyze_csv_export")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding service_requests, complaint_types, zip_ranges (and request_updates), or the CSV files of a *_csv job")
    parser.add_argument("--ignore-meridiem", action="store_true", help="read times without their AM/PM marker")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    args = parser.parse_args(argv)
    if args.ignore_meridiem and args.job not in WITH_RULES:
        parser.error(f"--ignore-meridiem works with {', '.join(WITH_RULES)}")
    options = {"rules": CleaningRules(ignore_meridiem=True)} if args.ignore_meridiem else {}
    spark = (
        SparkSession.builder.appName(f"requestlens-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    JOBS[args.job](spark, args.folder, **options).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
