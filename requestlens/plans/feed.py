"""Request versions and the status feed, batch and streaming, over a folder's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from requestlens.operators import feed_history, versions
from requestlens.plans import inputs
from requestlens.session import output_path
from requestlens.sources import tables
from requestlens.streaming import status_feed


def latest_request_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return one row per request: its most recent snapshot."""
    latest = versions.latest_request_versions(inputs.raw_requests(spark, folder))
    path = output_path(spark, "request_versions", fresh=True)
    tables.write_table(latest, path, "error")
    return spark.read.parquet(path)


def open_request_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Requests of listed types still open at each month end, per borough and type."""
    return versions.open_request_backlog(
        inputs.raw_requests(spark, folder), inputs.taxonomy(spark, folder), inputs.zip_ranges(spark, folder)
    )


def agency_closure_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency and month, the share of requests closed within a week of their creation."""
    return versions.agency_closure_rate(inputs.raw_requests(spark, folder))


def feed_latency_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per sending system, how late status messages arrive after their action."""
    return versions.feed_latency_report(inputs.status_updates(spark, folder))


def status_at_month_end(spark: SparkSession, folder: str) -> DataFrame:
    """What the feed had told about each request by each month's end."""
    return feed_history.status_at_month_end(inputs.raw_requests(spark, folder), inputs.status_updates(spark, folder))


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per agency, how requests move between statuses and how long they stay in each."""
    return feed_history.status_transitions(inputs.raw_requests(spark, folder), inputs.status_updates(spark, folder))


def reconcile_feed_with_export(spark: SparkSession, folder: str) -> DataFrame:
    """Requests on whose closing the feed and the export disagree."""
    return feed_history.reconcile_feed(inputs.raw_requests(spark, folder), inputs.status_updates(spark, folder))


def merge_feed_into_table(spark: SparkSession, table_path: str, updates: DataFrame, out_path: str,
                          quarantine_path: str) -> DataFrame:
    """Merge the feed into a stored request table by key, writing the new version
    to ``out_path`` and messages for unknown keys to ``quarantine_path``."""
    stored = spark.read.parquet(table_path)
    tables.write_table(versions.unknown_key_messages(stored, updates), quarantine_path, "overwrite")
    tables.write_table(versions.merge_status_updates(stored, updates), out_path, "error")
    return spark.read.parquet(out_path)


def upsert_status_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's status and closing after merging the status feed."""
    stored = output_path(spark, "request_table", fresh=True)
    tables.write_table(versions.latest_request_versions(inputs.raw_requests(spark, folder)), stored, "error")
    merged = merge_feed_into_table(
        spark, stored, inputs.status_updates(spark, folder),
        output_path(spark, "request_table_merged", fresh=True), output_path(spark, "feed_quarantine", fresh=True),
    )
    return merged.select("unique_key", "status", "closed_date", "resolution_action_updated_date", "last_update_id")


def _feed_source(folder: str) -> str:
    # The file source wants a folder or a glob; this one matches the table alone.
    return inputs.table_path(folder, "{request_updates}")


def stream_status_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into a current-status table and return it once all has arrived."""
    schema = inputs.status_updates(spark, folder).schema
    base = output_path(spark, "status_stream", fresh=True)
    query = status_feed.start_upsert(
        status_feed.current_status(status_feed.read_feed(spark, _feed_source(folder), schema)),
        f"{base}/table", f"{base}/checkpoint", status_feed.STATUS_KEYS,
    )
    query.awaitTermination()
    return status_feed.status_table(spark, f"{base}/table")


def stream_hourly_closures(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into closures per event hour and return the final counts."""
    schema = inputs.status_updates(spark, folder).schema
    base = output_path(spark, "closure_stream", fresh=True)
    query = status_feed.start_upsert(
        status_feed.closures_by_hour_and_key(status_feed.read_feed(spark, _feed_source(folder), schema)),
        f"{base}/table", f"{base}/checkpoint", status_feed.CLOSURE_KEYS,
    )
    query.awaitTermination()
    return status_feed.hourly_closures(spark, f"{base}/table")
