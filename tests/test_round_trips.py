"""Stored tables read back exactly, runs follow their inputs, and late feed messages count. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from requestlens.operators import clustering, features, regression, versions
from requestlens.plans import cleaning, feed, feed_sql, inputs, models
from requestlens.sources import tables
from requestlens.sources.lookups import Taxonomy, ZipRanges
from requestlens.streaming import status_feed
from tests.compare import assert_same_rows
from tests.conftest import raw_frame


def _folder(spark, scratch, rows):
    raw_frame(spark, rows).write.mode("overwrite").parquet(f"{scratch}/service_requests.parquet")
    spark.createDataFrame([("Noise", "NOISE_ISSUES", "NYPD")], "complaint_type string, issue_category string, agency string").write.mode(
        "ignore"
    ).parquet(f"{scratch}/complaint_types.parquet")
    spark.createDataFrame([("BROOKLYN", 11200, 11257)], "borough string, zip_low int, zip_high int").write.mode("ignore").parquet(
        f"{scratch}/zip_ranges.parquet"
    )
    return scratch


def test_csv_keeps_empty_text_nulls_line_breaks_and_markers(spark, scratch):
    rows = [("a", ""), ("b", None), ("c", "two\nlines"), ("d", "\\N"), ("e", "\\\\N"), ("f", ' say "so" ')]
    tables.write_table(spark.createDataFrame(rows, "k string, v string"), f"{scratch}/t", "error", "csv")
    assert sorted(map(tuple, tables.read_text_table(spark, f"{scratch}/t").collect())) == rows


def test_no_surviving_or_rejected_row_gives_empty_tables(spark, scratch):
    folder = _folder(spark, scratch, [{"complaint_type": "Other"}])
    assert cleaning.write_cleaned_table(spark, folder).count() == 0
    assert cleaning.clean_service_requests(spark, folder).count() == 0
    kept = _folder(spark, f"{scratch}/kept", [{}])
    assert cleaning.quarantine_rejected_requests(spark, kept).count() == 0


def test_training_follows_a_replaced_export(spark, scratch):
    folder = _folder(spark, scratch, [{} for _ in range(5)])
    assert models.training_vectors(spark, folder).count() == 5
    _folder(spark, scratch, [{} for _ in range(9)])
    assert models.training_vectors(spark, folder).count() == 9


def test_encoder_takes_empty_values_and_columns_without_any(spark):
    schema = (
        "unique_key string, creation_month int, creation_day int, creation_hour int, agency string, borough string,"
        " complaint_type string, open_data_channel_type string, time_to_resolve_in_hrs double, split string"
    )
    rows = spark.createDataFrame(
        [("1", 1, 2, 3, "A", "", "Noise", None, 5.0, "train"), ("2", 1, 2, 3, "A", "X", "Noise", None, 6.0, "train")], schema
    )
    names = features.slot_names(features.fit_encoder(rows))
    assert "borough=" in names and "borough=X" in names
    assert not any(n.startswith("open_data_channel_type") for n in names)


def test_late_messages_are_kept_and_other_tables_left_alone(spark, scratch):
    schema = "update_id long, unique_key string, status string, closed_date string, resolution_action_updated_date string, source string, received_at timestamp"

    def message(i, day):
        return (i, str(i), " Closed\t", None, f"01/{day:02d}/2020 09:00:00 AM", "web", None)

    def land(name, rows):
        df = spark.createDataFrame(rows, schema).withColumn("received_at", F.to_timestamp(F.substring("resolution_action_updated_date", 1, 10), "MM/dd/yyyy"))
        df.write.mode("append").parquet(f"{scratch}/{name}.parquet")

    land("request_updates_backup", [message(99, 3)])
    for rows in ([message(1, 28)], [message(2, 5), message(1, 28)]):
        land("request_updates", rows)
        stream = status_feed.read_feed(spark, feed._feed_source(scratch), inputs.status_updates(spark, scratch).schema)
        status_feed.start_upsert(
            status_feed.current_status(stream), f"{scratch}/out", f"{scratch}/state", status_feed.STATUS_KEYS
        ).awaitTermination()
    found = {r.unique_key: r.messages for r in status_feed.status_table(spark, f"{scratch}/out").collect()}
    assert found == {"1": 1, "2": 1}


def test_backlog_ends_with_the_last_creation(spark):
    rows = [{"closed_date": "01/01/9999 10:00:00 AM"}, {"created_date": "05/04/2019 09:00:00 AM", "closed_date": None}]
    backlog = versions.open_request_backlog(
        raw_frame(spark, rows), Taxonomy.from_pairs([("Noise", "N")]), ZipRanges((("BROOKLYN", 11200, 11257),))
    )
    assert sorted(str(r.month_end) for r in backlog.collect()) == ["2019-03-31", "2019-04-30", "2019-05-31"]


def test_equal_labels_have_no_r2(spark):
    predictions = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double")
    assert regression.regression_metrics(predictions, "linear").first().r2 is None


def test_a_large_taxonomy_works(spark):
    types = spark.range(10_001).select(F.concat(F.lit("Type "), "id").alias("complaint_type"), F.lit("N").alias("issue_category"))
    taxonomy = Taxonomy.from_table(types)
    assert types.where(taxonomy.is_listed(F.col("complaint_type"))).count() == 10_001


def test_kmeans_that_does_not_settle_fails(spark):
    data = spark.createDataFrame([([float(i % 7), float(i)],) for i in range(40)], "features array<double>")
    with pytest.raises(RuntimeError):
        clustering.fit_kmeans(data, 5, 1, max_iter=1)


def test_closure_rate_counts_open_and_slow_requests(spark, small):
    week = {"created_date": "03/01/2019 09:00:00 AM"}
    rows = [
        {**week, "closed_date": "03/08/2019 09:00:00 AM"},
        {**week, "closed_date": "03/08/2019 09:00:01 AM"},
        {**week, "closed_date": None},
        {**week, "closed_date": "02/01/2019 09:00:00 AM"},
    ]
    row = versions.agency_closure_rate(raw_frame(spark, rows)).first()
    assert (row.requests, row.closed_within_week, row.closure_rate) == (4, 1, 0.25)
    assert_same_rows(feed.agency_closure_rate(spark, small), small, feed_sql.AGENCY_CLOSURE_RATE_SQL)
