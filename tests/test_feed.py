"""Request versions, the feed merge and the streaming jobs."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from requestlens.operators import feed_history, versions
from requestlens.plans import feed, feed_sql, inputs
from requestlens.streaming import status_feed
from tests.compare import assert_same_rows
from tests.conftest import raw_frame


def test_merge_is_idempotent_and_order_free(spark, small):
    requests = versions.latest_request_versions(inputs.raw_requests(spark, small))
    updates = inputs.status_updates(spark, small)
    once = versions.merge_status_updates(requests, updates)
    twice = versions.merge_status_updates(once, updates)
    cols = ["unique_key", "status", "closed_date", "resolution_action_updated_date", "last_update_id"]
    assert sorted(map(tuple, once.select(cols).collect())) == sorted(map(tuple, twice.select(cols).collect()))
    shuffled = versions.merge_status_updates(requests, updates.orderBy(F.rand(7)).repartition(3))
    assert sorted(map(tuple, once.select(cols).collect())) == sorted(map(tuple, shuffled.select(cols).collect()))
    assert once.count() == requests.count()


def test_unknown_keys_are_quarantined(spark, small):
    requests = versions.latest_request_versions(inputs.raw_requests(spark, small))
    updates = inputs.status_updates(spark, small)
    unknown = versions.unknown_key_messages(requests, updates)
    known = requests.select("unique_key")
    assert unknown.join(known, "unique_key").count() == 0


def _arrival_chunks(spark, small, parts):
    """The feed cut into ``parts`` chunks in arrival order, as it would land."""
    feed_df = inputs.status_updates(spark, small)
    numbered = feed_df.withColumn("__n", F.ntile(parts).over(Window.orderBy("received_at", "update_id")))
    return feed_df.schema, [numbered.where(F.col("__n") == i).drop("__n") for i in range(1, parts + 1)]


def test_stream_restart_neither_loses_nor_repeats(spark, small, scratch):
    source = f"{scratch}/landing"
    schema, chunks = _arrival_chunks(spark, small, 4)
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"

    def land(i):
        chunks[i].coalesce(1).write.parquet(f"{source}/part{i}")

    def run():
        stream = status_feed.read_feed(spark, f"{source}/*/*.parquet", schema, max_files_per_trigger=1)
        q = status_feed.start_upsert(
            status_feed.current_status(stream), table, checkpoint, status_feed.STATUS_KEYS, compact_every=1
        )
        q.awaitTermination()

    land(0)
    land(1)
    run()
    run()  # a restart with nothing new must not repeat counts
    before = sorted(map(tuple, status_feed.status_table(spark, table).collect()))
    assert status_feed.compact(spark, table, status_feed.STATUS_KEYS) is not None
    assert sorted(map(tuple, status_feed.status_table(spark, table).collect())) == before
    land(2)
    land(3)
    run()
    result = status_feed.status_table(spark, table)
    assert_same_rows(result, small, feed_sql.STREAM_STATUS_UPDATES_SQL)
    status_feed.compact(spark, table, status_feed.STATUS_KEYS)
    assert_same_rows(status_feed.status_table(spark, table), small, feed_sql.STREAM_STATUS_UPDATES_SQL)


def test_a_few_changes_do_not_rewrite_the_snapshot(spark, scratch):
    write = status_feed._log_writer(f"{scratch}/table", ["k"], 1)
    batches = [[(k, 0) for k in range(6)], [(1, 1)], [(2, 2), (6, 2)], [(k, 3) for k in range(3)]]
    covered = []
    for number, rows in enumerate(batches):
        for _ in range(2):  # the second write replays the batch
            write(spark.createDataFrame(rows, "k int, v int"), number)
            covered.append(spark.read.parquet(f"{scratch}/table/snapshots").agg(F.max("upto")).first()[0])
    assert covered == [0, 0, 0, 0, 0, 0, 3, 3]
    found = dict(map(tuple, status_feed.read_upsert_table(spark, f"{scratch}/table", ["k"]).collect()))
    assert found == {0: 3, 1: 3, 2: 3, 3: 0, 4: 0, 5: 0, 6: 2}


def test_hourly_closures_stream_matches_batch(spark, small):
    assert_same_rows(feed.stream_hourly_closures(spark, small), small, feed_sql.STREAM_HOURLY_CLOSURES_SQL)


def test_backlog_counts_months_open(spark):
    from requestlens.config import RAW_COLUMNS
    from requestlens.sources.lookups import Taxonomy, ZipRanges

    # Made-up requests: one open from January through March, one still open
    # since February, one closed inside its own month, one with an unreadable closing.
    rows = [
        ("1", "01/10/2019 09:00:00 AM", "04/02/2019 09:00:00 AM", "Noise", "11201", "Brooklyn"),
        ("2", "02/10/2019 09:00:00 AM", None, "Noise", "11201", None),
        ("3", "03/10/2019 09:00:00 AM", "03/11/2019 09:00:00 AM", "Noise", "11201", "Brooklyn"),
        ("4", "03/10/2019 09:00:00 AM", "2019-04-01T00:00:00.000", "Noise", "11201", "Brooklyn"),
    ]
    cols = ["unique_key", "created_date", "closed_date", "complaint_type", "incident_zip", "borough"]
    full = [tuple(dict(zip(cols, r)).get(c) for c in RAW_COLUMNS) for r in rows]
    raw = spark.createDataFrame(full, ", ".join(f"{c} string" for c in RAW_COLUMNS))
    out = versions.open_request_backlog(raw, Taxonomy.default(), ZipRanges.default())
    got = {(str(r.month_end), r.borough): r.open_requests for r in out.collect()}
    assert got == {("2019-01-31", "BROOKLYN"): 1, ("2019-02-28", "BROOKLYN"): 2, ("2019-03-31", "BROOKLYN"): 2}


def test_feed_latency_by_brute_force(spark, small):
    import numpy as np

    from requestlens.functions.dates import epoch_seconds

    feed_df = inputs.status_updates(spark, small)
    arrival = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', received_at)")
    rows = (
        feed_df.dropDuplicates(["update_id"])
        .select("source", ((arrival - epoch_seconds("resolution_action_updated_date")) / 3600.0).alias("d"))
        .where("d IS NOT NULL").collect()
    )
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r.d)
    report = {r.source: r for r in versions.feed_latency_report(feed_df).collect()}
    assert set(report) == set(by_source)
    for source, values in by_source.items():
        v, r = np.sort(np.array(values)), report[source]
        n = len(v)
        assert r.messages == n
        assert np.isclose(r.mean_delay_hours, v.mean()) and np.isclose(r.max_delay_hours, v.max())
        assert np.isclose(r.late_share, (v > 24).mean())
        for q, got in ((0.5, r.p50_delay_hours), (0.9, r.p90_delay_hours)):
            lo, hi = np.searchsorted(v, got, "left") + 1, np.searchsorted(v, got, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_a_much_copied_message_counts_once(spark, scratch):
    import datetime as dt

    # Made-up feed: message 1 delivered 500 times, message 2 once, both about request "A".
    at = dt.datetime(2019, 3, 4, 12, 0, 0)
    rows = [(1, "A", "Open", None, None, "03/04/2019 09:00:00 AM", "s", at)] * 500
    rows.append((2, "A", "Closed", "03/05/2019 10:00:00 AM", None, "03/05/2019 10:00:00 AM", "s", at))
    schema = ("update_id bigint, unique_key string, status string, closed_date string, resolution_description string,"
              " resolution_action_updated_date string, source string, received_at timestamp_ntz")
    spark.createDataFrame(rows, schema).repartition(8).write.parquet(f"{scratch}/feed/part0")
    stream = status_feed.read_feed(spark, f"{scratch}/feed/*/*.parquet", spark.read.parquet(f"{scratch}/feed/part0").schema)
    q = status_feed.start_upsert(
        status_feed.current_status(stream), f"{scratch}/table", f"{scratch}/ckpt", status_feed.STATUS_KEYS
    )
    q.awaitTermination()
    (row,) = status_feed.status_table(spark, f"{scratch}/table").collect()
    assert (row.unique_key, row.messages, row.update_id, row.status) == ("A", 2, 2, "Closed")


FEED = "update_id long, unique_key string, status string, closed_date string, resolution_action_updated_date string, received_at timestamp_ntz"


def made_up_feed(spark, rows):
    """Feed messages from (id, key, status, action day, day received), all in 2019, made up for the test."""
    stamp = dt.datetime(2019, 1, 1)
    return spark.createDataFrame(
        [(i, k, s, None, a if a is None else (stamp + dt.timedelta(a)).strftime("%m/%d/%Y %I:%M:%S %p"), stamp + dt.timedelta(r)) for i, k, s, a, r in rows], FEED
    )


def test_later_messages_never_change_earlier_months(spark):
    raw = raw_frame(spark, [{"created_date": "01/20/2019 09:00:00 AM"}, {"created_date": "05/20/2019 09:00:00 AM"}, {"created_date": "soon"}])
    feed = made_up_feed(spark, [
        (1, "1", " Assigned ", 20, 35), (2, "1", "CLOSED", 25, 95), (3, "1", None, 99, 100), (4, "1", "Open", 21, 96), (5, "9", "Open", 1, 2),
    ])
    found = sorted((str(r.first_month), str(r.last_month), r.known_status) for r in feed_history.status_at_month_end(raw, feed).collect())
    assert found == [("2019-01-01", "2019-01-01", None), ("2019-02-01", "2019-03-01", "assigned"), ("2019-04-01", "2019-04-01", "closed")]


def test_stays_count_from_the_first_of_equal_statuses(spark):
    raw = raw_frame(spark, [{}])
    feed = made_up_feed(spark, [
        (3, "1", "open", 2, 9), (1, "1", "Open", 0, 1), (2, "1", "OPEN", 1, 1), (4, "1", "Closed", 4, 9), (4, "1", "Closed", 4, 9),
        (5, "1", "Open", 4, 9), (6, "1", None, 5, 9), (7, "1", "Closed", None, 9), (8, "8", "Open", 1, 1), (9, "8", "Closed", 2, 2),
    ])
    found = {tuple(r) for r in feed_history.status_transitions(raw, feed).collect()}
    assert found == {("NYPD", "open", "closed", 1, 96.0), ("NYPD", "closed", "open", 1, 0.0), (None, "open", "closed", 1, 24.0)}
