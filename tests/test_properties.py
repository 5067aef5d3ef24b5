"""Property tests: date parsing against Python's calendar, quantile rank bounds,
name normalization, and a restarted analysis run."""

import calendar
import datetime as dt

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from requestlens.functions import dates
from requestlens.functions.names import normalize_name
from requestlens.plans import analysis, inputs, trends

STAMPS = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2030, 12, 31))


@settings(max_examples=4, deadline=None)
@given(st.lists(STAMPS, min_size=50, max_size=200))
def test_every_layout_parses_to_the_wall_clock(spark, stamps):
    rows = []
    for i, s in enumerate(stamps):
        s = s.replace(microsecond=0)
        texts = [s.strftime("%m/%d/%Y %I:%M:%S %p"), s.strftime("%m/%d/%Y %H:%M:%S")]
        if s.day > 12:
            texts += [s.strftime("%d/%m/%Y %I:%M:%S %p"), s.strftime("%d/%m/%Y %H:%M:%S")]
        rows += [(i, t, calendar.timegm(s.timetuple()), s.month, s.day, s.hour) for t in texts]
    df = spark.createDataFrame(rows, "i int, t string, epoch long, month int, day int, hour int")
    secs = dates.epoch_seconds("t")
    bad = df.where(
        (secs != F.col("epoch")) | secs.isNull()
        | (dates.month_of(secs) != F.col("month")) | (dates.day_of_month(secs) != F.col("day"))
        | (dates.hour_of_day(secs) != F.col("hour"))
    )
    assert bad.count() == 0


@given(st.text(max_size=40))
def test_name_normalization_is_idempotent(name):
    once = normalize_name(name)
    assert normalize_name(once) == once
    assert once == "" or (once[0] != "_" and once[-1] != "_")


def test_quantiles_within_rank_tolerance(spark, small):
    cleaned = inputs.cleaned_requests(spark, small)
    values = {}
    for r in cleaned.select("complaint_type", "time_to_resolve_in_hrs").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in trends.resolution_quantiles(spark, small).collect():
        v = np.sort(np.array(values[r.complaint_type]))
        n = len(v)
        assert r.requests == n
        assert v[0] <= r.p50_hours <= r.p90_hours <= v[-1]
        for q, got in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            lo = np.searchsorted(v, got, side="left") + 1
            hi = np.searchsorted(v, got, side="right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_restarted_run_reuses_everything(spark, small):
    first = analysis.restart_analysis_run(spark, small).collect()
    assert {r.status for r in first if r.table != "model_report"} == {"reused"}
    tables = {r.table: r for r in first}
    assert tables["cleaned"].rows == inputs.cleaned_requests(spark, small).count()
    report = spark.read.parquet(tables["model_report"].path)
    keys = report.groupBy("run_id", "model", "split", "item").count()
    assert keys.where(F.col("count") > 1).count() == 0


def test_results_do_not_depend_on_zone_or_partitioning(spark, small):
    from requestlens.operators import cleaning
    from requestlens.operators import trends as trend_ops

    def snapshot(raw):
        cleaned = cleaning.clean_requests(raw, inputs.taxonomy(spark, small), inputs.zip_ranges(spark, small))
        rows = sorted(map(tuple, cleaned.collect()), key=repr)
        report = sorted(map(tuple, trend_ops.calendar_volume_report(cleaned).collect()), key=repr)
        return rows, report

    base = snapshot(inputs.raw_requests(spark, small))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = snapshot(inputs.raw_requests(spark, small).repartition(7))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == base
