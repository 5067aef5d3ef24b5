"""Curves, bursts, hotspots, forecasts, summaries and buildings against plain Python, on rows made up for the tests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from requestlens.operators import addresses, bursts, forecast, hotspots, regression, summaries, survival
from requestlens.operators.components import connected_components
from requestlens.plans import models, patterns
from requestlens.sources.lookups import Taxonomy, ZipRanges
from tests.conftest import raw_frame

HOUR, DAY = 3600, 86_400


def smallest_reachable(nodes, links):
    """Component of every node by plain union of sets."""
    group = {n: {n} for n in nodes}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for n in group[b]:
                group[n] = group[a]
    return {n: min(group[n]) for n in nodes}


def test_components_of_chains_hubs_and_random_graphs(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(1000, n) for n in range(1001, 1400)] + [(5000, 5000)]
    links += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    joined = [(a, b) for a, b in links if a != b]
    expected = smallest_reachable({n for link in joined for n in link}, joined)
    assert found == {node: first for node, first in expected.items() if node != first}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_open_share_is_the_kaplan_meier_estimate(spark):
    rng = random.Random(5)
    rows = [(rng.choice("AB"), rng.randrange(0, 400 * HOUR, 1800), rng.random() < 0.7) for _ in range(300)]
    rows += [("C", 5, False), ("D", HOUR, True), ("D", HOUR + 1, True)]
    hours = (1, 24, 168)
    found = survival.closing_time_curve(spark.createDataFrame(rows, "complaint_type string, seconds long, closed boolean"), hours)
    expected = {}
    for kind in "ABCD":
        mine = [(s, c) for k, s, c in rows if k == kind]
        for limit in hours:
            share = 1.0
            for t in sorted({s for s, c in mine if c and s <= limit * HOUR}):
                share *= 1 - sum(c and s == t for s, c in mine) / sum(s >= t for s, _ in mine)
            expected[kind, limit] = (len(mine), sum(c and s <= limit * HOUR for s, c in mine), pytest.approx(share))
    assert {(r.complaint_type, r.hours): tuple(r)[2:] for r in found.collect()} == expected


def test_durations_of_open_late_and_unreadable_requests(spark):
    raw = raw_frame(spark, [
        {"closed_date": None}, {"closed_date": ""}, {"closed_date": "soon"}, {"closed_date": "03/04/2019 09:00:00 AM"},
        {"closed_date": "03/09/2019 09:00:00 AM"}, {}, {"complaint_type": "Other", "created_date": "03/06/2019 09:00:00 AM"},
    ])
    found = survival.request_durations(raw, Taxonomy.default())
    assert sorted((r.seconds, r.closed) for r in found.collect()) == [(9000, True)] + [(2 * DAY, False)] * 3


def test_burst_gaps_midnight_and_repeats(spark):
    start = 10 * DAY + 23 * HOUR
    rows = [
        ("A", "1", "k1", start), ("A", "1", "k2", start + 6 * HOUR - 1), ("A", "1", "k2", start + 6 * HOUR - 1),
        ("A", "1", "k1", start + 12 * HOUR - 2), ("A", "1", "k3", start + 18 * HOUR - 2),  # a gap of exactly six hours
        ("A", "1", "k3", start + 18 * HOUR), ("B", "1", "k4", start), ("A", "2", "k5", start),
    ]
    found = bursts.complaint_bursts(spark.createDataFrame(rows, "complaint_type string, incident_zip string, unique_key string, creation_timestamp long"))
    assert [tuple(r) for r in found.collect()] == [("A", "1", start, start + 12 * HOUR - 2, 2)]


def test_hotspots_join_at_corners_within_a_type(spark):
    crowded = [(0, 0), (1, 1), (2, 0), (5, 5)]
    rows = [("A", (y + 0.5) / 200, (x + 0.5) / 200) for y, x in crowded for _ in range(20)]
    rows += [("A", (y + 0.5) / 200, -(x + 0.5) / 200) for y in range(10) for x in range(5)]
    rows += [("B", 0.0, 0.0), ("A", None, 1.0), ("A", 91.0, 1.0), ("A", 1.0, float("nan"))]
    found = hotspots.request_hotspots(spark.createDataFrame(rows, "complaint_type string, latitude double, longitude double"))
    spots = {(r.lat_cell, r.lon_cell): (r.cells, r.requests, r.latitude) for r in found.collect()}
    assert spots == {(0, 0): (3, 60, pytest.approx(1.5 / 200)), (5, 5): (1, 20, pytest.approx(5.5 / 200))}


def test_forecast_folds_only_earlier_days(spark):
    rng = random.Random(7)
    days = [(c, d) for c in "AB" for d in range(100) for _ in range(rng.randrange(0, 6))] + [("A", 0), ("A", 99)]
    table = spark.createDataFrame([(c, d * DAY + 60) for c, d in days], "issue_category string, creation_timestamp long")
    found = {(r.issue_category, (r.day - dt.date(1970, 1, 1)).days): (r.requests, r.predicted_requests) for r in forecast.volume_forecast(table).collect()}
    counts, expected = Counter(days), {}
    for category in "AB":
        for start in (72, 100):
            level = sum(counts[category, d] for d in range(7)) / 7
            season = [counts[category, d] - level for d in range(7)]
            for d in range(7, start):
                error = counts[category, d] - level - season[d % 7]
                level, season[d % 7] = level + 0.2 * error, season[d % 7] + 0.1 * error
            for d in range(start, start + 28):
                expected[category, d] = (counts[category, d] if d < 100 else None, pytest.approx(max(level + season[d % 7], 0)))
    assert found == expected


def test_any_period_is_answered_from_stored_days(spark, scratch):
    rng = np.random.default_rng(11)
    rows = [("A", int(rng.integers(0, 90)) * DAY, float(rng.exponential(50)), f"{rng.integers(10000, 10400)}") for _ in range(6000)]
    table = spark.createDataFrame(rows, "complaint_type string, creation_timestamp long, time_to_resolve_in_hrs double, incident_zip string")
    path = f"{scratch}/summaries"
    patterns.store_summaries(table.where(F.col("creation_timestamp") < 40 * DAY), path)
    for _ in range(2):  # the second time nothing is new
        patterns.add_days(table, path)
    stored = patterns.stored_summaries(spark, path)
    assert stored.count() == 90
    day = dt.date(1970, 1, 1)
    spans = [(0, 89), (30, 50), (7, 7)]
    periods = spark.createDataFrame([(day + dt.timedelta(a), day + dt.timedelta(b)) for a, b in spans], "first_day date, last_day date")
    found = {((r.first_day - day).days, (r.last_day - day).days): r for r in summaries.period_report(stored, periods).collect()}
    for span in spans:
        hours = np.sort([h for _, t, h, _ in rows if span[0] <= t // DAY <= span[1]])
        zips = len({z for _, t, _, z in rows if span[0] <= t // DAY <= span[1]})
        r = found[span]
        assert r.requests == len(hours) and abs(r.zip_codes - zips) <= 0.05 * zips
        for share, value in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            assert value in hours and abs(np.searchsorted(hours, value) + 1 - share * len(hours)) <= 0.02 * len(hours) + 1


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_buildings_match_a_comparison_of_all_addresses(spark):
    rng = random.Random(13)
    streets = ["OAK STREET", "OAKS STREET", "ELM AVENUE", "HELM AVENUE", "W 5 STREET", "E 5 STREET", "BAY"]
    rows = []
    for key in range(400):
        text = list(f"{rng.choice([7, 71])} {rng.choice(streets)}")
        for _ in range(rng.choice([0, 0, 1, 2])):
            text[rng.randrange(3, len(text))] = rng.choice(["", "X", "A", "EE"])
        rows.append((str(key), rng.choice(["11201", "11201-99", "10001"]), "".join(text)))
    rows += [("x", "11201", "7 oak  st "), ("x", "11201", "7 oak  st "), ("y", "1", "7 OAK ST"), ("z", "11201", "OAK ST"), ("n", "11201", None)]
    found = addresses.address_matches(spark.createDataFrame(rows, "unique_key string, incident_zip string, incident_address string")).collect()

    def plain(text):
        words = text.upper().split()
        return " ".join([*words[:-1], addresses.STREET_KINDS.get(words[-1], words[-1])])

    spelled, known = defaultdict(set), defaultdict(set)
    for key, code, text in rows:
        if text and len(code) >= 5 and any(c.isdigit() for c in text):
            spelled[code[:5], text].add(key)
            known[code[:5], plain(text)].add(key)

    def numbers(text):
        return [w for w in text.split(" ") if any(c.isdigit() for c in w)]

    links = [(a, b) for a in known for b in known if a[0] == b[0] and numbers(a[1]) == numbers(b[1]) and edit_distance(a[1], b[1]) <= 2]
    component = smallest_reachable(known, links)
    best = {}
    for node, first in component.items():
        best[first] = min(best.get(first, (1, "")), (-len(known[node]), node[1]))
    expected = {(z, t): (best[component[z, plain(t)]][1], len(keys)) for (z, t), keys in spelled.items()}
    assert {(r.incident_zip, r.incident_address): (r.building, r.requests) for r in found} == expected and len(found) == len(expected)


def test_late_closures_keep_open_requests_and_known_outcomes(spark):
    raw = raw_frame(spark, [
        {"closed_date": None}, {"closed_date": "03/11/2019 09:00:00 AM"}, {"closed_date": "03/11/2019 09:00:01 AM"}, {"closed_date": "soon"},
        {"created_date": "03/05/2019 09:00:00 AM", "closed_date": None}, {"city": None, "incident_zip": None},
        {"created_date": "03/11/2019 09:00:00 AM", "complaint_type": "Other"},
    ])
    found = survival.late_closures(raw, Taxonomy.default(), ZipRanges.default())
    assert {r.unique_key: r.late for r in found.collect()} == {"1": True, "2": False, "3": True}


def test_late_closure_model_reaches_the_least_loss(spark):
    rng = np.random.default_rng(17)
    x = np.column_stack([rng.normal(5, 3, 400), rng.integers(0, 2, 400), np.ones(400)])
    y = (rng.random(400) < 1 / (1 + np.exp(1 - 0.4 * x[:, 0] - x[:, 1]))).astype(float)
    rows = spark.createDataFrame([(Vectors.dense(v), float(t)) for v, t in zip(x, y)], ["features", "label"])
    model = regression.late_closure_estimator(len(y)).fit(rows)
    w, b = model.coefficients.toArray(), model.intercept
    error = 1 / (1 + np.exp(-(x @ w + b))) - y
    slope = x.T @ error / len(y) + 0.01 * x.var(axis=0) * w
    assert w[2] == 0 and abs(error.mean()) < 1e-6 and np.abs(slope[:2]).max() < 1e-5


def test_late_closure_risk_in_a_session_that_observed_a_write(spark, scratch):
    days = [{"created_date": f"03/{d:02d}/2019 09:00:00 AM", "closed_date": None if d % 3 else f"03/{d:02d}/2019 11:00:00 AM"} for d in range(1, 29)]
    raw_frame(spark, days * 2).write.parquet(f"{scratch}/service_requests.parquet")
    spark.createDataFrame([("Noise", "NOISE_ISSUES")], "complaint_type string, issue_category string").write.parquet(f"{scratch}/complaint_types.parquet")
    spark.createDataFrame([("BROOKLYN", 11200, 11240)], "borough string, zip_low int, zip_high int").write.parquet(f"{scratch}/zip_ranges.parquet")
    seen = Observation("seen")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    found = models.late_closure_risk(spark, scratch).collect()
    assert found and all(0 < r.risk < 1 for r in found) and {r.late for r in found} == {True, False}


def test_an_address_is_searched_in_few_places(spark):
    rows = spark.createDataFrame([("11201", "120 MADE UP STREET")], "zip string, address string")
    listed, pieces = addresses._address_parts(rows, 2)
    assert listed.count() == 3 and pieces.count() <= 12
