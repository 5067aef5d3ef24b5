"""Closed requests that come back, on made-up rows."""

from requestlens.operators.repeats import repeat_problem_rate

SCHEMA = ("unique_key string, agency string, complaint_type string, latitude double, longitude double,"
          " creation_timestamp long, closing_timestamp long")
DAY = 86_400
STEP = 0.0004  # degrees of latitude, about 44 metres


def counts(spark, rows):
    found = repeat_problem_rate(spark.createDataFrame(rows, SCHEMA))
    return {(r.agency, r.complaint_type): (r.requests, r.returned) for r in found.collect()}


def test_limits_of_time_space_type_and_key(spark):
    first = ("1", "A", "Noise", 40.0, -74.0, 0, DAY)
    cases = [
        (("2", "B", "Noise", 40.0 + STEP, -74.0, 31 * DAY, 99 * DAY), 1),  # the last second that counts
        (("2", "B", "Noise", 40.0, -74.0, 31 * DAY + 1, 99 * DAY), 0),
        (("2", "B", "Noise", 40.0, -74.0, DAY, 99 * DAY), 0),  # created as the first one closed
        (("2", "B", "Noise", 40.0 + 2 * STEP, -74.0, 2 * DAY, 99 * DAY), 0),
        (("2", "B", "Water", 40.0, -74.0, 2 * DAY, 99 * DAY), 0),
        (("1", "B", "Noise", 40.0, -74.0, 2 * DAY, 99 * DAY), 0),
        (("2", "B", "Noise", 40.0, None, 2 * DAY, 99 * DAY), 0),
    ]
    for second, returned in cases:
        assert counts(spark, [first, second])[("A", "Noise")] == (1, returned), second


def test_repeated_rows_count_each_and_followers_once(spark):
    rows = [("1", None, "Noise", 40.0, -74.0, 0, DAY)] * 2
    rows += [(str(k), "B", "Noise", 40.0, -74.0, 2 * DAY + k, 50 * DAY) for k in range(2, 6)]
    assert counts(spark, rows) == {(None, "Noise"): (2, 2), ("B", "Noise"): (4, 0)}


def test_neighbours_across_the_date_line(spark):
    rows = [("1", "A", "Noise", 10.0, 179.9999, 0, DAY), ("2", "B", "Noise", 10.0, -179.9999, 2 * DAY, 3 * DAY)]
    assert counts(spark, rows) == {("A", "Noise"): (1, 1), ("B", "Noise"): (1, 0)}
    assert counts(spark, []) == {}
