"""Fixes that don't hold: closed requests followed by a new one of their type at the same spot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlens.session import ensure_checkpoint_dir

EARTH_RADIUS_METRES = 6_371_000
DAY_SECONDS = 86_400


def great_circle_metres(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on a sphere between two points in degrees."""
    across = F.pow(F.sin((F.radians(lat_b) - F.radians(lat_a)) / 2), F.lit(2))
    along = F.pow(F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2), F.lit(2))
    half = F.sqrt(across + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along)
    return F.asin(F.least(half, F.lit(1.0))) * (2 * EARTH_RADIUS_METRES)


def repeat_problem_rate(cleaned: DataFrame, days: int = 30, metres: float = 50.0) -> DataFrame:
    """Per agency and complaint type, the share of closed requests that come back.

    A request comes back when one of the same type with another key is created
    after its closing, within ``days`` and ``metres``. Requests without both
    coordinates neither count nor match; repeated rows each count.

    Space is cut into cubes and time into spans, so that the search is a join on
    equal cells: each new request lies in one cell, each closed one looks into
    the few that its reach touches. Repeats are folded first, and a semi-join
    keeps a closed request at its first match, so pairs are never listed.
    """
    ensure_checkpoint_dir(cleaned.sparkSession)
    spot = ["complaint_type", "latitude", "longitude"]
    located = cleaned.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    located = located.select("unique_key", "agency", *spot, "creation_timestamp", "closing_timestamp").checkpoint()
    created = located.groupBy(*spot, "creation_timestamp").agg(
        F.min("unique_key").alias("first_key"), F.max("unique_key").alias("last_key")
    )
    closed = located.groupBy("agency", *spot, "closing_timestamp", "unique_key").agg(F.count(F.lit(1)).alias("requests"))

    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = {
        "x": F.cos(latitude) * F.cos(longitude) * EARTH_RADIUS_METRES,
        "y": F.cos(latitude) * F.sin(longitude) * EARTH_RADIUS_METRES,
        "z": F.sin(latitude) * EARTH_RADIUS_METRES,
    }
    side, reach, span = max(4.0 * metres, 1.0), metres + 0.01, days * DAY_SECONDS  # a centimetre for rounding
    new = created.select("*", F.floor(F.col("creation_timestamp") / span).alias("t"), *[F.floor(at / side).alias(a) for a, at in axes.items()])
    search = closed.withColumn(
        "t", F.explode(F.sequence(F.floor(F.col("closing_timestamp") / span), F.floor(F.col("closing_timestamp") / span) + 1))
    )
    for axis, at in axes.items():
        search = search.withColumn(axis, F.explode(F.sequence(F.floor((at - reach) / side), F.floor((at + reach) / side))))

    a, b = search.alias("a"), new.alias("b")
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("complaint_type", "t", *axes)]
    waited = F.col("b.creation_timestamp") - F.col("a.closing_timestamp")
    other = (F.col("b.first_key") != F.col("a.unique_key")) | (F.col("b.last_key") != F.col("a.unique_key"))
    apart = great_circle_metres(*[F.col(c) for c in ("a.latitude", "a.longitude", "b.latitude", "b.longitude")])
    back = a.join(b, [*same_cell, waited > 0, waited <= span, other, apart <= metres], "left_semi")
    back = back.drop("t", *axes).distinct()  # a match may be found from two cells

    group = ["agency", "complaint_type"]
    counted = closed.select(*group, "requests", F.lit(0).cast("long").alias("returned")).unionByName(
        back.select(*group, F.lit(0).cast("long").alias("requests"), F.col("requests").alias("returned"))
    )
    totals = counted.groupBy(*group).agg(F.sum("requests").alias("requests"), F.sum("returned").alias("returned"))
    return totals.withColumn("return_rate", F.col("returned") / F.col("requests"))
