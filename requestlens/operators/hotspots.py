"""Dense spots of a complaint type on the map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.operators.components import connected_components
from requestlens.session import ensure_checkpoint_dir

# The four neighbours of a cell that come after it; the other four find it from their side.
NEXT_CELLS = ((0, 1), (1, -1), (1, 0), (1, 1))


def request_hotspots(cleaned: DataFrame, cells_per_degree: int = 200, density: int = 3) -> DataFrame:
    """Groups of touching dense map cells, per complaint type.

    A cell is dense when it holds at least ``density`` times the type's mean
    number of requests per cell. Requests are counted per cell first, so that
    later steps see at most one row per type and cell. A hotspot is named after
    its lowest cell. Requests without a position on the globe don't count; cells
    on both sides of the date line don't touch.
    """
    ensure_checkpoint_dir(cleaned.sparkSession)
    located = cleaned.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))

    def cell(axis):
        return F.floor(F.col(axis) * cells_per_degree).cast("int")

    cells = located.groupBy(F.struct("complaint_type", cell("latitude").alias("lat_cell"), cell("longitude").alias("lon_cell")).alias("cell")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("latitude").alias("latitude"), F.sum("longitude").alias("longitude")
    ).withColumn("complaint_type", F.col("cell.complaint_type"))
    totals = cells.groupBy("complaint_type").agg(F.sum("requests").alias("total"), F.count(F.lit(1)).alias("cells"))
    dense = cells.join(totals, "complaint_type").where(F.col("requests") * F.col("cells") >= density * F.col("total"))
    dense = dense.select("cell", "requests", "latitude", "longitude").checkpoint()

    touching = F.array(*[
        F.struct(F.col("cell.complaint_type"), (F.col("cell.lat_cell") + up).alias("lat_cell"), (F.col("cell.lon_cell") + right).alias("lon_cell"))
        for up, right in NEXT_CELLS
    ])
    links = dense.select(F.col("cell").alias("a"), F.explode(touching).alias("b"))
    groups = connected_components(links.join(dense.select(F.col("cell").alias("b")), "b").select("a", "b"))
    spots = dense.join(groups, dense["cell"] == groups["node"], "left").groupBy(F.coalesce("component", "cell").alias("spot")).agg(
        F.count(F.lit(1)).alias("cells"), F.sum("requests").alias("requests"),
        F.sum("latitude").alias("latitude"), F.sum("longitude").alias("longitude"),
    )
    return spots.select(
        "spot.*", "cells", "requests", *[(F.col(axis) / F.col("requests")).alias(axis) for axis in ("latitude", "longitude")]
    )
