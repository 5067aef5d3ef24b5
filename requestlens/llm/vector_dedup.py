"""Near-duplicate embeddings: all links of a cosine threshold, and the groups they connect.

Equal vectors of a label are compared once. The others are dealt into cells
around a bounded number of pivots; a vector also visits each cell in which a
partner can lie by the triangle inequality. Cells are cut into blocks, and each
task joins two blocks with a dual walk over their cover trees. A task returns
each vector's number of links and one link to its group there, so a dense group
costs rows in proportion to its size, not to its pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.llm.cover_tree import close_pairs, distances
from requestlens.llm.tables import local_groups, stored
from requestlens.operators.components import connected_components

MAX_PIVOTS = 512


def unit_vectors(embeddings: pd.Series) -> np.ndarray:
    """Rows of length one, in double precision."""
    rows = np.array(embeddings.tolist(), dtype="f8")
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def linked_vectors(distinct: DataFrame, least_cosine: float, block_rows: int, rows_per_pivot: int) -> DataFrame:
    """``id``, ``links`` and ``hub`` parts of distinct vectors: ``label``, ``embedding``, ``id``, ``copies``."""
    kinds = distinct.withColumn("size", F.size("embedding"))
    largest = kinds.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 0
    pivots: dict[int, np.ndarray] = {}
    if largest > rows_per_pivot:
        wanted = min(MAX_PIVOTS, largest // rows_per_pivot + 1)
        picked = kinds.orderBy(F.xxhash64("id")).limit(wanted).select("size", "embedding").toPandas()
        pivots = {size: unit_vectors(rows.embedding) for size, rows in picked.groupby("size")}
    reach = float(np.sqrt(2 - 2 * least_cosine))

    @F.pandas_udf("array<int>")
    def cells(embeddings: pd.Series) -> pd.Series:
        """The own cell, then those after it that may hold a partner: no further than twice the reach beyond the own."""
        found = []
        for row in embeddings:
            centres = pivots.get(len(row))
            if centres is None:
                found.append([0])
                continue
            apart = distances(unit_vectors(pd.Series([row])), centres)[0]
            own = int(apart.argmin())
            visits = np.flatnonzero(apart <= apart[own] + 2 * reach + 1e-6)
            found.append([own, *visits[visits > own].tolist()])
        return pd.Series(found, dtype=object)

    placed = kinds.withColumn("cells", cells("embedding")).select("*", F.posexplode("cells").alias("visit", "cell")).drop("cells")
    place = ["label", "size", "cell"]
    blocks = placed.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    dealt = placed.join(blocks, place).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *place, "block", "id", "copies", "visit", "embedding",
        F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
    )

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        """Links between the tile's two blocks; two visitors meet in a cell of their own instead."""
        first = tile["block"] == tile["first"].iloc[0]
        same = tile["first"].iloc[0] == tile["second"].iloc[0]
        a = tile[first].reset_index(drop=True)
        b = a if same else tile[~first].reset_index(drop=True)
        if not len(a) or not len(b):
            return pd.DataFrame({"id": [], "links": [], "hub": []}).astype("int64")
        i, j = close_pairs(unit_vectors(a.embedding), unit_vectors(b.embedding), least_cosine, same)
        met = (a.visit.to_numpy()[i] == 0) | (b.visit.to_numpy()[j] == 0)
        i, j = i[met], j[met]
        rows, shift = (a, 0) if same else (pd.concat([a, b], ignore_index=True), len(a))
        copies, ids = rows.copies.to_numpy(), rows.id.to_numpy()
        links = np.bincount(i, copies[j + shift], len(rows))
        if not same:
            links += np.bincount(j + shift, copies[i], len(rows))
        hub = ids[local_groups(len(rows), i, j + shift)]
        found = links > 0
        return pd.DataFrame({"id": ids[found], "links": links[found].astype("int64"), "hub": hub[found]})

    return tiles.groupBy(*place, "first", "second").applyInPandas(link, "id long, links long, hub long")


def near_duplicate_vectors(
    embeddings: DataFrame, least_cosine: float = 0.93, block_rows: int = 2048, rows_per_pivot: int = 32_768
) -> DataFrame:
    """For every row of ``vec_id``, ``embedding``, ``label``: its direct links, its group's smallest id, and whether it is that.

    Only vectors of equal, non-null labels and equal length are compared. A vector that is null, empty or zero, or
    holds a null or non-finite component, links with nothing. Repeated rows link with each other.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    sound = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0))
    distinct = stored(
        usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct_vectors"
    )
    parts = stored(linked_vectors(distinct, least_cosine, block_rows, rows_per_pivot), "vector_links")
    groups = connected_components(parts.select(F.col("id").alias("a"), F.col("hub").alias("b")))
    links = parts.groupBy("id").agg(F.sum("links").alias("links"))
    found = distinct.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
    found = found.select(
        "label",
        "embedding",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    joined = rows.join(found, ["label", "embedding"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
