"""Connected components of a graph given as links, as repeated joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.session import ensure_checkpoint_dir

SALTS = 64


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Every edge ``u``, ``v`` with ``m``, the smallest neighbour of ``u``.

    The edges of a node are dealt over up to 64 salts, so that a node with most
    of all edges is spread over many tasks. The merge join keeps Spark from
    broadcasting a table that grows with the graph.
    """
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("v"), F.lit(SALTS)))
    parts = salted.groupBy("u", "salt").agg(F.min("v").alias("m"))
    smallest = parts.groupBy("u").agg(F.min("m").alias("m"), F.collect_set("salt").alias("salts"))
    return salted.join(smallest.select("u", "m", F.explode("salts").alias("salt")).hint("merge"), ["u", "salt"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for the nodes of the links ``a``, ``b``.

    The smallest node of each component has no row. Nodes are of any type that has an order, structs included. Each round ties
    every node's larger neighbours to its smallest one, then every node and its
    smaller neighbours to the smallest of these, until only stars are left. A
    node's neighbours are never gathered, only their minimum.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges, last = edges.checkpoint(), None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first()
        if mark == last or not mark[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        last = mark
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        tied = _with_smallest(large)
        edges = tied.select("u", F.col("m").alias("v")).union(tied.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = edges.distinct().checkpoint()
