"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

No step increases the edge count or collects a node's neighbours in one task: each is a min aggregation with a
map-side combine, followed by a join that salts high-degree nodes. Every step is written to shared storage to
truncate the lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from tillroll.functions.joins import join_dimension
from tillroll.storage.scratch import Scratch


def connected_components(raw_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for each node except the component roots.

    ``raw_edges`` has two id columns. Edge direction, duplicate edges and self-loops are ignored.
    """
    oriented_edges = raw_edges.select(
        greatest(*raw_edges.columns).alias("high"),
        least(*raw_edges.columns).alias("low"),
    )
    edges = scratch.keep(oriented_edges.filter("high > low").distinct())
    while not _has_converged(edges):
        edges = scratch.keep(_small_star(scratch.keep(_large_star(edges))))
    return edges.selectExpr("high AS doc_id", "low AS component_id")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    return join_dimension(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined_df = join_dimension(edges, _smallest_neighbours(edges), "high")
    return joined_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
