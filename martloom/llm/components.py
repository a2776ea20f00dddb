"""Distributed connected components using alternating large-star and small-star operations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither operation increases the edge count,
and each needs only the minimum over a node's neighbours, so even a node with a third of all edges is not a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.operators.groups import with_group_stats
from martloom.sources.workspace import materialize_lookup


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component."""
    pairs = edge_list.toDF("one", "other").filter("one != other")
    edges = materialize_lookup(
        pairs.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS root"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_lookup(_small_star(materialize_lookup(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    symmetric = edges.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )
    with_min = with_group_stats(
        symmetric,
        ["centre"],
        "neighbour",
        F.min(F.least("centre", "neighbour")).alias("root"),
    )
    return (
        with_min.filter("neighbour > centre")
        .selectExpr("neighbour AS node", "root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    with_min = with_group_stats(edges, ["node"], "root", F.min("root").alias("lowest"))
    return with_min.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_leaf) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )
