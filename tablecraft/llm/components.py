"""Distributed connected components, plus a local version for small graphs within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.llm.lookups import with_group_aggregates
from tablecraft.workspace import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Input edges must point from ``node`` to a smaller ``root``. The smallest node of a component
    has no output row. Alternating large-star and small-star steps (Kiveris et al., 2014) never
    increases the edge count and converges in a few iterations, even on long chains.
    """
    edges = materialize_as_parquet(edges.distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize_as_parquet(_small_star(_large_star(edges)), "links")
    return edges


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node in its component."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
    return roots


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (center, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    min_neighbour = F.min("neighbour").alias("lowest")
    degree = F.count("*").alias("degree")
    node_stats = _symmetrize_edges(edges).groupBy("center").agg(min_neighbour, degree)
    return node_stats.filter("lowest < center AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbour = F.min("neighbour").alias("lowest")
    with_min = with_group_aggregates(
        _symmetrize_edges(edges), "center", "neighbour", min_neighbour
    )
    larger_neighbours = with_min.filter("neighbour > center")
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(center, lowest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    with_min = with_group_aggregates(
        edges, "node", "root", F.min("root").alias("lowest")
    )
    return with_min.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
