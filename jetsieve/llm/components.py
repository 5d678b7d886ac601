"""Connected components of an edge list, computed locally within a task or distributed across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jetsieve.core.scratch import materialize


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a copy of the union-find array ``roots``, which maps 0-based nodes to their lowest connected node.

    This lets a task emit one edge per node, regardless of how many edges it found.
    """
    roots = roots.copy()
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` of the edges (``a``, ``b``) with its ``root``, the lowest node in its component.

    Implements the connect, shortcut and alter scheme of Liu and Tarjan, "Simple concurrent labeling algorithms for
    connected components". A node's parent is its lowest neighbor. Each iteration redirects parent edges to the
    grandparent and all other edges to the parents of their endpoints, until only stars remain. The number of edges
    never grows, and the number of iterations is polylogarithmic.

    Each iteration is materialized to scratch storage. Both sides of each join are then plain scans, which lets
    adaptive query execution split the skewed partition of a high-degree node.
    """
    endpoints = [F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")]
    edges = materialize(
        links.where(F.col("a") != F.col("b")).select(*endpoints).distinct(), "links"
    )
    changed_edges = edges
    while not changed_edges.isEmpty():
        parents = materialize(
            edges.groupBy("high").agg(F.min("low").alias("high_parent")), "parents"
        )
        is_parent_edge = F.col("low") == F.col("high_parent")
        updated_edges = (
            edges.join(parents, "high")
            .join(parents.toDF("low", "low_parent"), "low", "left")
            .select(
                F.when(is_parent_edge, F.col("high"))
                .otherwise(F.col("high_parent"))
                .alias("a"),
                F.coalesce("low_parent", "low").alias("b"),
                (~is_parent_edge | F.col("low_parent").isNotNull()).alias("moved"),
            )
            .where(F.col("a") != F.col("b"))
        )
        edges = materialize(
            updated_edges.groupBy(*endpoints).agg(F.bool_or("moved").alias("moved")),
            "links",
        )
        changed_edges = edges.where("moved")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
