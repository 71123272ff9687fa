"""Connected components of a graph stored as an edge list of integer IDs.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond") reduce each component to a star rooted at its smallest ID. No step collects a node's
adjacency list, so components can be arbitrarily large.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from staylens.sources.store import stage

EDGE_SCHEMA = "node long, parent long"


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a minimal set linking each node to the smallest ID in its component."""
    nodes, endpoint_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = np.split(endpoint_indices, 2)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        smaller = np.minimum(root[left], root[right])
        larger = np.maximum(root[left], root[right])
        np.minimum.at(root, larger, smaller)
        while (root[root] != root).any():
            root = root[root]
    has_parent = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[root[has_parent]]}
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest ID in its component (``parent``), omitting root nodes.

    Each row of ``edges`` must point from a ``node`` to a smaller ``parent``.
    """
    while True:
        edges = stage(edges.distinct().mapInArrow(_compress_paths, EDGE_SCHEMA))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(stage(_large_star(edges)))


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply path compression within each batch to reduce the number of iterations."""
    for batch in batches:
        yield build_star_edges(batch["node"].to_numpy(), batch["parent"].to_numpy())


def _min_parents(edges: DataFrame) -> DataFrame:
    # Stage the result because AQE only splits a skewed join key if both sides are reshuffled.
    return stage(edges.groupBy("node").agg(F.min("parent").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").selectExpr(
        "node", "coalesce(smallest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    return edges.join(_min_parents(edges), "node").selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child node appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    not_converged = expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    return endpoints.groupBy("id").agg(not_converged).filter("unsettled").isEmpty()
