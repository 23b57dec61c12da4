"""Connected components of a graph given as an edge list."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.frames import Stored, limit_partitions, materialize_and_count
from ledgerkit.scratch import materialize


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's local edge list to one edge per node, pointing to the smallest id in its component."""
    ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = np.arange(len(ids))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return ids, ids[roots]


def connected_components(edge_list: DataFrame) -> Stored:
    """Map each non-root `node` in the two-column `edge_list` to its `root`, the smallest id in its component.

    Each iteration takes a node's smallest neighbour as its parent, redirects that edge to the grandparent (pointer
    jumping), and moves the node's other edges to the parent. Path lengths halve and the edge count never grows, so
    this converges in a logarithmic number of iterations.
    """
    node = F.col("node")
    root = F.col("root")
    parent = F.col("lowest")
    oriented = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("root"),
    )
    edges = materialize(oriented, "links")
    n_edges = edges.count()
    while True:
        edges = limit_partitions(edges.where(node != root), n_edges)
        parents = materialize_and_count(
            limit_partitions(
                edges.groupBy("node").agg(F.min(root).alias("root")), n_edges
            ),
            "parents",
        )
        with_parents = parents.select(node, root.alias("lowest")).onto(
            edges, "node", spread_by="root"
        )
        grandparents = parents.select(node.alias("root"), root.alias("above"))
        new_src = F.when(root == parent, node).otherwise(parent)
        new_dst = F.coalesce("above", root)
        updated_edges = grandparents.onto(
            with_parents, "root", how="left", spread_by="node"
        ).select(
            F.greatest(new_src, new_dst).alias("node"),
            F.least(new_src, new_dst).alias("root"),
            ((new_src != node) | (new_dst != root)).alias("has_moved"),
        )
        edges = materialize(updated_edges, "links")
        if edges.where("has_moved").isEmpty():
            return parents
