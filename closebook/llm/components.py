"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from closebook.llm.rounds import CheckpointTables
from closebook.operators.lookup import Lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` connected to another, with `root`, the smallest node in its component.

    `edges` has the columns `node` and `other`. In each iteration, every node takes its smallest
    neighbour as parent, reconnects its other smaller neighbours to that parent, and shortcuts to
    its grandparent (Liu and Tarjan, "Simple concurrent labeling algorithms for connected
    components", 2019). The edge count never grows, and a path of n nodes converges in about log n
    iterations. The neighbours of a high-degree node are reduced by partial aggregation or a salted
    join, and are never collected in one place.
    """
    checkpoints = CheckpointTables(edges.sparkSession, "components")
    oriented_edges = edges.filter("node != other").select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges = checkpoints.store(oriented_edges.distinct())
    converged = False
    while not converged:
        parents = Lookup(
            edges.groupBy("node").agg(F.min("other").alias("parent")), ["node"]
        )
        reparented = parents.join(edges, "inner").selectExpr(
            "if(other = parent, node, other) AS child",
            "parent AS node",
            "other != parent AS moved",
        )
        changes = Observation()
        edges = checkpoints.store(
            parents.join(reparented)
            .groupBy(
                F.col("child").alias("node"),
                F.coalesce("parent", "node").alias("other"),
            )
            .agg(
                F.bool_or(F.col("moved") | F.col("parent").isNotNull()).alias("changed")
            )
            .observe(changes, F.count_if("changed").alias("count"))
            .drop("changed")
        )
        converged = not changes.get["count"]
    node_roots = edges.select("node", F.col("other").alias("root"))
    return node_roots.union(node_roots.select("root", "root").distinct())


def contract_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each component to one edge from every non-root node to its root, the smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
        left, right = root[left], root[right]
        left, right = left[left != right], right[left != right]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]
