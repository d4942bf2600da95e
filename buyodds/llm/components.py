"""Distributed connected components for large graphs, including those with high-degree nodes.

Nodes are hash-partitioned. In each iteration, every partition finds the components of its incident edges and replaces
those edges with a shallow tree: each node points to the smallest node of its component in the same partition, and only
that node points to the overall smallest. Even a giant component is therefore never collected into a single task. The
algorithm converges when no partition changes. See Kim et al., "UniCon" (PLOS ONE 2022).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyodds.llm.frames import compute_task_count
from buyodds.runtime import checkpoint

_TREE_SCHEMA = "a long, b long, root long, changed boolean"


def connected_components(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``(id, component)`` for every node in the edge list ``(a, b)``, labelling components by their smallest id.

    Duplicate edges count once. Self-loops and edges with a null endpoint are ignored.
    """
    links = checkpoint(links.select("a", "b").filter("a != b"))
    max_edge_count = links.count()
    while True:
        n_partitions = compute_task_count(
            links.sparkSession, 2 * max_edge_count, links_per_task
        )
        hashed_df = links.selectExpr(
            "a",
            "b",
            *(
                f"pmod(xxhash64({endpoint}), {n_partitions}) AS {endpoint}_part"
                for endpoint in "ab"
            ),
        )
        replicated_df = hashed_df.selectExpr(
            "*", "explode(array_distinct(array(a_part, b_part))) AS part"
        )
        trees_df = checkpoint(
            replicated_df.repartition(n_partitions, "part")
            .groupBy("part")
            .applyInArrow(_compress_paths, _TREE_SCHEMA)
        )
        links = trees_df.filter("a != b")
        [(edge_count, changed)] = trees_df.select(
            F.count_if(F.expr("a != b")), F.bool_or("changed")
        ).collect()
        if not changed:
            return trees_df.filter("root IS NOT NULL").selectExpr(
                "a AS id", "root AS component"
            )
        max_edge_count = max(max_edge_count, edge_count)


def _compress_paths(links: pa.Table) -> pa.Table:
    """Return one row per node ``a``, with its new parent ``b`` and, if it belongs to this partition, its ``root``."""
    endpoints = np.concatenate([links["a"], links["b"]])
    nodes, first_indices, endpoint_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    partition_ids = np.concatenate([links["a_part"], links["b_part"]])[first_indices]
    a, b = endpoint_indices.reshape(2, -1)
    roots = label_components(len(nodes), a, b)

    _, local_roots, subtree_ids = np.unique(
        roots * (partition_ids.max() + 1) + partition_ids,
        return_index=True,
        return_inverse=True,
    )
    node_indices = np.arange(len(nodes))
    parents = np.where(
        local_roots[subtree_ids] == node_indices, roots, local_roots[subtree_ids]
    )
    changed = bool((parents[np.maximum(a, b)] != np.minimum(a, b)).any())
    masked_roots = pa.array(
        nodes[roots], mask=partition_ids != links["part"][0].as_py()
    )
    return pa.table(
        {
            "a": nodes,
            "b": nodes[parents],
            "root": masked_roots,
            "changed": np.full(len(nodes), changed),
        }
    )


def label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes ``0 .. n_nodes - 1`` with the smallest node in their component, given the edges ``(a[i], b[i])``."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
