"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.skew import lookup_join
from shelfwise.runtime import materialize

# Maximum number of edges to process in a single task (16 MB).
LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (node, component) for each non-isolated node in a two-column edge list; ``component`` is the lowest node id.

    Uses randomized contraction: each round merges every node into the member of its neighborhood with the lowest
    hash. Rehashing in each round removes a constant fraction of the nodes, regardless of topology
    (Bögeholz, Brand and Todor, 2020). Contraction stops once the remaining graph fits in a single task.
    """
    edges = _distinct_links(edges)
    contractions = []
    while edges.count() > max_edges_per_task:
        priority = f"xxhash64(member, {len(contractions)})"
        neighbors = edges.selectExpr(
            "stack(4, low, low, low, high, high, low, high, high) AS (node, member)"
        )
        contraction = materialize(
            neighbors.groupBy("node").agg(
                F.expr(f"min_by(member, {priority}) AS component")
            )
        )
        contractions.append(contraction)
        for endpoint in ("low", "high"):
            edges = lookup_join(
                edges, contraction.toDF(endpoint, f"new_{endpoint}"), endpoint
            )
        edges = _distinct_links(edges.select("new_low", "new_high"))

    components = edges.coalesce(1).mapInArrow(
        _resolve_remainder, "node bigint, component bigint"
    )
    if not contractions:
        return components
    for contraction in reversed(contractions):
        resolved = lookup_join(
            contraction, components.toDF("component", "final"), "component", "left"
        )
        components = resolved.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    components = materialize(components)
    min_nodes = components.groupBy("component").agg(F.min("node").alias("lowest"))
    return lookup_join(components, min_nodes, "component").selectExpr(
        "node", "lowest AS component"
    )


def local_connected_components(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node in each node's component, given in-memory edges between zero-indexed nodes."""
    roots = np.arange(node_count)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def _resolve_remainder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if endpoints := [np.stack([batch["low"], batch["high"]]) for batch in batches]:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = local_connected_components(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _distinct_links(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("one", "other").filter("one <> other")
    return materialize(
        non_loop_edges.selectExpr(
            "least(one, other) AS low", "greatest(one, other) AS high"
        ).distinct()
    )
