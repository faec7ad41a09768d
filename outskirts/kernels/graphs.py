"""Graph algorithms on the edge list of a single tile. Each edge is a row with the endpoint ids `node` and `other`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def _index_nodes(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()])
    ids, indices = np.unique(endpoints, return_inverse=True)
    return ids, indices[: edges.num_rows], indices[edges.num_rows :]


def label_components(edges: pa.Table) -> pa.Table:
    """Return every endpoint as `node`, with the smallest id in its connected component as `component`."""
    ids, left, right = _index_nodes(edges)
    root = np.arange(len(ids))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return pa.table({"node": ids, "component": ids[root]})


def peel_low_support_nodes(edges: pa.Table, max_support: int) -> pa.Table:
    """Iteratively remove nodes with a support of at most `max_support` and return their self-loops.

    Each edge holds the `support` of `node` and the `weight` subtracted from it when `other` is removed. An id
    that only appears as `other` belongs to another tile and is never removed.
    """
    ids, node, other = _index_nodes(edges)
    weight = edges["weight"].to_numpy()
    support = np.full(len(ids), np.inf)
    support[node] = edges["support"].to_numpy()
    edge_order = np.argsort(other)
    edge_offsets = np.searchsorted(other[edge_order], np.arange(len(ids) + 1)).tolist()
    dependents, decrements, support = (
        node[edge_order].tolist(),
        weight[edge_order].tolist(),
        support.tolist(),
    )
    queue = [
        index
        for index, node_support in enumerate(support)
        if node_support <= max_support
    ]
    for removed in queue:
        for edge in range(edge_offsets[removed], edge_offsets[removed + 1]):
            if support[dependent := dependents[edge]] > max_support:
                support[dependent] -= decrements[edge]
                if support[dependent] <= max_support:
                    queue.append(dependent)
    return edges.filter((node == other) & np.isin(node, queue))
