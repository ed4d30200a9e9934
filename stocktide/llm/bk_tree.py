"""A Burkhard-Keller tree over one shard of fingerprints, with vectorized batch search.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, a query at
distance d from a node can match only in the subtrees under edges d - radius to d + radius.
"""

import numpy as np

from stocktide.llm.hamming import BITS

# A tree is an array of nodes with the root first; ``edge`` is a node's distance to its parent.
NODE_DTYPE = np.dtype([("fingerprint", "<u8"), ("parent", "<i4"), ("edge", "u1")])


def build_tree(fingerprints: np.ndarray) -> np.ndarray:
    """Build a BK-tree from distinct unsigned fingerprints, with nodes in input order."""
    values = fingerprints.tolist()
    children: list[dict[int, int]] = [{} for _ in values]
    nodes = [(values[0], 0, 0)]
    for new_node, value in enumerate(values[1:], 1):
        current_node = 0
        while current_node != new_node:
            parent = current_node
            edge = (value ^ values[current_node]).bit_count()
            current_node = children[parent].setdefault(edge, new_node)
        nodes.append((value, parent, edge))
    return np.array(nodes, NODE_DTYPE)


def search(
    tree: np.ndarray, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query indices, node indices) of all pairs within Hamming distance ``radius``."""
    # The root is never a child, so zero means no edge. Padding keeps every window in bounds.
    children = np.zeros((len(tree), BITS + 1 + 2 * radius), np.int32)
    children[tree["parent"], tree["edge"] + radius] = np.arange(len(tree))
    windows = np.lib.stride_tricks.sliding_window_view(children, 2 * radius + 1, axis=1)
    values = tree["fingerprint"].copy()

    query_indices = np.arange(len(queries))
    node_indices = np.zeros(len(queries), np.int32)
    matches = []
    while len(query_indices):
        distances = np.bitwise_count(queries[query_indices] ^ values[node_indices])
        within_radius = distances <= radius
        matches.append(
            np.stack([query_indices[within_radius], node_indices[within_radius]])
        )
        candidates = windows[node_indices, distances].ravel()
        edge_indices = np.flatnonzero(candidates > 0)
        query_indices = query_indices[edge_indices // (2 * radius + 1)]
        node_indices = candidates[edge_indices]
    return tuple(np.hstack(matches))
