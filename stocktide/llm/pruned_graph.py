"""A Vamana nearest-neighbour graph over one shard of unit vectors (Subramanya et al., 2019).

Node ids are row indices. The graph is a matrix with one adjacency list per row, padded with
``NO_NODE``. Every step is vectorised over a batch of searches.
"""

import numpy as np

from stocktide.llm.fitting import score_centroids, kmeans

NO_NODE = -1

_NUM_MEDOIDS = 8

# Nodes inserted in the same batch can't find each other, so cap a batch at a fraction of all nodes.
_BATCH_SIZE_DIVISOR = 8
_PRUNE_BATCH_SIZE = 512


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the nodes nearest to the k-means centroids, used as search entry points."""
    return np.unique(
        score_centroids(kmeans(points, _NUM_MEDOIDS, steps=2), points).argmax(axis=1)
    )


def build_graph(
    points: np.ndarray, degree: int, width: int, alpha: float
) -> np.ndarray:
    """Build the graph in growing batches: find candidates, prune them and add reverse edges."""
    medoids = find_medoids(points)
    edges = np.full((len(points), degree), NO_NODE)
    insert_order = np.concatenate(
        [medoids, np.setdiff1d(np.arange(len(points)), medoids)]
    )
    n_inserted = 0
    while n_inserted < len(points):
        batch = insert_order[
            n_inserted : n_inserted
            + max(len(medoids), min(n_inserted, len(points) // _BATCH_SIZE_DIVISOR))
        ]
        entry_points = np.tile(medoids, (len(batch), 1))
        beam, _ = greedy_search(points, edges, points[batch], entry_points, width)
        edges[batch] = robust_prune(
            points, batch, np.hstack([beam, entry_points]), degree, alpha
        )
        _add_reverse_edges(points, edges, batch, alpha)
        n_inserted += len(batch)
    return edges


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node.

    Repeatedly select the nearest remaining candidate, then drop the candidates that are at least
    ``alpha`` times closer to it than to the node.
    """
    neighbours = np.full((len(nodes), degree), NO_NODE)
    for start in range(0, len(nodes), _PRUNE_BATCH_SIZE):
        batch_slice = slice(start, start + _PRUNE_BATCH_SIZE)
        batch_nodes = nodes[batch_slice]
        batch_candidates = candidates[batch_slice]
        rows = np.arange(len(batch_nodes))
        vectors = points[batch_candidates]
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        node_dists = 1 - (vectors @ points[batch_nodes, :, None])[:, :, 0]
        node_dists[
            (batch_candidates == NO_NODE) | (batch_candidates == batch_nodes[:, None])
        ] = np.inf
        pairwise_dists = 1 - vectors @ vectors.transpose(0, 2, 1).copy()
        for rank in range(degree):
            nearest = node_dists.argmin(axis=1)
            selected = np.where(
                node_dists[rows, nearest] < np.inf,
                batch_candidates[rows, nearest],
                NO_NODE,
            )
            neighbours[batch_slice, rank] = selected
            is_occluded = alpha**2 * pairwise_dists[rows, nearest] <= node_dists
            node_dists[is_occluded | (batch_candidates == selected[:, None])] = np.inf
    return neighbours


def greedy_search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``width`` nodes and their cosine similarities, using beam search.

    A search stops once every node in its beam has been expanded.
    """
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, NO_NODE] = True
    beam = np.full((len(queries), width), NO_NODE)
    similarities = np.full(beam.shape, -np.inf, np.float32)
    unexpanded = np.zeros(beam.shape, bool)
    active = np.arange(len(queries))
    candidates = entry_points
    while len(active):
        unvisited = ~visited[active[:, None], candidates]
        visited[active[:, None], candidates] = True
        candidate_sims = (points.take(candidates, axis=0) @ queries[active, :, None])[
            :, :, 0
        ]
        merged_sims = np.hstack(
            [similarities[active], np.where(unvisited, candidate_sims, -np.inf)]
        )
        top_indices = (
            np.argsort(-merged_sims, axis=1)[:, :width]
            + merged_sims.shape[1] * np.c_[: len(active)]
        )
        similarities[active] = merged_sims.take(top_indices)
        beam[active] = np.hstack([beam[active], candidates]).take(top_indices)
        unexpanded[active] = np.hstack([unexpanded[active], unvisited]).take(
            top_indices
        )
        active = active[unexpanded[active].any(axis=1)]
        nearest = unexpanded[active].argmax(axis=1)
        unexpanded[active, nearest] = False
        candidates = edges[beam[active, nearest]]
    return np.where(similarities > -np.inf, beam, NO_NODE), similarities


def range_search(
    points: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    width: int,
    min_similarity: float,
) -> np.ndarray:
    """Return a query-by-node mask of the matches found with cosine at least ``min_similarity``.

    The beam width doubles while at least half of the beam is in range. Once a beam would visit as
    many vectors as the shard holds, the search falls back to a brute-force scan, so the number of
    matches is unbounded.
    """
    matches = np.zeros((len(queries), len(points) + 1), bool)
    active = np.arange(len(queries))
    while len(active):
        beam, similarities = greedy_search(
            points, edges, queries[active], entry_points[active], width
        )
        in_range = similarities >= min_similarity
        matches[active[:, None], np.where(in_range, beam, NO_NODE)] = True
        active = active[2 * in_range.sum(axis=1) >= width]
        width = 2 * width
        if width * edges.shape[1] >= len(points):
            matches[active, :NO_NODE] = queries[active] @ points.T >= min_similarity
            break
    return matches[:, :NO_NODE]


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, batch: np.ndarray, alpha: float
) -> None:
    """Add the batch's reverse edges in place, pruning nodes that exceed the maximum degree."""
    degree = edges.shape[1]
    rows, ranks = np.nonzero(edges[batch] != NO_NODE)
    # For each target, prioritise the source nodes that rank it highest.
    order = np.lexsort([ranks, edges[batch[rows], ranks]])
    sources, ranks = batch[rows[order]], ranks[order]
    targets, group_starts, group_ids = np.unique(edges[sources, ranks], True, True)
    group_positions = np.arange(len(sources)) - group_starts[group_ids]
    candidates = np.hstack([edges[targets], np.full((len(targets), degree), NO_NODE)])
    within_limit = group_positions < degree
    candidates[group_ids[within_limit], degree + group_positions[within_limit]] = (
        sources[within_limit]
    )
    edges[targets] = np.sort(candidates, axis=1)[:, degree:]
    exceeds_degree = (candidates != NO_NODE).sum(axis=1) > degree
    edges[targets[exceeds_degree]] = robust_prune(
        points, targets[exceeds_degree], candidates[exceeds_degree], degree, alpha
    )
