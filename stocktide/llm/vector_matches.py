"""Per-task aggregation of matching vector pairs into match counts and spanning edges."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from stocktide.llm.components import find_component_roots

# A node, a root in the same connected component, and a partial count of directly matching rows.
MATCH_SCHEMA = "node long, root long, found long"

# Number of queries that a task compares against its members at once.
QUERY_BATCH_SIZE = 512


def aggregate_matches(
    members: pa.Table, queries: pa.Table, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Aggregate batches of matching (query, member) indices into ``MATCH_SCHEMA`` rows.

    ``members`` and ``queries`` must both have the columns (node, count).
    """
    nodes = np.concatenate([members["node"].to_numpy(), queries["node"].to_numpy()])
    row_counts = np.concatenate(
        [members["count"].to_numpy(), queries["count"].to_numpy()]
    )
    roots = np.arange(len(nodes))
    match_counts = np.zeros(len(nodes), np.int64)
    for query_indices, member_indices in pairs:
        query_indices = query_indices + len(members)
        np.add.at(match_counts, query_indices, row_counts[member_indices])
        np.add.at(match_counts, member_indices, row_counts[query_indices])
        roots = find_component_roots(
            len(nodes), roots[query_indices], roots[member_indices]
        )[roots]
    return pa.table(
        {"node": nodes, "root": nodes[roots], "found": match_counts}
    ).filter(match_counts > 0)
