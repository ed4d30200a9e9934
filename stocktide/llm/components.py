"""Distributed connected components for graphs too large for a single machine.

Alternates large-star and small-star steps (Kiveris et al., 2014). The small-star step runs a full
union-find over each task's input, which merges more nodes and so converges in fewer iterations.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.joins import salted_join, salt_column
from stocktide.session import checkpoint_reliably

EDGE_SCHEMA = "node long, root long"

# Arrow batches of edges that a task merges at once: one million edges with Spark's defaults.
_BATCHES_PER_MERGE = 100


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to ``n_nodes`` - 1, given their edges."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (node, root) edges to stars, mapping each non-root node to its component's minimum."""
    while True:
        stars = checkpoint_reliably(
            edges.repartition("node").mapInArrow(_merge_local_components, EDGE_SCHEMA)
        )
        stars = stars.withColumn("salt", salt_column(stars, "node"))
        unconverged = checkpoint_reliably(_find_unconverged_nodes(stars))
        if unconverged.isEmpty():
            return stars.drop("salt")
        root_updates = unconverged.select(
            F.col("id").alias("root"), F.explode("salts").alias("salt"), "up"
        )
        joined = stars.join(root_updates, ["root", "salt"], "left")
        edges = joined.select("node", F.coalesce("up", "root").alias("root"))


def with_roots(members: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add a ``root`` column holding the component root of each row's ``node``."""
    joined = salted_join(members, connected_components(edges), ["node"], id_column)
    return joined.withColumn("root", F.coalesce("root", "node"))


def with_component_ids(
    members: DataFrame, edges: DataFrame, id_column: str
) -> DataFrame:
    """Add ``component_id``: the component's minimum id, or the row's own id if its node is null."""
    member_roots = checkpoint_reliably(with_roots(members, edges, id_column))
    min_ids = member_roots.groupBy("root").agg(F.min(id_column).alias("component_id"))
    labelled = salted_join(member_roots, min_ids, ["root"], id_column)
    return labelled.withColumn(
        "component_id", F.coalesce("component_id", id_column)
    ).drop("root")


def _merge_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_MERGE):
        edges = pa.Table.from_batches(batch_group)
        endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *np.split(node_indices, 2))]
        is_child = roots != nodes
        yield pa.record_batch({"node": nodes[is_child], "root": roots[is_child]})


def _find_unconverged_nodes(stars: DataFrame) -> DataFrame:
    """Return the min root and child salts of nodes with multiple roots, or a root and children."""
    endpoints = stars.selectExpr(
        "stack(2, node, root, null, root, null, salt) as (id, up, salt)"
    )
    nodes = endpoints.groupBy("id").agg(
        F.min("up").alias("up"),
        F.count("up").alias("ups"),
        F.collect_set("salt").alias("salts"),
    )
    return nodes.filter("ups > 1 or ups = 1 and size(salts) > 0")
