"""Near-duplicate detection for embeddings using a robustly pruned nearest-neighbour graph.

1. Deduplicate identical vectors into one node, and link large dense clusters exactly through their
   centres (:mod:`stocktide.llm.vector_crowds`). Assign each remaining node to the shards of its few
   nearest cluster cells, splitting oversized cells into multiple shards.
2. Build a graph per shard (:mod:`stocktide.llm.pruned_graph`) and merge each node's adjacency lists.
3. Query all shards of each node's nearest cells, and verify every match in double precision. Tasks
   return counts and spanning edges, never all pairs.
4. Compare a sample with enough linked nodes against all nodes (:mod:`stocktide.llm.vector_audit`).
   Repeat the search with more probes and a wider beam until this audit confirms the target recall.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm import pruned_graph
from stocktide.llm.batches import to_list_array, to_matrix
from stocktide.llm.components import with_component_ids
from stocktide.llm.pruned_graph import NO_NODE
from stocktide.llm.vector_audit import draw_audit_sample, min_sample_size_for_recall
from stocktide.llm.vector_cells import fit_cells, normalize_vectors
from stocktide.llm.vector_crowds import split_dense_clusters
from stocktide.llm.vector_matches import (
    MATCH_SCHEMA,
    QUERY_BATCH_SIZE,
    aggregate_matches,
)
from stocktide.operators.joins import salted_join
from stocktide.operators.lookups import join_lookup
from stocktide.session import checkpoint_reliably

_log = logging.getLogger(__name__)

# The search runs in single precision, so it also returns candidates this far below the threshold.
_SEARCH_TOLERANCE = 1e-4

# More cells separate more similar pairs. Above this count, probes scale with the cube root of the
# cell count, which keeps the fraction of pairs that share a cell roughly constant.
_SMALL_CELL_COUNT = 16

_SHARD_KEYS = ["length", "cell", "part"]


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building, searching and auditing the index. Every vector is indexed and queried.

    Attributes:
        shard_rows: approximate maximum number of vectors per shard and queries per task block.
        homes: number of nearest cells in which each vector is indexed (its home cells).
        probes: initial number of nearest cells searched per query, scaled up when there are many
            cells. Must be at least ``homes``.
        degree: number of neighbours per node in each of its shards.
        alpha: pruning factor; values above 1 keep some longer edges.
        beam: initial beam width of the search.
        crowd_rows: approximate cluster size at which near-duplicates are counted, not searched.
        sample_rows: maximum number of vectors used to fit cells and dense cluster centres, and the
            approximate maximum added to the audit per step.
        audit_rows: approximate initial number of vectors whose links are counted by brute force.
        audit_linked: the audit grows until this many of its vectors have a link, or it covers all.
        least_recall: minimum fraction of the audited links that the search must find.
    """

    shard_rows: int = 4096
    homes: int = 2
    probes: int = 4
    degree: int = 24
    alpha: float = 1.2
    beam: int = 32
    crowd_rows: int = 512
    sample_rows: int = 20_000
    audit_rows: int = 2_000
    audit_linked: int = 300
    least_recall: float = 0.95

    def for_cells(self, n_cells: int) -> "GraphSettings":
        """Return a copy with the initial probe count scaled for ``n_cells`` cells."""
        scale = math.cbrt(max(1, n_cells / _SMALL_CELL_COUNT))
        return replace(self, probes=math.ceil(self.probes * scale))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept, audited_recall) per (vec_id, embedding) row.

    Two rows are linked if their vectors have the same dimension and a cosine similarity of at least
    ``threshold``. A few links may be missed, but there are no false positives. Null, empty and zero
    vectors, and those with a null or non-finite element, are never linked. ``component_id`` is the
    minimum id in the connected component, and ``kept`` is true if that is the row's own id. Every
    row is returned and counted, including duplicates and rows with null ids. Other columns are
    ignored, and empty input gives empty output. ``audited_recall`` is the link recall for the
    searched vectors: exact if the audit covered all of them, otherwise a lower confidence bound.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid_vector = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), vector
    )
    hash_columns = {
        "hash": F.xxhash64("vector"),
        "check": F.xxhash64(F.lit(1), "vector"),
    }
    hashed = embeddings.select("vec_id", valid_vector.alias("vector")).withColumns(
        hash_columns
    )
    distinct = hashed.dropna(subset="vector").groupBy("vector", *hash_columns).count()
    points = checkpoint_reliably(
        distinct.withColumn("node", F.monotonically_increasing_id())
    )

    matches, recall = _find_matches_with_recall(points, threshold, settings)
    n_links = (F.col("count") - 1 + F.col("found")).alias("n_links")
    nodes = _with_match_counts(points, matches).select(*hash_columns, "node", n_links)
    members = checkpoint_reliably(
        salted_join(hashed.drop("vector"), nodes, list(hash_columns), "vec_id")
    )
    edges = matches.filter("node != root").select("node", "root")
    return with_component_ids(members, edges, "vec_id").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        "component_id",
        F.equal_null("vec_id", "component_id").alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def _find_matches_with_recall(
    points: DataFrame, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, float]:
    """Return spanning edges and partial link counts as (node, root, found), and their recall."""
    remaining, cluster_matches = split_dense_clusters(
        points,
        threshold,
        settings.crowd_rows,
        settings.sample_rows,
        settings.shard_rows,
    )
    n_remaining = remaining.count()
    if not n_remaining:
        return checkpoint_reliably(cluster_matches), 1.0
    target_cells = math.ceil(2 * settings.homes * n_remaining / settings.shard_rows)
    cells = fit_cells(remaining, target_cells, settings.sample_rows)
    settings = settings.for_cells(cells.size())
    min_linked = max(
        settings.audit_linked, min_sample_size_for_recall(settings.least_recall)
    )
    audit = draw_audit_sample(
        points,
        remaining,
        threshold,
        min_linked,
        settings.audit_rows,
        settings.sample_rows,
    )
    routed = checkpoint_reliably(
        remaining.withColumn("cells", cells.nearest("vector", settings.probes))
    )
    graph = checkpoint_reliably(_build_merged_graph(routed, settings))
    while True:
        matches = checkpoint_reliably(
            _search_shards(routed, graph, threshold, settings).union(cluster_matches)
        )
        recall = audit.recall(matches)
        if recall >= settings.least_recall or settings.beam >= n_remaining:
            return matches, recall
        settings = replace(settings, probes=2 * settings.probes, beam=2 * settings.beam)
        _log.info("recall is %.3f; searching again with %s", recall, settings)
        routed = checkpoint_reliably(
            remaining.withColumn("cells", cells.nearest("vector", settings.probes))
        )


def _explode_nearest_cells(routed: DataFrame, n_cells: int) -> DataFrame:
    """Explode each node into one row for each of its ``n_cells`` nearest cells."""
    cell = F.posexplode(F.slice("cells", 1, n_cells)).alias("place", "cell")
    return routed.select("*", cell).withColumn("length", F.size("vector"))


def _assign_cell_shards(
    routed: DataFrame, df: DataFrame, n_cells: int, settings: GraphSettings
) -> DataFrame:
    """Explode by nearest cell and add its counts of shards (``parts``) and query ``blocks``."""
    probes = _explode_nearest_cells(routed, settings.probes)
    cell_sizes = probes.groupBy("cell").agg(
        F.ceil(F.count_if(F.col("place") < settings.homes) / settings.shard_rows).alias(
            "parts"
        ),
        F.ceil(F.count("*") / settings.shard_rows).alias("blocks"),
    )
    return join_lookup(
        _explode_nearest_cells(df, n_cells),
        cell_sizes.filter("parts > 0"),
        ["cell"],
        census=probes,
    )


def _build_merged_graph(routed: DataFrame, settings: GraphSettings) -> DataFrame:
    """Return (node, neighbours) rows with at most ``homes * degree`` neighbours per node."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        vectors = normalize_vectors(shard["vector"]).astype(np.float32)
        edges = pruned_graph.build_graph(
            vectors, settings.degree, settings.beam, settings.alpha
        )
        nodes = shard["node"].to_numpy()
        is_edge = edges != NO_NODE
        return pa.table(
            {
                "node": nodes,
                "near": to_list_array(nodes[edges[is_edge]], is_edge.sum(axis=1)),
            }
        )

    members = _assign_cell_shards(routed, routed, settings.homes, settings)
    members = members.withColumns(
        {"part": F.pmod("hash", "parts"), "turn": F.xxhash64("hash", "cell")}
    )
    shards = members.select(*_SHARD_KEYS, "turn", "node", "vector").groupBy(
        *_SHARD_KEYS
    )
    adjacency_lists = shards.applyInArrow(
        build_shard_graph, "node long, near array<long>"
    )
    merged = F.array_distinct(F.flatten(F.collect_list("near")))
    return adjacency_lists.groupBy("node").agg(merged.alias("neighbours"))


def _search_shards(
    routed: DataFrame, graph: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Run each of a cell's query blocks against every shard of that cell."""
    common_columns = ["length", "cell", "node", "hash", "count", "cells", "vector"]
    members = _assign_cell_shards(
        routed, routed.join(graph, "node"), settings.homes, settings
    ).selectExpr(
        *common_columns,
        "neighbours",
        "pmod(hash, parts) part",
        "explode(sequence(0, blocks - 1)) block",
    )
    queries = _assign_cell_shards(routed, routed, settings.probes, settings).selectExpr(
        *common_columns,
        "explode(sequence(0, parts - 1)) part",
        "pmod(check, blocks) block",
    )
    # Re-alias the columns: Spark can't cogroup two views of one table that share column references.
    queries = queries.select(*(F.col(name).alias(name) for name in queries.columns))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        shard = shard.sort_by("hash")
        return aggregate_matches(
            shard, block, _iter_verified_pairs(shard, block, threshold, settings)
        )

    cogrouped = members.groupBy(*_SHARD_KEYS, "block").cogroup(
        queries.groupBy(*_SHARD_KEYS, "block")
    )
    return cogrouped.applyInArrow(search_shard, MATCH_SCHEMA)


def _iter_verified_pairs(
    shard: pa.Table, queries: pa.Table, threshold: float, settings: GraphSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (query, member) indices of the verified matches that this shard must report."""
    if not len(shard):
        return
    member_vectors = normalize_vectors(shard["vector"])
    points = member_vectors.astype(np.float32)
    edges = _get_shard_edges(shard)
    medoids = pruned_graph.find_medoids(points)
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = queries.slice(start, QUERY_BATCH_SIZE)
        query_vectors = normalize_vectors(batch["vector"])
        # A query indexed in this shard also starts at its own node, next to its nearest neighbours.
        self_indices = _get_shard_positions(batch["node"], shard)
        self_indices = np.where(np.isin(self_indices, medoids), NO_NODE, self_indices)
        entry_points = np.column_stack(
            [np.tile(medoids, (len(batch), 1)), self_indices]
        )
        min_similarity = threshold - _SEARCH_TOLERANCE
        is_candidate = pruned_graph.range_search(
            points,
            edges,
            query_vectors.astype(np.float32),
            entry_points,
            settings.beam,
            min_similarity,
        )
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        if len(rows):
            is_match = is_candidate[np.ix_(rows, columns)] & (
                query_vectors[rows] @ member_vectors[columns].T >= threshold
            )
            is_match &= _is_reporting_cell(
                batch.take(rows), shard.take(columns), settings.homes
            )
            query_indices, member_indices = np.nonzero(is_match)
            yield start + rows[query_indices], columns[member_indices]


def _get_shard_positions(nodes: pa.ChunkedArray, shard: pa.Table) -> np.ndarray:
    return (
        pc.index_in(nodes, shard["node"].combine_chunks()).fill_null(NO_NODE).to_numpy()
    )


def _get_shard_edges(shard: pa.Table) -> np.ndarray:
    """Restrict the merged graph to this shard. Edges that leave it are used in other shards."""
    degrees = pc.list_value_length(shard["neighbours"]).to_numpy()
    edges = np.full((len(shard), degrees.max() + 1), NO_NODE)
    is_edge = np.arange(edges.shape[1]) < degrees[:, None]
    edges[is_edge] = _get_shard_positions(pc.list_flatten(shard["neighbours"]), shard)
    return np.sort(edges, axis=1)[:, -max(1, (edges != NO_NODE).sum(axis=1).max()) :]


def _is_reporting_cell(
    queries: pa.Table, members: pa.Table, n_home_cells: int
) -> np.ndarray:
    """Return a mask that deduplicates pairs found in multiple cells or in both directions.

    The lowest shared home cell reports a pair, or else the lowest cell where one probes the other.
    """
    current_cell = members["cell"][0].as_py()
    query_cells = to_matrix(queries["cells"])
    member_cells = to_matrix(members["cells"])

    def share_cell(
        left_cells: np.ndarray, right_cells: np.ndarray, upper_bound: float = math.inf
    ) -> np.ndarray:
        common_cells = np.intersect1d(left_cells[left_cells < upper_bound], right_cells)
        left, right = (
            (side[:, :, None] == common_cells).any(axis=1)
            for side in (left_cells, right_cells)
        )
        return left.astype(np.float32) @ right.T.astype(np.float32) > 0

    query_homes = query_cells[:, :n_home_cells]
    member_homes = member_cells[:, :n_home_cells]
    is_ordered = queries["hash"].to_numpy()[:, None] < members["hash"].to_numpy()
    home_mask = is_ordered & ~share_cell(query_homes, member_homes, current_cell)
    probe_mask = ~(
        share_cell(query_homes, member_homes)
        | share_cell(query_cells, member_homes, current_cell)
        | share_cell(query_homes, member_cells, current_cell)
    )
    return np.where(
        (query_homes == current_cell).any(axis=1, keepdims=True), home_mask, probe_mask
    )


def _with_match_counts(points: DataFrame, matches: DataFrame) -> DataFrame:
    totals = matches.groupBy("node").agg(F.sum("found").alias("found"))
    return points.join(totals, "node", "left").fillna(0, "found")
