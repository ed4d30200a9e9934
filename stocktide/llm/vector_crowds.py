"""Exact matching for dense near-duplicate clusters without intra-cluster pairwise comparisons.

Angular distance satisfies the triangle inequality, so all vectors within half the threshold angle
of a centroid match each other and only need to be counted. For the same reason, only outside
vectors near the cluster boundary can match a member. These candidates are compared with all
members in blocks.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.batches import map_values, to_list_array
from stocktide.llm.frames import bounded_sample
from stocktide.llm.vector_cells import group_by_dimension, normalize_vectors
from stocktide.llm.vector_matches import (
    MATCH_SCHEMA,
    QUERY_BATCH_SIZE,
    aggregate_matches,
)
from stocktide.session import checkpoint_reliably

# Minimum sampled members per centroid. The sample is sized to contain twice as many.
_MIN_SAMPLE_NEIGHBOURS = 4

# Safety margin on angles, so that rounding errors cause neither false nor missed matches.
_ANGLE_TOLERANCE = 1e-6

_CHUNK_SIZE = 2**19


class DenseClusterCentroids(NamedTuple):
    """Dense cluster centroids, indexed by cluster id. The sample size bounds their number."""

    vectors: pa.Array

    def membership(self, vector: Column | str, radius: float) -> Column:
        """Return a struct of the nearest cluster's id (``crowd``) and ``angle`` to its centroid.

        The cluster id is null if the angle exceeds ``radius``.
        """

        def assign_clusters(vectors: pa.Array) -> pa.Array:
            nearest_ids = np.zeros(len(vectors), np.int64)
            min_angles = np.full(len(vectors), np.inf)
            for row_indices, cluster_ids, angles in self._angles(vectors):
                nearest_ids[row_indices], min_angles[row_indices] = cluster_ids[
                    angles.argmin(axis=1)
                ], angles.min(axis=1)
            columns = [pa.array(nearest_ids, mask=min_angles > radius), min_angles]
            return pa.StructArray.from_arrays(columns, ["crowd", "angle"])

        return map_values(
            vector, assign_clusters, "crowd long, angle double", _CHUNK_SIZE
        )

    def within(self, vector: Column | str, search_radii: np.ndarray) -> Column:
        """Return the ids of all clusters whose angular search radius covers the vector."""

        def find_nearby_clusters(vectors: pa.Array) -> pa.Array:
            in_range = np.zeros((len(vectors), len(search_radii)), bool)
            for row_indices, cluster_ids, angles in self._angles(vectors):
                in_range[np.ix_(row_indices, cluster_ids)] = (
                    angles <= search_radii[cluster_ids]
                )
            return to_list_array(np.nonzero(in_range)[1], in_range.sum(axis=1))

        return map_values(vector, find_nearby_clusters, "array<long>", _CHUNK_SIZE)

    def _angles(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (row indices, cluster ids, pairwise angles) for each vector dimension."""
        centroids_by_dim = group_by_dimension(self.vectors)
        for dim, (row_indices, points) in group_by_dimension(vectors).items():
            if dim in centroids_by_dim:
                cluster_ids, centroids = centroids_by_dim[dim]
                yield row_indices, cluster_ids, _cosine_to_angle(points @ centroids.T)


def split_dense_clusters(
    points: DataFrame,
    threshold: float,
    crowd_rows: int,
    sample_rows: int,
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the unclustered points and all matches (``MATCH_SCHEMA``) of the clustered points.

    Cluster detection only affects cost: members of an undetected cluster remain among the
    unclustered points.

    Args:
        points: materialised rows (node, vector, count, hash) of distinct valid vectors.
        crowd_rows: approximate minimum cluster size to detect.
        sample_rows: maximum number of vectors sampled to find centroids.
        block_rows: approximate maximum number of members, and of candidates, compared per task.
    """
    radius = _cosine_to_angle(threshold) / 2 - _ANGLE_TOLERANCE
    sample_size = min(
        sample_rows, math.ceil(2 * _MIN_SAMPLE_NEIGHBOURS * points.count() / crowd_rows)
    )
    sample = (
        bounded_sample(points, "hash", sample_size)
        .select("vector")
        .toArrow()[0]
        .combine_chunks()
    )
    centroid_vectors = [
        centroid
        for _, vectors in group_by_dimension(sample).values()
        for centroid in _find_centroids(vectors, radius)
    ]
    if not centroid_vectors:
        return points, points.selectExpr("node", "node as root", "0L as found").limit(0)

    centroids = DenseClusterCentroids(pa.array(centroid_vectors))
    assignments = points.withColumn("place", centroids.membership("vector", radius))
    assignments = checkpoint_reliably(assignments.select(*points.columns, "place.*"))
    members = assignments.filter("crowd is not null")
    aggregations = (
        F.sum("count").alias("rows"),
        F.min("node").alias("root"),
        F.max("angle").alias("rim"),
    )
    n_member_blocks = F.ceil(F.count("*") / block_rows).alias("parts")
    clusters = checkpoint_reliably(
        members.groupBy("crowd").agg(*aggregations, n_member_blocks)
    )
    internal_matches = members.join(F.broadcast(clusters), "crowd")
    internal_matches = internal_matches.select(
        "node", "root", (F.col("rows") - F.col("count")).alias("found")
    )
    candidates = checkpoint_reliably(
        _route_to_nearby_clusters(assignments, clusters, centroids, threshold)
    )
    external_matches = _match_across_clusters(
        members, candidates, clusters, threshold, block_rows
    )
    return assignments.filter("crowd is null").select(
        *points.columns
    ), internal_matches.union(external_matches)


def _cosine_to_angle(cosine: np.ndarray | float) -> np.ndarray | float:
    return np.arccos(np.clip(cosine, -1, 1))


def _find_centroids(sample: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Yield the centroid of each unit-vector neighbourhood with enough members in ``radius``."""
    is_unassigned = np.ones(len(sample), bool)
    for start in range(0, len(sample), QUERY_BATCH_SIZE):
        is_neighbour = sample[start : start + QUERY_BATCH_SIZE] @ sample.T >= math.cos(
            2 * radius
        )
        for seed in np.flatnonzero(is_neighbour.sum(axis=1) >= _MIN_SAMPLE_NEIGHBOURS):
            if not is_unassigned[start + seed]:
                continue
            neighbours = np.flatnonzero(is_neighbour[seed] & is_unassigned)
            centroid = sample[neighbours].mean(axis=0)
            in_radius = sample[neighbours] @ centroid > math.cos(
                radius
            ) * np.linalg.norm(centroid)
            is_unassigned[neighbours] = False
            if in_radius.sum() >= _MIN_SAMPLE_NEIGHBOURS:
                yield centroid


def _route_to_nearby_clusters(
    assignments: DataFrame,
    clusters: DataFrame,
    centroids: DenseClusterCentroids,
    threshold: float,
) -> DataFrame:
    """Replicate each point to every other cluster in which it could have a match.

    Clustered points are only routed to clusters with a higher id, so each pair is compared once.
    """
    search_radii = np.full(len(centroids.vectors), -1.0)
    for cluster_id, cluster_radius in clusters.select("crowd", "rim").collect():
        search_radii[cluster_id] = (
            cluster_radius + _cosine_to_angle(threshold) + _ANGLE_TOLERANCE
        )
    candidates = assignments.withColumnRenamed("crowd", "own")
    candidates = candidates.withColumn(
        "crowd", F.explode(centroids.within("vector", search_radii))
    )
    return candidates.filter("own is null or own < crowd")


def _match_across_clusters(
    members: DataFrame,
    candidates: DataFrame,
    clusters: DataFrame,
    threshold: float,
    block_rows: int,
) -> DataFrame:
    """Compare each cluster's candidates and members blockwise, returning ``MATCH_SCHEMA`` rows."""
    candidate_block_counts = candidates.groupBy("crowd").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    block_counts = F.broadcast(
        candidate_block_counts.join(clusters, "crowd").select(
            "crowd", "parts", "blocks"
        )
    )
    # Alias the columns: Spark cannot cogroup two views of one table that share column references.
    aliased_columns = [
        f"{name} as {name}" for name in ("crowd", "node", "count", "vector")
    ]
    members = members.join(block_counts, "crowd").selectExpr(
        *aliased_columns,
        "pmod(hash, parts) part",
        "explode(sequence(0, blocks - 1)) block",
    )
    candidates = candidates.join(block_counts, "crowd").selectExpr(
        *aliased_columns,
        "explode(sequence(0, parts - 1)) part",
        "pmod(hash, blocks) block",
    )

    def match_blocks(member_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return aggregate_matches(
            member_block,
            candidate_block,
            _iter_matching_pairs(member_block, candidate_block, threshold),
        )

    keys = ["crowd", "part", "block"]
    return (
        members.groupBy(*keys)
        .cogroup(candidates.groupBy(*keys))
        .applyInArrow(match_blocks, MATCH_SCHEMA)
    )


def _iter_matching_pairs(
    members: pa.Table, queries: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if not len(members):
        return
    member_vectors = normalize_vectors(members["vector"])
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        query_vectors = normalize_vectors(
            queries["vector"].slice(start, QUERY_BATCH_SIZE)
        )
        query_indices, member_indices = np.nonzero(
            query_vectors @ member_vectors.T >= threshold
        )
        yield start + query_indices, member_indices
