"""Test the pruned graph and embedding deduplication against brute-force cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from stocktide.llm import pruned_graph
from stocktide.llm.batches import matrix_to_list_array
from stocktide.llm.components import find_component_roots
from stocktide.llm.embedding_dedup import GraphSettings, find_near_duplicate_vectors
from stocktide.llm.vector_audit import AuditSample
from stocktide.llm.vector_cells import fit_cells
from stocktide.llm.vector_crowds import split_dense_clusters
from tests.llm.corpus import sort_rows, collect_sorted_rows, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def planted_vectors():
    """Generate random vectors, neighbours straddling the threshold, a dense cluster and duplicates."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(900, 32))
    neighbours = base[:300] + 0.42 * rng.normal(size=(300, 32))
    dense_cluster = base[-1] + 0.1 * rng.normal(size=(600, 32))
    return np.vstack([base, neighbours, dense_cluster, base[[5] * 40]]).astype(
        np.float32
    )


def touching_crowds():
    """Generate two dense clusters about the threshold angle apart, outliers, and duplicates of both."""
    rng = np.random.default_rng(2)
    centroids = np.zeros((2, 16))
    centroids[:, :2] = [[1, 0], [0.88, math.sqrt(1 - 0.88**2)]]
    members = centroids[[0, 1] * 500] + 0.01 * rng.normal(size=(1000, 16))
    outliers = centroids[[0, 1] * 40] + 0.12 * rng.normal(size=(80, 16))
    return np.vstack([members, outliers, members[:30], outliers[:5]])


def make_near_threshold_vectors(n_vectors, n_pairs):
    """Return random vectors and a neighbour at cosine similarity 0.91 for each of the first n_pairs."""
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(n_vectors, 64)))
    anchors = base[:n_pairs]
    orthogonal = rng.normal(size=(n_pairs, 64))
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    )
    return base, 0.91 * anchors + math.sqrt(1 - 0.91**2) * orthogonal


def run_dedup_with_ground_truth(spark, config, make_vectors=planted_vectors):
    vectors = make_vectors()
    table = pa.table(
        {"vec_id": np.arange(len(vectors)), "embedding": matrix_to_list_array(vectors)}
    )
    result_df = find_near_duplicate_vectors(spark.createDataFrame(table), 0.9, config)
    unit_vectors = l2_normalize(vectors.astype(float))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    return result_df.toPandas().sort_values("vec_id"), adjacency


def test_pruning_drops_candidate_occluded_by_closer_neighbour():
    angles = np.radians([0, 10, 12, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = pruned_graph.robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 1, 0, -1]]), 3, 1.2
    )
    assert neighbours.tolist() == [[1, 3, -1]]


def test_range_search_expands_beyond_initial_beam_width():
    points = l2_normalize(np.random.default_rng(1).normal(size=(3000, 5))).astype(
        np.float32
    )
    edges = pruned_graph.build_graph(points, degree=10, width=16, alpha=1.2)
    entry_points = np.tile(pruned_graph.find_medoids(points), (100, 1))
    matches = pruned_graph.range_search(
        points, edges, points[:100], entry_points, 8, 0.9
    )
    in_range = points[:100] @ points.T >= 0.9
    assert in_range.sum(axis=1).mean() > 16
    assert (matches & in_range).sum() >= 0.99 * in_range.sum() and not (
        matches & ~in_range
    ).any()


@pytest.mark.parametrize(
    "crowd_rows", [200, 10**6], ids=["crowd counted", "crowd searched"]
)
def test_small_shards_have_high_recall_and_no_false_positives(spark, crowd_rows):
    config = GraphSettings(shard_rows=256, degree=12, beam=16, crowd_rows=crowd_rows)
    result, adjacency = run_dedup_with_ground_truth(spark, config)
    degrees = adjacency.sum(axis=1)
    roots = find_component_roots(len(adjacency), *np.nonzero(adjacency))
    assert (result.n_links <= degrees).all() and result.n_links.sum() % 2 == 0
    assert (result.n_links == degrees)[(0 < degrees) & (degrees < 50)].mean() >= 0.9
    assert (result.n_links == degrees)[degrees >= 50].mean() >= 0.95
    assert (roots[result.component_id] == roots).all()
    assert (result.component_id == roots).mean() > 0.98
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_audit_widens_search_when_recall_is_low(spark):
    low_recall_config = GraphSettings(
        shard_rows=256, homes=1, probes=1, degree=12, beam=8, least_recall=0.97
    )
    result, adjacency = run_dedup_with_ground_truth(spark, low_recall_config)
    degrees = adjacency.sum(axis=1)[:-40]
    recall = (result.n_links[:-40][degrees > 0] / degrees[degrees > 0]).mean()
    assert recall >= result.audited_recall.max() - 1e-9 >= 0.97


def test_finds_rare_edges_missing_from_initial_audit_sample(spark):
    low_recall_config = GraphSettings(shard_rows=256, homes=1, probes=1, audit_rows=20)
    result, adjacency = run_dedup_with_ground_truth(
        spark,
        low_recall_config,
        lambda: np.vstack(make_near_threshold_vectors(2000, 12)),
    )
    assert result.n_links.sum() == adjacency.sum() == 24
    assert (result.audited_recall == 1).all()


def test_partial_audit_reports_lower_bound_on_recall(spark):
    config = GraphSettings(audit_rows=200)
    result, adjacency = run_dedup_with_ground_truth(
        spark, config, lambda: np.vstack(make_near_threshold_vectors(800, 800))
    )
    assert 0.95 <= result.audited_recall.max() < result.n_links.sum() / adjacency.sum()


def test_small_audit_sample_gives_low_recall_bound_unless_exhaustive(spark):
    true_degrees = pa.table({"node": [1, 2], "links": [1, 1]})
    matches_df = spark.createDataFrame([(1, 1), (2, 1)], "node long, found long")
    assert AuditSample(true_degrees, is_whole=False).recall(matches_df) < 0.5
    assert AuditSample(true_degrees, is_whole=True).recall(matches_df) == 1
    assert AuditSample(true_degrees[:0], is_whole=False).recall(matches_df) == 0


def test_routing_colocates_similar_pairs_with_1000_cells(spark):
    base, neighbours = make_near_threshold_vectors(3000, 3000)
    pairs_df = spark.createDataFrame(
        pa.table(
            {"a": matrix_to_list_array(base), "b": matrix_to_list_array(neighbours)}
        )
    )
    cells = fit_cells(pairs_df.selectExpr("a as vector"), 1000, sample_rows=3000)
    probes = GraphSettings().for_cells(cells.size()).probes
    routed_df = pairs_df.select(
        *(cells.nearest(side, probes).alias(side) for side in "ab")
    )
    colocated_df = routed_df.where(
        "arrays_overlap(a, slice(b, 1, 2)) or arrays_overlap(b, slice(a, 1, 2))"
    )
    assert colocated_df.count() >= 0.97 * len(base)


def test_adjacent_dense_clusters_and_outliers_match_brute_force(spark):
    config = GraphSettings(shard_rows=128, crowd_rows=200)
    result, adjacency = run_dedup_with_ground_truth(spark, config, touching_crowds)
    assert 0 < adjacency[:1000:2, 1:1000:2].mean() < 1
    assert result.n_links.tolist() == adjacency.sum(axis=1).tolist()
    assert (
        result.component_id
        == find_component_roots(len(adjacency), *np.nonzero(adjacency))
    ).all()


def test_dense_cluster_yields_one_row_per_member_and_skips_search(spark):
    points_df = spark.range(50_000).selectExpr(
        "id node", "array(1d, id / 1e6) vector", "2L count", "xxhash64(id) hash"
    )
    remaining_df, matches_df = split_dense_clusters(
        points_df, 0.9, crowd_rows=512, sample_rows=100, block_rows=512
    )
    assert remaining_df.isEmpty()
    assert collect_sorted_rows(matches_df.groupBy("root", "found").count()) == [
        (0, 99_998, 50_000)
    ]


def test_dense_cluster_does_not_match_vectors_of_different_dimension(spark):
    rows = [(n, [1.0, n / 1e4]) for n in range(100)] + [
        (100, [1.0, 0.0, 0.0]),
        (101, None),
    ]
    embeddings_df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    result_df = find_near_duplicate_vectors(
        embeddings_df, settings=GraphSettings(crowd_rows=20)
    )
    counts_df = result_df.groupBy("component_id", "n_links").count()
    assert collect_sorted_rows(counts_df) == [(0, 99, 100), (100, 0, 1), (101, 0, 1)]


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.0, 0.0], 4, 1),
        (2, [1e300, 1e299], 4, 1),
        (3, [1e-300, -0.0], 4, 1),
        (3, [1e-300, -0.0], 4, 1),
        (None, [1.0, 0.0], 4, 1),
        (5, [1.0, 0.0, 0.0], 1, 5),
        (6, [1.0, 0.0, 0.48], 2, 5),
        (7, [1.0, 0.0, 0.49], 1, 5),
        (8, [-1.0, 0.0], 0, 8),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows += [
        (vec_id, vector, 0, vec_id) for vec_id, vector in enumerate(invalid_vectors, 10)
    ]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame([row[:2] for row in rows], EMBEDDINGS_SCHEMA)
    )
    expected = [
        (vec_id, n_links, root, vec_id == root, 1.0)
        for vec_id, _, n_links, root in rows
    ]
    assert collect_sorted_rows(find_near_duplicate_vectors(embeddings_df)) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(
        spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    ).isEmpty()
