"""Estimate similarity search recall by brute-force comparison of a sample against all vectors.

Only vectors with at least one link are informative about recall, so the sample grows until it
contains enough of them. If links are very rare, it covers every vector and the cost is quadratic.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.batches import iter_chunk_slices
from stocktide.llm.frames import sum_vectors, deterministic_uniform
from stocktide.llm.vector_cells import group_by_dimension
from stocktide.llm.vector_matches import QUERY_BATCH_SIZE

_CHUNK_SIZE = 2**19

# Z-score for a one-sided lower bound at about 97.5% confidence.
_CONFIDENCE_Z_SCORE = 1.96


class AuditSample(NamedTuple):
    """Ground truth (node, links) for sampled nodes with links, and whether all were sampled."""

    linked: pa.Table
    is_whole: bool

    def recall(self, matches: DataFrame) -> float:
        """Return the lower of per-link (micro) and per-node (macro) recall.

        ``matches`` follows ``MATCH_SCHEMA``. The result is exact if all nodes were sampled, and a
        lower confidence bound otherwise.
        """
        if not len(self.linked):
            return float(self.is_whole)
        ground_truth = matches.sparkSession.createDataFrame(self.linked)
        sampled_matches = matches.join(F.broadcast(ground_truth), "node", "left_semi")
        totals = sampled_matches.groupBy("node").agg(F.sum("found").alias("found"))
        sample = ground_truth.join(totals, "node", "left").fillna(0, "found").toArrow()
        sample = sample.sort_by([("links", "ascending"), ("found", "ascending")])
        found = sample["found"].to_numpy()
        expected = sample["links"].to_numpy()
        micro_recall = found.sum() / expected.sum()
        macro_recall = (found / expected).mean()
        if not self.is_whole:
            micro_recall -= (
                _CONFIDENCE_Z_SCORE
                * np.linalg.norm(found - micro_recall * expected)
                / expected.sum()
            )
            macro_recall = _wilson_bound(macro_recall, len(expected))
        return float(max(0, min(micro_recall, macro_recall)))


def draw_audit_sample(
    points: DataFrame,
    queries: DataFrame,
    threshold: float,
    min_linked_nodes: float,
    initial_rows: int,
    max_rows_per_step: int,
) -> AuditSample:
    """Sample ``queries`` until ``min_linked_nodes`` of them have a link or all are sampled.

    Args:
        points: materialised rows (node, vector, count, hash) of distinct valid vectors.
        queries: non-empty subset of ``points`` whose links the search should find.
        initial_rows: approximate initial sample size, which then doubles at each step.
        max_rows_per_step: approximate cap on the rows added per step. Vectors are not retained
            between steps.
    """
    n_rows = queries.count()
    uniform = deterministic_uniform("hash", "audit")
    tables, n_sampled = [], 0
    while n_sampled < n_rows and sum(map(len, tables)) < min_linked_nodes:
        target_size = n_sampled + max(initial_rows, min(n_sampled, max_rows_per_step))
        new_queries = queries.filter(
            (uniform >= n_sampled / n_rows) & (uniform < target_size / n_rows)
        )
        sample = new_queries.select("node", "vector", "count").toArrow()
        nodes = sample["node"].to_numpy()
        link_counts = _count_links(points, sample, threshold)
        tables.append(
            pa.table(
                {"node": nodes[link_counts > 0], "links": link_counts[link_counts > 0]}
            )
        )
        n_sampled = target_size
    return AuditSample(pa.concat_tables(tables).combine_chunks(), n_sampled >= n_rows)


def min_sample_size_for_recall(recall: float) -> float:
    """Return the number of linked nodes needed to confirm ``recall``, allowing for a few misses."""
    return (
        4 * _CONFIDENCE_Z_SCORE**2 * recall / (1 - recall) if recall < 1 else math.inf
    )


def _count_links(points: DataFrame, sample: pa.Table, threshold: float) -> np.ndarray:
    """Count the rows linked to each sampled vector, excluding its exact duplicates."""
    queries_by_dim = group_by_dimension(sample["vector"].combine_chunks())
    sample_size = len(sample)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        counts = np.zeros(sample_size)
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["vector"], _CHUNK_SIZE)
        ):
            for dim, (row_indices, vectors) in group_by_dimension(
                chunk["vector"]
            ).items():
                query_indices, query_vectors = queries_by_dim.get(dim, ((), ()))
                row_counts = chunk["count"].to_numpy()[row_indices]
                for start in range(0, len(query_indices), QUERY_BATCH_SIZE):
                    is_match = (
                        query_vectors[start : start + QUERY_BATCH_SIZE] @ vectors.T
                        >= threshold
                    )
                    matched_indices = np.flatnonzero(is_match.any(axis=1))
                    counts[query_indices[start + matched_indices]] += (
                        is_match[matched_indices] @ row_counts
                    )
        yield counts

    counts_with_self = sum_vectors(
        points.select("vector", "count"), count_partition, sample_size
    )
    return counts_with_self.astype(np.int64) - sample["count"].to_numpy()


def _wilson_bound(mean: float, n: int) -> float:
    """Return the Wilson score lower bound for a mean of proportions.

    The bound is conservative, since values in [0, 1] have at most Bernoulli variance.
    """
    margin = _CONFIDENCE_Z_SCORE * math.sqrt(
        mean * (1 - mean) * n + _CONFIDENCE_Z_SCORE**2 / 4
    )
    return (mean * n + _CONFIDENCE_Z_SCORE**2 / 2 - margin) / (
        n + _CONFIDENCE_Z_SCORE**2
    )
