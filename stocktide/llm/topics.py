"""Assign topics to an unlabelled corpus by k-means clustering of hashed bag-of-words vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.llm.batches import (
    matrix_to_list_array,
    map_values,
    to_matrix,
    sanitize_text,
)
from stocktide.llm.fitting import score_centroids, cluster_means, cluster_sums, kmeans
from stocktide.llm.frames import bounded_sample, document_key, sum_vectors
from stocktide.llm.words import tokenize_alphanumeric
from stocktide.operators.lookups import join_lookup
from stocktide.session import checkpoint_reliably

_DIMENSIONS = 64


def profile_documents(
    docs: DataFrame, topics: int = 8, seed_rows: int = 20_000, passes: int = 2
) -> DataFrame:
    """Return (key, doc_id, source, lang, n_tokens, topic) rows. Tokens are alphanumeric sequences.

    Vectors are mean-centred per language first; otherwise they would simply cluster by language.
    Every row is returned, including duplicates and rows with nulls: a null text has no tokens, and
    a null lang is treated as a separate language. Other columns are ignored, and empty input gives
    an empty result.

    Args:
        topics: maximum number of clusters.
        seed_rows: maximum number of documents sampled to initialise the centroids.
        passes: number of subsequent centroid updates over the full corpus.
    """
    features = map_values(
        sanitize_text("text"), _hash_vectorize, "n_tokens long, vector array<float>"
    )
    with_features = docs.select(
        document_key(), "doc_id", "source", "lang", features.alias("words")
    )
    language_key = F.xxhash64("lang").alias("language")
    doc_vectors = checkpoint_reliably(
        with_features.select("*", "words.*", language_key).drop("words")
    )

    mean_vector = F.array(*(F.avg(F.col("vector")[dim]) for dim in range(_DIMENSIONS)))
    language_means = checkpoint_reliably(
        doc_vectors.groupBy("language").agg(mean_vector.alias("mean"))
    )
    centred = join_lookup(doc_vectors, language_means, ["language"]).withColumn(
        "vector", F.zip_with("vector", "mean", lambda value, mean: value - mean)
    )
    seed_vectors = (
        bounded_sample(centred, "key", seed_rows).select("vector").toArrow()["vector"]
    )
    centroids = (
        kmeans(to_matrix(seed_vectors), topics)
        if len(seed_vectors)
        else np.zeros((0, _DIMENSIONS))
    )
    for _ in range(passes):
        centroids = _update_centroids(centred.select("vector"), centroids)

    def assign_clusters(vectors: pa.Array) -> pa.Array:
        return pa.array(
            score_centroids(to_matrix(vectors), centroids).argmax(axis=1), pa.int32()
        )

    topic = map_values("vector", assign_clusters, "int").alias("topic")
    return checkpoint_reliably(
        centred.select("key", "doc_id", "source", "lang", "n_tokens", topic)
    )


def _hash_vectorize(texts: pa.Array) -> pa.Array:
    """Apply signed feature hashing: each distinct word adds +1 or -1 at its hashed index."""
    words = tokenize_alphanumeric(texts)
    text_indices, codes, _ = words.tally(words.codes)
    hashes = words.hashes().view(np.int64)[codes]
    flat_indices = text_indices * _DIMENSIONS + hashes % _DIMENSIONS
    vectors = np.bincount(
        flat_indices, np.sign(hashes), len(texts) * _DIMENSIONS
    ).reshape(len(texts), -1)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    columns = [words.per_text(), matrix_to_list_array(vectors.astype(np.float32))]
    return pa.StructArray.from_arrays(columns, ["n_tokens", "vector"])


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    def compute_batch_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            cluster_sums(to_matrix(batch["vector"]), centroids).ravel()
            for batch in batches
        )

    total = sum_vectors(vectors, compute_batch_sums, len(centroids) * (_DIMENSIONS + 1))
    return cluster_means(total.reshape(len(centroids), _DIMENSIONS + 1))
