"""Weighted SimHash document fingerprints and near-duplicate search.

Each term's hash contributes to all 64 bits: positively where its bit is set, negatively elsewhere.
The weight is the square root of the term frequency, multiplied by the inverse document frequency
(Charikar, 2002). Texts that share most of their rare words therefore share most of their bits.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.batches import map_values, iter_text_chunks, sanitize_text
from stocktide.llm.frames import sum_vectors
from stocktide.llm.hamming import (
    BITS,
    BUCKET_ROWS,
    RADIUS,
    build_candidate_buckets,
    distance,
    compute_simhash,
)
from stocktide.llm.words import tokenize_alphanumeric
from stocktide.operators.joins import salted_join
from stocktide.session import checkpoint_reliably

# Weights are scaled by this factor and rounded, so that results don't depend on summation order.
_WEIGHT_SCALE = 256


def compute_idf(docs: DataFrame, n_features: int = 2**17) -> np.ndarray:
    """Compute inverse document frequencies over ``text``, hashing terms to ``n_features`` slots."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for batch in iter_text_chunks(batches):
            words = tokenize_alphanumeric(batch["text"])
            _, feature_indices, _ = words.tally(
                (words.hashes() % n_features)[words.codes]
            )
            yield np.append(
                np.bincount(feature_indices, minlength=n_features), len(batch)
            )

    counts = sum_vectors(
        docs.select(sanitize_text("text").alias("text")),
        count_doc_frequencies,
        n_features + 1,
    )
    return np.log1p((counts[-1] + 1) / (counts[:-1] + 1))


def fingerprint(text: Column | str, idf: np.ndarray) -> Column:
    """Return the SimHash fingerprint of a full text of any length, as a long.

    Identical texts have identical fingerprints. Case and punctuation are ignored. A bit whose
    weights cancel out is left unset, so a null text or one without words gives zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = tokenize_alphanumeric(texts)
        text_indices, codes, counts = words.tally(words.codes)
        hashes = words.hashes()[codes]
        weights = np.rint(_WEIGHT_SCALE * np.sqrt(counts) * idf[hashes % len(idf)])
        return pa.array(compute_simhash(hashes, text_indices, len(texts), weights))

    return map_values(sanitize_text(text), compute_fingerprints, "long")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return (doc_id, fingerprint) rows, with terms weighted by their IDF in ``docs``.

    Every row is counted and returned, including duplicates and rows with null ids. Other columns
    are ignored, and empty input gives empty output.
    """
    return docs.select(
        "doc_id", fingerprint("text", compute_idf(docs)).alias("fingerprint")
    )


def find_fingerprint_neighbours(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    max_bucket_size: int = BUCKET_ROWS,
) -> DataFrame:
    """Return each ``fingerprint`` with neighbours within ``radius`` bits, listing them in ``near``.

    Duplicates and nulls are dropped, so a list is bounded by the Hamming ball: 43,744 entries at
    radius 3. ``max_bucket_size`` limits the comparisons per entry and does not affect the result.
    """
    distinct = checkpoint_reliably(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    buckets = build_candidate_buckets(distinct, radius, max_bucket_size)
    query = F.col("fingerprint")
    neighbours = F.filter(
        "members", lambda other: distance(query, other).between(1, radius)
    )
    entries = buckets.select(F.explode("members").alias("fingerprint"), "members")
    merged = F.array_sort(F.array_distinct(F.flatten(F.collect_list(neighbours))))
    return (
        entries.filter(F.size(neighbours) > 0)
        .groupBy("fingerprint")
        .agg(merged.alias("near"))
    )


def with_near_counts(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Set ``n_near`` on (doc_id, fingerprint) rows: the count of other fingerprints in range."""
    checkpointed = checkpoint_reliably(
        fingerprints.drop("n_near").select(
            "doc_id", "fingerprint", F.struct("*").alias("row")
        )
    )
    counts = find_fingerprint_neighbours(checkpointed, radius).select(
        "fingerprint", F.size("near").alias("n")
    )
    joined = salted_join(checkpointed, counts, ["fingerprint"], "doc_id")
    return joined.select("row.*", F.zeroifnull("n").alias("n_near"))
