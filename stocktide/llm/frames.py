"""Sampling, aggregation and document key helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.operators.lookups import narrowed_to
from stocktide.session import checkpoint_reliably


def deterministic_uniform(key: Column | str, seed: int | str) -> Column:
    """Hash ``key`` and ``seed`` to a pseudo-random number in [0, 1), stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / 2.0**53


def bounded_sample(df: DataFrame, key: Column | str, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by the hash of ``key``. The input is scanned twice."""
    sample_key = deterministic_uniform(key, "sample")
    # Without the filter, every partition would send its top rows to the single merge task.
    fraction = 2 * (limit + 16) / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(limit)


def sum_vectors(
    df: DataFrame,
    make_vectors: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum all vectors of length ``size`` that ``make_vectors`` yields across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(make_vectors(batches), np.zeros(size))
        nonzero = np.flatnonzero(total)
        yield pa.record_batch(
            {"slot": nonzero.astype(np.int32), "value": total[nonzero]}
        )

    partial_sums = df.mapInArrow(sum_partition, "slot int, value double")
    sums = partial_sums.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["slot"].to_numpy()] = sums["value"].to_numpy()
    return total


def document_key() -> Column:
    """Build a key from id and text hash that distinguishes documents with null or duplicate ids."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("key")


def filter_documents_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each :func:`document_key` in ``keys``.

    Non-matching rows are pre-filtered within their partitions to avoid shuffling their text.
    """
    target_keys = checkpoint_reliably(keys.select("key"))
    candidates = narrowed_to(
        docs.select(document_key(), F.struct("*").alias("row")), target_keys
    )
    return (
        candidates.dropDuplicates(["key"])
        .join(target_keys, "key", "left_semi")
        .select("row.*")
    )
