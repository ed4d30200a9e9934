"""Process Arrow batches in chunks within a task, to limit the size of temporary NumPy arrays."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_SIZE = 2 * 2**20

# Fixed overhead added to each row's length, which caps the row count of a chunk of empty texts.
_ROW_SIZE = 256


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def iter_run_slices(labels: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal labels."""
    if len(labels):
        boundaries = np.flatnonzero(labels[1:] != labels[:-1]) + 1
        yield from (
            slice(*bounds)
            for bounds in pairwise([0, *boundaries.tolist(), len(labels)])
        )


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = CHUNK_SIZE
) -> Iterator[slice]:
    """Yield slices of about ``chunk_size`` bytes or list elements, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy().astype(np.int64)
    return iter_run_slices(np.cumsum(lengths + _ROW_SIZE) // chunk_size)


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by applying :func:`iter_chunk_slices` to ``text``."""
    for batch in batches:
        yield from (
            batch[chunk_slice] for chunk_slice in iter_chunk_slices(batch["text"])
        )


def iter_value_chunks(
    batches: Iterator[pa.Array], chunk_size: int = CHUNK_SIZE
) -> Iterator[pa.Array]:
    """Split arrays into chunks using :func:`iter_chunk_slices`.

    Python workers are reused across tasks, so unused memory is released to the OS after each batch.
    """
    for batch in batches:
        yield from (
            batch[chunk_slice] for chunk_slice in iter_chunk_slices(batch, chunk_size)
        )
        pa.default_memory_pool().release_unused()


def map_values(
    column: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Apply ``func`` to chunks of a string or array column in an Arrow UDF of ``return_type``."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, iter_value_chunks(batches, chunk_size))

    return F.arrow_udf(map_chunks, return_type)(column)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
