"""Build a sharded log-frequency Bloom filter of n-gram counts and score texts against it.

Each task splits its texts into blocks. A block's distinct keys are delta-encoded, compressed and
shuffled as one row per shard. A filter within the size limit is broadcast. A larger one is never
persisted: the same shuffled keys build and probe each shard, and the levels are joined back to
their blocks. Both strategies read identical bits.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktide.llm import log_bloom
from stocktide.llm.batches import (
    CHUNK_SIZE,
    iter_chunk_slices,
    iter_run_slices,
    iter_text_chunks,
)
from stocktide.llm.log_bloom import SHARD_SHIFT
from stocktide.session import checkpoint_reliably

# Returns the keys of all n-grams in an array of texts.
KeyExtractor = Callable[[pa.Array], np.ndarray]

# Scores a batch of text rows, given a function that maps their sorted distinct keys to levels.
BatchScorer = Callable[
    [pa.RecordBatch, Callable[[np.ndarray], np.ndarray]], pa.RecordBatch
]

# A shard's task merges its partial counts whenever it has buffered more than this many keys.
_KEYS_PER_MERGE = 2**22


def build_filter(
    texts_df: DataFrame, extract_keys: KeyExtractor, block_bytes: int
) -> DataFrame:
    """Count all n-grams in the ``text`` column and return the filter as (shard, words) rows."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, block_bytes):
            keys, counts = _count_keys(block, extract_keys)
            yield _group_by_shard(keys, counts=counts)

    partial_counts_df = texts_df.select("text").mapInArrow(
        count_ngrams, "shard long, gaps binary, counts binary"
    )
    return partial_counts_df.groupBy("shard").applyInArrow(
        _build_shard_batch, "shard long, words binary"
    )


def score_with_broadcast(
    shards_df: DataFrame,
    texts_df: DataFrame,
    score_batch: BatchScorer,
    schema: StructType,
) -> DataFrame:
    """Broadcast the filter and score rows without a shuffle. The caller must check its size."""
    shard_bytes = dict(shards_df.select("shard", F.length("words")).collect())
    # An extra empty shard handles all shard ids beyond the last populated one.
    n_shards = max(shard_bytes, default=0) + 2
    offsets = np.cumsum(
        [0, *(shard_bytes.get(shard, 0) // 8 for shard in range(n_shards))]
    )
    words = np.zeros(offsets[-1], np.uint64)
    for shard, packed in shards_df.toLocalIterator(prefetchPartitions=True):
        words[offsets[shard] : offsets[shard + 1]] = np.frombuffer(packed, np.uint64)
    broadcast_filter = texts_df.sparkSession.sparkContext.broadcast(words)

    def lookup_levels(keys: np.ndarray) -> np.ndarray:
        shard = np.minimum(keys >> SHARD_SHIFT, n_shards - 1).astype(np.intp)
        return log_bloom.read_levels(
            broadcast_filter.value, offsets[shard], np.diff(offsets)[shard], keys
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            score_batch(batch, lookup_levels) for batch in iter_text_chunks(batches)
        )

    return texts_df.mapInArrow(score_partition, schema)


def score_with_shuffle(
    texts_df: DataFrame,
    extract_keys: KeyExtractor,
    score_batch: BatchScorer,
    schema: StructType,
    block_bytes: int,
) -> DataFrame:
    """Count n-grams in the ``training`` rows and score all rows, shuffling the keys only once."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, block_bytes):
            yield pa.record_batch({"rows": [_serialize_block(block)]})

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"], batch["rows"]):
                keys, counts = _count_training_keys(
                    list(pa.ipc.open_stream(payload.as_buffer())), extract_keys
                )
                requests = _group_by_shard(keys, counts=counts)
                yield requests.append_column(
                    "block", pa.repeat(block_id, len(requests))
                )

    def score_block(block_table: pa.Table, levels_table: pa.Table) -> pa.Table:
        block = list(pa.ipc.open_stream(block_table["rows"][0].as_buffer()))
        keys, _ = _count_keys(block, extract_keys)
        levels = np.concatenate(
            _decompress_uint32(levels_table.sort_by("shard")["levels"])
        )
        return pa.Table.from_batches(
            score_batch(
                batch, lambda query_keys: levels[np.searchsorted(keys, query_keys)]
            )
            for batch in block
        )

    # Checkpoint the blocks: a retried task could split them differently and not match the requests.
    blocks_df = texts_df.mapInArrow(serialize_blocks, "rows binary")
    blocks_df = checkpoint_reliably(
        blocks_df.withColumn("block", F.monotonically_increasing_id())
    )
    requests_df = blocks_df.mapInArrow(
        build_requests, "shard long, gaps binary, counts binary, block long"
    )
    # Duplicate rows after the shuffle so that a task can make two passes without buffering them.
    pass_id = F.explode(F.sequence(2 * F.col("shard"), 2 * F.col("shard") + 1))
    two_pass_df = (
        requests_df.repartition("shard")
        .withColumn("turn", pass_id)
        .sortWithinPartitions("turn")
    )
    levels_df = two_pass_df.mapInArrow(
        _build_and_probe_shards, "block long, shard long, levels binary"
    )
    return (
        blocks_df.groupBy("block")
        .cogroup(levels_df.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield blocks, each a list of batch slices totalling about ``block_bytes`` bytes."""
    block, buffered_bytes = [], 0
    for batch in batches:
        for chunk_slice in iter_chunk_slices(
            batch["text"], min(block_bytes, CHUNK_SIZE)
        ):
            block.append(batch[chunk_slice])
            buffered_bytes += block[-1].nbytes
            if buffered_bytes >= block_bytes:
                yield block
                block, buffered_bytes = [], 0
    if block:
        yield block


def _serialize_block(block: list[pa.RecordBatch]) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, block[0].schema, options=options) as writer:
        writer.write_table(pa.Table.from_batches(block))
    return sink.getvalue().to_pybytes()


def _count_keys(
    block: Iterable[pa.RecordBatch], extract_keys: KeyExtractor
) -> tuple[np.ndarray, np.ndarray]:
    keys = (extract_keys(batch["text"]) for batch in block if len(batch))
    return np.unique(
        np.concatenate([np.zeros(0, np.uint64), *keys]), return_counts=True
    )


def _count_training_keys(
    block: list[pa.RecordBatch], extract_keys: KeyExtractor
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys of all rows and each key's count in the ``training`` rows."""
    training_keys, counts = _count_keys(
        (batch.filter(batch["training"]) for batch in block), extract_keys
    )
    other_keys, _ = _count_keys(
        (batch.filter(pc.invert(batch["training"])) for batch in block), extract_keys
    )
    return _sum_counts_by_hash(
        [training_keys, other_keys], [counts, np.zeros(len(other_keys), np.int64)]
    )


def _group_by_shard(
    sorted_keys: np.ndarray, /, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per shard with its key deltas (``gaps``) and column slices, all compressed."""
    shards = (sorted_keys >> SHARD_SHIFT).view(np.int64)
    hashes = sorted_keys.astype("<u4")
    shard_runs = list(iter_run_slices(shards))
    deltas = [_compress_uint32(np.diff(hashes[run], prepend=0)) for run in shard_runs]
    extra_cols = {
        name: [_compress_uint32(values[run]) for run in shard_runs]
        for name, values in columns.items()
    }
    run_starts = [run.start for run in shard_runs]
    return pa.record_batch({"shard": shards[run_starts], "gaps": deltas, **extra_cols})


def _compress_uint32(values: np.ndarray) -> bytes:
    """Compress uint32 values, byte-shuffling them first because the high bytes are mostly zero."""
    return zstandard.compress(
        values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_uint32(blobs: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    byte_shuffled = (
        np.frombuffer(zstandard.decompress(blob), np.uint8)
        for blob in blobs.to_pylist()
    )
    return [buffer.reshape(4, -1).T.ravel().view("<u4") for buffer in byte_shuffled]


def _decode_hash_deltas(compressed_deltas: pa.Array) -> list[np.ndarray]:
    return [
        np.cumsum(deltas, dtype=np.uint32)
        for deltas in _decompress_uint32(compressed_deltas)
    ]


def _build_shard_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches)
    shard = first_batch["shard"][0].as_py()
    words = _build_shard_words(shard, chain([first_batch], batches))
    yield pa.record_batch({"shard": [shard], "words": [words.tobytes()]})


def _build_shard_words(shard: int, batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    hashes, counts = [], []
    for batch in batches:
        hashes.append(np.concatenate(_decode_hash_deltas(batch["gaps"])))
        counts.append(np.concatenate(_decompress_uint32(batch["counts"])))
        if sum(map(len, hashes[1:])) > _KEYS_PER_MERGE:
            hashes, counts = (
                [merged] for merged in _sum_nonzero_counts(hashes, counts)
            )
    unique_hashes, totals = _sum_nonzero_counts(hashes, counts)
    return log_bloom.build_shard(_keys(shard, unique_hashes), totals)


def _sum_nonzero_counts(
    hashes: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    unique_hashes, totals = _sum_counts_by_hash(hashes, counts)
    return unique_hashes[totals > 0], totals[totals > 0]


def _sum_counts_by_hash(
    hashes: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    unique_hashes, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
    return unique_hashes, np.bincount(inverse, np.concatenate(counts))


def _keys(shard: int, hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint64) | shard << SHARD_SHIFT


def _build_and_probe_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream each shard's rows in two passes: build on the even ``turn``, probe on the odd one."""
    pass_batches = (
        batch[run]
        for batch in batches
        for run in iter_run_slices(batch["turn"].to_numpy())
    )
    passes = groupby(pass_batches, lambda batch: batch["turn"][0].as_py())
    for pass_id, build_batches in passes:
        shard = pass_id // 2
        words = _build_shard_words(shard, build_batches)
        _, probe_batches = next(passes)
        for requests in probe_batches:
            levels = _probe_levels(words, shard, requests["gaps"])
            yield requests.select(["block", "shard"]).append_column("levels", levels)


def _probe_levels(
    words: np.ndarray, shard: int, compressed_deltas: pa.Array
) -> pa.Array:
    """Probe one shard with a batch of lookup requests and return the compressed levels for each."""
    hashes = _decode_hash_deltas(compressed_deltas)
    keys = _keys(shard, np.concatenate(hashes))
    offsets = np.zeros(len(keys), np.intp)
    levels = log_bloom.read_levels(words, offsets, offsets + len(words), keys)
    ends = np.cumsum([len(request_hashes) for request_hashes in hashes])
    return pa.array(
        [
            _compress_uint32(request_levels)
            for request_levels in np.split(levels, ends[:-1])
        ]
    )
