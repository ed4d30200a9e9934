"""64-bit SimHash fingerprints and permuted block tables for near-duplicate candidate generation.

With the bits split into radius + 1 blocks, two fingerprints within the radius match on at least one
block. Each table buckets the fingerprints using one block as the prefix. Oversized buckets are split
recursively on blocks of the remaining bits, where the same guarantee holds (Manku et al., 2007).
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.operators.joins import salted_join
from stocktide.session import checkpoint_reliably

BITS = 64
RADIUS = 3
BUCKET_ROWS = 1024

# Lookup table from byte value to the sign of each bit: +1 if set, otherwise -1.
_BYTE_BIT_SIGNS = (np.arange(256)[:, None] >> np.arange(8) & 1) * 2.0 - 1


def compute_simhash(
    hashes: np.ndarray,
    text_indices: np.ndarray,
    n_texts: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Compute each text's SimHash: the bits set in a strict weighted majority of its hashes."""
    bin_offsets = text_indices * 256
    bit_sums = [
        np.bincount(bin_offsets + byte, weights, n_texts * 256).reshape(n_texts, 256)
        @ _BYTE_BIT_SIGNS
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(np.hstack(bit_sums) > 0, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def distance(left: Column, right: Column) -> Column:
    """Return the Hamming distance between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def build_candidate_buckets(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Return (bucket, members) rows where any two fingerprints within the radius share a bucket.

    ``fingerprints`` must be a table or checkpoint with unique ``fingerprint`` values. Buckets have
    at most ``max(max_bucket_size, 2 ** radius)`` members, regardless of skew.
    """
    if not 0 <= radius < BITS // 4:
        raise ValueError(f"the radius must be from 0 to {BITS // 4 - 1}")
    pending = fingerprints.select("fingerprint", F.lit(0).alias("table"))
    masks, completed = {0: 0}, []
    while masks:
        subtables = [
            (parent, mask | block)
            for parent, mask in masks.items()
            for block in _split_into_block_masks(mask, radius)
        ]
        bucketed = _explode_to_subtables(pending, subtables, depth=len(completed))
        bucket_sizes = bucketed.groupBy("table", "bucket").count()
        oversized = checkpoint_reliably(
            bucket_sizes.filter(F.col("count") > max(max_bucket_size, 2**radius))
        )
        masks = {
            table: subtables[table][1]
            for (table,) in oversized.select("table").distinct().collect()
        }
        if masks:
            flagged = checkpoint_reliably(
                salted_join(bucketed, oversized, ["table", "bucket"], "fingerprint")
            )
            bucketed = flagged.filter("count is null")
            pending = flagged.filter("count is not null")
        completed.append(bucketed.select("bucket", "fingerprint"))
    entries = reduce(DataFrame.union, completed)
    buckets = entries.groupBy("bucket").agg(
        F.collect_list("fingerprint").alias("members")
    )
    return buckets.filter(F.size("members") > 1)


def _split_into_block_masks(mask: int, radius: int) -> list[int]:
    """Split the bits outside ``mask`` into radius + 1 blocks, returned as signed bitmasks."""
    bits = np.int64(1) << np.arange(BITS)
    return [
        int(block.sum()) for block in np.array_split(bits[bits & mask == 0], radius + 1)
    ]


def _explode_to_subtables(
    pending: DataFrame, subtables: list[tuple[int, int]], depth: int
) -> DataFrame:
    """Bucket each fingerprint in its table's subtables, given as (parent table, prefix mask)."""
    children: dict[int, list[Column]] = {}
    for table, (parent, mask) in enumerate(subtables):
        child = F.struct(
            F.lit(table).alias("table"), F.lit(mask).cast("long").alias("mask")
        )
        children.setdefault(parent, []).append(child)
    lookup = F.map_from_arrays(
        F.lit(list(children)), F.array(*map(F.array, children.values()))
    )
    entries = pending.select("fingerprint", F.inline(lookup[F.col("table")]))
    prefix = F.col("fingerprint").bitwiseAND(F.col("mask"))
    bucket = F.xxhash64(F.lit(depth), "table", prefix).alias("bucket")
    return entries.select("fingerprint", "table", bucket)
