"""A log-frequency Bloom filter for approximate n-gram counts (Talbot and Osborne, 2007).

An n-gram with count c gets one entry for each level from 1 to 1 + floor(log2 c). A lookup probes
successive levels until one is absent, so the level is never underestimated and large errors are
exponentially rare. All bits of an entry are in one 64-bit word, so a probe is one memory access.

A key holds a shard id in its high 32 bits and a hash in its low 32 bits. Each shard has its own
bit array, sized for its entries, so the filter grows with the corpus at a constant error rate.
"""

from itertools import count

import numpy as np

from stocktide.llm.words import mix64

SHARD_SHIFT = 32

# These values give a false positive rate of about 1%.
_BITS_PER_ENTRY = 12
_NUM_HASHES = 5

# The estimated count for each level: the geometric mean of its lower and upper bounds.
_LEVEL_COUNTS = np.append(
    0, np.sqrt(2.0 ** np.arange(64) * (2.0 ** np.arange(1, 65) - 1))
)


def estimate_max_bytes(ngram_count: int) -> int:
    """Estimate the filter size in bytes, assuming all n-grams are distinct."""
    return ngram_count * _BITS_PER_ENTRY // 8


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one shard's bit array, as 64-bit words, from distinct keys and their counts."""
    levels = np.frexp(counts)[1]
    words = np.zeros(8 + int(levels.sum()) * _BITS_PER_ENTRY // 64, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_locate_bits(keys, level, np.uint64(len(words))))
    return words


def read_levels(
    words: np.ndarray,
    shard_offsets: np.ndarray,
    shard_sizes: np.ndarray,
    keys: np.ndarray,
) -> np.ndarray:
    """Look up each key's level, given the offset and size of its shard within ``words``."""
    levels = np.zeros(len(keys), np.uint8)
    active = np.flatnonzero(shard_sizes)
    for level in count(1):
        word_indices, bitmasks = _locate_bits(
            keys[active], level, shard_sizes[active].astype(np.uint64)
        )
        active = active[
            words[shard_offsets[active] + word_indices] & bitmasks == bitmasks
        ]
        if not len(active):
            return levels
        levels[active] = level


def levels_to_counts(levels: np.ndarray) -> np.ndarray:
    """Convert quantised levels to estimated counts."""
    return _LEVEL_COUNTS[levels]


def _locate_bits(
    keys: np.ndarray, level: int, shard_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its shard and its bitmask at the given level."""
    hashes = mix64(keys ^ level << 56)
    bitmasks = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * _NUM_HASHES, 6):
        bitmasks |= 1 << (hashes >> shift & 63)
    return ((hashes >> 32) * shard_sizes >> 32).astype(np.intp), bitmasks
