"""Tokenize text batches into flat dictionary-encoded arrays to process each distinct word once."""

from collections.abc import Iterable
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Matches the seed of Spark's xxhash64.
_SEED = 42

_ASCII_NON_ALNUM_TO_SPACES = bytes(
    code if code >= 128 or chr(code).isalnum() else ord(" ") for code in range(256)
)


class Words(NamedTuple):
    """Dictionary-encoded tokens of a batch of texts, in text order.

    Token ``i`` is the word ``distinct[codes[i]]`` and belongs to the text at index ``owners[i]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum per-token ``values`` for each text, or count its tokens if none are given."""
        return np.bincount(self.owners, values, self.n_texts)

    def hashes(self) -> np.ndarray:
        """Return the hash of each distinct word."""
        return hash_all(
            self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )

    def tally(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group tokens by text and a 32-bit key per token; return (text indices, keys, counts)."""
        pairs, counts = np.unique(
            self.owners << 32 | keys.astype(np.int64), return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def only(self, vocab_mask: np.ndarray) -> "Words":
        """Filter to the occurrences of the distinct words selected by ``vocab_mask``."""
        token_indices = np.flatnonzero(vocab_mask[self.codes])
        codes = (np.cumsum(vocab_mask) - 1)[self.codes[token_indices]]
        return Words(
            self.distinct.filter(vocab_mask),
            codes,
            self.owners[token_indices],
            self.n_texts,
        )

    def once_per_text(self) -> "Words":
        """Deduplicate the words within each text. Word order is not preserved."""
        text_indices, codes, _ = self.tally(self.codes)
        return self._replace(codes=codes, owners=text_indices)


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(word_lists).to_numpy()
    )
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_non_empty).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices[is_non_empty],
        len(texts),
    )


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of Unicode letters, marks and digits."""
    # Regex replacement is slow with many matches, so ASCII punctuation uses a byte lookup table.
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    validity, offsets, data = lowercased.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(_ASCII_NON_ALNUM_TO_SPACES))
    return tokenize_whitespace(
        pa.Array.from_buffers(
            lowercased.type, len(lowercased), [validity, offsets, translated]
        )
    )


def hash_all(values: Iterable[bytes]) -> np.ndarray:
    """Return the unsigned XXH64 hash of each value."""
    return np.fromiter(map(xxhash.xxh64_intdigest, values, repeat(_SEED)), np.uint64)


def shingle_hashes(text: str, shingle_size: int) -> np.ndarray:
    """Hash each shingle of ``shingle_size`` consecutive words, ASCII-lowercased and space-joined.

    A shorter text produces a single shingle, and a text with no words produces none.
    """
    words = text.encode().lower().split()
    shifted = (words[start:] for start in range(min(shingle_size, len(words))))
    return hash_all(map(b" ".join, zip(*shifted)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
