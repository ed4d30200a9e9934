"""Language-agnostic text style features."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stocktide.llm.words import Words, mix64, tokenize_whitespace

# ASCII character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
]
_BYTE_CLASS_MATRIX = np.array(
    [
        [chr(byte) in char_class for char_class in _CHARACTER_CLASSES]
        for byte in range(256)
    ],
    float,
)


def extract_style_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text. The first feature is log(1 + word count)."""
    words = tokenize_whitespace(texts)
    n_words = np.maximum(words.per_text(), 1)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    has_letter = np.array(pc.match_substring_regex(words.distinct, r"\pL"))[words.codes]
    word_class_masks = [word_lengths <= 3, word_lengths >= 15, ~has_letter]
    counts = np.column_stack(
        [*map(words.per_text, word_class_masks), *_compute_repetition_features(words)]
    )
    length_features = np.log1p(
        [words.per_text(), words.per_text(word_lengths) / n_words]
    ).T
    return np.hstack(
        [length_features, counts / n_words[:, None], _compute_character_ratios(texts)]
    )


def _compute_character_ratios(texts: pa.Array) -> np.ndarray:
    byte_arrays = (np.frombuffer(text.as_buffer(), np.uint8) for text in texts)
    counts = np.array(
        [np.bincount(text_bytes, minlength=256) for text_bytes in byte_arrays]
    )
    return (
        counts @ _BYTE_CLASS_MATRIX / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    )


def _compute_repetition_features(words: Words) -> list[np.ndarray]:
    """Count repeats per text of the most frequent word, 1- to 3-grams, and the previous word."""
    codes = words.codes.astype(np.uint64) + 1
    has_previous = np.diff(words.owners, prepend=-1) == 0
    previous_codes = np.roll(codes, 1) * has_previous
    bigrams = mix64(mix64(previous_codes) + codes)
    trigrams = mix64(np.roll(bigrams, 1) * has_previous + codes)

    text_indices, _, counts = words.tally(codes)
    max_word_repeats = np.zeros(words.n_texts, np.int64)
    np.maximum.at(max_word_repeats, text_indices, counts - 1)
    ngram_text_indices = [
        text_indices,
        *(words.tally(ngrams >> 32)[0] for ngrams in (bigrams, trigrams)),
    ]
    n_words = words.per_text()
    ngram_repeats = [
        n_words - np.bincount(indices, minlength=words.n_texts)
        for indices in ngram_text_indices
    ]
    return [max_word_repeats, *ngram_repeats, words.per_text(previous_codes == codes)]
