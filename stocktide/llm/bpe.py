"""Encode text and decode token ids using byte-level BPE vocabularies with an end-of-word suffix.

No shuffle is needed. Each task extracts the distinct words from a few megabytes of text at a time,
encodes the uncached ones in a single trie traversal (:mod:`stocktide.llm.bpe_trie`) and reassembles
the ids in text order. The vocabulary is serialized with the tasks and is as large as its file.
"""

import json
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType
from tokenizers import Regex, normalizers, pre_tokenizers

from stocktide.llm.batches import (
    map_values,
    iter_chunk_slices,
    to_list_array,
    iter_value_chunks,
    sanitize_text,
)
from stocktide.llm.bpe_trie import MergeRules
from stocktide.llm.words import tokenize_whitespace

# More text per trie increases prefix sharing but uses more memory.
_TRIE_TEXT_BYTES = 6 * 2**20
_REMEMBERED_WORDS = 1_000_000
_DECODE_CHUNK_SIZE = 2**19

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_PACKED_ROUND_TRIP_SCHEMA = (
    StructType().add("packed", "binary").add("decoded", "string")
)
_ARRAY_ROUND_TRIP_SCHEMA = (
    StructType().add("ids", ArrayType(IntegerType())).add("decoded", "string")
)

# Words never contain spaces, so this prefix distinguishes a special token from an identical word.
_SPECIAL_TOKEN_MARKER = " "

# A symbol is a byte value, plus this offset if it is the last byte of a word.
_WORD_END_OFFSET = 256

# Settings, in tokenizer file format, under which it is safe to split text on whitespace first.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT = {"type": "Split", "behavior": "Removed", "invert": True}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False}
_UNSUPPORTED_MODEL_OPTIONS = ["dropout", "continuing_subword_prefix", "ignore_merges"]
_UNSUPPORTED_TOKEN_OPTIONS = ["single_word", "lstrip", "rstrip", "normalized"]

# Visible ASCII and Latin letters, which all Unicode versions normalize and classify identically.
_STABLE_CHARACTERS = r"\x21-\x7e\xc0-\x{24f}"


class WordBpe:
    """BPE tokenizer that loads a ``tokenizers`` JSON file and matches that library's output.

    Truncation and padding are never applied, and no special tokens are added.
    """

    def __init__(self, path: str) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_supported(config):
            raise ValueError(f"{path} is no lower-casing byte-level BPE with word ends")
        model = config["model"]
        vocab = config["model"]["vocab"]
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._word_pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"][
            "Regex"
        ]
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._specials).items()
        }
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._rules = MergeRules(
            _build_token_symbols(vocab, model["end_of_word_suffix"]), merges
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length to token ids; null or blank text yields an empty array.

        A special token that appears in the text is encoded as its own id.
        """
        encoder = _TextEncoder(self._rules, self._specials, self._word_pattern)
        return map_values(sanitize_text(text), encoder, "array<int>", _TRIE_TEXT_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode to space-separated tokens, skipping null and unknown ids; a null array yields ''."""
        return map_values(
            ids, partial(_decode, self._names), "string", _DECODE_CHUNK_SIZE
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the ids, ``packed`` as little-endian 32-bit integers, and ``decoded``.

        Equivalent to :meth:`encode` followed by :meth:`decode`, but each task needs only one Python
        worker and Spark doesn't buffer the intermediate ids.
        """
        return self._round_trip(text, _pack_token_ids, _PACKED_ROUND_TRIP_SCHEMA)

    def encode_and_decode(self, text: Column | str) -> Column:
        """Like :meth:`round_trip`, but return the ``ids`` as an array."""
        return self._round_trip(text, lambda ids: ids, _ARRAY_ROUND_TRIP_SCHEMA)

    def _round_trip(
        self,
        text: Column | str,
        format_ids: Callable[[pa.Array], pa.Array],
        schema: StructType,
    ) -> Column:
        encoder = _TextEncoder(self._rules, self._specials, self._word_pattern)
        id_to_token = self._names

        def round_trip_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in map(encoder, iter_value_chunks(batches, _TRIE_TEXT_BYTES)):
                for ids in (
                    id_lists[chunk_slice]
                    for chunk_slice in iter_chunk_slices(id_lists, _DECODE_CHUNK_SIZE)
                ):
                    yield pc.make_struct(
                        format_ids(ids),
                        _decode(id_to_token, ids),
                        field_names=schema.names,
                    )

        return F.arrow_udf(round_trip_batches, schema)(sanitize_text(text))


class _TextEncoder:
    """Encodes one task's text chunks, caching word encodings across chunks."""

    def __init__(
        self, rules: MergeRules, special_tokens: dict[str, int], word_pattern: str
    ) -> None:
        self._rules = rules
        self._specials = special_tokens
        self._word_pattern = word_pattern
        self._words = pa.array(
            [_SPECIAL_TOKEN_MARKER + token for token in special_tokens], pa.string()
        )
        self._ids = pa.array(
            [[token_id] for token_id in special_tokens.values()], _TOKEN_IDS_TYPE
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        segments = tokenize_whitespace(texts)
        word_lists = pa.array(
            self._cut_into_words(segments.distinct), pa.list_(pa.string())
        )
        words = word_lists.flatten().dictionary_encode()
        parent_indices = np.repeat(
            np.arange(len(word_lists)), pc.list_value_length(word_lists).to_numpy()
        )
        ids_per_segment = _concat_lists_by_parent(
            self._ids_of(words.dictionary).take(words.indices),
            parent_indices,
            len(word_lists),
        )
        return _concat_lists_by_parent(
            ids_per_segment.take(segments.codes), segments.owners, len(texts)
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        word_symbols = [
            _mark_word_end(word.decode("latin-1"))
            for word in np.array(new_words.cast(pa.binary()))
        ]
        encoded = self._rules.encode_all(word_symbols)
        ids = pa.concat_arrays(
            [
                self._ids,
                pa.array(
                    [encoded[symbols] for symbols in word_symbols], _TOKEN_IDS_TYPE
                ),
            ]
        )
        if len(ids) <= _REMEMBERED_WORDS:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _cut_into_words(self, segments: pa.Array) -> list[list[str]]:
        """Split each whitespace-delimited segment into normalized words and special tokens."""
        longest_first = sorted(self._specials, key=len, reverse=True)
        special_pattern = "|".join(map(regex.escape, longest_first)) or r"[^\s\S]"
        split_on_special_tokens = regex.compile(f"({special_pattern})").split
        find_words = regex.compile(self._word_pattern).findall
        normalize = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        ).normalize_str
        splitter = pre_tokenizers.Split(
            Regex(self._word_pattern), "removed", invert=True
        )

        def split_with_tokenizers(segment: str) -> list[str]:
            words = []
            for part in split_on_special_tokens(segment):
                if part in self._specials:
                    words.append(_SPECIAL_TOKEN_MARKER + part)
                else:
                    words += [
                        word for word, _ in splitter.pre_tokenize_str(normalize(part))
                    ]
            return words

        fallback_mask = pc.match_substring_regex(
            segments, f"[^{_STABLE_CHARACTERS}]|{special_pattern}"
        )
        return [
            (
                split_with_tokenizers(segment)
                if needs_fallback
                else find_words(segment.lower())
            )
            for segment, needs_fallback in zip(
                np.array(segments), np.array(fallback_mask).tolist()
            )
        ]


def encode_documents(docs: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Return (doc_id, n_tokens, ids, decoded) per document, using one Python worker per task.

    All rows are preserved, including duplicates and null ids; null text yields no tokens.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    encoded = docs.select("doc_id", tokenizer.encode_and_decode("text").alias("trip"))
    return encoded.select(
        "doc_id", F.size("trip.ids").cast("long").alias("n_tokens"), "trip.*"
    )


def _pack_token_ids(id_lists: pa.Array) -> pa.Array:
    return pa.array(ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists)


def _decode(id_to_token: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = id_to_token.take(pa.array(ids, mask=(ids < 0) | (ids >= len(id_to_token))))
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    if tokens.null_count:
        parent_indices = np.repeat(np.arange(len(id_lists)), lengths)[
            np.array(tokens.is_valid())
        ]
        tokens = tokens.drop_null()
        lengths = np.bincount(parent_indices, minlength=len(id_lists))
    return pc.binary_join(to_list_array(tokens, lengths), " ")


def _concat_lists_by_parent(
    lists: pa.Array, owners: np.ndarray, n_parents: int
) -> pa.Array:
    """Concatenate consecutive lists that have the same parent index in ``owners``."""
    lengths = np.bincount(owners, pc.list_value_length(lists).to_numpy(), n_parents)
    return to_list_array(lists.flatten(), lengths)


def _is_supported(config: dict) -> bool:
    model = config["model"]
    added_tokens = config["added_tokens"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    return bool(
        model.get("end_of_word_suffix")
        and not any(model.get(option) for option in _UNSUPPORTED_MODEL_OPTIONS)
        and not any(
            token[option]
            for token in added_tokens
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        )
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and len(steps) == 2
        and _SPLIT.items() <= steps[0].items()
        and _BYTE_LEVEL.items() <= steps[1].items()
        and config["decoder"] is None
    )


def _build_token_symbols(ids: dict[str, int], word_end_suffix: str) -> dict[int, str]:
    """Map token ids to symbols. Files store non-printing bytes, in order, as U+0100 onward."""
    non_printing_bytes = (
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    )
    unicode_to_byte = dict(zip(count(256), non_printing_bytes))
    token_symbols = {}
    for token, token_id in ids.items():
        symbols = token.removesuffix(word_end_suffix).translate(unicode_to_byte)
        token_symbols[token_id] = (
            _mark_word_end(symbols) if token.endswith(word_end_suffix) else symbols
        )
    return token_symbols


def _mark_word_end(symbols: str) -> str:
    return symbols[:-1] + chr(_WORD_END_OFFSET + ord(symbols[-1]))
