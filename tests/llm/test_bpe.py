"""Test trie encoding against sequential BPE merges, and documents against the tokenizers library."""

import os
import random
import struct
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from stocktide.llm import bpe
from stocktide.llm.bpe_trie import MergeRules
from stocktide.llm.queries import VOCABULARY_FILE, load_default_vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


def get_tokenizer_path(filename):
    return str(Path(os.environ["TOKENIZER_DIR"]) / filename)


def encode_with_reference_tokenizer(rows):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY_FILE))
    encoded = [
        (row[0], tokenizer.encode(row[1] or "", add_special_tokens=False).ids)
        for row in rows
    ]
    return sort_rows(
        (doc_id, len(ids), ids, tokenizer.decode(ids, False)) for doc_id, ids in encoded
    )


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=25),
    st.sets(st.text("ab", max_size=14), max_size=12),
)
def test_trie_encoding_matches_sequential_merges(index_pairs, stems):
    tokens, merges = [".", "a", "b"], []
    for left, right in ((i % len(tokens), j % len(tokens)) for i, j in index_pairs):
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])

    def apply_merges(word):
        ids = "".join(chr(tokens.index(symbol)) for symbol in word)
        for left, right, merged in merges:
            ids = ids.replace(chr(left) + chr(right), chr(merged))
        return list(map(ord, ids))

    words = [f"{stem}." for stem in stems]
    encoded = MergeRules(dict(enumerate(tokens)), merges).encode_all(words)
    assert encoded == {word: apply_merges(word) for word in words}


def test_encoding_matches_reference_tokenizer_on_edge_cases(spark, vocabulary):
    rng = random.Random(0)
    code_points = [
        *range(0x600),
        *rng.sample([*range(0xD800), *range(0xE000, 0x20000)], 3000),
    ]
    texts = [
        "It's 42 THEY'LL'S don't!! 'tis a<|endoftext|>b <|STARTOFTEXT|> </w> <|startoftext|>",
        " ".join(f"A{chr(code)}b {chr(code)}" for code in code_points),
    ]
    rows = EDGE_CASE_ROWS + list(enumerate(texts, 20))
    encoded_df = bpe.encode_documents(
        create_documents_df(spark, rows, clashing=True), vocabulary
    )
    assert collect_sorted_rows(encoded_df) == encode_with_reference_tokenizer(rows)


def test_round_trip_matches_reference_tokenizer_on_edge_cases(spark, vocabulary):
    round_trip_df = create_documents_df(spark, EDGE_CASE_ROWS).select(
        "doc_id", vocabulary.round_trip("text").alias("trip")
    )
    assert collect_sorted_rows(round_trip_df, "doc_id", "trip.*") == sort_rows(
        (doc_id, struct.pack(f"<{n_tokens}I", *ids), text)
        for doc_id, n_tokens, ids, text in encode_with_reference_tokenizer(
            EDGE_CASE_ROWS
        )
    )


def test_small_chunks_and_full_word_cache_do_not_affect_encoding(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(bpe, "_TRIE_TEXT_BYTES", 2000)
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 400)
    rows = [(n, generate_text(n)) for n in range(40)]
    assert collect_sorted_rows(
        bpe.encode_documents(create_documents_df(spark, rows), vocabulary)
    ) == encode_with_reference_tokenizer(rows)


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [([0, None, -5, 10**6, 49407],), (None,)], "ids array<int>"
    )
    assert collect_sorted_rows(ids_df.select(vocabulary.decode("ids"))) == [
        ("! <|endoftext|>",),
        ("",),
    ]


def test_rejects_byte_level_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        bpe.WordBpe(get_tokenizer_path("byte_bpe_50k.json"))


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode_documents(create_documents_df(spark, []), vocabulary).isEmpty()
