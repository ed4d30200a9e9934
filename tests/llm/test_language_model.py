"""Test the Bloom filter against exact counts, and scores against a dict-based reference model."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocktide.llm import log_bloom
from stocktide.llm.language_model import ModelSettings, score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_sorted_rows,
)

ROWS = EDGE_CASE_ROWS + [(n, generate_text(n % 25, 50)) for n in range(20, 60)]


def ngrams(text, length):
    """Return the n-gram ending at each token, or None where the preceding context is too short."""
    tokens = [b"", *(text or "").encode().lower().split(), b""]
    ends = range(2, len(tokens) + 1)
    return [
        tuple(tokens[end - length : end]) if end >= length else None for end in ends
    ]


def compute_reference_scores(order):
    lengths = range(1, order + 1)
    training_texts = [row[1] for row in ROWS if row[0] is not None and row[0] % 10]
    counts = Counter(
        ngram
        for text in training_texts
        for n in lengths
        for ngram in ngrams(text, n)
        if ngram
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)

    def get_quantised_count(ngram):
        level = counts[ngram].bit_length()
        return math.sqrt(2 ** (level - 1) * (2**level - 1))

    for doc_id, text, *_ in ROWS:
        score = 0
        for unigram, *higher_order_ngrams in zip(*(ngrams(text, n) for n in lengths)):
            probability = (get_quantised_count(unigram) + 0.1) / smoothed_total
            for ngram in (
                ngram for ngram in higher_order_ngrams if ngram and counts[ngram[:-1]]
            ):
                weight = 1 / (1 + (1000 / get_quantised_count(ngram[:-1])) ** (1 / 3))
                probability += weight * (
                    get_quantised_count(ngram) / get_quantised_count(ngram[:-1])
                    - probability
                )
            score += math.log10(probability)
        token_counts = [counts[ngram] for ngram in ngrams(text, 1)]
        base_score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        yield doc_id or 0, len(token_counts), sum(map(bool, token_counts)), sum(
            unigram_counts
        ), base_score, score


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    keys = np.arange(100_000, dtype=np.uint64)
    counts = np.random.default_rng(0).zipf(1.8, 50_000)
    shard = log_bloom.build_shard(keys[:50_000], counts)
    starts = np.zeros(len(keys), int)
    levels = log_bloom.read_levels(shard, starts, starts + len(shard), keys)
    errors = levels - np.array(
        [int(count).bit_length() for count in counts] + [0] * 50_000
    )
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.015
        and (errors > 1).mean() < 0.001
    )


@pytest.mark.parametrize("order", [2, 3])
def test_broadcast_and_shuffle_scores_match_reference_model(spark, order):
    docs_df = create_documents_df(spark, ROWS, clashing=True)
    is_training = F.col("doc_id") % 10 > 0
    base_config = ModelSettings(
        order, shard_keys=20_000, block_bytes=5_000, max_frequent=200
    )
    broadcast_scores, shuffle_scores = (
        np.array(
            sorted(
                collect_sorted_rows(
                    score_documents(docs_df, is_training, config)
                    .drop("training")
                    .fillna(0)
                )
            )
        )
        for config in (base_config, replace(base_config, broadcast_bytes=0))
    )
    expected = np.array(sorted(compute_reference_scores(order)))
    assert shuffle_scores == pytest.approx(broadcast_scores, rel=1e-12)
    assert broadcast_scores[:, :-1] == pytest.approx(expected[:, :-1], rel=1e-9)
    assert np.median(np.abs(broadcast_scores[:, -1] / expected[:, -1] - 1)) < 0.005
    assert broadcast_scores[:, -1] == pytest.approx(expected[:, -1], rel=0.05, abs=2)


def test_scores_are_unchanged_when_bloom_filter_exceeds_broadcast_limit(spark):
    docs_df = create_documents_df(spark, [(n, generate_text(n, 30)) for n in range(9)])
    is_training = F.col("doc_id") == 4
    # Use enough shards that some n-gram lookups hit an empty shard.
    sparse_config = ModelSettings(shard_keys=1, block_bytes=500)
    broadcast_scores, shuffle_scores = (
        collect_sorted_rows(
            score_documents(docs_df, is_training, config), "doc_id", "score"
        )
        for config in (sparse_config, replace(sparse_config, broadcast_bytes=100))
    )
    assert shuffle_scores == broadcast_scores


def test_held_out_text_scores_higher_in_training_order_than_reversed(spark):
    text = generate_text(1, 200)
    rows = [(n, generate_text(n, 200)) for n in range(1, 9)]
    rows += [(-1, text), (-2, " ".join(text.split()[::-1]))]
    scored_df = score_documents(
        create_documents_df(spark, rows), F.col("doc_id") > 0
    ).filter("not training")
    original_row, reversed_row = scored_df.orderBy(F.desc("doc_id")).collect()
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > max(reversed_row.score, original_row.base_score) + 100


@pytest.mark.parametrize("broadcast_bytes", [-1, 2**20])
@pytest.mark.parametrize("rows", [[], [(1, "two words"), (2, None)]])
def test_scores_are_zero_without_training_rows(spark, rows, broadcast_bytes):
    config = ModelSettings(broadcast_bytes=broadcast_bytes)
    scored_df = score_documents(create_documents_df(spark, rows), F.lit(False), config)
    assert (
        collect_sorted_rows(scored_df)
        == [(1, False, 3, 0, 0, 0, 0), (2, False, 1, 0, 0, 0, 0)][: len(rows)]
    )


def test_probability_is_capped_at_one_when_count_rounds_up(spark):
    scored_df = score_documents(
        create_documents_df(spark, [(n, "") for n in range(4)]), F.lit(True)
    )
    unigram_weight = 1 / (1 + (4 / 1000) ** (1 / 3))
    expected = math.log10(1 - unigram_weight * 0.1 / 4.2)
    assert [row.score for row in scored_df.collect()] == pytest.approx([expected] * 4)
