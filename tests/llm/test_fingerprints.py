"""Test weighted SimHash against a pure Python reference, and block tables against brute force."""

import math
import random
from collections import Counter

import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from stocktide.llm import fingerprints
from stocktide.llm.hamming import build_candidate_buckets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) & 2**64 - 1).bit_count()


def make_clustered_fingerprints():
    """Generate random fingerprints, near neighbours, and a cluster varying only in its top 12 bits."""
    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(40)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 5)) for n in range(200)
    )
    neighbours = [base[n // 5] ^ mask for n, mask in enumerate(flip_masks)]
    return sorted(
        {
            to_signed_int64(value)
            for value in neighbours + [rng.getrandbits(12) << 52 for _ in range(90)]
        }
    )


def test_fingerprints_match_reference_on_edge_cases(spark):
    def count_term_hashes(text):
        lowercased = "".join(char.lower()[0] for char in text or "")
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", lowercased)
        return Counter(xxhash.xxh64_intdigest(word, 42) for word in words)

    doc_freq = Counter(
        slot
        for row in EDGE_CASE_ROWS
        for slot in {h % 2**17 for h in count_term_hashes(row[1])}
    )

    def compute_reference_simhash(text):
        bit_sums = [0] * 64
        for term_hash, count in count_term_hashes(text).items():
            idf = math.log1p(
                (len(EDGE_CASE_ROWS) + 1) / (doc_freq[term_hash % 2**17] + 1)
            )
            weight = round(256 * math.sqrt(count) * idf)
            bit_sums = [
                total + (weight if term_hash >> bit & 1 else -weight)
                for bit, total in enumerate(bit_sums)
            ]
        return to_signed_int64(
            sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)
        )

    result_df = fingerprints.fingerprint_documents(
        create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (row[0], compute_reference_simhash(row[1])) for row in EDGE_CASE_ROWS
    )


def test_edited_text_is_more_similar_than_unrelated_text(spark):
    rows = [
        (
            generate_text(n, 300),
            generate_text(n, 270) + generate_text(n + 30, 30),
            generate_text(n + 60),
        )
        for n in range(30)
    ]
    docs_df = spark.createDataFrame(rows, "text string, edited string, other string")
    idf = fingerprints.compute_idf(docs_df)
    original, edited, unrelated = (
        fingerprints.fingerprint(name, idf) for name in docs_df.columns
    )
    similarities_df = docs_df.select(
        fingerprints.hamming_similarity(original, edited),
        fingerprints.hamming_similarity(original, unrelated),
    )
    edited_scores, unrelated_scores = zip(*similarities_df.collect())
    # Each bit differs with probability theta / pi, where theta is the angle between the term vectors.
    assert sum(edited_scores) / len(edited_scores) == pytest.approx(
        1 - math.acos(0.9) / math.pi, abs=0.02
    )
    assert min(edited_scores) > max(unrelated_scores)


@pytest.mark.parametrize("radius, bucket_rows", [(3, 1024), (3, 60), (1, 10), (0, 10)])
def test_block_table_search_matches_brute_force(spark, radius, bucket_rows):
    values = make_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in [*values, *values, None]], "fingerprint long"
    )
    actual = dict(
        fingerprints.find_fingerprint_neighbours(
            fingerprints_df, radius, bucket_rows
        ).collect()
    )
    expected = {
        a: [b for b in values if 0 < hamming_distance(a, b) <= radius] for a in values
    }
    assert actual == {
        value: neighbours for value, neighbours in expected.items() if neighbours
    }


def test_splits_oversized_buckets(spark):
    fingerprints_df = spark.range(300).select(
        F.xxhash64("id").bitwiseOR(0xFFFF).alias("fingerprint")
    )
    assert (
        build_candidate_buckets(fingerprints_df, 3, 50)
        .filter("size(members) > 50")
        .isEmpty()
    )


def test_with_near_counts_preserves_rows_and_columns(spark):
    rows = [(1, 0b0), (1, 0b0), (None, 0b111), (3, 0b111111), (4, None), (5, -1)]
    fingerprints_df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, fingerprint long")
    )
    result_df = fingerprints.with_near_counts(fingerprints_df)
    assert result_df.columns == [*fingerprints_df.columns, "n_near"]
    expected = [(1, 1), (1, 1), (None, 2), (3, 1), (4, 0), (5, 0)]
    assert collect_sorted_rows(result_df, "doc_id", "n_near") == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    fingerprints_df = fingerprints.fingerprint_documents(create_documents_df(spark, []))
    assert fingerprints.with_near_counts(fingerprints_df).isEmpty()
