"""Test SimHash fingerprints, BK-trees and near-duplicate groups against brute-force results."""

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from stocktide.llm import bk_tree
from stocktide.llm.components import connected_components
from stocktide.llm.simhash_dedup import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from stocktide.operators.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_components,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)
from tests.llm.test_fingerprints import (
    hamming_distance,
    make_clustered_fingerprints,
    to_signed_int64,
)

NEAR_DUPLICATES = [(20 + n, f"{generate_text(20, 4000)} ending {n}") for n in range(4)]


def compute_reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, 1)) if words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    )
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


@given(
    st.sets(st.integers(0, 1023), min_size=1),
    st.lists(st.integers(0, 1023), min_size=1),
)
def test_bk_tree_range_search_matches_brute_force(nodes, queries):
    nodes = [*nodes, 2**64 - 1]
    tree = bk_tree.build_tree(np.array(nodes, np.uint64))
    matches = zip(*bk_tree.search(tree, np.array(queries, np.uint64), 2))
    assert sorted(matches) == [
        (i, j)
        for i, a in enumerate(queries)
        for j, b in enumerate(nodes)
        if hamming_distance(a, b) <= 2
    ]


def test_groups_match_brute_force_for_edge_cases_and_near_duplicates(spark):
    fingerprints = [
        (row[0], compute_reference_fingerprint(row[1]))
        for row in EDGE_CASE_ROWS + NEAR_DUPLICATES
    ]
    groups = brute_force_components(
        [fp for _, fp in fingerprints], lambda a, b: hamming_distance(a, b) <= 3
    )

    def get_min_doc_id(fingerprint):
        return min(
            (
                n
                for n, fp in fingerprints
                if fp in groups[fingerprint] and n is not None
            ),
            default=None,
        )

    result_df = near_duplicate_groups(
        create_documents_df(spark, EDGE_CASE_ROWS + NEAR_DUPLICATES, clashing=True)
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (n, fp, get_min_doc_id(fp)) for n, fp in fingerprints
    )
    assert len(groups[fingerprints[-1][1]]) > 1


@pytest.mark.parametrize("broadcast_bytes", [1, 2**26])
def test_small_shards_preserve_components_with_and_without_broadcast(
    spark, settings, broadcast_bytes
):
    settings(BROADCAST_BYTES_SETTING, broadcast_bytes)
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = spark.createDataFrame([(fp,) for fp in fingerprints], "node long")
    root_by_node = dict(
        connected_components(
            link_fingerprints(fingerprints_df, 3, shard_rows=60)
        ).collect()
    )
    groups = brute_force_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= 3
    )
    assert root_by_node == {
        fp: min(group) for fp, group in groups.items() if fp != min(group)
    }


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS + NEAR_DUPLICATES, clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        EDGE_CASE_ROWS[n][:2] for n in (0, 3, 4, 5, 6, 7, 10, 11)
    ] + NEAR_DUPLICATES[:1]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
