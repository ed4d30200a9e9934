"""Test filtering documents by key."""

import pytest

from stocktide.llm.frames import document_key, filter_documents_by_keys
from stocktide.operators.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, collect_sorted_rows


@pytest.mark.parametrize("broadcast_bytes", [1, 2**26])
def test_returns_each_matching_document_once(spark, settings, broadcast_bytes):
    settings(BROADCAST_BYTES_SETTING, broadcast_bytes)
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    selected_df = docs_df.filter("doc_id is null or doc_id in (1, 8, 9)")
    result_df = filter_documents_by_keys(docs_df, selected_df.select(document_key()))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(selected_df.distinct())
