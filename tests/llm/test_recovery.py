"""Test that row-numbering and multi-stage operators return the same result after executor loss."""

import pytest
from pyspark.sql import functions as F

from stocktide.llm.embedding_dedup import find_near_duplicate_vectors
from stocktide.llm.language_model import ModelSettings, score_documents
from stocktide.llm.sharding import shard_documents
from stocktide.llm.simhash_dedup import near_duplicate_groups
from tests.llm.corpus import create_documents_df, generate_text
from tests.rows import to_row_multiset
from tests.test_allocation import lose_shuffle_files

OPERATORS = {
    "simhash": near_duplicate_groups,
    "sharding": lambda docs: shard_documents(docs, 2),
    "scoring": lambda docs: score_documents(
        docs, F.lit(True), ModelSettings(max_frequent=50)
    ),
    "embeddings": lambda docs: find_near_duplicate_vectors(
        docs.selectExpr(
            "doc_id AS vec_id", "array(sin(doc_id % 20), cos(doc_id % 20)) embedding"
        )
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_recovers_from_shuffle_file_loss_after_each_checkpoint(
    spark, monkeypatch, name
):
    docs = create_documents_df(
        spark, [(n, generate_text(n % 40, 30)) for n in range(60)]
    )
    expected = to_row_multiset(OPERATORS[name](docs))
    original_checkpoint = type(docs).checkpoint

    def checkpoint_and_lose_shuffle_files(df):
        checkpointed_df = original_checkpoint(df)
        lose_shuffle_files(spark)
        return checkpointed_df

    monkeypatch.setattr(type(docs), "checkpoint", checkpoint_and_lose_shuffle_files)
    result_df = OPERATORS[name](docs.repartition(3))
    assert to_row_multiset(result_df) == expected
    lose_shuffle_files(spark)
    assert to_row_multiset(result_df) == expected
