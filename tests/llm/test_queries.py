"""Test production settings on the sample tables: columns, folds and held-out accuracy."""

import hashlib
import html
import re
import struct
import zlib

import duckdb
import pandas as pd
import pytest

from stocktide.llm import queries
from stocktide.llm.queries_sql import UNIGRAM_SCORES_SQL
from tests.llm.test_bpe import encode_with_reference_tokenizer
from tests.llm.test_simhash_dedup import compute_reference_fingerprint


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def result(query, spark, data_dir):
    df = query(spark, data_dir)
    return df.toPandas().sort_values(df.columns[0], ignore_index=True)


def in_fold(doc_ids, num_folds, fold):
    return [zlib.crc32(str(doc_id).encode()) % num_folds == fold for doc_id in doc_ids]


@pytest.mark.parametrize(
    "query, label, fold",
    [
        (queries.toxicity_scores, "toxic", (5, 0)),
        (queries.quality_scores, "quality", (4, 2)),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_tables, tmp_path, query, label, fold
):
    scores = result(query, spark, medium_tables)
    labels = table(medium_tables, "labels")
    assert scores.held_out.tolist() == in_fold(
        table(medium_tables, "documents").doc_id, *fold
    )
    held_out = scores[scores.held_out].merge(labels)
    assert (held_out.predicted == held_out[label]).mean() >= 0.93

    labels.loc[in_fold(labels.doc_id, *fold), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_tables}/documents.parquet")
    assert result(query, spark, str(tmp_path)).score.to_numpy() == pytest.approx(
        scores.score
    )


def test_page_texts_extracts_article_content(spark, medium_tables):
    pages = table(medium_tables, "pages").sort_values("page_id")
    articles = (
        re.search("<article>(.*)</article>", page, re.DOTALL)[1] for page in pages.html
    )
    expected = [
        " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())
        for article in articles
    ]
    actual = result(queries.page_texts, spark, medium_tables)
    assert actual.text.tolist() == expected and actual.n_chars.tolist() == list(
        map(len, expected)
    )


def test_token_digests_match_reference_tokenizer(spark, small_tables):
    def sha256_hex(data):
        return hashlib.sha256(data).hexdigest()

    encoded = encode_with_reference_tokenizer(
        table(small_tables, "documents")[["doc_id", "text"]].values.tolist()
    )
    assert result(queries.token_digests, spark, small_tables).values.tolist() == sorted(
        [
            doc_id,
            n,
            sha256_hex(struct.pack(f"<{n}I", *token_ids)),
            sha256_hex(text.encode()),
        ]
        for doc_id, n, token_ids, text in encoded
    )


def test_base_scores_match_reference_sql(spark, small_tables):
    documents = table(small_tables, "documents")
    folds = documents[["doc_id"]].assign(held_out=in_fold(documents.doc_id, 10, 0))
    conn = duckdb.connect().register("documents", documents).register("folds", folds)
    expected = conn.sql(UNIGRAM_SCORES_SQL).order("doc_id").df()
    actual = result(queries.language_model_scores, spark, small_tables)
    pd.testing.assert_frame_equal(actual.drop(columns="score"), expected)
    assert (
        actual[actual.held_out].score.sum() > actual[actual.held_out].base_score.sum()
    )


def test_fingerprints_are_sixteen_hex_digits(spark, small_tables):
    texts = table(small_tables, "documents").sort_values("doc_id").text
    expected = [f"{compute_reference_fingerprint(text) % 2**64:016x}" for text in texts]
    assert (
        result(queries.simhash_groups, spark, small_tables).fingerprint.tolist()
        == expected
    )


def test_shard_sizes_are_balanced(spark, medium_tables):
    assignments = result(queries.document_shards, spark, medium_tables)
    texts = table(medium_tables, "documents").sort_values("doc_id").text
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert assignments.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in texts
    ]
    assert shard_sizes.index.tolist() == list(range(24))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= assignments["size"].max()
