"""Test the corpus pipeline stages on the sample tables and edge-case rows."""

import os
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stocktide.llm.queries import VOCABULARY_FILE, read_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    collect_sorted_rows,
)


def run_pipeline_with_stage_outputs(spark, sf_dir, scratch_dir, monkeypatch):
    """Run the pipeline and return its result along with each stage's output."""
    monkeypatch.setattr(corpus_pipeline, "scratch_path", lambda spark: str(scratch_dir))
    result_df = corpus_pipeline.run(spark, sf_dir)
    return result_df, [
        spark.read.parquet(str(scratch_dir / name))
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_takes_effect(spark, medium_tables, tmp_path, monkeypatch):
    result_df, stages = run_pipeline_with_stage_outputs(
        spark, medium_tables, tmp_path, monkeypatch
    )
    docs_df, labels_df = (
        read_table(spark, medium_tables, name) for name in ("documents", "labels")
    )
    non_toxic_ids, high_quality_ids, deduped_ids, sampled_ids, encoded_ids = (
        set(collect_sorted_rows(stage, "doc_id")) for stage in stages
    )
    toxic_ids, low_quality_ids, clean_ids = (
        set(collect_sorted_rows(labels_df.filter(condition), "doc_id"))
        for condition in ("toxic = 1", "quality = 0", "toxic = 0 and quality = 1")
    )
    assert all(stage.dtypes == docs_df.dtypes for stage in stages[:-1])
    assert (
        non_toxic_ids
        > high_quality_ids
        > deduped_ids
        > sampled_ids
        == encoded_ids
        == set(collect_sorted_rows(result_df, "doc_id"))
    )
    assert len(toxic_ids & non_toxic_ids) < 0.2 * len(toxic_ids) and len(
        low_quality_ids & high_quality_ids
    ) < 0.1 * len(low_quality_ids)
    assert len(clean_ids & high_quality_ids) > 0.97 * len(clean_ids)
    assert stages[2].select("text").distinct().count() == len(deduped_ids)
    chars_before, chars_after = (
        stage.agg(F.sum("n_chars")).first()[0] for stage in stages[2:4]
    )
    assert chars_after / chars_before == pytest.approx(0.5, abs=0.08)


def test_tokenize_stage_round_trip_matches_reference_tokenizer(spark):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    rows = [(1, generate_text(1, 20)), (2, "Déjà vu!"), (3, None)]
    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, len(ids), sha256(tokenizer.decode(ids).encode()).hexdigest())
        )
    result_df = corpus_pipeline.tokenize(spark, create_documents_df(spark, rows), "")
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_tokens", "decoded_sha256")
        == expected
    )


def test_tokenize_stage_uses_one_python_worker_per_task(spark, capsys):
    corpus_pipeline.tokenize(
        spark, create_documents_df(spark, [(1, generate_text(1))]), ""
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS + [(n, generate_text(n)) for n in range(20, 60)]]
)
def test_handles_edge_case_and_empty_inputs(spark, tmp_path, monkeypatch, rows):
    docs_df = create_documents_df(spark, rows, clashing=True)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = docs_df.selectExpr(
        "doc_id", "if(doc_id > 5, 1, null) as quality", "0 as toxic"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    result_df, stages = run_pipeline_with_stage_outputs(
        spark, str(tmp_path), tmp_path / "stages", monkeypatch
    )
    assert all(stage.columns == docs_df.columns for stage in stages[:-1])
    assert stages[0].count() == len(rows)
    assert stages[2].filter(F.col("text") == generate_text(8)).count() == bool(rows)
    assert (
        result_df.filter("n_tokens > 0").count() == stages[3].count() >= len(rows) // 4
    )
