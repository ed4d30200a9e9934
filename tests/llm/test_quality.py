"""Test positive-unlabelled (PU) learning on synthetic prose and low-quality text."""

import numpy as np
import pytest

from stocktide.llm.fitting import minimise, softplus
from stocktide.llm.quality import (
    drop_low_quality,
    estimate_prior,
    fit_quality,
    fit_weights,
    non_negative_risk,
    refine_weights,
    sum_losses,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


def generate_web_text(seed):
    """Generate synthetic web text that is low quality for 30% of seeds."""
    text = generate_text(seed, 80 + seed % 90)
    low_quality_texts = [
        text.upper(),
        text.replace(" ", " ## "),
        "click here " * (20 + seed % 30),
    ]
    return low_quality_texts[seed % 10] if seed % 10 < 3 else text


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_web_text(n)) for n in range(100, 900)] + EDGE_CASE_ROWS
    trusted_ids = [(n,) for n in range(100, 500) if n % 10 >= 3] * 2 + [
        (None,),
        (-1,),
        (1,),
    ]
    docs_df = create_documents_df(spark, rows, clashing=True)
    return fit_quality(
        docs_df, spark.createDataFrame(trusted_ids, "doc_id long"), sample_rows=600
    )


def test_estimates_prior_and_classifies_unseen_documents(spark, model):
    assert model.prior == pytest.approx(0.7, abs=0.05)
    docs_df = create_documents_df(
        spark, [(n, generate_web_text(n)) for n in range(1000, 1300)], clashing=True
    )
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == sort_rows(
        (n,) for n in range(1000, 1300) if n % 10 >= 3
    )


def test_scores_edge_case_rows(spark, model):
    scores = collect_sorted_rows(
        create_documents_df(spark, EDGE_CASE_ROWS).select("doc_id", model.score("text"))
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert scores[:3] == [(1, 0), (2, 0), (3, 0)]
    assert scores[7] == scores[8] and scores[7][1] > 0.7


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_drops_only_blank_texts_without_trusted_documents(spark, rows):
    untrained_model = fit_quality(
        create_documents_df(spark, rows), create_documents_df(spark, [])
    )
    docs_df = create_documents_df(
        spark, [(1, generate_web_text(1)), (2, None), (3, " ")]
    )
    assert collect_sorted_rows(
        drop_low_quality(docs_df, untrained_model), "doc_id"
    ) == [(1,)]


def test_pu_risk_matches_supervised_risk_and_clamps_negative_term_at_zero():
    rng = np.random.default_rng(0)
    positives = rng.normal(1, 1, (60, 3))
    negatives = rng.normal(-1, 1, (40, 3))
    weights = np.array([1.0, 0.5, 2.0])
    unlabelled = np.vstack([positives, negatives])
    positive_losses = softplus(-positives @ weights)
    negative_losses = softplus(negatives @ weights)
    risk = non_negative_risk(positives, unlabelled, 0.6)
    assert risk(weights)[0] == pytest.approx(
        (positive_losses.sum() + negative_losses.sum()) / 100
    )
    numerical_gradient = [
        (risk(weights + 1e-6 * step)[0] - risk(weights)[0]) / 1e-6 for step in np.eye(3)
    ]
    assert risk(weights)[1] == pytest.approx(numerical_gradient, abs=1e-4)
    assert risk(minimise(risk, weights))[1] == pytest.approx(0, abs=1e-3)
    assert non_negative_risk(positives, unlabelled, 0.9)(weights)[0] == pytest.approx(
        0.9 * positive_losses.mean()
    )


def test_estimates_prior_from_positive_only_score_bins():
    prior, error = estimate_prior(
        np.array([0, 100, 4900, 5000]), np.array([6000, 40, 1960, 2000])
    )
    assert prior == pytest.approx(0.4) and error < 0.01


def test_refinement_on_full_dataset_learns_negatives_missing_from_sample():
    prototypes = np.array([[0.0, 0, 1], [2, 0, 1], [0, 2, 1]])
    positives = prototypes[[0] * 300]
    sample = np.repeat(prototypes, [700, 300, 0], axis=0)
    full_dataset = np.repeat(prototypes, [7000, 2800, 200], axis=0)
    initial_weights = fit_weights(positives, sample, 0.68)
    refined_weights = refine_weights(
        initial_weights,
        positives,
        sample,
        0.68,
        lambda w: sum_losses(positives, full_dataset, w),
        3,
    )
    assert (prototypes @ initial_weights > 0).tolist() == [True, False, True]
    assert (prototypes @ refined_weights > 0).tolist() == [True, False, False]
    risk = non_negative_risk(positives, full_dataset, 0.68)
    assert risk(refined_weights)[0] < risk(initial_weights)[0]
