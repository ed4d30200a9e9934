"""Document quality classifier trained with positive-unlabelled (PU) learning.

Web text is modelled as a mixture in which a fraction, the class prior, resembles the trusted
(positive) documents. The negative-class loss can then be estimated without negative examples, as
the loss on all text minus the prior-weighted loss on trusted text. This unbiased estimate is
clamped at zero, since a negative value means the model overfits the positives (Kiryo et al., 2017).

The risk is defined over the full corpus. Spark computes the risk and its gradient, and the next
weights are fitted on a bounded sample using a surrogate objective corrected to match both (Jordan
et al., 2019), so only a few passes over the data are needed.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.batches import (
    matrix_to_list_array,
    map_values,
    to_matrix,
    sanitize_text,
)
from stocktide.llm.fitting import Objective, minimise, sigmoid, softplus
from stocktide.llm.frames import bounded_sample, sum_vectors
from stocktide.llm.text_style import extract_style_features
from stocktide.session import checkpoint_reliably

QUALITY_THRESHOLD = 0.7

# Feature values more than this many standard deviations from the trusted mean are outliers.
_INLIER_STDDEVS = 2

# L2 regularisation strength, relative to the summed loss of the trusted documents.
_L2_PENALTY = 0.05

_SCORE_BINS = 1000

# Multiplier applied to the damping term when an update fails to reduce the risk.
_CONFIDENCE_PENALTY = 10


class QualityModel(NamedTuple):
    """Linear quality classifier with its class prior and trusted-document feature statistics.

    If there are no weights, every text that contains words scores 1.
    """

    prior: float = 1.0
    means: np.ndarray | None = None
    deviations: np.ndarray | None = None
    weights: np.ndarray | None = None

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality; 0 if null or without words."""
        return map_values(
            sanitize_text(text),
            lambda t: self.rate(extract_style_features(t)),
            "double",
        )

    def rate(self, style_features: np.ndarray) -> pa.Array:
        """Score each row of a style feature matrix."""
        has_words = (style_features[:, 0] > 0).astype(float)
        if self.weights is None:
            return pa.array(has_words)
        return pa.array(
            has_words
            * sigmoid((self.features(style_features) * self.weights).sum(axis=1))
        )

    def features(self, style_features: np.ndarray) -> np.ndarray:
        """Return log-scaled distances above and below the inlier range, plus an intercept."""
        z_scores = (style_features - self.means) / self.deviations
        excess = np.maximum(np.hstack([z_scores, -z_scores]) - _INLIER_STDDEVS, 0)
        return np.column_stack([np.log1p(excess), np.ones(len(style_features))])


def fit_quality(
    docs: DataFrame, trusted: DataFrame, sample_rows: int = 30_000, passes: int = 3
) -> QualityModel:
    """Fit a quality model on (doc_id, text) rows, using the ids in ``trusted`` as positives.

    Texts that are null or have no words are excluded. If no trusted documents remain, the returned
    model accepts every text that contains words. Duplicate documents count once per occurrence.
    Duplicate and null trusted ids are ignored, as are other columns.

    Args:
        sample_rows: maximum size of each sample (trusted and all documents) used to fit candidate
            weights. The class prior and the risk are always computed over the full corpus.
        passes: number of candidate updates evaluated on the full corpus. Unused if the samples
            already contain every document.
    """
    style = map_values(
        sanitize_text("text"),
        lambda t: matrix_to_list_array(extract_style_features(t)),
        "array<double>",
    )
    trusted_flags = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    styles = checkpoint_reliably(
        docs.select("doc_id", style.alias("style")).join(
            trusted_flags, "doc_id", "left"
        )
    )
    styles = styles.filter(F.col("style")[0] > 0)
    samples = [
        bounded_sample(df, F.struct("doc_id", "style"), sample_rows).toArrow()["style"]
        for df in (styles.filter("trusted"), styles)
    ]
    if not len(samples[0]):
        return QualityModel()

    positives, unlabelled = map(to_matrix, samples)
    model = QualityModel(
        means=positives.mean(axis=0), deviations=positives.std(axis=0) + 0.01
    )
    positives = model.features(positives)
    unlabelled = model.features(unlabelled)
    # A deliberately underestimated prior still ranks positives above negatives.
    ranker = model._replace(weights=fit_weights(positives, unlabelled, prior=0.1))
    positive_counts, unlabelled_counts = _score_histograms(styles, ranker)
    prior, std_error = estimate_prior(positive_counts, unlabelled_counts)
    # Underestimating the prior only lowers scores slightly; overestimating causes false positives.
    conservative_prior = max(prior - std_error, prior / 2)
    weights = fit_weights(positives, unlabelled, conservative_prior)
    if (
        len(positives) + len(unlabelled)
        < positive_counts.sum() + unlabelled_counts.sum()
    ):
        weights = refine_weights(
            weights,
            positives,
            unlabelled,
            conservative_prior,
            _make_distributed_loss_fn(styles, model),
            passes,
        )
    return model._replace(prior=prior, weights=weights)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep rows whose ``text`` scores at least ``threshold``, preserving columns and duplicates."""
    return docs.filter(model.score("text") >= threshold)


def sum_losses(
    positives: np.ndarray, unlabelled: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the logistic losses for the three terms of the PU risk.

    The terms are positives labelled positive, positives labelled negative, and unlabelled rows
    labelled negative. Each output row holds the row count, the summed loss and its gradient.
    """

    def compute_loss_stats(features: np.ndarray, label: int) -> list[float]:
        neg_margins = -label * (features @ weights)
        return [
            len(features),
            softplus(neg_margins).sum(),
            *(-label * sigmoid(neg_margins) @ features),
        ]

    return np.array(
        [
            compute_loss_stats(positives, 1),
            compute_loss_stats(positives, -1),
            compute_loss_stats(unlabelled, -1),
        ]
    )


def non_negative_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> Objective:
    """Build the non-negative logistic risk objective from positive and unlabelled features."""
    return lambda weights: _compute_risk(
        _average_losses(sum_losses(positives, unlabelled, weights)), prior
    )


def fit_weights(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Fit weights that minimise the L2-penalised risk. The last feature must be the intercept."""
    risk = _add_l2_penalty(
        non_negative_risk(positives, unlabelled, prior), _build_l2_penalties(positives)
    )
    return minimise(risk, np.zeros(positives.shape[1]))


def refine_weights(
    weights: np.ndarray,
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    global_loss_fn: Callable[[np.ndarray], np.ndarray],
    passes: int,
) -> np.ndarray:
    """Reduce the full dataset's penalised risk, using samples and its global :func:`sum_losses`.

    A candidate update is accepted only if it reduces that risk.
    """
    penalties = _build_l2_penalties(positives)
    damping = 1 / len(unlabelled)

    def penalised_risk(coefs: np.ndarray, losses: np.ndarray) -> float:
        return _compute_risk(losses, prior)[0] + penalties @ np.square(coefs)

    def propose_weights(
        initial_weights: np.ndarray, losses: np.ndarray, step_penalty: float
    ) -> np.ndarray:
        corrections = losses - _average_losses(
            sum_losses(positives, unlabelled, initial_weights)
        )

        def surrogate_risk(coefs: np.ndarray) -> tuple[float, np.ndarray]:
            step = coefs - initial_weights
            corrected_losses = (
                _average_losses(sum_losses(positives, unlabelled, coefs)) + corrections
            )
            corrected_losses[:, 0] += corrections[:, 1:] @ step
            value, gradient = _compute_risk(corrected_losses, prior)
            return (
                value + step_penalty * (step @ step),
                gradient + 2 * step_penalty * step,
            )

        return minimise(_add_l2_penalty(surrogate_risk, penalties), initial_weights)

    losses = _average_losses(global_loss_fn(weights))
    for _ in range(passes):
        candidate = propose_weights(weights, losses, damping)
        candidate_losses = _average_losses(global_loss_fn(candidate))
        if penalised_risk(candidate, candidate_losses) < penalised_risk(
            weights, losses
        ):
            weights, losses = candidate, candidate_losses
        else:
            damping *= _CONFIDENCE_PENALTY
    return weights


def estimate_prior(
    positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> tuple[float, float]:
    """Estimate the class prior and its standard error from histograms in ascending score order.

    Nearly all rows above a high enough threshold are positive, so the fraction of all rows above it
    equals the prior times the fraction of positives above it. Uses the threshold that minimises the
    upper confidence bound on that ratio (Garg et al., 2021).
    """
    positive_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (positive_counts, unlabelled_counts)
    )
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    confidence_margin = 2 * (
        positive_counts.sum() ** -0.5 + unlabelled_counts.sum() ** -0.5
    )
    threshold_idx = ((unlabelled_tail + confidence_margin) / positive_tail).argmin()
    prior = min(unlabelled_tail[threshold_idx] / positive_tail[threshold_idx], 1.0)
    relative_variance = sum(
        (1 - fraction + 1 / total) / (fraction * total)
        for fraction, total in [
            (positive_tail[threshold_idx], positive_counts.sum()),
            (unlabelled_tail[threshold_idx], unlabelled_counts.sum()),
        ]
    )
    return float(prior), float(prior * np.sqrt(relative_variance))


def _average_losses(sums: np.ndarray) -> np.ndarray:
    return sums[:, 1:] / sums[:, :1]


def _compute_risk(mean_losses: np.ndarray, prior: float) -> tuple[float, np.ndarray]:
    positive_risk, positive_as_negative_risk, unlabelled_as_negative_risk = mean_losses
    negative_risk = unlabelled_as_negative_risk - prior * positive_as_negative_risk
    risk = prior * positive_risk + negative_risk * (negative_risk[0] > 0)
    return risk[0], risk[1:]


def _build_l2_penalties(positives: np.ndarray) -> np.ndarray:
    return np.append(np.full(positives.shape[1] - 1, _L2_PENALTY / len(positives)), 0)


def _add_l2_penalty(risk: Objective, penalties: np.ndarray) -> Objective:
    def penalised_risk(weights: np.ndarray) -> tuple[float, np.ndarray]:
        value, gradient = risk(weights)
        return (
            value + penalties @ np.square(weights),
            gradient + 2 * penalties * weights,
        )

    return penalised_risk


def _make_distributed_loss_fn(
    styles: DataFrame, model: QualityModel
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that runs :func:`sum_losses` over ``styles`` in one Spark pass per call."""

    def compute_losses(weights: np.ndarray) -> np.ndarray:
        def compute_batch_losses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            for batch in batches:
                unlabelled = model.features(to_matrix(batch["style"]))
                positives = unlabelled[np.array(batch["trusted"].fill_null(False))]
                yield sum_losses(positives, unlabelled, weights).ravel()

        size = 3 * (2 + len(weights))
        return sum_vectors(
            styles.select("style", "trusted"), compute_batch_losses, size
        ).reshape(3, -1)

    return compute_losses


def _score_histograms(
    styles: DataFrame, model: QualityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Count trusted documents and all documents per non-empty score bin, in ascending order."""
    score = map_values("style", lambda rows: model.rate(to_matrix(rows)), "double")
    binned = styles.select(
        F.floor(score * _SCORE_BINS).alias("bin"), "trusted"
    ).groupBy("bin")
    counts = binned.agg(F.count("trusted").alias("good"), F.count("*").alias("mixed"))
    sorted_counts = counts.toArrow().sort_by("bin")
    return sorted_counts["good"].to_numpy(), sorted_counts["mixed"].to_numpy()
