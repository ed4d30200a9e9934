"""A generative label model that infers class probabilities from noisy labeling functions (LFs).

Each LF fires with a probability conditioned on the latent class and at most one other LF, so
correlated LFs are not double-counted. The probabilities and the dependency forest (Chow and Liu,
1968) are estimated jointly by expectation maximisation (EM). Labels are optional; any known labels
anchor the classes.
"""

from typing import NamedTuple

import numpy as np

from stocktide.llm.fitting import sigmoid

# The prior adds this many pseudo-documents per class, on which LFs fire at these per-class rates.
_PRIOR_PSEUDOCOUNT = 2.0
_PRIOR_RATES = (0.005, 0.25)

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3


class LabelModel(NamedTuple):
    """The fitted positive class prior and per-LF parameters.

    Attributes:
        parents: the index of each LF's parent, or its own index if it has none.
        rates: the firing probability, indexed by class, LF and parent vote.
        accuracies: each LF's precision, i.e. the positive rate among the documents it fires on.
        correlations: the pairwise within-class correlations between LFs.
    """

    positive_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive class probability for each row of votes (True means the LF fired)."""
        log_odds = np.full(
            len(votes), np.log(self.positive_share / (1 - self.positive_share))
        )
        for lf_idx, parent in enumerate(self.parents):
            rates = self.rates[:, lf_idx, votes[:, parent].astype(int)]
            neg_likelihood, pos_likelihood = np.where(
                votes[:, lf_idx], rates, 1 - rates
            )
            log_odds += np.log(pos_likelihood / neg_likelihood)
        return sigmoid(log_odds)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to vote rows weighted by ``counts``. Labels are 0, 1 or NaN if unknown."""
    is_unlabeled = np.isnan(labels)
    posteriors = np.where(is_unlabeled, 1 - 0.3 ** votes.sum(axis=1), labels)
    # Add dependencies one at a time: while class estimates are poor, all LFs appear correlated.
    for max_edges in range(1, votes.shape[1] + 1):
        for _ in range(_MAX_ITERATIONS):
            model = _estimate_parameters(
                votes, [counts * (1 - posteriors), counts * posteriors], max_edges
            )
            previous = posteriors
            posteriors = np.where(is_unlabeled, model.posterior(votes), labels)
            if np.abs(posteriors - previous).max(initial=0) < _TOLERANCE:
                break
        if (model.parents != np.arange(votes.shape[1])).sum() < max_edges:
            break
    return model


def _estimate_parameters(
    votes: np.ndarray, weights_by_class: list[np.ndarray], max_edges: int
) -> LabelModel:
    # Axes: class, first LF's vote, second LF's vote, first LF, second LF.
    tables = np.array(
        [
            _build_contingency_tables(votes, *args)
            for args in zip(weights_by_class, _PRIOR_RATES)
        ]
    )
    class_totals = tables[..., :1, :1].sum(axis=(1, 2), keepdims=True)
    row_totals = tables.sum(axis=2, keepdims=True)
    col_totals = tables.sum(axis=1, keepdims=True)
    expected_counts = row_totals * col_totals / class_totals
    gains = (tables * np.log(tables / expected_counts)).sum(axis=(0, 1, 2))
    # Subtract the Bayesian information criterion penalty for a dependency's two extra parameters.
    parents = _find_max_spanning_forest(gains - np.log(class_totals.sum()), max_edges)

    lf_indices = np.arange(votes.shape[1])
    fire_counts = row_totals[:, 1, 0, :, 0]
    marginal_rates = fire_counts / class_totals.reshape(2, 1)
    conditional_rates = (tables / col_totals)[:, 1][
        :, :, lf_indices, parents
    ].transpose(0, 2, 1)
    rates = np.where(
        (parents == lf_indices)[:, None], marginal_rates[:, :, None], conditional_rates
    )
    covariances = (tables - expected_counts)[:, 1, 1].sum(axis=0)
    std_devs = np.sqrt((fire_counts * (1 - marginal_rates)).sum(axis=0))
    correlations = covariances / np.outer(std_devs, std_devs)
    np.fill_diagonal(correlations, 1)
    positive_share = float(class_totals.ravel()[1] / class_totals.sum())
    return LabelModel(
        positive_share,
        parents,
        rates,
        fire_counts[1] / fire_counts.sum(axis=0),
        correlations,
    )


def _build_contingency_tables(
    votes: np.ndarray, weights: np.ndarray, prior_rate: float
) -> list:
    """Build a weighted 2x2 contingency table for each pair of LFs, smoothed by the prior."""
    outcomes = [(~votes, 1 - prior_rate), (votes, prior_rate)]
    return [
        [
            (left.T * weights) @ right + _PRIOR_PSEUDOCOUNT * p * q
            for right, q in outcomes
        ]
        for left, p in outcomes
    ]


def _find_max_spanning_forest(gains: np.ndarray, max_edges: int) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest (Prim), keeping the top edges."""
    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        best_gains[improved], parents[improved] = gains[node, improved], node
    roots = np.argsort(-best_gains, kind="stable")[max_edges:]
    parents[roots] = roots
    return parents
