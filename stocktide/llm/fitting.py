"""Small solvers for models whose training data has been reduced to a bounded size."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_STEPS = 20
_MIN_IMPROVEMENT = 1e-8
_POINTS_PER_BLOCK = 2048


def softplus(logits: np.ndarray) -> np.ndarray:
    """Compute log(1 + exp(logits)), the logistic loss for a negative label."""
    return np.logaddexp(0, logits)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimise(
    objective: Objective, initial_params: np.ndarray, steps: int = 60
) -> np.ndarray:
    """Minimise an objective with L-BFGS. The objective must return its value and gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(_MAX_LINE_SEARCH_STEPS):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if loss - new_loss < _MIN_IMPROVEMENT:
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def score_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Score each point against each centroid; a higher score means a smaller Euclidean distance."""
    return points @ centroids.T - 0.5 * np.square(centroids).sum(axis=1)


def cluster_sums(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Sum the points nearest to each centroid, with the point count in the last column."""
    sums = np.zeros((len(centroids), points.shape[1] + 1))
    for start in range(0, len(points), _POINTS_PER_BLOCK):
        block = points[start : start + _POINTS_PER_BLOCK]
        assignments = score_centroids(block, centroids).argmax(axis=1)
        np.add.at(sums, assignments, np.column_stack([block, np.ones(len(block))]))
    return sums


def cluster_means(sums: np.ndarray) -> np.ndarray:
    """Compute centroids from the output of :func:`cluster_sums`, dropping empty clusters."""
    non_empty = sums[sums[:, -1] > 0]
    return non_empty[:, :-1] / non_empty[:, -1:]


def kmeans(points: np.ndarray, n_clusters: int, steps: int = 8) -> np.ndarray:
    """Fit up to ``n_clusters`` centroids. The points must already be in random order."""
    centroids = points[:n_clusters]
    for _ in range(steps):
        centroids = cluster_means(cluster_sums(points, centroids))
    return centroids


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
