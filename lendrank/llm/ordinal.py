"""Cumulative-link ordinal regression on sparse features: P(level > k) = sigmoid(dot(row, weights) - thresholds[k]).

All levels share the weights and the thresholds increase, so cumulative probabilities never cross (McCullagh, 1980).
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class CsrMatrix:
    """Compressed sparse row matrix.

    Row r stores `values[offsets[r]:offsets[r + 1]]` at the column indices in the same slice of `columns`.
    """

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        is_nonempty = np.diff(self.offsets) > 0
        products = np.zeros(len(is_nonempty))
        terms = weights[self.columns]
        terms *= self.values
        products[is_nonempty] = np.add.reduceat(terms, self.offsets[:-1][is_nonempty])
        return products

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the column sums, with each row weighted by `row_weights`."""
        terms = np.repeat(row_weights.astype(float), np.diff(self.offsets))
        terms *= self.values
        return np.bincount(self.columns, terms, n_columns)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    features: CsrMatrix, levels: np.ndarray, prior_stds: np.ndarray, max_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the MAP estimates of the weights and thresholds under a zero-mean Gaussian prior on each weight.

    `levels` holds each row's 0-based ordinal label and must contain at least two distinct values. The optimiser's
    parameters are the weights divided by their prior standard deviations, the first threshold, and the log gaps
    between consecutive thresholds, which keeps the thresholds ordered.
    """
    n_features = len(prior_stds)
    n_thresholds = levels.max()

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_features] * prior_stds, np.cumsum(
            [params[n_features], *np.exp(params[n_features + 1 :])]
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        edges = np.array([-np.inf, *thresholds, np.inf])
        scores = features.times(weights)
        lower_margin = scores - edges[levels]
        upper_margin = edges[levels + 1] - scores
        gaps = np.diff(edges)[levels]
        # A level's probability is sigmoid(lower_margin) * sigmoid(upper_margin) * (1 - exp(-gap)).
        losses = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(-np.expm1(-gaps))
        )
        lower_term = sigmoid(-lower_margin)
        upper_term = sigmoid(-upper_margin)
        gap_term = np.exp(-gaps) / -np.expm1(-gaps)
        lower_edge_grad = np.bincount(levels, lower_term + gap_term)[1:]
        upper_edge_neg_grad = np.bincount(levels, upper_term + gap_term)[:-1]
        gap_grad = np.cumsum((lower_edge_grad - upper_edge_neg_grad)[::-1])[::-1] * [
            1,
            *np.diff(thresholds),
        ]
        weight_grad = (
            features.column_sums(upper_term - lower_term, n_features) * prior_stds
            + params[:n_features]
        )
        return losses.sum() + params[:n_features] @ params[
            :n_features
        ] / 2, np.concatenate([weight_grad, gap_grad])

    return unpack_params(
        minimize(loss_and_gradient, np.zeros(n_features + n_thresholds), max_iterations)
    )


def minimize(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimise the loss using L-BFGS with a backtracking line search, starting from `params`."""
    loss, gradient = loss_and_gradient(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_lbfgs_direction(gradient, history)
        new_loss, new_gradient = loss_and_gradient(params + step)
        while not new_loss <= loss + 1e-4 * (gradient @ step):
            step /= 2
            new_loss, new_gradient = loss_and_gradient(params + step)
        if loss - new_loss <= _TOLERANCE * loss:
            return params + step
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion over `history`."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
