"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

Sequences are concatenated, and ``lengths`` gives the length of each. An item with a positive
label contributes its ``emissions`` score, and each pair of adjacent items with the same label
contributes the ``coupling`` (transition) score.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


def compute_marginals(
    emissions: np.ndarray, lengths: np.ndarray, coupling: float
) -> np.ndarray:
    """Compute each item's marginal probability of a positive label using forward-backward."""
    forward, backward = _forward_backward(emissions, lengths, coupling)
    return _sigmoid(forward + backward - emissions)


def fit(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and the coupling by regularized maximum likelihood.

    ``penalties`` holds the L2 regularization strength for each weight and for the coupling.
    """

    def regularized_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(parameters, features, labels, lengths)
        return loss + penalties @ parameters**2 / 2, gradient + penalties * parameters

    solution = _minimize(regularized_loss, np.zeros(features.shape[1] + 1))
    return solution[:-1], float(solution[-1])


def negative_log_likelihood(
    parameters: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood and its gradient with respect to weights and coupling."""
    emissions = features @ parameters[:-1]
    coupling = parameters[-1]
    forward, backward = _forward_backward(emissions, lengths, coupling)
    has_next = np.ones(len(labels), bool)
    has_next[np.cumsum(lengths[lengths > 0]) - 1] = False
    pair_starts = np.flatnonzero(has_next)
    n_agreements = np.count_nonzero(labels[pair_starts] == labels[pair_starts + 1])

    log_partition = np.logaddexp(forward, coupling * has_next).sum()
    left = forward[pair_starts]
    right = backward[pair_starts + 1]
    agreement_probs = _sigmoid(
        coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    residuals = _sigmoid(forward + backward - emissions) - labels
    gradient = np.append(residuals @ features, agreement_probs.sum() - n_agreements)
    return log_partition - emissions @ labels - coupling * n_agreements, gradient


def _forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's forward and backward log-odds, both including its own emission score."""
    log_odds = np.concatenate([emissions, emissions[::-1]])
    lengths = np.concatenate([lengths, lengths[::-1]])
    last_idx = np.cumsum(lengths) - 1
    idx = last_idx - lengths + 1
    while (has_next := idx < last_idx).any():
        idx = idx[has_next] + 1
        last_idx = last_idx[has_next]
        previous = log_odds[idx - 1]
        log_odds[idx] += np.logaddexp(previous + coupling, 0) - np.logaddexp(
            previous, coupling
        )
    return log_odds[: len(emissions)], log_odds[len(emissions) :][::-1]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimize(objective: Callable, point: np.ndarray) -> np.ndarray:
    """Minimize a convex objective by L-BFGS with backtracking until the loss converges."""
    loss, gradient = objective(point)
    history: deque = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(point + step))[0] > loss + 1e-4 * (step @ gradient):
            step /= 2
        if loss - trial[0] <= _TOLERANCE * (1 + abs(loss)):
            return point + step
        history.append((step, trial[1] - gradient))
        point, (loss, gradient) = point + step, trial


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / (1 + np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
    return direction
