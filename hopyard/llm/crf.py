"""A binary linear-chain conditional random field, vectorised over many sequences.

With two labels, each forward-backward message is a single log-odds value. The sequences are
concatenated into one array, and each step of a pass advances all of them by one position.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission ``weights`` for label 1 and scores ``transitions[a, b]`` from a to b.

    Methods take a ``has_next`` mask, which is true where the next position is in the same sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        has_next: np.ndarray,
        penalty: float,
    ) -> LinearChainCRF:
        """Maximise the conditional log-likelihood of the labels with L2 regularisation."""

        def unpack(params: np.ndarray) -> LinearChainCRF:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = unpack(params).loss(features, labels, has_next)
            return loss + penalty * params @ params / 2, gradient + penalty * params

        return unpack(_minimise(objective, np.zeros(features.shape[1] + 4)))

    def marginals(self, features: np.ndarray, has_next: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its whole sequence."""
        emissions = features @ self.weights
        forward, backward = self._passes(emissions, has_next)
        return _logistic(forward + backward - emissions)

    def loss(
        self, features: np.ndarray, labels: np.ndarray, has_next: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (weights, then transitions)."""
        emissions = features @ self.weights
        forward, backward = self._passes(emissions, has_next)
        idx = np.flatnonzero(has_next)
        observed_pairs = np.bincount(2 * labels[idx] + labels[idx + 1], minlength=4)
        log_scales = np.logaddexp(
            self.transitions[0, 0], forward[idx] + self.transitions[1, 0]
        )
        log_partition = log_scales.sum() + np.logaddexp(0, forward[~has_next]).sum()
        loss = (
            log_partition
            - emissions @ labels
            - observed_pairs @ self.transitions.ravel()
        )

        alpha, beta = forward[idx], backward[idx + 1]
        pair_scores = (
            np.stack([0 * alpha, beta, alpha, alpha + beta], 1)
            + self.transitions.ravel()
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=1, keepdims=True))
        expected_pairs = (pair_scores / pair_scores.sum(axis=1, keepdims=True)).sum(
            axis=0
        )
        residuals = _logistic(forward + backward - emissions) - labels
        return loss, np.concatenate(
            [residuals @ features, expected_pairs - observed_pairs]
        )

    def _passes(
        self, emissions: np.ndarray, has_next: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward and backward log-odds, both including the position's own emission."""
        backward = _forward(
            emissions[::-1], np.roll(has_next, 1)[::-1], self.transitions.T
        )
        return _forward(emissions, has_next, self.transitions), backward[::-1]


def _forward(
    emissions: np.ndarray, has_next: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    log_odds = emissions.copy()
    idx = np.flatnonzero(has_next & ~np.roll(has_next, 1))
    while len(idx):
        messages = np.logaddexp(transitions[0], log_odds[idx, None] + transitions[1])
        idx = idx + 1
        log_odds[idx] += messages[:, 1] - messages[:, 0]
        idx = idx[has_next[idx]]
    return log_odds


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimise(
    objective: Callable, params: np.ndarray, tolerance: float = 1e-6
) -> np.ndarray:
    """Run L-BFGS on a strictly convex objective until relative improvement is <= ``tolerance``."""
    value, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    while gradient.any():
        step = -_times_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > value + 1e-4 * gradient @ step:
            step = step / 2
        improvement = value - trial[0]
        history.append((step, trial[1] - gradient))
        params, (value, gradient) = params + step, trial
        if improvement <= tolerance * value:
            break
    return params


def _times_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / np.linalg.norm(vector)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        vector = (
            vector + (alphas.pop() - grad_diff @ vector / (step @ grad_diff)) * step
        )
    return vector
