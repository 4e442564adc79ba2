"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated along the rows of a feature matrix, and ``offsets`` marks their boundaries.
The emission score for label 1 uses the features of the current, previous and next positions.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class Posterior(NamedTuple):
    """The marginal probability of label 1 at each position, and the expected count of each transition."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


class LinearChainCRF(NamedTuple):
    """CRF parameters. ``weights`` has one column each for the previous, current and next position."""

    weights: np.ndarray
    transitions: np.ndarray
    bias: float

    def emissions(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        prev_scores, current_scores, next_scores = (features @ self.weights).T
        non_initial = _non_initial_positions(offsets)
        scores = current_scores + self.bias
        scores[non_initial] += prev_scores[non_initial - 1]
        scores[non_initial - 1] += next_scores[non_initial]
        return scores

    def posterior(self, features: np.ndarray, offsets: np.ndarray) -> Posterior:
        """Run the forward-backward algorithm, vectorised across sequences. Sequences must be non-empty."""
        scores = np.stack([np.zeros(len(features)), self.emissions(features, offsets)])
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        first_positions = offsets[:-1][longest_first]
        last_positions = offsets[1:][longest_first] - 1
        forward_transitions = self.transitions[:, :, None]
        backward_transitions = self.transitions.T[:, :, None]

        forward = scores.copy()
        backward = np.zeros_like(scores)
        for step, num_active in enumerate(
            len(lengths) - np.cumsum(np.bincount(lengths))[1:-1], start=1
        ):
            forward_idx = first_positions[:num_active] + step
            backward_idx = last_positions[:num_active] - step
            forward[:, forward_idx] += np.logaddexp(
                *(forward[:, None, forward_idx - 1] + forward_transitions)
            )
            suffix_scores = (
                backward[:, None, backward_idx + 1] + scores[:, None, backward_idx + 1]
            )
            backward[:, backward_idx] = np.logaddexp(
                *(suffix_scores + backward_transitions)
            )

        log_partitions = np.logaddexp(*forward[:, offsets[1:] - 1])
        backward -= np.repeat(log_partitions, lengths)
        non_initial = _non_initial_positions(offsets)
        pair_marginals = np.exp(
            forward[:, None, non_initial - 1]
            + forward_transitions
            + (scores + backward)[None, :, non_initial]
        )
        return Posterior(
            np.exp(forward[1] + backward[1]).clip(0, 1),
            pair_marginals.sum(axis=2),
            log_partitions.sum(),
        )


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    *,
    l2: float,
    prior_bias: float,
    iterations: int,
) -> LinearChainCRF:
    """Maximise the conditional likelihood under a Gaussian prior with mean ``prior_bias`` for the bias, else 0."""
    non_initial = _non_initial_positions(offsets)

    def unpack(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            params[:-5].reshape(-1, 3), params[-5:-1].reshape(2, 2), params[-1]
        )

    def sufficient_statistics(
        marginals: np.ndarray, transitions: np.ndarray
    ) -> np.ndarray:
        shifted = np.zeros((len(marginals), 3))
        shifted[non_initial - 1, 0], shifted[:, 1], shifted[non_initial, 2] = (
            marginals[non_initial],
            marginals,
            marginals[non_initial - 1],
        )
        return np.concatenate(
            [(features.T @ shifted).ravel(), transitions.ravel(), [marginals.sum()]]
        )

    observed = sufficient_statistics(
        labels,
        np.bincount(2 * labels[non_initial - 1] + labels[non_initial], minlength=4),
    )
    prior_mean = np.append(np.zeros(len(observed) - 1), prior_bias)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        posterior = unpack(params).posterior(features, offsets)
        deviation = params - prior_mean
        loss = (
            posterior.log_partition
            - observed @ params
            + l2 * (deviation @ deviation) / 2
        )
        return (
            loss,
            sufficient_statistics(posterior.marginals, posterior.transitions)
            - observed
            + l2 * deviation,
        )

    return unpack(_minimize_lbfgs(loss_and_gradient, prior_mean, iterations))


def _non_initial_positions(offsets: np.ndarray) -> np.ndarray:
    """Return all positions except the first of each sequence."""
    return np.delete(np.arange(offsets[-1]), offsets[:-1])


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(iterations):
        if np.abs(gradient).max() < 1e-3:
            break
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
            if np.abs(step).max() < 1e-12:
                return params
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / np.linalg.norm(vector)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
