"""A two-state linear-chain conditional random field, vectorised over many chains.

A labelling ``y`` of a chain scores ``sum(y[t] * log_odds[t]) + sum(transitions[y[t - 1], y[t]])``. With two
states, a forward or backward message is a single log-odds value, which cannot overflow on long chains.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from retailspark.llm.arrays import concat_ranges, run_offsets

# Large enough to make the other state's probability negligible in double precision.
_KNOWN_LABEL_LOG_ODDS = 60.0
_MAX_ITERATIONS = 1_000
_GRADIENT_TOLERANCE = 1e-5
_LBFGS_HISTORY_SIZE = 30


class Posterior(NamedTuple):
    """The log partition function summed over chains, each position's P(state 1), and expected transition counts."""

    log_partition: float
    marginals: np.ndarray
    transition_counts: np.ndarray


class ChainBatch:
    """A batch of concatenated chains, processed in lockstep one position at a time."""

    def __init__(self, offsets: np.ndarray):
        positions = concat_ranges(0, np.diff(offsets))
        by_position = np.argsort(positions, kind="stable")
        self._steps = [
            by_position[start:stop]
            for start, stop in pairwise(
                run_offsets(positions[by_position])[1:].tolist()
            )
        ]
        self._later = np.flatnonzero(positions)
        self._last = offsets[1:][np.diff(offsets) > 0] - 1

    def posterior(self, log_odds: np.ndarray, transitions: np.ndarray) -> Posterior:
        """Compute the posterior with the forward-backward algorithm."""
        forward = log_odds.copy()
        backward = log_odds.copy()
        for step in self._steps:
            forward[step] += _compute_message(forward[step - 1], transitions)
        for step in reversed(self._steps):
            backward[step - 1] += _compute_message(backward[step], transitions.T)

        prev_forward = forward[self._later - 1]
        next_backward = backward[self._later]
        states = np.arange(2.0)
        pair_scores = (
            states[:, None, None] * prev_forward
            + transitions[:, :, None]
            + states[None, :, None] * next_backward
        )
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=(0, 1)))
        log_scales = np.logaddexp(transitions[0, 0], prev_forward + transitions[1, 0])
        return Posterior(
            log_scales.sum() + np.logaddexp(0, forward[self._last]).sum(),
            0.5 + 0.5 * np.tanh((forward + backward - log_odds) / 2),
            (pair_scores / pair_scores.sum(axis=(0, 1))).sum(axis=2),
        )


def fit_chain_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    penalties: np.ndarray,
    transition_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and transitions that maximise the regularised likelihood of partially labelled chains.

    ``labels`` is 1 where the state is 1, -1 where it is 0, and 0 where it is unknown. Unknown states are
    marginalised out (Tsuboi et al., 2008). The L2 penalties apply to the mean log-likelihood per chain.
    """
    chains = ChainBatch(offsets)
    n_chains = max(len(offsets) - 1, 1)
    penalties = np.append(penalties, [transition_penalty] * 4)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ parameters[:-4]
        transitions = parameters[-4:].reshape(2, 2)
        free = chains.posterior(log_odds, transitions)
        clamped = chains.posterior(
            log_odds + _KNOWN_LABEL_LOG_ODDS * labels, transitions
        )
        loss = (
            free.log_partition
            - clamped.log_partition
            + _KNOWN_LABEL_LOG_ODDS * (labels > 0).sum()
        )
        gradient = np.append(
            (free.marginals - clamped.marginals) @ features,
            free.transition_counts - clamped.transition_counts,
        )
        return (
            loss / n_chains + penalties @ parameters**2 / 2,
            gradient / n_chains + penalties * parameters,
        )

    parameters = _minimize_lbfgs(objective, np.zeros(len(penalties)))
    return parameters[:-4], parameters[-4:].reshape(2, 2)


def _compute_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    (stay_0, to_1), (to_0, stay_1) = transitions
    return np.logaddexp(to_1, log_odds + stay_1) - np.logaddexp(stay_0, log_odds + to_0)


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` from ``x`` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(x)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient).max() < _GRADIENT_TOLERANCE:
            return x
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            step = step * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
        while (trial := objective(x + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        x, (loss, gradient) = x + step, trial
    raise ArithmeticError(
        f"The conditional random field did not converge in {_MAX_ITERATIONS} steps."
    )
