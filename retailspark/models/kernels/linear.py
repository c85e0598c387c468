"""Least squares, ridge and lasso on standardized features, with an unpenalized intercept."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

# Relative differences below this in a feature, singular value or gradient are treated as rounding error.
NOISE_TOLERANCE = 1e-10
MAX_LASSO_STEPS = 100_000
# The lasso stops once its gradient, relative to the initial one, falls to LASSO_AIM. Collinear features can
# converge much more slowly, so LASSO_TOLERANCE is accepted at the iteration limit; anything larger is an error.
LASSO_AIM, LASSO_TOLERANCE = 1e-9, 1e-6


class LinearFit(NamedTuple):
    """A fitted linear model centered on the training means."""

    centre: np.ndarray
    slopes: np.ndarray
    level: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the prediction for each row."""
        return self.level + (features - self.centre) @ self.slopes


def fit_ridge(
    features: np.ndarray, target: np.ndarray, trials: Sequence[Mapping]
) -> list[LinearFit]:
    """Minimize the sum of squared errors plus ``alpha`` times the squared L2 norm; ``alpha=0`` is least squares."""
    means, inv_std = _compute_scaling_params(features)
    u, s, vt = np.linalg.svd((features - means) * inv_std, full_matrices=False)
    rank = np.count_nonzero(s > NOISE_TOLERANCE * s[0])
    s, projected_target = s[:rank], (target - target.mean()) @ u[:, :rank]
    weights = [
        (projected_target * s / (s**2 + trial["alpha"])) @ vt[:rank] for trial in trials
    ]
    return [LinearFit(means, weight * inv_std, target.mean()) for weight in weights]


def fit_lasso(
    features: np.ndarray, target: np.ndarray, trials: Sequence[Mapping]
) -> list[LinearFit]:
    """Minimize half the mean squared error plus ``alpha`` times the L1 norm of the weights.

    Uses accelerated proximal gradient descent with restarts (O'Donoghue and Candes, 2015), which handles
    the nearly collinear rolling features and updates all trials with one matrix product.
    Features that are identical in the training data get equal weights.
    """
    means, inv_std = _compute_scaling_params(features)
    scaled = (features - means) * inv_std
    gram = scaled.T @ scaled / len(target)
    target_cov = (target - target.mean()) @ scaled / len(target)
    step_size = 1 / max(np.linalg.eigvalsh(gram)[-1], 1.0)
    shrinkage = step_size * np.array([[trial["alpha"]] for trial in trials])
    initial_step_norm = step_size * np.abs(target_cov).max()
    weights = lookahead = np.zeros((len(trials), len(means)))
    steps_since_restart = np.zeros((len(trials), 1))
    for _ in range(MAX_LASSO_STEPS):
        new_weights = lookahead + step_size * (target_cov - lookahead @ gram)
        new_weights -= new_weights.clip(-shrinkage, shrinkage)
        prox_step, delta, weights = (
            new_weights - lookahead,
            new_weights - weights,
            new_weights,
        )
        if np.abs(prox_step).max() <= LASSO_AIM * initial_step_norm:
            break
        steps_since_restart = (steps_since_restart + 1) * (
            (prox_step * delta).sum(axis=1, keepdims=True) >= 0
        )
        lookahead = weights + steps_since_restart / (steps_since_restart + 3) * delta
    if np.abs(prox_step).max() > LASSO_TOLERANCE * initial_step_norm:
        raise ArithmeticError(f"The lasso did not converge in {MAX_LASSO_STEPS} steps.")
    return [LinearFit(means, weight * inv_std, target.mean()) for weight in weights]


def _compute_scaling_params(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's mean and inverse population standard deviation (0 for a constant feature)."""
    std = features.std(axis=0)
    has_variance = std > NOISE_TOLERANCE * np.maximum(np.abs(features).max(axis=0), 1.0)
    return features.mean(axis=0), np.divide(
        1.0, std, out=np.zeros_like(std), where=has_variance
    )
