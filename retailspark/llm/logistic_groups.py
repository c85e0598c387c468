"""Fit many small logistic regressions at once, using Newton's method on statistics aggregated over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retailspark.llm.batches import BUFFER_ROWS, coalesce_batches

# Group id, feature matrix of shape (examples, features), fixed log-odds offsets, and the count of each example.
ExampleGroup = tuple[int, np.ndarray, np.ndarray | float, np.ndarray]

# L2 regularisation towards the initial weights. Keeps the weights finite for groups with few or no examples.
_PENALTY = 1.0
# Convergence threshold on the predicted loss decrease of the next step, in nats per example.
_TOLERANCE = 1e-5
_MAX_ITERATIONS = 100


def fit_grouped_logistic(
    df: DataFrame,
    extract_examples: Callable[[pa.RecordBatch], Iterable[ExampleGroup]],
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Return the (groups, features) weights minimising regularised log loss. Log odds refer to the observed outcome."""
    weights = initial_weights.astype(float)
    steps = np.zeros(initial_weights.shape)
    best_losses = np.full(len(initial_weights), np.inf)
    predicted_decrease = np.zeros(len(initial_weights))
    for _ in range(_MAX_ITERATIONS):
        trial_weights = weights + steps
        n_examples, losses, neg_gradients, hessians = _aggregate_loss_stats(
            df, extract_examples, trial_weights
        )
        losses = losses.ravel() + _PENALTY / 2 * (
            (trial_weights - initial_weights) ** 2
        ).sum(axis=1)
        neg_gradients = neg_gradients - _PENALTY * (trial_weights - initial_weights)
        hessians = hessians.reshape(*initial_weights.shape, -1) + _PENALTY * np.eye(
            initial_weights.shape[1]
        )
        newton_steps = np.linalg.solve(hessians, neg_gradients[..., None])[..., 0]
        # Backtracking: a group whose loss increased retries a smaller step from its last accepted weights.
        accepted = losses <= best_losses
        weights[accepted], best_losses[accepted] = (
            trial_weights[accepted],
            losses[accepted],
        )
        steps = np.where(accepted[:, None], newton_steps, steps / 4)
        predicted_decrease = np.where(
            accepted, (newton_steps * neg_gradients).sum(axis=1), predicted_decrease / 4
        )
        if predicted_decrease.sum() <= _TOLERANCE * n_examples.sum():
            return weights.astype(np.float32)
    raise ArithmeticError(f"The weights did not converge in {_MAX_ITERATIONS} passes.")


def _aggregate_loss_stats(
    df: DataFrame,
    extract_examples: Callable[[pa.RecordBatch], Iterable[ExampleGroup]],
    weights: np.ndarray,
) -> list[np.ndarray]:
    """Return the example count, loss, negative gradient and flattened Hessian of each group."""
    n_groups, n_features = weights.shape
    shape = (n_groups, 2 + n_features + n_features**2)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in coalesce_batches(batches, BUFFER_ROWS):
            for group_id, features, offsets, counts in extract_examples(batch):
                features = features.astype(float)
                log_odds = features @ weights[group_id] + offsets
                losses = np.log1p(np.exp(-np.abs(log_odds))) - log_odds.clip(max=0)
                likelihoods = np.exp(-losses)
                residuals = counts * (1 - likelihoods)
                hessian = (features.T * (residuals * likelihoods)) @ features
                sums[group_id] += [
                    counts.sum(),
                    counts @ losses,
                    *residuals @ features,
                    *hessian.ravel(),
                ]
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    aggregated = (
        df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    totals = np.zeros(shape)
    totals.put(aggregated[0].to_numpy(), aggregated[1].to_numpy())
    return np.split(totals, [1, 2, 2 + n_features], axis=1)
