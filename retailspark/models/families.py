"""Registry of classifier families, with hyperparameter search and decision threshold tuning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from retailspark.models import ensembles, margins
from retailspark.models.decision_tree import fit_decision_tree
from retailspark.models.naive_bayes import fit_naive_bayes
from retailspark.models.neighbours import NearestNeighbours
from retailspark.models.network import fit_network
from retailspark.models.training import (
    Learner,
    Hyperparameters,
    TrainingSet,
    sample_param_grid,
)
from retailspark.operators.classification_metrics import (
    DEFAULT_THRESHOLD_PCT,
    sweep_thresholds,
)
from retailspark.session import map_concurrently

TRIALS_PER_FAMILY = 8

CLASSIFIERS: dict[str, Learner] = {
    "logistic": margins.fit_logistic,
    "linear_svm": margins.fit_linear_svm,
    "decision_tree": fit_decision_tree,
    "random_forest": ensembles.fit_forest,
    "extra_trees": partial(ensembles.fit_forest, extra_random=True),
    "gradient_boosting": ensembles.fit_boosting,
    "hist_boosting": ensembles.fit_boosting,
    "naive_bayes": fit_naive_bayes,
    "nearest_neighbours": NearestNeighbours,
    "neural_net": fit_network,
}

# Hyperparameter grids that the search samples from. A depth of 30 represents a fully grown tree.
FOREST_GRID = {
    "n_trees": [200, 300, 500],
    "max_depth": [5, 8, 12, 30],
    "min_leaf": [3, 5, 10],
}
BOOSTING_GRID = {"n_trees": [100, 200, 300], "learning_rate": [0.03, 0.05, 0.1]}
SEARCH_GRIDS = {
    "logistic": {"c": [0.05, 0.1, 0.3, 1.0, 3.0, 10.0]},
    "linear_svm": {"c": [0.05, 0.1, 0.3, 1.0, 3.0]},
    "decision_tree": {
        "max_depth": [3, 5, 8, 12],
        "min_leaf": [5, 10, 20],
        "min_split": [10, 20, 40],
    },
    "random_forest": {**FOREST_GRID, "max_features": ["sqrt", "log2", 1.0]},
    # Without random split thresholds, extra trees that consider every feature would all be identical.
    "extra_trees": {**FOREST_GRID, "max_features": ["sqrt", "log2"]},
    "gradient_boosting": {
        **BOOSTING_GRID,
        "max_depth": [2, 3, 4],
        "subsample": [0.8, 1.0],
    },
    # Spark ML limits depth, not leaf count: these depths accommodate 15, 31 and 63 leaves.
    "hist_boosting": {
        **BOOSTING_GRID,
        "max_depth": [4, 5, 6],
        "min_leaf": [20],
        "n_bins": [64],
    },
    "naive_bayes": {"smoothing": [1e-9, 1e-8, 1e-7, 1e-6]},
    "nearest_neighbours": {"k": [5, 9, 15, 21], "weighted": [False, True], "p": [1, 2]},
    "neural_net": {
        "hidden_layers": [(64,), (128,), (64, 32)],
        "l2": [0.0001, 0.001, 0.01],
        "learning_rate": [0.001, 0.0003],
    },
}


class ValidationSplit(NamedTuple):
    """A training set and a chronologically later holdout set with the row key, ``actual`` and ``features``."""

    train: TrainingSet
    held_out: DataFrame


class ModelSelection(NamedTuple):
    """The hyperparameters and decision threshold selected for a family, with their validation metrics."""

    settings: Hyperparameters
    threshold: float = DEFAULT_THRESHOLD_PCT / 100
    cv_f1: float | None = None
    validation_f1: float | None = None
    validation_precision: float | None = None
    validation_recall: float | None = None


class TrialResult(NamedTuple):
    """Results for one hyperparameter combination.

    Holds the training statistics and default-threshold F1 for each split, and the best threshold on the last split.
    """

    settings: Hyperparameters
    facts_by_split: list[Mapping[str, int]]
    f1_by_split: list[float]
    best_cut: Row

    @property
    def mean_f1(self) -> float:
        """The mean F1 across splits, used to rank trials."""
        return fmean(self.f1_by_split)


def get_candidate_params(family: str) -> list[Hyperparameters]:
    """Return the hyperparameter combinations to try for a family."""
    return sample_param_grid(SEARCH_GRIDS[family], TRIALS_PER_FAMILY)


def search_hyperparameters(
    family: str,
    splits: Sequence[ValidationSplit],
    candidates: Sequence[Hyperparameters] | None = None,
) -> list[TrialResult]:
    """Fit and evaluate a family's candidates on every split. Return an empty list if there are no splits."""
    if not splits:
        return []
    candidates = candidates or get_candidate_params(family)

    def evaluate_split(
        split: ValidationSplit,
    ) -> tuple[list[Mapping[str, int]], list[Row]]:
        models = CLASSIFIERS[family](split.train, candidates)
        sweep = sweep_thresholds(
            models.score(split.held_out).withColumnRenamed("score", "probability"),
            ["trial"],
        )
        sweep = sweep.withColumn(
            "is_default", col("threshold_pct") == DEFAULT_THRESHOLD_PCT
        )
        return (
            list(map(models.training_facts, range(len(candidates)))),
            sweep.filter("is_default OR is_best").collect(),
        )

    stats_by_split, sweeps = zip(
        *map_concurrently(splits[0].held_out.sparkSession, evaluate_split, splits)
    )
    f1_by_split = [
        {row.trial: row.f1 for row in sweep if row.is_default} for sweep in sweeps
    ]
    best_thresholds = {row.trial: row for row in sweeps[-1] if row.is_best}
    return [
        TrialResult(
            params,
            [stats[trial_id] for stats in stats_by_split],
            [scores[trial_id] for scores in f1_by_split],
            best_thresholds[trial_id],
        )
        for trial_id, params in enumerate(candidates)
    ]


def select_best_trial(trials: Sequence[TrialResult]) -> TrialResult | None:
    """Return the trial with the highest mean F1; ties go to the earliest."""
    return max(trials, key=lambda trial: trial.mean_f1, default=None)


def select_model(family: str, trials: Sequence[TrialResult]) -> ModelSelection:
    """Select the best trial's hyperparameters and threshold.

    Falls back to the first candidate if there were too few folds to validate.
    """
    best_trial = select_best_trial(trials)
    if best_trial is None:
        return ModelSelection(get_candidate_params(family)[0])
    metrics = best_trial.best_cut
    return ModelSelection(
        best_trial.settings,
        metrics.threshold_pct / 100,
        best_trial.mean_f1,
        metrics.f1,
        metrics.precision,
        metrics.recall,
    )
