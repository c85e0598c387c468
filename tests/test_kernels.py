"""Tests for the in-task model kernels against exhaustive search and optimality conditions."""

import numpy as np
import pytest

from retailspark.models.kernels import linear
from retailspark.models.kernels.boosting import fit_boosted
from retailspark.models.kernels.forest import fit_forests
from retailspark.models.kernels.linear import fit_lasso, fit_ridge
from tests import brute_force

TREE_FIT_FUNCTIONS = {
    "forest": fit_forests,
    "extra_trees": lambda *args: fit_forests(*args, extra_random=True),
    "boosting": fit_boosted,
}
parametrize_ensembles = pytest.mark.parametrize(
    "fit", TREE_FIT_FUNCTIONS.values(), ids=TREE_FIT_FUNCTIONS
)


def sample(n_rows=300, seed=0):
    """Generate regression data with cardinality low enough for lossless binning; the last feature is constant."""
    rng = np.random.default_rng(seed)
    features = np.column_stack(
        [rng.integers(-8, 9, (n_rows, 4)), np.full(n_rows, 7)]
    ).astype(float)
    return features, 3 * features[:, 0] + 10 * (features[:, 1] > 2) + rng.normal(
        size=n_rows
    )


def predict_exhaustive_tree(features, target, depth, min_leaf):
    """Return the fitted values of a greedy least-squares tree that evaluates every split."""
    split_masks = [
        column <= value for column in features.T for value in np.unique(column)
    ]
    split_masks = [
        left for left in split_masks if min_leaf <= left.sum() <= len(target) - min_leaf
    ]
    fitted = np.full(len(target), target.mean())
    if depth and split_masks:
        left = min(
            split_masks,
            key=lambda left: sum(
                target[mask].var() * mask.sum() for mask in (left, ~left)
            ),
        )
        for mask in (left, ~left):
            fitted[mask] = predict_exhaustive_tree(
                features[mask], target[mask], depth - 1, min_leaf
            )
    return fitted


def leaf_sizes(model, features):
    """Return the row count of each leaf in a single tree."""
    return np.unique(
        model._replace(value=np.arange(len(model.value))).predict(features),
        return_counts=True,
    )[1]


def test_boosting_matches_exhaustive_search():
    features, target = sample()
    trials = [
        {"n_trees": 4, "max_depth": 3, "min_leaf": 5, "learning_rate": 0.5},
        {"n_trees": 2, "max_depth": 1, "min_leaf": 40, "learning_rate": 1.0},
    ]
    for trial, model in zip(trials, fit_boosted(features, target, trials)):
        fitted = np.full(len(target), target.mean())
        for _ in range(trial["n_trees"]):
            tree_predictions = predict_exhaustive_tree(
                features, target - fitted, trial["max_depth"], trial["min_leaf"]
            )
            fitted += trial["learning_rate"] * tree_predictions
        np.testing.assert_allclose(model.predict(features), fitted, atol=1e-9)


def test_boosted_trees_respect_max_leaves_and_min_leaf():
    features, target = sample(2000)
    (model,) = fit_boosted(
        features, target, [{"n_trees": 1, "max_leaves": 13, "min_leaf": 60}]
    )
    assert len(leaf_sizes(model, features)) == 13
    assert leaf_sizes(model, features).min() >= 60


def test_forest_trees_respect_max_depth_and_min_leaf():
    features, target = sample(2000)
    (model,) = fit_forests(
        features,
        target,
        [{"n_trees": 1, "max_depth": 4, "min_leaf": 50}],
        extra_random=True,
    )
    assert 4 < len(leaf_sizes(model, features)) <= 16
    assert leaf_sizes(model, features).min() >= 50


@pytest.mark.parametrize("fit", [fit_forests, fit_boosted])
def test_more_bins_allow_finer_splits(fit):
    features = np.arange(200.0).repeat(10)[:, None]
    target = 1.0 * (features[:, 0] > 102)
    stump_trials = [{"n_trees": 1, "max_depth": 1, "learning_rate": 1.0}]
    coarse, fine = (
        fit(features, target, stump_trials, n_bins=n_bins)[0].predict(features)
        for n_bins in (32, 256)
    )
    assert np.allclose(fine, target) and not np.allclose(coarse, target)


@parametrize_ensembles
def test_ensembles_generalize_and_rank_informative_features_highest(fit):
    (model,) = fit(*sample(1000), [{"n_trees": 100, "max_depth": 6, "subsample": 0.8}])
    features, target = sample(seed=1)
    assert brute_force.rmse(target, model.predict(features)) < 0.15 * target.std()
    assert list(model.importance.argsort()[::-1][:2]) == [0, 1]


@parametrize_ensembles
@pytest.mark.parametrize("n_rows", [1, 2, 50])
def test_ensembles_handle_constant_target(fit, n_rows):
    features, _ = sample(n_rows)
    (model,) = fit(features, np.full(n_rows, -4.25), [{"n_trees": 5, "subsample": 0.5}])
    np.testing.assert_allclose(model.predict(sample(9)[0]), -4.25)


def test_ridge_matches_normal_equations():
    (features, target), (test_features, _) = sample(), sample(20, seed=1)
    alphas = [0.0, 1.0, 300.0]
    for alpha, model in zip(
        alphas, fit_ridge(features, target, [{"alpha": alpha} for alpha in alphas])
    ):
        np.testing.assert_allclose(
            model.predict(test_features),
            brute_force.ridge(features, target, test_features, alpha),
        )


def test_least_squares_handles_duplicate_features():
    features, target = sample()
    (model,) = fit_ridge(np.hstack([features, features]), target, [{"alpha": 0.0}])
    expected = brute_force.ridge(features, target, features, 0.0)
    np.testing.assert_allclose(model.predict(np.hstack([features, features])), expected)


def test_lasso_matches_coordinate_descent_and_drops_noise_features():
    (features, target), (test_features, _) = sample(), sample(20, seed=1)
    low_alpha_model, high_alpha_model = fit_lasso(
        features, target, [{"alpha": 0.01}, {"alpha": 1.0}]
    )
    np.testing.assert_allclose(
        low_alpha_model.predict(test_features),
        brute_force.predict_lasso(features, target, test_features, 0.01),
        atol=1e-5,
    )
    assert list(np.flatnonzero(high_alpha_model.slopes)) == [0, 1]


@parametrize_ensembles
def test_predictions_are_stable_under_floating_point_noise(fit):
    rng = np.random.default_rng(0)
    (features, target), midpoint_features = sample(), sample(seed=1)[0] + 0.5

    def fit_and_predict():
        def add_noise(values):
            return values * (1 + 1e-15 * rng.normal(size=values.shape))

        return fit(add_noise(features), target, [{"n_trees": 10, "max_depth": 5}])[
            0
        ].predict(add_noise(midpoint_features))

    assert list(fit_and_predict()) == list(fit_and_predict())


def test_lasso_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(linear, "MAX_LASSO_STEPS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_lasso(*sample(), [{"alpha": 0.01}])
