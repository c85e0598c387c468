"""End-to-end tests for the classifier jobs."""

from dataclasses import replace

import numpy as np
import pytest
from retailspark.models import families
from retailspark.operators.classification_metrics import CASE_TABLES
from retailspark.operators.folds import HISTORY_FEATURES, LABEL, MOMENTUM_FEATURES
from retailspark.plans.folds_sql import (
    PRODUCT_TRAINING_MATRIX,
    QUARTILE_LABELS,
    RECENT_MOMENTUM_FEATURES,
)
from retailspark.plans.product_models import read_folds
from tests import brute_force
from tests.support import f1_score, roc_auc, sql_to_pandas

KEY = ["product_id", "fold_id"]
ENSEMBLES = ["random_forest", "extra_trees", "gradient_boosting", "hist_boosting"]


def failing_learner(train, trials):
    raise ArithmeticError("made to fail")


def compute_baseline_auc(data_dir):
    test_df = sql_to_pandas(PRODUCT_TRAINING_MATRIX, data_dir).query("split == 'test'")
    return roc_auc(test_df[LABEL], test_df.z_hist_mean_monthly_revenue)


def test_each_family_has_at_most_eight_hyperparameter_candidates():
    assert [
        len(families.get_candidate_params(name)) for name in families.CLASSIFIERS
    ] == [6, 5, 8, 8, 8, 8, 8, 4, 8, 8]


@pytest.mark.parametrize("family", ENSEMBLES)
def test_ensemble_candidates_span_grid_with_full_tree_counts(family):
    candidates = families.get_candidate_params(family)
    assert len({tuple(params.items()) for params in candidates}) == 8
    assert (
        len({tuple((params | {"n_trees": None}).items()) for params in candidates}) > 2
    )
    assert min(params["n_trees"] for params in candidates) >= (
        100 if "boosting" in family else 200
    )
    assert len({params["max_depth"] for params in candidates}) >= 3


def test_threshold_maximizes_f1_on_last_training_fold(spark, small):
    splits = read_folds(spark, small).validation_splits()
    selection = families.select_model(
        "logistic", families.search_hyperparameters("logistic", list(splits.values()))
    )
    train_df = sql_to_pandas(PRODUCT_TRAINING_MATRIX, small).query("split == 'train'")
    is_last_fold = train_df.fold_id == train_df.fold_id.max()
    numeric_features, indicators = np.split(
        brute_force.build_product_features(train_df), [len(HISTORY_FEATURES)], axis=1
    )
    features = np.hstack(
        [
            brute_force.standardize(numeric_features[~is_last_fold], numeric_features)[
                1
            ],
            indicators,
        ]
    )
    probabilities = brute_force.predict_balanced_logistic(
        features[~is_last_fold],
        train_df[LABEL][~is_last_fold],
        features[is_last_fold],
        selection.settings["c"],
    )
    f1_by_threshold = {
        percent
        / 100: f1_score(train_df[LABEL][is_last_fold], probabilities >= percent / 100)
        for percent in range(10, 91)
    }
    assert (selection.threshold, selection.validation_f1) == pytest.approx(
        (max(f1_by_threshold, key=f1_by_threshold.get), max(f1_by_threshold.values()))
    )
