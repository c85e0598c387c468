"""Tests for the product models against reference fits on the training matrix and the historical baseline."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from retailspark.operators.folds import HISTORY_FEATURES, LABEL, FoldSchedule
from retailspark.plans import product_models
from retailspark.plans.folds_sql import (
    FUTURE_PERFORMANCE_LABELS,
    PRODUCT_TRAINING_MATRIX,
    ROLLING_CUTOFF_FEATURES,
)
from retailspark.plans.sales import SALES_TABLES
from retailspark.plans.sales_sql import MONTHLY_SALES_PANEL
from tests import brute_force, datasets
from tests.brute_force import build_product_features
from tests.support import spark_to_pandas, read_report, roc_auc, sql_to_pandas

KEY = ["product_id", "fold_id"]


@pytest.fixture(scope="module")
def many_categories(small, tmp_path_factory):
    """Write a copy of the sample tables with products assigned round-robin to 320 categories."""
    data_dir = tmp_path_factory.mktemp("many_categories")
    tables = {
        name: pq.read_table(f"{small}/{name}.parquet").to_pylist()
        for name in SALES_TABLES
    }
    products = [
        product | {"category": f"aisle {i % 320}"}
        for i, product in enumerate(tables["products"])
    ]
    return datasets.write_tables(data_dir, **tables | {"products": products})


@pytest.fixture(params=["awkward", "small", "many_categories"])
def inputs(request):
    return request.getfixturevalue(request.param)


def load_train_test_split(input_dir):
    matrix = sql_to_pandas(PRODUCT_TRAINING_MATRIX, input_dir).sort_values(KEY)
    return matrix[matrix.split == "train"], matrix[matrix.split == "test"]


def test_fold_schedule():
    assert (FoldSchedule(19).train, FoldSchedule(19).validation) == (
        range(6, 14),
        [11, 12, 13],
    )
    assert FoldSchedule(19).test == range(14, 17)
    assert (
        FoldSchedule(19, embargo=2).train,
        FoldSchedule(19, embargo=2).before(11),
    ) == (range(6, 12), range(6, 9))
    assert (FoldSchedule(13).train, FoldSchedule(13).validation) == (range(6, 8), [7])
    assert not FoldSchedule(11).train and not FoldSchedule(8).folds


def test_logistic_scores(spark, inputs, tmp_path):
    result = spark_to_pandas(
        product_models.product_logistic_scores(spark, inputs, str(tmp_path)), *KEY
    )
    train, test = load_train_test_split(inputs)
    expected = brute_force.predict_balanced_logistic(
        build_product_features(train), train[LABEL], build_product_features(test), c=0.3
    )
    np.testing.assert_allclose(result.probability, expected, atol=1e-5)
    assert list(result[LABEL]) == list(test[LABEL])
    assert list(result.predicted) == list(result.probability >= 0.5)
    weights = read_report(tmp_path, "feature_weights")
    assert (
        weights.importance.is_monotonic_decreasing
        and len(weights) == build_product_features(train).shape[1]
    )


def test_naive_bayes_scores(spark, inputs):
    result = spark_to_pandas(
        product_models.product_naive_bayes_scores(spark, inputs), *KEY
    )
    train, test = load_train_test_split(inputs)

    def joint_log_likelihood(label):
        class_features = build_product_features(train)[train[LABEL] == label]
        variance = (
            class_features.var(axis=0)
            + 1e-9 * build_product_features(train).var(axis=0).max()
        )
        neg2_log_likelihood = (
            np.log(2 * np.pi * variance)
            + (build_product_features(test) - class_features.mean(axis=0)) ** 2
            / variance
        )
        return (
            np.log(len(class_features) / len(train))
            - neg2_log_likelihood.sum(axis=1) / 2
        )

    np.testing.assert_allclose(
        result.log_odds,
        joint_log_likelihood(1) - joint_log_likelihood(0),
        rtol=1e-7,
        atol=1e-7,
    )
    assert list(result.predicted) == list(result.log_odds > 0)


def test_knn_scores(spark, inputs):
    result = spark_to_pandas(product_models.product_knn_scores(spark, inputs), *KEY)
    train, test = load_train_test_split(inputs)
    train_features = build_product_features(train)
    distances = np.array(
        [
            np.abs(train_features - row).sum(axis=1)
            for row in build_product_features(test)
        ]
    )
    neighbour_indices = distances.argsort(axis=1)[:, :6]
    distances = np.take_along_axis(distances, neighbour_indices, axis=1)
    assert (result.neighbour_distance >= distances[:, 4] - 1e-9).all()
    assert (result.neighbour_distance <= 1.25 * distances[:, 4] + 1e-9).mean() >= 0.97

    is_exact = np.isclose(result.neighbour_distance, distances[:, 4], rtol=1e-9)
    is_unambiguous = (
        is_exact & (distances[:, 0] > 0) & (distances[:, 5] > distances[:, 4] + 1e-9)
    )
    expected = np.average(
        train[LABEL].to_numpy()[neighbour_indices[is_unambiguous, :5]],
        1,
        1 / distances[is_unambiguous, :5],
    )
    assert is_unambiguous.mean() > 0.5
    np.testing.assert_allclose(result.probability[is_unambiguous], expected, atol=1e-9)


def test_knn_distances_stay_within_tolerance_on_larger_dataset(spark, medium):
    result = spark_to_pandas(product_models.product_knn_scores(spark, medium), *KEY)[
        ::30
    ]
    train, test = load_train_test_split(medium)
    train_features = build_product_features(train)
    kth_distances = np.array(
        [
            np.partition(np.abs(train_features - row).sum(axis=1), 4)[4]
            for row in build_product_features(test)[::30]
        ]
    )
    assert (result.neighbour_distance >= kth_distances - 1e-9).all()
    assert (result.neighbour_distance <= 1.25 * kth_distances + 1e-9).mean() >= 0.97


def test_forest_auc_is_comparable_to_historical_baseline(spark, small):
    result = spark_to_pandas(product_models.product_forest_scores(spark, small), *KEY)
    _, test = load_train_test_split(small)
    assert (
        roc_auc(result[LABEL], result.probability)
        >= roc_auc(test[LABEL], test.z_hist_mean_monthly_revenue) - 0.02
    )
    assert result.probability.between(0, 1).all() and list(result.predicted) == list(
        result.probability >= 0.54
    )
    assert list(result.probability_rank) == list(
        result.groupby("fold_id").probability.rank("first", ascending=False)
    )


def test_forest_importance_ranks_revenue_feature_first(spark, small):
    result = spark_to_pandas(
        product_models.forest_feature_importance(spark, small), "importance_rank"
    )
    assert (
        result.importance.sum() == pytest.approx(1)
        and result.importance.is_monotonic_decreasing
    )
    assert "revenue" in result.feature[0] and set(HISTORY_FEATURES) < set(
        result.feature
    )


def split_gains(values, labels, weights, min_leaf):
    """Return the weighted Gini impurity decrease for each valid split of a feature, keyed by left child size."""
    order = values.argsort()
    cum_weight = weights[order].cumsum()
    cum_positive = (weights * labels)[order].cumsum()
    left_sizes = (
        np.flatnonzero(np.diff(values[order]) > 1e-9 * np.abs(values[order][1:])) + 1
    )
    left_sizes = left_sizes[
        (left_sizes >= min_leaf) & (left_sizes <= len(values) - min_leaf)
    ]
    left = (cum_positive[left_sizes - 1], cum_weight[left_sizes - 1])
    parent = (cum_positive[-1], cum_weight[-1])
    nodes = (parent, left, (parent[0] - left[0], parent[1] - left[1]))
    parent_impurity, *child_impurities = (
        2 * positive * (total - positive) / total for positive, total in nodes
    )
    return dict(zip(left_sizes, parent_impurity - sum(child_impurities)))


def test_next_quarter_is_scored_from_all_complete_months(spark, small, tmp_path):
    result = spark_to_pandas(
        product_models.next_quarter_recommendations(spark, small, str(tmp_path)),
        "product_id",
    )
    panel = sql_to_pandas(MONTHLY_SALES_PANEL, small)
    cutoff = np.datetime64(panel.order_month.max())
    months = result[
        ["cutoff_month", "target_start_month", "target_end_month"]
    ].drop_duplicates()
    assert months.to_numpy().tolist() == [
        [str(cutoff + offset) for offset in (0, 1, 3)]
    ]
    np.testing.assert_allclose(
        result.hist_total_revenue, panel.groupby("product_id").monthly_revenue.sum()
    )
    assert result.probability.rank().corr(result.hist_total_revenue.rank()) >= 0.6
    assert read_report(tmp_path, "recommendations").probability.is_monotonic_decreasing


def test_revenue_models_outperform_training_mean_baseline(spark, small, tmp_path):
    result = spark_to_pandas(
        product_models.future_revenue_regression(spark, small, str(tmp_path)),
        "model",
        *KEY,
    )
    outcomes = sql_to_pandas(FUTURE_PERFORMANCE_LABELS, small)[
        [*KEY, "future_3m_revenue"]
    ]
    train, test = (split.merge(outcomes) for split in load_train_test_split(small))
    mae = result.error.abs().groupby(result.model).mean()
    assert (
        len(mae) == 5
        and mae.max()
        <= 0.85 * (test.future_3m_revenue - train.future_3m_revenue.mean()).abs().mean()
    )
    np.testing.assert_allclose(
        read_report(tmp_path, "model_results").mae, mae.sort_values()
    )

    train_features = build_product_features(train)
    target = train.future_3m_revenue.to_numpy()
    centred = train_features - train_features.mean(axis=0)
    weights = np.linalg.solve(
        centred.T @ centred + np.eye(train_features.shape[1]), centred.T @ target
    )
    expected = (
        target.mean()
        + (build_product_features(test) - train_features.mean(axis=0)) @ weights
    )
    np.testing.assert_allclose(
        result.predicted[result.model == "ridge"], expected, rtol=1e-5, atol=1e-2
    )
