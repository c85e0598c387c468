"""Tests for the per-store models against reference fits on the same features."""

from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from retailspark.operators.series import BASIC_FEATURES, EXTENDED_FEATURES
from retailspark.plans import store_models
from retailspark.plans.daily_sql import STORE_LAG_FEATURES, STORE_ROLLING_FEATURES
from tests import brute_force, datasets
from tests.support import spark_to_pandas, sql_to_pandas

SERIES_KEY = ["store_id", "target"]
BASIC = list(BASIC_FEATURES)
EXTENDED = list(EXTENDED_FEATURES)


@pytest.fixture(params=["awkward", "small"])
def inputs(request):
    return request.getfixturevalue(request.param)


def load_trainable_series(query, input_dir):
    """Return the (train, test) split of each series that has rows in both, ordered by series key."""
    splits = [
        brute_force.time_split(series)
        for _, series in sql_to_pandas(query, input_dir).groupby(SERIES_KEY)
    ]
    return [(train, test) for train, test in splits if len(train)]


def test_ridge_forecast(spark, inputs):
    result = spark_to_pandas(
        store_models.store_ridge_forecast(spark, inputs), *SERIES_KEY, "order_day"
    )
    splits = load_trainable_series(STORE_LAG_FEATURES, inputs)
    expected = [
        brute_force.ridge(train[BASIC], train.actual, test[BASIC], 1.0)
        for train, test in splits
    ]
    assert list(result.order_day) == [
        day for _, test in splits for day in test.order_day
    ]
    np.testing.assert_allclose(
        result.predicted, np.concatenate(expected), rtol=1e-7, atol=1e-7
    )


def test_ridge_tuning(spark, inputs):
    result = spark_to_pandas(
        store_models.store_ridge_tuning(spark, inputs), *SERIES_KEY, "alpha_index"
    )
    tunable_series = [
        train
        for train, _ in load_trainable_series(STORE_ROLLING_FEATURES, inputs)
        if len(train) >= 6
    ]
    assert len(result) == 30 * len(tunable_series)
    for train, (_, trials) in zip(tunable_series, result.groupby(SERIES_KEY)):
        fold_size, features, target = (
            len(train) // 6,
            train[EXTENDED].to_numpy(float),
            train.actual.to_numpy(),
        )
        for trial in trials.iloc[[0, 17, 29]].itertuples():
            fold_starts = range(len(train) - 5 * fold_size, len(train), fold_size)
            predictions = [
                brute_force.ridge(
                    features[:start],
                    target[:start],
                    features[start:][:fold_size],
                    trial.alpha,
                )
                for start in fold_starts
            ]
            errors = target[fold_starts[0] :] - np.concatenate(predictions)
            assert trial.cv_mae == pytest.approx(
                np.abs(errors).mean(), rel=1e-6, abs=1e-9
            )
        assert list(trials.index[trials.is_best]) == [trials.cv_mae.idxmin()]
    assert (result.alpha.min(), result.alpha.max()) == pytest.approx((0.001, 1000))


def test_lasso_on_log_revenue(spark, inputs):
    result = spark_to_pandas(
        store_models.store_lasso_log_forecast(spark, inputs), "store_id", "order_day"
    )
    expected = [
        brute_force.predict_lasso(
            train[EXTENDED], np.log1p(train.actual.clip(lower=0)), test[EXTENDED], 0.01
        )
        for train, test in load_trainable_series(STORE_ROLLING_FEATURES, inputs)
        if train.target.iloc[0] == "daily_revenue"
    ]
    np.testing.assert_allclose(
        result.predicted_log, np.concatenate(expected), atol=1e-3
    )
    np.testing.assert_allclose(
        result.predicted, np.expm1(result.predicted_log).clip(lower=0)
    )


@pytest.mark.parametrize(
    ("tables", "share"),
    [("small", 0.5), ("medium", 0.9)],
    ids=["quiet stores", "busy stores"],
)
def test_boosted_forecast_outperforms_naive_baseline(spark, request, tables, share):
    inputs = request.getfixturevalue(tables)
    result = spark_to_pandas(
        store_models.store_boosted_forecast(spark, inputs), *SERIES_KEY, "order_day"
    )
    splits = load_trainable_series(STORE_LAG_FEATURES, inputs)
    assert list(result.actual) == [value for _, test in splits for value in test.actual]
    assert np.isfinite(result.predicted).all() and (result.predicted >= 0).all()
    beats_baseline = [
        brute_force.rmse(test.actual, forecast.predicted)
        < brute_force.rmse(test.actual, test.lag_1)
        for (train, test), (_, forecast) in zip(splits, result.groupby(SERIES_KEY))
        if len(train) >= 100
    ]
    assert np.mean(beats_baseline) > share


def test_recursive_forest_learns_weekly_seasonality_without_holdout_leakage(
    spark, tmp_path
):
    def make_orders(store_id, n_days, daily_total_fn):
        start = datetime(2024, 1, 1, 12)
        return [
            {
                "order_id": 1000 * store_id + day,
                "store_id": store_id,
                "order_date": start + timedelta(day),
                "order_total_clean": Decimal(daily_total_fn(day)),
            }
            for day in range(n_days)
        ]

    weekly = make_orders(1, 140, lambda day: 100 * (day % 7))
    holdout_spike = make_orders(
        2, 140, lambda day: 100 * (day % 7) if day < 126 else 9999
    )
    min_history = make_orders(3, 29, lambda day: -5)
    insufficient_history = make_orders(4, 28, lambda day: 5)
    inputs = datasets.write_tables(
        tmp_path,
        shop_orders=weekly + holdout_spike + min_history + insufficient_history,
    )
    result = spark_to_pandas(
        store_models.store_recursive_forest(spark, inputs), *SERIES_KEY, "step"
    )
    revenue_by_store = dict(
        list(result[result.target == "daily_revenue"].groupby("store_id"))
    )
    assert (
        list(revenue_by_store) == [1, 2, 3]
        and list(result.step) == list(range(1, 15)) * 6
    )
    np.testing.assert_allclose(
        revenue_by_store[1].predicted, revenue_by_store[1].actual, atol=1
    )
    assert list(revenue_by_store[2].predicted) == list(revenue_by_store[1].predicted)
    assert (revenue_by_store[3].predicted == 0).all()


def test_recursive_forest_outperforms_naive_baseline_for_most_high_volume_series(
    spark, medium
):
    forecasts = (
        spark_to_pandas(
            store_models.store_recursive_forest(spark, medium), *SERIES_KEY, "step"
        )
        .groupby(SERIES_KEY)
        .predicted
    )
    daily_features = sql_to_pandas(STORE_LAG_FEATURES, medium).sort_values("order_day")
    mean_daily_orders = (
        daily_features[daily_features.target == "daily_orders"]
        .groupby("store_id")
        .actual.mean()
    )
    beats_baseline = [
        brute_force.rmse(actual[-14:], forecasts.get_group(key))
        < brute_force.rmse(actual[-14:], actual.iloc[-15])
        for key, actual in daily_features.groupby(SERIES_KEY).actual
        if len(actual) >= 114 and mean_daily_orders[key[0]] >= 2
    ]
    assert len(beats_baseline) > 10 and np.mean(beats_baseline) > 0.5
