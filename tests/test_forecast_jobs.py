"""End-to-end tests for the chain-wide forecast jobs."""

from datetime import timedelta

import numpy as np
import pytest

from retailspark.jobs import forecasts
from retailspark.operators.series import BASELINES, BASIC_FEATURES, TARGETS
from retailspark.plans.daily_sql import STORE_LAG_FEATURES, STORE_ROLLING_FEATURES
from tests import brute_force
from tests.support import spark_to_pandas, read_report, list_reports, sql_to_pandas

BASIC_FEATURE_NAMES = list(BASIC_FEATURES)


def load_chain_features(store_query, input_dir):
    """Return chain-wide features keyed by target, treating all stores as a single store."""
    query = f"""
        WITH merged AS (SELECT * REPLACE (0 AS store_id) FROM shop_orders)
        SELECT * FROM (WITH shop_orders AS (SELECT * FROM merged) {store_query}) ORDER BY order_day
    """
    return dict(list(sql_to_pandas(query, input_dir).groupby("target")))


def pivot_by_model(predictions, target):
    return predictions[predictions.target == target].pivot(
        index="order_day", columns="model", values="predicted"
    )


def assert_reports_agree(predictions, output_dir):
    mae = (
        predictions.error.abs().groupby([predictions.target, predictions.model]).mean()
    )
    results = (
        read_report(output_dir, "model_results")
        .set_index(["target", "model"])
        .sort_index()
    )
    np.testing.assert_allclose(
        predictions.error, predictions.actual - predictions.predicted
    )
    np.testing.assert_allclose(results.mae, mae)
    assert len(read_report(output_dir, "predictions")) == len(predictions)
    for target, top_errors in read_report(output_dir, "top_error_days").groupby(
        "target"
    ):
        best_predictions = predictions[
            predictions.is_best & (predictions.target == target)
        ]
        assert set(best_predictions.model) == {mae[target].idxmin()}
        np.testing.assert_allclose(
            top_errors.absolute_error, best_predictions.error.abs().nlargest(10)
        )


def test_fixed_models(spark, medium, tmp_path):
    predictions = spark_to_pandas(
        forecasts.daily_forecast_job(spark, medium, str(tmp_path))
    )
    assert_reports_agree(predictions, tmp_path)
    for target, series in load_chain_features(STORE_LAG_FEATURES, medium).items():
        (train, test), result = brute_force.time_split(series), pivot_by_model(
            predictions, target
        )
        assert set(result) == set(forecasts.FIXED_MODELS)
        np.testing.assert_allclose(result.moving_average_7, test.rolling_7)
        np.testing.assert_allclose(
            result.linear,
            brute_force.ridge(
                train[BASIC_FEATURE_NAMES], train.actual, test[BASIC_FEATURE_NAMES], 0
            ),
        )
        np.testing.assert_allclose(
            result.ridge,
            brute_force.ridge(
                train[BASIC_FEATURE_NAMES], train.actual, test[BASIC_FEATURE_NAMES], 1
            ),
        )
        for model in result:
            assert brute_force.rmse(test.actual, result[model]) < brute_force.rmse(
                test.actual, test.lag_1
            )


def test_tuned_models(spark, medium, tmp_path):
    assert [len(family.trials) for family in forecasts.TUNED_FAMILIES.values()] == [
        20,
        20,
        25,
        25,
        25,
        25,
    ]
    reduced_search_space = {
        name: family._replace(trials=family.trials[::13])
        for name, family in forecasts.TUNED_FAMILIES.items()
    }
    predictions = spark_to_pandas(
        forecasts.tuned_forecast_job(spark, medium, str(tmp_path), reduced_search_space)
    )
    assert_reports_agree(predictions, tmp_path)
    assert predictions.groupby("target").model.nunique().to_dict() == {
        "daily_orders": 11,
        "daily_revenue": 17,
    }
    for target, series in load_chain_features(STORE_ROLLING_FEATURES, medium).items():
        (_, test), result = brute_force.time_split(series), pivot_by_model(
            predictions, target
        )
        for model, feature in BASELINES.items():
            np.testing.assert_allclose(result[model], test[feature])
        for model in reduced_search_space:
            assert brute_force.rmse(test.actual, result[model]) < brute_force.rmse(
                test.actual, result.naive
            )
    report = read_report(tmp_path, "model_results")
    assert (
        list(report.settings.isna())
        == list(report.cv_mae.isna())
        == list(report.model.isin(BASELINES))
    )
    assert len(read_report(tmp_path, "best_models")) == 2
    assert (
        read_report(tmp_path, "model_details").detail.str.contains("test MAE=").sum()
        == 28
    )


def test_next_14_days_forecast_is_recursive(spark, medium, tmp_path):
    forecast = spark_to_pandas(
        forecasts.next_14_days_forecast_job(spark, medium, str(tmp_path)), "step"
    )
    assert list_reports(tmp_path) == {
        "model_results",
        "forecast",
        *[f"{name}_predictions" for name in TARGETS],
    }
    assert list(forecast.step) == list(range(1, 15))
    best_models = (
        read_report(tmp_path, "model_results")
        .query("is_best")
        .set_index("target")
        .model
    )
    assert "linear" in set(best_models)
    for target, series in load_chain_features(STORE_LAG_FEATURES, medium).items():
        predicted, (model,) = forecast[f"forecast_{target}"], set(
            forecast[f"{target.removeprefix('daily_')}_model"]
        )
        assert model == (
            "linear" if best_models[target] == "linear" else "random_forest"
        )
        if model == "random_forest":
            assert predicted.between(
                max(series.actual.min(), 0), series.actual.max()
            ).all()
            continue
        values = list(series.actual)
        last_row = series.iloc[-1]
        for step in forecast.step:
            day = last_row.order_day + timedelta(step)
            features = [
                last_row.day_index + step,
                day.weekday(),
                day.month,
                day.weekday() > 4,
                *np.take(values, [-1, -7, -14]),
            ]
            features += [np.mean(values[-7:]), np.mean(values[-14:])]
            values.append(
                max(
                    brute_force.ridge(
                        series[BASIC_FEATURE_NAMES], series.actual, [features], 0
                    )[0],
                    0,
                )
            )
        np.testing.assert_allclose(
            predicted,
            values[-14:] if target == "daily_revenue" else np.rint(values[-14:]),
        )


@pytest.mark.parametrize(
    "job",
    [
        forecasts.daily_forecast_job,
        forecasts.tuned_forecast_job,
        forecasts.next_14_days_forecast_job,
    ],
)
def test_empty_input_returns_empty_forecast(spark, empty, job):
    assert job(spark, empty).collect() == []
