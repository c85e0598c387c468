"""Per-store forecasting models, each trained independently of the other stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from retailspark.functions.numeric import double_array, floor_at_zero
from retailspark.models import forecasting
from retailspark.models.forecasting import Forecaster, expand_by_model
from retailspark.models.kernels.boosting import fit_boosted
from retailspark.models.kernels.forest import fit_forests
from retailspark.models.kernels.linear import fit_lasso, fit_ridge
from retailspark.operators import series
from retailspark.operators.frames import zero_out_rounding_noise
from retailspark.operators.ranking import with_best_flag
from retailspark.operators.series import BASIC_FEATURES, EXTENDED_FEATURES
from retailspark.plans.daily import (
    STORE_KEYS,
    STORE_SERIES_KEYS,
    read_store_series,
    store_lag_features,
    store_rolling_features,
)
from retailspark.sources.catalog import InputDirs

# 30 log-spaced regularization strengths from 0.001 to 1000.
RIDGE_ALPHAS = [10 ** (-3 + 6 * index / 29) for index in range(30)]

FORECASTERS = {
    "ridge": Forecaster(fit_ridge, [{"alpha": 1.0}]),
    "ridge_search": Forecaster(fit_ridge, [{"alpha": alpha} for alpha in RIDGE_ALPHAS]),
    "lasso_log": Forecaster(fit_lasso, [{"alpha": 0.01}], log_scale=True),
    "boosting": Forecaster(
        fit_boosted, [{"n_trees": 200, "max_depth": 3, "learning_rate": 0.05}]
    ),
    "forest": Forecaster(fit_forests, [{"n_trees": 200, "max_depth": 8}]),
}


def store_ridge_forecast(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Forecast one day ahead over each store's test period using ridge regression on the nine basic features."""
    predictions = _backtest(store_lag_features(spark, inputs), BASIC_FEATURES, "ridge")
    return zero_out_rounding_noise(
        predictions.select(*STORE_SERIES_KEYS, "order_day", "actual", "predicted")
    )


def store_ridge_tuning(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Cross-validate 30 ridge alphas per series on five expanding-window splits of the training period."""
    daily_features = series.with_time_split(
        store_rolling_features(spark, inputs), STORE_KEYS
    )
    splits = expand_by_model(
        forecasting.validation_splits(daily_features, STORE_SERIES_KEYS),
        ["ridge_search"],
    )
    errors = forecasting.validation_errors(
        splits, STORE_SERIES_KEYS, EXTENDED_FEATURES, FORECASTERS
    )
    alpha = double_array(RIDGE_ALPHAS)[col("trial")]
    cv_results = errors.select(
        *STORE_SERIES_KEYS,
        col("trial").alias("alpha_index"),
        alpha.alias("alpha"),
        "cv_mae",
    )
    return with_best_flag(cv_results, ["cv_mae", "alpha_index"], STORE_SERIES_KEYS)


def store_lasso_log_forecast(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Forecast each store's test-period revenue using lasso regression on log revenue with 32 features."""
    revenue = store_rolling_features(spark, inputs).filter(
        col("target") == "daily_revenue"
    )
    return _backtest(revenue, EXTENDED_FEATURES, "lasso_log").select(
        *STORE_KEYS,
        "order_day",
        "actual",
        col("model_output").alias("predicted_log"),
        floor_at_zero("predicted").alias("predicted"),
    )


def store_boosted_forecast(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Forecast one day ahead over each store's test period using gradient-boosted trees."""
    predictions = _backtest(
        store_lag_features(spark, inputs), BASIC_FEATURES, "boosting"
    )
    return predictions.select(
        *STORE_SERIES_KEYS,
        "order_day",
        "actual",
        floor_at_zero("predicted").alias("predicted"),
    )


def store_recursive_forest(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Backtest a 14-day recursive random forest forecast on each store's last two weeks."""
    daily_features = series.with_basic_features(
        read_store_series(spark, inputs), STORE_KEYS, keep_warm_up=True
    )
    split_df = series.with_holdout_split(
        daily_features, STORE_KEYS, series.FORECAST_DAYS
    )
    forecasts = forecasting.recursive_forecast(
        expand_by_model(split_df, ["forest"]), STORE_SERIES_KEYS, FORECASTERS
    )
    return forecasts.select(
        *STORE_SERIES_KEYS, "order_day", "step", "actual", "predicted"
    )


def _backtest(
    daily_features: DataFrame, feature_columns: Sequence[str], model_name: str
) -> DataFrame:
    split_df = expand_by_model(
        series.with_time_split(daily_features, STORE_KEYS), [model_name]
    )
    return forecasting.backtest(
        split_df, STORE_SERIES_KEYS, feature_columns, FORECASTERS
    )
