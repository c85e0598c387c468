"""Chain-wide forecasts of daily revenue and order count.

Spark aggregates orders to one row per day and builds the features. Models are then fitted in
parallel tasks, with one fit per target, model and validation split.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    format_string,
    rint,
    struct,
    when,
)

from retailspark.functions.numeric import floor_at_zero
from retailspark.functions.rules import case_when
from retailspark.models import forecasting
from retailspark.models.forecasting import (
    VALIDATION_SPLITS,
    Forecaster,
    expand_by_model,
    naive_forecaster,
)
from retailspark.models.kernels.boosting import fit_boosted
from retailspark.models.kernels.forest import fit_forests
from retailspark.models.kernels.linear import fit_lasso, fit_ridge
from retailspark.models.kernels.trees import UNLIMITED_DEPTH
from retailspark.models.training import sample_param_grid
from retailspark.operators import series
from retailspark.operators.frames import create_metadata_table
from retailspark.operators.regression_metrics import (
    error_metrics,
    with_best_model_flag,
    worst_days,
)
from retailspark.operators.series import (
    BASELINES,
    BASIC_FEATURES,
    EXTENDED_FEATURES,
    TARGETS,
)
from retailspark.plans.store_models import RIDGE_ALPHAS
from retailspark.session import materialize, repartition_for_compute
from retailspark.sources.catalog import Catalog, InputDirs
from retailspark.sources.reports import ReportWriter

SERIES_KEYS = ("target",)
PREDICTION_COLUMNS = (
    "target",
    "model",
    "order_day",
    "actual",
    "predicted",
    "error",
    "is_best",
)
LOG_SUFFIX = "_log"

fit_extra_trees = partial(fit_forests, extra_random=True)

# Models compared with fixed hyperparameters, listed in tie-break order.
FIXED_FOREST = {"n_trees": 300, "max_depth": 8, "min_leaf": 3}
FIXED_BOOSTING = {"n_trees": 200, "learning_rate": 0.05}
FIXED_MODELS = {
    "moving_average_7": naive_forecaster("rolling_7", BASIC_FEATURES),
    "linear": Forecaster(fit_ridge, [{"alpha": 0.0}]),
    "ridge": Forecaster(fit_ridge, [{"alpha": 1.0}]),
    "lasso": Forecaster(fit_lasso, [{"alpha": 0.01}]),
    "random_forest": Forecaster(fit_forests, [FIXED_FOREST]),
    "extra_trees": Forecaster(fit_extra_trees, [FIXED_FOREST]),
    "gradient_boosting": Forecaster(fit_boosted, [{**FIXED_BOOSTING, "max_depth": 3}]),
    "hist_boosting": Forecaster(
        fit_boosted, [{**FIXED_BOOSTING, "max_leaves": 31, "min_leaf": 20}]
    ),
}

# Candidate models for the 14-day forecast.
HORIZON_MODELS = {
    "moving_average_7": FIXED_MODELS["moving_average_7"],
    "linear": FIXED_MODELS["linear"],
    "random_forest": Forecaster(fit_forests, [{"n_trees": 200, "max_depth": 8}]),
}

# Random search: trial counts per model family and the hyperparameter grids to sample from.
LINEAR_TRIALS = 20
TREE_TRIALS = 25
LASSO_ALPHAS = [10 ** (-4 + 5 * index / 29) for index in range(30)]
FOREST_GRID = {
    "n_trees": [200, 300, 500],
    "max_depth": [3, 5, 8, 12, UNLIMITED_DEPTH],
    "min_leaf": [1, 2, 3, 5, 8],
    "min_split": [2, 5, 10],
    "max_features": ["sqrt", 0.5, 0.8, 1.0],
}
BOOSTING_GRID = {"n_trees": [100, 200, 300], "learning_rate": [0.01, 0.03, 0.05, 0.1]}
DEPTH_GRID = {
    **BOOSTING_GRID,
    "max_depth": [2, 3, 4],
    "min_leaf": [1, 3, 5, 8],
    "subsample": [0.7, 0.85, 1.0],
}
LEAF_GRID = {
    **BOOSTING_GRID,
    "max_leaves": [15, 31, 63],
    "l2": [0.0, 0.01, 0.1, 1.0],
    "min_leaf": [10, 20, 30],
}
TUNED_FAMILIES = {
    "ridge": Forecaster(
        fit_ridge, sample_param_grid({"alpha": RIDGE_ALPHAS}, LINEAR_TRIALS)
    ),
    "lasso": Forecaster(
        fit_lasso, sample_param_grid({"alpha": LASSO_ALPHAS}, LINEAR_TRIALS)
    ),
    "random_forest": Forecaster(
        fit_forests, sample_param_grid(FOREST_GRID, TREE_TRIALS)
    ),
    "extra_trees": Forecaster(
        fit_extra_trees, sample_param_grid(FOREST_GRID, TREE_TRIALS)
    ),
    "gradient_boosting": Forecaster(
        fit_boosted, sample_param_grid(DEPTH_GRID, TREE_TRIALS)
    ),
    "hist_boosting": Forecaster(fit_boosted, sample_param_grid(LEAF_GRID, TREE_TRIALS)),
}


def daily_forecast_job(
    spark: SparkSession, inputs: InputDirs, output: str | None = None
) -> DataFrame:
    """Backtest eight one-day-ahead models of daily revenue and order count, and flag the best per target."""
    daily_features = series.with_time_split(
        series.with_basic_features(_read_series(spark, inputs))
    )
    predictions = _backtest(
        expand_by_model(daily_features, FIXED_MODELS), BASIC_FEATURES, FIXED_MODELS
    )
    ReportWriter(spark, output, "daily_forecast").write_csv(
        _build_comparison_tables(predictions, _summarize_predictions(predictions))
    )
    return predictions.select(*PREDICTION_COLUMNS)


def tuned_forecast_job(
    spark: SparkSession,
    inputs: InputDirs,
    output: str | None = None,
    families: Mapping[str, Forecaster] = TUNED_FAMILIES,
) -> DataFrame:
    """Compare five baselines with six tuned model families; revenue is also modeled on a log scale."""
    tuned_models = {
        **families,
        **{
            name + LOG_SUFFIX: family._replace(log_scale=True)
            for name, family in families.items()
        },
    }
    models = {
        name: naive_forecaster(feature, EXTENDED_FEATURES)
        for name, feature in BASELINES.items()
    } | tuned_models
    daily_features = materialize(
        series.with_time_split(
            series.with_extended_features(_read_series(spark, inputs))
        )
    )
    # Small enough to broadcast: one row per target and model.
    best_trials = broadcast(_select_best_trials(daily_features, tuned_models))
    model_inputs = (
        _expand_applicable_models(daily_features, models)
        .join(best_trials, [*SERIES_KEYS, "model"], "left")
        .fillna({"trial": 0})
    )
    predictions = _backtest(model_inputs, EXTENDED_FEATURES, models, floored=True)

    trial_params = [
        (name, index, json.dumps(params))
        for name in tuned_models
        for index, params in enumerate(tuned_models[name].trials)
    ]
    results = materialize(
        _summarize_predictions(predictions)
        .join(best_trials, [*SERIES_KEYS, "model"], "left")
        .join(
            create_metadata_table(
                spark, trial_params, "model string, trial int, settings string"
            ),
            ["model", "trial"],
            "left",
        )
        .drop("trial")
    )
    ReportWriter(spark, output, "tuned_forecast").write_csv(
        {
            **_build_comparison_tables(predictions, results),
            "best_models": results.filter("is_best").orderBy("target"),
            "model_details": _format_result_details(results),
        }
    )
    return predictions.select(*PREDICTION_COLUMNS)


def next_14_days_forecast_job(
    spark: SparkSession, inputs: InputDirs, output: str | None = None
) -> DataFrame:
    """Select a model per target by backtesting, refit it on the full history and forecast the next 14 days.

    If the moving average scores best, the random forest is used instead to avoid a nearly flat forecast.
    """
    history = materialize(_read_series(spark, inputs))
    daily_features = series.with_time_split(series.with_basic_features(history))
    predictions = _backtest(
        expand_by_model(daily_features, HORIZON_MODELS), BASIC_FEATURES, HORIZON_MODELS
    )
    linear_targets = (
        predictions.filter("is_best AND model = 'linear'")
        .select("target")
        .distinct()
        .collect()
    )
    model = when(
        col("target").isin([row.target for row in linear_targets]), "linear"
    ).otherwise("random_forest")

    extended_series = series.with_basic_features(
        series.with_future_days(history, (), series.FORECAST_DAYS), keep_warm_up=True
    )
    forecast_inputs = extended_series.withColumns(
        {"is_test": col("actual").isNull(), "model": model}
    )
    revenue, orders = (
        F.max(when(col("target") == name, struct("predicted", "model")))
        for name in TARGETS
    )
    forecast = materialize(
        forecasting.recursive_forecast(forecast_inputs, SERIES_KEYS, HORIZON_MODELS)
        .groupBy(col("order_day").alias("forecast_date"), "step")
        .agg(
            revenue.predicted.alias("forecast_daily_revenue"),
            rint(orders.predicted).cast("bigint").alias("forecast_daily_orders"),
            revenue.model.alias("revenue_model"),
            orders.model.alias("orders_model"),
        )
    )
    pivoted = (
        predictions.groupBy("target", "order_day", "actual")
        .pivot("model", list(HORIZON_MODELS))
        .max("predicted")
    )
    ReportWriter(spark, output, "next_14_days").write_csv(
        {
            "model_results": _summarize_predictions(predictions).orderBy(
                "target", "mae"
            ),
            **{
                f"{name}_predictions": pivoted.filter(col("target") == name).orderBy(
                    "order_day"
                )
                for name in TARGETS
            },
            "forecast": forecast.orderBy("forecast_date"),
        }
    )
    return forecast


def _read_series(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    return series.build_target_series(Catalog(spark, inputs)["shop_orders"])


def _expand_applicable_models(
    daily_features: DataFrame, models: Mapping[str, Forecaster]
) -> DataFrame:
    """Replicate the daily rows for each model, restricting log-scale models to the revenue target."""
    return expand_by_model(daily_features, models).filter(
        (col("target") == "daily_revenue") | ~col("model").endswith(LOG_SUFFIX)
    )


def _select_best_trials(
    daily_features: DataFrame, tuned_models: Mapping[str, Forecaster]
) -> DataFrame:
    splits = _expand_applicable_models(
        forecasting.validation_splits(daily_features, SERIES_KEYS), tuned_models
    )
    splits = repartition_for_compute(
        splits,
        *SERIES_KEYS,
        "model",
        "split",
        n_groups=len(TARGETS) * len(tuned_models) * VALIDATION_SPLITS,
    )
    return materialize(
        forecasting.validation_errors(
            splits, SERIES_KEYS, EXTENDED_FEATURES, tuned_models
        )
        .groupBy(*SERIES_KEYS, "model")
        .agg(
            F.min(struct("cv_mae", "trial")).alias("best"),
            F.sum("search_seconds").alias("search_seconds"),
        )
        .select(*SERIES_KEYS, "model", "best.*", "search_seconds")
    )


def _backtest(
    model_inputs: DataFrame,
    feature_cols: Sequence[str],
    models: Mapping[str, Forecaster],
    floored: bool = False,
) -> DataFrame:
    model_inputs = repartition_for_compute(
        model_inputs, *SERIES_KEYS, "model", n_groups=len(TARGETS) * len(models)
    )
    predictions = forecasting.backtest(model_inputs, SERIES_KEYS, feature_cols, models)
    if floored:
        predictions = predictions.withColumn("predicted", floor_at_zero("predicted"))
    return materialize(with_best_model_flag(predictions, SERIES_KEYS, list(models)))


def _summarize_predictions(predictions: DataFrame) -> DataFrame:
    metadata_cols = ("is_best", "train_seconds", "predict_seconds")
    results = error_metrics(predictions, [*SERIES_KEYS, "model", *metadata_cols])
    return results.select(
        *[name for name in results.columns if name not in metadata_cols], *metadata_cols
    )


def _build_comparison_tables(
    predictions: DataFrame, results: DataFrame
) -> dict[str, DataFrame]:
    return {
        "model_results": results.orderBy("target", "mae"),
        "predictions": predictions.select(
            *PREDICTION_COLUMNS, "absolute_error"
        ).orderBy(*SERIES_KEYS, "model", "order_day"),
        "top_error_days": worst_days(predictions, SERIES_KEYS).orderBy(
            "target", "error_rank"
        ),
    }


def _format_result_details(results: DataFrame) -> DataFrame:
    model = col("model")
    method = case_when(
        (model.isin(*BASELINES), "baseline without training"),
        (model.contains("boosting"), "trees that each correct the ones before"),
        (
            model.contains("forest") | model.contains("trees"),
            "mean of independent trees",
        ),
        otherwise="penalized linear model",
    )
    detail = concat_ws(
        "; ",
        method,
        when(model.endswith(LOG_SUFFIX), "learned on a log scale"),
        when(
            col("cv_mae").isNotNull(),
            format_string("%s chosen by validation MAE=%.4f", "settings", "cv_mae"),
        ),
        format_string(
            "test MAE=%.4f, RMSE=%.4f, WAPE=%.4f, R2=%.4f", "mae", "rmse", "wape", "r2"
        ),
    )
    return results.orderBy("target", "mae").select(
        "target", "model", detail.alias("detail")
    )
