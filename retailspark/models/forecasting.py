"""Per-series forecasting. Each daily series has at most one row per day, so it is fitted in a single Spark task.

The functions take daily feature rows with an ``is_test`` flag and a ``model`` column that names the
forecaster to use. ``series_keys`` lists the columns that identify a series.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    row_number,
    sequence,
    try_divide,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retailspark.models.kernels.linear import LinearFit
from retailspark.models.training import Hyperparameters
from retailspark.operators.series import (
    BASIC_FEATURES,
    BASIC_LAGS,
    BASIC_WARM_UP_DAYS,
    BASIC_WINDOWS,
    CALENDAR_FEATURES,
)

VALIDATION_SPLITS = 5
# Cap log-scale predictions so that the inverse-transformed value and its square stay finite.
MAX_LOG_VALUE = 300.0


class Forecaster(NamedTuple):
    """A ``fit`` function from ``kernels`` and its candidate hyperparameters.

    With ``log_scale``, the model is trained on ln(1 + value) and its predictions are inverse-transformed.
    """

    fit: Callable[[np.ndarray, np.ndarray, Sequence[Hyperparameters]], Sequence]
    trials: Sequence[Hyperparameters] = ({},)
    log_scale: bool = False

    def learned(self, table: pa.Table) -> np.ndarray:
        """Return the target values, log-transformed if ``log_scale`` is set."""
        values = table["actual"].to_numpy()
        return np.log1p(values.clip(min=0)) if self.log_scale else values

    def amounts(self, output: np.ndarray) -> np.ndarray:
        """Convert model output back to the original scale of the series."""
        return np.expm1(output.clip(max=MAX_LOG_VALUE)) if self.log_scale else output


def naive_forecaster(feature: str, features: Sequence[str]) -> Forecaster:
    """Return a baseline forecaster that predicts the value of ``feature``."""
    slopes = np.array([name == feature for name in features], dtype=float)
    return Forecaster(
        lambda x, y, trials: [LinearFit(np.zeros_like(slopes), slopes, 0.0)]
    )


def expand_by_model(df: DataFrame, model_names: Iterable[str]) -> DataFrame:
    """Replicate each row once per model name, adding a ``model`` column."""
    return df.withColumn("model", explode(lit(list(model_names))))


def validation_splits(df: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Build expanding-window splits from the training rows; ``is_test`` marks each ``split``'s validation rows.

    Each of the last five sixths of a series is a validation fold, with all earlier days used for training.
    """
    window = Window.partitionBy(*series_keys)
    remaining_days = count("*").over(window) - row_number().over(
        window.orderBy("order_day")
    )
    fold_size = floor(count("*").over(window) / (VALIDATION_SPLITS + 1))
    return (
        df.where(~col("is_test"))
        .withColumn(
            "_validates",
            VALIDATION_SPLITS
            - floor(try_divide(remaining_days, fold_size)).cast("int"),
        )
        .where(col("_validates").isNotNull())
        .withColumn(
            "split",
            explode(sequence(greatest("_validates", lit(1)), lit(VALIDATION_SPLITS))),
        )
        .withColumn("is_test", col("split") == col("_validates"))
        .drop("_validates")
    )


def validation_errors(
    splits_df: DataFrame,
    series_keys: Sequence[str],
    features: Sequence[str],
    forecasters: Mapping[str, Forecaster],
) -> DataFrame:
    """Compute ``cv_mae`` across splits for each series, model and ``trial``, on the model's training scale."""

    def validate(forecaster: Forecaster, train: pa.Table, test: pa.Table) -> dict:
        start_time = time.perf_counter()
        models = forecaster.fit(
            _to_feature_matrix(train, features),
            forecaster.learned(train),
            forecaster.trials,
        )
        x_test = _to_feature_matrix(test, features)
        y_test = forecaster.learned(test)
        return {
            "trial": np.arange(len(models), dtype=np.int32),
            "mae": [np.abs(y_test - model.predict(x_test)).mean() for model in models],
            "seconds": np.full(
                len(models), (time.perf_counter() - start_time) / len(models)
            ),
        }

    errors_df = _apply_per_series(
        splits_df,
        [*series_keys, "split"],
        forecasters,
        validate,
        "trial int, mae double, seconds double",
    )
    return errors_df.groupBy(*series_keys, "model", "trial").agg(
        avg("mae").alias("cv_mae"), F.sum("seconds").alias("search_seconds")
    )


def backtest(
    df: DataFrame,
    series_keys: Sequence[str],
    features: Sequence[str],
    forecasters: Mapping[str, Forecaster],
) -> DataFrame:
    """Fit on the training days and make a one-step-ahead prediction for each test day.

    An optional ``trial`` column selects the hyperparameters; the default is the first trial.
    """

    def predict(forecaster: Forecaster, train: pa.Table, test: pa.Table) -> dict:
        params = forecaster.trials[
            train["trial"][0].as_py() if "trial" in train.column_names else 0
        ]
        fit_start = time.perf_counter()
        (model,) = forecaster.fit(
            _to_feature_matrix(train, features), forecaster.learned(train), [params]
        )
        fit_end = time.perf_counter()
        output = model.predict(_to_feature_matrix(test, features))
        return {
            "order_day": test["order_day"],
            "actual": test["actual"],
            "model_output": output,
            "predicted": forecaster.amounts(output),
            "train_seconds": np.full(len(output), fit_end - fit_start),
            "predict_seconds": np.full(len(output), time.perf_counter() - fit_end),
        }

    result_schema = """
        order_day date, actual double, model_output double, predicted double,
        train_seconds double, predict_seconds double
    """
    return _apply_per_series(df, series_keys, forecasters, predict, result_schema)


def recursive_forecast(
    df: DataFrame, series_keys: Sequence[str], forecasters: Mapping[str, Forecaster]
) -> DataFrame:
    """Forecast the test days recursively, feeding each prediction, floored at 0, into later days' features.

    ``df`` must have the basic features and include the warm-up days. Test actuals never leak into a forecast.
    """

    def forecast(forecaster: Forecaster, history: pa.Table, future: pa.Table) -> dict:
        train = history.slice(BASIC_WARM_UP_DAYS)
        values = history["actual"].to_pylist()
        if not train.num_rows:
            return {}
        (model,) = forecaster.fit(
            _to_feature_matrix(train, BASIC_FEATURES),
            forecaster.learned(train),
            forecaster.trials[:1],
        )
        for calendar in _to_feature_matrix(future, CALENDAR_FEATURES):
            lags = [values[-lag] for lag in BASIC_LAGS]
            means = [np.mean(values[-window:]) for window in BASIC_WINDOWS]
            (prediction,) = forecaster.amounts(
                model.predict(np.array([[*calendar, *lags, *means]]))
            )
            values.append(max(prediction, 0.0))
        return {
            "order_day": future["order_day"],
            "actual": future["actual"],
            "step": np.arange(1, future.num_rows + 1, dtype=np.int32),
            "predicted": values[history.num_rows :],
        }

    return _apply_per_series(
        df,
        series_keys,
        forecasters,
        forecast,
        "order_day date, actual double, step int, predicted double",
    )


def _apply_per_series(
    df: DataFrame,
    series_keys: Sequence[str],
    forecasters: Mapping[str, Forecaster],
    func: Callable[[Forecaster, pa.Table, pa.Table], dict],
    result_schema: str,
) -> DataFrame:
    """Apply ``func`` to the train and test rows of each series and model, skipping groups with no training rows."""
    group_cols = [*series_keys, "model"]
    dtypes = dict(df.dtypes)
    schema = StructType.fromDDL(
        ", ".join([*[f"{name} {dtypes[name]}" for name in group_cols], result_schema])
    )
    empty_table = to_arrow_schema(schema).empty_table()

    def process_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by("order_day")
        is_test = sorted_table["is_test"].to_numpy()
        train = sorted_table.filter(~is_test)
        test = sorted_table.filter(is_test)
        result = (
            func(forecasters[key[-1].as_py()], train, test) if train.num_rows else {}
        )
        if not result:
            return empty_table
        n_rows = len(next(iter(result.values())))
        return pa.table(
            {
                **{
                    name: pa.repeat(value, n_rows)
                    for name, value in zip(group_cols, key)
                },
                **result,
            }
        )

    return df.groupBy(*group_cols).applyInArrow(process_group, schema)


def _to_feature_matrix(table: pa.Table, features: Sequence[str]) -> np.ndarray:
    return np.array([table[name].to_numpy() for name in features], dtype=float).T
