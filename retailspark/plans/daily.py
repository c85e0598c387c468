"""Daily revenue and order count series, forecast features and per-store baseline forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, date_add, datediff, posexplode, rint

from retailspark.operators import series
from retailspark.operators.frames import zero_out_rounding_noise
from retailspark.operators.regression_metrics import (
    error_metrics,
    with_best_model_flag,
    with_lowest_mae_flag,
    worst_days,
)
from retailspark.sources.catalog import Catalog, InputDirs

STORE_KEYS = ("store_id",)
STORE_SERIES_KEYS = ("store_id", "target")


def read_store_series(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Return each store's daily revenue and order count, from its first to its last order."""
    return series.build_target_series(Catalog(spark, inputs)["shop_orders"], STORE_KEYS)


def daily_series(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Return chain-wide booked revenue and order count per calendar day, filling days without orders with 0."""
    return series.build_chain_daily_series(Catalog(spark, inputs)["shop_orders"])


def store_lag_features(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Compute nine calendar, lag and rolling-mean features for each store's daily revenue and order count."""
    return series.with_basic_features(read_store_series(spark, inputs), STORE_KEYS)


def store_rolling_features(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Compute 32 calendar, lag, rolling and expanding features for each store's daily revenue and order count."""
    return zero_out_rounding_noise(
        series.with_extended_features(read_store_series(spark, inputs), STORE_KEYS)
    )


def store_baseline_forecasts(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Return five one-day-ahead baseline forecasts in wide format for the last 20% of each store's days."""
    return series.compute_baseline_forecasts(
        series.with_time_split(store_rolling_features(spark, inputs), STORE_KEYS),
        STORE_KEYS,
    )


def store_forecast_metrics(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Compute error metrics for the five baselines per store and target, and flag the one with the lowest MAE."""
    metrics = error_metrics(
        _baseline_predictions(spark, inputs), [*STORE_SERIES_KEYS, "model"]
    )
    return with_lowest_mae_flag(
        zero_out_rounding_noise(metrics), STORE_SERIES_KEYS, list(series.BASELINES)
    )


def store_top_error_days(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Return the ten days with the largest absolute error for the best baseline of each store and target."""
    predictions = with_best_model_flag(
        _baseline_predictions(spark, inputs), STORE_SERIES_KEYS, list(series.BASELINES)
    )
    return zero_out_rounding_noise(worst_days(predictions, STORE_SERIES_KEYS))


def store_recursive_average(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Forecast each store's next 14 days with a recursive 7-day moving average."""
    totals = series.aggregate_daily_totals(
        Catalog(spark, inputs)["shop_orders"], STORE_KEYS
    )
    last_day = F.max("order_day").over(Window.partitionBy(*STORE_KEYS))
    last_week_totals = (
        totals.withColumn("days_back", datediff(last_day, "order_day"))
        .groupBy(*STORE_KEYS)
        .agg(
            F.max("order_day").alias("last_day"),
            (F.max("days_back") + 1).alias("n_days"),
            *[
                series.last_week_daily_sums(target, "days_back").alias(target)
                for target in series.TARGETS
            ],
        )
        .filter(col("n_days") >= series.MOVING_AVERAGE_DAYS)
    )
    forecasts = arrays_zip(
        *[
            series.recursive_moving_average(target).alias(target)
            for target in series.TARGETS
        ]
    )
    step = col("pos") + 1
    return last_week_totals.select(
        *STORE_KEYS, "last_day", posexplode(forecasts)
    ).select(
        *STORE_KEYS,
        date_add("last_day", step).alias("forecast_date"),
        step.alias("step"),
        col("col.daily_revenue").alias("forecast_daily_revenue"),
        rint("col.daily_orders").cast("bigint").alias("forecast_daily_orders"),
    )


def _baseline_predictions(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    forecasts = store_baseline_forecasts(spark, inputs)
    return forecasts.unpivot(
        [*STORE_SERIES_KEYS, "order_day", "actual"],
        list(series.BASELINES),
        "model",
        "predicted",
    )
