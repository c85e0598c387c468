"""Gap-filled daily time series, forecast features and baseline forecasts.

A series has one row per calendar day regardless of order volume, so per-series window partitions
stay small at any scale. Series use long format: key columns, ``target``, ``order_day``, ``actual``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    date_add,
    datediff,
    dayofmonth,
    explode,
    get,
    lead,
    lit,
    month,
    row_number,
    sequence,
    sort_array,
    stddev_samp,
    weekday,
    when,
)

from retailspark.functions.dates import (
    cyclical_encoding,
    to_calendar_date,
    weekend_flag,
)
from retailspark.functions.numeric import (
    ColumnOrName,
    as_column,
    as_double,
    as_money,
    floor_at_zero,
    zero_if_null,
)
from retailspark.operators.sales import deduplicate_dated_orders
from retailspark.session import materialize, repartition_for_compute

TARGETS = ("daily_revenue", "daily_orders")
TRAIN_PERCENT = 80
FORECAST_DAYS = 14
MOVING_AVERAGE_DAYS = 7

BASIC_LAGS = (1, 7, 14)
BASIC_WINDOWS = (7, 14)
BASIC_WARM_UP_DAYS = max(BASIC_LAGS + BASIC_WINDOWS)
CALENDAR_FEATURES = ("day_index", "day_of_week", "month", "is_weekend")
BASIC_FEATURES = (
    *CALENDAR_FEATURES,
    *[f"lag_{days}" for days in BASIC_LAGS],
    *[f"rolling_{days}" for days in BASIC_WINDOWS],
)

EXTENDED_LAGS = (1, 2, 3, 7, 14, 21, 28)
EXTENDED_WINDOWS = (7, 14, 28)
ROLLING_STATISTICS = ("mean", "std", "min", "max", "median")
EXTENDED_FEATURES = (
    "day_index",
    "day_of_week",
    "month",
    "day_of_month",
    "is_weekend",
    "day_of_week_sin",
    "day_of_week_cos",
    "month_sin",
    "month_cos",
    *[f"lag_{days}" for days in EXTENDED_LAGS],
    *[
        f"rolling_{statistic}_{days}"
        for days in EXTENDED_WINDOWS
        for statistic in ROLLING_STATISTICS
    ],
    "expanding_mean",
)

# Maps each baseline model to the extended feature used as its forecast, simplest model first.
BASELINES = {
    "naive": "lag_1",
    "seasonal_naive_7": "lag_7",
    "moving_average_7": "rolling_mean_7",
    "moving_average_14": "rolling_mean_14",
    "moving_average_28": "rolling_mean_28",
}


def aggregate_daily_totals(orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate booked revenue and order count by key and order day. Orders with a null key are dropped."""
    valid_orders = orders.dropna(subset=list(keys)) if keys else orders
    return (
        deduplicate_dated_orders(valid_orders, *keys, "order_total_clean")
        .groupBy(*keys, to_calendar_date("order_date").alias("order_day"))
        .agg(
            as_money(zero_if_null(F.sum("order_total_clean"))).alias("daily_revenue"),
            count("*").alias("daily_orders"),
        )
    )


def build_chain_daily_series(orders: DataFrame) -> DataFrame:
    """Return chain-wide revenue and order count for every day from the first to the last order."""
    totals = materialize(aggregate_daily_totals(orders))
    date_range = totals.agg(
        sequence(F.min("order_day"), F.max("order_day")).alias("days")
    )
    date_spine = date_range.select(explode("days").alias("order_day"))
    return date_spine.join(totals, "order_day", "left").withColumns(
        {name: zero_if_null(name) for name in TARGETS}
    )


def build_target_series(orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build a zero-filled daily series per key and target, from the key's first to its last order."""
    totals = aggregate_daily_totals(orders, keys).withColumns(
        {name: as_double(name) for name in TARGETS}
    )
    observed = totals.unpivot([*keys, "order_day"], list(TARGETS), "target", "actual")
    days_to_next = datediff(lead("order_day").over(series_window(keys)), "order_day")
    return (
        repartition_for_compute(observed, *keys, "target")
        .withColumn("_empty_days", zero_if_null(days_to_next - 1))
        .withColumn("_ahead", explode(sequence(lit(0), "_empty_days")))
        .select(
            *keys,
            "target",
            date_add("order_day", col("_ahead")).alias("order_day"),
            when(col("_ahead") == 0, col("actual")).otherwise(0.0).alias("actual"),
        )
    )


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and target, ordered by day."""
    return Window.partitionBy(*keys, "target").orderBy("order_day")


def with_basic_features(
    series: DataFrame, keys: Sequence[str] = (), keep_warm_up: bool = False
) -> DataFrame:
    """Add calendar, lag and rolling-mean features. Warm-up days with incomplete history are dropped by default."""
    window = series_window(keys)
    features = _calendar_features(window) | _lags(window, BASIC_LAGS)
    for window_size in BASIC_WINDOWS:
        features[f"rolling_{window_size}"] = avg("actual").over(
            window.rowsBetween(-window_size, -1)
        )
    features_df = series.withColumns(features).select(*series.columns, *BASIC_FEATURES)
    return (
        features_df
        if keep_warm_up
        else features_df.filter(col("day_index") >= BASIC_WARM_UP_DAYS)
    )


def with_extended_features(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add cyclical calendar features, plus seven lags, rolling statistics and an expanding mean of prior days only."""
    window = series_window(keys)
    features = _calendar_features(window) | _lags(window, EXTENDED_LAGS)
    features |= cyclical_encoding(
        "day_of_week", features["day_of_week"], 7
    ) | cyclical_encoding("month", features["month"], 12)
    features["day_of_month"] = dayofmonth("order_day")
    features["expanding_mean"] = avg("actual").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    order_statistics = {}
    for window_size in EXTENDED_WINDOWS:
        trailing_window = window.rowsBetween(-window_size, -1)
        features[f"rolling_mean_{window_size}"] = avg("actual").over(trailing_window)
        features[f"rolling_std_{window_size}"] = stddev_samp("actual").over(
            trailing_window
        )
        features[f"_sorted_{window_size}"] = sort_array(
            collect_list("actual").over(trailing_window)
        )
        sorted_values = col(f"_sorted_{window_size}")
        order_statistics[f"rolling_min_{window_size}"] = get(sorted_values, 0)
        order_statistics[f"rolling_max_{window_size}"] = get(
            sorted_values, window_size - 1
        )
        middle_sum = get(sorted_values, (window_size - 1) // 2) + get(
            sorted_values, window_size // 2
        )
        order_statistics[f"rolling_median_{window_size}"] = middle_sum / 2
    features_df = series.withColumns(features).filter(
        col("day_index") >= max(EXTENDED_LAGS + EXTENDED_WINDOWS)
    )
    return features_df.withColumns(order_statistics).select(
        *series.columns, *EXTENDED_FEATURES
    )


def with_time_split(features_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``is_test`` for a chronological split. The first 80% of each series, rounded down, is the training set."""
    n_days = count("*").over(Window.partitionBy(*keys, "target"))
    return features_df.withColumn(
        "is_test", row_number().over(series_window(keys)) * 100 > n_days * TRAIN_PERCENT
    )


def with_holdout_split(
    features_df: DataFrame, keys: Sequence[str], n_days: int
) -> DataFrame:
    """Add ``is_test``, true on the last ``n_days`` days of each series."""
    return features_df.withColumn(
        "is_test", lead("order_day", n_days).over(series_window(keys)).isNull()
    )


def with_future_days(series: DataFrame, keys: Sequence[str], n_days: int) -> DataFrame:
    """Extend each series by ``n_days`` days whose ``actual`` is null."""
    is_last = lead("order_day").over(series_window(keys)).isNull()
    return (
        series.withColumn("_extra_days", when(is_last, n_days).otherwise(0))
        .withColumn("_ahead", explode(sequence(lit(0), "_extra_days")))
        .withColumn("order_day", date_add("order_day", col("_ahead")))
        .withColumn("actual", when(col("_ahead") == 0, col("actual")))
        .drop("_extra_days", "_ahead")
    )


def compute_baseline_forecasts(
    split_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the test days with one forecast column per baseline, floored at 0. Requires the extended features."""
    forecasts = [
        floor_at_zero(feature).alias(name) for name, feature in BASELINES.items()
    ]
    return split_df.filter("is_test").select(
        *keys, "target", "order_day", "actual", *forecasts
    )


def last_week_daily_sums(amount: ColumnOrName, days_back: ColumnOrName) -> Column:
    """Aggregate ``amount`` into an array of the last seven daily sums, oldest first, ending at ``days_back`` 0."""
    amount, days_back = as_column(amount), as_column(days_back)
    sums = [
        F.sum(when(days_back == offset, amount))
        for offset in reversed(range(MOVING_AVERAGE_DAYS))
    ]
    return array(*[as_double(zero_if_null(total)) for total in sums])


def recursive_moving_average(
    last_week: ColumnOrName, n_days: int = FORECAST_DAYS
) -> Column:
    """Recursively forecast the next ``n_days`` days, each as the mean of the previous seven, floored at 0."""

    def append_forecast(history: Column, step: Column) -> Column:
        total = sum(
            get(history, step + offset) for offset in range(MOVING_AVERAGE_DAYS)
        )
        return concat(history, array(floor_at_zero(total / MOVING_AVERAGE_DAYS)))

    steps = sequence(lit(0), lit(n_days - 1))
    history = aggregate(
        steps, as_column(last_week).cast("array<double>"), append_forecast
    )
    return F.slice(history, MOVING_AVERAGE_DAYS + 1, n_days)


def _calendar_features(window: WindowSpec) -> dict[str, Column]:
    return {
        "day_index": row_number().over(window) - 1,
        "day_of_week": weekday("order_day"),
        "month": month("order_day"),
        "is_weekend": weekend_flag("order_day"),
    }


def _lags(window: WindowSpec, lags: Sequence[int]) -> dict[str, Column]:
    return {f"lag_{lag}": F.lag("actual", lag).over(window) for lag in lags}
