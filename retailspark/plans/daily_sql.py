"""DuckDB reference SQL for the queries in :mod:`retailspark.plans.daily`."""

_ORDERS = "SELECT DISTINCT *, order_date::DATE AS order_day FROM shop_orders WHERE order_date IS NOT NULL"
_DATE_SPINE = "unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day"
_BASELINES = [
    "naive",
    "seasonal_naive_7",
    "moving_average_7",
    "moving_average_14",
    "moving_average_28",
]

DAILY_SERIES = f"""
    SELECT order_day, coalesce(sum(order_total_clean), 0)::DECIMAL(18, 2) AS daily_revenue,
           count(order_id) AS daily_orders
    FROM (SELECT {_DATE_SPINE} FROM ({_ORDERS})) LEFT JOIN ({_ORDERS}) USING (order_day)
    GROUP BY order_day
"""

_STORE_SERIES = f"""
    SELECT store_id, unnest(['daily_revenue', 'daily_orders']) AS target, order_day,
           unnest([coalesce(sum(order_total_clean), 0)::DOUBLE, count(order_id)::DOUBLE]) AS actual
    FROM (SELECT store_id, {_DATE_SPINE} FROM ({_ORDERS}) WHERE store_id IS NOT NULL GROUP BY store_id)
    LEFT JOIN ({_ORDERS}) USING (store_id, order_day)
    GROUP BY store_id, order_day
"""


def _trailing_aggregate(agg_func: str, days: int) -> str:
    return f"{agg_func}(actual) OVER (series ROWS BETWEEN {days} PRECEDING AND 1 PRECEDING)"


def _lags(*lags: int) -> str:
    return ", ".join(f"lag(actual, {lag}) OVER series AS lag_{lag}" for lag in lags)


def _rolling_statistics(days: int) -> str:
    aggregates = {
        "mean": "avg",
        "std": "stddev_samp",
        "min": "min",
        "max": "max",
        "median": "median",
    }
    return ", ".join(
        f"{_trailing_aggregate(agg_func, days)} AS rolling_{name}_{days}"
        for name, agg_func in aggregates.items()
    )


STORE_LAG_FEATURES = f"""
    SELECT *, (order_day - min(order_day) OVER series)::INT AS day_index,
           (isodow(order_day) - 1)::INT AS day_of_week, month(order_day)::INT AS month,
           (isodow(order_day) > 5)::INT AS is_weekend, {_lags(1, 7, 14)},
           {_trailing_aggregate("avg", 7)} AS rolling_7, {_trailing_aggregate("avg", 14)} AS rolling_14
    FROM ({_STORE_SERIES})
    WINDOW series AS (PARTITION BY store_id, target ORDER BY order_day)
    QUALIFY day_index >= 14
"""

STORE_ROLLING_FEATURES = f"""
    SELECT *, (order_day - min(order_day) OVER series)::INT AS day_index,
           (isodow(order_day) - 1)::INT AS day_of_week, month(order_day)::INT AS month,
           day(order_day)::INT AS day_of_month, (isodow(order_day) > 5)::INT AS is_weekend,
           sin(2 * pi() * day_of_week / 7) AS day_of_week_sin, cos(2 * pi() * day_of_week / 7) AS day_of_week_cos,
           sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
           {_lags(1, 2, 3, 7, 14, 21, 28)}, {_rolling_statistics(7)}, {_rolling_statistics(14)}, {_rolling_statistics(28)},
           avg(actual) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS expanding_mean
    FROM ({_STORE_SERIES})
    WINDOW series AS (PARTITION BY store_id, target ORDER BY order_day)
    QUALIFY day_index >= 28
"""

STORE_BASELINE_FORECASTS = f"""
    SELECT store_id, target, order_day, actual,
           greatest(lag_1, 0) AS naive, greatest(lag_7, 0) AS seasonal_naive_7,
           greatest(rolling_mean_7, 0) AS moving_average_7, greatest(rolling_mean_14, 0) AS moving_average_14,
           greatest(rolling_mean_28, 0) AS moving_average_28
    FROM ({STORE_ROLLING_FEATURES})
    QUALIFY day_index - 28 >= floor(0.8 * count(*) OVER (PARTITION BY store_id, target))
"""

_ERRORS = f"""
    SELECT *, actual - predicted AS error, abs(actual - predicted) AS absolute_error
    FROM (UNPIVOT ({STORE_BASELINE_FORECASTS}) ON {", ".join(_BASELINES)} INTO NAME model VALUE predicted)
"""

STORE_FORECAST_METRICS = f"""
    WITH metrics AS (
        SELECT store_id, target, model, count(*) AS n_days, avg(absolute_error) AS mae,
               avg(error * error) AS mse, sqrt(mse) AS rmse,
               CASE WHEN abs(avg(actual)) >= 1e-9 THEN mae / avg(actual) END AS nmae,
               sum(absolute_error) / nullif(sum(abs(actual)), 0) AS wape,
               CASE WHEN n_days = 1 THEN NULL WHEN min(actual) = max(actual) THEN (mse < 1e-9)::DOUBLE
                    ELSE 1 - mse / var_pop(actual) END AS r2,
               avg(error) AS bias,
               mae <= min(mae) OVER (PARTITION BY store_id, target) * (1 + 1e-9) OR mae < 1e-9 AS is_lowest
        FROM ({_ERRORS})
        GROUP BY store_id, target, model
    )
    SELECT * EXCLUDE (is_lowest),
           row_number() OVER (
               PARTITION BY store_id, target ORDER BY is_lowest DESC, list_position({_BASELINES}, model)
           ) = 1 AS is_best
    FROM metrics
"""

STORE_TOP_ERROR_DAYS = f"""
    SELECT store_id, target,
           row_number() OVER (PARTITION BY store_id, target ORDER BY round(absolute_error, 6) DESC, order_day)::INT
               AS error_rank,
           model, order_day, actual, predicted, error, absolute_error
    FROM ({_ERRORS}) JOIN ({STORE_FORECAST_METRICS}) USING (store_id, target, model)
    WHERE is_best
    QUALIFY error_rank <= 10
"""

STORE_RECURSIVE_AVERAGE = f"""
    WITH RECURSIVE ahead AS (
        SELECT store_id, target, max(order_day) AS day, 0 AS step, list(actual ORDER BY order_day)[-7:] AS week
        FROM ({_STORE_SERIES})
        GROUP BY store_id, target
        HAVING count(*) >= 7
        UNION ALL
        SELECT store_id, target, day + 1, step + 1, list_append(week[2:], greatest(list_avg(week), 0))
        FROM ahead
        WHERE step < 14
    )
    SELECT store_id, day AS forecast_date, step,
           max(week[7]) FILTER (target = 'daily_revenue') AS forecast_daily_revenue,
           round(max(week[7]) FILTER (target = 'daily_orders'))::BIGINT AS forecast_daily_orders
    FROM ahead
    WHERE step > 0
    GROUP BY ALL
"""
