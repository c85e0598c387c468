"""DuckDB SQL equivalents of the queries in :mod:`retailspark.plans.folds`, using a range join on each cutoff."""

from retailspark.operators.folds import HISTORY_FEATURES
from retailspark.plans.sales_sql import (
    COMPLETE_MONTHS,
    COMPLETE_MONTHS_PANEL,
    PRICED_PRODUCTS,
    SELLING_MONTHS,
    SELLING_MONTHS_PANEL,
)


def _fold_months(months_sql: str, panel_sql: str) -> str:
    """Build SQL for each fold's history and forecast horizon; ``ahead`` is the month offset from the cutoff."""
    return f"""
        SELECT *, strftime(cutoff, '%Y-%m') AS cutoff_month, date_diff('month', cutoff, month) AS ahead
        FROM (
            SELECT month AS cutoff, row_number() OVER (ORDER BY month)::INT AS fold_id
            FROM ({months_sql})
            QUALIFY fold_id BETWEEN 6 AND count(*) OVER () - 3
        )
        JOIN ({panel_sql}) ON month <= cutoff + INTERVAL 3 MONTH
    """


def _recent_aggregates(months: int) -> str:
    is_recent = f"ahead > -{months}"
    return f"""
        (sum(monthly_quantity) FILTER ({is_recent}))::BIGINT AS recent_{months}m_quantity,
        (sum(monthly_revenue) FILTER ({is_recent}))::DECIMAL(18, 2) AS recent_{months}m_revenue,
        (sum(monthly_orders) FILTER ({is_recent}))::BIGINT AS recent_{months}m_orders,
        (count(*) FILTER ({is_recent} AND monthly_quantity > 0))::INT AS recent_{months}m_active_months
    """


def _standardize(name: str) -> str:
    over_train_split = f"({name}::DOUBLE) FILTER (split = 'train') OVER ()"
    scale = f"CASE WHEN min{over_train_split} = max{over_train_split} THEN 1 ELSE stddev_pop{over_train_split} END"
    return f"({name}::DOUBLE - avg{over_train_split}) / {scale} AS z_{name}"


_FOLD_MONTHS = _fold_months(COMPLETE_MONTHS, COMPLETE_MONTHS_PANEL)

ROLLING_CUTOFF_FEATURES = f"""
    SELECT product_id, fold_id, cutoff_month, price, mrp, margin_percentage, shelf_life_days, discount_rate,
           history.* EXCLUDE (product_id, fold_id, cutoff_month),
           coalesce(hist_std_monthly_quantity / nullif(hist_mean_monthly_quantity, 0), 0) AS hist_demand_cv,
           coalesce(hist_std_monthly_revenue / nullif(hist_mean_monthly_revenue, 0), 0) AS hist_revenue_cv,
           hist_active_months / fold_id AS hist_sales_frequency,
           hist_total_revenue::DOUBLE * margin_percentage / 100 AS estimated_hist_profit
    FROM ({PRICED_PRODUCTS})
    JOIN (
        SELECT product_id, fold_id, cutoff_month,
               sum(monthly_quantity)::BIGINT AS hist_total_quantity,
               sum(monthly_revenue)::DECIMAL(18, 2) AS hist_total_revenue,
               sum(monthly_orders)::BIGINT AS hist_total_orders,
               avg(monthly_quantity) AS hist_mean_monthly_quantity,
               stddev_samp(monthly_quantity) AS hist_std_monthly_quantity,
               max(monthly_quantity) AS hist_max_monthly_quantity,
               avg(monthly_revenue)::DOUBLE AS hist_mean_monthly_revenue,
               stddev_samp(monthly_revenue) AS hist_std_monthly_revenue,
               (count(*) FILTER (monthly_quantity > 0))::INT AS hist_active_months
        FROM ({_FOLD_MONTHS})
        WHERE ahead <= 0
        GROUP BY ALL
    ) history USING (product_id)
"""

RECENT_MOMENTUM_FEATURES = f"""
    SELECT product_id, fold_id, {_recent_aggregates(1)}, {_recent_aggregates(3)}, {_recent_aggregates(6)},
           recent_3m_revenue::DOUBLE / 3 AS recent_3m_avg_revenue,
           recent_6m_revenue::DOUBLE / 6 AS recent_6m_avg_revenue,
           recent_3m_quantity / 3 AS recent_3m_avg_quantity,
           recent_6m_quantity / 6 AS recent_6m_avg_quantity,
           coalesce(recent_3m_avg_revenue / nullif(avg(monthly_revenue), 0) - 1, 0) AS revenue_momentum_3m_vs_hist,
           coalesce(recent_3m_avg_quantity / nullif(avg(monthly_quantity), 0) - 1, 0)
               AS quantity_momentum_3m_vs_hist,
           month(cutoff)::INT AS cutoff_month_number,
           sin(2 * pi() * month(cutoff) / 12) AS cutoff_month_sin,
           cos(2 * pi() * month(cutoff) / 12) AS cutoff_month_cos
    FROM ({_FOLD_MONTHS})
    WHERE ahead <= 0
    GROUP BY product_id, fold_id, cutoff
"""

FUTURE_PERFORMANCE_LABELS = f"""
    SELECT *, row_number() OVER (fold ORDER BY future_3m_revenue DESC, product_id) AS future_revenue_rank,
           (future_revenue_rank <= ceil(count(*) OVER fold / 4))::INT AS high_future_performance
    FROM (
        SELECT product_id, fold_id, cutoff_month,
               strftime(min(month), '%Y-%m') AS target_start_month,
               strftime(max(month), '%Y-%m') AS target_end_month,
               sum(monthly_quantity)::BIGINT AS future_3m_quantity,
               sum(monthly_revenue)::DECIMAL(18, 2) AS future_3m_revenue,
               sum(monthly_orders)::BIGINT AS future_3m_orders
        FROM ({_FOLD_MONTHS})
        WHERE ahead > 0
        GROUP BY ALL
    )
    WINDOW fold AS (PARTITION BY fold_id)
"""

QUARTILE_LABELS = f"""
    SELECT * EXCLUDE (quartile), quartile::DOUBLE AS revenue_threshold,
           (future_3m_revenue >= quartile)::INT AS high_future_performance
    FROM (
        SELECT product_id, fold_id, cutoff_month, sum(monthly_revenue)::DECIMAL(18, 2) AS future_3m_revenue,
               quantile_cont(future_3m_revenue::DECIMAL(24, 4), 0.75) OVER (PARTITION BY fold_id) AS quartile
        FROM ({_fold_months(SELLING_MONTHS, SELLING_MONTHS_PANEL)})
        WHERE ahead > 0
        GROUP BY product_id, fold_id, cutoff_month
    )
"""

LABEL_DISTRIBUTION = f"""
    SELECT fold_id, cutoff_month, target_start_month, target_end_month, count(*) AS n_samples,
           sum(high_future_performance)::BIGINT AS n_positive, avg(high_future_performance) AS positive_rate,
           avg(future_3m_revenue)::DOUBLE AS avg_future_revenue,
           CASE (max(fold_id) OVER () - fold_id) // 3 WHEN 0 THEN 'test' WHEN 1 THEN 'validation'
                ELSE 'train' END AS fold_role
    FROM ({FUTURE_PERFORMANCE_LABELS})
    GROUP BY fold_id, cutoff_month, target_start_month, target_end_month
"""

PRODUCT_TRAINING_MATRIX = f"""
    WITH labelled AS (
        SELECT features.*, high_future_performance, coalesce(category, 'Unknown') AS category,
               CASE WHEN fold_id > max(fold_id) OVER () - 3 THEN 'test' ELSE 'train' END AS split
        FROM ({ROLLING_CUTOFF_FEATURES}) features
        JOIN ({FUTURE_PERFORMANCE_LABELS}) USING (product_id, fold_id)
        JOIN products USING (product_id)
    )
    SELECT product_id, fold_id, split, high_future_performance,
           CASE WHEN split = 'train' THEN count(*) OVER (PARTITION BY split)
                / (2 * count(*) OVER (PARTITION BY split, high_future_performance)) END AS class_weight,
           (dense_rank() OVER (ORDER BY category) - 1)::INT AS category_index,
           {", ".join(map(_standardize, HISTORY_FEATURES))}
    FROM labelled
    QUALIFY bool_or(split = 'train') OVER ()
"""

HISTORY_BASELINE_BACKTEST = f"""
    SELECT fold_id, sum(label)::BIGINT AS k, (sum(label) FILTER (is_picked))::BIGINT AS hits,
           hits / k AS precision_at_k, precision_at_k / avg(label) AS lift_at_k,
           (sum(label * average_rank) - k * (k + 1) / 2) / nullif(k * (count(*) - k), 0) AS roc_auc
    FROM (
        SELECT fold_id, high_future_performance AS label,
               row_number() OVER (fold ORDER BY hist_total_revenue DESC, product_id)
                   <= ceil(count(*) OVER fold / 4) AS is_picked,
               (rank() OVER (fold ORDER BY hist_total_revenue)
                + count(*) OVER (fold ORDER BY hist_total_revenue)) / 2 AS average_rank
        FROM ({ROLLING_CUTOFF_FEATURES}) JOIN ({FUTURE_PERFORMANCE_LABELS}) USING (product_id, fold_id)
        WINDOW fold AS (PARTITION BY fold_id)
    )
    GROUP BY fold_id
"""
