"""DuckDB reference SQL for the queries in :mod:`retailspark.plans.delivery` that have exact results."""

from retailspark.operators.orders import (
    DELIVERY_NUMERIC_FEATURES,
    DELIVERY_CATEGORICAL_FEATURES,
)

ORDERS_WITH_TIMING = """
    SELECT DISTINCT *, order_date::DATE AS order_day, hour(order_date)::INT AS order_hour,
           (isodow(order_date) - 1)::INT AS day_of_week, month(order_date)::INT AS month,
           coalesce(isodow(order_date) > 5, false)::INT AS is_weekend,
           (epoch_us(promised_delivery_time) - epoch_us(order_date)) / 6e7 AS promised_minutes,
           CASE WHEN order_hour < 5 THEN 'Night' WHEN order_hour < 11 THEN 'Morning'
                WHEN order_hour < 14 THEN 'Noon' WHEN order_hour < 18 THEN 'Afternoon'
                WHEN order_hour < 22 THEN 'Evening' WHEN order_hour < 24 THEN 'Night'
                ELSE 'Unknown' END AS part_of_day,
           coalesce(delivery_status IN ('Slightly Delayed', 'Significantly Delayed'), false)::INT AS delayed
    FROM shop_orders
"""

DELIVERY_STATUS_COUNTS = f"""
    SELECT delivery_status, delayed, count(*) AS n_orders, count(*) / sum(count(*)) OVER () AS share
    FROM ({ORDERS_WITH_TIMING})
    GROUP BY delivery_status, delayed
"""

_IMPUTED_FEATURES = [
    *[
        f"coalesce({name}::DOUBLE, median({name}::DOUBLE) OVER (), 0) AS {name}"
        for name in DELIVERY_NUMERIC_FEATURES
    ],
    *[
        f"coalesce({name}, 'Unknown') AS {name}"
        for name in DELIVERY_CATEGORICAL_FEATURES
    ],
]

DELIVERY_FEATURES = f"""
    SELECT order_id, delayed, {", ".join(_IMPUTED_FEATURES)}
    FROM ({ORDERS_WITH_TIMING})
    LEFT JOIN (
        SELECT * FROM order_items
        QUALIFY row_number() OVER (
            PARTITION BY order_id
            ORDER BY unit_price DESC NULLS LAST, quantity DESC NULLS LAST, product_id DESC NULLS LAST
        ) = 1
    ) USING (order_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN (
        SELECT *, total_orders AS lifetime_total_orders, avg_order_value AS lifetime_avg_order_value
        FROM customer_profiles
    ) USING (customer_id)
    LEFT JOIN (SELECT DISTINCT * FROM deliveries) USING (order_id)
"""
