"""DuckDB reference queries for the :mod:`retailspark.streaming.totals` tables once all input is processed."""

from retailspark.plans.delivery_sql import ORDERS_WITH_TIMING
from retailspark.plans.inventory_sql import STOCK_POSITION

STORE_DAILY_TOTALS = f"""
    SELECT store_id, order_day, coalesce(sum(order_total_clean), 0)::DECIMAL(18, 2) AS daily_revenue,
           count(*) AS daily_orders, sum(delayed)::BIGINT AS delayed_orders
    FROM ({ORDERS_WITH_TIMING})
    WHERE store_id IS NOT NULL AND order_day IS NOT NULL
    GROUP BY ALL
"""

STOCK_ALERTS = f"""
    SELECT product_id, estimated_net_stock, stock_shortage_amount, overstock_amount
    FROM ({STOCK_POSITION})
    WHERE stock_shortage_amount > 0 OR overstock_amount > 0
"""
