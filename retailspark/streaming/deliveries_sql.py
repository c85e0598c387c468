"""DuckDB equivalent of the order-delivery join in :mod:`retailspark.streaming.deliveries` over the full input."""

from retailspark.plans.delivery_sql import ORDERS_WITH_TIMING

DELIVERED_ORDERS = f"""
    SELECT DISTINCT order_id, store_id, order_date, promised_minutes, distance_km,
           delivery_time_minutes AS lateness_minutes, delayed
    FROM ({ORDERS_WITH_TIMING}) JOIN deliveries USING (order_id)
"""
