"""DuckDB reference query for the table written by :mod:`retailspark.jobs.master_table`."""

from retailspark.plans.delivery_sql import ORDERS_WITH_TIMING

ORDER_MASTER_SQL = f"""
    SELECT order_id, customer_id, order_date, promised_delivery_time, actual_delivery_time, delivery_status,
           order_total AS order_total_raw, order_total_clean, payment_method, store_id, delivery_partner_id,
           product_id, quantity, unit_price, products.* EXCLUDE (product_id),
           customer_segment, total_orders AS lifetime_total_orders, avg_order_value AS lifetime_avg_order_value,
           distance_km, delivery_time_minutes AS lateness_minutes, reasons_if_delayed,
           order_day, order_hour, day_of_week, month, is_weekend, promised_minutes, part_of_day, delayed
    FROM ({ORDERS_WITH_TIMING})
    LEFT JOIN order_items USING (order_id)
    LEFT JOIN products USING (product_id)
    LEFT JOIN customer_profiles USING (customer_id)
    LEFT JOIN (SELECT DISTINCT * FROM deliveries) USING (order_id)
"""
