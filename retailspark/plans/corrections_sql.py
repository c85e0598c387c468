"""DuckDB reference SQL that fully rebuilds the tables maintained by :mod:`retailspark.plans.corrections`."""

from retailspark.plans.sales_sql import PRODUCT_MONTH_SALES

CORRECTED_ORDERS = """
    SELECT * EXCLUDE (update_id), update_id AS last_update_id
    FROM (SELECT * FROM shop_orders UNION ALL BY NAME SELECT * FROM order_updates)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY update_id DESC NULLS LAST) = 1
"""

CORRECTED_MONTHLY_SALES = f"""
    WITH corrected AS ({CORRECTED_ORDERS})
    SELECT * FROM (WITH shop_orders AS (SELECT * FROM corrected) {PRODUCT_MONTH_SALES})
"""
