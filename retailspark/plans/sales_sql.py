"""DuckDB SQL equivalents of the queries in :mod:`retailspark.plans.sales`, plus shared subqueries."""

SALES_LINES = """
    SELECT i.order_id, i.product_id, o.order_date, o.store_id, o.customer_id,
           date_trunc('month', o.order_date)::DATE AS month,
           coalesce(i.quantity, 0) AS quantity,
           coalesce(i.unit_price, 0) AS unit_price,
           coalesce(i.quantity, 0) * coalesce(i.unit_price, 0)::DECIMAL(28, 2) AS revenue
    FROM order_items i
    JOIN (SELECT DISTINCT * FROM shop_orders WHERE order_date IS NOT NULL) o USING (order_id)
"""

SELLING_MONTHS = f"""
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM ({SALES_LINES})
"""

COMPLETE_MONTHS = """
    SELECT month
    FROM (
        SELECT min(order_date)::DATE AS first_day, max(order_date)::DATE AS final_day,
               unnest(generate_series(date_trunc('month', min(order_date)), max(order_date),
                                      INTERVAL 1 MONTH))::DATE AS month
        FROM shop_orders
    )
    WHERE month >= first_day AND last_day(month) <= final_day
"""

_PANEL = """
    SELECT spine.product_id, spine.month,
           coalesce(sum(quantity), 0)::BIGINT AS monthly_quantity,
           coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS monthly_revenue,
           count(order_id) AS monthly_order_lines,
           count(DISTINCT order_id) AS monthly_orders
    FROM (SELECT product_id, unnest((SELECT list(month) FROM ({months}))) AS month FROM products) spine
    LEFT JOIN ({lines}) USING (product_id, month)
    GROUP BY ALL
"""
COMPLETE_MONTHS_PANEL = _PANEL.format(months=COMPLETE_MONTHS, lines=SALES_LINES)
SELLING_MONTHS_PANEL = _PANEL.format(months=SELLING_MONTHS, lines=SALES_LINES)

MONTHLY_SALES_PANEL = f"""
    SELECT product_id, strftime(month, '%Y-%m') AS order_month, * EXCLUDE (product_id, month)
    FROM ({COMPLETE_MONTHS_PANEL})
"""

MONTHLY_DEMAND_PANEL = f"""
    SELECT product_id, strftime(month, '%Y-%m') AS order_month, monthly_quantity, monthly_revenue
    FROM ({SELLING_MONTHS_PANEL})
"""

PRODUCT_MONTH_SALES = f"""
    SELECT product_id, strftime(month, '%Y-%m') AS order_month,
           sum(quantity)::BIGINT AS monthly_quantity,
           sum(revenue)::DECIMAL(18, 2) AS monthly_revenue,
           count(*) AS monthly_order_lines,
           count(DISTINCT order_id) AS monthly_orders
    FROM ({SALES_LINES})
    WHERE product_id IS NOT NULL
    GROUP BY ALL
"""

PRODUCT_SALES_TOTALS = f"""
    SELECT product_id,
           coalesce(sum(quantity), 0)::BIGINT AS total_quantity_sold,
           coalesce(sum(revenue), 0)::DECIMAL(18, 2) AS total_revenue,
           count(order_id) AS total_order_lines,
           count(DISTINCT order_id) AS total_orders,
           coalesce(avg(unit_price), 0)::DOUBLE AS average_selling_price,
           min(order_date) AS first_sale_date,
           max(order_date) AS last_sale_date,
           coalesce((epoch_us(max(order_date)) - epoch_us(min(order_date))) // 86400000000, 0)::INT
               AS days_between_first_last_sale
    FROM products LEFT JOIN ({SALES_LINES}) USING (product_id)
    GROUP BY product_id
"""

PRICED_PRODUCTS = """
    SELECT *, (mrp - price)::DECIMAL(18, 2) AS price_gap,
           CASE WHEN mrp = 0 THEN 0
                ELSE least(greatest((mrp - price)::DOUBLE / mrp::DOUBLE, 0), 1) END AS discount_rate
    FROM (
        SELECT product_id, product_name, category, brand,
               coalesce(COLUMNS('price|mrp|margin_percentage|shelf_life_days|_stock_level'), 0)
        FROM products
    )
"""

PRODUCT_PRICING = f"""
    SELECT product_id, total_revenue, total_revenue::DOUBLE * margin_percentage / 100 AS estimated_profit,
           price_gap, discount_rate
    FROM ({PRICED_PRODUCTS}) JOIN ({PRODUCT_SALES_TOTALS}) USING (product_id)
"""

DEMAND_VARIABILITY = f"""
    SELECT product_id,
           coalesce(avg(monthly_quantity), 0) AS mean_monthly_demand,
           coalesce(stddev_samp(monthly_quantity), 0) AS std_monthly_demand,
           coalesce(max(monthly_quantity), 0) AS max_monthly_demand,
           coalesce(avg(monthly_revenue), 0)::DOUBLE AS mean_monthly_revenue,
           coalesce(stddev_samp(monthly_revenue), 0) AS std_monthly_revenue,
           coalesce(std_monthly_demand / nullif(mean_monthly_demand, 0), 0) AS demand_cv,
           coalesce(std_monthly_revenue / nullif(mean_monthly_revenue, 0), 0) AS revenue_cv,
           (count(*) FILTER (monthly_quantity > 0))::INT AS active_months,
           coalesce(active_months / nullif(count(month), 0), 0) AS sales_frequency_score
    FROM products LEFT JOIN ({SELLING_MONTHS_PANEL}) USING (product_id)
    GROUP BY product_id
"""

MONTH_COVERAGE = f"""
    SELECT strftime(order_date, '%Y-%m') AS order_month, count(DISTINCT order_id) AS n_orders,
           min(order_date) AS first_date, max(order_date) AS last_date,
           bool_or(month IS NOT NULL) AS is_used_for_model
    FROM shop_orders LEFT JOIN ({COMPLETE_MONTHS}) ON month = date_trunc('month', order_date)
    WHERE order_date IS NOT NULL
    GROUP BY order_month
"""
