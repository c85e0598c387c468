"""DuckDB SQL equivalents of the queries in :mod:`retailspark.plans.inventory`."""

from retailspark.plans.portfolio_sql import (
    PRIORITY_LEVEL,
    PRODUCT_METRICS,
    XYZ_CLASS,
    scaled,
)
from retailspark.plans.sales_sql import (
    PRICED_PRODUCTS,
    PRODUCT_SALES_TOTALS,
    SALES_LINES,
)

STOCK_POSITION = f"""
    SELECT product_id,
           coalesce(received, 0)::BIGINT AS total_stock_received,
           coalesce(damaged, 0)::BIGINT AS total_damaged_stock,
           total_quantity_sold,
           CASE WHEN received > 0 THEN least(greatest(total_damaged_stock / total_stock_received, 0), 1)
                ELSE 0 END AS damage_rate,
           total_stock_received - total_damaged_stock - total_quantity_sold AS estimated_net_stock,
           greatest(min_stock_level - estimated_net_stock, 0) AS stock_shortage_amount,
           greatest(estimated_net_stock - max_stock_level, 0) AS overstock_amount
    FROM ({PRICED_PRODUCTS})
    JOIN ({PRODUCT_SALES_TOTALS}) USING (product_id)
    LEFT JOIN (
        SELECT product_id, sum(stock_received) AS received, sum(damaged_stock) AS damaged
        FROM inventory GROUP BY product_id
    ) USING (product_id)
"""

INVENTORY_DECISIONS = f"""
    WITH stocked AS (
        SELECT * EXCLUDE (demand_cv),
               CASE WHEN total_quantity_sold > 0 THEN demand_cv
                    ELSE coalesce(max(demand_cv) FILTER (total_quantity_sold > 0) OVER (), 0) END AS demand_cv
        FROM ({PRODUCT_METRICS}) JOIN ({STOCK_POSITION}) USING (product_id, total_quantity_sold)
    ),
    scored AS (
        SELECT *, {XYZ_CLASS} AS xyz_class,
               0.25 * {scaled("total_revenue::DOUBLE")} + 0.20 * {scaled("total_quantity_sold")}
               + 0.20 * {scaled("estimated_profit")} + 0.15 * {scaled("damage_rate")}
               + 0.10 * (1 - {scaled("shelf_life_days")}) + 0.10 * {scaled("demand_cv")} AS priority_score,
               round(damage_rate, 9) >= quantile_cont(round(damage_rate, 9), 0.75) OVER () - 1e-12
                   AS high_damage_flag,
               shelf_life_days <= quantile_cont(shelf_life_days, 0.25) OVER () AS high_perishability_flag,
               round(demand_cv, 9) >= quantile_cont(round(demand_cv, 9), 0.75) OVER () - 1e-12
                   AS high_variability_flag
        FROM stocked
    )
    SELECT *, {PRIORITY_LEVEL} AS priority_level, high_damage_flag OR high_perishability_flag AS spoiling,
           CASE WHEN abc_class = 'A' AND (xyz_class = 'Z' OR spoiling) THEN 'Critical control'
                WHEN abc_class = 'A' THEN 'High replenishment priority'
                WHEN stock_shortage_amount > 0 THEN 'Replenishment warning'
                WHEN overstock_amount > 0 AND spoiling THEN 'Overstock risk'
                WHEN abc_class = 'C' AND xyz_class = 'Z' THEN 'Low priority or rationalize'
                WHEN spoiling THEN 'Monitor spoilage'
                ELSE 'Standard control' END AS recommended_action
    FROM scored
"""

INVENTORY_PRIORITY = f"SELECT product_id, demand_cv, priority_score, priority_level FROM ({INVENTORY_DECISIONS})"

INVENTORY_ACTIONS = f"""
    SELECT product_id, abc_class, xyz_class, high_damage_flag, high_perishability_flag, high_variability_flag,
           recommended_action
    FROM ({INVENTORY_DECISIONS})
"""

CATEGORY_INVENTORY_SUMMARY = f"""
    SELECT category, count(*) AS n_products, sum(total_revenue)::DECIMAL(18, 2) AS total_revenue,
           sum(total_quantity_sold)::BIGINT AS total_quantity_sold, avg(margin_percentage) AS avg_margin,
           avg(damage_rate) AS avg_damage_rate, avg(priority_score) AS avg_priority_score,
           count(*) FILTER (priority_level = 'Critical') AS critical_products
    FROM ({INVENTORY_DECISIONS})
    WHERE category IS NOT NULL
    GROUP BY category
"""

STOCK_COVER_FORECAST = f"""
    WITH RECURSIVE daily AS (
        SELECT product_id, day, coalesce(sum(quantity), 0)::DOUBLE AS demand
        FROM (
            SELECT product_id, (SELECT max(order_date)::DATE FROM shop_orders) - unnest(range(7))::INT AS day
            FROM products
        )
        LEFT JOIN (SELECT *, order_date::DATE AS day FROM ({SALES_LINES})) USING (product_id, day)
        GROUP BY ALL
    ),
    ahead AS (
        SELECT product_id, list(demand ORDER BY day) AS days FROM daily GROUP BY product_id
        UNION ALL
        SELECT product_id, list_append(days, greatest(list_avg(days[-7:]), 0)) FROM ahead WHERE len(days) < 21
    )
    SELECT product_id, estimated_net_stock, list_sum(days[8:]) AS forecast_demand_14d,
           estimated_net_stock - forecast_demand_14d AS projected_stock,
           greatest(min_stock_level - projected_stock, 0) AS projected_shortage
    FROM ahead JOIN ({STOCK_POSITION}) USING (product_id) JOIN ({PRICED_PRODUCTS}) USING (product_id)
    WHERE len(days) = 21
"""
