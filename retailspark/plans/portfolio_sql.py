"""DuckDB SQL equivalents of the queries in :mod:`retailspark.plans.portfolio`."""

from retailspark.plans.sales_sql import (
    DEMAND_VARIABILITY,
    PRICED_PRODUCTS,
    PRODUCT_SALES_TOTALS,
    SALES_LINES,
)


def scaled(expr: str) -> str:
    """Return SQL that min-max scales an expression to [0, 1] over all rows."""
    return f"coalesce(({expr} - min({expr}) OVER ()) / nullif(max({expr}) OVER () - min({expr}) OVER (), 0), 0)"


def _percentile_rank(expr: str) -> str:
    window = f"OVER (ORDER BY round({expr}, 9))"
    return f"((rank() {window} + count(*) {window}) / 2 / count(*) OVER ())"


def _abc_class_query(revenue_query: str, partition_clause: str = "") -> str:
    return f"""
        SELECT * EXCLUDE (earned, total),
               CASE WHEN total > 0 THEN total_revenue::DOUBLE / total::DOUBLE ELSE 0 END AS revenue_share,
               CASE WHEN total > 0 THEN earned::DOUBLE / total::DOUBLE ELSE 0 END AS cumulative_revenue_share,
               CASE WHEN total <= 0 THEN 'C' WHEN earned * 5 <= total * 4 THEN 'A'
                    WHEN earned * 20 <= total * 19 THEN 'B' ELSE 'C' END AS abc_class
        FROM (
            SELECT *, sum(total_revenue) OVER ({partition_clause}) AS total,
                   sum(total_revenue) OVER ({partition_clause} ORDER BY total_revenue DESC, product_id) AS earned
            FROM ({revenue_query})
        )
    """


XYZ_CLASS = f"""
    CASE WHEN {_percentile_rank("demand_cv")} <= 1 / 3 THEN 'X'
         WHEN {_percentile_rank("demand_cv")} <= 2 / 3 THEN 'Y' ELSE 'Z' END
"""

PRIORITY_LEVEL = f"""
    CASE WHEN {_percentile_rank("priority_score")} > 0.75 THEN 'Critical'
         WHEN {_percentile_rank("priority_score")} > 0.50 THEN 'High'
         WHEN {_percentile_rank("priority_score")} > 0.25 THEN 'Medium' ELSE 'Low' END
"""

ABC_CLASSES = _abc_class_query(
    f"SELECT product_id, total_revenue FROM ({PRODUCT_SALES_TOTALS})"
)

STORE_ABC_CLASSES = _abc_class_query(
    f"""
    SELECT store_id, product_id, sum(revenue)::DECIMAL(18, 2) AS total_revenue
    FROM ({SALES_LINES}) JOIN products USING (product_id)
    WHERE store_id IS NOT NULL
    GROUP BY ALL
    """,
    "PARTITION BY store_id",
)

XYZ_CLASSES = f"""
    SELECT product_id, demand_cv, {_percentile_rank("demand_cv")} AS cv_percentile, {XYZ_CLASS} AS xyz_class
    FROM ({DEMAND_VARIABILITY})
"""

PRODUCT_METRICS = f"""
    SELECT *, total_revenue::DOUBLE * margin_percentage / 100 AS estimated_profit
    FROM ({PRICED_PRODUCTS})
    JOIN ({PRODUCT_SALES_TOTALS}) USING (product_id)
    JOIN ({DEMAND_VARIABILITY}) USING (product_id)
    JOIN (SELECT product_id, abc_class FROM ({ABC_CLASSES})) USING (product_id)
"""

PORTFOLIO_DECISIONS = f"""
    WITH scored AS (
        SELECT *, {XYZ_CLASS} AS xyz_class,
               0.30 * {scaled("ln(1 + greatest(total_revenue::DOUBLE, 0))")}
               + 0.25 * {scaled("ln(1 + greatest(estimated_profit, 0))")}
               + 0.20 * {scaled("ln(1 + greatest(total_quantity_sold, 0))")}
               + 0.10 * (1 - {scaled("demand_cv")})
               + 0.10 * (1 - {scaled("shelf_life_days")})
               + 0.05 * {scaled("margin_percentage")} AS priority_score,
               margin_percentage >= quantile_cont(margin_percentage, 0.75) OVER () AS high_margin,
               shelf_life_days <= quantile_cont(shelf_life_days, 0.25) OVER () AS short_lived,
               round(discount_rate, 9) >= quantile_cont(round(discount_rate, 9), 0.75) OVER () AS discounted,
               total_revenue <= quantile_cont(total_revenue::DECIMAL(24, 4), 0.25) OVER () AS low_revenue
        FROM ({PRODUCT_METRICS})
    )
    SELECT *, {PRIORITY_LEVEL} AS priority_level,
           CASE WHEN abc_class = 'A' AND xyz_class = 'X' THEN 'Core product'
                WHEN abc_class = 'A' THEN 'High-value volatile product'
                WHEN abc_class = 'B' AND high_margin THEN 'Growth candidate'
                WHEN abc_class = 'C' AND xyz_class = 'Z' THEN 'Review candidate'
                WHEN abc_class = 'B' AND short_lived THEN 'Shelf-life attention'
                WHEN discounted AND low_revenue THEN 'Pricing review'
                WHEN abc_class = 'C' THEN 'Low contribution'
                ELSE 'Standard management' END AS recommended_action
    FROM scored
"""

PORTFOLIO_PRIORITY = (
    f"SELECT product_id, priority_score, priority_level FROM ({PORTFOLIO_DECISIONS})"
)

PORTFOLIO_ACTIONS = f"SELECT product_id, abc_class, xyz_class, recommended_action FROM ({PORTFOLIO_DECISIONS})"

PORTFOLIO_QUARTILES = f"""
    SELECT measure, quantile_cont(figure, 0.25) AS lower_quartile, quantile_cont(figure, 0.5) AS median,
           quantile_cont(figure, 0.75) AS upper_quartile
    FROM (
        UNPIVOT (
            SELECT round(COLUMNS(['margin_percentage', 'shelf_life_days', 'discount_rate', 'total_revenue'])::DOUBLE, 9)
            FROM ({PRODUCT_METRICS})
        ) ON COLUMNS(*) INTO NAME measure VALUE figure
    )
    GROUP BY measure
"""

TOP_PRIORITY_PRODUCTS = f"""
    SELECT product_id,
           row_number() OVER (ORDER BY round(priority_score, 9) DESC, total_revenue DESC, product_id)::INT
               AS priority_rank,
           product_name, category, total_revenue, priority_score, abc_class, xyz_class, recommended_action
    FROM ({PORTFOLIO_DECISIONS})
    QUALIFY priority_rank <= 30
"""

CATEGORY_PORTFOLIO_SUMMARY = f"""
    SELECT category, count(*) AS n_products, sum(total_revenue)::DECIMAL(18, 2) AS total_revenue,
           sum(total_quantity_sold)::BIGINT AS total_quantity_sold, sum(estimated_profit) AS total_profit,
           avg(margin_percentage) AS avg_margin, avg(discount_rate) AS avg_discount_rate,
           avg(demand_cv) AS avg_demand_cv, avg(priority_score) AS avg_priority_score,
           count(*) FILTER (priority_level = 'Critical') AS critical_products
    FROM ({PORTFOLIO_DECISIONS})
    WHERE category IS NOT NULL
    GROUP BY category
"""

PRIORITY_LEVEL_SUMMARY = f"""
    SELECT priority_level, count(*) AS n_products, avg(total_revenue::DOUBLE) AS avg_revenue,
           avg(total_quantity_sold) AS avg_quantity_sold, avg(estimated_profit) AS avg_profit,
           avg(priority_score) AS avg_priority_score
    FROM ({PORTFOLIO_DECISIONS})
    GROUP BY priority_level
"""

ABC_XYZ_SUMMARY = f"""
    SELECT abc_class, xyz_class, count(*) AS n_products, sum(total_revenue)::DECIMAL(18, 2) AS total_revenue,
           sum(total_quantity_sold)::BIGINT AS total_quantity_sold, avg(estimated_profit) AS avg_profit,
           avg(demand_cv) AS avg_demand_cv, avg(priority_score) AS avg_priority_score
    FROM ({PORTFOLIO_DECISIONS})
    GROUP BY abc_class, xyz_class
"""

ABC_XYZ_MATRIX = f"""
    SELECT abc_class, count(*) FILTER (xyz_class = 'X') AS x_products,
           count(*) FILTER (xyz_class = 'Y') AS y_products, count(*) FILTER (xyz_class = 'Z') AS z_products
    FROM (VALUES ('A'), ('B'), ('C')) classes(abc_class) LEFT JOIN ({PORTFOLIO_DECISIONS}) USING (abc_class)
    GROUP BY abc_class
"""

PRIORITY_SCORE_HISTOGRAM = f"""
    WITH scores AS MATERIALIZED ({PORTFOLIO_PRIORITY}),
    bounds AS (
        SELECT CASE WHEN min(priority_score) = max(priority_score) THEN 0.5 ELSE 0 END AS margin,
               min(priority_score) - margin AS low, max(priority_score) + margin AS high, count(*) AS total
        FROM scores
    ),
    bins AS (
        SELECT bin_no::INT AS bin_no, total, low + (bin_no - 1) * (high - low) / 20 AS bin_start,
               low + bin_no * (high - low) / 20 AS bin_end
        FROM (SELECT *, unnest(range(1, 21)) AS bin_no FROM bounds)
    )
    SELECT bin_no, bin_start, bin_end, count(product_id) AS n_products, count(product_id) / total AS share
    FROM bins LEFT JOIN scores ON priority_score >= bin_start AND (priority_score < bin_end OR bin_no = 20)
    GROUP BY bin_no, bin_start, bin_end, total
"""
