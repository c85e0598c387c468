"""Per-product metrics: pricing, lifetime sales, demand variability and stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    sqrt,
    var_pop,
    when,
)

from retailspark.functions.dates import whole_days_between
from retailspark.functions.numeric import (
    as_double,
    as_money,
    clip_to_unit,
    floor_at_zero,
    divide_or_zero,
    zero_if_null,
)
from retailspark.operators.sales import MonthRange, revenue_sum
from retailspark.session import materialize

NUMERIC_ATTRIBUTES = (
    "price",
    "mrp",
    "margin_percentage",
    "shelf_life_days",
    "min_stock_level",
    "max_stock_level",
)


def with_pricing_metrics(products: DataFrame) -> DataFrame:
    """Fill null numeric attributes with 0 and add the price gap and discount rate relative to list price."""
    return (
        _fill_nulls_with_zero(products, *NUMERIC_ATTRIBUTES)
        .withColumn("price_gap", as_money(col("mrp") - col("price")))
        .withColumn("discount_rate", clip_to_unit(divide_or_zero("price_gap", "mrp")))
    )


def estimate_profit(revenue_col: str) -> Column:
    """Estimate profit from ``revenue_col`` and the product's margin percentage."""
    return as_double(revenue_col) * col("margin_percentage") / 100


def with_sales_totals(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Add lifetime sales metrics per product. Products with no sales get zeros and null dates."""
    totals = order_lines.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity_sold"),
        revenue_sum().alias("total_revenue"),
        count("*").alias("total_order_lines"),
        count_distinct("order_id").alias("total_orders"),
        divide_or_zero(F.sum("price_cents"), 100 * count("*")).alias(
            "average_selling_price"
        ),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
        whole_days_between(F.min("order_date"), F.max("order_date")).alias(
            "days_between_first_last_sale"
        ),
    )
    numeric_cols = [name for name in totals.columns[1:] if not name.endswith("_date")]
    return _fill_nulls_with_zero(
        products.join(totals, "product_id", "left"), *numeric_cols
    )


def with_demand_profile(products: DataFrame, monthly_sales: DataFrame) -> DataFrame:
    """Add each product's totals and the mean, peak, variability and frequency of its monthly sales.

    The statistics cover every month from the first to the last sale across all products. Months without
    sales are accounted for algebraically, which avoids building a zero-filled panel.
    """
    sales_stats = materialize(
        monthly_sales.groupBy("product_id").agg(
            F.sum("monthly_quantity").alias("total_quantity_sold"),
            as_money(F.sum("monthly_revenue")).alias("total_revenue"),
            divide_or_zero(
                F.sum("price_cents_sum"), 100 * F.sum("monthly_order_lines")
            ).alias("average_selling_price"),
            count_if(col("monthly_quantity") > 0).cast("int").alias("active_months"),
            count("*").alias("_months_sold"),
            F.max("monthly_quantity").alias("_peak"),
            var_pop("monthly_quantity").alias("_quantity_variance"),
            var_pop("monthly_revenue").alias("_revenue_variance"),
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        )
    )
    n_months = lit(
        MonthRange.spanning(
            sales_stats, F.min("first_month"), F.max("last_month")
        ).count
    )
    sales_stats = sales_stats.drop("first_month", "last_month")
    peak_demand = when(
        col("_months_sold") < n_months, floor_at_zero("_peak")
    ).otherwise(col("_peak"))
    monthly_metrics = {
        "mean_monthly_demand": divide_or_zero("total_quantity_sold", n_months),
        "std_monthly_demand": _stddev_with_zeros(
            "total_quantity_sold", "_quantity_variance", n_months
        ),
        "max_monthly_demand": peak_demand,
        "mean_monthly_revenue": divide_or_zero("total_revenue", n_months),
        "std_monthly_revenue": _stddev_with_zeros(
            "total_revenue", "_revenue_variance", n_months
        ),
        "sales_frequency_score": divide_or_zero("active_months", n_months),
    }
    return (
        _fill_nulls_with_zero(
            products.join(sales_stats, "product_id", "left"), *sales_stats.columns[1:]
        )
        .withColumns(monthly_metrics)
        .withColumn(
            "demand_cv", divide_or_zero("std_monthly_demand", "mean_monthly_demand")
        )
        .withColumn(
            "revenue_cv", divide_or_zero("std_monthly_revenue", "mean_monthly_revenue")
        )
        .drop("_months_sold", "_peak", "_quantity_variance", "_revenue_variance")
    )


def with_stock_position(products: DataFrame, receipts: DataFrame) -> DataFrame:
    """Add stock on hand, damage rate, shortage and overstock. Requires ``total_quantity_sold`` in ``products``."""
    receipt_totals = receipts.groupBy("product_id").agg(
        F.sum("stock_received").alias("total_stock_received"),
        F.sum("damaged_stock").alias("total_damaged_stock"),
    )
    net_stock = (
        col("total_stock_received")
        - col("total_damaged_stock")
        - col("total_quantity_sold")
    )
    damage_rate = clip_to_unit(
        divide_or_zero("total_damaged_stock", floor_at_zero("total_stock_received"))
    )
    joined = _fill_nulls_with_zero(
        products.join(receipt_totals, "product_id", "left"), *receipt_totals.columns[1:]
    )
    return with_stock_gaps(
        joined.withColumns(
            {"damage_rate": damage_rate, "estimated_net_stock": net_stock}
        )
    )


def with_stock_gaps(products: DataFrame) -> DataFrame:
    """Add shortage and overstock amounts by comparing ``estimated_net_stock`` with the min and max stock levels."""
    net_stock = col("estimated_net_stock")
    return products.withColumns(
        {
            "stock_shortage_amount": floor_at_zero(
                zero_if_null("min_stock_level") - net_stock
            ),
            "overstock_amount": floor_at_zero(
                net_stock - zero_if_null("max_stock_level")
            ),
        }
    )


def _fill_nulls_with_zero(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: zero_if_null(name) for name in columns})


def _stddev_with_zeros(total_col: str, variance_col: str, n_months: Column) -> Column:
    """Return the sample standard deviation over all months, treating months without sales as 0.

    Combines the within-group and between-group sums of squares for months with and without sales.
    """
    months_sold = col("_months_sold")
    ss_within = months_sold * col(variance_col)
    ss_between = divide_or_zero(
        as_double(total_col) ** 2 * (n_months - months_sold), months_sold * n_months
    )
    return sqrt(divide_or_zero(ss_within + ss_between, floor_at_zero(n_months - 1)))
