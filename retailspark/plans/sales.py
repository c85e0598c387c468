"""Sales by product, month and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from retailspark.functions.dates import format_year_month
from retailspark.operators.products import (
    with_pricing_metrics,
    estimate_profit,
    with_demand_profile,
    with_sales_totals,
)
from retailspark.operators.sales import (
    PANEL_COLUMNS,
    get_complete_months,
    build_demand_panel,
    build_dense_panel,
    monthly_sales,
    compute_order_coverage,
    build_sales_lines,
)
from retailspark.session import materialize
from retailspark.sources.catalog import Catalog, InputDirs
from retailspark.sources.reports import ReportWriter

SALES_TABLES = ("shop_orders", "order_items", "products")

# A HyperLogLog sketch with 2**13 registers uses a few kilobytes and has about 1% relative error.
HLL_LG_CONFIG_K = 13


def read_sales(catalog: Catalog, *order_columns: str) -> DataFrame:
    """Build sales lines from the orders and order items tables."""
    return build_sales_lines(
        catalog["shop_orders"], catalog["order_items"], *order_columns
    )


def read_monthly_demand(catalog: Catalog) -> DataFrame:
    """Materialize monthly sales for reuse, skipping the expensive distinct order count."""
    return materialize(monthly_sales(read_sales(catalog)).drop("monthly_orders"))


def product_sales_totals(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Return lifetime quantity, revenue, order count and sales date range for each catalogue product."""
    catalog = Catalog(spark, inputs, SALES_TABLES)
    return with_sales_totals(
        catalog["products"].select("product_id"), read_sales(catalog)
    )


def product_pricing(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Return each product's estimated profit, gap to list price and discount rate."""
    catalog = Catalog(spark, inputs, SALES_TABLES)
    totals = with_sales_totals(
        with_pricing_metrics(catalog["products"]), read_sales(catalog)
    )
    profit = estimate_profit("total_revenue").alias("estimated_profit")
    return totals.select(
        "product_id", "total_revenue", profit, "price_gap", "discount_rate"
    )


def demand_variability(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Return each product's sales frequency and the mean and variability of its monthly quantity and revenue."""
    catalog = Catalog(spark, inputs, SALES_TABLES)
    return with_demand_profile(
        catalog["products"], monthly_sales(read_sales(catalog))
    ).select(
        "product_id",
        "mean_monthly_demand",
        "std_monthly_demand",
        "max_monthly_demand",
        "mean_monthly_revenue",
        "std_monthly_revenue",
        "demand_cv",
        "revenue_cv",
        "active_months",
        "sales_frequency_score",
    )


def month_coverage(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Report order coverage by month, and flag the months complete enough for modelling."""
    return compute_order_coverage(Catalog(spark, inputs)["shop_orders"])


def monthly_sales_panel(
    spark: SparkSession, inputs: InputDirs, output: str | None = None
) -> DataFrame:
    """Write and return the zero-filled sales panel, with one row per product and complete month."""
    catalog = Catalog(spark, inputs, SALES_TABLES)
    months = get_complete_months(catalog["shop_orders"])
    panel = build_dense_panel(
        catalog["products"], monthly_sales(read_sales(catalog)), months
    )
    return ReportWriter(spark, output, "monthly_sales_panel").store(
        "monthly_sales_panel", panel.select(*PANEL_COLUMNS)
    )


def monthly_demand_panel(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Return the zero-filled demand panel. Unlike the modelling panel, it keeps partial first and last months."""
    catalog = Catalog(spark, inputs, SALES_TABLES)
    return build_demand_panel(catalog["products"], read_monthly_demand(catalog))


def approx_category_reach(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Estimate distinct order and customer counts by category, per month and overall ('all').

    Overall counts come from merging the monthly HyperLogLog sketches, so sales lines are scanned once
    and no IDs are shuffled for a distinct count.
    """
    catalog = Catalog(spark, inputs, SALES_TABLES)
    categories = (
        catalog["products"]
        .filter(col("category").isNotNull())
        .select("product_id", "category")
    )
    monthly_sketches = (
        read_sales(catalog, "customer_id")
        .join(categories, "product_id")
        .groupBy("category", "month")
        .agg(
            count("*").alias("n_lines"),
            hll_sketch_agg("order_id", HLL_LG_CONFIG_K).alias("orders"),
            hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("customers"),
        )
    )
    period_sketches = monthly_sketches.withColumn(
        "order_month", explode(array(format_year_month("month"), lit("all")))
    )
    return period_sketches.groupBy("category", "order_month").agg(
        F.sum("n_lines").alias("n_lines"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )
