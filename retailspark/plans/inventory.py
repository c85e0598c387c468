"""Inventory queries: stock positions, risk flags and recommended actions per product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, datediff, lit, when

from retailspark.functions.dates import to_calendar_date
from retailspark.functions.numeric import floor_at_zero, round_for_ranking
from retailspark.functions.rules import case_when
from retailspark.operators import segments
from retailspark.operators.products import (
    NUMERIC_ATTRIBUTES,
    with_pricing_metrics,
    with_sales_totals,
    with_stock_position,
)
from retailspark.operators.sales import monthly_sales
from retailspark.operators.segments import Criterion
from retailspark.operators.series import last_week_daily_sums, recursive_moving_average
from retailspark.operators.summaries import summarize_products
from retailspark.plans.portfolio import compute_product_metrics
from retailspark.plans.sales import SALES_TABLES, read_sales
from retailspark.session import materialize, run_concurrently
from retailspark.sources.catalog import Catalog, InputDirs

STOCK_TABLES = (*SALES_TABLES, "inventory")

# Inventory priority score weights. Unlike in the portfolio score, higher demand variability increases priority.
PRIORITY_CRITERIA = (
    Criterion("total_revenue", 0.25),
    Criterion("total_quantity_sold", 0.20),
    Criterion("estimated_profit", 0.20),
    Criterion("damage_rate", 0.15),
    Criterion("shelf_life_days", 0.10, lower_is_better=True),
    Criterion("demand_cv", 0.10),
)

RISK_FLAGS = ("high_damage_flag", "high_perishability_flag", "high_variability_flag")


def score_inventory(
    products: DataFrame, monthly_sales: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Compute product metrics, stock positions and inventory priority scores.

    Unsold products have no demand history, so their ``demand_cv`` is imputed with the maximum among sold products.
    """
    stock_metrics = materialize(
        with_stock_position(compute_product_metrics(products, monthly_sales), receipts)
    )
    has_sales = col("total_quantity_sold") > 0
    max_demand_cv = (
        stock_metrics.filter(has_sales).agg(F.max("demand_cv")).first()[0] or 0.0
    )
    imputed = stock_metrics.withColumn(
        "demand_cv", when(has_sales, col("demand_cv")).otherwise(max_demand_cv)
    )
    return segments.with_priority_score(imputed, PRIORITY_CRITERIA)


def decide_inventory(scored: DataFrame) -> DataFrame:
    """Add the ABC and XYZ classes, priority level, risk flags and recommended action."""
    measures = ("demand_cv", "priority_score", "damage_rate", "shelf_life_days")
    classified, distribution = run_concurrently(
        scored.sparkSession,
        lambda: segments.with_abc_class(scored),
        lambda: segments.compute_rounded_distribution(scored, *measures),
    )
    lower_quartiles, upper_quartiles = distribution.quantile_values(0.25, 0.75)
    flags = {
        "high_damage_flag": round_for_ranking("damage_rate")
        >= upper_quartiles["damage_rate"],
        "high_perishability_flag": col("shelf_life_days")
        <= lower_quartiles["shelf_life_days"],
        "high_variability_flag": round_for_ranking("demand_cv")
        >= upper_quartiles["demand_cv"],
    }
    classified = segments.with_priority_level(
        segments.with_xyz_class(classified, distribution), distribution
    )
    return classified.withColumns(flags).withColumn(
        "recommended_action", _recommended_action()
    )


def summarize_segments(classified_products: DataFrame) -> DataFrame:
    """Aggregate product count, sales, damage rate and priority score by ABC-XYZ segment."""
    metrics = [
        "total_revenue",
        "total_quantity_sold",
        "avg_damage_rate",
        "avg_priority_score",
    ]
    return summarize_products(classified_products, ["abc_class", "xyz_class"], metrics)


def summarize_categories(prioritized_products: DataFrame) -> DataFrame:
    """Aggregate sales, margin, damage rate and priority metrics by category."""
    metrics = [
        "total_revenue",
        "total_quantity_sold",
        "avg_margin",
        "avg_damage_rate",
        "avg_priority_score",
    ]
    return summarize_products(
        prioritized_products, ["category"], [*metrics, "critical_products"]
    )


def summarize_levels(prioritized_products: DataFrame) -> DataFrame:
    """Compute the product count and average metrics for each priority level."""
    metrics = ["avg_revenue", "avg_profit", "avg_damage_rate", "avg_priority_score"]
    return summarize_products(prioritized_products, ["priority_level"], metrics)


def stock_position(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Estimate stock on hand, damage rate, shortage and overstock for each product."""
    catalog = Catalog(spark, inputs, STOCK_TABLES)
    product_sales = with_sales_totals(catalog["products"], read_sales(catalog))
    return with_stock_position(product_sales, catalog["inventory"]).select(
        "product_id",
        "total_stock_received",
        "total_damaged_stock",
        "total_quantity_sold",
        "damage_rate",
        "estimated_net_stock",
        "stock_shortage_amount",
        "overstock_amount",
    )


def inventory_priority(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Return each product's weighted inventory priority score and quartile-based priority level."""
    return _read_with_priority_level(spark, inputs).select(
        "product_id", "demand_cv", "priority_score", "priority_level"
    )


def inventory_actions(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Return damage, perishability and variability flags and one recommended action per product."""
    recommendations = decide_inventory(_read_scored_inventory(spark, inputs))
    return recommendations.select(
        "product_id", "abc_class", "xyz_class", *RISK_FLAGS, "recommended_action"
    )


def category_inventory_summary(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Summarize sales, damage rate and inventory priority by category."""
    return summarize_categories(_read_with_priority_level(spark, inputs, "category"))


def stock_cover_forecast(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Forecast each product's stock 14 days after the latest order, using a recursive 7-day moving average."""
    catalog = Catalog(spark, inputs, STOCK_TABLES)
    as_of_date = (
        catalog["shop_orders"]
        .agg(to_calendar_date(F.max("order_date")).cast("string"))
        .first()[0]
    )
    sales = read_sales(catalog).withColumn(
        "days_back",
        datediff(to_calendar_date(lit(as_of_date)), to_calendar_date("order_date")),
    )
    product_sales = sales.groupBy("product_id").agg(
        F.sum("quantity").alias("total_quantity_sold"),
        last_week_daily_sums("quantity", "days_back").alias("week"),
    )
    forecast_demand = aggregate(
        recursive_moving_average("week"), lit(0.0), lambda acc, x: acc + x
    )
    forecast = (
        with_pricing_metrics(catalog["products"])
        .join(
            product_sales.withColumn("forecast_demand_14d", forecast_demand),
            "product_id",
            "left",
        )
        .fillna(0, ["total_quantity_sold", "forecast_demand_14d"])
    )
    projected_stock = col("estimated_net_stock") - col("forecast_demand_14d")
    return with_stock_position(forecast, catalog["inventory"]).select(
        "product_id",
        "estimated_net_stock",
        "forecast_demand_14d",
        projected_stock.alias("projected_stock"),
        floor_at_zero(col("min_stock_level") - projected_stock).alias(
            "projected_shortage"
        ),
    )


def _read_scored_inventory(
    spark: SparkSession, inputs: InputDirs, *extra_columns: str
) -> DataFrame:
    catalog = Catalog(spark, inputs, STOCK_TABLES)
    products = catalog["products"].select(
        "product_id", *extra_columns, *NUMERIC_ATTRIBUTES
    )
    return score_inventory(
        products, monthly_sales(read_sales(catalog)), catalog["inventory"]
    )


def _read_with_priority_level(
    spark: SparkSession, inputs: InputDirs, *extra_columns: str
) -> DataFrame:
    scored = _read_scored_inventory(spark, inputs, *extra_columns)
    return segments.with_priority_level(
        scored, segments.compute_rounded_distribution(scored, "priority_score")
    )


def _recommended_action() -> Column:
    abc_class = col("abc_class")
    has_erratic_demand = col("xyz_class") == "Z"
    has_spoilage_risk = col("high_damage_flag") | col("high_perishability_flag")
    return case_when(
        (
            (abc_class == "A") & (has_erratic_demand | has_spoilage_risk),
            "Critical control",
        ),
        (abc_class == "A", "High replenishment priority"),
        (col("stock_shortage_amount") > 0, "Replenishment warning"),
        ((col("overstock_amount") > 0) & has_spoilage_risk, "Overstock risk"),
        ((abc_class == "C") & has_erratic_demand, "Low priority or rationalize"),
        (has_spoilage_risk, "Monitor spoilage"),
        otherwise="Standard control",
    )
