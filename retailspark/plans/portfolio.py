"""Product portfolio analysis: ABC-XYZ classification, priority scoring and recommended actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from retailspark.functions.numeric import as_double, log_scale, round_for_ranking
from retailspark.functions.rules import case_when
from retailspark.operators import segments
from retailspark.operators.products import (
    NUMERIC_ATTRIBUTES,
    with_pricing_metrics,
    estimate_profit,
    with_demand_profile,
    with_sales_totals,
)
from retailspark.operators.profiling import histogram
from retailspark.operators.ranking import Distribution
from retailspark.operators.sales import monthly_sales, revenue_sum
from retailspark.operators.segments import Criterion
from retailspark.operators.summaries import summarize_products
from retailspark.plans.sales import SALES_TABLES, read_sales
from retailspark.session import materialize, run_concurrently
from retailspark.sources.catalog import Catalog, InputDirs

TOP_PRODUCT_COUNT = 30
HISTOGRAM_BINS = 20

# Priority score weights. Sales metrics are log-scaled so that one outlier does not compress the other scores.
CRITERIA = (
    Criterion("log_revenue", 0.30),
    Criterion("log_profit", 0.25),
    Criterion("log_quantity", 0.20),
    Criterion("demand_cv", 0.10, lower_is_better=True),
    Criterion("shelf_life_days", 0.10, lower_is_better=True),
    Criterion("margin_percentage", 0.05),
)

# Columns used for percentile ranks, and columns whose quartiles are thresholds in the action rules.
PERCENTILE_COLUMNS = ("demand_cv", "priority_score")
QUARTILE_COLUMNS = (
    "margin_percentage",
    "shelf_life_days",
    "discount_rate",
    "total_revenue",
)

ABC_COLUMNS = (
    "product_id",
    "total_revenue",
    "revenue_share",
    "cumulative_revenue_share",
    "abc_class",
)


def compute_product_metrics(products: DataFrame, monthly_sales: DataFrame) -> DataFrame:
    """Add pricing, sales, demand and profit metrics to each product."""
    metrics = with_demand_profile(with_pricing_metrics(products), monthly_sales)
    return metrics.withColumn(
        "estimated_profit", estimate_profit("total_revenue")
    ).withColumns(
        {
            "log_revenue": log_scale("total_revenue"),
            "log_profit": log_scale("estimated_profit"),
            "log_quantity": log_scale("total_quantity_sold"),
        }
    )


def score_portfolio(products: DataFrame, monthly_sales: DataFrame) -> DataFrame:
    """Compute product metrics and add the portfolio priority score."""
    return segments.with_priority_score(
        materialize(compute_product_metrics(products, monthly_sales)), CRITERIA
    )


def decide_portfolio(scored: DataFrame) -> DataFrame:
    """Add the ABC and XYZ classes, priority level and recommended action to scored products."""
    classified, distribution = run_concurrently(
        scored.sparkSession,
        lambda: segments.with_abc_class(scored),
        lambda: segments.compute_rounded_distribution(
            scored, *PERCENTILE_COLUMNS, *QUARTILE_COLUMNS
        ),
    )
    classified = segments.with_priority_level(
        segments.with_xyz_class(classified, distribution), distribution
    )
    return classified.withColumn(
        "recommended_action", _recommended_action(distribution)
    )


def summarize_segments(products: DataFrame) -> DataFrame:
    """Aggregate product count, sales, profit and priority by ABC-XYZ segment."""
    metrics = [
        "total_revenue",
        "total_quantity_sold",
        "avg_profit",
        "avg_demand_cv",
        "avg_priority_score",
    ]
    return summarize_products(products, ["abc_class", "xyz_class"], metrics)


def summarize_categories(products: DataFrame) -> DataFrame:
    """Aggregate sales, profit, pricing and priority by category."""
    totals = ["total_revenue", "total_quantity_sold", "total_profit"]
    means = ["avg_margin", "avg_discount_rate", "avg_demand_cv", "avg_priority_score"]
    return summarize_products(
        products, ["category"], [*totals, *means, "critical_products"]
    )


def summarize_levels(products: DataFrame) -> DataFrame:
    """Aggregate product count and average metrics by priority level."""
    metrics = ["avg_revenue", "avg_quantity_sold", "avg_profit", "avg_priority_score"]
    return summarize_products(products, ["priority_level"], metrics)


def read_scored_portfolio(
    spark: SparkSession, inputs: InputDirs, *text_columns: str
) -> DataFrame:
    """Read and score products, keeping only the requested text columns."""
    catalog = Catalog(spark, inputs, SALES_TABLES)
    products = catalog["products"].select(
        "product_id", *text_columns, *NUMERIC_ATTRIBUTES
    )
    return score_portfolio(products, monthly_sales(read_sales(catalog)))


def abc_classes(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Classify products by cumulative revenue share: A (first 80%), B (next 15%) or C (the rest)."""
    catalog = Catalog(spark, inputs, SALES_TABLES)
    revenues = with_sales_totals(catalog["products"], read_sales(catalog)).select(
        "product_id", "total_revenue"
    )
    return segments.with_abc_class(revenues).select(*ABC_COLUMNS)


def store_abc_classes(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Assign ABC classes to the catalogue products sold in each store, by share of store revenue."""
    catalog = Catalog(spark, inputs, SALES_TABLES)
    revenues = (
        read_sales(catalog, "store_id")
        .filter(col("store_id").isNotNull())
        .groupBy("store_id", "product_id")
        .agg(revenue_sum().alias("total_revenue"))
        .join(catalog["products"].select("product_id"), "product_id")
    )
    return segments.with_abc_class(revenues, ["store_id"]).select(
        "store_id", *ABC_COLUMNS
    )


def xyz_classes(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Classify products as X, Y or Z by monthly demand variability; products with no sales count as stable."""
    catalog = Catalog(spark, inputs, SALES_TABLES)
    demand = with_demand_profile(
        catalog["products"], monthly_sales(read_sales(catalog))
    )
    classified = segments.with_xyz_class(
        demand, segments.compute_rounded_distribution(demand, "demand_cv")
    )
    return classified.select("product_id", "demand_cv", "cv_percentile", "xyz_class")


def portfolio_priority(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Return each product's weighted priority score and quartile-based priority level."""
    return _read_with_priority_level(spark, inputs).select(
        "product_id", "priority_score", "priority_level"
    )


def portfolio_actions(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Recommend one action per product based on its ABC-XYZ classes, margin, shelf life, discount and revenue."""
    decisions = decide_portfolio(
        read_scored_portfolio(spark, inputs).select(
            "product_id", *PERCENTILE_COLUMNS, *QUARTILE_COLUMNS
        )
    )
    return decisions.select(
        "product_id", "abc_class", "xyz_class", "recommended_action"
    )


def portfolio_quartiles(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Return the quartiles of the metrics used in the action rules: margin, shelf life, discount and revenue."""
    catalog = Catalog(spark, inputs, SALES_TABLES)
    products = with_sales_totals(
        with_pricing_metrics(catalog["products"]), read_sales(catalog)
    )
    quartiles = {"lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75}
    return segments.compute_rounded_distribution(products, *QUARTILE_COLUMNS).quantiles(
        quartiles
    )


def top_priority_products(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Return the top 30 products by priority score."""
    scored = read_scored_portfolio(spark, inputs, "product_name", "category")
    decisions = decide_portfolio(
        scored.select(
            "product_id",
            "product_name",
            "category",
            *PERCENTILE_COLUMNS,
            *QUARTILE_COLUMNS,
        )
    )
    output_columns = (
        "product_name",
        "category",
        "total_revenue",
        "priority_score",
        "abc_class",
        "xyz_class",
    )
    top_products = segments.top_by_priority(
        decisions.select("product_id", *output_columns, "recommended_action"),
        TOP_PRODUCT_COUNT,
    )
    return top_products.select(
        "product_id", "priority_rank", *output_columns, "recommended_action"
    )


def category_portfolio_summary(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Summarize sales, profit, pricing and priority by category."""
    return summarize_categories(_read_with_priority_level(spark, inputs, "category"))


def priority_level_summary(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Summarize product count, average sales and average profit by priority level."""
    return summarize_levels(_read_with_priority_level(spark, inputs))


def abc_xyz_summary(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Summarize product count, sales, profit and priority for each non-empty ABC-XYZ segment."""
    return summarize_segments(_read_with_abc_xyz_classes(spark, inputs))


def abc_xyz_matrix(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Return a 3x3 crosstab of product counts by ABC and XYZ class, including zero counts."""

    def build_row(abc_class: str) -> Column:
        in_abc_class = col("abc_class") == abc_class
        counts = [
            count_if(in_abc_class & (col("xyz_class") == xyz)).alias(
                f"{xyz.lower()}_products"
            )
            for xyz in "XYZ"
        ]
        return struct(lit(abc_class).alias("abc_class"), *counts)

    return (
        _read_with_abc_xyz_classes(spark, inputs)
        .agg(array(*map(build_row, "ABC")).alias("rows"))
        .select(inline("rows"))
    )


def priority_score_histogram(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    """Return a histogram of priority scores with 20 equal-width bins."""
    return histogram(
        read_scored_portfolio(spark, inputs),
        "priority_score",
        HISTOGRAM_BINS,
        "n_products",
    )


def _read_with_priority_level(
    spark: SparkSession, inputs: InputDirs, *text_columns: str
) -> DataFrame:
    scored = read_scored_portfolio(spark, inputs, *text_columns)
    return segments.with_priority_level(
        scored, segments.compute_rounded_distribution(scored, "priority_score")
    )


def _read_with_abc_xyz_classes(spark: SparkSession, inputs: InputDirs) -> DataFrame:
    metrics = (
        "total_revenue",
        "total_quantity_sold",
        "estimated_profit",
        "demand_cv",
        "priority_score",
    )
    scored = read_scored_portfolio(spark, inputs).select("product_id", *metrics)
    classified, distribution = run_concurrently(
        spark,
        lambda: segments.with_abc_class(scored),
        lambda: segments.compute_rounded_distribution(scored, "demand_cv"),
    )
    return segments.with_xyz_class(classified, distribution)


def _recommended_action(distribution: Distribution) -> Column:
    lower, upper = distribution.quantile_values(0.25, 0.75)
    high_margin = round_for_ranking("margin_percentage") >= upper["margin_percentage"]
    high_discount = round_for_ranking("discount_rate") >= upper["discount_rate"]
    short_shelf_life = col("shelf_life_days") <= lower["shelf_life_days"]
    low_revenue = as_double("total_revenue") <= lower["total_revenue"]
    abc, xyz = col("abc_class"), col("xyz_class")
    return case_when(
        ((abc == "A") & (xyz == "X"), "Core product"),
        (abc == "A", "High-value volatile product"),
        ((abc == "B") & high_margin, "Growth candidate"),
        ((abc == "C") & (xyz == "Z"), "Review candidate"),
        ((abc == "B") & short_shelf_life, "Shelf-life attention"),
        (high_discount & low_revenue, "Pricing review"),
        (abc == "C", "Low contribution"),
        otherwise="Standard management",
    )
