"""Jobs that build the product decision tables for portfolio managers and inventory planners."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from retailspark.operators.sales import build_demand_panel
from retailspark.operators.segments import priority_order
from retailspark.plans import inventory, portfolio
from retailspark.plans.clusters import (
    INVENTORY_CLUSTERS,
    PORTFOLIO_CLUSTERS,
    ClusterSettings,
    cluster_products,
)
from retailspark.plans.loading import input_quality
from retailspark.plans.sales import SALES_TABLES, read_monthly_demand
from retailspark.session import materialize, run_concurrently
from retailspark.sources.catalog import Catalog, InputDirs
from retailspark.sources.reports import ReportWriter

_TEXT_COLUMNS = ("product_name", "category", "brand")
_ATTRIBUTE_COLUMNS = (
    "product_id",
    *_TEXT_COLUMNS,
    "price",
    "mrp",
    "margin_percentage",
    "shelf_life_days",
)
_SALES_COLUMNS = ("total_quantity_sold", "total_revenue", "estimated_profit")
_DEMAND_COLUMNS = ("mean_monthly_demand", "std_monthly_demand", "demand_cv")
_DECISION_COLUMNS = (
    "abc_class",
    "xyz_class",
    "priority_score",
    "priority_level",
    "kmeans_cluster",
    "cluster_priority_rank",
    "recommended_action",
)
PORTFOLIO_COLUMNS = (
    *_ATTRIBUTE_COLUMNS,
    *_SALES_COLUMNS,
    "average_selling_price",
    "discount_rate",
    *_DEMAND_COLUMNS,
    "active_months",
    "sales_frequency_score",
    *_DECISION_COLUMNS,
)
INVENTORY_COLUMNS = (
    *_ATTRIBUTE_COLUMNS,
    "min_stock_level",
    "max_stock_level",
    *_SALES_COLUMNS,
    *_DEMAND_COLUMNS,
    "total_stock_received",
    "total_damaged_stock",
    "damage_rate",
    "estimated_net_stock",
    "stock_shortage_amount",
    "overstock_amount",
    *_DECISION_COLUMNS,
)


def portfolio_decision_job(
    spark: SparkSession, inputs: InputDirs, output: str | None = None
) -> DataFrame:
    """Assign ABC/XYZ classes, portfolio priority, cluster and action per product, and write the reports."""
    catalog = Catalog(spark, inputs, SALES_TABLES)
    monthly_demand = read_monthly_demand(catalog)
    scored = portfolio.score_portfolio(
        catalog["products"].drop(*_TEXT_COLUMNS), monthly_demand
    )
    decisions, cluster_tables = _build_decisions(
        scored, portfolio.decide_portfolio, PORTFOLIO_CLUSTERS
    )
    decisions = _join_product_details(decisions, catalog, PORTFOLIO_COLUMNS)
    ReportWriter(spark, output, "portfolio_decisions").write_csv(
        {
            **_build_input_tables(catalog, SALES_TABLES, monthly_demand),
            **_build_decision_tables(decisions),
            "abc_xyz_summary": portfolio.summarize_segments(decisions).orderBy(
                "abc_class", "xyz_class"
            ),
            "category_summary": _sort_by_priority(
                portfolio.summarize_categories(decisions)
            ),
            "priority_level_summary": _sort_by_priority(
                portfolio.summarize_levels(decisions)
            ),
            **cluster_tables,
        }
    )
    return decisions


def inventory_decision_job(
    spark: SparkSession, inputs: InputDirs, output: str | None = None
) -> DataFrame:
    """Compute stock position, ABC/XYZ classes, control priority, cluster and action per product, and write the reports."""
    catalog = Catalog(spark, inputs, inventory.STOCK_TABLES)
    monthly_demand = read_monthly_demand(catalog)
    scored = inventory.score_inventory(
        catalog["products"].drop(*_TEXT_COLUMNS), monthly_demand, catalog["inventory"]
    )
    decisions, cluster_tables = _build_decisions(
        scored, inventory.decide_inventory, INVENTORY_CLUSTERS
    )
    decisions = _join_product_details(decisions, catalog, INVENTORY_COLUMNS)
    ReportWriter(spark, output, "inventory_decisions").write_csv(
        {
            **_build_input_tables(catalog, inventory.STOCK_TABLES, monthly_demand),
            **_build_decision_tables(decisions),
            "abc_xyz_summary": inventory.summarize_segments(decisions).orderBy(
                "abc_class", "xyz_class"
            ),
            "category_summary": _sort_by_priority(
                inventory.summarize_categories(decisions)
            ),
            "priority_level_summary": _sort_by_priority(
                inventory.summarize_levels(decisions)
            ),
            **cluster_tables,
        }
    )
    return decisions


def _build_decisions(
    scored: DataFrame,
    decision_fn: Callable[[DataFrame], DataFrame],
    settings: ClusterSettings,
) -> tuple[DataFrame, Mapping[str, DataFrame]]:
    """Return the decisions joined with cluster assignments, and the cluster report tables.

    Three products still yield three clusters; with fewer, both cluster columns are null.
    """
    decisions, clusters = run_concurrently(
        scored.sparkSession,
        lambda: decision_fn(scored),
        lambda: cluster_products(scored, settings, min_products=3),
    )
    assignments = clusters.members.select(
        "product_id", "kmeans_cluster", "cluster_priority_rank"
    )
    return decisions.join(assignments, "product_id", "left"), clusters.report_tables()


def _join_product_details(
    decisions: DataFrame, catalog: Catalog, columns: Sequence[str]
) -> DataFrame:
    """Join the product text columns. Their values can be long, so this is deferred until after ranking."""
    return materialize(
        decisions.join(
            catalog["products"].select("product_id", *_TEXT_COLUMNS), "product_id"
        ).select(*columns)
    )


def _build_input_tables(
    catalog: Catalog, table_names: Sequence[str], monthly_demand: DataFrame
) -> dict[str, DataFrame]:
    return {
        "data_quality_summary": input_quality(catalog, table_names),
        "monthly_demand": build_demand_panel(catalog["products"], monthly_demand),
    }


def _build_decision_tables(decisions: DataFrame) -> dict[str, DataFrame]:
    sorted_decisions = decisions.orderBy(*priority_order())
    return {
        "decision_table": sorted_decisions,
        "top_priority_products": sorted_decisions.limit(portfolio.TOP_PRODUCT_COUNT),
    }


def _sort_by_priority(summary: DataFrame) -> DataFrame:
    return summary.orderBy(desc("avg_priority_score"))
