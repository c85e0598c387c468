"""Roll-ups of the product decision tables by segment, category, level or cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from retailspark.functions.numeric import as_double, as_money

# Maps each supported average metric to its source column.
MEAN_SOURCE_COLUMNS = {
    "avg_revenue": "total_revenue",
    "avg_quantity_sold": "total_quantity_sold",
    "avg_profit": "estimated_profit",
    "avg_margin": "margin_percentage",
    "avg_discount_rate": "discount_rate",
    "avg_damage_rate": "damage_rate",
    "avg_demand_cv": "demand_cv",
    "avg_shelf_life_days": "shelf_life_days",
    "avg_priority_score": "priority_score",
}


def summarize_products(
    products: DataFrame, group_by: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute ``n_products`` and the given metrics per group. Products with a null grouping key are dropped."""
    aggregates = [_aggregate_metric(name).alias(name) for name in metrics]
    return (
        products.dropna(subset=list(group_by))
        .groupBy(*group_by)
        .agg(count("*").alias("n_products"), *aggregates)
    )


def _aggregate_metric(name: str) -> Column:
    match name:
        case "total_revenue":
            return as_money(F.sum("total_revenue"))
        case "total_quantity_sold":
            return F.sum("total_quantity_sold")
        case "total_profit":
            return F.sum("estimated_profit")
        case "critical_products":
            return count_if(col("priority_level") == "Critical")
        case _:
            return avg(as_double(MEAN_SOURCE_COLUMNS[name]))
