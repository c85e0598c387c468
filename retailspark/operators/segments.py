"""ABC/XYZ classification, weighted priority scores and priority levels."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
)

from retailspark.functions.numeric import (
    as_double,
    floor_at_zero,
    min_max_scale,
    divide_or_zero,
    round_for_ranking,
)
from retailspark.functions.rules import case_when
from retailspark.operators.ranking import Distribution, with_running_totals

# Maximum cumulative revenue share, in percent, for classes A and B.
ABC_LIMITS = {"A": 80, "B": 95}
# Maximum demand variability percentile for classes X and Y.
XYZ_LIMITS = {"X": 1 / 3, "Y": 2 / 3}
# Exclusive lower bound on the score percentile for each priority level above 'Low'.
PRIORITY_LIMITS = {"Critical": 0.75, "High": 0.50, "Medium": 0.25}


class Criterion(NamedTuple):
    """A weighted term of a priority score."""

    column: str
    weight: float
    lower_is_better: bool = False


def with_abc_class(products: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add revenue shares and the ABC class. If total revenue is not positive, every product is 'C'.

    Thresholds are compared using exact amounts, so a cumulative share of exactly 80% is always 'A'.
    """
    order_by = [desc("total_revenue"), "product_id"]
    ranked = with_running_totals(
        products, order_by, {"_earned": "total_revenue"}, partition_by
    )
    running_total = col("_earned")
    total = floor_at_zero("_earned_total")
    class_rules = [
        ((total > 0) & (running_total * 100 <= total * limit), name)
        for name, limit in ABC_LIMITS.items()
    ]
    return ranked.withColumns(
        {
            "revenue_share": divide_or_zero("total_revenue", total),
            "cumulative_revenue_share": divide_or_zero(running_total, total),
            "abc_class": case_when(*class_rules, otherwise="C"),
        }
    ).drop("_earned", "_earned_total")


def compute_rounded_distribution(products: DataFrame, *columns: str) -> Distribution:
    """Compute the distribution of the rounded product metrics used to assign classes, levels and quartiles."""
    return Distribution(products, {name: round_for_ranking(name) for name in columns})


def with_xyz_class(products: DataFrame, distribution: Distribution) -> DataFrame:
    """Add ``cv_percentile`` and the XYZ class. The third of products with the least variable demand is 'X'."""
    ranked = distribution.with_percentile(products, "demand_cv", "cv_percentile")
    class_rules = [
        (col("cv_percentile") <= limit, name) for name, limit in XYZ_LIMITS.items()
    ]
    return ranked.withColumn("xyz_class", case_when(*class_rules, otherwise="Z"))


def with_priority_score(
    products: DataFrame, criteria: Sequence[Criterion]
) -> DataFrame:
    """Add ``priority_score``, the weighted sum of the criteria, each min-max scaled to 0..1 over all products."""
    values = [as_double(criterion.column) for criterion in criteria]
    ranges = products.agg(
        *[array(F.min(value), F.max(value)) for value in values]
    ).first()
    score = lit(0.0)
    for criterion, (min_value, max_value) in zip(criteria, ranges):
        scaled = min_max_scale(criterion.column, min_value, max_value)
        score += criterion.weight * (
            1 - scaled if criterion.lower_is_better else scaled
        )
    return products.withColumn("priority_score", score)


def with_priority_level(products: DataFrame, distribution: Distribution) -> DataFrame:
    """Add ``priority_level`` based on the priority score's quartile across all products."""
    ranked = distribution.with_percentile(products, "priority_score", "_percentile")
    level_rules = [
        (col("_percentile") > limit, name) for name, limit in PRIORITY_LIMITS.items()
    ]
    return ranked.withColumn(
        "priority_level", case_when(*level_rules, otherwise="Low")
    ).drop("_percentile")


def priority_order() -> list[Column]:
    """Return the sort keys for product review: score and revenue descending, with ties broken by product id."""
    return [
        round_for_ranking("priority_score").desc(),
        desc("total_revenue"),
        asc("product_id"),
    ]


def top_by_priority(products: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products in priority order, numbered by ``priority_rank``."""
    entry = struct(
        (-round_for_ranking("priority_score")).alias("score"),
        (-col("total_revenue")).alias("revenue"),
        "product_id",
        struct(*products.columns).alias("product"),
    )
    top_products = products.orderBy(*priority_order()).limit(n)
    ranked = top_products.agg(sort_array(collect_list(entry)).alias("entries")).select(
        posexplode("entries")
    )
    return ranked.select((col("pos") + 1).alias("priority_rank"), "col.product.*")
