"""Order-level transformations: the master table, late-delivery features, the stratified split and updates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    hour,
    lit,
    month,
    rint,
    row_number,
    struct,
    weekday,
    when,
    xxhash64,
)

from retailspark.functions.dates import (
    to_calendar_date,
    minutes_between,
    part_of_day,
    weekend_flag,
)
from retailspark.functions.numeric import as_double
from retailspark.functions.rules import delayed_flag
from retailspark.operators.ranking import Distribution, with_row_number
from retailspark.sources.schemas import require_columns

UNKNOWN = "Unknown"
TEST_FRACTION = 0.2

# Features available at order time. Delivery lateness and delay reasons are only known later, so they are excluded.
DELIVERY_NUMERIC_FEATURES = (
    "order_total_clean",
    "distance_km",
    "quantity",
    "unit_price",
    "price",
    "mrp",
    "margin_percentage",
    "shelf_life_days",
    "lifetime_total_orders",
    "lifetime_avg_order_value",
    "order_hour",
    "day_of_week",
    "month",
    "is_weekend",
    "promised_minutes",
)
DELIVERY_CATEGORICAL_FEATURES = (
    "payment_method",
    "category",
    "customer_segment",
    "part_of_day",
)

# Source columns whose names would be misleading after the join.
JOIN_COLUMN_RENAMES = {
    "order_total": "order_total_raw",
    "total_orders": "lifetime_total_orders",
    "avg_order_value": "lifetime_avg_order_value",
    "delivery_time_minutes": "lateness_minutes",
}


def order_timing_columns() -> dict[str, Column]:
    """Return expressions for an order's time features and its ``delayed`` flag."""
    day = to_calendar_date("order_date")
    return {
        "order_day": day,
        "order_hour": hour("order_date"),
        "day_of_week": weekday(day),
        "month": month(day),
        "is_weekend": weekend_flag(day),
        "promised_minutes": minutes_between("order_date", "promised_delivery_time"),
        "part_of_day": part_of_day("order_date"),
        "delayed": delayed_flag(),
    }


def build_order_master(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    deliveries: DataFrame,
) -> DataFrame:
    """Join each order line to its order, product, customer and delivery; an order without lines gets one row.

    Spark cannot split a skewed key on the nullable side of an outer join. Orders without lines therefore get
    a placeholder line, so orders and lines can use an inner join, which Spark can split. That join runs last,
    so the wide order rows are shuffled once per order rather than once per line.
    """
    placeholder_lines = orders.select("order_id").distinct()
    placeholder_lines = placeholder_lines.join(
        items.select("order_id").distinct(), "order_id", "left_anti"
    )
    # Repartition by order_id so that deduplication and the deliveries join share one shuffle.
    unique_orders, unique_deliveries = (
        df.repartition("order_id").distinct() for df in (orders, deliveries)
    )
    enriched_orders = unique_orders.join(unique_deliveries, "order_id", "left").join(
        customers, "customer_id", "left"
    )
    master = (
        items.unionByName(placeholder_lines, allowMissingColumns=True)
        .join(products, "product_id", "left")
        .join(enriched_orders, "order_id")
    )
    columns = dict.fromkeys(
        name
        for df in (orders, items, products, customers, deliveries)
        for name in df.columns
    )
    return (
        master.select(*columns)
        .withColumnsRenamed(JOIN_COLUMN_RENAMES)
        .withColumns(order_timing_columns())
    )


def select_primary_lines(items: DataFrame) -> DataFrame:
    """Select one line per order by highest unit price, breaking ties by highest quantity, then product id."""
    primary = items.groupBy("order_id").agg(
        F.max(struct("unit_price", "quantity", "product_id")).alias("line")
    )
    return primary.select("order_id", "line.*")


def build_raw_delivery_features(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    deliveries: DataFrame,
) -> DataFrame:
    """Build the ``delayed`` flag and features before imputation. ``orders`` must already be deduplicated."""
    joined = (
        orders.join(select_primary_lines(items), "order_id", "left")
        .join(
            deliveries.groupBy("order_id").agg(
                F.max("distance_km").alias("distance_km")
            ),
            "order_id",
            "left",
        )
        .join(products, "product_id", "left")
        .join(customers, "customer_id", "left")
        .withColumnsRenamed(JOIN_COLUMN_RENAMES)
        .withColumns(order_timing_columns())
    )
    require_columns(
        joined,
        DELIVERY_NUMERIC_FEATURES + DELIVERY_CATEGORICAL_FEATURES,
        "delivery features",
    )
    numeric_cols = [as_double(name).alias(name) for name in DELIVERY_NUMERIC_FEATURES]
    return joined.select(
        "order_id", "delayed", *numeric_cols, *DELIVERY_CATEGORICAL_FEATURES
    )


def compute_feature_medians(features: DataFrame) -> dict[str, float]:
    """Return the exact median of each numeric delivery feature, or 0 if the feature is entirely null."""
    (medians,) = Distribution(
        features, {name: name for name in DELIVERY_NUMERIC_FEATURES}
    ).quantile_values(0.5)
    return {name: median or 0.0 for name, median in medians.items()}


def impute_features(features: DataFrame, medians: Mapping[str, float]) -> DataFrame:
    """Fill missing numeric features with their medians and missing categorical features with 'Unknown'."""
    return features.fillna(
        {**medians, **dict.fromkeys(DELIVERY_CATEGORICAL_FEATURES, UNKNOWN)}
    )


def with_stratified_split(orders: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``split``, assigning 20% of each ``delayed`` class (rounded to the nearest order) to 'test'.

    Orders are sampled by a hash of their id, so the split is deterministic regardless of row order or task retries.
    """
    ranked = with_row_number(
        orders, [xxhash64("order_id", lit(seed)), "order_id"], "_draw", ["delayed"]
    )
    is_test = col("_draw") <= rint(col("_draw_total") * TEST_FRACTION)
    return ranked.withColumn("split", when(is_test, "test").otherwise("train")).drop(
        "_draw", "_draw_total"
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the update with the highest ``update_id`` for each order.

    Spark keeps only one row per order in each task before the shuffle.
    """
    latest_first = Window.partitionBy("order_id").orderBy(desc("update_id"))
    return (
        updates.withColumn("_age", row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )
