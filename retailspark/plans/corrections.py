"""Applying corrected and belated orders to stored tables. A run may be repeated or stopped at any point."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    xxhash64,
)

from retailspark.functions.dates import format_year_month
from retailspark.functions.numeric import checksum
from retailspark.operators.orders import get_latest_updates
from retailspark.operators.sales import (
    PANEL_COLUMNS,
    deduplicate_dated_orders,
    monthly_sales,
    build_sales_lines,
)
from retailspark.session import materialize, resolve_output_dir
from retailspark.sources.catalog import Catalog, InputDirs
from retailspark.sources.stored_table import StoredTable

UNDATED_PARTITION = "undated"


def orders_upsert(
    spark: SparkSession, inputs: InputDirs, output: str | None = None
) -> DataFrame:
    """Store the orders, merge the updates into them and return the stored table."""
    catalog = Catalog(spark, inputs, ["shop_orders", "order_updates"])
    table = insert_missing_orders(
        catalog["shop_orders"],
        f"{resolve_output_dir(spark, output, 'orders_upsert')}/orders",
    )
    merge_order_updates(table, catalog["order_updates"])
    return table.read().drop("order_month")


def monthly_sales_refresh(
    spark: SparkSession, inputs: InputDirs, output: str | None = None
) -> DataFrame:
    """Store monthly product sales, rebuild the months whose orders or lines have changed, and return the table."""
    catalog = Catalog(spark, inputs, ["shop_orders", "order_items", "order_updates"])
    orders = catalog["shop_orders"]
    items = catalog["order_items"]
    initial = _monthly_sales_with_checksum(orders, items)
    path = f"{resolve_output_dir(spark, output, 'monthly_sales_refresh')}/monthly_sales"
    table = StoredTable(spark, path, initial.schema, "order_month")
    table.create_if_absent(initial)
    refresh_monthly_sales(table, orders, items, catalog["order_updates"])
    return table.read().drop("lines_checksum")


def insert_missing_orders(orders: DataFrame, path: str) -> StoredTable:
    """The order table at ``path``, partitioned by month, after adding those of ``orders`` that it lacks."""
    rows = orders.distinct().withColumns(
        {"last_update_id": lit(None).cast("bigint"), "order_month": _month_partition()}
    )
    table = StoredTable(orders.sparkSession, path, rows.schema, "order_month")
    if not table.create_if_absent(rows):
        table.upsert(
            materialize(rows.join(table.read(), "order_id", "left_anti")), ["order_id"]
        )
    return table


def merge_order_updates(table: StoredTable, updates: DataFrame) -> None:
    """Apply the updates that are newer than the stored rows, so batches may come in any order."""
    # Narrowing the table to the updated orders first spares it a shuffle when the batch is small.
    stored = table.read().join(
        updates.select("order_id").distinct(), "order_id", "left_semi"
    )
    stored = stored.selectExpr(
        "order_id", "last_update_id AS stored_update_id", "order_month AS stored_month"
    )
    changes = materialize(
        get_latest_updates(updates)
        .join(stored, "order_id", "left")
        .filter(
            col("stored_update_id").isNull()
            | (col("update_id") > col("stored_update_id"))
        )
        .withColumns(
            {"last_update_id": col("update_id"), "order_month": _month_partition()}
        )
    )
    old_and_new = explode(array_compact(array("stored_month", "order_month"))).alias(
        "order_month"
    )
    table.upsert(
        changes, ["order_id"], table.partitions_of(changes.select(old_and_new))
    )


def refresh_monthly_sales(
    table: StoredTable, orders: DataFrame, items: DataFrame, updates: DataFrame
) -> None:
    """Rebuild the months whose sales lines differ from those stored. ``updates`` are all updates so far.

    Every stored row keeps a checksum of its lines. Summed per month and held against the input, it shows
    moved, new and withdrawn orders and lines alike. Finding them shuffles one number per order, not the lines.
    """
    newest = get_latest_updates(updates).select("order_id", "order_date")
    current = (
        orders.select(*newest.columns)
        .join(newest, "order_id", "left_anti")
        .unionByName(newest)
    )
    current = materialize(deduplicate_dated_orders(current))
    by_order = (
        _hash_product_lines(items)
        .groupBy("order_id")
        .agg(checksum("line_hash").alias("lines_checksum"))
    )
    wanted, stored = (
        dict(rows.groupBy("order_month").agg(checksum("lines_checksum")).collect())
        for rows in (
            by_order.join(current, "order_id").withColumn(
                "order_month", _month_partition()
            ),
            table.read(),
        )
    )
    affected = sorted(
        month
        for month in wanted.keys() | stored.keys()
        if wanted.get(month) != stored.get(month)
    )
    table.replace_partitions(
        affected,
        _monthly_sales_with_checksum(
            current.filter(_month_partition().isin(*affected)), items
        ),
    )


def _month_partition() -> Column:
    return coalesce(format_year_month("order_date"), lit(UNDATED_PARTITION))


def _hash_product_lines(items: DataFrame) -> DataFrame:
    # A hash passes over nulls, so without the flag a lone quantity and a lone price could hash alike.
    line_hash = xxhash64(*items.columns, col("quantity").isNull())
    return items.filter(col("product_id").isNotNull()).withColumn(
        "line_hash", line_hash
    )


def _monthly_sales_with_checksum(orders: DataFrame, items: DataFrame) -> DataFrame:
    monthly = monthly_sales(
        build_sales_lines(orders, _hash_product_lines(items)),
        checksum("line_hash").alias("lines_checksum"),
    )
    return monthly.select(*PANEL_COLUMNS, "lines_checksum")
