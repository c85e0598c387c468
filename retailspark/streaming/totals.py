"""Running totals: sales per store and day, sales per product and month, and stock alerts."""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from retailspark.functions.dates import to_calendar_date, format_year_month
from retailspark.functions.numeric import as_money, checksum, zero_if_null
from retailspark.functions.rules import delayed_flag
from retailspark.operators.products import with_stock_gaps
from retailspark.operators.sales import revenue_sum, build_sales_lines
from retailspark.session import materialize, resolve_output_dir
from retailspark.sources import files
from retailspark.sources.catalog import Catalog, InputDirs
from retailspark.sources.stored_table import StoredTable
from retailspark.streaming.runner import MicroBatch, deduplicate_stream, for_each_batch

# By default, a new stock table gets one bucket per this many products, clamped to the bounds below.
PRODUCTS_PER_BUCKET = 1_000
MIN_BUCKETS, MAX_BUCKETS = 8, 4_096

_SALES_SCHEMA = """
    product_id bigint, order_month string, monthly_quantity bigint, monthly_revenue decimal(18,2),
    monthly_order_lines bigint, monthly_orders bigint, last_batch bigint
"""
_STOCK_SCHEMA = (
    "product_id bigint, bucket string, estimated_net_stock bigint, last_batch bigint"
)


def stream_store_daily_totals(
    spark: SparkSession,
    inputs: InputDirs,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each store's daily revenue, orders and late deliveries from the order stream."""
    orders = (
        Catalog(spark, inputs)
        .stream("shop_orders", files_per_batch)
        .dropna(subset=["store_id", "order_date"])
    )
    orders = orders.select(
        "order_id",
        "store_id",
        to_calendar_date("order_date").alias("order_day"),
        "order_total_clean",
        delayed_flag().alias("delayed"),
    )
    totals = (
        deduplicate_stream(orders, "order_id")
        .groupBy("store_id", "order_day")
        .agg(
            as_money(zero_if_null(F.sum("order_total_clean"))).alias("daily_revenue"),
            count("*").alias("daily_orders"),
            F.sum("delayed").alias("delayed_orders"),
        )
        .withColumn("order_month", format_year_month("order_day"))
    )
    output_dir = resolve_output_dir(spark, output, "store_daily_totals")
    table = StoredTable(
        spark, f"{output_dir}/store_daily_totals", totals.schema, "order_month"
    )
    table.create_if_absent()
    for_each_batch(
        totals,
        output_dir,
        lambda batch: table.upsert(batch.rows, ["store_id", "order_day"]),
        "update",
    )
    return table.read().drop("order_month")


def stream_monthly_sales(
    spark: SparkSession,
    inputs: InputDirs,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update monthly product sales from streamed order lines, whose orders must already be stored.

    Distinct counts are not additive across batches, so the stream emits one marker row per product and order.
    """
    catalog = Catalog(spark, inputs, ["shop_orders", "order_items"])
    items = catalog.stream("order_items", files_per_batch).filter(
        col("product_id").isNotNull()
    )
    order_markers = deduplicate_stream(
        items.select("order_id", "product_id"), "order_id", "product_id"
    )
    events = items.withColumn("is_line", lit(True)).unionByName(
        order_markers.withColumn("is_line", lit(False)), allowMissingColumns=True
    )
    output_dir = resolve_output_dir(spark, output, "monthly_sales")
    table = StoredTable(
        spark,
        f"{output_dir}/monthly_sales",
        StructType.fromDDL(_SALES_SCHEMA),
        "order_month",
    )
    table.create_if_absent()

    def process_batch(batch: MicroBatch) -> None:
        lines = build_sales_lines(batch.narrow(catalog["shop_orders"]), batch.rows)
        increments = lines.groupBy("product_id", "month").agg(
            F.sum("quantity").alias("monthly_quantity"),
            revenue_sum().alias("monthly_revenue"),
            count_if("is_line").alias("monthly_order_lines"),
            count_if(~col("is_line")).alias("monthly_orders"),
        )
        _upsert_increments(
            table,
            increments.withColumn("order_month", format_year_month("month")),
            batch.number,
        )

    for_each_batch(events, output_dir, process_batch)
    return table.read().drop("last_batch")


def stream_stock_alerts(
    spark: SparkSession,
    inputs: InputDirs,
    output: str | None = None,
    files_per_batch: int | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Incrementally update under- and overstock alerts from the stock receipt and order line streams.

    Products are hash-partitioned into ``n_buckets`` buckets; the first run persists that count. Each batch rewrites
    only the affected buckets. Each run also recomputes buckets whose products or stock limits changed since the last.
    """
    catalog = Catalog(
        spark, inputs, ["products", "shop_orders", "order_items", "inventory"]
    )
    usable_units = zero_if_null("stock_received").cast("bigint") - zero_if_null(
        "damaged_stock"
    )
    receipts = catalog.stream("inventory", files_per_batch).select(
        "product_id", usable_units.alias("units")
    )
    events = receipts.unionByName(
        catalog.stream("order_items", files_per_batch), allowMissingColumns=True
    )

    output_dir = resolve_output_dir(spark, output, "stock_alerts")
    bucket = _get_bucket_column(
        catalog["products"], f"{output_dir}/settings.json", n_buckets
    )
    limits = catalog["products"].select(
        "product_id", "min_stock_level", "max_stock_level", bucket
    )
    stock = StoredTable(
        spark, f"{output_dir}/net_stock", StructType.fromDDL(_STOCK_SCHEMA), "bucket"
    )
    stock.create_if_absent()
    alerts = StoredTable(
        spark,
        f"{output_dir}/stock_alerts",
        _compute_stock_alerts(limits, stock.read()).schema,
        "bucket",
    )
    alerts.create_if_absent()

    def recompute_alerts(buckets: list[str]) -> None:
        alerts.replace_partitions(
            buckets,
            _compute_stock_alerts(
                limits.filter(col("bucket").isin(buckets)), stock.read(buckets)
            ),
        )

    def process_batch(batch: MicroBatch) -> None:
        # Receipts have no order_id, so the join drops them; union them back in unchanged.
        sales_lines = build_sales_lines(
            batch.narrow(catalog["shop_orders"]), batch.rows
        )
        movements = sales_lines.select(
            "product_id", (-col("quantity").cast("bigint")).alias("units")
        ).unionByName(
            batch.rows.filter(col("units").isNotNull()).select("product_id", "units")
        )
        increments = movements.groupBy("product_id").agg(
            F.sum("units").alias("estimated_net_stock")
        )
        recompute_alerts(
            _upsert_increments(stock, increments.select("*", bucket), batch.number)
        )

    _recompute_changed_buckets(
        limits, f"{output_dir}/catalogue_checksums.json", recompute_alerts
    )
    for_each_batch(events, output_dir, process_batch)
    return alerts.read().drop("bucket")


def _get_bucket_column(
    products: DataFrame, path: str, requested_buckets: int | None
) -> Column:
    """Return the product ``bucket`` column, using the bucket count that the first run persists at ``path``."""
    spark = products.sparkSession
    settings = files.read_json_metadata(spark, path, {})
    if not settings:
        default_buckets = min(
            max(math.ceil(products.count() / PRODUCTS_PER_BUCKET), MIN_BUCKETS),
            MAX_BUCKETS,
        )
        settings = {"n_buckets": requested_buckets or default_buckets}
        files.write_metadata_file(spark, path, json.dumps(settings))
    if requested_buckets not in (None, settings["n_buckets"]):
        raise ValueError(
            f"The stored tables have {settings['n_buckets']} buckets; use a new folder for {requested_buckets}."
        )
    return (
        pmod(xxhash64("product_id"), lit(settings["n_buckets"]))
        .cast("string")
        .alias("bucket")
    )


def _recompute_changed_buckets(
    limits: DataFrame, path: str, recompute: Callable[[list[str]], None]
) -> None:
    """Recompute the buckets whose checksum differs from the one stored at ``path``."""
    spark = limits.sparkSession
    row_hash = xxhash64(
        "product_id", zero_if_null("min_stock_level"), zero_if_null("max_stock_level")
    )
    current = dict(
        limits.groupBy("bucket").agg(checksum(row_hash).cast("string")).collect()
    )
    stored = files.read_json_metadata(spark, path, {})
    if changed := sorted({bucket for bucket, _ in current.items() ^ stored.items()}):
        files.write_metadata_file(
            spark, path, json.dumps(stored | dict.fromkeys(changed, "changing"))
        )
        recompute(changed)
        files.write_metadata_file(spark, path, json.dumps(current))


def _upsert_increments(
    table: StoredTable, increments: DataFrame, batch_id: int
) -> list[str]:
    """Idempotently add a batch's per-product increments to the table and return the affected partitions."""
    increments = materialize(
        increments.withColumn("last_batch", lit(batch_id)).select(*table.schema.names)
    )
    partitions = table.partitions_of(increments)
    stored = table.read(partitions)
    if not stored.filter(col("last_batch") >= batch_id).isEmpty():
        return partitions
    key_columns = ["product_id", table.partition_column]
    aggregations = [
        (F.max if field.name == "last_batch" else F.sum)(field.name)
        .cast(field.dataType)
        .alias(field.name)
        for field in table.schema
        if field.name not in key_columns
    ]
    table.replace_partitions(
        partitions,
        stored.unionByName(increments).groupBy(*key_columns).agg(*aggregations),
    )
    return partitions


def _compute_stock_alerts(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Return under- and overstocked products. Those absent from both streams have zero stock and can still alert."""
    levels = products.join(stock.drop("bucket"), "product_id", "left").fillna(
        0, ["estimated_net_stock"]
    )
    alerts = with_stock_gaps(levels).filter(
        "stock_shortage_amount > 0 OR overstock_amount > 0"
    )
    return alerts.select(
        "product_id",
        "estimated_net_stock",
        "stock_shortage_amount",
        "overstock_amount",
        "bucket",
    )
