"""Declared schemas of the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

MONEY_TYPE = "decimal(18,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

ORDER_COLUMNS = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "order_date": TIMESTAMP_TYPE,
    "promised_delivery_time": TIMESTAMP_TYPE,
    "actual_delivery_time": TIMESTAMP_TYPE,
    "delivery_status": "string",
    "order_total": MONEY_TYPE,
    "order_total_clean": MONEY_TYPE,
    "payment_method": "string",
    "store_id": "bigint",
    "delivery_partner_id": "bigint",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "products": {
        "product_id": "bigint",
        "product_name": "string",
        "category": "string",
        "brand": "string",
        "price": MONEY_TYPE,
        "mrp": MONEY_TYPE,
        "margin_percentage": "double",
        "shelf_life_days": "int",
        "min_stock_level": "int",
        "max_stock_level": "int",
    },
    "customer_profiles": {
        "customer_id": "bigint",
        "customer_segment": "string",
        "total_orders": "int",
        "avg_order_value": MONEY_TYPE,
    },
    "shop_orders": ORDER_COLUMNS,
    "order_updates": {"update_id": "bigint", **ORDER_COLUMNS},
    "order_items": {
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "unit_price": MONEY_TYPE,
    },
    "deliveries": {
        "order_id": "bigint",
        "distance_km": "double",
        "delivery_time_minutes": "double",
        "reasons_if_delayed": "string",
    },
    "inventory": {
        "product_id": "bigint",
        "stock_date": "date",
        "stock_received": "int",
        "damaged_stock": "int",
    },
    "scored_cases": {
        "case_id": "bigint",
        "model": "string",
        "fold_id": "int",
        "category": "string",
        "actual": "boolean",
        "probability": "double",
        "case_revenue": MONEY_TYPE,
    },
    "csv_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
}


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise :class:`MissingColumnError` if ``df`` lacks any of ``columns``, listing all that are missing."""
    existing_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in existing_columns]
    if missing_columns:
        raise MissingColumnError(
            f"Table '{table_name}' lacks the column(s): {', '.join(missing_columns)}"
        )
