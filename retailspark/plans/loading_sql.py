"""DuckDB SQL equivalents of the queries in :mod:`retailspark.plans.loading`."""

from retailspark.plans.sales_sql import (
    MONTHLY_SALES_PANEL,
    PRICED_PRODUCTS,
    PRODUCT_SALES_TOTALS,
)
from retailspark.sources.schemas import SCHEMAS

_TOKENIZED_LINES = """
    SELECT file_name, line_no,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               trim(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ' ')
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM (
        SELECT *, CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^' || chr(65279), '')
                       ELSE line_text END AS line
        FROM csv_lines
    )
"""

_FILES = f"""
    SELECT file_name, kind, names, n_lines,
           coalesce(array_to_string(list_sort([
               wanted FOR wanted IN CASE kind WHEN 'orders' THEN {list(SCHEMAS["shop_orders"])}
                                              WHEN 'order_items' THEN {list(SCHEMAS["order_items"])}
                                              WHEN 'products' THEN {list(SCHEMAS["products"])} END
               IF len([name FOR name IN names IF name = wanted]) <> 1
           ]), ','), '') AS missing_columns
    FROM (
        SELECT file_name, nullif(regexp_extract(file_name, '^(orders|order_items|products)/', 1), '') AS kind,
               coalesce(any_value(fields) FILTER (line_no = 1), []) AS names,
               count(*) FILTER (line_no > 1) AS n_lines
        FROM ({_TOKENIZED_LINES})
        GROUP BY file_name
    )
"""

_RECORDS = f"""
    SELECT * FROM ({_TOKENIZED_LINES}) JOIN ({_FILES}) USING (file_name)
    WHERE line_no > 1 AND missing_columns = '' AND len(fields) <= len(names)
"""


def _text_field(name: str) -> str:
    return f"nullif(fields[list_position(names, '{name}')], '')"


def _field_if_matches(name: str, pattern: str) -> str:
    return f"CASE WHEN regexp_full_match({_text_field(name)}, '{pattern}') THEN {_text_field(name)} END"


def _parse_id(name: str) -> str:
    return f"({_field_if_matches(name, '[0-9]{1,18}')})::BIGINT AS {name}"


def _parse_timestamp(name: str) -> str:
    timestamp = f"try_strptime({_text_field(name)}, '%Y-%m-%d %H:%M:%S')"
    is_valid = f"year({timestamp}) > 0 AND strftime({timestamp}, '%Y-%m-%d %H:%M:%S') = {_text_field(name)}"
    return f"CASE WHEN {is_valid} THEN {timestamp} END AS {name}"


def _numeric_field(name: str) -> str:
    return f"({_field_if_matches(name, '[+-]?[0-9]{1,9}([.][0-9]+)?')})"


def _parse_int(name: str) -> str:
    return f"coalesce(split_part({_numeric_field(name)}, '.', 1)::INT, 0) AS {name}"


CSV_HEADER_CHECK = f"""
    SELECT file_name, kind, missing_columns, n_lines, kind IS NOT NULL AND missing_columns = '' AS accepted
    FROM ({_FILES})
"""

LOADED_ORDERS = f"""
    SELECT file_name, line_no, {_parse_id("order_id")}, {_parse_id("customer_id")}, {_parse_timestamp("order_date")},
           {_parse_timestamp("promised_delivery_time")}, {_parse_timestamp("actual_delivery_time")},
           {_text_field("delivery_status")} AS delivery_status,
           {_numeric_field("order_total")}::DECIMAL(18, 2) AS order_total,
           {_numeric_field("order_total_clean")}::DECIMAL(18, 2) AS order_total_clean,
           {_text_field("payment_method")} AS payment_method, {_parse_id("store_id")}, {_parse_id("delivery_partner_id")}
    FROM ({_RECORDS})
    WHERE kind = 'orders' AND order_id IS NOT NULL
"""

LOADED_ORDER_ITEMS = f"""
    SELECT file_name, line_no, {_parse_id("order_id")}, {_parse_id("product_id")}, {_parse_int("quantity")},
           coalesce({_numeric_field("unit_price")}, '0')::DECIMAL(18, 2) AS unit_price
    FROM ({_RECORDS})
    WHERE kind = 'order_items' AND order_id IS NOT NULL
"""

LOADED_PRODUCTS = f"""
    SELECT file_name, line_no, {_parse_id("product_id")}, {_text_field("product_name")} AS product_name,
           {_text_field("category")} AS category, {_text_field("brand")} AS brand,
           coalesce({_numeric_field("price")}, '0')::DECIMAL(18, 2) AS price,
           coalesce({_numeric_field("mrp")}, '0')::DECIMAL(18, 2) AS mrp,
           coalesce({_numeric_field("margin_percentage")}, '0')::DOUBLE AS margin_percentage,
           {_parse_int("shelf_life_days")}, {_parse_int("min_stock_level")}, {_parse_int("max_stock_level")}
    FROM ({_RECORDS})
    WHERE kind = 'products' AND product_id IS NOT NULL
"""

LOADED_MONTHLY_PANEL = f"""
    WITH shop_orders AS (
        SELECT * FROM ({LOADED_ORDERS})
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1
    ),
    order_items AS ({LOADED_ORDER_ITEMS}),
    products AS (SELECT DISTINCT product_id FROM ({LOADED_PRODUCTS}))
    {MONTHLY_SALES_PANEL}
"""

DATA_QUALITY_SUMMARY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows, {len(SCHEMAS[table])} AS n_columns,
           {" + ".join(f"count(*) - count({column})" for column in SCHEMAS[table])} AS missing_cells,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicated_rows
    FROM {table}
    """
    for table in (
        "shop_orders",
        "order_items",
        "products",
        "customer_profiles",
        "deliveries",
        "inventory",
    )
)

PRODUCT_REPORT = f"""
    SELECT product_id, nullif(product_name, '') AS product_name, nullif(category, '') AS category,
           nullif(brand, '') AS brand, price, total_revenue
    FROM ({PRICED_PRODUCTS}) JOIN ({PRODUCT_SALES_TOTALS}) USING (product_id)
"""
