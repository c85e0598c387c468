"""Tests for table discovery, schema enforcement and report writing. The malformed CSV data is synthetic."""

import csv
from decimal import Decimal

import pytest
from retailspark.sources.catalog import (
    MULTI_LINE_SETTING,
    Catalog,
    MissingTableError,
    MultiLineRecordError,
)
from retailspark.sources.reports import ReportWriter
from retailspark.sources.schemas import SCHEMAS, MissingColumnError
from tests import datasets
from tests.support import assert_same_rows, read_report


def test_catalog_reads_from_first_directory_containing_table(spark, tmp_path):
    datasets.append_table_file(tmp_path / "second", "products", [{"product_id": 2}])
    datasets.write_tables(
        tmp_path / "third", products=[{"product_id": 3}], deliveries=[{"order_id": 9}]
    )
    catalog = Catalog(
        spark, [tmp_path / "absent", tmp_path / "second", tmp_path / "third"]
    )
    assert [row.product_id for row in catalog["products"].collect()] == [2]
    assert [row.order_id for row in catalog["deliveries"].collect()] == [9]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingTableError, match="inventory"):
        Catalog(spark, tmp_path, ["inventory"])


def test_missing_column_error_includes_column_names(spark, tmp_path):
    (tmp_path / "order_items.csv").write_text("order_id,quantity\n1,2\n")
    with pytest.raises(
        MissingColumnError, match="'order_items'.*product_id, unit_price"
    ):
        Catalog(spark, tmp_path, ["order_items"])


def test_csv_columns_are_matched_by_name_and_malformed_values_become_null(
    spark, tmp_path
):
    csv_text = (
        "quantity,note,unit_price,order_id,product_id\n3.0,x,2.5,1,7\nmany,,free,2,\n"
    )
    (tmp_path / "order_items.csv").write_text(csv_text, encoding="utf-8-sig")
    rows = Catalog(spark, tmp_path)["order_items"].collect()
    assert sorted(map(tuple, rows)) == [
        (1, 7, 3, Decimal("2.50")),
        (2, None, None, None),
    ]


@pytest.mark.parametrize(
    "table", ["products", "shop_orders", "inventory", "scored_cases"]
)
def test_csv_and_parquet_return_same_rows(spark, tiny, tmp_path, table):
    expected = Catalog(spark, tiny)[table].replace("", None).toArrow()
    (tmp_path / table).mkdir()
    with open(
        tmp_path / table / "export.csv", "w", newline="", encoding="utf-8-sig"
    ) as file:
        writer = csv.DictWriter(file, list(reversed(SCHEMAS[table])))
        writer.writeheader()
        writer.writerows(expected.to_pylist())
    assert_same_rows(Catalog(spark, tmp_path)[table].toArrow(), expected)


def write_orders_csv(output_dir, payment_methods):
    with open(output_dir / "shop_orders.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, SCHEMAS["shop_orders"])
        writer.writeheader()
        writer.writerows(
            {"order_id": order_id, "payment_method": method}
            for order_id, method in enumerate(payment_methods)
        )


def test_csv_with_quoted_text_is_split_across_partitions(spark, tmp_path, settings):
    payment_methods = ["card", 'say "cheese", twice', '"', '5" coin'] * 1_000
    write_orders_csv(tmp_path, payment_methods)
    settings({"spark.sql.files.maxPartitionBytes": "16k"})
    orders_df = Catalog(spark, tmp_path)["shop_orders"]
    assert orders_df.rdd.getNumPartitions() > 4
    assert [
        row.payment_method for row in sorted(orders_df.collect())
    ] == payment_methods


@pytest.mark.parametrize("method", ["line\nbreak", 'quote "" then\n7,8 break'])
def test_multiline_record_raises_unless_enabled_for_table(
    spark, tmp_path, settings, method
):
    write_orders_csv(tmp_path, ["card", method])
    with pytest.raises(MultiLineRecordError, match="shop_orders.csv"):
        Catalog(spark, tmp_path, ["shop_orders"])
    settings({MULTI_LINE_SETTING: "products, shop_orders"})
    assert [
        row.payment_method for row in Catalog(spark, tmp_path)["shop_orders"].collect()
    ] == ["card", method]


def test_overwriting_report_preserves_other_reports(spark, tmp_path):
    writer = ReportWriter(spark, str(tmp_path), "test")
    writer.write_csv({"first": spark.range(100), "second": spark.range(5)})
    writer.write_csv({"first": spark.range(3).orderBy("id")})
    assert list(read_report(tmp_path, "first").id) == [0, 1, 2]
    assert len(read_report(tmp_path, "second")) == 5
