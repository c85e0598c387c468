"""Test that stored tables reach the same state when updates are batched, replayed or interrupted."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from retailspark.plans import corrections
from retailspark.plans.corrections_sql import CORRECTED_MONTHLY_SALES, CORRECTED_ORDERS
from retailspark.sources.catalog import Catalog
from retailspark.sources.stored_table import StoredTable
from tests import datasets
from tests.support import assert_matches_sql


@pytest.fixture
def three_orders(tmp_path):
    """Write one order in each of three months, with an update that moves the February order to March."""
    return datasets.write_tables(
        tmp_path / "in",
        shop_orders=[
            {"order_id": month, "order_date": datetime(2024, month, 5)}
            for month in (1, 2, 3)
        ],
        order_items=[
            {"order_id": n, "product_id": 1, "quantity": n, "unit_price": Decimal(2)}
            for n in (1, 2, 3)
        ],
        order_updates=[
            {"update_id": 1, "order_id": 2, "order_date": datetime(2024, 3, 9)},
            {"update_id": 2, "order_id": 1, "order_date": datetime(2024, 1, 6)},
        ],
    )


def test_merge_keeps_latest_update_regardless_of_batch_order(spark, awkward, tmp_path):
    catalog = Catalog(spark, awkward)
    table = corrections.insert_missing_orders(
        catalog["shop_orders"], f"{tmp_path}/orders"
    )
    is_recent = col("update_id") > 40
    for batch_filter in (is_recent, ~is_recent, lit(True)):
        corrections.merge_order_updates(
            table, catalog["order_updates"].filter(batch_filter)
        )
    assert_matches_sql(table.read().drop("order_month"), CORRECTED_ORDERS, awkward)


def test_rerun_recovers_partition_lost_in_interrupted_merge(
    spark, three_orders, tmp_path, monkeypatch
):
    original_write_partitions = StoredTable._write_partitions

    def interrupt_dynamic_overwrite(table, df, overwrite_mode):
        if overwrite_mode == "static":
            return original_write_partitions(table, df, overwrite_mode)
        df.limit(0).drop("order_month").write.mode("overwrite").parquet(
            f"{table.path}/order_month=2024-03"
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_write_partitions", interrupt_dynamic_overwrite)
        corrections.orders_upsert(spark, three_orders, f"{tmp_path}/out")
    rerun_df = corrections.orders_upsert(spark, three_orders, f"{tmp_path}/out")
    assert_matches_sql(rerun_df, CORRECTED_ORDERS, three_orders)


def test_refresh_rewrites_only_affected_month_partitions(spark, three_orders, tmp_path):
    def refresh_and_verify():
        sales_df = corrections.monthly_sales_refresh(
            spark, three_orders, f"{tmp_path}/out"
        )
        assert_matches_sql(sales_df, CORRECTED_MONTHLY_SALES, three_orders)
        files = set(Path(f"{tmp_path}/out/monthly_sales/order_month=2024-01").iterdir())
        return {
            row.order_month: row.monthly_quantity for row in sales_df.collect()
        }, files

    quantity_by_month, january_files = refresh_and_verify()
    assert quantity_by_month == {"2024-01": 1, "2024-03": 5}
    revert_update = {"update_id": 3, "order_id": 2, "order_date": datetime(2024, 2, 5)}
    datasets.append_table_file(three_orders, "order_updates", [revert_update])
    assert refresh_and_verify() == (
        {"2024-01": 1, "2024-02": 2, "2024-03": 3},
        january_files,
    )


def test_upsert_refuses_to_overwrite_unrelated_files(spark, three_orders, tmp_path):
    (tmp_path / "orders").mkdir()
    (tmp_path / "orders" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        corrections.orders_upsert(spark, three_orders, str(tmp_path))
    assert (tmp_path / "orders" / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize(
    ("job", "statement", "table"),
    [
        (corrections.orders_upsert, CORRECTED_ORDERS, "orders"),
        (corrections.monthly_sales_refresh, CORRECTED_MONTHLY_SALES, "monthly_sales"),
    ],
    ids=["orders", "monthly_sales"],
)
def test_rerun_writes_new_orders_and_items_to_affected_partitions_only(
    spark, three_orders, tmp_path, job, statement, table
):
    job(spark, three_orders, f"{tmp_path}/out")
    march_partition = tmp_path / "out" / table / "order_month=2024-03"
    march_files = set(march_partition.iterdir())
    new_orders = [
        {"order_id": order_id, "order_date": datetime(2024, month, 20)}
        for order_id, month in ((4, 1), (5, 5))
    ]
    datasets.append_table_file(
        three_orders, "shop_orders", [*new_orders, *new_orders, {"order_id": 6}]
    )
    line_item = {"product_id": 1, "quantity": 1, "unit_price": Decimal(2)}
    datasets.append_table_file(
        three_orders,
        "order_items",
        [line_item | {"order_id": order_id} for order_id in (4, 5, 6)],
    )
    assert_matches_sql(
        job(spark, three_orders, f"{tmp_path}/out"), statement, three_orders
    )
    datasets.append_table_file(
        three_orders, "order_items", [line_item | {"order_id": 1}] * 2
    )
    assert_matches_sql(
        job(spark, three_orders, f"{tmp_path}/out"), statement, three_orders
    )
    assert set(march_partition.iterdir()) == march_files
