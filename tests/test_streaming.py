"""Streaming results match batch results regardless of input batching, replays or interruptions."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from retailspark.plans import sales_sql
from retailspark.sources.stored_table import StoredTable
from retailspark.streaming import deliveries, deliveries_sql, runner, totals, totals_sql
from tests import datasets
from tests.support import assert_matches_sql, spark_to_pandas, roc_auc

STREAMS = [
    (totals.stream_store_daily_totals, totals_sql.STORE_DAILY_TOTALS, ["shop_orders"]),
    (totals.stream_monthly_sales, sales_sql.PRODUCT_MONTH_SALES, ["order_items"]),
    (totals.stream_stock_alerts, totals_sql.STOCK_ALERTS, ["order_items", "inventory"]),
    (
        deliveries.stream_order_deliveries,
        deliveries_sql.DELIVERED_ORDERS,
        ["shop_orders", "deliveries"],
    ),
]
STREAM_NAMES = [stream.__name__ for stream, _, _ in STREAMS]


@pytest.fixture(autouse=True)
def few_state_stores(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


def write_initial_batch(input_dir, streamed_tables):
    """Write the edge-case tables, including only a third of the rows of each streamed table.

    Return a function that appends the remaining rows.
    """
    tables = datasets.make_edge_case_tables()
    datasets.write_tables(
        input_dir, **tables | {name: tables[name][::3] for name in streamed_tables}
    )

    def append_remaining_rows():
        for name in streamed_tables:
            datasets.append_table_file(input_dir, name, tables[name][1::3])
            datasets.append_table_file(input_dir, name, tables[name][2::3])

    return append_remaining_rows


@pytest.mark.parametrize(("stream", "statement", "streamed"), STREAMS, ids=STREAM_NAMES)
def test_resumes_from_checkpoint_with_new_files(
    spark, tmp_path, stream, statement, streamed
):
    input_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    append_remaining_rows = write_initial_batch(input_dir, streamed)
    assert_matches_sql(stream(spark, input_dir, output_dir), statement, input_dir)
    append_remaining_rows()
    assert_matches_sql(
        stream(spark, input_dir, output_dir, files_per_batch=1), statement, input_dir
    )
    assert_matches_sql(stream(spark, input_dir, output_dir), statement, input_dir)


@pytest.mark.parametrize(
    ("stream", "statement"), [entry[:2] for entry in STREAMS[:3]], ids=STREAM_NAMES[:3]
)
def test_replay_of_written_but_uncommitted_batch_is_idempotent(
    spark, awkward, tmp_path, monkeypatch, stream, statement
):
    replace_partitions = StoredTable.replace_partitions

    def write_then_fail(*args):
        replace_partitions(*args)
        if spark.streams.active:
            raise InterruptedError

    monkeypatch.setattr(runner, "SMALL_BATCH_ROWS", 0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "replace_partitions", write_then_fail)
        stream(spark, awkward, str(tmp_path))
    assert_matches_sql(stream(spark, awkward, str(tmp_path)), statement, awkward)


def test_stock_alerts_rewrite_only_changed_buckets(spark, tmp_path):
    input_dir = datasets.write_tables(
        tmp_path / "in", **datasets.make_edge_case_tables()
    )
    output_dir = tmp_path / "out"

    def run_and_list_rewritten_tables():
        files_before = set(output_dir.glob("*/bucket=*/*.parquet"))
        assert_matches_sql(
            totals.stream_stock_alerts(spark, input_dir, str(output_dir)),
            totals_sql.STOCK_ALERTS,
            input_dir,
        )
        changed_buckets = {
            path.parent
            for path in files_before ^ set(output_dir.glob("*/bucket=*/*.parquet"))
        }
        return sorted(bucket_dir.parent.name for bucket_dir in changed_buckets)

    totals.stream_stock_alerts(spark, input_dir, str(output_dir), n_buckets=5)
    assert len(list(output_dir.glob("net_stock/bucket=*"))) == 5
    datasets.append_table_file(
        input_dir,
        "order_items",
        [{"order_id": datasets.HOT_ORDER_ID, "product_id": 3, "quantity": 9_999}],
    )
    assert run_and_list_rewritten_tables() == ["net_stock", "stock_alerts"]
    datasets.append_table_file(
        input_dir, "products", [{"product_id": 77_777, "min_stock_level": 4}]
    )
    assert run_and_list_rewritten_tables() == ["stock_alerts"]
    with pytest.raises(ValueError, match="have 5 buckets"):
        totals.stream_stock_alerts(spark, input_dir, str(output_dir), n_buckets=6)


def test_risk_scores_outperform_distance_baseline_and_use_quantile_cutoffs(
    spark, small, delivery_rows
):
    scored = spark_to_pandas(
        deliveries.stream_delay_risk_scores(spark, small), "order_id"
    )
    high, medium = scored.delay_risk_score.quantile([0.9, 0.5])
    assert (scored.high_cutoff[0], scored.medium_cutoff[0]) == pytest.approx(
        (high, medium), rel=1e-12
    )
    expected_levels = np.select(
        [scored.delay_risk_score >= high, scored.delay_risk_score >= medium],
        ["High", "Medium"],
        "Low",
    )
    assert list(scored.delay_risk_level) == list(expected_levels)
    assert roc_auc(scored.delayed, scored.delay_risk_score) > roc_auc(
        delivery_rows.delayed, delivery_rows.distance_km
    )
