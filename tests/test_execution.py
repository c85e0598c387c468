"""Tests for physical plan properties that matter on a cluster, the checkpoint directory and the CLI."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from retailspark import cli, session
from retailspark.jobs.decisions import portfolio_decision_job
from retailspark.operators.frames import aggregate_for_skew_join
from retailspark.operators.ranking import Distribution
from retailspark.operators.sales import monthly_sales, build_sales_lines
from retailspark.plans import daily, folds, portfolio, sales
from retailspark.plans.product_models import read_folds
from retailspark.sources.catalog import Catalog
from tests.support import NO_COALESCE_CONF, NO_BROADCAST_CONF, read_report

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    **NO_COALESCE_CONF,
}


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_final_plan


def test_sales_join_splits_skewed_order_partition(spark, awkward, settings, final_plan):
    settings(NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF)
    catalog = Catalog(spark, awkward)
    sales_lines_df = build_sales_lines(
        catalog["shop_orders"], catalog["order_items"].repartition(8)
    )
    assert "skew=true" in final_plan(monthly_sales(sales_lines_df))


def test_shuffle_partitions_scale_with_input_size_without_coalescing(
    spark, tiny, small
):
    def count_partitions(input_dir):
        isolated_spark = spark.newSession()
        isolated_spark.conf.set("spark.retailspark.shuffle.partitionSize", "8k")
        isolated_spark.conf.set(
            "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
        )
        return monthly_sales(
            sales.read_sales(Catalog(isolated_spark, input_dir))
        ).rdd.getNumPartitions()

    assert count_partitions(small) > 4 * count_partitions(tiny) > 4


def test_order_scan_prunes_unused_columns(spark, tiny, settings, final_plan):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = final_plan(sales.product_pricing(spark, tiny))
    assert "ReadSchema: struct<order_id:bigint,order_date:timestamp_ntz>" in plan
    assert "IsNotNull(order_date)" in plan and "count(distinct" not in plan


def test_dense_panel_is_not_shuffled(spark, tiny, settings, final_plan):
    settings(NO_BROADCAST_CONF)
    plan_after_zero_fill = final_plan(
        folds.rolling_cutoff_features(spark, tiny)
    ).partition("Generate explode")[0]
    assert "Window" in plan_after_zero_fill and "Exchange" not in plan_after_zero_fill


@pytest.mark.parametrize(
    ("run", "wide_columns"),
    [
        (read_folds, ["category", "hist_total_revenue"]),
        (portfolio_decision_job, ["product_name", "brand"]),
    ],
    ids=["labels", "decisions"],
)
def test_range_shuffles_exclude_feature_and_text_columns(
    spark, tiny, monkeypatch, run, wide_columns
):
    df_class = type(spark.range(0))
    shuffled_columns = set()
    original_repartition = df_class.repartitionByRange

    def repartition_spy(df, *args):
        shuffled_columns.update(df.columns)
        return original_repartition(df, *args)

    monkeypatch.setattr(df_class, "repartitionByRange", repartition_spy)
    run(spark, tiny)
    assert "product_id" in shuffled_columns and shuffled_columns.isdisjoint(
        wide_columns
    )


def test_percentile_join_splits_skewed_partition(spark, settings, final_plan):
    settings(NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF)
    products_df = spark.range(6_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, id, 0) AS demand_cv"
    )
    ranked_df = Distribution(products_df, {"demand_cv": "demand_cv"}).with_percentile(
        products_df, "demand_cv", "percentile"
    )
    assert "skew=true" in final_plan(ranked_df)


def test_aggregate_self_join_splits_skewed_partition(spark, settings, final_plan):
    settings(NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF)
    skewed_df = spark.range(6_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    assert "skew=true" in final_plan(
        skewed_df.join(aggregate_for_skew_join(skewed_df, ["key"], F.min("id")), "key")
    )


def test_store_series_windows_share_one_shuffle(spark, tiny, final_plan):
    plan = final_plan(daily.store_rolling_features(spark, tiny))
    assert plan.count("Exchange") == 3 and "SinglePartition" not in plan


def test_ranks_are_stable_after_shuffle_output_loss(spark, awkward, settings):
    settings(NO_COALESCE_CONF)
    classes_df = portfolio.store_abc_classes(spark, awkward)
    expected = sorted(classes_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(classes_df.collect()) == expected


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_output_defaults_to_unique_path_under_checkpoint_dir(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    first_dir, second_dir = (
        session.resolve_output_dir(spark, None, "job") for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.startswith(str(tmp_path))


def test_cli_runs_job(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, options: spark)
    cli.main(
        ["product-report", "--input", str(tmp_path), tiny, "--output", str(tmp_path)]
    )
    assert (
        len(read_report(tmp_path, "product_report"))
        == Catalog(spark, tiny)["products"].count()
    )


def test_cli_reports_missing_table(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master, options: spark)
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            ["daily-forecast", "--input", str(tmp_path), "--output", str(tmp_path)]
        )
    assert exc_info.value.code == 1 and "shop_orders" in capsys.readouterr().err


def test_cli_exports_query(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, options: spark)
    cli.main(["sales.month_coverage", "--input", tiny, "--output", str(tmp_path)])
    assert (
        len(read_report(tmp_path, "month_coverage"))
        == sales.month_coverage(spark, tiny).count()
    )


@pytest.mark.parametrize(
    "name", ["no-such-job", "sales.nothing", "sales.SALES_TABLES", "sales.read_sales"]
)
def test_cli_rejects_invalid_job_or_query_name(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--input", "in", "--output", "out"])
    assert "neither a job nor a query" in capsys.readouterr().err
