"""Tests for running totals, row numbers, percentiles and quantiles against pandas, on one or many partitions."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from retailspark import session
from retailspark.operators.frames import create_metadata_table
from retailspark.operators.ranking import (
    Distribution,
    with_row_number,
    with_running_totals,
)
from tests.support import NO_COALESCE_CONF, spark_to_pandas

tied_rows = st.lists(
    st.tuples(st.sampled_from("aab"), st.integers(-3, 3)), min_size=1, max_size=60
)
few_examples = hypothesis_settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


def make_keyed_df(spark, rows):
    return create_metadata_table(
        spark,
        [(key, *row) for key, row in enumerate(rows)],
        "key int, shop string, amount int",
    )


@few_examples
@given(rows=tied_rows)
def test_running_totals_match_cumulative_sum(spark, settings, rows):
    settings(NO_COALESCE_CONF)
    result = spark_to_pandas(
        with_running_totals(
            make_keyed_df(spark, rows),
            [desc("amount"), "key"],
            {"sum": "amount"},
            ["shop"],
        )
    )
    result = result.sort_values(["amount", "key"], ascending=[False, True])
    assert list(result["sum"]) == list(result.groupby("shop").amount.cumsum())
    assert list(result.sum_total) == list(
        result.groupby("shop").amount.transform("sum")
    )


@few_examples
@given(rows=tied_rows)
def test_quantiles_and_percentiles_match_pandas(spark, settings, rows):
    settings(NO_COALESCE_CONF)
    df = make_keyed_df(spark, rows)
    distribution = Distribution(df, {"amount": "amount"}, ["shop"])
    ranked = spark_to_pandas(distribution.with_percentile(df, "amount", "percentile"))
    np.testing.assert_allclose(
        ranked.percentile, ranked.groupby("shop").amount.rank(pct=True)
    )
    quantiles = spark_to_pandas(
        distribution.quantiles({"lower": 0.25, "top": 0.9}), "shop"
    )
    np.testing.assert_allclose(
        quantiles.lower, ranked.groupby("shop").amount.quantile(0.25), atol=1e-12
    )
    np.testing.assert_allclose(
        quantiles.top, ranked.groupby("shop").amount.quantile(0.9), atol=1e-12
    )


def test_percentiles_ignore_nulls(spark):
    df = make_keyed_df(spark, [("a", amount) for amount in (3, 1, 3, None, 2, 2, 2)])
    ranked = spark_to_pandas(
        Distribution(df, {"amount": "amount"}).with_percentile(
            df, "amount", "percentile"
        ),
        "key",
    )
    np.testing.assert_allclose(
        ranked.percentile, np.array([5.5, 1, 5.5, np.nan, 3, 3, 3]) / 6
    )


def test_quantiles_interpolate_and_skip_all_null_measures(spark):
    df = make_keyed_df(spark, [("a", amount) for amount in (1, 2, 4, 10, 11)])
    (result,) = Distribution(
        df, {"amount": "amount", "unknown": lit(None)}
    ).quantile_values(0.9)
    assert result == {"amount": pytest.approx(10.6), "unknown": None}


def test_row_number_distributes_tied_values_across_partitions(spark, settings):
    settings(NO_COALESCE_CONF)
    tied_df = spark.range(40_000).withColumns({"shop": lit("a"), "amount": lit(1)})
    result = spark_to_pandas(
        with_row_number(tied_df, ["amount", "id"], "place", ["shop"]).withColumn(
            "task", spark_partition_id()
        )
    )
    assert (result.place == result.id + 1).all()
    assert result.task.value_counts(normalize=True).max() < 0.25


def test_row_number_handles_offsets_above_broadcast_limit(spark, settings, monkeypatch):
    settings(NO_COALESCE_CONF)
    monkeypatch.setattr(session, "MAX_BROADCAST_ROWS", 10)
    result = spark_to_pandas(
        with_row_number(
            spark.range(900).withColumn("shop", col("id") % 30),
            ["id"],
            "place",
            ["shop"],
        )
    )
    assert len(result) == 900
    assert (result.place == result.id // 30 + 1).all()
