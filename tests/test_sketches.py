"""Tests that approximate aggregations stay within their stated error bounds."""

import numpy as np
import pytest

from retailspark.plans import evaluation, sales
from retailspark.plans.evaluation_sql import CASES
from retailspark.plans.sales_sql import SALES_LINES
from tests.support import spark_to_pandas, roc_auc, sql_to_pandas

EXACT_REACH_SQL = f"""
    SELECT category, coalesce(strftime(month, '%Y-%m'), 'all') AS order_month, count(*) AS n_lines,
           count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
    FROM ({SALES_LINES}) JOIN products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY category, ROLLUP (month)
    ORDER BY category, order_month
"""


@pytest.fixture(params=["awkward", "medium"])
def inputs(request):
    return request.getfixturevalue(request.param)


def test_category_reach(spark, inputs):
    result = spark_to_pandas(
        sales.approx_category_reach(spark, inputs), "category", "order_month"
    )
    exact = sql_to_pandas(EXACT_REACH_SQL, inputs)
    assert result.iloc[:, :3].equals(exact.iloc[:, :3])
    for metric in ("orders", "customers"):
        assert (
            (result[f"approx_{metric}"] - exact[metric]).abs()
            <= np.maximum(0.05 * exact[metric], 2)
        ).all()


def test_score_cutoffs(spark, inputs):
    groups = sql_to_pandas(CASES, inputs).groupby(["model", "fold_id"]).probability
    result = spark_to_pandas(evaluation.approx_score_cutoffs(spark, inputs))
    assert len(result) == 2 * len(groups)
    for row in result.itertuples():
        scores = groups.get_group((row.model, row.fold_id)).to_numpy()
        quantile = row.quantile_pct / 100
        assert row.n_cases == len(scores) and row.cutoff in scores
        assert (scores < row.cutoff).sum() <= (quantile + 0.001) * len(scores) + 1
        assert (scores <= row.cutoff).sum() >= (quantile - 0.001) * len(scores) - 1


def test_roc_auc(spark, inputs):
    groups = sql_to_pandas(CASES, inputs).groupby(["model", "fold_id"])
    result = spark_to_pandas(evaluation.approx_roc_auc(spark, inputs))
    assert len(result) == len(groups)
    for row in result.itertuples():
        cases = groups.get_group((row.model, row.fold_id))
        assert (row.n_cases, row.n_positive) == (len(cases), cases.actual.sum())
        if cases.actual.nunique() == 1:
            assert np.isnan(row.approx_auc)
        else:
            assert row.approx_auc == pytest.approx(
                roc_auc(cases.actual, cases.probability), abs=0.003
            )
